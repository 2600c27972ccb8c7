"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Random Fourier features turn a Gaussian kernel over the statistics into plain
products, so the fit needs only sums over rows: every partition adds up its part
of the normal equations, and the parts are added before the small system is
solved. Isotonic regression on rows kept out of the fit turns its scores into
probabilities.

The model is fitted on at most ``max_labelled`` labelled documents, chosen by a
hash of doc_id; every document is scored. Null texts count as empty. Without any
label the score is one half; with one kind of label it is that label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.llm.storage import cut
from tillhouse.llm.words import SPACE_SEPARATED, split_words, text_slices

MAX_LABELLED = 20_000
N_FEATURES = 256
RIDGE = 1e-3
THRESHOLD = 0.3

#: Kinds of bytes whose shares describe a text.
BYTE_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".,;:", "!", "?", "|", "'\"", "()[]{}<>", "#$%&*+=@^_~`\\/-")
N_STATISTICS = len(BYTE_KINDS) + 8


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, len(BYTE_KINDS), np.int64)
    for kind, members in enumerate(BYTE_KINDS):
        kinds[list(members.encode())] = kind
    return kinds


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of bytes, lengths, and how much words and lines repeat."""
    kinds, width, out = byte_kinds(), len(BYTE_KINDS) + 1, []
    lines_end = np.arange(256) == 10
    for _, data, offsets in text_slices(texts):
        n, size = len(offsets) - 1, np.diff(offsets)
        doc = np.repeat(np.arange(n), size)
        shares = np.bincount(doc * width + kinds[data], minlength=n * width).reshape(n, width)[:, :width] / np.maximum(size, 1)[:, None]
        words, lines = split_words(data, offsets, SPACE_SEPARATED), split_words(data, offsets, lines_end)
        n_words, n_lines = np.diff(words.first), np.diff(lines.first)
        length = (words.end - words.start).astype(float)
        mean = np.bincount(words.doc, length, n) / np.maximum(n_words, 1)
        square = np.bincount(words.doc, length**2, n) / np.maximum(n_words, 1)

        def distinct(parts) -> np.ndarray:
            order = np.lexsort((parts.hash, parts.doc))
            same = (np.diff(parts.hash[order]) == 0) & (np.diff(parts.doc[order]) == 0)
            return 1 - np.bincount(parts.doc[order][1:][same], minlength=n) / np.maximum(np.diff(parts.first), 1)

        out.append(np.column_stack([
            shares,
            np.log1p(size),
            np.log1p(n_words),
            mean,
            np.sqrt(np.maximum(square - mean**2, 0)),
            distinct(words) ** np.maximum(1, np.log10(np.maximum(n_words, 1))),
            distinct(lines),
            n_lines / np.maximum(n_words, 1),
        ]))
    return np.vstack(out) if out else np.zeros((0, N_STATISTICS))


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """cos(w x + b) with Gaussian w: products approximate exp(-|x - y|^2 / (2 d)) for d statistics."""
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(rows)), np.cos(scaled @ self.directions + self.phases)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.raw, self.calibrated)


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising means of the labels over blocks of scores, as points to interpolate between."""
    blocks: list[list[float]] = []
    for s, y, w in zip(scores, labels, weights):
        blocks.append([s, y, w])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            s, y, w = blocks.pop()
            a, b, c = blocks[-1]
            blocks[-1] = [(a * c + s * w) / (c + w), (b * c + y * w) / (c + w), c + w]
    return np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])


def fit(labelled: DataFrame, n_features: int = N_FEATURES, ridge: float = RIDGE, seed: int = 7) -> Model:
    """Fits ``quality`` (0 or 1) of the rows from their ``text``; a fifth of them calibrates."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(values.tolist(), pa.list_(pa.float64())), batch.column("quality"), batch.column("part")], ["x", "y", "part"])

    rows = labelled.select("text", F.col("quality").cast("double"), F.pmod(F.xxhash64("doc_id"), F.lit(5)).cast("int").alias("part"))
    rows = cut(rows.mapInArrow(measure, "x array<double>, y double, part int"))
    columns = [F.col("x")[i] for i in range(N_STATISTICS)]
    totals = rows.agg(F.count("*"), F.avg("y"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    if not totals[0] or totals[1] in (0.0, 1.0):
        known = 0.5 if not totals[0] else totals[1]
        return Model(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros((N_STATISTICS, 1)), np.zeros(1), np.zeros(2), np.zeros(1), np.array([known]))
    mean, deviation = np.array(totals[2 : 2 + N_STATISTICS]), np.array(totals[2 + N_STATISTICS :])
    draw = np.random.default_rng(seed)
    directions = draw.normal(size=(N_STATISTICS, n_features)) / np.sqrt(N_STATISTICS)
    model = Model(mean, np.where(deviation > 1e-9, deviation, 1), directions, draw.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.zeros(1))
    side = n_features + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((side, side + 1))
        for batch in batches:
            z = model.features(np.array(batch.column("x").to_pylist()).reshape(-1, N_STATISTICS))
            sums += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(side), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.float64()))], ["line", "sums"])

    parts = rows.where("part > 0").mapInArrow(add_up, "line int, sums array<double>")
    lines = parts.select("line", F.posexplode("sums")).groupBy("line", "pos").agg(F.sum("col").alias("value")).toPandas()
    sums = np.zeros((side, side + 1))
    sums[lines["line"], lines["pos"]] = lines["value"]
    model.weights = np.linalg.solve(sums[:, :side] + ridge * max(1.0, sums[0, 0]) * np.eye(side), sums[:, side])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = model.features(np.array(batch.column("x").to_pylist()).reshape(-1, N_STATISTICS))
            yield pa.RecordBatch.from_arrays([pa.array(np.round(z @ model.weights, 3)), batch.column("y")], ["score", "y"])

    grid = rows.where("part = 0").mapInArrow(raw, "score double, y double").groupBy("score").agg(F.avg("y").alias("y"), F.count("*").alias("n")).toPandas().sort_values("score")
    model.raw, model.calibrated = isotonic(grid["score"], grid["y"], grid["n"]) if len(grid) else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score(docs: DataFrame, model: Model, column: str = "quality_score") -> DataFrame:
    """The documents with their score from 0 to 1; a column of that name is replaced."""
    docs = docs.drop(column)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(statistics(batch.column("text"))))], [*batch.schema.names, column])

    return docs.mapInArrow(rate, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def is_held_out():
    """A fifth of the documents, by doc_id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """A model from labels outside the held-out fifth; their number is bounded, so they are broadcast."""
    known = labels.where(~is_held_out() & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rated = score(docs, model, "score")
    return rated.select("doc_id", is_held_out().alias("held_out"), "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
