"""Vectors of one label that point almost the same way, by cover trees.

1. Equal vectors of a label become one point with a weight, so a vector that
   fills a third of the table costs as much as any other.
2. The upper level of the tree is a set of centers from a bounded sample. Every
   point belongs to its nearest center and visits the others that a linked point
   could belong to; the triangle inequality bounds which.
3. Large cells are cut into tiles of bounded size. Each tile builds cover trees
   over its points and walks them together, which yields all links exactly.

Vectors without label, that are null or zero, or that hold null or non-finite
numbers link with nothing. Vectors of different length never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import smallest_reachable
from tillhouse.llm.cover_tree import SLACK, CoverTree, close_pairs, distances
from tillhouse.llm.storage import cut

COSINE = 0.93
SAMPLE = 8_192
CENTERS = 32
TILE = 4_096
POINT = "id bigint, weight bigint, unit binary"


def pick_centers(points: np.ndarray, most: int) -> np.ndarray:
    """Centers that cover the points, with the smallest of the halved radii that needs no more than ``most``."""
    chosen, reach = points[:1], 1.0
    while True:
        left, picked = points, []
        while len(left) and len(picked) <= most:
            picked.append(left[0])
            left = left[distances(left[:1], left)[0] > reach]
        if len(picked) > most:
            return chosen
        chosen = np.array(picked)
        reach /= 2
        if reach < 0.05:
            return chosen


def units(vectors: pa.Array) -> list[bytes]:
    out = []
    for vector in vectors.to_pylist():
        vector = np.array(vector, float)
        # The largest component first: squares of very large or small numbers leave the range of doubles.
        vector /= np.abs(vector).max()
        out.append((vector / np.sqrt(vector @ vector)).tobytes())
    return out


def stack(rows: list[bytes] | pa.Array) -> np.ndarray:
    rows = rows.to_pylist() if isinstance(rows, pa.Array | pa.ChunkedArray) else rows
    return np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)


def link_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE, centers: int = CENTERS, tile: int = TILE) -> DataFrame:
    """vec_id, n_links and component_id of every vector."""
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    sound = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(F.col("label").isNotNull() & sound, F.lit(False)).alias("sound"))
    classes = rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    classes = cut(classes.where("id is not null").withColumn("space", F.concat_ws("/", "label", F.size("embedding"))))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = pa.array(units(batch.column("embedding")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("space"), batch.column("id"), batch.column("weight"), unit], ["space", "id", "weight", "unit"])

    points = classes.select("space", "id", "weight", "embedding").mapInArrow(normalise, f"space string, {POINT}")
    some: dict[str, list[bytes]] = {}
    for row in points.orderBy(F.xxhash64("id")).limit(sample).select("space", "unit").collect():
        some.setdefault(row.space, []).append(bytes(row.unit))
    tops = spark.sparkContext.broadcast({space: pick_centers(stack(own), centers) for space, own in some.items()})
    reach = float(np.sqrt(2 - 2 * cosine))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for a point's own cell and one for each cell it visits. Of two cells, the later one is visited."""
        for batch in batches:
            spaces = np.array(batch.column("space").to_pylist(), object)
            for space in dict.fromkeys(spaces):
                at = np.flatnonzero(spaces == space)
                own = batch.take(pa.array(at))
                top = tops.value.get(space)
                away = distances(stack(own.column("unit")), top) if top is not None else np.zeros((len(at), 1))
                home = away.argmin(1)
                # If x links with y, whose nearest center is c, then |xc| <= |xy| + |yc| <= 2 |xy| + |x's own center|.
                visits = (away <= away.min(1)[:, None] + 2 * (reach + SLACK)) & (np.arange(away.shape[1]) > home[:, None])
                visits[np.arange(len(at)), home] = True
                i, cell = np.nonzero(visits)
                yield pa.RecordBatch.from_arrays([*own.take(pa.array(i)).columns, pa.array(cell, pa.int32()), pa.array(home[i] != cell)], ["space", "id", "weight", "unit", "cell", "guest"])

    routed = cut(points.mapInArrow(route, f"space string, {POINT}, cell int, guest boolean"))
    sizes = routed.groupBy("space", "cell").agg(F.ceil(F.count("*") / tile).cast("int").alias("parts"))
    dealt = routed.join(sizes, ["space", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    hosts = dealt.where("not guest").withColumn("other", every).select("space", "cell", F.col("part").alias("host"), F.col("other"), F.lit(True).alias("left"), "guest", "id", "weight", "unit")
    others = dealt.withColumn("host", every).select("space", "cell", "host", F.col("part").alias("other"), F.lit(False).alias("left"), "guest", "id", "weight", "unit")

    def compare(rows: pa.Table) -> pa.Table:
        left, right = rows.filter(rows["left"]), rows.filter(pc.invert(rows["left"]))
        ids, weights, a, b = [], [], [], []
        if len(left) and len(right):
            l_id, r_id = left["id"].to_numpy(), right["id"].to_numpy()
            to_left, to_right, edges = close_pairs(CoverTree(stack(left["unit"])), CoverTree(stack(right["unit"])), cosine, left["weight"].to_numpy(), right["weight"].to_numpy())
            # Points of the cell meet from both sides, guests only here.
            guest = right["guest"].to_numpy(zero_copy_only=False)
            ids, weights = np.r_[l_id, r_id[guest]], np.r_[to_left, to_right[guest]]
            a, b = [l_id[i] for i, _ in edges], [r_id[j] for _, j in edges]
        none = [None] * len(ids)
        return pa.table({
            "id": pa.array([*ids, *[None] * len(a)], pa.int64()),
            "links": pa.array([*weights, *[None] * len(a)], pa.int64()),
            "a": pa.array([*none, *a], pa.int64()),
            "b": pa.array([*none, *b], pa.int64()),
        })

    found = cut(hosts.unionByName(others).groupBy("space", "cell", "host", "other").applyInArrow(compare, "id bigint, links bigint, a bigint, b bigint"))
    links = found.where("id is not null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = smallest_reachable(found.where("a <> b").select("a", "b"))
    known = classes.select("label", "embedding", "id").join(links, "id", "left").join(groups, "id", "left")
    known = known.select("label", "embedding", (F.coalesce("links", F.lit(1)) - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    sound_rows = rows.where("sound").join(known, ["label", "embedding"], "left")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return sound_rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).union(alone)


def run_embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of a group is kept."""
    linked = link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
