"""Benchmark passages in training documents, found with an FM-index per shard of documents.

The benchmark's windows of 13 words (or the whole of a shorter item) are the
phrases. Each batch of documents is a shard: its words get the numbers of the
benchmark's words, text that no phrase can touch is left out, and an index over
the rest is searched for all phrases at once. Occurrences are merged into the
spans to remove. Documents never move between tasks.

The benchmark is read in slices of bounded size, each broadcast and searched in
a pass of its own, so it may grow beyond any executor's memory. Null texts have
no words; items without words match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.llm.fm_index import FmIndex
from tillhouse.llm.words import ALPHANUMERIC, LOWER, mix, split_words, text_bytes, text_slices

WINDOW_WORDS = 13
SLICE_BYTES = 16 << 20
RESULT = "struct<n_words:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


@dataclass
class Phrases:
    """Distinct windows as rows of word numbers, the items that hold each, and what documents are compared with."""

    words: np.ndarray
    pairs: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def read_phrases(items: pa.Table, window: int) -> Phrases:
    data, offsets = text_bytes(items["text"])
    words = split_words(data, offsets, ALPHANUMERIC, LOWER)
    known, number = np.unique(words.hash, return_inverse=True)
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, a, b in zip(items["item_id"].to_pylist(), words.first, words.first[1:]):
        own = number[a:b].tolist()
        for i in range(max(min(1, len(own)), len(own) - window + 1)):
            owners.setdefault(tuple(own[i : i + window]), set()).add(str(item))
    rows = np.zeros((len(owners), window), np.int64)
    for row, phrase in zip(rows, owners):
        row[: len(phrase)] = phrase
    same = words.doc[1:] == words.doc[:-1]
    pairs = np.unique(pair_hashes(words.hash)[same])
    return Phrases(known, pairs, rows, np.array([len(x) for x in owners], np.int64), [sorted(x) for x in owners.values()])


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def search_shard(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of the documents; document, first word and phrase of every occurrence."""
    counts, symbols, starts, docs, places = [], [], [], [], []
    shortest = phrases.lengths.min(initial=WINDOW_WORDS)
    for first, data, offsets in text_slices(texts):
        words = split_words(data, offsets, ALPHANUMERIC, LOWER)
        counts.append(np.diff(words.first))
        if not len(phrases.rows) or not len(words.doc):
            continue
        number, known = among(words.hash, phrases.words)
        begins = np.ones(len(known), bool)
        if len(phrases.pairs):
            begins[1:] = ~((words.doc[1:] == words.doc[:-1]) & among(pair_hashes(words.hash), phrases.pairs)[1])
        runs = np.flatnonzero(begins)
        long_enough = np.repeat(np.diff(np.r_[runs, len(begins)]) >= shortest, np.diff(np.r_[runs, len(begins)]))
        kept = np.flatnonzero(long_enough & known)
        symbols.append(number[kept])
        starts.append(begins[kept])
        docs.append(words.doc[kept] + first)
        places.append(kept - words.first[words.doc[kept]])
    n_words = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    none = np.zeros(0, np.int64)
    if not sum(map(len, symbols)):
        return n_words, none, none, none
    index = FmIndex(np.concatenate(symbols), np.concatenate(starts), len(phrases.words))
    phrase, at = index.search(phrases.rows, phrases.lengths)
    return n_words, np.concatenate(docs)[at], np.concatenate(places)[at], phrase


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search_slice(docs: DataFrame, phrases: Broadcast, column: str, earlier: bool) -> DataFrame:
    kept = [name for name in docs.columns if name != column]
    schema = T.StructType([*(docs.schema[name] for name in kept), T.StructField(column, T._parse_datatype_string(RESULT))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, doc, start, phrase = search_shard(batch.column("text"), phrases.value)
            found: dict[int, tuple[set[str], list[tuple[int, int]]]] = {}
            for d, s, p in zip(doc.tolist(), start.tolist(), phrase.tolist()):
                items, spans = found.setdefault(d, (set(), []))
                items.update(phrases.value.items[p])
                spans.append((s, s + int(phrases.value.lengths[p])))
            before = batch.column(column).to_pylist() if earlier else [None] * len(batch)
            rows = []
            for i, (n, old) in enumerate(zip(n_words.tolist(), before)):
                items, spans = found.get(i, (set(), []))
                if old:
                    items, spans = items | set(old["items"]), spans + [(x["start"], x["end"]) for x in old["spans"]]
                rows.append({"n_words": n, "items": sorted(items), "spans": [{"start": a, "end": b} for a, b in merged(spans)]})
            kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(rows, kind)], schema.names)

    return docs.mapInArrow(search, schema)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark", window_words: int = WINDOW_WORDS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The documents with ``column``: number of words, items found, and spans of words to remove.

    A column of that name in the documents is replaced.
    """
    docs = docs.drop(column)
    items = benchmark.select("item_id", F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / slice_bytes))
    for i in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i)
        phrases = docs.sparkSession.sparkContext.broadcast(read_phrases(own.toArrow(), window_words))
        docs = search_slice(docs, phrases, column, earlier=i > 0)
    return docs


def hit_words(column: str = "benchmark"):
    return F.aggregate(f"{column}.spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated(column: str = "benchmark"):
    """At least a twentieth of the words stand in benchmark passages."""
    return (hit_words(column) > 0) & (20 * hit_words(column) >= F.col(f"{column}.n_words"))


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of benchmark words in every document, and whether it is contaminated."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "benchmark.n_words",
        hit_words().alias("n_hit"),
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
