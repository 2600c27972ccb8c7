"""Removal of word passages that stand earlier in the corpus, found by recompression.

Recompression names the pairs of neighbouring words, then the pairs of those
names, by rules that look only at the two neighbours. Equal passages therefore
get equal names everywhere but at their edges, and a run of three names that
occurs once in the corpus rules out every passage around it. Names are hashes,
so all executors give the same ones without a dictionary. Only windows whose
inner names all recur are sent out, and decided by their whole word sequence.

1. Each block of documents names its words in two rounds and asks which runs of
   names recur.
2. Windows between recurring runs ask whether an earlier document has them.
3. Each block drops the words that such windows cover.

A document's own words are compared within its block, as documents with one
doc_id share a block. Documents without doc_id count as the last ones. Null
texts have no words.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import blocks as B
from tillhouse.llm.words import SPACE_SEPARATED, Words, mix, sequence_hashes, split_words, text_bytes

WINDOW_WORDS = 20
LAST = np.iinfo(np.int64).max
#: Words at a passage's edge whose names may depend on what stands outside it: one pair in each of two rounds.
EDGE = 3


def named_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first word and end of every run of three symbols after two rounds of pair naming.

    A symbol is left or right by one bit of its name; a left one joins a right
    one that follows it. Runs of one word stay apart, as a symbol cannot be both.
    """
    name, doc = mix(words.hash), words.doc
    start = np.arange(len(name))
    for _ in range(2):
        left = (name >> np.uint64(17) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(name), bool)
        joined[:-1] = left[:-1] & ~left[1:] & (doc[:-1] == doc[1:])
        pairs = np.flatnonzero(joined)
        name[pairs] = mix(name[pairs] * np.uint64(3) + name[pairs + 1])
        kept = np.ones(len(name), bool)
        kept[pairs + 1] = False
        name, doc, start = mix(name[kept]), doc[kept], start[kept]
    if len(name) < 3:
        return name[:0].astype(np.uint32), start[:0], start[:0]
    end = np.r_[start[1:], len(words.doc)]
    whole = np.flatnonzero(doc[:-2] == doc[2:])
    runs = mix(mix(name[whole] * np.uint64(3) + name[whole + 1]) * np.uint64(3) + name[whole + 2])
    return (runs >> np.uint64(32)).astype(np.uint32), start[whole], end[whole + 2]


def recurring_windows(words: Words, found: pa.Table, length: int, n_buckets: int) -> np.ndarray:
    """First words of the windows whose inner runs of names all recur."""
    names, start, end = named_runs(words)
    keys, own, counts = np.unique(names, return_inverse=True, return_counts=True)
    once = ((B.answers(found, keys, n_buckets) == 0) & (counts == 1))[own]
    before = np.r_[0, np.cumsum(once)]
    windows = words.windows(length)
    inner = np.searchsorted(start, windows + EDGE)
    outer = np.searchsorted(end, windows + length - EDGE, "right")
    return windows[before[outer] == before[inner]]


def block_words(docs: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(docs["text"])
    return split_words(data, offsets, SPACE_SEPARATED), data, offsets


def drop_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    A word goes if a window of ``window_words`` words over it also starts in a
    document of smaller doc_id or earlier in its own.
    """
    if window_words < 2 * EDGE + 9:
        raise ValueError("a window needs 15 words at least, to hold a run of three names between its edges")
    n_blocks = B.count_blocks(docs, block_bytes)
    n_buckets = math.ceil(n_blocks / 4)
    blocks = B.into_blocks(docs, n_blocks)

    def send_names(key: tuple, rows: pa.Table) -> pa.Table:
        words, _, _ = block_words(B.unpack(rows["part"]))
        return B.key_rows(key[0].as_py(), np.unique(named_runs(words)[0]), None, n_buckets)

    def candidates(docs: pa.Table, found: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words, data, offsets = block_words(docs)
        windows = recurring_windows(words, found.filter(pc.equal(found["step"], 1)), window_words, n_buckets)
        keys, first, own = np.unique(sequence_hashes(words.hash, windows, windows + window_words), return_index=True, return_inverse=True)
        at = windows[first]
        return words, data, offsets, windows, first, own, np.stack([keys, sequence_hashes(mix(words.hash), at, at + window_words)])

    def send_windows(block: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        words, _, _, windows, first, _, (keys, spread) = candidates(docs, found)
        ids = docs["doc_id"].fill_null(LAST).to_numpy()
        return B.key_rows(block, keys, ids[words.doc[windows[first]]], n_buckets, spread)

    def finish(block: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        words, data, offsets, windows, first, own, (_, spread) = candidates(docs, found)
        late = (B.answers(found.filter(pc.equal(found["step"], 2)), spread, n_buckets) & 2) > 0
        repeated = late[own]
        repeated |= first[own] != np.arange(len(own))
        change = np.zeros(len(words.doc) + 1, np.int64)
        np.add.at(change, windows[repeated], 1)
        np.add.at(change, windows[repeated] + window_words, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts, n_kept = [], np.diff(np.r_[0, np.cumsum(kept)][words.first])
        n_words = np.diff(words.first)
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            own_words = data[a:b].tobytes().split()
            texts.append(b" ".join(own_words if n_kept[i] == n_words[i] else compress(own_words, kept[words.first[i] : words.first[i + 1]])))
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_words": n_words,
            "n_removed": n_words - n_kept,
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
        })

    names = B.ask(blocks.groupBy("block").applyInArrow(send_names, B.KEYS), np.uint32)
    names = names.withColumn("step", F.lit(1))
    passages = B.ask(B.with_answers(blocks, names, send_windows, B.KEYS), np.uint64).withColumn("step", F.lit(2))
    return B.with_answers(blocks, names.unionByName(passages), finish, "doc_id long, n_words long, n_removed long, kept_text string")


def run_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts of all documents and the digest of what is left without repeated passages."""
    kept = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
