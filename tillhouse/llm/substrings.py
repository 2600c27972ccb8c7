"""Removal of byte strings that stand in an earlier document, by a distributed merge sort of suffixes.

Sorting every suffix of a corpus would move each byte fifty times. As in string
sorting that sends distinguishing prefixes only, fingerprints first tell which
suffixes can have an equal anywhere; only these are exchanged.

1. Anchors: of the 16-byte strings in each 50-byte window the one with the least
   hash, so equal windows have their anchor at the same place. A window holds 33
   bytes around or after its anchor; anchors for which neither recurs are done.
2. Where all windows of an anchor together, up to 84 bytes, stand in an earlier
   document, all of them go. Where they are alike wherever it recurs, nothing is open.
3. The windows of the remaining anchors, at the edges of repeated passages, are
   sorted in each block. The front-coded runs are exchanged by range and merged;
   a window equal to one of an earlier document goes.

Null texts are empty. Documents without doc_id count as the last ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import blocks as B
from tillhouse.llm.suffix_runs import coded_run, common_prefixes, front_coded, merge, sort_rows, tail_bytes
from tillhouse.llm.words import BYTE_VALUES, SequenceHashes, doc_slices, mix, text_bytes

LENGTH = 50
GRAM = 16
#: Starts of grams in a window, and so the farthest that a window reaches before its anchor.
PLACES = LENGTH - GRAM + 1
HALF = PLACES // 2
LAST = np.iinfo(np.int64).max
SPLITTERS_FROM = 2_000
SAMPLED_WINDOWS = 200_000


def sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """best over values[i:i+size] for each i, by doubling."""
    reach = 1
    while 2 * reach <= size:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


@dataclass
class Anchors:
    """Places in a block's bytes, with their document, the bounds of the windows that each is the anchor of,
    and hashes: of the bytes around and after it (0 where the document ends), and of all its windows together."""

    at: np.ndarray
    doc: np.ndarray
    low: np.ndarray
    high: np.ndarray
    around: np.ndarray
    after: np.ndarray
    whole: np.ndarray

    def take(self, rows: np.ndarray) -> Anchors:
        return Anchors(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> Anchors:
    found = []
    for first, last in doc_slices(offsets):
        begin, end = offsets[first], offsets[last]
        if end - begin < LENGTH:
            continue
        hashes = SequenceHashes(BYTE_VALUES[data[begin:end]])
        grams = (hashes.sums[GRAM:] - hashes.sums[:-GRAM]) * hashes.shifts[: end - begin - GRAM + 1] | np.uint64(1)
        least = sliding(grams, PLACES, np.minimum)
        for edge in offsets[first + 1 : last] - begin:
            # Windows over the edge of a document are none.
            least[max(0, edge - LENGTH + 1) : edge] = 0
        most = sliding(np.pad(least, PLACES - 1), PLACES, np.maximum)
        at = np.flatnonzero(grams == most[: len(grams)])
        doc = np.searchsorted(offsets, at + begin, "right") - 1
        start, stop = offsets[doc] - begin, offsets[doc + 1] - begin
        # Windows with one anchor follow each other, in the order of the anchors; equal neighbours share theirs.
        runs = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[runs[1:], len(least)][least[runs] > 0]
        runs = runs[least[runs] > 0]
        run = np.cumsum(np.r_[False, (grams[at][1:] != grams[at][:-1]) | (doc[1:] != doc[:-1])]) if len(at) else at
        low, high = np.maximum(at - PLACES + 1, runs[run]), np.minimum(at + 1, ends[run]) - 1 + LENGTH
        around = np.where(at - HALF >= start, hashes(np.maximum(at - HALF, 0), at + GRAM), 0)
        after = np.where(at + LENGTH - HALF + 1 <= stop, hashes(at, np.minimum(at + LENGTH - HALF + 1, end - begin)), 0)
        whole = mix(hashes(low, high) + (at - low).astype(np.uint64))
        found.append(Anchors(at + begin, doc, low + begin, high + begin, around, after, whole))
    if not found:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, *[none.astype(np.uint64)] * 3)
    return Anchors(*(np.concatenate([getattr(part, name) for part in found]) for name in Anchors.__dataclass_fields__))


def short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def recurring(anchors: Anchors, found: pa.Table, n_buckets: int) -> Anchors:
    """Anchors with 33 bytes that recur; what doesn't is set to 0."""
    halves = np.r_[anchors.around, anchors.after]
    keys, own, counts = np.unique(halves, return_inverse=True, return_counts=True)
    again = ((B.answers(found, keys, n_buckets) > 0) | (counts > 1))[own] & (halves > 0)
    around, after = np.split(again, 2)
    anchors.around, anchors.after = anchors.around * around, anchors.after * after
    return anchors.take(np.flatnonzero(around | after))


def questions(anchors: Anchors, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and ranks that ask whether halves have several surroundings, and surroundings an earlier owner.

    Each key goes out with its least rank, and once more with its greatest if that differs. So a passage that every
    document holds costs two keys a block. The third array tells which key each anchor's three questions have, the
    last one whether the block itself has a lower rank for it.
    """
    surroundings = anchors.whole.view(np.int64)
    keys = np.concatenate([anchors.around, mix(anchors.after), mix(anchors.whole)])
    ranks = np.concatenate([surroundings, surroundings, ids[anchors.doc]])
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    own = np.empty(len(keys), np.int64)
    own[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    least, most = np.minimum.reduceat(ranks[order], starts), np.maximum.reduceat(ranks[order], starts)
    several = np.flatnonzero(least < most)
    keys = keys[order[starts]]
    return np.r_[keys, keys[several]], np.r_[least, most[several]], own, ranks > least[own]


def settle(anchors: Anchors, found: pa.Table, ids: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of surroundings that go as a whole, and starts of the windows still to compare."""
    keys, _, own, later = questions(anchors, ids)
    around, after, whole = np.split(B.answers(found, keys, n_buckets)[own], 3)
    gone = (whole & 2 > 0) | np.split(later, 3)[2]
    windows = []
    for mixed, nearest, farthest in (((after & 4 > 0) & (anchors.after > 0), 0, HALF - 1), ((around & 4 > 0) & (anchors.around > 0), HALF, PLACES - 1)):
        own = np.flatnonzero(mixed & ~gone)
        starts = anchors.at[own, None] - np.arange(nearest, farthest + 1)
        windows.append(starts[(starts >= anchors.low[own, None]) & (starts + LENGTH <= anchors.high[own, None])])
    return anchors.low[gone], anchors.high[gone], B.distinct(np.concatenate(windows))


def as_strings(rows: np.ndarray) -> np.ndarray:
    """The rows of a matrix of bytes as NumPy's strings, which compare byte by byte."""
    return np.ascontiguousarray(rows).view(f"S{LENGTH}")[:, 0]


def pick_splitters(docs: DataFrame, count: int) -> np.ndarray:
    """Bounds of ranges that hold about as many suffixes each, from a bounded sample of documents.

    They are whole windows, so that a beginning that many passages share is split as well.
    """
    docs = docs.where(F.length("text") >= LENGTH).select(F.substring("text", 1, 4096).alias("text"))
    share = min(1.0, SPLITTERS_FROM / max(1, docs.count()))
    data, _ = text_bytes(docs.sample(share, seed=1).limit(2 * SPLITTERS_FROM).toArrow()["text"])
    if len(data) < LENGTH or count < 2:
        return np.zeros(0, f"S{LENGTH}")
    windows = np.sort(as_strings(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[:: len(data) // SAMPLED_WINDOWS + 1]))
    return np.unique(windows[np.arange(1, count) * len(windows) // count])


def drop_repeated_strings(docs: DataFrame, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (bytes) of every document.

    A byte goes if a 50-byte string over it also starts in a document of smaller doc_id.
    """
    n_blocks = B.count_blocks(docs, block_bytes)
    n_buckets = math.ceil(n_blocks / 4)
    blocks = B.into_blocks(docs, n_blocks)
    splitters = pick_splitters(docs, n_buckets)

    def opened(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, Anchors]:
        data, offsets = text_bytes(docs["text"])
        return data, offsets, docs["doc_id"].fill_null(LAST).to_numpy(), find_anchors(data, offsets)

    def step(found: pa.Table, number: int) -> pa.Table:
        return found.filter(pc.equal(found["step"], number))

    def send_halves(key: tuple, rows: pa.Table) -> pa.Table:
        anchors = opened(B.unpack(rows["part"]))[3]
        halves = B.distinct(np.r_[anchors.around, anchors.after])
        # Half of each hash is sent. All of it deals them into buckets, so more documents don't make more of them look alike.
        return B.key_rows(key[0].as_py(), short(halves), None, n_buckets, halves)

    def send_surroundings(block: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        _, _, ids, anchors = opened(docs)
        keys, ranks, _, _ = questions(recurring(anchors, found, n_buckets), ids)
        return B.key_rows(block, keys, ranks, n_buckets)

    def open_windows(docs: pa.Table, found: pa.Table):
        data, offsets, ids, anchors = opened(docs)
        low, high, starts = settle(recurring(anchors, step(found, 1), n_buckets), step(found, 2), ids, n_buckets)
        rows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts] if len(starts) else np.zeros((0, LENGTH), np.uint8)
        order = sort_rows(rows)
        starts, rows = starts[order], rows[order]
        new = common_prefixes(rows) < LENGTH
        owner = ids[np.searchsorted(offsets, starts, "right") - 1]
        first = np.minimum.reduceat(owner, np.flatnonzero(new)) if len(owner) else owner
        bounds = np.r_[0, np.searchsorted(as_strings(rows[new]), splitters), new.sum()]
        return data, offsets, low, high, starts, owner, rows[new], np.cumsum(new) - 1, first, bounds

    def send_runs(block: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        *_, rows, _, first, bounds = open_windows(docs, found)
        kept = np.flatnonzero(np.diff(bounds))
        runs = [front_coded(rows[bounds[i] : bounds[i + 1]]) for i in kept]
        return pa.table({
            "bucket": pa.array(kept, pa.int32()),
            "block": pa.array([block] * len(kept), pa.int32()),
            "shared": pa.array([B.squeeze(run["shared"].to_numpy()) for run in runs], pa.binary()),
            "tails": pa.array([B.squeeze(tail_bytes(run)) for run in runs], pa.binary()),
            "owners": pa.array([B.squeeze(first[bounds[i] : bounds[i + 1]]) for i in kept], pa.binary()),
        })

    def merge_runs(rows: pa.Table) -> pa.Table:
        runs = [coded_run(B.expand(shared, np.uint8), B.expand(tails, np.uint8), LENGTH) for shared, tails in zip(rows["shared"], rows["tails"])]
        order = merge(runs)
        starts = np.flatnonzero(order[:, 1] < LENGTH)
        owners = np.empty(len(order), np.int64)
        places = np.argsort(order[:, 0], kind="stable")
        owners[places] = np.concatenate([B.expand(x, np.int64) for x in rows["owners"]])
        earlier = owners > np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.r_[starts, len(owners)]))
        pieces = np.split(earlier[places].astype(np.uint8), np.cumsum([len(run) for run in runs])[:-1])
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "found": pa.array([B.squeeze(x) for x in pieces], pa.binary())})

    def finish(block: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        data, offsets, low, high, starts, owner, rows, group, first, bounds = open_windows(docs, found)
        earlier = np.zeros(len(rows), np.uint8)
        back = step(found, 3)
        for bucket, answer in zip(back["bucket"].to_pylist(), back["found"]):
            earlier[bounds[bucket] : bounds[bucket + 1]] = B.expand(answer, np.uint8)
        late = starts[(earlier[group] > 0) | (owner > first[group])]
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, np.r_[low, late], 1)
        np.add.at(change, np.r_[high, late + LENGTH], -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[offsets < len(data)]
        begins[edges] = gone[edges]
        removed, spans = np.r_[0, np.cumsum(gone)][offsets], np.r_[0, np.cumsum(begins)][offsets]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        return pa.table({"doc_id": docs["doc_id"], "n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans), "kept": pa.array(kept, pa.binary())})

    halves = B.ask(blocks.groupBy("block").applyInArrow(send_halves, B.KEYS), np.uint32).withColumn("step", F.lit(1))
    known = halves.unionByName(B.ask(B.with_answers(blocks, halves, send_surroundings, B.KEYS), np.uint64).withColumn("step", F.lit(2)))
    runs = B.with_answers(blocks, known, send_runs, "bucket int, block int, shared binary, tails binary, owners binary")
    merged = runs.groupBy("bucket").applyInArrow(merge_runs, "block int, bucket int, found binary").withColumn("step", F.lit(3))
    return B.with_answers(blocks, known.unionByName(merged), finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_substring_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sizes of all documents and the digest of what is left without strings of earlier documents."""
    kept = drop_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
