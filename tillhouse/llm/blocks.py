"""Documents dealt into blocks of bounded size that several steps can return to.

Steps that ask the whole corpus about the contents of a document (is this word
numbered, does this passage occur earlier) send short keys out from a block and
get the answers back under the block's number. The texts move once: Spark
reuses the exchange for every step that reads the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import mix

BLOCK_BYTES = 4 << 20
ZSTD = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
PLAIN_ZSTD = pa.Codec("zstd", compression_level=3)
KEYS = "bucket int, block int, keys binary, ranks binary"


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=ZSTD) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def squeeze(values: np.ndarray) -> bytes:
    """One array, compressed. There is a piece for every block and bucket, so a schema in each would outgrow the values."""
    return values.nbytes.to_bytes(8, "little") + PLAIN_ZSTD.compress(np.ascontiguousarray(values), asbytes=True)


def expand(piece: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """The array that was squeezed into a piece."""
    data = piece.as_buffer()
    return np.frombuffer(PLAIN_ZSTD.decompress(data.slice(8), int.from_bytes(data.slice(0, 8).to_pybytes(), "little")), dtype)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For millions of hashes sorting is several times as fast as the hash table of np.unique."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def unpack(parts: pa.ChunkedArray) -> pa.Table:
    """The documents of a block, in an order that depends on their contents only."""
    table = pa.concat_tables(pa.ipc.open_stream(part.as_buffer()).read_all() for part in parts)
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def count_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0]
    return max(1, math.ceil((size or 0) / block_bytes))


def into_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Rows (block, part): compressed documents, each block's parts in one partition."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            order = np.argsort(block, kind="stable")
            numbers, at = np.unique(block[order], return_index=True)
            rows = batch.select(["doc_id", "text"])
            parts = [pack(rows.take(pa.array(own))) for own in np.split(order, at[1:])] if len(numbers) else []
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(parts, pa.binary())], ["block", "part"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block"))
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_blocks / 16))
    return keyed.mapInArrow(deal, "block int, part binary").repartition(partitions, "block")


def key_rows(block: int, keys: np.ndarray, ranks: np.ndarray | None, n_buckets: int, spread: np.ndarray | None = None) -> pa.Table:
    """Keys of a block, dealt into buckets; ``ranks`` tell whose they are, such as the smallest doc_id.

    ``spread`` is a second hash of what the keys stand for. The buckets follow it,
    so that the more buckets a larger corpus has, the more bits tell keys apart.
    """
    order, bounds = in_buckets(keys if spread is None else spread, n_buckets)
    keys = keys[order]
    sent = [keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    ranks = ranks[order] if ranks is not None else None
    own = [squeeze(ranks[a:b]) if ranks is not None else None for a, b in zip(bounds, bounds[1:])]
    kept = [i for i, x in enumerate(sent) if x]
    return pa.table({
        "bucket": pa.array(kept, pa.int32()),
        "block": pa.array([block] * len(kept), pa.int32()),
        "keys": pa.array([sent[i] for i in kept], pa.binary()),
        "ranks": pa.array([own[i] for i in kept], pa.binary()),
    })


def in_buckets(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys with these hashes bucket by bucket, and the bounds of the buckets."""
    bucket = (mix(hashes) % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))  # small numbers sort faster
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(n_buckets + 1))


def ask(keys: DataFrame, dtype: type) -> DataFrame:
    """For every key that was sent: 1 if it was sent again, plus 2 if with a lower rank, plus 4 if with any other rank."""

    def answer(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), dtype) for x in rows["keys"]]
        values = np.concatenate(sent)
        order = np.argsort(values)
        values = values[order]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        sizes = np.diff(np.r_[starts, len(values)])
        found = np.repeat(sizes > 1, sizes).astype(np.uint8)
        if rows["ranks"].null_count == 0:
            ranks = np.concatenate([expand(x, np.int64) for x in rows["ranks"]])[order]
            least, most = np.minimum.reduceat(ranks, starts), np.maximum.reduceat(ranks, starts)
            found += 2 * (ranks > np.repeat(least, sizes)).astype(np.uint8) + 4 * np.repeat(least < most, sizes).astype(np.uint8)
        back = np.empty(len(found), np.uint8)
        back[order] = found
        pieces = np.split(back, np.cumsum([len(x) for x in sent])[:-1])
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "found": pa.array([squeeze(x) for x in pieces], pa.binary())})

    # Dealt by block here, so that Spark reuses the answers instead of finding them again for each step.
    return keys.groupBy("bucket").applyInArrow(answer, "block int, bucket int, found binary").repartition("block")


def answers(rows: pa.Table, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """The answers to a block's keys in their order, given the hashes that dealt them into buckets."""
    order, bounds = in_buckets(hashes, n_buckets)
    out = np.zeros(len(hashes), np.uint8)
    for bucket, found in zip(rows["bucket"].to_pylist(), rows["found"]):
        out[order[bounds[bucket] : bounds[bucket + 1]]] = expand(found, np.uint8)
    return out


def with_answers(blocks: DataFrame, found: DataFrame, step: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs ``step`` on each block's documents with the answers that came back to it."""

    def run(key: tuple, own: pa.Table, back: pa.Table) -> pa.Table:
        return step(key[0].as_py(), unpack(own["part"]), back)

    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(run, schema)
