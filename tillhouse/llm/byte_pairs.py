"""Byte-level byte-pair encoding in which every distinct word of the corpus is encoded once.

1. Each block of documents cuts its texts into words and sends its distinct ones
   out; their positions stay in the block.
2. A word's bucket encodes it once, however many blocks hold it.
3. The ids return to the blocks, which put them together by position.

Decoding looks every id up in the table of token bytes.

A cut is made before a space or newline that has no white space on one side at
least. The split pattern never crosses such a place, so a word's ids do not
depend on its neighbours. The vocabulary is read once, on Spark's driver, and
broadcast: its size does not depend on the corpus.

Null texts are encoded like empty ones, as no token.
"""

from __future__ import annotations

import base64
import functools
import itertools
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.llm import blocks as B
from tillhouse.llm.words import doc_slices, sequence_hashes, text_bytes

#: Contractions; letters, digits or other signs with one space before them at most; white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0  -     　"
INSIDE_SPACES = re.compile(f"[{SPACES}]{{3}}")
SAFE_CUT = re.compile(f"(?<=[^{SPACES}])(?=[ \n])|(?=[ \n][^{SPACES}])")
#: Words that are Python objects at a time while they are encoded.
WORDS_AT_ONCE = 1 << 13


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and their ranks, from a file of base64 tokens and ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=1)
def encoding(ranks: Broadcast) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})


def cut_words(text: str) -> list[str]:
    """Words in order. A word stands for itself after a space, unless it begins with a newline or ends with a space."""
    if INSIDE_SPACES.search(text):
        return [f"{part} " for part in SAFE_CUT.split(text)]
    words = text.replace("\n", " \n").split(" ")
    words[0] += " "
    return words


def word_text(word: str) -> str:
    return word[:-1] if word.endswith(" ") else word if word.startswith("\n") else f" {word}"


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word. It takes eight bytes and more for each of the text, so a slice at a time."""
    data, offsets = text_bytes(words)
    hashes = np.empty(len(words), np.uint64)
    for a, b in doc_slices(offsets):
        own = offsets[a : b + 1] - offsets[a]
        hashes[a:b] = sequence_hashes(data[offsets[a] : offsets[b]].astype(np.uint64) + np.uint64(1), own[:-1], own[1:])
    return hashes


def ids_of_words(words: pa.Array, encoder: tiktoken.Encoding) -> pa.ListArray:
    """The ids of distinct words."""
    slices = (words[a : a + WORDS_AT_ONCE].to_pylist() for a in range(0, len(words), WORDS_AT_ONCE))
    return pa.concat_arrays([pa.array([encoder.encode_ordinary(word_text(word)) for word in own], pa.list_(pa.int32())) for own in slices])


def numbered_words(texts: pa.ChunkedArray) -> tuple[list[np.ndarray], list[str]]:
    """The distinct words of all texts, sorted, and each text as places among them. Only distinct words stay in memory."""
    numbers: defaultdict[str, int] = defaultdict(itertools.count().__next__)
    found = []
    for text in texts:
        words = cut_words(text.as_py() or "")
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    distinct = sorted(numbers)
    place = np.empty(len(distinct), np.int32)
    place[np.fromiter(map(numbers.__getitem__, distinct), np.int32, len(distinct))] = np.arange(len(distinct))
    return [place[own] for own in found], distinct


def pack_lists(lengths: np.ndarray, values: np.ndarray) -> bytes:
    """Lists as their lengths and all values together: Arrow's own rising offsets compress badly."""
    return B.pack(pa.table({"lengths": pa.array([lengths.astype(np.uint32)]), "values": pa.array([values])}))


def unpack_lists(packed: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed]
    return [tuple(table[name].combine_chunks().flatten().to_numpy() for name in ("lengths", "values")) for table in tables]


def joined(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of all lists in a row."""
    lengths, values = (np.concatenate(parts) for parts in zip(*lists))
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)].astype(np.int32), values


def encode(docs: DataFrame, ranks: Broadcast, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every document."""
    n_blocks = B.count_blocks(docs, block_bytes)
    n_buckets = math.ceil(n_blocks / 4)
    blocks = B.into_blocks(docs, n_blocks)

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        words = pa.array(numbered_words(B.unpack(rows["part"])["text"])[1], pa.string())
        order, bounds = B.in_buckets(word_hashes(words), n_buckets)
        data, offsets = text_bytes(words.take(pa.array(order)))
        kept = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "bucket": pa.array(kept, pa.int32()),
            "block": pa.array([key[0].as_py()] * len(kept), pa.int32()),
            "words": pa.array([pack_lists(np.diff(offsets[a : b + 1]), data[offsets[a] : offsets[b]]) for a, b in zip(bounds[kept], bounds[kept + 1])], pa.binary()),
        })

    def encode_once(rows: pa.Table) -> pa.Table:
        sent = unpack_lists(rows["words"])
        ends = np.cumsum([0, *(len(lengths) for lengths, _ in sent)])
        offsets, data = joined(sent)
        del sent
        words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        del offsets, data
        ids = ids_of_words(words.dictionary, encoding(ranks))
        parts = (ids.take(words.indices[a:b]) for a, b in zip(ends, ends[1:]))
        back = [pack_lists(np.diff(part.offsets.to_numpy()), part.flatten().to_numpy()) for part in parts]
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "ids": pa.array(back, pa.binary())})

    def reassemble(block: int, rows: pa.Table, back: pa.Table) -> pa.Table:
        texts, words = numbered_words(rows["text"])
        order, _ = B.in_buckets(word_hashes(pa.array(words, pa.string())), n_buckets)
        del words
        offsets, values = joined(unpack_lists(back.sort_by("bucket")["ids"]))
        ids, lengths = pa.ListArray.from_arrays(offsets, values), np.diff(offsets)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        out, counts = [], []
        for text in texts:
            at = place[text]
            own = ids.take(pa.array(at)).flatten().to_numpy()
            counts.append(int(lengths[at].sum()))
            out.append(own.astype("<u4").tobytes())
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(out, pa.binary())})

    words = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, words binary")
    ids = words.groupBy("bucket").applyInArrow(encode_once, "block int, bucket int, ids binary")
    return B.with_answers(blocks, ids, reassemble, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """The rows with ``decoded``, the bytes that their ids stand for."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            sizes = pc.binary_length(batch.column("ids")).to_numpy()
            for a, b in doc_slices(np.r_[0, np.cumsum(sizes, dtype=np.int64)]):
                rows = batch.slice(a, b - a)
                texts = [b"".join(map(token_bytes, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in rows.column("ids")]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(look_up, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def run_byte_pair_round_trip(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the text decoded from these."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = spark.sparkContext.broadcast(read_ranks(path))
    decoded = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
