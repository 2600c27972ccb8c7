"""Byte-pair encoding with word ends, mostly by looking words up.

1. The words of all documents are counted. Words here are what stands between
   white space: the vocabulary's own splitting and merging never cross that.
2. The most frequent words are encoded once and compiled, with their ids, into a
   minimal acyclic transducer (``lexicon``). Spark sends its file to every machine.
3. Every stretch of text looks its distinct words up there. Words that the lexicon
   lacks are merged there and then (``word_merges``), so results don't depend on
   which words it holds. Texts aren't shuffled.

Special tokens that stand in a text become their ids, as the library does by
default. Decoding joins the tokens of the ids with spaces, which is what the
library does for a vocabulary without a decoder.

Null texts count as empty and have no ids. Every row gives one row, also repeated
ones and those without doc_id. Other columns are left out.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillhouse.llm.lexicon import Lexicon, write_lexicon
from tillhouse.llm.storage import cut
from tillhouse.llm.word_merges import WordMerger, tables
from tillhouse.llm.words import doc_slices, text_bytes

#: The lexicon's size. It changes the speed only.
LEXICON_WORDS = 1 << 16
LONGEST_WORD = 64
SLICE_BYTES = 2 << 20


def open_tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already.
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.decoder is not None:
        raise ValueError("this vocabulary has a decoder of its own; its tokens aren't joined with spaces")
    return tokenizer


@functools.lru_cache(maxsize=1)
def opened(shared: Broadcast, lexicon: str) -> tuple[WordMerger, Lexicon]:
    vocabulary, known = shared.value
    return WordMerger(open_tokenizer(vocabulary), known), Lexicon(SparkFiles.get(lexicon))


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """doc_ids and the words of each text, for about ``SLICE_BYTES`` of whole texts at a time."""
    for batch in batches:
        texts = batch.column("text").cast(pa.string()).fill_null("")
        for a, b in doc_slices(text_bytes(texts)[1], SLICE_BYTES):
            yield batch.column("doc_id")[a:b], pc.ascii_split_whitespace(texts[a:b])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in text_parts(batches):
        counts = pc.value_counts(words.flatten())
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The words that occur most often in all documents: at most ``limit``, of up to 64 characters each.

    Words are taken class by class, from the most frequent down, while the whole
    class fits. A class spans a tenth of a power of two, so only the sizes of a few
    hundred classes and the words themselves reach Spark's driver.
    """
    counted = docs.select("doc_id", "text").mapInArrow(count_words, "word string, n long").where(F.length("word").between(1, LONGEST_WORD))
    counted = counted.groupBy("word").agg(F.sum("n").alias("n")).select("word", F.floor(10 * F.log2("n")).alias("class"))
    counted = cut(counted)
    least, total = None, 0
    for row in counted.groupBy("class").count().orderBy(F.desc("class")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["class"]
    return [] if least is None else [row.word for row in counted.where(F.col("class") >= least).select("word").collect()]


def share_lexicon(spark: SparkSession, words: list[str], vocabulary: str) -> str:
    """Compiles the words and gives the file to all machines, also those that join later; returns its name there."""
    encoded = open_tokenizer(vocabulary).encode_batch(words, add_special_tokens=False)
    path = f"{tempfile.mkdtemp(prefix='lexicon-')}/lexicon-{uuid.uuid4().hex}.arrow"
    write_lexicon(path, {word: own.ids for word, own in zip(words, encoded)})
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def ids_of_words(words: pa.Array, merger: WordMerger, lexicon: Lexicon) -> pa.ListArray:
    """The ids of distinct words."""
    ranks = lexicon.ranks(words)
    unseen = np.flatnonzero(ranks < 0)
    lists = pa.concat_arrays([lexicon.lists, merger(words.take(pa.array(unseen)))])
    ranks[unseen] = len(lexicon.lists) + np.arange(len(unseen))
    return lists.take(pa.array(ranks))


def encode(docs: DataFrame, vocabulary: str, words: list[str] | None = None) -> DataFrame:
    """doc_id and ids of every document. ``vocabulary`` is the text of the vocabulary's file.

    ``words`` are those to look up; without them, the most frequent words of ``docs``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string"))
    lexicon = share_lexicon(spark, frequent_words(docs) if words is None else words, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, tables(open_tokenizer(vocabulary))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_parts(batches):
            words = texts.flatten().dictionary_encode()
            ids = ids_of_words(words.dictionary, *opened(shared, lexicon))
            lengths = np.diff(ids.offsets.to_numpy())[words.indices.to_numpy()]
            ends = np.r_[0, np.cumsum(lengths)][texts.offsets.to_numpy() - texts.offsets[0].as_py()]
            own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(words.indices).flatten())
            yield pa.RecordBatch.from_arrays([doc_ids, own], ["doc_id", "ids"])

    return docs.mapInArrow(look_up, T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows with ``decoded``, the text that their ids stand for."""
    tokenizer = open_tokenizer(vocabulary)
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    tokens = encoded.sparkSession.sparkContext.broadcast([tokenizer.id_to_token(i) for i in range(size)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens.value, pa.string())
        for batch in batches:
            ids = batch.column("ids")
            for a, b in doc_slices(ids.offsets.to_numpy() * 4, SLICE_BYTES):
                own = ids[a:b]
                offsets = own.offsets.to_numpy()
                texts = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), table.take(own.flatten()))
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns, pc.binary_join(texts, " ")], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(look_up, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def run_word_encoding_round_trip(spark: SparkSession, sf_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the text decoded from these."""
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    decoded = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
