"""Word-wise encoding against encoding each text as a whole, and the round trip back to the text."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tillhouse.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks(spark):
    return spark.sparkContext.broadcast(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_equals_whole_texts(spark, documents, ranks):
    draw = random.Random(5)
    pieces = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "a", "don't", "'s", "über", "12", "½", "!?", "字", "\U0001f600", "é", "\x00", "<|endoftext|>"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 30))) for _ in range(400)] + [None, "", " ", "\n", "   ", "x" * 5000, "the cat " * 3000]
    found = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(documents(*texts), ranks, block_bytes=4000), ranks).collect()}
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks.value, special_tokens={})
    for i, text in enumerate(texts, 1):
        ids = np.frombuffer(found[i].ids, "<u4").tolist()
        assert ids == whole.encode_ordinary(text or ""), repr(text)
        assert found[i].n_tokens == len(ids)
        assert bytes(found[i].decoded).decode() == (text or "")
    assert len(found) == len(texts)


def test_empty_table(documents, ranks):
    assert byte_pairs.encode(documents("x").limit(0), ranks).count() == 0


def traced_peak(run):
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_hashing_and_encoding_many_words(ranks):
    words = pa.array([f"word{i}" for i in range(400_000)])
    hashes, peak = traced_peak(lambda: byte_pairs.word_hashes(words))
    assert len(np.unique(hashes)) == len(words)
    assert hashes[-1] == byte_pairs.word_hashes(words[-1:])[0]
    assert peak < 40e6
    encoder = byte_pairs.encoding(ranks)
    ids, peak = traced_peak(lambda: byte_pairs.ids_of_words(words[:100_000], encoder))
    assert ids[-1].as_py() == encoder.encode_ordinary(" word99999") and len(ids) == 100_000
    assert peak < 8e6
