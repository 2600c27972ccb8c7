"""Encoding by lexicon against encoding each text as a whole, and the lexicon by itself."""

import os
import random

import pyarrow as pa
import pytest

from tillhouse.llm import word_encoding as W
from tillhouse.llm.lexicon import Lexicon, minimal_states, write_lexicon


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def made_up_texts():
    draw = random.Random(8)
    pieces = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "a", "Don't", "'S", "Über", "12", "½", "!?", "字", "\U0001f600",
              "é", "́", "\x00", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "İ", "Σ", "ẞ", "한"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 30))) for _ in range(600)]
    return texts + [None, "", " ", "\n", "x" * 5000, "the cat " * 3000]


@pytest.mark.parametrize("words", [None, [], ["the", "a"]])
def test_equals_whole_texts(monkeypatch, documents, vocabulary, words):
    monkeypatch.setattr(W, "SLICE_BYTES", 3000)
    texts = made_up_texts()
    found = {row.doc_id: row for row in W.decode(W.encode(documents(*texts), vocabulary, words), vocabulary).collect()}
    library = W.open_tokenizer(vocabulary)
    for i, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids, repr(text)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert len(found) == len(texts)


def test_repeated_rows_null_ids_and_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([(None, "one", 1), (3, "two", 2), (3, "two", 2)], "doc_id long, text string, ids int")
    assert sorted(str(row.doc_id) for row in W.encode(docs, vocabulary).collect()) == ["3", "3", "None"]
    assert W.decode(W.encode(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_most_frequent_words_of_all_rows(documents):
    docs = documents("b a\na", "a b", None, "c d " + "x" * 65)
    assert [sorted(W.frequent_words(docs, limit)) for limit in (0, 1, 2, 3, 4)] == [[], ["a"], ["a", "b"], ["a", "b"], ["a", "b", "c", "d"]]


def test_lexicon_gives_each_word_its_list(tmp_path):
    draw = random.Random(2)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(0, 6))) for _ in range(400)})
    path = str(tmp_path / "lexicon")
    known = words[::2]
    write_lexicon(path, {word: [i] * (i % 3) for i, word in enumerate(known)})
    lexicon = Lexicon(path)
    ranks = lexicon.ranks(pa.array(words)).tolist()
    assert ranks == [i // 2 if i % 2 == 0 else -1 for i in range(len(words))]
    assert lexicon.lists.to_pylist() == [[i] * (i % 3) for i in range(len(known))]


def test_lexicon_shares_endings():
    words = sorted(f"{start}{end}".encode() for start in ("walk", "talk", "jump") for end in ("", "s", "ed", "ing"))
    assert len(minimal_states(words)) == 12
