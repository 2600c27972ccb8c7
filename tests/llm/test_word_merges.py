"""Merging many words at once against the tokenizers library, word by word."""

import json
import os
import random
import re

import pyarrow as pa
import pytest

from tillhouse.llm import word_merges as M
from tillhouse.llm.word_encoding import open_tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class CountingTokenizer:
    """Passes everything on and remembers the words that the library had to encode."""

    def __init__(self, tokenizer):
        self.tokenizer, self.encoded = tokenizer, []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch(self, words, **options):
        self.encoded += words
        return self.tokenizer.encode_batch(words, **options)


def test_plain_words_are_merged_without_the_library(vocabulary):
    draw = random.Random(3)
    plain = [char for char in map(chr, range(0x21, 0xA000)) if re.match(M.PLAIN_WORD, char)]
    pieces = ["the", "ing", "'s", "'LL", "Don't", "über", "12", "½", "!?", "Это", "字", "<", "|>", "aaaa", "haha"]
    words = [f"{a}{char}{b}" for char in plain for a, b in [("", ""), ("a", "b")]]
    words += ["".join(draw.choices(pieces + plain[:300], k=draw.randint(1, 12))) for _ in range(20_000)] + ["x" * 5000, "字" * 3000]
    library = open_tokenizer(vocabulary)
    counting = CountingTokenizer(library)
    found = M.WordMerger(counting, M.tables(library))(pa.array(words)).to_pylist()
    assert not counting.encoded
    assert found == [own.ids for own in library.encode_batch(words, add_special_tokens=False)]


def test_other_words_keep_their_places(vocabulary):
    library = open_tokenizer(vocabulary)
    words = ["one", "a<|endoftext|>b", "", "<|EndOfText|>", "İ", "two", "é", "a\xa0b", "\x00", "한", "three"]
    expected = [own.ids for own in library.encode_batch(words, add_special_tokens=False)]
    merger = M.WordMerger(library, M.tables(library))
    assert merger(pa.array(words)).to_pylist() == expected
    assert merger(pa.array([], pa.string())).to_pylist() == []


@pytest.mark.parametrize("change", [{"normalizer": None}, {"model": {"merges": [["t", "h"], ["h", "e"], ["t", "he"]]}}])
def test_other_vocabularies_are_left_to_the_library(vocabulary, change):
    """The second one is made up: its token "the" is never reached, as "th" is merged first."""
    spec = json.loads(vocabulary)
    for name, value in change.items():
        spec[name] = spec[name] | value if value else value
    library = open_tokenizer(json.dumps(spec))
    assert M.tables(library) is None
    words = ["The", "there's", "über"]
    assert M.WordMerger(library, None)(pa.array(words)).to_pylist() == [own.ids for own in library.encode_batch(words, add_special_tokens=False)]
