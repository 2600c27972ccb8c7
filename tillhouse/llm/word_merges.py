"""Merges many words at once, with the ids that the tokenizers library gives them.

That library keeps texts and offsets of every token, which takes longer than the
merging itself. The tiktoken library keeps ids only, but merges any two neighbours
whose joined bytes are a token, in the order of the tokens' ranks, and knows no word
ends. So a newline after each piece stands for its end, and joins its last byte before
anything else. The results are the same as long as every token is what its own text is
encoded to: two neighbours that make up a token are then the two that its merge names.

``tables`` checks this, and that a vocabulary splits words the way that is known here.
Words of other vocabularies, in other scripts or with special tokens are left to the
tokenizers library.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models

END = "</w>"
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZER = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": PIECES}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]}
MODEL = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": END, "fuse_unk": False, "byte_fallback": False, "ignore_merges": False}
#: Latin, Cyrillic and Han characters that every version of Unicode composes, lower-cases (one to one) and classes alike.
PLAIN_WORD = "^[!-~\u00a1-\u012f\u0131-\u024f\u0400-\u0481\u048a-\u04ff\u4e00-\u9fa5]+$"

_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The character that stands for each byte in a byte-level vocabulary.
BYTE_OF = {chr(byte): byte for byte in _SHOWN} | {chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*_SHOWN}))}


def tables(tokenizer: Tokenizer) -> tuple[dict[bytes, int], np.ndarray] | None:
    """Ranks of the tokens' bytes and the id of each rank; None if this vocabulary needs the tokenizers library."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    if (spec["normalizer"], spec["pre_tokenizer"], spec["post_processor"]) != (NORMALIZER, SPLITTER, None) or {name: model.get(name) for name in MODEL} != MODEL:
        return None
    vocab, merges = model["vocab"], [tuple(pair) for pair in model["merges"]]
    inside, ending = models.BPE(vocab=vocab, merges=merges), tokenizer.model
    symbols = [*BYTE_OF, *(f"{char}{END}" for char in BYTE_OF)]
    merged = [a + b for a, b in merges]
    reached = all([token.value for token in (ending if text.endswith(END) else inside).tokenize(text.removesuffix(END))] == [text] for text in merged)
    if not reached or len({*merged}) < len(merged) or not vocab.keys() >= {*symbols}:
        return None
    ranks = {}
    for rank, text in enumerate([*symbols, *merged]):
        token = bytes(BYTE_OF[char] for char in text.removesuffix(END))
        if not {*token} & {*b" \n"}:  # no word holds these
            ranks[token + b"\n" * text.endswith(END)] = rank
    ranks[b" "] = len(symbols) + len(merged)
    return ranks, np.array([vocab[text] for text in [*symbols, *merged]], np.int32)


class WordMerger:
    def __init__(self, tokenizer: Tokenizer, known: tuple[dict[bytes, int], np.ndarray] | None) -> None:
        self.tokenizer, self.special = tokenizer, [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        if known:
            ranks, self.ids = known
            self.encoding = tiktoken.Encoding("words", pat_str=r"[^ \n]+\n| ", mergeable_ranks=ranks, special_tokens={})
        self.plain_word = PLAIN_WORD if known else "^$"

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. Words hold no ASCII white space."""
        plain = pc.match_substring_regex(words, self.plain_word)
        for special in self.special:
            plain = pc.and_not(plain, pc.match_substring(words, special, ignore_case=True))
        others = words.filter(pc.invert(plain)).to_pylist()
        encoded = self.tokenizer.encode_batch(others, add_special_tokens=False)
        lists = pa.concat_arrays([self.merge(words.filter(plain)), pa.array([own.ids for own in encoded], pa.list_(pa.int32()))])
        place = np.empty(len(words), np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
        return lists.take(pa.array(place))

    def merge(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        pieces = pc.replace_substring_regex(pc.utf8_lower(words), PIECES, "\\0\n")
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces), " ")[0].as_py()
        ranks = self.encoding.encode_to_numpy(text, disallowed_special=())
        between = ranks == len(self.ids)
        ends = np.flatnonzero(between) - np.arange(len(words) - 1)
        ids = self.ids[ranks[~between]]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends, len(ids)], pa.int32()), pa.array(ids))
