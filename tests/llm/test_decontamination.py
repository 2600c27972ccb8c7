"""Benchmark search against a plain scan for every window."""

import random
import re

import pytest

from tillhouse.llm.decontamination import find_benchmark

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, size=13):
    out = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            for j in range(max(min(1, len(own)), len(own) - size + 1)):
                window = own[j : j + size]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item))
        out.append((len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("slice_bytes", [1 << 20, 150])
def test_equals_plain_scan(spark, documents, slice_bytes):
    draw = random.Random(2)
    words = ["the", "Of", "and", "É1", "x9", "naïve", "B", "to"]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(14, 30)))) for i in range(12)]
    items += [(50, "rare phrase"), (51, None), (52, "..."), (53, items[0][1]), (54, "the the"), (None, "of and to b")]
    texts = [None, "", "--", "the the the", "a rare, PHRASE"]
    for _ in range(80):
        parts = [" ".join(draw.choices(words + ["other", "more"], k=draw.randint(0, 20))), draw.choice(items)[1] or "", "tail of text"]
        texts.append(draw.choice([" ", ", ", "\n"]).join(parts))
    found = find_benchmark(documents(*texts), spark.createDataFrame(items, "item_id long, text string"), slice_bytes=slice_bytes).collect()
    got = {r.doc_id: (r.benchmark.n_words, sum(s.end - s.start for s in r.benchmark.spans), r.benchmark["items"]) for r in found}
    assert [got[i] for i in range(1, len(texts) + 1)] == expected(texts, items)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(documents("some text"), none).first().benchmark.n_words == 2
    assert find_benchmark(documents("x").limit(0), none).count() == 0
