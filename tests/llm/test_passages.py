"""Passage removal against a plain implementation that keeps every window in a dictionary."""

import random
import re

from tillhouse.llm.passages import drop_repeated_passages


def expected(rows, size=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_texts(seed, vocabulary=60):
    draw = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(vocabulary)]
    passages = [[draw.choice(words) for _ in range(draw.randint(15, 60))] for _ in range(6)]
    texts = [None, "", "  \n ", "one", "the " * 70, "a " + "the " * 19 + "b", "a " + "the " * 19 + "c", "a b " * 30]
    for _ in range(60):
        parts = [[draw.choice(words) for _ in range(draw.randint(0, 40))] if draw.random() < 0.5 else draw.choice(passages) for _ in range(4)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(w for part in parts for w in part))
    return texts + texts[:20]


def test_equals_plain_search(spark, documents):
    texts = made_up_texts(3)
    rows = list(enumerate(texts, 1))
    found = drop_repeated_passages(documents(*texts), block_bytes=3000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected(rows)


def test_empty_table_and_null_ids(spark, documents):
    assert drop_repeated_passages(documents("x").limit(0)).count() == 0
    text = " ".join(f"n{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (7, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_passages(docs).collect()} == {None: 25, 7: 0}
