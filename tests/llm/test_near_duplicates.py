"""Near-duplicate groups against all pairs of full shingle sets."""

import random
import re

import pytest

from tillhouse.llm import near_duplicates as N


def expected(texts):
    sets = {}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(min(1, len(words)), len(words) - 4))}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in range(1, i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(own), root(i)) for i, own in sets.items()}


def made_up_texts(families, copies, seed=6):
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(5000)}"
    texts = [None, "", " \n", "one", "One", "two words", "two  WORDS", "x " * 300, "x " * 200]
    line = " ".join(word() for _ in range(12))
    for _ in range(families):
        base = [word() for _ in range(draw.randint(30, 200))]
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randint(0, 8)):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own) + draw.choice(["", "", f"\n{line}"]))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("families, copies, limits", [(60, 6, {}), (3, 120, {"NODE": 20, "TILE": 50})])
def test_equals_all_pairs(monkeypatch, documents, families, copies, limits):
    for name, value in limits.items():
        monkeypatch.setattr(N, name, value)
    texts = made_up_texts(families, copies)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in N.link_documents(documents(*texts)).collect()}
    assert found == expected(texts)


def test_repeated_rows_null_ids_and_empty_table(spark, documents):
    text = " ".join(f"n{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 3), (9, text + " end", 4), (5, "", 5)], "doc_id long, text string, size int")
    assert sorted(r["size"] for r in N.drop_near_duplicates(docs).collect()) == [1, 2, 3, 5]
    assert N.drop_near_duplicates(documents("x").limit(0)).count() == 0


def test_a_family_of_thousands_stays_linear(spark):
    """Rows to compare, after branching and tiling, per member of one family of near copies."""
    draw = random.Random(4)
    base = [f"w{draw.randrange(5000)}" for _ in range(100)]

    def copies(count):
        for i in range(count):
            own = list(base)
            for _ in range(3):
                own[draw.randrange(100)] = f"new{draw.randrange(10**6)}"
            yield i, " ".join(own)

    def compared(count):
        rows = spark.createDataFrame(list(copies(count)), "doc_id long, text string").mapInArrow(N.describe, N.DESCRIBED)
        nodes = N.grown_nodes(rows.withColumnRenamed("doc_id", "id")).cache()
        first = N.own_parts(nodes, "node", 1)
        links = first.groupBy("tile").applyInArrow(N.likely_links, "a bigint, b bigint")
        rest = N.outside_parts(N.with_core(nodes.where(nodes["size"] > N.TILE), "node", N.smallest_reachable(links)), "node")
        return (first.count() + rest.count()) / count

    assert compared(6000) < 1.3 * compared(1500)
