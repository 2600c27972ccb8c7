"""Substring removal against a dictionary of all 50-byte strings; merging of runs against sorting."""

import random
import tracemalloc

import numpy as np

from tillhouse.llm import suffix_runs
from tillhouse.llm.substrings import drop_repeated_strings, find_anchors, questions


def expected(texts, size=50):
    first, out = {}, {}
    data = [(text or "").encode() for text in texts]
    for i, own in enumerate(data, 1):
        for p in range(len(own) - size + 1):
            first.setdefault(own[p : p + size], i)
    for i, own in enumerate(data, 1):
        gone = bytearray(len(own))
        for p in range(len(own) - size + 1):
            if first[own[p : p + size]] < i:
                gone[p : p + size] = b"\1" * size
        spans = sum(1 for k in range(len(own)) if gone[k] and (not k or not gone[k - 1]))
        out[i] = (len(own), sum(gone), spans, bytes(c for c, g in zip(own, gone) if not g))
    return out


def made_up_texts(seed):
    draw = random.Random(seed)

    def words(n):
        return " ".join("".join(draw.choices("abeé", k=draw.randint(1, 6))) for _ in range(n))

    passages = [words(draw.randint(8, 60)) for _ in range(8)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 120, "ab" * 60, "ba" * 70, "\0" * 60, "\0" * 61]
    for _ in range(70):
        text = draw.choice([" ", "", "\n"]).join(draw.choice(passages) if draw.random() < 0.5 else words(draw.randint(0, 30)) for _ in range(4))
        if draw.random() < 0.4 and text:
            at = draw.randrange(len(text))
            text = text[:at] + "X" + text[at + 1 :]
        texts.append(text)
    return texts + texts[10:25]


def test_equals_plain_search(documents):
    texts = made_up_texts(9)
    found = drop_repeated_strings(documents(*texts), block_bytes=4000).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
    want = expected(texts)
    assert {i: got[i][:3] for i in want} == {i: want[i][:3] for i in want}
    assert got == want


def test_equals_plain_search_from_document_zero(documents):
    texts = [text for text in made_up_texts(4) if text]
    found = drop_repeated_strings(documents(*texts, first=0), block_bytes=4000).collect()
    assert {r.doc_id + 1: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected(texts)


def test_a_key_of_many_documents_is_sent_twice_at_most():
    data = np.random.default_rng(3).integers(97, 123, 50 * 400).astype(np.uint8)
    data.reshape(50, 400)[:, :200] = data[:200]
    anchors = find_anchors(data, np.arange(51) * 400)
    anchors.around[::2] = 0  # as for bytes that don't recur
    keys, ranks, own, later = questions(anchors, np.arange(50))
    assert np.unique(keys, return_counts=True)[1].max() == 2
    assert len(own) == len(later) == 3 * len(anchors.at)
    assert len(keys) == len(ranks) < len(own)


def test_merging_keeps_no_object_per_string():
    rows = np.random.default_rng(5).integers(0, 256, (40_000, 50)).astype(np.uint8)
    runs = [suffix_runs.front_coded(part[suffix_runs.sort_rows(part)]) for part in np.split(rows, 20)]
    tracemalloc.start()
    merged = suffix_runs.merge(runs)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(list(merged)) == len(rows)
    assert peak < 150 * len(rows)


def test_empty_table(documents):
    assert drop_repeated_strings(documents("x").limit(0)).count() == 0


def test_merging_runs_equals_sorting():
    draw = np.random.default_rng(1)
    for n_runs in (1, 2, 3, 7):
        runs = []
        for _ in range(n_runs):
            rows = draw.integers(0, 2, (int(draw.integers(1, 60)), 6)).astype(np.uint8)
            runs.append(rows[suffix_runs.sort_rows(rows)])
        cursor, merged = [0] * n_runs, []
        for run, shared in suffix_runs.merge([suffix_runs.front_coded(rows) for rows in runs]):
            merged.append(bytes(runs[run][cursor[run]]))
            cursor[run] += 1
            assert shared == next((k for k in range(6) if len(merged) < 2 or merged[-1][k] != merged[-2][k]), 6)
        assert merged == sorted(bytes(row) for rows in runs for row in rows)
