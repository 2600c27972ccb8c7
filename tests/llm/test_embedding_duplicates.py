"""Links and components of vectors against all pairs."""

import numpy as np

from tillhouse.llm.components import smallest_reachable
from tillhouse.llm.embedding_duplicates import link_vectors


def expected(rows, cosine):
    n, links = len(rows), {}
    unit = [None if label is None or v is None or not all(x is not None and np.isfinite(x) for x in v) or not any(v) else np.array(v) / np.linalg.norm(v) for _, label, v in rows]
    group = {r[0]: r[0] for r in rows}
    pairs = [(rows[i][0], rows[j][0]) for i in range(n) for j in range(i) if unit[i] is not None and unit[j] is not None and rows[i][1] == rows[j][1] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine]
    for a, b in pairs:
        links[a], links[b] = links.get(a, 0) + 1, links.get(b, 0) + 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {r[0]: (links.get(r[0], 0), group[r[0]]) for r in rows}


def test_equals_all_pairs(spark):
    draw = np.random.default_rng(3)
    seeds = draw.normal(size=(25, 6))
    rows = [(i, int(draw.integers(2)), (seeds[draw.integers(25)] + draw.normal(size=6) * draw.choice([0.02, 0.2, 0.4])).tolist()) for i in range(700)]
    rows += [(800 + i, 0, seeds[0].tolist()) for i in range(300)]
    rows += [(2001, None, [1.0] * 6), (2002, 1, None), (2003, 1, [0.0] * 6), (2004, 1, [float("nan")] * 6), (2005, 1, [None] * 6), (2006, 1, []), (2007, 1, [1.0, 2.0]), (2008, 1, [1.0, 2.0]), (2009, 5, [1e200] * 6), (2010, 5, [1e-200] * 6)]
    rows = [(i, k, v) for i, k, v in rows]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(frame, sample=200, centers=8, tile=90).collect()}
    want = expected([r for r in rows if r[0] < 2009], 0.93) | {2009: (1, 2009), 2010: (1, 2009)}
    assert found == want


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 300)] + [(500, 400)], "a long, b long")
    assert {r.id: r.component for r in smallest_reachable(edges).collect()} == {**{i: 1 for i in range(1, 301)}, 400: 400, 500: 400}
