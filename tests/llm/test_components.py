import random

import pytest

from tillhouse.llm import components


def search(edges):
    """Smallest reachable id by plain search."""
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for first in sorted(near):
        waiting = [first]
        while waiting:
            if (node := waiting.pop()) not in found:
                found[node] = first
                waiting += near[node]
    return found


@pytest.mark.parametrize("links_per_task", [1_000_000, 40])
def test_components_equal_plain_search(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS", links_per_task)
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5, i) for i in range(2000, 2030)]
    loose = [(draw.randrange(200), draw.randrange(200)) for _ in range(90)]
    edges = chain + star + loose + [(7, 7), (3, 4), (3, 4), (4, 3), (-9, 1030)]
    draw.shuffle(edges)
    got = components.smallest_reachable(spark.createDataFrame(edges, "a bigint, b bigint").repartition(6)).collect()
    assert len(got) == len({row.id for row in got})
    assert {row.id: row.component for row in got} == search(edges)


def test_no_links_no_components(spark):
    assert components.smallest_reachable(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).isEmpty()
