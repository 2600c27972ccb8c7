"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.storage import cut

#: Links that one task joins up, about 16 MB.
LINKS = 1_000_000


def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars: each id with the smallest one that these links reach."""
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches if len(batch)]
    if not links:
        return
    a, b = (np.concatenate(ends) for ends in zip(*links))
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    least, before = np.arange(len(ids)), None
    while before is None or not np.array_equal(before, least):
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, before[a], low)
        np.minimum.at(least, before[b], low)
        least = least[least]
    linked = np.flatnonzero(least != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[least[linked]])], ["a", "b"])


def are_stars(links: DataFrame) -> bool:
    """Whether each id that hangs on a smaller one does so once, and nothing hangs on it."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up"))))
    ends = links.select(ends.alias("end")).select("end.*").groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return ends.where("up > 1 or up = 1 and least = 0").isEmpty()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of an edge (a, b): the smallest id that links reach from it.

    Each task first joins up the links that it holds, which settles small tables.
    Where components extend over several tasks, two star steps follow: every id hangs
    its larger, then its smaller neighbours on the smallest one it sees. Both repeat
    until nothing changes, and rounds grow with the logarithm of a component's size.
    """
    links = cut(edges.select("a", "b").where("a <> b"))
    while True:
        tasks = math.ceil(links.count() / LINKS)
        links = cut(links.coalesce(max(1, tasks)).mapInArrow(join_up, "a bigint, b bigint"))
        if tasks <= 1 or are_stars(links):
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        links = cut(small.where("a <> b").distinct())
