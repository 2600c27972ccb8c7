"""Keep one row per key: the first in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per value of ``keys`` (NULL keys form one group): the first row by ``order``.

    Written as ``row_number() = 1`` so Spark plans a partial window group limit
    before the shuffle: every map task already reduces each key, a hot key
    included, to one row, and the exchange carries at most one row per key
    per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
