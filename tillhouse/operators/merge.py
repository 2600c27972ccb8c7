"""Merge (upsert) of new rows into an existing table on a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key matches no source row, plus every source row.

    NULL keys never match, so NULL-key rows are kept from both sides; a
    NULL-key target row exactly equal to a source row is the same row loaded
    again and is kept once, so rerunning a merge changes nothing. The
    anti-join is a hash or sort-merge join on the key.
    """
    source = source.select(target.columns)
    source_keys = source.select(key).where(F.col(key).isNotNull())
    kept = target.join(source_keys, key, "left_anti")
    kept_null = kept.where(F.col(key).isNull()).exceptAll(source.where(F.col(key).isNull()))
    return kept.where(F.col(key).isNotNull()).unionByName(kept_null).unionByName(source)

