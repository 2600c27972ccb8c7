"""Type 2 history: versions of an entity from dated snapshots of its attributes.

Rows are ``(key, ts, tracked...)`` with one row per ``(key, ts)``. A row
starts a new version when it is the entity's first or when a tracked value
differs from the previous row (NULL equals NULL and differs from any value).
A version is valid from its row's ``ts`` until the next version starts;
the last one is current.

All work is partitioned by the entity key. An entity's rows are bounded by
the number of snapshots that mention it (one per export), not by data
volume, so per-key windows stay small even for the busiest customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.columns import null_safe_differs, version_key


def versions_from_rows(
    rows: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    sk: str = "customer_sk",
) -> DataFrame:
    """Versions ``(sk, key, tracked..., valid_from, valid_to, is_current)``."""
    w = Window.partitionBy(key).orderBy(ts)
    changed = F.lag(ts).over(w).isNull() | null_safe_differs(
        [F.lag(c).over(w) for c in tracked], [F.col(c) for c in tracked]
    )
    starts = rows.select(key, ts, *tracked).withColumn("_starts", changed).where("_starts")
    # Same partitioning and order as above: no second shuffle or sort.
    versions = starts.withColumn("valid_to", F.lead(ts).over(w))
    return versions.select(
        version_key(key, ts).alias(sk),
        F.col(key),
        *[F.col(c) for c in tracked],
        F.col(ts).alias("valid_from"),
        F.col("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def _current(existing: DataFrame) -> DataFrame:
    return existing.where(F.col("valid_to").isNull())


def eligible_batch_rows(existing: DataFrame, batch: DataFrame, key: str, ts: str) -> DataFrame:
    """Batch rows newer than the entity's current version (all rows of new entities)."""
    current_from = _current(existing).select(F.col(key), F.col("valid_from").alias("_current_from"))
    joined = batch.join(current_from, key, "left")
    return joined.where(F.col("_current_from").isNull() | (F.col(ts) > F.col("_current_from"))).drop(
        "_current_from"
    )


def detect_changes(
    existing: DataFrame, batch: DataFrame, key: str, ts: str, tracked: Sequence[str]
) -> DataFrame:
    """Batch rows that are new entities (``NEW``) or differ from the current version (``CHANGED``).

    Stale rows (not after the current version's start) and rows equal to the
    current version are left out. Each row is compared with the existing
    current version, not with other batch rows.
    """
    current = _current(existing).select(
        F.col(key),
        F.col("valid_from").alias("_current_from"),
        *[F.col(c).alias(f"_current_{c}") for c in tracked],
    )
    joined = batch.join(current, key, "left").where(
        F.col("_current_from").isNull() | (F.col(ts) > F.col("_current_from"))
    )
    differs = null_safe_differs([F.col(c) for c in tracked], [F.col(f"_current_{c}") for c in tracked])
    change_type = F.when(F.col("_current_from").isNull(), F.lit("NEW")).when(differs, F.lit("CHANGED"))
    return (
        joined.withColumn("change_type", change_type)
        .where(F.col("change_type").isNotNull())
        .select(key, ts, "change_type", *tracked)
    )


def expire_superseded(
    existing: DataFrame, batch: DataFrame, key: str, ts: str, tracked: Sequence[str]
) -> DataFrame:
    """Current versions a batch changes, closed at the earliest change."""
    changes = (
        detect_changes(existing, batch, key, ts, tracked)
        .where(F.col("change_type") == "CHANGED")
        .groupBy(key)
        .agg(F.min(ts).alias("valid_to"))
    )
    return _current(existing).select(key, "valid_from").join(changes, key).select(
        key, "valid_from", "valid_to", F.lit(False).alias("is_current")
    )


def apply_batch(
    existing: DataFrame,
    batch: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    sk: str = "customer_sk",
) -> DataFrame:
    """The dimension after applying ``batch`` to ``existing``.

    Closed versions are kept as they are. For each entity the batch touches,
    its current version followed by its newer batch rows is turned into
    versions again; untouched current versions pass through unchanged.
    Rerunning with the same batch changes nothing.
    """
    columns = existing.columns
    closed = existing.where(F.col("valid_to").isNotNull())
    current = _current(existing)
    eligible = eligible_batch_rows(existing, batch, key, ts).select(key, ts, *tracked)
    touched_keys = eligible.select(key).distinct()
    untouched = current.join(touched_keys, key, "left_anti")
    touched = current.join(touched_keys, key, "left_semi").select(
        F.col(key), F.col("valid_from").alias(ts), *tracked
    )
    rebuilt = versions_from_rows(touched.unionByName(eligible), key, ts, tracked, sk)
    return closed.select(columns).unionByName(untouched.select(columns)).unionByName(rebuilt.select(columns))


def replay_batches(
    rows: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    batch_order: Sequence[str],
    sk: str = "customer_sk",
) -> DataFrame:
    """Apply batches one after another, from an empty dimension, in one pass.

    ``rows`` carries ``batch_order`` columns that order the batches. For each
    entity its rows are folded in (batch, ts) order: a row is applied when it
    is after the current version's start, and starts a version when its
    tracked values differ from the current version's. This equals applying
    the batches in sequence with ``apply_batch``, so a late batch cannot
    rewrite later history. The fold runs per entity over an array bounded by
    the number of batches that mention it.
    """
    value_type = T.StructType([rows.schema[c] for c in tracked])
    value_type = T.StructType([T.StructField(f.name, f.dataType) for f in value_type.fields])
    start_type = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("vals", value_type)])
    per_key = rows.groupBy(key).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    *[F.col(c).alias(f"_o{i}") for i, c in enumerate(batch_order)],
                    F.col(ts).alias("ts"),
                    F.struct(*[F.col(c) for c in tracked]).alias("vals"),
                )
            )
        ).alias("_rows")
    )
    init = F.struct(
        F.lit(None).cast(T.TimestampType()).alias("cur_from"),
        F.lit(None).cast(value_type).alias("cur_vals"),
        F.array().cast(T.ArrayType(start_type)).alias("starts"),
    )

    def step(acc: Column, row: Column) -> Column:
        first = acc["cur_from"].isNull()
        newer = first | (row["ts"] > acc["cur_from"])
        differs = first | null_safe_differs(
            [row["vals"][c] for c in tracked], [acc["cur_vals"][c] for c in tracked]
        )
        started = F.struct(
            row["ts"].alias("cur_from"),
            row["vals"].alias("cur_vals"),
            F.concat(acc["starts"], F.array(F.struct(row["ts"].alias("ts"), row["vals"].alias("vals")))).alias(
                "starts"
            ),
        )
        return F.when(newer & differs, started).otherwise(acc)

    folded = per_key.select(key, F.aggregate("_rows", init, step)["starts"].alias("_starts"))
    exploded = folded.select(key, F.posexplode("_starts").alias("_pos", "_start"), "_starts")
    versions = exploded.select(
        F.col(key),
        F.col("_start.ts").alias("valid_from"),
        F.try_element_at("_starts", F.col("_pos") + 2)["ts"].alias("valid_to"),
        *[F.col("_start.vals")[c].alias(c) for c in tracked],
    )
    return versions.select(
        version_key(key, "valid_from").alias(sk),
        key,
        *tracked,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
