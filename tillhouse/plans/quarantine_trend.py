"""Rejected staging rows per load day, for watching the health of the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.rules import first_reason, is_clean
from tillhouse.plans import cleanse
from tillhouse.tables import Inputs, Warehouse

TREND_TABLE = "quarantine_trend"
QUARANTINE_LIMIT = 0.01


def quarantine_trend(pos: DataFrame, orders: DataFrame, limit: float = QUARANTINE_LIMIT) -> DataFrame:
    """Rejected rows per load day, source and first reason, with their share of the day's rows.

    ``over_limit`` marks days on which all rejected rows of a source together
    reach ``limit``. Each source is scanned once; the windows see one row per
    day, source and reason.
    """

    def judged(staging: DataFrame, source: str, valid: Column, reasons: Sequence[tuple[str, Column]]) -> DataFrame:
        return staging.select(
            F.to_date("ingestion_timestamp").alias("load_date"),
            F.lit(source).alias("source"),
            F.when(~is_clean(valid), first_reason(reasons)).alias("rejection_reason"),
        )

    rows = judged(pos, "POS", cleanse.pos_valid(), cleanse.pos_reasons()).unionByName(
        judged(orders, "ECOMMERCE", cleanse.order_valid(), cleanse.order_reasons())
    )
    counts = rows.groupBy("load_date", "source", "rejection_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    day = Window.partitionBy("load_date", "source")
    rejected = F.sum(F.when(F.col("rejection_reason").isNotNull(), F.col("rejected_rows"))).over(day)
    return (
        counts.withColumn("loaded_rows", F.sum("rejected_rows").over(day))
        .withColumn("over_limit", rejected / F.col("loaded_rows") >= limit)
        .where(F.col("rejection_reason").isNotNull())
        .select(
            "load_date", "source", "rejection_reason", "rejected_rows", "loaded_rows",
            (F.col("rejected_rows") / F.col("loaded_rows")).alias("reject_rate"), "over_limit",
        )
    )


def run_quarantine_trend(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the stored trend table from both staging tables and return it."""
    store, inputs = warehouse or Warehouse.default(spark), Inputs(spark, tables)
    return store.replace(quarantine_trend(inputs.pos_txn, inputs.web_orders), TREND_TABLE)
