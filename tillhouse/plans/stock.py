"""Stock counts compared with what the tills sold between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import greatest_first
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans import analytics, cleanse
from tillhouse.run import Run
from tillhouse.tables import Inputs


def count_periods(erp: DataFrame) -> DataFrame:
    """The time between each two successive counts of a product in a store, with both quantities."""
    known = erp.dropna(subset=["product_id", "store_id", "quantity", "last_updated"])
    counts = latest_per_key(
        known, ["product_id", "store_id", "last_updated"], greatest_first(["ingestion_timestamp", "quantity"])
    )
    in_time = Window.partitionBy("product_id", "store_id").orderBy("last_updated")
    return counts.select(
        "product_id",
        "store_id",
        F.col("last_updated").alias("period_start"),
        F.lead("last_updated").over(in_time).alias("period_end"),
        F.col("quantity").alias("opening_quantity"),
        F.lead("quantity").over(in_time).alias("closing_quantity"),
    ).where(F.col("period_end").isNotNull())


def reconcile_stock(erp: DataFrame, pos_clean: DataFrame) -> DataFrame:
    """Units sold, returned and unexplained per period between two counts.

    A resent sale counts once. Positive unexplained units are surplus, negative
    ones are missing. The join is on product and store with the time range as a
    residual condition, so a sale meets one period at most.
    """
    order = greatest_first([*analytics.STORE_DEDUP_ORDER, "store_id", "event_type"])
    sales = latest_per_key(pos_clean, ["transaction_id"], order).select(
        F.col("product_id").alias("_product"),
        F.col("store_id").alias("_store"),
        F.col("timestamp").alias("_time"),
        F.col("quantity").alias("_units"),
        F.col("event_type").eqNullSafe("return").alias("_returned"),
    )
    periods = count_periods(erp)
    within = (
        (F.col("product_id") == F.col("_product"))
        & (F.col("store_id") == F.col("_store"))
        & (F.col("_time") >= F.col("period_start"))
        & (F.col("_time") < F.col("period_end"))
    )
    moved = periods.join(sales, within, "left").groupBy(periods.columns).agg(
        F.coalesce(F.sum(F.when(~F.col("_returned"), F.col("_units"))), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(F.when(F.col("_returned"), F.col("_units"))), F.lit(0)).alias("units_returned"),
    )
    expected = F.col("opening_quantity") - F.col("units_sold") + F.col("units_returned")
    return moved.select(
        "product_id", "store_id", "period_start", "period_end", "opening_quantity",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("units_returned").cast("bigint").alias("units_returned"),
        "closing_quantity",
        (F.col("closing_quantity") - expected).cast("bigint").alias("unexplained_units"),
    )


def run_reconcile_stock(spark: SparkSession, tables: str) -> DataFrame:
    inputs = Inputs(spark, tables)
    return reconcile_stock(inputs.erp_stock, cleanse.cleanse_pos(inputs.pos_txn, Run()))
