"""Returned items compared with what their customers had bought before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans import facts
from tillhouse.tables import Inputs

ITEM = ["customer_id", "product_id"]


def unit_balances(sales: DataFrame) -> DataFrame:
    """Sales with the month and, within it, the balance of units bought less units returned: after the row,
    and at its lowest up to the row and before it. A row with a negative or NaN amount is a return."""
    amount, units = F.col("total_amount"), F.coalesce("quantity", F.lit(0)).cast("bigint")
    returned = F.coalesce((amount < 0) | F.isnan(amount), F.lit(False))
    rows = sales.where("product_id is not null").select(
        "txn_id", *ITEM, "tx_timestamp", "total_amount", units.alias("units"), returned.alias("returned"),
        F.coalesce(F.date_trunc("month", "tx_timestamp"), F.timestamp_micros(F.lit(-(1 << 55)))).alias("month"),
    )
    in_time = Window.partitionBy(*ITEM, "month").orderBy("tx_timestamp", "returned", "txn_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("balance", F.sum(F.when(F.col("returned"), -F.col("units")).otherwise(F.col("units"))).over(so_far))
    return rows.withColumn("lowest", F.min("balance").over(so_far)).withColumn("lowest_before", F.min("balance").over(before))


def earlier_months(balances: DataFrame) -> DataFrame:
    """For each month of a customer's product, the balance at its start and the lowest one until then, at most 0."""
    ends = F.struct("tx_timestamp", "returned", F.col("txn_id").isNotNull(), "txn_id")
    months = balances.groupBy(*ITEM, "month").agg(F.max_by("balance", ends).alias("change"), F.min("balance").alias("lowest"))
    before = Window.partitionBy(*ITEM).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("opening", F.coalesce(F.sum("change").over(before), F.lit(0)))
    lowest = F.least(F.lit(0), F.min(F.col("opening") + F.col("lowest")).over(before))
    return months.select(*[F.col(c).alias(f"_{c}") for c in (*ITEM, "month")], "opening", lowest.alias("lowest_opening"))


def match_returns(sales: DataFrame) -> DataFrame:
    """One row per return, with the units that earlier purchases of the customer cover and the refund for the others.

    Open units never fall below zero: what a return takes beyond them is unmatched,
    and a later purchase doesn't make up for it. So a return's unmatched units are
    those by which it lowers the least balance so far. Balances are summed up within
    months first, so that a house account's many sales of a product are no single task.
    """
    balances = unit_balances(sales)
    same_month = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*ITEM, "month")]
    returns = balances.where("returned").join(earlier_months(balances), same_month)
    least_before = F.least("lowest_opening", F.col("opening") + F.col("lowest_before"))
    unmatched = least_before - F.least("lowest_opening", F.col("opening") + F.col("lowest"))
    return returns.withColumn("unmatched_units", unmatched).select(
        F.col("txn_id").alias("transaction_id"),
        *ITEM,
        F.col("tx_timestamp").alias("returned_at"),
        F.col("units").alias("returned_units"),
        (F.col("units") - F.col("unmatched_units")).alias("matched_units"),
        "unmatched_units",
        F.try_divide(-F.col("total_amount") * F.col("unmatched_units"), F.col("units")).alias("unmatched_refund"),
    )


def run_match_returns(spark: SparkSession, tables: str) -> DataFrame:
    return match_returns(facts.dedup_latest(facts.unified_rows(Inputs(spark, tables))))
