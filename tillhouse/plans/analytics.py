"""Sales questions over the analytics tables and the warehouse fact.

Money is summed exactly in cents (see ``money_sum``), so totals do not depend
on row order or partitioning. Every aggregation is a hash aggregate with
map-side partial aggregation, so a hot product, store or customer is reduced
in each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import greatest_first, money_sum, money_sum_decimal
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans import cleanse, dimensions, facts
from tillhouse.run import Run
from tillhouse.tables import Inputs, Warehouse


def _year_range(year: int):
    return F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))


def top_products(txns: DataFrame, year: int = 2024, n: int = 5) -> DataFrame:
    """Top ``n`` products of ``year`` by summed sale amount, with quantity sold."""
    lo, hi = _year_range(year)
    return (
        txns.where(F.col("sale_date").between(lo, hi))
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            money_sum("sale_amount").alias("total_sale_amount"),
        )
        .orderBy(F.desc_nulls_last("total_sale_amount"), F.asc_nulls_first("product_id"))
        .limit(n)
    )


def month_over_month(txns: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly totals of ``year`` with growth over the previous month that had sales."""
    lo, hi = _year_range(year)
    monthly = (
        txns.where(F.col("sale_date").between(lo, hi))
        .groupBy(F.trunc("sale_date", "month").alias("_month"))
        .agg(money_sum_decimal("sale_amount").alias("_total"))
    )
    # At most twelve rows reach this window, so one partition is fine.
    previous = F.lag("_total").over(Window.orderBy("_month"))
    growth = F.when(
        previous.isNotNull() & (previous != 0),
        F.round((F.col("_total") - previous) * 100 / previous, 2),
    )
    return monthly.select(
        F.date_format("_month", "yyyy-MM-01").alias("month"),
        F.col("_total").cast("double").alias("total_sale_amount"),
        growth.cast("double").alias("mom_percentage_growth"),
    ).orderBy("month")


def high_value_customers(
    txns: DataFrame, profiles: DataFrame, tier: str = "Gold", threshold: float = 100.0
) -> DataFrame:
    """Distinct active customers of ``tier`` with a non-return sale above ``threshold``."""
    # Distinct buyers first: a house account with many sales becomes one row per task.
    sales = txns.where(
        (F.col("is_return") == F.lit(False)) & (F.col("sale_amount") > F.lit(threshold))
    ).select("customer_id").distinct()
    members = profiles.where((F.col("loyalty_tier") == tier) & (F.col("is_active") == F.lit(True))).select(
        "customer_id"
    )
    # Semi-join: a customer with two profiles still counts once.
    qualifying = sales.join(members, "customer_id", "left_semi")
    return qualifying.agg(F.count_distinct("customer_id").alias("distinct_gold_customers"))


def dedup_transactions(txns: DataFrame) -> DataFrame:
    """The latest stored version of each analytics transaction."""
    order = greatest_first(
        ["ingestion_timestamp", "sale_amount", "quantity", "sale_date", "is_return", "customer_id", "product_id"]
    )
    return latest_per_key(txns, ["transaction_id"], order).select(txns.columns)


def customer_lifetime_value(profiles: DataFrame, txns: DataFrame) -> DataFrame:
    """Net all-time sales per profiled customer and country, returns subtracted."""
    signed = F.when(F.col("is_return") == F.lit(True), -F.col("sale_amount")).otherwise(F.col("sale_amount"))
    per_customer = (
        txns.select("customer_id", signed.alias("_signed"))
        .groupBy("customer_id")
        .agg(money_sum_decimal("_signed").alias("_net"))
    )
    # Pre-aggregating per customer before the join keeps the join one row per
    # customer; each profile row then receives the customer's total.
    joined = profiles.select("customer_id", "country").join(per_customer, "customer_id")
    return (
        joined.groupBy("customer_id", "country")
        .agg(F.sum("_net").cast("double").alias("clv_amount"))
        .orderBy(F.desc_nulls_last("clv_amount"), "customer_id", "country")
    )


def customers_over_spend(fact: DataFrame, dimension: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Customer versions whose summed fact amount exceeds ``threshold``."""
    spend = fact.groupBy("customer_sk").agg(money_sum("total_amount").alias("total_spend"))
    over = spend.where((F.col("total_spend") > threshold) & ~F.isnan("total_spend"))
    return over.join(dimension, "customer_sk").select(
        "customer_sk", "customer_id", "first_name", "last_name", "total_spend"
    )


def recent_transactions(fact: DataFrame, dimension: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows dated ``start`` to ``end`` with their customer version attached."""
    # Key -1 (unresolved customer) never matches a version: dropped before the shuffle.
    rows = fact.where(
        F.col("transaction_date").between(F.lit(start), F.lit(end)) & (F.col("customer_sk") != -1)
    )
    return rows.join(dimension.select("customer_sk", "customer_id", "loyalty_status"), "customer_sk").select(
        *facts.FACT_COLUMNS, "customer_id", "loyalty_status"
    )


def sales_by_tier_at_purchase(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sales per loyalty tier the customer held when buying."""
    # Facts are reduced per customer key before the join (exact cents and a
    # NaN flag carry the revenue), so no key is hot at the join.
    per_version = (
        fact.where(F.col("customer_sk") != -1)
        .groupBy("customer_sk")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            money_sum_decimal("total_amount").alias("_cents"),
            F.max(F.isnan("total_amount")).alias("_nan"),
        )
    )
    joined = per_version.join(dimension.select("customer_sk", "customer_id", "loyalty_status"), "customer_sk")
    revenue = F.when(F.max("_nan"), F.lit(float("nan"))).otherwise(F.sum("_cents").cast("double"))
    return joined.groupBy("loyalty_status").agg(
        F.sum("_rows").cast("bigint").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        revenue.alias("revenue"),
    )


STORE_DEDUP_ORDER = (
    "ingestion_timestamp", "timestamp", "amount", "quantity", "unit_price", "customer_id", "product_id",
    "transaction_date",
)


def store_daily_revenue(pos_clean: DataFrame) -> DataFrame:
    """Revenue, transactions and distinct customers per store and day, one row per transaction id."""
    latest = latest_per_key(pos_clean, ["transaction_id"], greatest_first(STORE_DEDUP_ORDER))
    return latest.groupBy("store_id", "transaction_date").agg(
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def store_basket_metrics(pos_clean: DataFrame) -> DataFrame:
    """Per store and day: sales transactions, items sold, average basket value and items per basket.

    One row per transaction id (latest version, as in ``store_daily_revenue``);
    sales are rows with a non-negative amount, returns are left out. Averages
    are exact decimal divisions rounded half away from zero.
    """
    latest = latest_per_key(pos_clean, ["transaction_id"], greatest_first(STORE_DEDUP_ORDER))
    sales = latest.where((F.col("amount") >= 0) & ~F.isnan("amount"))
    per_day = sales.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("quantity").alias("items"),
        money_sum_decimal("amount").alias("_value"),
    )
    return per_day.select(
        "store_id",
        "transaction_date",
        "baskets",
        F.col("items").cast("bigint").alias("items"),
        F.round(F.col("_value") / F.col("baskets"), 2).cast("double").alias("avg_basket_value"),
        F.round(F.col("items").cast("decimal(20,0)") / F.col("baskets"), 4).cast("double").alias("avg_items_per_basket"),
    )


def approx_daily_active_customers(looked_up: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per day (HyperLogLog++), with exact row counts."""
    return (
        looked_up.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def product_return_rates(fact: DataFrame) -> DataFrame:
    """Per product and month: quantity sold, quantity returned, and the share returned.

    Sales are fact rows with a non-negative amount, returns rows with a
    negative amount (till returns); NaN amounts count as neither. A plain
    aggregate, combined map-side, so a best-selling product is never hot.
    """
    amount = F.col("total_amount")
    sold = F.sum(F.when((amount >= 0) & ~F.isnan(amount), F.col("quantity")).otherwise(F.lit(0)))
    returned = F.sum(F.when(amount < 0, F.col("quantity")).otherwise(F.lit(0)))
    monthly = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("product_id", F.date_format(F.trunc("transaction_date", "month"), "yyyy-MM-01").alias("month"))
        .agg(sold.cast("bigint").alias("sold_quantity"), returned.cast("bigint").alias("returned_quantity"))
    )
    rate = F.when(F.col("sold_quantity") > 0, F.round(F.col("returned_quantity") / F.col("sold_quantity"), 6))
    return monthly.withColumn("return_rate", rate)


# ------------------------------------------------------------------ jobs


def run_top_products(spark: SparkSession, tables: str, year: int = 2024, n: int = 5) -> DataFrame:
    return top_products(Inputs(spark, tables).retail_txns, year, n)


def run_month_over_month(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return month_over_month(Inputs(spark, tables).retail_txns, year)


def run_high_value_customers(spark: SparkSession, tables: str) -> DataFrame:
    inputs = Inputs(spark, tables)
    return high_value_customers(inputs.retail_txns, inputs.member_profiles)


def run_dedup_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return dedup_transactions(Inputs(spark, tables).retail_txns)


def run_customer_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    inputs = Inputs(spark, tables)
    return customer_lifetime_value(inputs.member_profiles, inputs.retail_txns)


def _fact_and_dimension(spark: SparkSession, tables: str):
    inputs = Inputs(spark, tables)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    return facts.build_fact(inputs, dim), dim


def run_customers_over_spend(spark: SparkSession, tables: str, threshold: float = 1000.0) -> DataFrame:
    fact, dim = _fact_and_dimension(spark, tables)
    return customers_over_spend(fact, dim, threshold)


def run_recent_transactions(
    spark: SparkSession,
    tables: str,
    start: dt.date = dt.date(2024, 12, 1),
    end: dt.date = dt.date(2024, 12, 31),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Read the range's date partitions of the stored fact; without one, build the fact and filter it."""
    store = warehouse or Warehouse.default(spark)
    fact, dim = _fact_and_dimension(spark, tables)
    stored = store.read(facts.FACT_TABLE) if store.exists(facts.FACT_TABLE) else fact
    return recent_transactions(stored, dim, start, end)


def run_sales_by_tier_at_purchase(spark: SparkSession, tables: str) -> DataFrame:
    fact, dim = _fact_and_dimension(spark, tables)
    return sales_by_tier_at_purchase(fact, dim)


def run_store_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return store_daily_revenue(cleanse.cleanse_pos(Inputs(spark, tables).pos_txn, Run()))


def run_approx_daily_active_customers(spark: SparkSession, tables: str) -> DataFrame:
    return approx_daily_active_customers(facts.dedup_latest(facts.unified_rows(Inputs(spark, tables))))


def run_product_return_rates(spark: SparkSession, tables: str) -> DataFrame:
    return product_return_rates(_fact_and_dimension(spark, tables)[0])


def run_store_basket_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return store_basket_metrics(cleanse.cleanse_pos(Inputs(spark, tables).pos_txn, Run()))
