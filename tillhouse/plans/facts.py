"""The sales fact: clean POS events and web orders, unified, deduplicated and
given the customer version valid at the time of sale.

Plan shape: two filtered scans feed a union; one shuffle by transaction id
deduplicates (a partial group limit runs before it); one join by customer id
attaches the version key. The fact is written partitioned by transaction
date and clustered by customer key and product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import greatest_first, is_one_of, money_sum
from tillhouse.operators.asof import as_of_lookup, frequent_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.merge import upsert
from tillhouse.plans import cleanse, dimensions
from tillhouse.run import Run
from tillhouse.schemas import DeclaredSchemaViolation
from tillhouse.tables import Inputs, Warehouse, new_version

UNIFIED_COLUMNS = [
    "txn_id", "customer_id", "product_id", "transaction_date", "quantity", "unit_price", "total_amount",
    "source_system", "tx_timestamp", "ingestion_timestamp",
]
FACT_COLUMNS = [
    "transaction_id", "customer_sk", "product_id", "transaction_date", "quantity", "unit_price", "total_amount",
    "source_system", "created_at",
]
FACT_TABLE = "fact_transactions"
DAILY_SUMMARY_TABLE = "daily_sales_summary"

# Dedup order among versions of one transaction id: latest load first, POS
# before e-commerce ('pos' > 'ecommerce'), then greatest values.
DEDUP_ORDER = (
    "ingestion_timestamp", "source_system", "tx_timestamp", "total_amount", "quantity", "unit_price",
    "customer_id", "product_id", "transaction_date",
)


def unify(orders_clean: DataFrame, pos_clean: DataFrame) -> DataFrame:
    """Clean orders and clean POS events in one transaction shape, tagged by source."""
    orders = orders_clean.select(
        F.col("order_id").alias("txn_id"),
        "customer_id",
        "product_id",
        F.col("order_date").alias("transaction_date"),
        "quantity",
        "unit_price",
        "total_amount",
        F.lit("ecommerce").alias("source_system"),
        F.col("timestamp").alias("tx_timestamp"),
        "ingestion_timestamp",
    )
    pos = pos_clean.select(
        F.col("transaction_id").alias("txn_id"),
        "customer_id",
        "product_id",
        "transaction_date",
        "quantity",
        "unit_price",
        F.col("amount").alias("total_amount"),
        F.lit("pos").alias("source_system"),
        F.col("timestamp").alias("tx_timestamp"),
        "ingestion_timestamp",
    )
    return orders.unionByName(pos)


def dedup_latest(unified: DataFrame) -> DataFrame:
    """One row per txn_id across both sources, the latest loaded version winning."""
    return latest_per_key(unified, ["txn_id"], greatest_first(DEDUP_ORDER)).select(UNIFIED_COLUMNS)


def point_in_time_lookup(deduped: DataFrame, dimension: DataFrame, hot: list | tuple = ()) -> DataFrame:
    """Each transaction with the key of the customer version valid at its time, or -1."""
    return as_of_lookup(deduped, dimension, "customer_id", "tx_timestamp", hot=hot)


def hot_customers(inputs: Inputs) -> list:
    """Customers that may carry at least 1% of staged sales, from a sample of the staging ids."""
    ids = inputs.pos_txn.select("customer_id").unionByName(inputs.web_orders.select("customer_id"))
    return frequent_keys(ids, "customer_id")


def to_fact(looked_up: DataFrame) -> DataFrame:
    return looked_up.select(
        F.col("txn_id").alias("transaction_id"),
        "customer_sk",
        "product_id",
        "transaction_date",
        "quantity",
        "unit_price",
        "total_amount",
        "source_system",
        F.col("tx_timestamp").alias("created_at"),
    )


def fact_of(unified: DataFrame, dimension: DataFrame) -> DataFrame:
    """The fact rows of unified transactions; customers frequent among them are salted in the lookup."""
    return to_fact(point_in_time_lookup(dedup_latest(unified), dimension, frequent_keys(unified, "customer_id")))


def clean_sources(inputs: Inputs, run: Run, pos: DataFrame | None = None, orders: DataFrame | None = None):
    pos = inputs.pos_txn if pos is None else pos
    orders = inputs.web_orders if orders is None else orders
    return cleanse.cleanse_orders(orders, run), cleanse.cleanse_pos(pos, run)


def unified_rows(inputs: Inputs, run: Run | None = None) -> DataFrame:
    return unify(*clean_sources(inputs, run or Run()))


def looked_up_rows(inputs: Inputs, dimension: DataFrame | None = None, run: Run | None = None) -> DataFrame:
    dim = dimension if dimension is not None else dimensions.build_customer_dimension(inputs.crm_exports)
    return point_in_time_lookup(dedup_latest(unified_rows(inputs, run)), dim, hot_customers(inputs))


def latest_sales(inputs: Inputs, run: Run | None = None) -> DataFrame:
    """The fact's rows with customer key -1 throughout, for what needs no customer: no dimension is joined."""
    return to_fact(dedup_latest(unified_rows(inputs, run)).withColumn("customer_sk", F.lit(-1).cast("bigint")))


def build_fact(inputs: Inputs, dimension: DataFrame | None = None, run: Run | None = None) -> DataFrame:
    """The deduplicated sales fact with point-in-time customer keys."""
    return to_fact(looked_up_rows(inputs, dimension, run))


def fact_between(
    inputs: Inputs, dimension: DataFrame, start: dt.datetime | None, end: dt.datetime | None, run: Run
) -> DataFrame:
    """The fact built from staging rows loaded in ``[start, end)`` only."""

    def window(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("ingestion_timestamp") >= F.lit(start).cast("timestamp"))
        if end is not None:
            cond = cond & (F.col("ingestion_timestamp") < F.lit(end).cast("timestamp"))
        return df.where(cond)

    orders_clean, pos_clean = clean_sources(inputs, run, window(inputs.pos_txn), window(inputs.web_orders))
    return fact_of(unify(orders_clean, pos_clean), dimension)


def daily_sales_summary(fact: DataFrame) -> DataFrame:
    """Revenue (returns reduce it) and fact rows per transaction date."""
    return fact.groupBy("transaction_date").agg(
        money_sum("total_amount").alias("daily_revenue"), F.count(F.lit(1)).alias("transaction_count")
    )


def require_transaction_ids(fact: DataFrame) -> None:
    """Fail before writing when a fact row has no transaction id (a declared NOT NULL)."""
    missing = fact.where(F.col("transaction_id").isNull()).limit(1).count()
    if missing:
        raise DeclaredSchemaViolation("fact rows without transaction_id; the fact is not written")


def write_fact(store: Warehouse, fact: DataFrame) -> DataFrame:
    """Replace the fact: one partition per transaction date, rows ordered by
    customer key and product inside each partition."""
    return store.replace(
        fact.select(FACT_COLUMNS), FACT_TABLE, partition_by="transaction_date",
        sort_within=("customer_sk", "product_id"),
    )


def refresh_daily_summary(store: Warehouse, dates: list | None = None) -> DataFrame:
    """Bring the stored daily summary up to date with the fact.

    With ``dates``, only their rows are computed again, from the fact's partitions of these dates.
    """
    fact = store.read(FACT_TABLE)
    if dates is None or not store.exists(DAILY_SUMMARY_TABLE):
        return store.replace(daily_sales_summary(fact), DAILY_SUMMARY_TABLE)
    changed = is_one_of("transaction_date", dates)
    kept = store.read(DAILY_SUMMARY_TABLE).where(~changed)
    return store.replace(kept.unionByName(daily_sales_summary(fact.where(changed))).coalesce(1), DAILY_SUMMARY_TABLE)


def merge_into_fact(store: Warehouse, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into the stored fact on transaction id.

    Only the date partitions that gain or lose a row are rewritten: those of
    the source rows and the old dates of the rows they replace (a correction
    can move a sale to another day, and its old partition must lose it even
    if it becomes empty). A stored daily summary gets new rows for these dates.
    """
    target = store.read(FACT_TABLE)
    source = source.select(FACT_COLUMNS)
    replaced = target.join(source.select("transaction_id").where(F.col("transaction_id").isNotNull()),
                           "transaction_id", "left_semi")
    touched = (
        source.select("transaction_date").unionByName(replaced.select("transaction_date")).distinct().collect()
    )
    dates = [r[0] for r in touched]  # one row per touched day: bounded by the calendar
    merged = upsert(target.where(is_one_of("transaction_date", dates)), source, "transaction_id")
    store.replace_partitions(merged, FACT_TABLE, "transaction_date", dates, sort_within=("customer_sk", "product_id"))
    if store.exists(DAILY_SUMMARY_TABLE):
        refresh_daily_summary(store, dates)
    return store.read(FACT_TABLE)


# ------------------------------------------------------------------ jobs

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def run_unify_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return unified_rows(Inputs(spark, tables))


def run_dedup_latest(spark: SparkSession, tables: str) -> DataFrame:
    return dedup_latest(unified_rows(Inputs(spark, tables)))


def run_point_in_time_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return looked_up_rows(Inputs(spark, tables))


def run_build_fact(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the fact and overwrite the fact table with it (a rerun gives the same table)."""
    store = warehouse or Warehouse.default(spark)
    write_fact(store, build_fact(Inputs(spark, tables)))
    return store.read(FACT_TABLE)


def run_write_partitioned_fact(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the fact partitioned by date and clustered by customer key and product; read it back."""
    return run_build_fact(spark, tables, warehouse)


def run_upsert_fact(
    spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the fact of rows loaded before ``cutoff``, then merge the fact of the rows
    loaded from ``cutoff`` into it. Customer keys use the dimension over all CRM rows."""
    store = warehouse or Warehouse.default(spark)
    inputs, run = Inputs(spark, tables), Run()
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    write_fact(store, fact_between(inputs, dim, None, cutoff, run))
    return merge_into_fact(store, fact_between(inputs, dim, cutoff, None, run))


# Ids of one day's transactions are broadcast up to this number, some tens of
# megabytes; above it the planner chooses the join.
MAX_BROADCAST_IDS = 1_000_000


def fact_of_day(inputs: Inputs, day: dt.date, run: Run | None = None) -> DataFrame:
    """The fact rows dated ``day``, from the transactions with a version on that day.

    All versions of these compete, as the latest one may have moved to another
    day; other transactions are left out before the shuffles.
    """
    rows = unified_rows(inputs, run)
    ids = rows.where(F.col("transaction_date") == F.lit(day)).select(F.col("txn_id").alias("_day_id")).distinct()
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    versions = rows.join(ids, F.col("txn_id").eqNullSafe(F.col("_day_id")), "left_semi")
    dimension = dimensions.build_customer_dimension(inputs.crm_exports)
    fact = to_fact(point_in_time_lookup(dedup_latest(versions), dimension, hot_customers(inputs)))
    return fact.where(F.col("transaction_date") == F.lit(day))


def load_one_day(store: Warehouse, fact: DataFrame, day: dt.date) -> DataFrame:
    """Rebuild only the fact partition of ``day``; other dates are untouched."""
    rows = fact.where(F.col("transaction_date") == F.lit(day))
    store.replace_partitions(rows.select(FACT_COLUMNS), FACT_TABLE, "transaction_date", [day],
                             sort_within=("customer_sk", "product_id"))
    if store.exists(DAILY_SUMMARY_TABLE):
        refresh_daily_summary(store, [day])
    return store.read(FACT_TABLE).where(F.col("transaction_date") == F.lit(day))


def run_load_one_day(
    spark: SparkSession, tables: str, run_date: dt.date = dt.date(2024, 12, 1), warehouse: Warehouse | None = None
) -> DataFrame:
    """Incremental daily load of the fact rows dated the day before ``run_date``."""
    store = warehouse or Warehouse.default(spark)
    day = run_date - dt.timedelta(days=1)
    return load_one_day(store, fact_of_day(Inputs(spark, tables), day), day)


def run_export_parquet(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Export the fact as Snappy-compressed Parquet files and read the export back.

    ``target`` is a new folder; by default one under the warehouse root."""
    store = Warehouse.default(spark)
    target = target or f"{store.root}/exports/fact_transactions/{new_version()}"
    build_fact(Inputs(spark, tables)).write.option("compression", "snappy").parquet(target)
    return spark.read.parquet(target)


def run_daily_sales_summary(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the fact and the daily summary table materialized from it."""
    store = warehouse or Warehouse.default(spark)
    run_build_fact(spark, tables, store)
    return refresh_daily_summary(store)
