"""Cleansing of the POS and e-commerce staging tables into clean and quarantine tables.

Each staging row is judged alone. The clean table keeps the rows that pass
every validity rule; the quarantine table keeps exactly the others, each with
the first rejection reason that applies, so clean plus quarantine is always
the whole input (repeats included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_blank, negative, non_negative
from tillhouse.operators.rules import clean_rows, quarantined_rows
from tillhouse.run import Run
from tillhouse.tables import Inputs, Warehouse

POS_CLEAN_COLUMNS = [
    "transaction_id", "store_id", "customer_id", "product_id", "transaction_date", "quantity",
    "unit_price", "amount", "event_type", "timestamp", "source_file", "ingestion_timestamp",
]
ORDER_CLEAN_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "total_amount",
    "payment_type", "timestamp", "source_file", "ingestion_timestamp",
]


def pos_valid() -> Column:
    """The nine POS validity rules."""
    c = F.col
    return (
        c("customer_id").isNotNull()
        & ~is_blank("store_id")
        & c("amount").isNotNull()
        & c("quantity").isNotNull()
        & c("unit_price").isNotNull()
        & ((c("event_type") == "return") | non_negative("amount"))
        & (c("quantity") > 0)
        & c("timestamp").isNotNull()
        & c("transaction_date").isNotNull()
    )


def pos_reasons() -> list[tuple[str, Column]]:
    """POS rejection reasons, first match wins."""
    c = F.col
    return [
        ("NULL_CUSTOMER_ID", c("customer_id").isNull()),
        ("EMPTY_STORE_ID", is_blank("store_id")),
        ("INVALID_AMOUNT", c("amount").isNull()),
        ("INVALID_QUANTITY", c("quantity").isNull()),
        ("NEGATIVE_PURCHASE_AMOUNT", c("event_type").isNotNull() & (c("event_type") != "return") & negative("amount")),
        ("INVALID_QUANTITY_RANGE", c("quantity") <= 0),
        ("NULL_TIMESTAMP", c("timestamp").isNull()),
        ("NULL_TRANSACTION_DATE", c("transaction_date").isNull()),
    ]


def order_valid() -> Column:
    """The seven e-commerce validity rules."""
    c = F.col
    return (
        c("customer_id").isNotNull()
        & c("order_id").isNotNull()
        & c("total_amount").isNotNull()
        & c("quantity").isNotNull()
        & non_negative("total_amount")
        & (c("quantity") > 0)
        & c("timestamp").isNotNull()
    )


def order_reasons() -> list[tuple[str, Column]]:
    """E-commerce rejection reasons, first match wins."""
    c = F.col
    return [
        ("NULL_CUSTOMER_ID", c("customer_id").isNull()),
        ("NULL_ORDER_ID", c("order_id").isNull()),
        ("INVALID_AMOUNT", c("total_amount").isNull()),
        ("NEGATIVE_AMOUNT", negative("total_amount")),
        ("INVALID_QUANTITY", c("quantity") <= 0),
        ("NULL_TIMESTAMP", c("timestamp").isNull()),
    ]


def cleanse_pos(staging: DataFrame, run: Run) -> DataFrame:
    """Clean POS rows: all staging columns but ``currency``, plus ``cleansed_at``."""
    return clean_rows(staging, pos_valid()).select(*POS_CLEAN_COLUMNS, run.ts_col().alias("cleansed_at"))


def quarantine_pos(staging: DataFrame, run: Run) -> DataFrame:
    """Rejected POS rows: all staging columns, ``rejection_reason`` and ``quarantined_at``."""
    return quarantined_rows(staging, pos_valid(), pos_reasons()).select(
        *staging.columns, "rejection_reason", run.ts_col().alias("quarantined_at")
    )


def cleanse_orders(staging: DataFrame, run: Run) -> DataFrame:
    """Clean orders: all staging columns but ``store_id``, plus ``cleansed_at``."""
    return clean_rows(staging, order_valid()).select(*ORDER_CLEAN_COLUMNS, run.ts_col().alias("cleansed_at"))


def quarantine_orders(staging: DataFrame, run: Run) -> DataFrame:
    """Rejected orders: all staging columns, ``rejection_reason`` and ``quarantined_at``."""
    return quarantined_rows(staging, order_valid(), order_reasons()).select(
        *staging.columns, "rejection_reason", run.ts_col().alias("quarantined_at")
    )


def quarantine_summary(q_pos: DataFrame, q_orders: DataFrame) -> DataFrame:
    """Rows per (source, rejection_reason) with the latest quarantine time, most frequent first."""
    both = q_pos.select(F.lit("POS").alias("source"), "rejection_reason", "quarantined_at").unionByName(
        q_orders.select(F.lit("ECOMMERCE").alias("source"), "rejection_reason", "quarantined_at")
    )
    return (
        both.groupBy("source", "rejection_reason")
        .agg(F.count(F.lit(1)).alias("record_count"), F.max("quarantined_at").alias("latest_occurrence"))
        .orderBy(F.desc("record_count"), "source", "rejection_reason")
    )


# Table names of the cleansing outputs in the warehouse.
POS_CLEAN_TABLE = "stg_pos_transactions_clean"
POS_QUARANTINE_TABLE = "quarantine_pos_transactions"
ORDERS_CLEAN_TABLE = "stg_ecommerce_orders_clean"
ORDERS_QUARANTINE_TABLE = "quarantine_ecommerce_orders"
SUMMARY_VIEW = "vw_quarantine_summary"


def _store(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.default(spark)


def run_cleanse_pos(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the clean POS table (a new version replacing the previous) and return it."""
    store = _store(spark, warehouse)
    return store.replace(cleanse_pos(Inputs(spark, tables).pos_txn, Run()), POS_CLEAN_TABLE)


def run_quarantine_pos(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the POS quarantine table (replacing the previous) and return it."""
    store = _store(spark, warehouse)
    return store.replace(quarantine_pos(Inputs(spark, tables).pos_txn, Run()), POS_QUARANTINE_TABLE)


def run_cleanse_orders(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the clean orders table (replacing the previous) and return it."""
    store = _store(spark, warehouse)
    return store.replace(cleanse_orders(Inputs(spark, tables).web_orders, Run()), ORDERS_CLEAN_TABLE)


def run_quarantine_orders(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the orders quarantine table (replacing the previous) and return it."""
    store = _store(spark, warehouse)
    return store.replace(quarantine_orders(Inputs(spark, tables).web_orders, Run()), ORDERS_QUARANTINE_TABLE)


def run_quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine both sources in one run and publish the summary as a temporary view."""
    inputs, run = Inputs(spark, tables), Run()
    summary = quarantine_summary(quarantine_pos(inputs.pos_txn, run), quarantine_orders(inputs.web_orders, run))
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    return summary
