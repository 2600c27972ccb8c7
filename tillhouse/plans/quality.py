"""Data-quality checks, reconciliation and monitoring reports.

Each check is a one-row aggregate over the built tables; ``run_checks``
unions them into one small report, so only four rows ever reach the Spark
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.plans import cleanse, dimensions, facts
from tillhouse.run import Run
from tillhouse.tables import Inputs, Warehouse


def duplicate_keys(fact: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Non-NULL key values held by more than one row, with their counts."""
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def check_unique(fact: DataFrame) -> DataFrame:
    """Number of duplicated transaction id values (a value on three rows counts once)."""
    return duplicate_keys(fact).agg(F.count(F.lit(1)).alias("failures"))


def check_foreign_key(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows whose customer key matches no dimension row (NULL and -1 included)."""
    # Fact rows are counted per key first, so the unresolved key -1 or a busy
    # customer is one row per task at the anti-join.
    per_key = fact.groupBy("customer_sk").agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_key.join(
        dimension.select("customer_sk").where(F.col("customer_sk").isNotNull()).distinct(),
        "customer_sk",
        "left_anti",
    )
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("failures"))


def check_not_null(fact: DataFrame) -> DataFrame:
    """Fact rows missing the amount or the event time (NaN is not missing)."""
    return fact.agg(
        F.count_if(F.col("total_amount").isNull() | F.col("created_at").isNull()).alias("failures")
    )


def check_validity_range(dimension: DataFrame) -> DataFrame:
    """Customer versions whose validity ends before it starts."""
    return dimension.agg(F.count_if(F.col("valid_to") < F.col("valid_from")).alias("failures"))


CHECK_NAMES = ("unique_transaction_id", "customer_foreign_key", "not_null_amount_time", "validity_range")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("test_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class ChecksFailed(RuntimeError):
    """Raised after all checks ran when at least one did not pass."""

    def __init__(self, report: list):
        self.report = report
        failed = [r["test_name"] for r in report if not r["passed"]]
        super().__init__(f"data quality checks failed: {', '.join(failed)}")


def check_report(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per check: test_name, failures, passed."""
    spark = fact.sparkSession
    rows = []
    checks = {
        "unique_transaction_id": lambda: check_unique(fact),
        "customer_foreign_key": lambda: check_foreign_key(fact, dimension),
        "not_null_amount_time": lambda: check_not_null(fact),
        "validity_range": lambda: check_validity_range(dimension),
    }
    for name in CHECK_NAMES:
        try:
            result = checks[name]().collect()  # a one-row aggregate
            failures = int(result[0][0]) if result and result[0][0] is not None else 0
            rows.append((name, failures, failures == 0))
        except Exception:  # a check that errors fails; the others still run
            rows.append((name, None, False))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def checks_or_raise(fact: DataFrame, dimension: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Run the four checks, then raise ``ChecksFailed`` if any did not pass."""
    report = check_report(fact, dimension)
    rows = [r.asDict() for r in report.collect()]
    if raise_on_failure and not all(r["passed"] for r in rows):
        raise ChecksFailed(rows)
    return report


def row_count_reconciliation(inputs: Inputs, run: Run | None = None) -> DataFrame:
    """Row counts of the raw, clean, quarantine, dimension and fact tables of one run."""
    run = run or Run()
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    tables = [
        ("stg_pos_transactions", inputs.pos_txn),
        ("stg_ecommerce_orders", inputs.web_orders),
        ("stg_crm_customers", inputs.crm_exports),
        ("stg_erp_inventory", inputs.erp_stock),
        ("stg_pos_transactions_clean", cleanse.cleanse_pos(inputs.pos_txn, run)),
        ("quarantine_pos_transactions", cleanse.quarantine_pos(inputs.pos_txn, run)),
        ("stg_ecommerce_orders_clean", cleanse.cleanse_orders(inputs.web_orders, run)),
        ("quarantine_ecommerce_orders", cleanse.quarantine_orders(inputs.web_orders, run)),
        ("dim_customers", dim),
        ("dim_product", dimensions.scd1_products(inputs.erp_stock, run)),
        ("fact_transactions", facts.latest_sales(inputs, run)),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quality_rates(inputs: Inputs, run_ts: dt.datetime, run: Run | None = None) -> DataFrame:
    """Quarantine rate, duplicate rate and freshness per source, with the breach flag.

    Each source is one pass over its staging rows: the validity predicate
    classifies rows while distinct clean ids are counted in the same
    aggregate.
    """
    now = F.lit(run_ts).cast("timestamp")

    def rates(label: str, staging: DataFrame, valid, id_col: str) -> DataFrame:
        clean = F.coalesce(valid, F.lit(False))
        agg = staging.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(~clean).alias("_quarantined"),
            F.count_if(clean).alias("_clean"),
            F.count_distinct(F.when(clean, F.col(id_col))).alias("_clean_ids"),
            F.max("ingestion_timestamp").alias("_latest"),
        )
        freshness = (F.unix_micros(now) - F.unix_micros("_latest")) / F.lit(3_600_000_000.0)
        return agg.select(
            F.lit(label).alias("source"),
            F.try_divide("_quarantined", "_rows").alias("quarantine_rate"),
            F.try_divide(F.col("_clean") - F.col("_clean_ids"), F.col("_clean")).alias("duplicate_rate"),
            freshness.alias("freshness_hours"),
        )

    out = rates("POS", inputs.pos_txn, cleanse.pos_valid(), "transaction_id").unionByName(
        rates("ECOMMERCE", inputs.web_orders, cleanse.order_valid(), "order_id")
    )
    breach = (
        (F.col("quarantine_rate") >= 0.01) | (F.col("duplicate_rate") > 0) | (F.col("freshness_hours") >= 2)
    )
    return out.withColumn("breach", F.coalesce(breach, F.lit(False)))


def declared_null_counts(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """NULLs in the declared NOT NULL columns of the customer dimension and the fact."""
    dim_counts = dimension.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("customer_sk", "customer_id", "valid_from", "is_current")]
    )
    fact_counts = fact.agg(F.count_if(F.col("transaction_id").isNull()).alias("transaction_id"))
    dim_rows = dim_counts.select(
        F.lit("dim_customers").alias("table_name"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                    for c in ("customer_sk", "customer_id", "valid_from", "is_current")
                ]
            )
        ).alias("_c"),
    ).select("table_name", "_c.column_name", "_c.null_rows")
    fact_rows = fact_counts.select(
        F.lit("fact_transactions").alias("table_name"),
        F.lit("transaction_id").alias("column_name"),
        F.col("transaction_id").alias("null_rows"),
    )
    return dim_rows.unionByName(fact_rows)


def blocked_tables(null_counts: DataFrame) -> list[str]:
    """Tables whose write is blocked by a declared NOT NULL violation."""
    rows = null_counts.where(F.col("null_rows") > 0).select("table_name").distinct().collect()
    return sorted(r[0] for r in rows)


def late_arrival_report(pos: DataFrame) -> DataFrame:
    """POS rows per event day and delay band between event time and load time."""
    delay_us = F.unix_micros("ingestion_timestamp") - F.unix_micros("timestamp")
    hour = 3_600_000_000
    band = (
        F.when(delay_us < 0, "early")
        .when(delay_us < 2 * hour, "on_time")
        .when(delay_us < 24 * hour, "late")
        .when(delay_us < 7 * 24 * hour, "day_late")
        .otherwise("very_late")
    )
    return (
        pos.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("event_date"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unresolved_customer_report(looked_up: DataFrame, dimension: DataFrame) -> DataFrame:
    """Facts with key -1 per source and cause: customer never in the dimension, or a sale
    before the customer's first version."""
    known = dimension.select("customer_id").distinct().withColumn("_known", F.lit(True))
    # Counted per (source, customer) before the join: a busy customer is one row per task.
    unresolved = (
        looked_up.where(F.col("customer_sk") == -1)
        .groupBy("source_system", "customer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    cause = F.when(F.col("_known").isNull(), "unknown_customer").otherwise("before_first_version")
    return (
        unresolved.join(known, "customer_id", "left")
        .groupBy("source_system", cause.alias("cause"))
        .agg(F.sum("_rows").cast("bigint").alias("facts"))
    )


# ------------------------------------------------------------------ jobs


def _fact_and_dimension(spark: SparkSession, tables: str):
    inputs = Inputs(spark, tables)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    return facts.build_fact(inputs, dim), dim


def run_check_unique(spark: SparkSession, tables: str) -> DataFrame:
    return check_unique(facts.latest_sales(Inputs(spark, tables)))


def run_check_foreign_key(spark: SparkSession, tables: str) -> DataFrame:
    return check_foreign_key(*_fact_and_dimension(spark, tables))


def run_check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    return check_not_null(facts.latest_sales(Inputs(spark, tables)))


def run_check_validity_range(spark: SparkSession, tables: str) -> DataFrame:
    return check_validity_range(dimensions.build_customer_dimension(Inputs(spark, tables).crm_exports))


def run_run_checks(
    spark: SparkSession, tables: str, raise_on_failure: bool = True, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the dimension (with the unknown member that unresolved
    facts point to) and the fact, then run the four checks on the stored
    tables, so each check is a scan rather than a rebuild; raise if any fails."""
    store = warehouse or Warehouse.default(spark)
    fact, dim = _fact_and_dimension(spark, tables)
    store.replace(dimensions.with_unknown_member(dim), dimensions.CUSTOMER_DIMENSION)
    facts.write_fact(store, fact)
    return checks_or_raise(
        store.read(facts.FACT_TABLE), store.read(dimensions.CUSTOMER_DIMENSION), raise_on_failure
    )


def run_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_keys(facts.latest_sales(Inputs(spark, tables)))


def run_row_count_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return row_count_reconciliation(Inputs(spark, tables))


def run_quality_rates(
    spark: SparkSession, tables: str, run_ts: dt.datetime = dt.datetime(2025, 3, 10)
) -> DataFrame:
    return quality_rates(Inputs(spark, tables), run_ts)


def run_check_declared_schema(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the customer dimension and the fact, each only if no declared NOT NULL column holds a NULL."""
    store = warehouse or Warehouse.default(spark)
    fact, dim = _fact_and_dimension(spark, tables)
    counts = declared_null_counts(dim, fact).persist()
    blocked = blocked_tables(counts)
    if dimensions.CUSTOMER_DIMENSION not in blocked:
        store.replace(dimensions.with_unknown_member(dim), dimensions.CUSTOMER_DIMENSION)
    if facts.FACT_TABLE not in blocked:
        facts.write_fact(store, fact)
    return counts


def run_late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    return late_arrival_report(Inputs(spark, tables).pos_txn)


def run_unresolved_customer_report(spark: SparkSession, tables: str) -> DataFrame:
    inputs = Inputs(spark, tables)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    return unresolved_customer_report(facts.looked_up_rows(inputs, dim), dim)
