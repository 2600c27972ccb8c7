"""Customer (type 2) and product (type 1) dimensions, and reports on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import greatest_first, null_safe_differs
from tillhouse.operators import history
from tillhouse.operators.latest import latest_per_key
from tillhouse.run import Run
from tillhouse.tables import Inputs, Warehouse, file_count, per_file

# Customer attributes whose changes open a new version.
TRACKED = ("first_name", "last_name", "email", "loyalty_status", "city", "country")
# Tie-break order among CRM rows of one (customer_id, updated_at) and one load time.
CRM_TIE_BREAK = ("loyalty_status", "city", "email", "first_name", "last_name", "country")

DIMENSION_COLUMNS = [
    "customer_sk", "customer_id", "first_name", "last_name", "email", "loyalty_status", "city", "country",
    "valid_from", "valid_to", "is_current",
]

CUSTOMER_DIMENSION = "dim_customers"
PRODUCT_DIMENSION = "dim_product"

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def crm_input(crm: DataFrame) -> DataFrame:
    """One CRM row per (customer_id, updated_at): the latest loaded, then the greatest values."""
    rows = crm.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    return latest_per_key(
        rows, ["customer_id", "updated_at"], greatest_first(["ingestion_timestamp", *CRM_TIE_BREAK])
    )


def build_customer_dimension(crm: DataFrame) -> DataFrame:
    """The full type 2 customer history from all CRM export rows.

    One shuffle by customer id serves both the per-(customer, time) dedup and
    the per-customer version windows: hash partitioning on the customer
    clusters every finer key too.
    """
    rows = crm.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull()).repartition("customer_id")
    return history.versions_from_rows(crm_input(rows), "customer_id", "updated_at", TRACKED).select(
        DIMENSION_COLUMNS
    )


def split_at(crm: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(existing dimension, batch)``: the history loaded before ``cutoff`` and the CRM
    input rows loaded at or after it."""
    cut = F.lit(cutoff).cast("timestamp")
    existing = build_customer_dimension(crm.where(F.col("ingestion_timestamp") < cut))
    batch = crm_input(crm).where(F.col("ingestion_timestamp") >= cut)
    return existing, batch


def detect_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    return history.detect_changes(existing, batch, "customer_id", "updated_at", TRACKED)


def expire(existing: DataFrame, batch: DataFrame) -> DataFrame:
    return history.expire_superseded(existing, batch, "customer_id", "updated_at", TRACKED)


def apply(existing: DataFrame, batch: DataFrame) -> DataFrame:
    return history.apply_batch(existing.select(DIMENSION_COLUMNS), batch, "customer_id", "updated_at", TRACKED)


def incremental_replay(crm: DataFrame) -> DataFrame:
    """The dimension after applying every export file in load order from empty.

    Files are ordered by the latest load time of their usable rows, then name;
    the order is a per-file aggregate joined back to the rows.
    """
    keyed = crm.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull()).repartition("customer_id")
    rows = crm_input(keyed)
    # One row per export file, broadcast (the file count is checked), so the
    # rows keep their customer partitioning.
    file_order = rows.groupBy("source_file").agg(F.max("ingestion_timestamp").alias("_file_loaded"))
    ordered = rows.join(per_file(file_order, file_count(crm, "source_file")), "source_file")
    return history.replay_batches(
        ordered, "customer_id", "updated_at", TRACKED, ["_file_loaded", "source_file"]
    ).select(DIMENSION_COLUMNS)


def with_unknown_member(dimension: DataFrame) -> DataFrame:
    """The dimension plus the member that unresolved facts (key -1) point to."""
    spark = dimension.sparkSession
    unknown = spark.createDataFrame(
        [(-1, "UNKNOWN", None, None, None, None, None, None, dt.datetime(1970, 1, 1), None, True)],
        dimension.select(DIMENSION_COLUMNS).schema,
    )
    return dimension.select(DIMENSION_COLUMNS).unionByName(unknown)


def scd1_products(erp: DataFrame, run: Run) -> DataFrame:
    """Current product attributes: the latest ERP row per product wins."""
    latest = latest_per_key(
        erp,
        ["product_id"],
        greatest_first(["last_updated", "store_id", "ingestion_timestamp", "price", "product_name"]),
    )
    # The winning row has the greatest last_updated of its product (NULL
    # lowest), so it also carries latest_update: no second aggregation.
    return latest.select(
        "product_id",
        "product_name",
        F.col("price").alias("current_price"),
        F.col("last_updated").alias("latest_update"),
        run.ts_col().alias("loaded_at"),
    )


def current_stock_levels(erp: DataFrame) -> DataFrame:
    """Latest known quantity, price and update time per (product, store)."""
    latest = latest_per_key(
        erp,
        ["product_id", "store_id"],
        greatest_first(["last_updated", "ingestion_timestamp", "quantity", "price"]),
    )
    return latest.select("product_id", "store_id", "quantity", "price", "last_updated")


def customer_history(dimension: DataFrame, customer_id: str) -> DataFrame:
    return dimension.where(F.col("customer_id") == customer_id).orderBy("valid_from")


def customers_as_of(dimension: DataFrame, as_of: dt.datetime) -> DataFrame:
    t = F.lit(as_of).cast("timestamp")
    return dimension.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def tier_transitions(dimension: DataFrame) -> DataFrame:
    """Distinct customers moving between loyalty tiers, per calendar quarter (UTC)."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    moves = dimension.select(
        "customer_id",
        "valid_from",
        F.lag("loyalty_status").over(w).alias("from_tier"),
        F.col("loyalty_status").alias("to_tier"),
        F.lag("valid_from").over(w).alias("_previous"),
    ).where(F.col("_previous").isNotNull() & ~F.col("from_tier").eqNullSafe(F.col("to_tier")))
    quarter = F.concat(F.year("valid_from").cast("string"), F.lit("-Q"), F.quarter("valid_from").cast("string"))
    return moves.groupBy(quarter.alias("quarter"), "from_tier", "to_tier").agg(
        F.count_distinct("customer_id").alias("customers")
    )


def dimension_drift(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Versions on which a full rebuild and an incrementally maintained dimension disagree.

    One row per (customer_id, valid_from) present in only one of them, or in
    both with different tracked values or end of validity: ``in_full``,
    ``in_incremental`` and ``differs``. A full outer join on the version key,
    which is unique, so no key is hot.
    """
    compared = ("valid_to", *TRACKED)
    f = full.select("customer_id", "valid_from", *[F.col(c).alias(f"_f_{c}") for c in compared],
                    F.lit(True).alias("_in_f"))
    i = incremental.select("customer_id", "valid_from", *[F.col(c).alias(f"_i_{c}") for c in compared],
                           F.lit(True).alias("_in_i"))
    joined = f.join(i, ["customer_id", "valid_from"], "full_outer")
    in_full = F.coalesce(F.col("_in_f"), F.lit(False))
    in_incremental = F.coalesce(F.col("_in_i"), F.lit(False))
    differs = in_full & in_incremental & null_safe_differs(
        [F.col(f"_f_{c}") for c in compared], [F.col(f"_i_{c}") for c in compared]
    )
    return joined.select(
        "customer_id",
        "valid_from",
        in_full.alias("in_full"),
        in_incremental.alias("in_incremental"),
        differs.alias("differs"),
    ).where(~F.col("in_full") | ~F.col("in_incremental") | F.col("differs"))


# ------------------------------------------------------------------ jobs


def run_build_customer_dimension(
    spark: SparkSession, tables: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the full history from all CRM rows and write it as the customer dimension."""
    store = warehouse or Warehouse.default(spark)
    return store.replace(build_customer_dimension(Inputs(spark, tables).crm_exports), CUSTOMER_DIMENSION)


def run_scd2_detect_changes(spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    existing, batch = split_at(Inputs(spark, tables).crm_exports, cutoff)
    return detect_changes(existing, batch)


def run_scd2_expire(spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    existing, batch = split_at(Inputs(spark, tables).crm_exports, cutoff)
    return expire(existing, batch)


def run_scd2_apply(
    spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the CRM rows loaded from ``cutoff`` on to the dimension built from the
    earlier ones, and replace the customer dimension with the result."""
    store = warehouse or Warehouse.default(spark)
    existing, batch = split_at(Inputs(spark, tables).crm_exports, cutoff)
    return store.replace(apply(existing, batch), CUSTOMER_DIMENSION)


def run_scd2_incremental_replay(spark: SparkSession, tables: str) -> DataFrame:
    return incremental_replay(Inputs(spark, tables).crm_exports)


def run_surrogate_key(spark: SparkSession, tables: str) -> DataFrame:
    dim = build_customer_dimension(Inputs(spark, tables).crm_exports)
    return dim.select("customer_id", "valid_from", "customer_sk")


def run_scd1_products(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the product dimension with the latest ERP state."""
    store = warehouse or Warehouse.default(spark)
    return store.replace(scd1_products(Inputs(spark, tables).erp_stock, Run()), PRODUCT_DIMENSION)


def run_customer_history(spark: SparkSession, tables: str, customer_id: str = "C000000000") -> DataFrame:
    return customer_history(build_customer_dimension(Inputs(spark, tables).crm_exports), customer_id)


def run_customers_as_of(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return customers_as_of(build_customer_dimension(Inputs(spark, tables).crm_exports), as_of)


def run_tier_transitions(spark: SparkSession, tables: str) -> DataFrame:
    return tier_transitions(build_customer_dimension(Inputs(spark, tables).crm_exports))


def run_current_stock_levels(spark: SparkSession, tables: str) -> DataFrame:
    return current_stock_levels(Inputs(spark, tables).erp_stock)


def run_customer_dimension_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the full history with the file-by-file replay of the same CRM rows."""
    crm = Inputs(spark, tables).crm_exports
    return dimension_drift(build_customer_dimension(crm), incremental_replay(crm))
