"""Customer keys of stored sales, put right after late customer exports changed the history.

The old and the new history are compared as stretches of time. Only where their
versions differ are sales looked up again, and only the dates of facts whose key
changes are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_one_of
from tillhouse.operators.asof import as_of_lookup, frequent_keys
from tillhouse.plans import dimensions, facts
from tillhouse.run import Run
from tillhouse.tables import Inputs, Warehouse

REPAIRS_TABLE = "repaired_customer_keys"
CUTOFF = dt.datetime(2024, 5, 8)
CHANGED = ("old_valid_from", "new_valid_from", "old_customer_sk", "new_customer_sk")


def changed_stretches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stretches of a customer's time (valid_from to valid_to) in which the two histories have versions that start differently."""

    def bounds(history: DataFrame, side: str) -> DataFrame:
        version = F.struct(F.col("valid_from").alias("start"), F.col("customer_sk").alias("key"))
        none = F.struct(F.lit(None).cast("timestamp").alias("start"), F.lit(-1).cast("bigint").alias("key"))
        starts = history.select("customer_id", F.col("valid_from").alias("at"), version.alias(side))
        ends = history.where("valid_to is not null").select("customer_id", F.col("valid_to").alias("at"), none.alias(side))
        return starts.unionByName(ends)

    both = bounds(old, "old").unionByName(bounds(new, "new"), allowMissingColumns=True)
    # Where one version ends and the next starts, the start is greater than the missing one.
    both = both.groupBy("customer_id", "at").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    in_time = Window.partitionBy("customer_id").orderBy("at")
    state = both.select(
        "customer_id",
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
        *[F.last(side, ignorenulls=True).over(in_time).alias(side) for side in ("old", "new")],
    )
    return state.where(~F.col("old.start").eqNullSafe(F.col("new.start"))).select(
        "customer_id", "valid_from", "valid_to",
        F.col("old.start").alias("old_valid_from"), F.col("new.start").alias("new_valid_from"),
        F.coalesce("old.key", F.lit(-1)).alias("old_customer_sk"), F.coalesce("new.key", F.lit(-1)).alias("new_customer_sk"),
    )


def changed_keys(sales: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """The deduplicated ``sales`` whose customer version starts differently in the new history."""
    stretches = changed_stretches(old, new).withColumn("changed", F.lit(True))
    hot = frequent_keys(sales, "customer_id")
    found = as_of_lookup(sales, stretches, "customer_id", "tx_timestamp", take=(*CHANGED, "changed"), default={}, hot=hot)
    return found.where("changed").select(F.col("txn_id").alias("transaction_id"), "customer_id", *CHANGED, "transaction_date")


def store_keys(store: Warehouse, changes: DataFrame) -> list:
    """Give the stored facts their new keys; return the dates rewritten, none if all facts have them already."""
    fact = store.read(facts.FACT_TABLE)
    keys = changes.select(F.col("transaction_id").alias("_id"), F.col("transaction_date").alias("_date"), "new_customer_sk")
    same = F.col("transaction_id").eqNullSafe(F.col("_id")) & F.col("transaction_date").eqNullSafe(F.col("_date"))
    stale = fact.join(keys, same).where("customer_sk <> new_customer_sk")
    dates = [r[0] for r in stale.select("transaction_date").distinct().collect()]  # one row per touched day
    if dates:
        repaired = fact.where(is_one_of("transaction_date", dates)).join(keys, same, "left").withColumn("customer_sk", F.coalesce("new_customer_sk", "customer_sk"))
        store.replace_partitions(repaired.select(fact.columns), facts.FACT_TABLE, "transaction_date", dates, sort_within=("customer_sk", "product_id"))
    return dates


def run_repair_customer_keys(spark: SparkSession, tables: str, cutoff: dt.datetime = CUTOFF, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the fact as loaded before ``cutoff``, then repair its keys with all customer exports; return the changes."""
    store, inputs, run = warehouse or Warehouse.default(spark), Inputs(spark, tables), Run()
    before = F.col("ingestion_timestamp") < F.lit(cutoff)
    old = dimensions.build_customer_dimension(inputs.crm_exports.where(before))
    new = dimensions.build_customer_dimension(inputs.crm_exports)
    sales = facts.dedup_latest(facts.unify(*facts.clean_sources(inputs, run, inputs.pos_txn.where(before), inputs.web_orders.where(before))))
    facts.write_fact(store, facts.to_fact(facts.point_in_time_lookup(sales, old, facts.hot_customers(inputs))))
    changes = store.replace(changed_keys(sales, old, new), REPAIRS_TABLE)
    store_keys(store, changes)
    return changes.drop("transaction_date")
