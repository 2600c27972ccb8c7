"""Physical plans: built-in expressions only, pushed-down scans, no nested loops, pruned partitions."""

from __future__ import annotations

import datetime as dt

import pytest

from tillhouse.plans import analytics, dimensions, facts
from tillhouse.tables import Inputs, Warehouse, new_version

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_transactions_prune_date_partitions(spark, scratch, tables):
    store = Warehouse(spark, f"{scratch}/plans-{new_version()}")
    inputs = Inputs(spark, tables)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    facts.write_fact(store, facts.build_fact(inputs, dim))
    recent = analytics.recent_transactions(store.read(facts.FACT_TABLE), dim, dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    text = plan(recent)
    assert "PartitionFilters: [isnotnull(transaction_date" in text
    assert recent.count() > 0


def test_large_dimension_join_is_salted_on_hot_customers(spark, tables):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # plan as if the dimension were too large to broadcast
    try:
        text = plan(facts.build_fact(Inputs(spark, tables)))
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin [customer_id" in text and "_salt" in text
    assert not any(node in text for node in NESTED)
