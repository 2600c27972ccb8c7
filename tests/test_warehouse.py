"""Warehouse runs: rerun safety, retention, reprocessing and a resumed nightly refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from tillhouse import schemas
from tillhouse.plans import cleanse, dimensions, facts, warehouse
from tillhouse.run import Run
from tillhouse.sources import ingest
from tillhouse.tables import Inputs, Warehouse, new_version


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_rebuild_reproduces_every_table(spark, scratch, tables):
    store = Warehouse(spark, f"{scratch}/wh-{new_version()}")
    inputs = Inputs(spark, tables)
    warehouse.build_warehouse(inputs, store, Run(ts=dt.datetime(2025, 2, 1)))
    names = [cleanse.POS_CLEAN_TABLE, cleanse.POS_QUARANTINE_TABLE, cleanse.ORDERS_CLEAN_TABLE,
             cleanse.ORDERS_QUARANTINE_TABLE, dimensions.CUSTOMER_DIMENSION, dimensions.PRODUCT_DIMENSION,
             facts.FACT_TABLE]
    first = {n: rows(store.read(n)) for n in names}
    warehouse.build_warehouse(inputs, store, Run(ts=dt.datetime(2025, 2, 1)))
    assert {n: rows(store.read(n)) for n in names} == first
    dim = store.read(dimensions.CUSTOMER_DIMENSION)
    unknown = dim.where(F.col("customer_sk") == -1).collect()
    assert len(unknown) == 1 and unknown[0].customer_id == "UNKNOWN" and unknown[0].is_current
    assert spark.table(cleanse.SUMMARY_VIEW).count() > 0
    assert store.read(warehouse.AUDIT_TABLE).select("pipeline_run_id").distinct().count() == 2


def test_build_refuses_null_transaction_ids(spark, scratch):
    store = Warehouse(spark, f"{scratch}/wh-{new_version()}")
    inputs = Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    with pytest.raises(schemas.DeclaredSchemaViolation):
        warehouse.build_warehouse(inputs, store)
    assert not store.exists(facts.FACT_TABLE) or store.read(facts.FACT_TABLE).count() == 0


def test_retention_counts_and_kept_rows(spark, scratch, tables):
    store = Warehouse(spark, f"{scratch}/wh-{new_version()}")
    inputs = Inputs(spark, tables)
    run_ts = dt.datetime(2025, 1, 15)
    report = {r.table_name: r for r in warehouse.apply_retention(inputs, store, run_ts).collect()}
    assert report["pos_txn"].rows_kept + report["pos_txn"].rows_removed == inputs.pos_txn.count()
    kept = store.read(ingest.POS_STAGING)
    assert kept.count() == report["pos_txn"].rows_kept
    assert kept.where(F.col("ingestion_timestamp") < F.lit(run_ts - dt.timedelta(days=7))).count() == 0
    q = store.read(cleanse.POS_QUARANTINE_TABLE)
    assert q.where(F.col("ingestion_timestamp") < F.lit(run_ts - dt.timedelta(days=90))).count() == 0


def test_reprocessed_rows_reach_the_fact(spark, scratch, tables):
    store = Warehouse(spark, f"{scratch}/wh-{new_version()}")
    warehouse.build_warehouse(Inputs(spark, tables), store)
    quarantined = store.read(cleanse.POS_QUARANTINE_TABLE)
    target = quarantined.where(
        (F.col("rejection_reason") == "NEGATIVE_PURCHASE_AMOUNT") & F.col("transaction_id").isNotNull()
    ).select("transaction_id").distinct().limit(3)
    # Corrections made up for the test: the negative purchases were returns.
    corrections = target.withColumn("event_type", F.lit("return"))
    ids = [r.transaction_id for r in target.collect()]
    summary = warehouse.reprocess_pos_quarantine(store, quarantined, corrections, Run()).collect()
    assert sum(r.now_clean for r in summary) >= len(ids)
    fact_ids = {r.transaction_id for r in store.read(facts.FACT_TABLE).where(F.col("transaction_id").isin(ids)).collect()}
    assert fact_ids == set(ids)
    assert store.read(cleanse.POS_QUARANTINE_TABLE).where(F.col("transaction_id").isin(ids)).count() == 0


def test_a_corrected_old_till_row_does_not_replace_a_newer_web_order(spark, scratch):
    store = Warehouse(spark, f"{scratch}/wh-{new_version()}")
    schemas.create_missing(store)
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2024, 1, 1)
    # One sale that both channels report, made up for the test.
    till = spark.createDataFrame(
        [("T1", "S1", "C1", "P1", old.date(), 1, 5.0, -5.0, "purchase", "USD", old, "pos/a.json", old, "NEGATIVE_PURCHASE_AMOUNT", old)],
        "transaction_id string, store_id string, customer_id string, product_id string, transaction_date date, quantity bigint, "
        "unit_price double, amount double, event_type string, currency string, timestamp timestamp, source_file string, "
        "ingestion_timestamp timestamp, rejection_reason string, quarantined_at timestamp")
    order = spark.createDataFrame(
        [("T1", "C1", "P1", new.date(), 1, 7.0, "ONLINE", 7.0, "credit_card", new, "ecommerce/a.json", new)],
        "order_id string, customer_id string, product_id string, order_date date, quantity bigint, unit_price double, "
        "store_id string, total_amount double, payment_type string, timestamp timestamp, source_file string, ingestion_timestamp timestamp")
    clean = store.replace(cleanse.cleanse_orders(order, Run()), cleanse.ORDERS_CLEAN_TABLE)
    pos = store.replace(cleanse.cleanse_pos(till.limit(0).drop("rejection_reason", "quarantined_at"), Run()), cleanse.POS_CLEAN_TABLE)
    versions = store.read(dimensions.CUSTOMER_DIMENSION)
    facts.write_fact(store, facts.fact_of(facts.unify(clean, pos), versions))
    corrections = spark.createDataFrame([("T1", "return")], "transaction_id string, event_type string")
    assert [r.now_clean for r in warehouse.reprocess_pos_quarantine(store, till, corrections, Run()).collect()] == [1]
    assert [(r.source_system, r.total_amount) for r in store.read(facts.FACT_TABLE).collect()] == [("ecommerce", 7.0)]


class Interrupted(RuntimeError):
    pass


def test_nightly_refresh_resumes_after_a_failure(spark, scratch, tables, monkeypatch):
    inputs = Inputs(spark, tables)
    run = Run()
    store = Warehouse(spark, f"{scratch}/nightly-{new_version()}")
    original = warehouse.NightlyRefresh._fact

    def failing(self):
        raise Interrupted("stopped before the fact step")

    monkeypatch.setattr(warehouse.NightlyRefresh, "_fact", failing)
    with pytest.raises(Interrupted):
        warehouse.NightlyRefresh(store, inputs, run).execute()
    assert warehouse.NightlyRefresh(store, inputs, run).finished() == {"ingest", "cleanse", "dimensions"}
    staged = store.read(ingest.POS_STAGING).count()

    monkeypatch.setattr(warehouse.NightlyRefresh, "_fact", original)
    # A new process knows the run's id only.
    audit = warehouse.NightlyRefresh(store, inputs, Run(run_id=run.run_id)).execute()
    assert audit.count() > 0
    assert store.read(ingest.POS_STAGING).count() == staged  # nothing ingested twice
    fact = store.read(facts.FACT_TABLE).where(F.col("transaction_id").isNotNull())
    assert fact.groupBy("transaction_id").count().where("count > 1").count() == 0
    # A first nightly run builds the same fact as a full build over the given
    # staging rows plus the landing files it ingested.
    def with_ingested(base, name):
        return base.unionByName(store.read(name), allowMissingColumns=True).select(base.columns)

    pos = with_ingested(inputs.pos_txn, ingest.POS_STAGING)
    crm = with_ingested(inputs.crm_exports, ingest.CRM_STAGING)
    orders = with_ingested(inputs.web_orders, ingest.ORDER_STAGING)
    orders_clean, pos_clean = facts.clean_sources(inputs, Run(), pos=pos, orders=orders)
    full = facts.to_fact(facts.point_in_time_lookup(
        facts.dedup_latest(facts.unify(orders_clean, pos_clean)), dimensions.build_customer_dimension(crm)
    )).where(F.col("transaction_id").isNotNull())
    assert rows(fact) == rows(full)


def test_nightly_products_keep_the_newest_price(spark, scratch):
    erp_ddl = ("product_id string, store_id string, product_name string, quantity bigint, price double, "
               "last_updated timestamp, source_file string, ingestion_timestamp timestamp")
    store = Warehouse(spark, f"{scratch}/products-{new_version()}")
    first = Run(ts=dt.datetime(2024, 6, 2))
    # Snapshot rows made up for the test.
    newer = spark.createDataFrame([("P1", "S1", "Tea", 5, 2.0, dt.datetime(2024, 6, 1), "erp/b.csv", dt.datetime(2024, 6, 1, 12))], erp_ddl)
    older = spark.createDataFrame([("P1", "S1", "Tea", 5, 1.0, dt.datetime(2024, 5, 1), "erp/a.csv", dt.datetime(2024, 6, 3, 12))], erp_ddl)

    class OnlyErp:
        def __init__(self, erp):
            self.erp_stock = erp

    store.replace(dimensions.scd1_products(newer, first), dimensions.PRODUCT_DIMENSION)
    later = warehouse.NightlyRefresh(store, OnlyErp(older), Run(ts=dt.datetime(2024, 6, 4)))
    later._products(None)
    row = store.read(dimensions.PRODUCT_DIMENSION).first()
    assert (row.current_price, row.latest_update) == (2.0, dt.datetime(2024, 6, 1))
