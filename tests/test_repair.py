"""Repaired customer keys against a full rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tillhouse.plans import dimensions, facts, repair
from tillhouse.run import Run
from tillhouse.tables import Inputs, Warehouse, new_version


def test_repaired_fact_equals_a_rebuild(spark, scratch):
    tables = data_dir("sf0.001")
    store, inputs = Warehouse(spark, f"{scratch}/repair-{new_version()}"), Inputs(spark, tables)
    changes = repair.run_repair_customer_keys(spark, tables, warehouse=store)
    before = F.col("ingestion_timestamp") < F.lit(repair.CUTOFF)
    history = lambda crm: dimensions.build_customer_dimension(crm)
    sales = facts.dedup_latest(facts.unify(*facts.clean_sources(inputs, Run(), inputs.pos_txn.where(before), inputs.web_orders.where(before))))
    new = facts.point_in_time_lookup(sales, history(inputs.crm_exports))
    assert normalized(map(tuple, store.read(facts.FACT_TABLE).select(facts.FACT_COLUMNS).collect())) == normalized(map(tuple, facts.to_fact(new).collect()))

    old = {r.txn_id: r.customer_sk for r in facts.point_in_time_lookup(sales, history(inputs.crm_exports.where(before))).collect()}
    want = {(r.txn_id, r.customer_id, old[r.txn_id], r.customer_sk) for r in new.collect() if old[r.txn_id] != r.customer_sk}
    got = changes.select("transaction_id", "customer_id", "old_customer_sk", "new_customer_sk").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0
    assert repair.store_keys(store, store.read(repair.REPAIRS_TABLE)) == []
