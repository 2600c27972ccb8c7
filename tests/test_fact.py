"""Sales fact: dedup order, point-in-time boundaries, writes, upserts and daily loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.asof import as_of_lookup
from tillhouse.plans import dimensions, facts
from tillhouse.tables import Warehouse, new_version

US = dt.timedelta(microseconds=1)
V1 = dt.datetime(2024, 1, 1)
V2 = dt.datetime(2024, 2, 1)

UNIFIED_DDL = (
    "txn_id string, customer_id string, product_id string, transaction_date date, quantity bigint, "
    "unit_price double, total_amount double, source_system string, tx_timestamp timestamp, "
    "ingestion_timestamp timestamp"
)
DIM_DDL = (
    "customer_sk bigint, customer_id string, first_name string, last_name string, email string, "
    "loyalty_status string, city string, country string, valid_from timestamp, valid_to timestamp, "
    "is_current boolean"
)


def txn(tid, cust, ts, loaded=None, source="pos", amount=1.0, qty=1):
    return (tid, cust, "P1", ts.date(), qty, 1.0, amount, source, ts, loaded or ts)


@pytest.fixture()
def dim(spark):
    return spark.createDataFrame(
        [
            (11, "C1", None, None, None, "Gold", None, None, V1, V2, False),
            (12, "C1", None, None, None, "Silver", None, None, V2, None, True),
        ],
        DIM_DDL,
    )


def test_lookup_boundaries(spark, dim):
    rows = [
        txn("before-first", "C1", V1 - US),
        txn("at-first", "C1", V1),
        txn("before-second", "C1", V2 - US),
        txn("at-second", "C1", V2),
        txn("unknown", "C9", V2),
        txn("empty-id", "", V2),
    ]
    facts_df = spark.createDataFrame(rows, UNIFIED_DDL)
    got = {r.txn_id: r.customer_sk for r in as_of_lookup(facts_df, dim, "customer_id", "tx_timestamp").collect()}
    assert got == {
        "before-first": -1, "at-first": 11, "before-second": 11, "at-second": 12, "unknown": -1, "empty-id": -1,
    }


def test_lookup_keeps_row_count_and_plans_no_nested_loop(spark, dim):
    rows = [txn(f"t{i}", "C1", V1 + dt.timedelta(days=i)) for i in range(60)]
    looked = as_of_lookup(spark.createDataFrame(rows, UNIFIED_DDL), dim, "customer_id", "tx_timestamp")
    assert looked.count() == 60
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_dedup_prefers_latest_load_then_pos(spark):
    ts = dt.datetime(2024, 3, 1)
    rows = [
        txn("A", "C1", ts, loaded=ts, amount=1.0),
        txn("A", "C1", ts, loaded=ts + US, amount=2.0),  # later load wins
        txn("B", "C1", ts, loaded=ts, source="ecommerce", amount=5.0),
        txn("B", "C1", ts, loaded=ts, source="pos", amount=3.0),  # same load: POS wins
        txn("C", "C1", ts, amount=float("nan")),
        txn("C", "C1", ts, amount=4.0),  # tie on everything but amount: NaN is highest
        txn(None, "C1", ts, amount=1.0),
        txn(None, "C1", ts, amount=2.0),  # NULL ids form one group
    ]
    out = facts.dedup_latest(spark.createDataFrame(rows, UNIFIED_DDL)).collect()
    got = {r.txn_id: (r.source_system, r.total_amount) for r in out}
    assert got["A"] == ("pos", 2.0) and got["B"] == ("pos", 3.0) and got[None] == ("pos", 2.0)
    assert got["C"][1] != got["C"][1]  # NaN
    assert len(out) == 4


def _store(spark, scratch):
    return Warehouse(spark, f"{scratch}/fact-{new_version()}")


FACT_DDL = (
    "transaction_id string, customer_sk bigint, product_id string, transaction_date date, quantity bigint, "
    "unit_price double, total_amount double, source_system string, created_at timestamp"
)


def fact_row(tid, day, amount=1.0, sk=1):
    d = dt.date(2024, 5, day)
    return (tid, sk, "P1", d, 1, 1.0, amount, "pos", dt.datetime(2024, 5, day, 9))


def test_partitioned_write_reads_back_exactly(spark, scratch):
    store = _store(spark, scratch)
    rows = [fact_row("a", 1, sk=3), fact_row("b", 1, sk=2), fact_row("c", 2), ("n", 1, "P1", None, 1, 1.0, 1.0, "pos", V1)]
    facts.write_fact(store, spark.createDataFrame(rows, FACT_DDL))
    back = store.read(facts.FACT_TABLE)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert set(store.partitions(facts.FACT_TABLE)) == {"2024-05-01", "2024-05-02", "__HIVE_DEFAULT_PARTITION__"}
    # Inside a partition rows are ordered by customer key, then product.
    keys = [r.customer_sk for r in back.where("transaction_date = '2024-05-01'").collect()]
    assert keys == sorted(keys)


def test_upsert_moves_a_sale_and_empties_its_old_partition(spark, scratch):
    store = _store(spark, scratch)
    facts.write_fact(store, spark.createDataFrame([fact_row("a", 1), fact_row("b", 2), (None, 1, "P1", dt.date(2024, 5, 2), 1, 1.0, 1.0, "pos", V1)], FACT_DDL))
    source = spark.createDataFrame([fact_row("a", 3, amount=9.0), fact_row("z", 2), (None, 1, "P1", dt.date(2024, 5, 2), 1, 1.0, 2.0, "pos", V1)], FACT_DDL)
    merged = facts.merge_into_fact(store, source)
    got = sorted(((r.transaction_id, r.transaction_date.day, r.total_amount) for r in merged.collect()), key=repr)
    assert got == sorted([("a", 3, 9.0), ("b", 2, 1.0), ("z", 2, 1.0), (None, 2, 1.0), (None, 2, 2.0)], key=repr)
    assert "2024-05-01" not in store.partitions(facts.FACT_TABLE)
    again = facts.merge_into_fact(store, source)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_merge_recomputes_only_touched_days_of_the_summary(spark, scratch):
    store = Warehouse(spark, f"{scratch}/summary-upkeep")
    facts.write_fact(store, spark.createDataFrame([fact_row("a", 1), fact_row("b", 2), fact_row("c", 3)], FACT_DDL))
    marked = facts.refresh_daily_summary(store).withColumn("daily_revenue", F.lit(-1.0))
    days = [r.transaction_date for r in store.replace(marked, facts.DAILY_SUMMARY_TABLE).orderBy("transaction_date").collect()]
    moved = spark.createDataFrame([fact_row("a", 2)], FACT_DDL)  # from the first day to the second
    facts.merge_into_fact(store, moved)
    found = {r.transaction_date: (r.daily_revenue == -1.0, r.transaction_count) for r in store.read(facts.DAILY_SUMMARY_TABLE).collect()}
    assert found == {days[1]: (False, 2), days[2]: (True, 1)}


def test_upsert_equals_full_build_for_non_null_ids(spark, scratch, tables):
    from tillhouse.plans.facts import run_upsert_fact
    from tillhouse.tables import Inputs

    store = _store(spark, scratch)
    merged = run_upsert_fact(spark, tables, warehouse=store).where(F.col("transaction_id").isNotNull())
    full = facts.build_fact(Inputs(spark, tables)).where(F.col("transaction_id").isNotNull())
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_load_one_day_touches_only_that_day(spark, scratch):
    store = _store(spark, scratch)
    facts.write_fact(store, spark.createDataFrame([fact_row("a", 1), fact_row("b", 2)], FACT_DDL))
    rebuilt = spark.createDataFrame([fact_row("c", 1), fact_row("d", 2, amount=7.0)], FACT_DDL)
    day = facts.load_one_day(store, rebuilt, dt.date(2024, 5, 1))
    assert [r.transaction_id for r in day.collect()] == ["c"]
    everything = {(r.transaction_id, r.transaction_date.day) for r in store.read(facts.FACT_TABLE).collect()}
    assert everything == {("c", 1), ("b", 2)}
    facts.load_one_day(store, rebuilt, dt.date(2024, 5, 1))
    assert store.read(facts.FACT_TABLE).count() == 2


def test_a_day_built_alone_equals_that_day_of_the_fact(spark, tables):
    from tillhouse.tables import Inputs

    inputs, day = Inputs(spark, tables), dt.date(2024, 11, 30)
    alone = facts.fact_of_day(inputs, day).collect()
    full = facts.build_fact(inputs).where(F.col("transaction_date") == F.lit(day)).collect()
    assert alone and sorted(map(tuple, alone), key=repr) == sorted(map(tuple, full), key=repr)


def test_fact_on_odd_tables_has_one_row_per_id(spark):
    from tillhouse.tables import Inputs

    inputs = Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    fact = facts.build_fact(inputs)
    ids = fact.groupBy("transaction_id").count().where("count > 1")
    assert ids.count() == 0
    assert fact.count() == facts.dedup_latest(facts.unified_rows(inputs)).count()


def test_flagship_fact_matches_dimension_keys(spark, tables):
    from tillhouse.tables import Inputs

    inputs = Inputs(spark, tables)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    fact = facts.build_fact(inputs, dim)
    orphans = fact.where(F.col("customer_sk") != -1).join(dim, "customer_sk", "left_anti")
    assert orphans.count() == 0


def test_salted_lookup_equals_plain_lookup(spark, dim):
    rows = [txn(f"h{i}", "C1", V1 + dt.timedelta(hours=i * 7)) for i in range(200)]
    rows += [txn(f"c{i}", "C9", V2) for i in range(20)] + [txn("n", None, V2), txn("b", "C1", V1 - US)]
    facts_df = spark.createDataFrame(rows, UNIFIED_DDL)
    plain = as_of_lookup(facts_df, dim, "customer_id", "tx_timestamp")
    salted = as_of_lookup(facts_df, dim, "customer_id", "tx_timestamp", hot=["C1", "C7"], salts=8)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert salted.count() == len(rows)


def test_frequent_keys_find_a_dominant_customer(spark):
    from tillhouse.operators.asof import frequent_keys

    # A made-up house account holding a third of the rows.
    rows = [("HOUSE",)] * 3000 + [(f"C{i}",) for i in range(6000)] + [(None,)] * 50
    keys = frequent_keys(spark.createDataFrame(rows, "customer_id string"), "customer_id", support=0.05, fraction=0.5)
    assert "HOUSE" in keys and len(keys) <= 20
