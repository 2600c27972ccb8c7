"""Warehouse checks pass on built tables and fail on corrupted ones."""

from __future__ import annotations

import datetime as dt

import pytest

from tillhouse.plans import dimensions, facts, quality
from tillhouse.tables import Inputs

FACT_DDL = (
    "transaction_id string, customer_sk bigint, product_id string, transaction_date date, quantity bigint, "
    "unit_price double, total_amount double, source_system string, created_at timestamp"
)
DIM_DDL = (
    "customer_sk bigint, customer_id string, first_name string, last_name string, email string, "
    "loyalty_status string, city string, country string, valid_from timestamp, valid_to timestamp, "
    "is_current boolean"
)
T = dt.datetime(2024, 1, 1)
D = dt.date(2024, 1, 1)


def fact(tid, sk=1, amount=1.0, created=T):
    return (tid, sk, "P1", D, 1, 1.0, amount, "pos", created)


@pytest.fixture()
def corrupted(spark):
    # Deliberately corrupted fact and dimension rows, made up for the test.
    f = spark.createDataFrame(
        [
            fact("dup3"), fact("dup3"), fact("dup3"), fact("dup2"), fact("dup2"), fact("ok"),
            fact("orphan", sk=99), fact("null-key", sk=None), fact("unknown", sk=-1),
            fact("null-amount", amount=None), fact("null-time", created=None), fact("nan", amount=float("nan")),
            fact(None), fact(None),
        ],
        FACT_DDL,
    )
    d = spark.createDataFrame(
        [
            (1, "C1", None, None, None, None, None, None, T, T + dt.timedelta(days=1), False),
            (2, "C1", None, None, None, None, None, None, T + dt.timedelta(days=1), T, False),  # inverted
            (3, "C1", None, None, None, None, None, None, T, T, False),  # zero length passes
            (4, "C1", None, None, None, None, None, None, T, None, True),
        ],
        DIM_DDL,
    )
    return f, d


def test_each_check_counts_its_failures(corrupted):
    f, d = corrupted
    assert quality.check_unique(f).first().failures == 2
    assert quality.check_foreign_key(f, d).first().failures == 3
    assert quality.check_not_null(f).first().failures == 2
    assert quality.check_validity_range(d).first().failures == 1
    assert sorted((r.transaction_id, r.cnt) for r in quality.duplicate_keys(f).collect()) == [("dup2", 2), ("dup3", 3)]


def test_run_checks_reports_all_then_raises(corrupted):
    f, d = corrupted
    with pytest.raises(quality.ChecksFailed) as caught:
        quality.checks_or_raise(f, d)
    assert [r["test_name"] for r in caught.value.report] == list(quality.CHECK_NAMES)
    assert all(not r["passed"] for r in caught.value.report)


def test_erroring_check_fails_without_stopping_others(spark, corrupted):
    f, d = corrupted
    report = quality.check_report(f, d.drop("valid_to")).collect()
    by_name = {r.test_name: r for r in report}
    assert by_name["validity_range"].failures is None and not by_name["validity_range"].passed
    assert by_name["unique_transaction_id"].failures == 2


def test_checks_pass_on_built_tables(spark, tables):
    inputs = Inputs(spark, tables)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    report = quality.checks_or_raise(facts.build_fact(inputs, dim), dimensions.with_unknown_member(dim))
    assert all(r.passed for r in report.collect())


def test_declared_nulls_block_writes(spark, corrupted):
    f, d = corrupted
    counts = quality.declared_null_counts(d, f)
    assert quality.blocked_tables(counts) == ["fact_transactions"]


def test_late_arrival_bands_at_their_bounds(spark):
    ddl = "timestamp timestamp, ingestion_timestamp timestamp"
    base = dt.datetime(2024, 3, 1, 12)
    hours = [-0.001, 0, 1.999, 2, 23.999, 24, 7 * 24 - 0.001, 7 * 24]
    rows = [(base, base + dt.timedelta(hours=h)) for h in hours] + [(None, base)]
    out = {r.band: r.rows for r in quality.late_arrival_report(spark.createDataFrame(rows, ddl)).collect()}
    assert out == {"early": 1, "on_time": 2, "late": 2, "day_late": 2, "very_late": 1}


def test_quality_rates_against_thresholds(spark):
    from types import SimpleNamespace

    from tests.test_cleanse import ORDER_DDL, POS_DDL, order, pos

    run_ts = dt.datetime(2024, 3, 1, 11)  # one hour after the rows' load time
    good_pos = [pos(f"t{i}") for i in range(199)] + [pos("bad", cust=None)]  # 0.5% quarantined
    orders = [order("o1"), order("o1"), order("o2"), order("o3")]  # one repeated id among clean rows
    tables = SimpleNamespace(pos_txn=spark.createDataFrame(good_pos, POS_DDL),
                             web_orders=spark.createDataFrame(orders, ORDER_DDL))
    out = {r.source: r for r in quality.quality_rates(tables, run_ts).collect()}
    assert out["POS"].quarantine_rate == pytest.approx(0.005) and out["POS"].duplicate_rate == 0
    assert out["POS"].freshness_hours == pytest.approx(1.0) and out["POS"].breach is False
    assert out["ECOMMERCE"].duplicate_rate == pytest.approx(0.25) and out["ECOMMERCE"].breach is True
