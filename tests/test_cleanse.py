"""Cleansing rules on small hand-built rows: every reason, NaN and white space."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillhouse.plans import cleanse
from tillhouse.run import Run

POS_DDL = (
    "transaction_id string, store_id string, customer_id string, product_id string, transaction_date date, "
    "quantity bigint, unit_price double, amount double, event_type string, currency string, timestamp timestamp, "
    "source_file string, ingestion_timestamp timestamp"
)
ORDER_DDL = (
    "order_id string, customer_id string, product_id string, order_date date, quantity bigint, unit_price double, "
    "store_id string, total_amount double, payment_type string, timestamp timestamp, source_file string, "
    "ingestion_timestamp timestamp"
)
T0 = dt.datetime(2024, 3, 1, 10, 0)
D0 = dt.date(2024, 3, 1)
NAN = float("nan")


def pos(tid, store="S1", cust="C1", qty=1, price=2.0, amount=2.0, event="purchase", ts=T0, date=D0):
    return (tid, store, cust, "P1", date, qty, price, amount, event, "USD", ts, "pos/f.json", T0)


# (row, expected reason or None when clean). Store ids with tabs and
# no-break spaces are made up for the test.
POS_CASES = [
    (pos("ok"), None),
    (pos("empty-customer", cust=""), None),
    (pos("return-negative", amount=-2.0, event="return"), None),
    (pos("return-nan", amount=NAN, event="return"), None),
    (pos("zero-amount", amount=0.0), None),
    (pos("null-customer", cust=None, amount=-1.0), "NULL_CUSTOMER_ID"),
    (pos("empty-store", store=""), "EMPTY_STORE_ID"),
    (pos("tab-store", store="\t"), "EMPTY_STORE_ID"),
    (pos("nbsp-store", store="\u00a0 "), "EMPTY_STORE_ID"),
    (pos("ideographic-space-store", store="\u3000"), "EMPTY_STORE_ID"),
    (pos("spaced-store", store=" S1 "), None),
    (pos("null-store", store=None), "EMPTY_STORE_ID"),
    (pos("null-amount", amount=None), "INVALID_AMOUNT"),
    (pos("null-quantity", qty=None), "INVALID_QUANTITY"),
    (pos("negative-purchase", amount=-5.0), "NEGATIVE_PURCHASE_AMOUNT"),
    (pos("negative-exchange", amount=-5.0, event="exchange"), "NEGATIVE_PURCHASE_AMOUNT"),
    (pos("negative-Return", amount=-5.0, event="Return"), "NEGATIVE_PURCHASE_AMOUNT"),
    (pos("zero-quantity", qty=0), "INVALID_QUANTITY_RANGE"),
    (pos("return-quantity", qty=-1, amount=-2.0, event="return"), "INVALID_QUANTITY_RANGE"),
    (pos("null-ts", ts=None), "NULL_TIMESTAMP"),
    (pos("null-date", date=None), "NULL_TRANSACTION_DATE"),
    (pos("null-price", price=None), "UNKNOWN_REJECTION"),
    (pos("null-type-negative", amount=-1.0, event=None), "UNKNOWN_REJECTION"),
    (pos("nan-purchase", amount=NAN), "UNKNOWN_REJECTION"),
]


@pytest.fixture()
def run():
    return Run(ts=dt.datetime(2025, 1, 1))


def test_every_pos_reason(spark, run):
    staging = spark.createDataFrame([r for r, _ in POS_CASES], POS_DDL)
    clean = {r.transaction_id for r in cleanse.cleanse_pos(staging, run).collect()}
    reasons = {r.transaction_id: r.rejection_reason for r in cleanse.quarantine_pos(staging, run).collect()}
    for row, want in POS_CASES:
        tid = row[0]
        if want is None:
            assert tid in clean and tid not in reasons, tid
        else:
            assert tid not in clean and reasons.get(tid) == want, (tid, reasons.get(tid))


def test_pos_outputs_shape_and_run_time(spark, run):
    staging = spark.createDataFrame([r for r, _ in POS_CASES], POS_DDL)
    clean = cleanse.cleanse_pos(staging, run)
    assert "currency" not in clean.columns and clean.columns[-1] == "cleansed_at"
    assert {r[0] for r in clean.select("cleansed_at").distinct().collect()} == {run.ts}
    quarantine = cleanse.quarantine_pos(staging, run)
    assert quarantine.columns[-2:] == ["rejection_reason", "quarantined_at"]


def test_clean_plus_quarantine_is_input_with_repeats(spark, run):
    rows = [r for r, _ in POS_CASES]
    staging = spark.createDataFrame(rows + rows[:5], POS_DDL)
    n_clean = cleanse.cleanse_pos(staging, run).count()
    n_quarantined = cleanse.quarantine_pos(staging, run).count()
    assert n_clean + n_quarantined == staging.count()


def order(oid, cust="C1", qty=1, total=3.0, ts=T0):
    return (oid, cust, "P1", D0, qty, 3.0, "ONLINE", total, "CARD", ts, "ecommerce/f.json", T0)


ORDER_CASES = [
    (order("ok"), None),
    (order("zero-total", total=0.0), None),
    (order(None, cust=None), "NULL_CUSTOMER_ID"),
    (order(None), "NULL_ORDER_ID"),
    (order("null-total", total=None), "INVALID_AMOUNT"),
    (order("negative", total=-1.0), "NEGATIVE_AMOUNT"),
    (order("zero-qty", qty=0), "INVALID_QUANTITY"),
    (order("null-ts", ts=None), "NULL_TIMESTAMP"),
    (order("null-qty", qty=None), "UNKNOWN_REJECTION"),
    (order("nan-total", total=NAN), "UNKNOWN_REJECTION"),
]


def test_every_order_reason(spark, run):
    staging = spark.createDataFrame([r for r, _ in ORDER_CASES], ORDER_DDL)
    clean = cleanse.cleanse_orders(staging, run)
    assert "store_id" not in clean.columns
    assert sorted(r.order_id for r in clean.collect()) == ["ok", "zero-total"]
    got = sorted(
        (r.order_id or "", r.rejection_reason) for r in cleanse.quarantine_orders(staging, run).collect()
    )
    want = sorted((r[0] or "", reason) for r, reason in ORDER_CASES if reason)
    assert got == want


def test_summary_counts_add_up(spark, run):
    q_pos = cleanse.quarantine_pos(spark.createDataFrame([r for r, _ in POS_CASES], POS_DDL), run)
    q_orders = cleanse.quarantine_orders(spark.createDataFrame([r for r, _ in ORDER_CASES], ORDER_DDL), run)
    summary = cleanse.quarantine_summary(q_pos, q_orders).collect()
    assert sum(r.record_count for r in summary) == q_pos.count() + q_orders.count()
    counts = [r.record_count for r in summary]
    assert counts == sorted(counts, reverse=True)
    assert {r.latest_occurrence for r in summary} == {run.ts}


def test_odd_tables_split_completely(spark):
    import os

    from tillhouse.tables import Inputs

    inputs = Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    run = Run()
    for staging, clean, quarantine in (
        (inputs.pos_txn, cleanse.cleanse_pos, cleanse.quarantine_pos),
        (inputs.web_orders, cleanse.cleanse_orders, cleanse.quarantine_orders),
    ):
        assert clean(staging, run).count() + quarantine(staging, run).count() == staging.count()
        assert quarantine(staging, run).where(F.col("rejection_reason").isNull()).count() == 0
