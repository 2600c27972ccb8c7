"""Analytics edge cases on hand-built rows."""

from __future__ import annotations

import datetime as dt

from tillhouse.plans import analytics

TXN_DDL = (
    "transaction_id string, customer_id string, product_id string, sale_date date, quantity bigint, "
    "sale_amount double, is_return boolean, ingestion_timestamp timestamp"
)
PROFILE_DDL = "customer_id string, country string, loyalty_tier string, is_active boolean"
LOADED = dt.datetime(2025, 1, 1)


def sale(tid, cust, product, day, amount, qty=1, is_return=False):
    return (tid, cust, product, day, qty, amount, is_return, LOADED)


def test_top_products_year_bounds_and_ties(spark):
    rows = [
        sale("a", "C1", "P1", dt.date(2024, 1, 1), 10.0),
        sale("b", "C1", "P2", dt.date(2024, 12, 31), 10.0),
        sale("c", "C1", "P3", dt.date(2023, 12, 31), 99.0),  # outside the year
        sale("d", "C1", "P4", dt.date(2025, 1, 1), 99.0),  # outside the year
        sale("e", "C1", "P5", dt.date(2024, 6, 1), 10.0, is_return=True),  # returns count as sales here
        sale("f", "C1", "P6", dt.date(2024, 6, 1), 10.0),
        sale("g", "C1", "P7", dt.date(2024, 6, 1), 10.0),
        sale("h", "C1", "P0", None, 50.0),  # no date: excluded
        sale("i", "C1", "P8", dt.date(2024, 6, 1), 0.1),
        sale("j", "C1", "P8", dt.date(2024, 6, 1), 0.2),
    ]
    top = analytics.top_products(spark.createDataFrame(rows, TXN_DDL)).collect()
    assert [r.product_id for r in top] == ["P1", "P2", "P5", "P6", "P7"]
    assert top[0].total_sale_amount == 10.0


def test_month_over_month_skips_empty_months_and_zero_base(spark):
    rows = [
        sale("a", "C1", "P1", dt.date(2024, 1, 5), 100.0),
        sale("b", "C1", "P1", dt.date(2024, 3, 5), 150.0),  # February has no sales
        sale("c", "C1", "P1", dt.date(2024, 4, 5), 0.0),
        sale("d", "C1", "P1", dt.date(2024, 5, 5), 10.0),  # previous total is zero
        sale("e", "C1", "P1", dt.date(2024, 6, 5), 1.0),
        sale("f", "C1", "P1", dt.date(2024, 7, 5), 2.0 / 3),
    ]
    out = analytics.month_over_month(spark.createDataFrame(rows, TXN_DDL)).collect()
    assert [(r.month, r.mom_percentage_growth) for r in out] == [
        ("2024-01-01", None), ("2024-03-01", 50.0), ("2024-04-01", -100.0), ("2024-05-01", None),
        ("2024-06-01", -90.0), ("2024-07-01", -33.0),
    ]


def test_high_value_customers_exact_tier_and_threshold(spark):
    txns = [
        sale("a", "C1", "P1", dt.date(2024, 1, 1), 100.01),
        sale("b", "C2", "P1", dt.date(2024, 1, 1), 100.00),  # not above 100
        sale("c", "C3", "P1", dt.date(2024, 1, 1), 500.0, is_return=True),
        sale("d", "C4", "P1", dt.date(2024, 1, 1), 500.0, is_return=None),  # NULL is not false
        sale("e", "C5", "P1", dt.date(2024, 1, 1), 500.0),
        sale("f", "C6", "P1", dt.date(2024, 1, 1), 500.0),
        sale("g", "C1", "P1", dt.date(2024, 1, 1), 300.0),
    ]
    profiles = [
        ("C1", "GB", "Gold", True), ("C1", "US", "Gold", True),  # two profiles count once
        ("C2", "GB", "Gold", True), ("C3", "GB", "Gold", True), ("C4", "GB", "Gold", True),
        ("C5", "GB", "Gold ", True), ("C6", "GB", "Gold", None),
    ]
    out = analytics.high_value_customers(spark.createDataFrame(txns, TXN_DDL), spark.createDataFrame(profiles, PROFILE_DDL))
    assert out.first().distinct_gold_customers == 1


def test_lifetime_value_nets_returns_and_counts_per_profile(spark):
    txns = [
        sale("a", "C1", "P1", dt.date(2024, 1, 1), 100.0),
        sale("b", "C1", "P1", dt.date(2024, 1, 2), 30.0, is_return=True),
        sale("c", "C1", "P1", dt.date(2024, 1, 3), 5.0, is_return=None),
        sale("d", "C1", "P1", dt.date(2024, 1, 4), None),
        sale("e", "C9", "P1", dt.date(2024, 1, 4), 7.0),  # no profile
    ]
    profiles = [("C1", "GB", "Gold", True), ("C1", "GB", "Silver", True), ("C2", None, "Gold", True)]
    out = analytics.customer_lifetime_value(spark.createDataFrame(profiles, PROFILE_DDL), spark.createDataFrame(txns, TXN_DDL))
    assert [(r.customer_id, r.country, r.clv_amount) for r in out.collect()] == [("C1", "GB", 150.0)]


def test_dedup_transactions_ties(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [
        ("a", "C1", "P1", dt.date(2024, 1, 1), 1, 5.0, False, t1),
        ("a", "C1", "P1", dt.date(2024, 1, 1), 1, 4.0, False, t2),  # latest load wins
        ("b", "C1", "P1", dt.date(2024, 1, 1), 1, 5.0, False, t1),
        ("b", "C1", "P1", dt.date(2024, 1, 1), 1, None, False, t1),  # NULL amount is lowest
        (None, "C1", "P1", dt.date(2024, 1, 1), 1, 1.0, False, t1),
        (None, "C2", "P1", dt.date(2024, 1, 1), 1, 2.0, False, t1),
    ]
    out = {r.transaction_id: r.sale_amount for r in analytics.dedup_transactions(spark.createDataFrame(rows, TXN_DDL)).collect()}
    assert out == {"a": 4.0, "b": 5.0, None: 2.0}


def test_approx_daily_customers_within_bounds(spark, tables):
    import math

    from pyspark.sql import functions as F

    from tillhouse.plans import facts
    from tillhouse.tables import Inputs

    looked_up = facts.looked_up_rows(Inputs(spark, tables))
    approx = {r.transaction_date: (r.approx_customers, r.transactions)
              for r in analytics.approx_daily_active_customers(looked_up).collect()}
    exact = {
        r.transaction_date: (r.n, r.rows)
        for r in looked_up.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    within_5 = 0
    for day, (n, rows) in exact.items():
        est, count = approx[day]
        assert count == rows
        assert abs(est - n) <= math.ceil(0.10 * n)
        within_5 += abs(est - n) <= math.ceil(0.05 * n)
    assert within_5 >= 0.95 * len(exact)
