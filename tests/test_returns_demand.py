"""Matched returns against a plain replay, and the demand forecast against what was sold."""

from __future__ import annotations

import datetime as dt
import random

from tests.conftest import normalized
from tillhouse.plans import demand, facts, returns
from tillhouse.tables import Inputs

SALES = "txn_id string, customer_id string, product_id string, quantity bigint, total_amount double, tx_timestamp timestamp"


def made_up_sales(seed=3):
    draw = random.Random(seed)
    rows = []
    for i in range(900):
        amount = draw.choice([5.0, 8.0, 0.0, -5.0, -7.5, float("nan")])
        when = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randrange(200), hours=draw.randrange(2))
        rows.append((f"T{i:04}" if i else None, draw.choice(["", "house", "house", "house", "C1", "C2"]), draw.choice(["P1", "P2", None]), draw.randrange(1, 6), amount, when))
    return rows


def test_returns_take_open_units_in_time_order(spark):
    is_return = lambda amount: not amount >= 0
    open_units, want = {}, []
    for txn, customer, product, units, amount, when in sorted(made_up_sales(), key=lambda r: (r[5], is_return(r[4]), r[0] is not None, r[0] or "")):
        if product is None:
            continue
        have = open_units.get((customer, product), 0)
        matched = min(units, have) if is_return(amount) else 0
        open_units[customer, product] = have - matched if is_return(amount) else have + units
        if is_return(amount):
            want.append((txn, customer, product, when, units, matched, units - matched, -amount * (units - matched) / units))
    found = returns.match_returns(spark.createDataFrame(made_up_sales(), SALES))
    assert normalized(map(tuple, found.collect())) == normalized(want)
    assert {0} < {row[5] for row in want} and {0} < {row[6] for row in want}
    assert returns.match_returns(spark.createDataFrame([], SALES)).isEmpty()


def test_forecast_is_the_median_of_known_periods(spark):
    sale = lambda product, days, units, amount=1.0: (f"{product}{days}", "C", product, units, amount, dt.datetime(2025, 1, 4) - dt.timedelta(days=days))
    rows = [sale("new", 1, 4), sale("peak", 28, 90), sale("peak", 29, 10), sale("peak", 60, 12), sale("peak", 2, 50, -1.0),
            sale("old", 300, 7), sale("ahead", -1, 3), sale(None, 1, 1)]
    found = demand.forecast_demand(spark.createDataFrame(rows, SALES))
    assert {tuple(r) for r in found.collect()} == {("new", 4, 4.0), ("peak", 90, 12.0), ("old", 0, 0.0), ("ahead", 0, 0.0)}


def test_forecast_beats_repeating_the_last_weeks(spark, tables):
    inputs = Inputs(spark, tables)
    later = demand.AS_OF + demand.PERIOD
    actual = {r.product_id: r.last_units for r in demand.forecast_demand(facts.dedup_latest(facts.unified_rows(inputs)), later).collect()}
    rows = demand.run_forecast_demand(spark, tables).collect()
    error = sum(abs(r.forecast_units - actual.get(r.product_id, 0)) for r in rows)
    assert rows and error <= 0.9 * sum(abs(r.last_units - actual.get(r.product_id, 0)) for r in rows)
