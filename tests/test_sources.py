"""Landing-line parsers: strict JSON, header-bound CSV, budgets and reports."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tillhouse.run import Run
from tillhouse.sources.ingest import ingest
from tillhouse.tables import Inputs, Warehouse, new_version

LINES_DDL = "message_id bigint, file_name string, line_no bigint, payload string, arrived_at timestamp"
CSV_DDL = "file_name string, line_no bigint, line string"
ARRIVED = dt.datetime(2024, 6, 1)


def message(**fields):
    # Till messages made up for the test.
    base = {
        "transaction_id": "T1", "store_id": "S1", "customer_id": "C1", "product_id": "P1",
        "transaction_date": "2024-06-01", "quantity": 2, "unit_price": 1.25, "amount": 2.5,
        "event_type": "purchase", "currency": "USD", "timestamp": "2024-06-01T10:00:00.000001Z",
        "published_at": "2024-06-01T10:00:01",
    }
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def lines(spark, payloads, file_name="pos/a.json"):
    rows = [(i, file_name, i + 1, p, ARRIVED) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LINES_DDL)


def crm_file(name, header, rows):
    # Customer exports made up for the test.
    return [(name, i + 1, line) for i, line in enumerate([header] + rows)]


def order_message(order_id):
    # A web order message made up for the test.
    return json.dumps({
        "order_id": order_id, "customer_id": "C1", "product_id": "P1", "order_date": "2024-06-01", "quantity": 1,
        "unit_price": "3.50", "store_id": "ONLINE", "total_amount": 3.5, "payment_type": "CARD",
        "timestamp": "2024-06-01T09:00:00Z",
    })


def test_ingest_is_rerun_safe(spark, scratch):
    store = Warehouse(spark, f"{scratch}/ingest-{new_version()}")
    json_text = lines(spark, [message(), message(transaction_id="T2")], "pos/day1.json").unionByName(
        lines(spark, [order_message("O1"), "{broken", ""], "ecommerce/day1.json")
    ).unionByName(lines(spark, [order_message("O9")], "ecommerce/day1.txt"))
    csv_text = spark.createDataFrame(
        crm_file("crm/a.csv", "customer_id,updated_at", ["C1,2024-01-01T00:00:00Z"]) + [("notes/readme.txt", 1, "x")],
        CSV_DDL,
    )
    first = {r.target_table: tuple(r)[1:] for r in ingest(store, json_text, csv_text, Run()).collect()}
    assert first == {
        "stg_pos_transactions": (1, 0, 2), "stg_ecommerce_orders": (1, 0, 1), "stg_crm_customers": (1, 0, 1),
    }
    assert store.read("stg_pos_transactions").count() == 2
    orders = store.read("stg_ecommerce_orders").collect()
    assert [(r.order_id, r.unit_price, r.source_file) for r in orders] == [("O1", 3.5, "ecommerce/day1.json")]
    ingest(store, json_text, csv_text, Run())
    assert store.read("stg_pos_transactions").count() == 2
    assert store.read("stg_crm_customers").count() == 1
    assert store.read("stg_pos_transactions").where(F.col("source_file") == "pos/day1.json").count() == 2


def test_files_load_once_whatever_happens_to_their_rows(spark, scratch, tables):
    store = Warehouse(spark, f"{scratch}/ingest-{new_version()}")
    inputs = Inputs(spark, tables)
    some = lambda lines: lines.where(F.col("line_no") < 20)
    load = lambda: ingest(store, some(inputs.message_lines()), some(inputs.csv_lines), Run()).collect()
    rows = lambda table: store.read(table).count()
    first = sorted(load())
    staged = {r.target_table: rows(r.target_table) for r in first}
    assert staged == {r.target_table: r.rows_loaded for r in first} and len(first) == 4 and all(staged.values())

    # A run that stopped after storing its rows has entered no file.
    store.replace(store.read("loaded_files").limit(0), "loaded_files")
    assert sorted(load()) == first
    assert {table: rows(table) for table in staged} == staged

    # Retention has removed the rows.
    for table in staged:
        store.replace(store.read(table).limit(0), table)
    assert sorted(load()) == first
    assert not any(rows(table) for table in staged)
    assert rows("loaded_files") == sum(r.files_loaded for r in first)
