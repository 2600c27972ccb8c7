"""Streams drained to completion equal the batch results, also across a restart."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tillhouse.operators.rules import is_clean
from tillhouse.plans import cleanse, dimensions
from tillhouse.streaming import pos_stream
from tillhouse.tables import Inputs, Warehouse, new_version


def _landing_folder(spark, lines_df, scratch, parts, only=None, folder=None):
    """Write landing lines as ``parts`` files in arrival order, as a feed would deliver them
    (``only`` limits which of the files are written now)."""
    folder = folder or f"{scratch}/landing-{new_version()}"
    ordered = lines_df.orderBy("arrived_at", "message_id").collect()
    size = (len(ordered) + parts - 1) // parts
    for i in only if only is not None else range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, pos_stream.LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def _sample(lines_df, n=400):
    """The first ``n`` lines by arrival: enough dates and resends, quick to stream."""
    return lines_df.orderBy("arrived_at", "message_id").limit(n)


def _landing_count(spark, folder, parts):
    return sum(spark.read.parquet(f"{folder}/part={i:03d}").count() for i in parts)


def _files_stream(spark, folder):
    return pos_stream.line_stream(spark, f"{folder}/part=*", max_files_per_trigger=1)


def test_stream_to_warehouse_survives_restart(spark, scratch, tables):
    inputs = Inputs(spark, tables)
    lines = _sample(inputs.pos_lines)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    store = Warehouse(spark, f"{scratch}/stream-{new_version()}")
    checkpoint = f"{scratch}/ck-{new_version()}"
    # First run sees two of four files, then stops.
    folder = _landing_folder(spark, lines, scratch, 4, only=[0, 1])
    pos_stream.to_warehouse(_files_stream(spark, folder), dim, store, checkpoint).awaitTermination()
    # More files land; the restarted query resumes from its checkpoint.
    _landing_folder(spark, lines, scratch, 4, only=[2, 3], folder=folder)
    query = pos_stream.to_warehouse(_files_stream(spark, folder), dim, store, checkpoint)
    query.awaitTermination()
    resumed = sum(p["numInputRows"] for p in query.recentProgress)
    assert resumed == _landing_count(spark, folder, [2, 3])  # nothing skipped, nothing repeated
    got = store.read(pos_stream.STREAM_FACT_TABLE).select(pos_stream.STREAM_FACT_COLUMNS[:-2])

    # Batch: every clean line, latest arrival per transaction id.
    rows = pos_stream.parse_messages(lines)
    want = pos_stream.stream_fact_rows(rows, dim).select(pos_stream.STREAM_FACT_COLUMNS[:-2])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_resent_messages_change_nothing(spark, scratch, tables):
    inputs = Inputs(spark, tables)
    lines = _sample(inputs.pos_lines, 200)
    resent = lines.withColumn("message_id", F.col("message_id") + 10**12).withColumn(
        "arrived_at", F.col("arrived_at") - F.expr("INTERVAL 1 DAY")
    )
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    once = Warehouse(spark, f"{scratch}/once-{new_version()}")
    twice = Warehouse(spark, f"{scratch}/twice-{new_version()}")
    pos_stream.to_warehouse(_files_stream(spark, _landing_folder(spark, lines, scratch, 1)), dim, once,
                            f"{scratch}/ck-{new_version()}").awaitTermination()
    pos_stream.to_warehouse(_files_stream(spark, _landing_folder(spark, lines.unionByName(resent), scratch, 2)), dim,
                            twice, f"{scratch}/ck-{new_version()}").awaitTermination()
    a = once.read(pos_stream.STREAM_FACT_TABLE).select(pos_stream.STREAM_FACT_COLUMNS[:-2]).collect()
    b = twice.read(pos_stream.STREAM_FACT_TABLE).select(pos_stream.STREAM_FACT_COLUMNS[:-2]).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_published_messages_keep_every_other_key(spark, scratch, tables):
    lines = _sample(Inputs(spark, tables).pos_lines)
    store = Warehouse(spark, f"{scratch}/publish-{new_version()}")
    sink, checkpoint = f"{store.root}/published", f"{scratch}/ck-{new_version()}"
    pos_stream.publish(_files_stream(spark, _landing_folder(spark, lines, scratch, 3)), sink, checkpoint).awaitTermination()
    published = {r.message_id: r for r in spark.read.parquet(sink).collect()}
    payloads = {r.message_id: r.payload for r in lines.collect()}
    valid = 0
    for mid, payload in payloads.items():
        try:
            original = json.loads(payload)
            ok = isinstance(original, dict)
        except ValueError:
            ok = False
        if not ok:
            assert mid not in published
            continue
        valid += 1
        out = json.loads(published[mid].message)
        stamp = out.pop("published_at")
        original.pop("published_at", None)
        assert out == original
        assert stamp.startswith(published[mid].published_at.strftime("%Y-%m-%dT%H:%M:%S"))
    assert valid == len(published)


def test_daily_metrics_within_watermark_bounds(spark, scratch, tables):
    lines = _sample(Inputs(spark, tables).pos_lines)
    store = Warehouse(spark, f"{scratch}/metrics-{new_version()}")
    folder = _landing_folder(spark, lines, scratch, 4)
    pos_stream.sales_metrics(_files_stream(spark, folder), store, f"{scratch}/ck-{new_version()}").awaitTermination()
    got = {r.event_date: r.transaction_count for r in store.read(pos_stream.SALES_METRICS_TABLE).collect()}
    clean = pos_stream.parse_messages(lines).where(is_clean(cleanse.pos_valid()))
    firsts = clean.groupBy(F.to_date("timestamp").alias("d"), "transaction_id").count()
    upper = {r.d: r["count"] for r in firsts.groupBy("d").count().collect()}
    for day, n in got.items():
        assert 0 < n <= upper[day]


def _sale(message_id, transaction_id, amount, when, arrived):
    """A made-up till line."""
    payload = {"transaction_id": transaction_id, "store_id": "S1", "customer_id": "C1", "product_id": "P1",
               "transaction_date": when[:10], "quantity": 1, "unit_price": amount, "amount": amount,
               "event_type": "purchase", "currency": "EUR", "timestamp": when}
    return message_id, "made-up.json", message_id, json.dumps(payload), dt.datetime.fromisoformat(arrived)


def test_first_arrival_counts_and_a_replayed_batch_changes_nothing(spark, scratch):
    def lines(*rows):
        return spark.createDataFrame(list(rows), pos_stream.LINE_SCHEMA)

    def totals():
        return {str(r.event_date): (r.revenue, r.transaction_count) for r in store.read(pos_stream.SALES_METRICS_TABLE).collect()}

    store = Warehouse(spark, f"{scratch}/first-{new_version()}")
    late = _sale(2, "T1", 9.0, "2024-05-01T10:00:00", "2024-05-01T12:00:00")
    early = _sale(1, "T1", 5.0, "2024-05-01T10:00:00", "2024-05-01T11:00:00")
    pos_stream.count_sales(store, lines(late, early), 0)
    assert totals() == {"2024-05-01": (5.0, 1)}
    second = lines(_sale(3, "T1", 7.0, "2024-05-01T10:00:00", "2024-05-02T09:00:00"),
                   _sale(4, "T2", 2.0, "2024-05-02T08:00:00", "2024-05-02T09:00:00"),
                   _sale(5, "T3", 1.0, "2024-04-20T08:00:00", "2024-05-02T09:00:00"))
    for _ in range(2):
        pos_stream.count_sales(store, second, 1)
        assert totals() == {"2024-05-01": (5.0, 1), "2024-05-02": (2.0, 1)}
