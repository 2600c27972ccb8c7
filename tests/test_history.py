"""Type 2 customer history: versions, laws and the incremental paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillhouse.operators import history
from tillhouse.plans import dimensions
from tillhouse.tables import Inputs

CRM_DDL = (
    "customer_id string, first_name string, last_name string, email string, loyalty_status string, city string, "
    "country string, membership_tier string, updated_at timestamp, source_file string, ingestion_timestamp timestamp"
)


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def crm(cid, tier, city, day, file="f1", loaded=None, last="Lee", member=None):
    # Names, e-mails and cities are made up for the test.
    return (cid, "Ann", last, f"{cid}@x.test", tier, city, "GB", member, t(day), file, loaded or t(day, 12))


def versions(df):
    return [
        (r.customer_id, r.loyalty_status, r.city, r.valid_from, r.valid_to, r.is_current)
        for r in df.orderBy("customer_id", "valid_from").collect()
    ]


def test_versions_follow_tracked_changes(spark):
    rows = [
        crm("C1", "Gold", "York", 1),
        crm("C1", "Gold", "York", 2, member="Student"),  # untracked change only
        crm("C1", "Silver", "York", 3),
        crm("C1", "Gold", "York", 5),  # back to an earlier value
        crm("C1", "Gold", None, 6),  # to NULL
        crm("C1", "Gold", None, 7),
        crm("C1", "Gold", "York", 8),  # from NULL
        crm("C2", "Bronze", "Leeds", 4),
        crm(None, "Gold", "X", 4),
    ]
    dim = dimensions.build_customer_dimension(spark.createDataFrame(rows, CRM_DDL))
    assert versions(dim) == [
        ("C1", "Gold", "York", t(1), t(3), False),
        ("C1", "Silver", "York", t(3), t(5), False),
        ("C1", "Gold", "York", t(5), t(6), False),
        ("C1", "Gold", None, t(6), t(8), False),
        ("C1", "Gold", "York", t(8), None, True),
        ("C2", "Bronze", "Leeds", t(4), None, True),
    ]
    keys = [r.customer_sk for r in dim.collect()]
    assert len(set(keys)) == len(keys) and all(k >= 0 for k in keys)


def test_conflicting_rows_resolved_by_load_time_then_values(spark):
    rows = [
        crm("C1", "Gold", "York", 1, loaded=t(1, 12)),
        crm("C1", "Silver", "York", 1, loaded=t(1, 13)),  # later load wins
        crm("C2", "Gold", "York", 1, loaded=t(1, 12)),
        crm("C2", "Silver", "York", 1, loaded=t(1, 12)),  # tie: greatest tier string wins
    ]
    dim = dimensions.build_customer_dimension(spark.createDataFrame(rows, CRM_DDL))
    assert {(r.customer_id, r.loyalty_status) for r in dim.collect()} == {("C1", "Silver"), ("C2", "Silver")}


def test_surrogate_key_is_stable_and_matches_the_formula(spark):
    rows = [crm("C1", "Gold", "York", 1)]
    dim = dimensions.build_customer_dimension(spark.createDataFrame(rows, CRM_DDL))
    key = dim.first().customer_sk
    import hashlib

    micros = int((t(1) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert key == int(hashlib.md5(f"C1:{micros}".encode()).hexdigest()[:15], 16)


def _laws(dim):
    rows = dim.collect()
    current = {}
    for r in rows:
        current[r.customer_id] = current.get(r.customer_id, 0) + (1 if r.is_current else 0)
    assert set(current.values()) == {1}
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r.customer_id, []).append(r)
    for vs in by_customer.values():
        vs.sort(key=lambda r: r.valid_from)
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to == b.valid_from
            assert any(getattr(a, c) != getattr(b, c) for c in dimensions.TRACKED)


def test_dimension_laws_on_sample_tables(spark, tables):
    _laws(dimensions.build_customer_dimension(Inputs(spark, tables).crm_exports))


def test_apply_batch_in_order_equals_full_build(spark):
    rows = [
        crm("C1", "Gold", "York", 1, file="a"),
        crm("C1", "Silver", "York", 3, file="b"),
        crm("C2", "Bronze", "Leeds", 2, file="a"),
        crm("C2", "Bronze", "Leeds", 4, file="b"),
        crm("C3", "Gold", "Hull", 4, file="b"),
    ]
    all_rows = spark.createDataFrame(rows, CRM_DDL)
    first = dimensions.build_customer_dimension(all_rows.where(F.col("source_file") == "a"))
    batch = dimensions.crm_input(all_rows.where(F.col("source_file") == "b"))
    applied = dimensions.apply(first, batch)
    assert versions(applied) == versions(dimensions.build_customer_dimension(all_rows))
    _laws(applied)
    again = dimensions.apply(applied, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, applied.collect()))


def test_stale_and_equal_batch_rows_change_nothing(spark):
    existing = dimensions.build_customer_dimension(
        spark.createDataFrame([crm("C1", "Gold", "York", 5)], CRM_DDL)
    )
    batch = dimensions.crm_input(
        spark.createDataFrame(
            [crm("C1", "Silver", "York", 4), crm("C1", "Gold", "York", 6), crm("C9", "Gold", "Hull", 1)], CRM_DDL
        )
    )
    changes = dimensions.detect_changes(existing, batch).collect()
    assert [(r.customer_id, r.change_type) for r in changes] == [("C9", "NEW")]
    assert dimensions.expire(existing, batch).count() == 0


def _sequential_replay(spark, crm_rows):
    """Brute force: apply each file's rows in load order with apply_batch."""
    inputs = dimensions.crm_input(crm_rows)
    order = (
        inputs.groupBy("source_file").agg(F.max("ingestion_timestamp").alias("loaded")).orderBy("loaded", "source_file")
    )
    dim = None
    for (name,) in order.select("source_file").collect():
        batch = inputs.where(F.col("source_file") == name)
        if dim is None:
            dim = history.versions_from_rows(batch, "customer_id", "updated_at", dimensions.TRACKED)
        else:
            dim = dimensions.apply(dim, batch)
        dim = spark.createDataFrame(dim.collect(), dim.schema)  # keep the plan small
    return dim


def test_replay_equals_file_by_file_application(spark):
    rows = [
        crm("C1", "Gold", "York", 1, file="f1", loaded=t(1, 12)),
        crm("C1", "Silver", "York", 10, file="f3", loaded=t(10, 12)),
        # A late file: loaded after f3 but dated between f1 and f3.
        crm("C1", "Bronze", "York", 5, file="f2", loaded=t(11, 12)),
        crm("C2", "Gold", "Hull", 5, file="f2", loaded=t(11, 12)),
        crm("C2", "Gold", "Hull", 1, file="f1", loaded=t(1, 12)),
        crm("C3", "Gold", "Hull", 10, file="f3", loaded=t(10, 12)),
        crm("C3", "Silver", "Hull", 11, file="f4", loaded=t(12, 12)),
    ]
    crm_rows = spark.createDataFrame(rows, CRM_DDL)
    replayed = dimensions.incremental_replay(crm_rows)
    assert versions(replayed) == versions(_sequential_replay(spark, crm_rows))
    # The late row for C1 is stale by then and is ignored.
    assert ("C1", "Bronze") not in {(v[0], v[1]) for v in versions(replayed)}


def test_replay_orders_files_by_their_usable_rows(spark):
    rows = [
        crm("C1", "Gold", "York", 2, file="a", loaded=t(2, 12)),
        crm(None, "Gold", "York", 2, file="a", loaded=t(20)),  # no customer: says nothing about the order
        crm("C1", "Silver", "York", 5, file="b", loaded=t(5, 12)),
    ]
    replayed = dimensions.incremental_replay(spark.createDataFrame(rows, CRM_DDL))
    assert [v[1] for v in versions(replayed)] == ["Gold", "Silver"]


def test_replay_equals_file_by_file_on_sample_tables(spark, tables):
    crm_rows = Inputs(spark, tables).crm_exports
    want = sorted(map(tuple, _sequential_replay(spark, crm_rows).select(dimensions.DIMENSION_COLUMNS).collect()))
    got = sorted(map(tuple, dimensions.incremental_replay(crm_rows).collect()))
    assert got == want


def test_drift_lists_versions_a_late_file_changes(spark):
    rows = [
        crm("C1", "Gold", "York", 1, file="f1", loaded=t(1, 12)),
        crm("C1", "Silver", "York", 10, file="f3", loaded=t(10, 12)),
        crm("C1", "Bronze", "York", 5, file="f2", loaded=t(11, 12)),  # late file
        crm("C2", "Gold", "Hull", 1, file="f1", loaded=t(1, 12)),
    ]
    crm_rows = spark.createDataFrame(rows, CRM_DDL)
    drift = dimensions.dimension_drift(
        dimensions.build_customer_dimension(crm_rows), dimensions.incremental_replay(crm_rows)
    )
    got = sorted((r.customer_id, r.valid_from, r.in_full, r.in_incremental, r.differs) for r in drift.collect())
    assert got == [
        ("C1", t(1), True, True, True),  # ends at day 5 in the full history, day 10 in the replay
        ("C1", t(5), True, False, False),
    ]
    same = dimensions.dimension_drift(dimensions.build_customer_dimension(crm_rows),
                                      dimensions.build_customer_dimension(crm_rows))
    assert same.count() == 0
