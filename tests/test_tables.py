"""The table store: what each writer gets back, also when several write at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tillhouse import tables as table_store
from tillhouse.tables import Warehouse, new_version


def _store(spark, scratch):
    return Warehouse(spark, f"{scratch}/store-{new_version()}")


def test_replace_returns_its_own_rows(spark, scratch):
    store = _store(spark, scratch)
    first = store.replace(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    store.replace(spark.createDataFrame([(3,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [3]
    assert sorted(r.x for r in first.collect()) == [1, 2]
    assert not store.exists("missing")


def test_replace_partitions_drops_emptied_values(spark, scratch):
    store = _store(spark, scratch)
    store.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "x int, p string"), "t", partition_by="p")
    store.replace_partitions(spark.createDataFrame([(4, "a"), (5, "c")], "x int, p string"), "t", "p", ["a", "b", "c"])
    assert sorted((r.x, r.p) for r in store.read("t").collect()) == [(3, None), (4, "a"), (5, "c")]
    store.replace_partitions(spark.createDataFrame([(6, None)], "x int, p string"), "t", "p", [None])
    assert sorted((r.x, r.p) for r in store.read("t").collect()) == [(4, "a"), (5, "c"), (6, None)]


def test_appending_a_load_again_replaces_it_and_new_columns_arrive(spark, scratch):
    store = _store(spark, scratch)
    store.append(spark.createDataFrame([(1,)], "x int"), "t", load="one")
    store.append(spark.createDataFrame([(1,)], "x int"), "t", load="one")
    added = store.append(spark.createDataFrame([("new", 2)], "y string, x int"), "t")
    assert [tuple(r) for r in added.collect()] == [("new", 2)]
    assert sorted((r.x, r.y) for r in store.read("t").collect()) == [(1, None), (2, "new")]


def test_writers_at_once_get_exactly_their_rows(spark, scratch):
    store = _store(spark, scratch)

    def write(i):
        rows = spark.range(2000).selectExpr(f"id * 0 + {i} AS x", "id % 5 AS p")
        table = "same" if i % 2 else f"own_{i}"
        got = store.replace(rows, table, partition_by="p" if i % 3 else None)
        store.append(rows.select("x"), "log")
        return [tuple(r) for r in got.groupBy("x").count().collect()] == [(i, 2000)]

    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(write, range(12)))
    assert store.read("log").count() == 24_000
    assert store.read("same").count() == 2000


def test_a_cluster_may_keep_its_tables_in_a_mounted_folder(spark, scratch, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    before = spark.conf.get("spark.tillhouse.warehouse")
    spark.conf.set("spark.tillhouse.warehouse", f"file:{scratch}/mounted-{new_version()}")
    try:
        rows = Warehouse.default(spark).append(spark.createDataFrame([(1,), (2,)], "x int"), "t")
        assert sorted(r.x for r in rows.collect()) == [1, 2]
        monkeypatch.setattr(table_store, "is_shared", lambda *_: False)
        with pytest.raises(ValueError, match="local to one machine"):
            Warehouse.default(spark)
    finally:
        spark.conf.set("spark.tillhouse.warehouse", before)
