"""The staging table that gains the columns of each new file."""

from __future__ import annotations

from tillhouse.run import Run
from tillhouse.sources import evolving
from tillhouse.tables import Warehouse, new_version


def file_lines(spark, **files):
    rows = [(f"crm/{name}.csv", i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def report(store):
    return {(r.source_file[4:-4], r.column_name): (r.stored_rows, r.filled_rows) for r in evolving.filled_columns(store).collect()}


def test_new_files_bring_new_columns(spark, scratch):
    store = Warehouse(spark, f"{scratch}/evolving-{new_version()}")
    # Export files made up for the test.
    first = file_lines(spark, a=["﻿customer_id,city\r", "C1,Rome\r", "C2,\r"], b=["city,tier,city", "Oslo,Gold,Bergen", "short"],
                       broken=["customer_id,never"] + ["short"] * 101, empty=["customer_id,phone"])
    evolving.load_evolving(store, first, Run())
    want = {("a", "customer_id"): (2, 2), ("a", "city"): (2, 1), ("a", "tier"): (2, 0), ("a", "phone"): (2, 0),
            ("b", "customer_id"): (1, 0), ("b", "city"): (1, 1), ("b", "tier"): (1, 1), ("b", "phone"): (1, 0)}
    assert report(store) == want
    assert {r.city for r in store.read(evolving.STAGING_TABLE).collect()} == {"Rome", None, "Oslo"}

    evolving.load_evolving(store, first, Run())
    assert report(store) == want

    # Names that differ in case only, or that the table uses itself, are columns of their own.
    second = file_lines(spark, c=["City,source_file,", "Bonn,x,y"])
    evolving.load_evolving(store, first.unionByName(second), Run())
    got = report(store)
    assert {name: got["c", name] for _, name in got} == {
        "City": (1, 1), "source_file": (1, 1), "": (1, 1), "customer_id": (1, 0), "city": (1, 0), "tier": (1, 0), "phone": (1, 0)}
    assert got["a", "City"] == (2, 0) and got["a", "city"] == (2, 1)
