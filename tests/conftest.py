"""Shared fixtures: one local Spark session, DuckDB views over the sample tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = ("pos_txn", "web_orders", "crm_exports", "erp_stock", "pos_lines", "csv_lines", "retail_txns",
          "member_profiles")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tillhouse-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from tillhouse.session import get_session

    session = get_session(
        "local[4]",
        app_name="tillhouse-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.tillhouse.warehouse": f"{scratch}/warehouse",
            "spark.sql.warehouse.dir": f"{scratch}/spark-warehouse",
            "spark.driver.memory": "4g",
            # Tests set their own shared checkpoint folder; a cluster names its own.
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=repr)


def assert_same_rows(spark_df, duck_con, sql: str, ordered: bool = False):
    got = normalized([tuple(r) for r in spark_df.collect()], ordered)
    want = normalized(duck_con.execute(sql).fetchall(), ordered)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want
