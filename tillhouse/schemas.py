"""Declared schemas of the warehouse tables, with their NOT NULL columns.

Parquet accepts any nullability, so NOT NULL is enforced before a write
(``require_declared``): a table with a NULL in a declared column is not
written. ``create_missing`` gives every declared table an empty first version
so that readers find it before the first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_sk", T.LongType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("loyalty_status", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("valid_from", T.TimestampType(), False),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType(), False),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("latest_update", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FACT_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), False),
        T.StructField("customer_sk", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DATA_QUALITY_AUDIT = T.StructType(
    [
        T.StructField("audit_id", T.StringType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("check_timestamp", T.TimestampType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("check_category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_total", T.LongType()),
        T.StructField("records_passed", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("error_details", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)

DECLARED = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_product": DIM_PRODUCT,
    "fact_transactions": FACT_TRANSACTIONS,
    "data_quality_audit": DATA_QUALITY_AUDIT,
}


def not_null_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def null_counts(df: DataFrame, schema: T.StructType) -> dict[str, int]:
    """NULLs per declared NOT NULL column, in one aggregate pass."""
    columns = not_null_columns(schema)
    if not columns:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


class DeclaredSchemaViolation(ValueError):
    """A table has NULLs in declared NOT NULL columns; it is not written."""


def require_declared(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the declared column order, after checking its NOT NULL columns."""
    schema = DECLARED[table]
    bad = {c: n for c, n in null_counts(df, schema).items() if n}
    if bad:
        raise DeclaredSchemaViolation(f"{table}: NULL values in declared NOT NULL columns {bad}")
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def create_missing(store) -> list[str]:
    """Give each declared table an empty first version if it has none; return the created names."""
    created = []
    for name, schema in DECLARED.items():
        if not store.exists(name):
            store.replace(store.spark.createDataFrame([], schema), name)
            created.append(name)
    return created
