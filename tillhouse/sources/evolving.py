"""A customer staging table that takes its columns from the files it loads.

Export files change over time: a new one may bring columns that no file had
before. Their names are added to the table before the file's rows are, and rows
of earlier files read NULL there. Nothing is dropped or renamed.

``COLUMNS_TABLE`` tells which file brought each column. It also holds the name
that the column has in the table: catalogs ignore case and some names are taken,
so a name that would clash gets underscores at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.run import Run
from tillhouse.sources import csv_lines, ingest
from tillhouse.sources.landing import stamp
from tillhouse.tables import LOAD, Inputs, Warehouse

STAGING_TABLE = "stg_crm_evolving"
COLUMNS_TABLE = "stg_crm_evolving_columns"
OWN_COLUMNS = ("source_file", "ingestion_timestamp", "file_name", "line_no", LOAD)


def stored_names(store: Warehouse) -> dict[str, str]:
    """Header name to column name, in the order in which the columns came."""
    if not store.exists(COLUMNS_TABLE):
        return {}
    rows = store.read(COLUMNS_TABLE).orderBy("file_name", "position").collect()  # one row per column
    return {r.column_name: r.stored_as for r in rows}


def free_name(header: str, taken: set[str]) -> str:
    name = header.replace("`", "_")
    while not name or name.startswith("_") and name.strip("_") in ("blank", "good", "n_cells", "n_header") or name.lower() in taken:
        name += "_"
    return name


def add_columns(store: Warehouse, files: DataFrame) -> dict[str, str]:
    """Enter the header names of these CSV files that the table lacks; return all of its columns."""
    names = stored_names(store)
    taken, rows = {name.lower() for name in (*names.values(), *OWN_COLUMNS)}, []
    for row in csv_lines.evolve_schema(files).orderBy("position").collect():  # one row per distinct name
        if row.column_name not in names:
            names[row.column_name] = free_name(row.column_name, taken)
            taken.add(names[row.column_name].lower())
            rows.append((row.file_name, row.column_name, names[row.column_name], row.position))
    if rows:
        schema = "file_name string, column_name string, stored_as string, position bigint"
        store.append(store.spark.createDataFrame(rows, schema).coalesce(1), COLUMNS_TABLE)
    return names


def load_evolving(store: Warehouse, lines: DataFrame, run: Run) -> None:
    """Store the good lines of all customer files not loaded before, with every column that a header names.

    A file over the bad-line budget adds neither rows nor columns.
    """
    lines = csv_lines.crm_files(lines)
    report = ingest.file_report(STAGING_TABLE, ingest.with_headers(csv_lines.parse_crm(lines), lines)).where("accepted").persist()
    unrecorded, new_files = ingest.not_recorded(store, STAGING_TABLE, report)
    new_lines = lines.join(new_files.select("file_name"), "file_name", "left_semi")
    names = add_columns(store, new_lines)
    types = {field.name: field.dataType for field in csv_lines.CRM_SCHEMA}
    schema = T.StructType([
        T.StructField(stored, types.get(header, T.StringType()), metadata={"header": header}) for header, stored in names.items()
    ])
    rows = csv_lines.parse_files(new_lines, schema, ["updated_at"]).where("_good")
    store.append(stamp(rows, run).select(*schema.names, "source_file", "ingestion_timestamp"), STAGING_TABLE)
    entries = unrecorded.select("target_table", "file_name", F.col("good_lines").alias("rows_loaded"))
    store.append(entries.withColumn("ingestion_timestamp", run.ts_col()), ingest.LOADED_FILES_TABLE)
    report.unpersist()


def filled_columns(store: Warehouse) -> DataFrame:
    """Per file and column of the staging table: the file's rows and those in which the column is not NULL."""
    names = stored_names(store)
    counts = store.read(STAGING_TABLE).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("stored_rows"), *[F.count(f"`{stored}`").alias(f"_{i}") for i, stored in enumerate(names.values())]
    )
    cells = [F.struct(F.lit(header).alias("column_name"), F.col(f"_{i}").alias("filled_rows")) for i, header in enumerate(names)]
    return counts.select("source_file", "stored_rows", F.explode(F.array(*cells)).alias("_cell")).select(
        "source_file", "_cell.column_name", "stored_rows", "_cell.filled_rows"
    )


def run_load_evolving_staging(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load all customer export files into the evolving staging table; return how far each file fills its columns."""
    store = warehouse or Warehouse.default(spark)
    load_evolving(store, Inputs(spark, tables).csv_lines, Run())
    return filled_columns(store)
