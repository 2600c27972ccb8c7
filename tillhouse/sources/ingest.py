"""Routing of landing files to staging tables, rerun-safe.

Files are routed by folder prefix and extension: ``pos/*.json`` to the POS
staging table, ``ecommerce/*.json`` to the order staging table, ``crm/*.csv``
and ``erp/*.csv`` to the customer and inventory staging tables. A file over
the bad-line budget loads nothing.

The ``loaded_files`` table names every file once its rows are stored. It
outlives the rows, so retention never makes a file load again. Rows newer than
the last entry come from a run that stopped in between; their files are only
entered.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.run import Run
from tillhouse.sources import csv_lines, json_lines
from tillhouse.sources.landing import BAD_LINE_BUDGET, LOAD_REPORT_TABLE, stamp
from tillhouse.tables import Inputs, Warehouse

log = logging.getLogger(__name__)

POS_STAGING = "stg_pos_transactions"
ORDER_STAGING = "stg_ecommerce_orders"
CRM_STAGING = "stg_crm_customers"
ERP_STAGING = "stg_erp_inventory"
LOADED_FILES_TABLE = "loaded_files"


def _routed(lines: DataFrame, prefix: str, suffix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix))


def with_headers(parsed: DataFrame, csv_text: DataFrame) -> DataFrame:
    """Parsed lines and the headers, so that files with nothing else count too. A header is neither good nor bad."""
    header = csv_lines.clean_text(csv_text).where(F.col("line_no") == 1).select(
        "file_name", "line_no", F.lit(False).alias("_good"), F.lit(True).alias("_blank")
    )
    return parsed.unionByName(header, allowMissingColumns=True)


def parsed_sources(json_text: DataFrame, csv_text: DataFrame) -> list[tuple[str, DataFrame, list[str]]]:
    """(staging table, parsed lines with _good/_blank, staging columns) per route."""
    pos = json_lines.parse_lines(_routed(json_text, "pos/", ".json"), json_lines.POS_SCHEMA)
    orders = json_lines.parse_lines(_routed(json_text, "ecommerce/", ".json"), json_lines.ORDER_SCHEMA)
    crm = with_headers(csv_lines.parse_crm(csv_text), _routed(csv_text, "crm/", ".csv"))
    erp = with_headers(csv_lines.parse_erp(csv_text), _routed(csv_text, "erp/", ".csv"))
    return [
        (POS_STAGING, pos, [f.name for f in json_lines.POS_SCHEMA.fields]),
        (ORDER_STAGING, orders, [f.name for f in json_lines.ORDER_SCHEMA.fields]),
        (CRM_STAGING, crm, [f.name for f in csv_lines.CRM_SCHEMA.fields]),
        (ERP_STAGING, erp, [f.name for f in csv_lines.ERP_SCHEMA.fields]),
    ]


def file_report(target: str, parsed: DataFrame) -> DataFrame:
    """Per routed file: good and bad lines and whether it is accepted."""
    bad = ~F.col("_good") & ~F.col("_blank")
    return parsed.groupBy("file_name").agg(
        F.count_if("_good").alias("good_lines"), F.count_if(bad).alias("bad_lines")
    ).select(
        F.lit(target).alias("target_table"),
        "file_name",
        "good_lines",
        "bad_lines",
        (F.col("bad_lines") <= BAD_LINE_BUDGET).alias("accepted"),
    )


def not_recorded(store: Warehouse, target: str, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of ``files``: those without an entry for ``target``, and those of them whose rows are not stored either."""
    recorded, since = None, None
    if store.exists(LOADED_FILES_TABLE):
        recorded = store.read(LOADED_FILES_TABLE).where(F.col("target_table") == target)
        since = recorded.agg(F.max("ingestion_timestamp")).first()[0]
        files = files.join(recorded.select("file_name"), "file_name", "left_anti")
    if not store.exists(target):
        return files, files
    stored = store.read(target)
    if since is not None:
        stored = stored.where(F.col("ingestion_timestamp") > F.lit(since))
    return files, files.join(stored.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_anti")


def ingest(store: Warehouse, json_text: DataFrame, csv_text: DataFrame, run: Run) -> DataFrame:
    """Load every routed file not loaded before; return the per-table summary over all routed files."""
    summaries = []
    for target, parsed, columns in parsed_sources(json_text, csv_text):
        report = file_report(target, parsed).persist()  # one small row per file
        summaries.append(report)
        unrecorded, new_files = not_recorded(store, target, report.where("accepted"))
        if empty := new_files.where(F.col("good_lines") == 0).count():
            log.warning("%s files for %s loaded zero rows; the load report names them", empty, target)
        rows = parsed.where("_good").join(new_files.select("file_name"), "file_name", "left_semi")
        store.append(stamp(rows, run).select(*columns, "source_file", "ingestion_timestamp"), target)
        entries = unrecorded.select("target_table", "file_name", F.col("good_lines").alias("rows_loaded"))
        store.append(entries.withColumn("ingestion_timestamp", run.ts_col()), LOADED_FILES_TABLE)
    all_reports = summaries[0]
    for r in summaries[1:]:
        all_reports = all_reports.unionByName(r)
    store.append(all_reports.withColumn("ingestion_timestamp", run.ts_col()), LOAD_REPORT_TABLE, load=run.run_id)
    summary = all_reports.groupBy("target_table").agg(
        F.count_if("accepted").alias("files_loaded"),
        F.count_if(~F.col("accepted")).alias("files_rejected"),
        F.sum(F.when(F.col("accepted"), F.col("good_lines")).otherwise(0)).cast("bigint").alias("rows_loaded"),
    )
    return summary


def run_ingest_sources(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Route the landing lines of ``tables`` into the warehouse's staging tables."""
    store = warehouse or Warehouse.default(spark)
    inputs = Inputs(spark, tables)
    summary = ingest(store, inputs.message_lines(), inputs.csv_lines, Run())
    return summary.select(
        "target_table",
        F.col("files_loaded").cast("bigint"),
        F.col("files_rejected").cast("bigint"),
        "rows_loaded",
    )
