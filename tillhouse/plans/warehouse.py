"""Warehouse runs: the full build, the audit log, retention, reprocessing of
quarantined rows and the resumable nightly refresh.

Each step writes its tables through ``Warehouse`` (new versions, never
overwriting), and later steps read what earlier steps wrote, so lineage is
cut at every table and a stopped run can resume from its last finished step.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators.asof import frequent_keys
from tillhouse.operators.rules import split_by_rules
from tillhouse.plans import cleanse, dimensions, facts, quality
from tillhouse.run import Run
from tillhouse.sources import ingest as ingest_mod
from tillhouse.sources import landing
from tillhouse.tables import Inputs, Warehouse, new_version

log = logging.getLogger(__name__)

AUDIT_TABLE = "data_quality_audit"
RUN_STEPS_TABLE = "refresh_steps"
BEGUN = "begun"

AUDIT_COLUMNS = [f.name for f in schemas.DATA_QUALITY_AUDIT.fields]


# --------------------------------------------------------------- audit


def _audit(run: Run, category: str, check_name: Column, status: Column, total: Column, passed: Column,
           failed: Column, details: Column, table: Column) -> list[Column]:
    return [
        F.concat_ws(":", F.lit(run.run_id), F.lit(category), check_name, F.coalesce(table, F.lit(""))).alias(
            "audit_id"
        ),
        F.lit(run.run_id).alias("pipeline_run_id"),
        run.ts_col().alias("check_timestamp"),
        check_name.alias("check_name"),
        F.lit(category).alias("check_category"),
        status.alias("status"),
        total.cast("bigint").alias("records_total"),
        passed.cast("bigint").alias("records_passed"),
        failed.cast("bigint").alias("records_failed"),
        details.alias("error_details"),
        table.alias("table_name"),
    ]


def ingestion_audit(report: DataFrame, run: Run) -> DataFrame:
    """One INGESTION row per landing file of a load report (with good_lines)."""
    status = F.when(F.col("status") == "REJECTED", "FAIL").when(F.col("status") == "EMPTY", "WARNING").otherwise(
        "PASS"
    )
    details = F.when(
        F.col("bad_lines") > 0,
        F.concat(F.lit("first bad lines: "), F.array_join(F.col("first_bad_lines").cast("array<string>"), ",")),
    )
    return report.select(
        *_audit(run, "INGESTION", F.lit("load"), status, F.col("good_lines") + F.col("bad_lines"),
                F.col("rows_loaded"), F.col("bad_lines"), details, F.col("file_name"))
    )


def cleansing_audit(staging: DataFrame, valid: Column, table: str, run: Run) -> DataFrame:
    """One TRANSFORMATION row for the cleansing of a staging table."""
    clean = F.coalesce(valid, F.lit(False))
    counts = staging.agg(F.count(F.lit(1)).alias("_total"), F.count_if(clean).alias("_passed"))
    failed = F.col("_total") - F.col("_passed")
    status = F.when(failed < F.col("_total") * 0.01, "PASS").otherwise("WARNING")
    details = F.concat(F.lit("quarantined "), failed.cast("string"), F.lit(" rows"))
    return counts.select(
        *_audit(run, "TRANSFORMATION", F.lit("cleanse"), status, F.col("_total"), F.col("_passed"), failed,
                details, F.lit(table))
    )


def validation_audit(report: DataFrame, run: Run) -> DataFrame:
    """One VALIDATION row per warehouse check of a check report."""
    status = F.when(F.col("passed"), "PASS").otherwise("FAIL")
    details = F.when(~F.col("passed"), F.concat(F.col("test_name"), F.lit(" failed")))
    return report.select(
        *_audit(run, "VALIDATION", F.col("test_name"), status, F.lit(None), F.lit(None), F.col("failures"),
                details, F.lit("fact_transactions"))
    )


def audit_rows(inputs: Inputs, store: Warehouse, run: Run) -> DataFrame:
    """Audit rows of one run: every landing file, both cleansings, the four checks on the written tables."""
    report = landing.load_report_detail(inputs.pos_lines, inputs.csv_lines)
    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    dim = store.replace(dimensions.with_unknown_member(dim), dimensions.CUSTOMER_DIMENSION)
    fact = facts.write_fact(store, facts.build_fact(inputs, dim.where(F.col("customer_sk") != -1), run))
    checks = quality.check_report(fact, dim)
    return (
        ingestion_audit(report, run)
        .unionByName(cleansing_audit(inputs.pos_txn, cleanse.pos_valid(), "pos_txn", run))
        .unionByName(cleansing_audit(inputs.web_orders, cleanse.order_valid(), "web_orders", run))
        .unionByName(validation_audit(checks, run))
    )


def run_audit_log(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append this run's audit rows to the audit table and return them."""
    store = warehouse or Warehouse.default(spark)
    run = Run()
    return store.append(audit_rows(Inputs(spark, tables), store, run), AUDIT_TABLE, load=run.run_id)


# ---------------------------------------------------------- full build


def build_warehouse(inputs: Inputs, store: Warehouse, run: Run | None = None) -> DataFrame:
    """Build every warehouse table from the four staging tables; return the fact.

    Clean and quarantine tables are written first and the fact is built from
    the written clean tables, so staging is scanned once per output. The run
    fails, writing no fact, when a fact row has no transaction id; checks and
    audit rows follow the fact write.
    """
    run = run or Run()
    schemas.create_missing(store)
    store.replace(cleanse.cleanse_pos(inputs.pos_txn, run), cleanse.POS_CLEAN_TABLE)
    store.replace(cleanse.quarantine_pos(inputs.pos_txn, run), cleanse.POS_QUARANTINE_TABLE)
    store.replace(cleanse.cleanse_orders(inputs.web_orders, run), cleanse.ORDERS_CLEAN_TABLE)
    store.replace(cleanse.quarantine_orders(inputs.web_orders, run), cleanse.ORDERS_QUARANTINE_TABLE)
    cleanse.quarantine_summary(
        store.read(cleanse.POS_QUARANTINE_TABLE), store.read(cleanse.ORDERS_QUARANTINE_TABLE)
    ).createOrReplaceTempView(cleanse.SUMMARY_VIEW)

    dim = dimensions.build_customer_dimension(inputs.crm_exports)
    store.replace(
        schemas.require_declared(dimensions.with_unknown_member(dim), dimensions.CUSTOMER_DIMENSION),
        dimensions.CUSTOMER_DIMENSION,
    )
    store.replace(dimensions.scd1_products(inputs.erp_stock, run), dimensions.PRODUCT_DIMENSION)
    stored_dim = store.read(dimensions.CUSTOMER_DIMENSION)
    versions = stored_dim.where(F.col("customer_sk") != -1)

    orders_clean = store.read(cleanse.ORDERS_CLEAN_TABLE)
    pos_clean = store.read(cleanse.POS_CLEAN_TABLE)
    sales = facts.unify(orders_clean, pos_clean)
    # Looked for in the written tables, where the filter reaches the files, instead of computing the fact twice.
    facts.require_transaction_ids(sales.withColumnRenamed("txn_id", "transaction_id"))
    stored_fact = facts.write_fact(store, facts.fact_of(sales, versions))

    report = quality.check_report(stored_fact, stored_dim)
    audit = (
        cleansing_audit(inputs.pos_txn, cleanse.pos_valid(), "pos_txn", run)
        .unionByName(cleansing_audit(inputs.web_orders, cleanse.order_valid(), "web_orders", run))
        .unionByName(validation_audit(report, run))
    )
    unresolved = stored_fact.where(F.col("customer_sk") == -1).count()
    if unresolved:
        log.warning("%s facts have no customer version (key -1)", unresolved)
        spark = stored_fact.sparkSession
        warn = spark.createDataFrame([(unresolved,)], "n bigint").select(
            *_audit(run, "VALIDATION", F.lit("unresolved_customer"), F.lit("WARNING"), F.lit(None), F.lit(None),
                    F.col("n"), F.lit("facts with customer key -1"), F.lit("fact_transactions"))
        )
        audit = audit.unionByName(warn)
    store.append(audit, AUDIT_TABLE)
    failed = [r.test_name for r in report.collect() if not r.passed]
    if failed:
        raise quality.ChecksFailed([r.asDict() for r in report.collect()])
    return stored_fact


def run_build_warehouse(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    return build_warehouse(Inputs(spark, tables), warehouse or Warehouse.default(spark))


# ----------------------------------------------------------- retention

STAGING_RETENTION = dt.timedelta(days=7)
QUARANTINE_RETENTION = dt.timedelta(days=90)


def apply_retention(inputs: Inputs, store: Warehouse, run_ts: dt.datetime, run: Run | None = None) -> DataFrame:
    """Rewrite staging and quarantine tables with only the rows inside their retention.

    Each table's kept rows become its new version; the counts come from the
    input's row count (Parquet metadata) and the written table.
    """
    run = run or Run()
    staging_cut = F.lit(run_ts - STAGING_RETENTION).cast("timestamp")
    quarantine_cut = F.lit(run_ts - QUARANTINE_RETENTION).cast("timestamp")
    tables = [
        ("pos_txn", ingest_mod.POS_STAGING, inputs.pos_txn, staging_cut),
        ("web_orders", ingest_mod.ORDER_STAGING, inputs.web_orders, staging_cut),
        ("crm_exports", ingest_mod.CRM_STAGING, inputs.crm_exports, staging_cut),
        ("erp_stock", ingest_mod.ERP_STAGING, inputs.erp_stock, staging_cut),
        ("quarantine_pos", cleanse.POS_QUARANTINE_TABLE, cleanse.quarantine_pos(inputs.pos_txn, run), quarantine_cut),
        ("quarantine_orders", cleanse.ORDERS_QUARANTINE_TABLE,
         cleanse.quarantine_orders(inputs.web_orders, run), quarantine_cut),
    ]
    rows = []
    for label, table, df, cut in tables:
        df = store.read(table) if store.exists(table) else df
        total = df.count()
        kept = store.replace(df.where(F.col("ingestion_timestamp") >= cut), table).count()
        rows.append((label, kept, total - kept))
    spark = inputs.spark
    return spark.createDataFrame(rows, "table_name string, rows_kept bigint, rows_removed bigint")


def run_apply_retention(
    spark: SparkSession, tables: str, run_ts: dt.datetime = dt.datetime(2025, 1, 15),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    return apply_retention(Inputs(spark, tables), warehouse or Warehouse.default(spark), run_ts)


# --------------------------------------------------------- reprocessing


def apply_corrections(quarantined: DataFrame, corrections: DataFrame, key: str) -> DataFrame:
    """Quarantined rows with corrected values: a non-NULL correction replaces the value.

    ``corrections`` holds ``key`` and any of the row's columns; each key may
    appear once. The reason and quarantine time are dropped so the rows can be
    judged again.
    """
    fixed_columns = [c for c in corrections.columns if c != key]
    renamed = corrections.select(key, *[F.col(c).alias(f"_fix_{c}") for c in fixed_columns])
    joined = quarantined.join(renamed, key, "left")
    out = []
    for c in quarantined.columns:
        if c in ("rejection_reason", "quarantined_at"):
            continue
        out.append(F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c) if c in fixed_columns else F.col(c))
    return joined.select(*out)


def reprocess_pos_quarantine(
    store: Warehouse, quarantined: DataFrame, corrections: DataFrame, run: Run
) -> DataFrame:
    """Judge corrected POS quarantine rows again and merge the ones now clean into the fact.

    Returns, per original rejection reason, how many rows were reprocessed,
    how many now pass and how many stay quarantined. Rows that still fail keep
    their new first reason in the new quarantine version.
    """
    fixed = apply_corrections(quarantined, corrections, "transaction_id")
    clean, still = split_by_rules(fixed, cleanse.pos_valid(), cleanse.pos_reasons())
    dim = store.read(dimensions.CUSTOMER_DIMENSION).where(F.col("customer_sk") != -1)
    new_pos = clean.select(*cleanse.POS_CLEAN_COLUMNS, run.ts_col().alias("cleansed_at"))
    # Clean versions of the same sales compete, from either channel, so that a corrected old one never replaces a newer one.
    ids = new_pos.select("transaction_id")
    stored = store.read(cleanse.POS_CLEAN_TABLE).join(ids, "transaction_id", "left_semi")
    orders = store.read(cleanse.ORDERS_CLEAN_TABLE).join(ids.withColumnRenamed("transaction_id", "order_id"), "order_id", "left_semi")
    new_pos = new_pos.unionByName(stored.select(new_pos.columns))
    latest = facts.dedup_latest(facts.unify(orders, new_pos))
    fact_rows = facts.to_fact(facts.point_in_time_lookup(latest, dim, frequent_keys(new_pos, "customer_id")))
    facts.merge_into_fact(store, fact_rows)
    store.replace(still.withColumn("quarantined_at", run.ts_col()), cleanse.POS_QUARANTINE_TABLE)
    outcome = quarantined.join(
        clean.select("transaction_id").distinct().withColumn("_now_clean", F.lit(True)), "transaction_id", "left"
    )
    return outcome.groupBy("rejection_reason").agg(
        F.count(F.lit(1)).alias("reprocessed"),
        F.count_if(F.coalesce("_now_clean", F.lit(False))).alias("now_clean"),
        F.count_if(~F.coalesce("_now_clean", F.lit(False))).alias("still_quarantined"),
    )


# ------------------------------------------------------ nightly refresh

class NightlyRefresh:
    """The scheduled daily run, resumable step by step.

    Steps: ingest new landing files; cleanse staging rows loaded since the
    previous run; apply them to the customer and product dimensions; upsert
    the fact; run the checks and append the audit. Each finished step is
    recorded with the run id in ``refresh_steps``; running again with the same
    run id skips finished steps, and each step is idempotent, so a run that
    stopped part-way resumes where it stopped. The time that the run's rows carry
    is recorded before the first step, so that a new process goes on with it.
    """

    def __init__(self, store: Warehouse, inputs: Inputs, run: Run | None = None):
        self.store = store
        self.inputs = inputs
        self.run = run or Run()
        if begun := [r.run_ts for r in self._steps() if r.step == BEGUN]:
            self.run = Run(ts=begun[0], run_id=self.run.run_id)

    # bookkeeping
    def _steps(self) -> list:
        if not self.store.exists(RUN_STEPS_TABLE):
            return []
        return self.store.read(RUN_STEPS_TABLE).where(F.col("run_id") == self.run.run_id).collect()

    def finished(self) -> set[str]:
        return {r.step for r in self._steps()} - {BEGUN}

    def _mark(self, step: str, detail: str = "") -> None:
        spark = self.inputs.spark
        row = spark.createDataFrame(
            [(self.run.run_id, step, self.run.ts, detail)], "run_id string, step string, run_ts timestamp, detail string"
        )
        self.store.append(row, RUN_STEPS_TABLE, load=f"{self.run.run_id}-{step}")

    def _since(self) -> dt.datetime | None:
        """Load time up to which earlier runs processed staging rows."""
        if not self.store.exists(RUN_STEPS_TABLE):
            return None
        done = self.store.read(RUN_STEPS_TABLE).where(
            (F.col("step") == "checks") & (F.col("run_id") != self.run.run_id)
        )
        row = done.agg(F.max("run_ts")).first()
        return row[0] if row else None

    def _staging(self, df: DataFrame, since: dt.datetime | None) -> DataFrame:
        until = F.lit(self.run.ts).cast("timestamp")
        cond = F.col("ingestion_timestamp") <= until
        if since is not None:
            cond = cond & (F.col("ingestion_timestamp") > F.lit(since).cast("timestamp"))
        return df.where(cond)

    def staging(self, name: str, base: DataFrame, since: dt.datetime | None) -> DataFrame:
        """Rows of a staging source loaded in this run's window: the given table plus rows ingested into the warehouse."""
        rows = base
        if self.store.exists(name):
            rows = rows.unionByName(self.store.read(name), allowMissingColumns=True).select(base.columns)
        return self._staging(rows, since)

    def execute(self) -> DataFrame:
        if not self._steps():
            self._mark(BEGUN)
        done = self.finished()
        since = self._since()
        steps: list[tuple[str, Callable[[], None]]] = [
            ("ingest", lambda: self._ingest()),
            ("cleanse", lambda: self._cleanse(since)),
            ("dimensions", lambda: self._dimensions(since)),
            ("fact", lambda: self._fact()),
            ("checks", lambda: self._validate()),
        ]
        for step, action in steps:
            if step in done:
                log.info("step %s already finished in run %s", step, self.run.run_id)
                continue
            action()
            self._mark(step)
        return self.store.read(AUDIT_TABLE).where(F.col("pipeline_run_id") == self.run.run_id)

    def _ingest(self) -> None:
        ingest_mod.ingest(self.store, self.inputs.message_lines(), self.inputs.csv_lines, self.run)

    def _cleanse(self, since) -> None:
        pos = self.staging(ingest_mod.POS_STAGING, self.inputs.pos_txn, since)
        orders = self.staging(ingest_mod.ORDER_STAGING, self.inputs.web_orders, since)
        for rows, table in (
            (cleanse.cleanse_pos(pos, self.run), f"{cleanse.POS_CLEAN_TABLE}_batches"),
            (cleanse.quarantine_pos(pos, self.run), cleanse.POS_QUARANTINE_TABLE),
            (cleanse.cleanse_orders(orders, self.run), f"{cleanse.ORDERS_CLEAN_TABLE}_batches"),
            (cleanse.quarantine_orders(orders, self.run), cleanse.ORDERS_QUARANTINE_TABLE),
        ):
            self.store.append(rows, table, load=self.run.run_id)

    def _dimensions(self, since) -> None:
        self._customers(since)
        self._products(since)

    def _customers(self, since) -> None:
        crm = self.staging(ingest_mod.CRM_STAGING, self.inputs.crm_exports, since)
        batch = dimensions.crm_input(crm)
        if self.store.exists(dimensions.CUSTOMER_DIMENSION):
            existing = self.store.read(dimensions.CUSTOMER_DIMENSION).where(F.col("customer_sk") != -1)
            dim = dimensions.apply(existing, batch)
        else:
            dim = dimensions.build_customer_dimension(crm)
        self.store.replace(dimensions.with_unknown_member(dim), dimensions.CUSTOMER_DIMENSION)

    def _products(self, since) -> None:
        erp = self.staging(ingest_mod.ERP_STAGING, self.inputs.erp_stock, since).select(
            "product_id", "product_name", "price", "last_updated", "store_id", "ingestion_timestamp"
        )
        if self.store.exists(dimensions.PRODUCT_DIMENSION):
            # The stored row competes with the new rows under the same
            # latest-row rule, so a late-loaded older snapshot cannot
            # overwrite a newer price (stored rows lose ties).
            previous = self.store.read(dimensions.PRODUCT_DIMENSION).select(
                "product_id",
                "product_name",
                F.col("current_price").alias("price"),
                F.col("latest_update").alias("last_updated"),
                F.lit(None).cast("string").alias("store_id"),
                F.lit(None).cast("timestamp").alias("ingestion_timestamp"),
            )
            erp = erp.unionByName(previous)
        self.store.replace(dimensions.scd1_products(erp, self.run), dimensions.PRODUCT_DIMENSION)

    def _fact(self) -> None:
        run_ts = self.run.ts_col()
        pos = self.store.read(f"{cleanse.POS_CLEAN_TABLE}_batches").where(F.col("cleansed_at") == run_ts)
        orders = self.store.read(f"{cleanse.ORDERS_CLEAN_TABLE}_batches").where(F.col("cleansed_at") == run_ts)
        dim = self.store.read(dimensions.CUSTOMER_DIMENSION).where(F.col("customer_sk") != -1)
        new_facts = facts.fact_of(facts.unify(orders, pos), dim)
        facts.require_transaction_ids(new_facts)
        if self.store.exists(facts.FACT_TABLE):
            facts.merge_into_fact(self.store, new_facts)
        else:
            facts.write_fact(self.store, new_facts)
        if not self.store.exists(facts.DAILY_SUMMARY_TABLE):
            facts.refresh_daily_summary(self.store)

    def _validate(self) -> None:
        fact = self.store.read(facts.FACT_TABLE)
        dim = self.store.read(dimensions.CUSTOMER_DIMENSION)
        report = quality.check_report(fact, dim)
        ingestion = self.store.read(landing.LOAD_REPORT_TABLE).where(
            F.col("ingestion_timestamp") == self.run.ts_col()
        )
        report_rows = ingestion.select(
            "file_name",
            F.when(F.col("accepted"), F.col("good_lines")).otherwise(0).alias("rows_loaded"),
            "bad_lines",
            F.when(~F.col("accepted"), "REJECTED").when(F.col("good_lines") == 0, "EMPTY").otherwise("LOADED").alias(
                "status"
            ),
            F.array().cast("array<bigint>").alias("first_bad_lines"),
            "good_lines",
        )
        audit = ingestion_audit(report_rows, self.run).unionByName(validation_audit(report, self.run))
        self.store.append(audit, AUDIT_TABLE, load=self.run.run_id)
        results = [r.asDict() for r in report.collect()]
        if not all(r["passed"] for r in results):
            raise quality.ChecksFailed(results)


def run_nightly_warehouse_refresh(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One nightly refresh into a fresh warehouse namespace; returns the run's audit rows."""
    base = warehouse or Warehouse.default(spark)
    store = Warehouse(spark, f"{base.root}/nightly/{new_version()}")
    return NightlyRefresh(store, Inputs(spark, tables)).execute()
