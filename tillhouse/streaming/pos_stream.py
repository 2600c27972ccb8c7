"""Structured Streaming over published POS messages and web orders.

The source is any stream of landing lines (``message_id, file_name, line_no,
payload, arrived_at``); in production a folder that new message files land
in, read with ``readStream``. Every query checkpoints its progress and state,
so a stopped query resumes where it left off: files already committed are
not read again and sinks are either exactly-once (the Parquet file sink) or
tables in which a replayed batch replaces its own rows (``foreachBatch``).

* ``publish``             decode, keep valid JSON objects, stamp a publish time, re-encode;
* ``to_warehouse``        cleanse each batch and merge it into the fact, for till messages and web orders;
* ``sales_metrics``       daily revenue and count with a two-day watermark, first arrivals only;
* ``quarantine_counts``   running count of lines per outcome.
"""

from __future__ import annotations

import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tillhouse.functions.columns import greatest_first, is_one_of, money_sum
from tillhouse.operators.asof import as_of_lookup, frequent_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.rules import first_reason, is_clean
from tillhouse.plans import cleanse, dimensions
from tillhouse.session import checkpoint_dir
from tillhouse.sources import json_lines
from tillhouse.tables import Inputs, Warehouse, new_version

log = logging.getLogger(__name__)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

STREAM_FACT_TABLE = "stream_fact_transactions"
STREAM_QUARANTINE_TABLE = "stream_quarantine_pos"
STREAM_ORDER_QUARANTINE_TABLE = "stream_quarantine_orders"
SALES_METRICS_TABLE = "stream_daily_sales"
COUNTED_SALES_TABLE = "stream_counted_sales"
BATCH_SALES_TABLE = "stream_batch_sales"
OUTCOME_TABLE = "stream_line_outcomes"
WATERMARK = "2 days"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines stored as Parquet files under ``path`` (a folder or glob), as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables: str, name: str = "pos_lines") -> DataFrame:
    """The landing-lines table of ``tables`` read as a stream (its file matched by a glob)."""
    inputs = Inputs(spark, tables)
    path = inputs.path(name)
    return line_stream(spark, path[:-1] + "[" + path[-1] + "]")


def checkpoint_root(spark: SparkSession, store: Warehouse) -> str:
    """The cluster's shared checkpoint folder, or one under the warehouse root."""
    return (checkpoint_dir(spark) or f"{store.root}/_checkpoints").rstrip("/")


# ------------------------------------------------------------- publish


def _iso_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def published_messages(lines: DataFrame, published_at: Column | None = None) -> DataFrame:
    """Valid lines re-encoded with ``published_at`` set; other keys and values unchanged."""
    published_at = published_at if published_at is not None else F.current_timestamp()
    valid = json_lines.is_json_object(F.col("payload"))
    variant = F.try_parse_json("payload")
    fields = variant.try_cast(T.MapType(T.StringType(), T.VariantType()))
    stamp = F.parse_json(F.concat(F.lit('"'), _iso_text(F.col("published_at")), F.lit('"')))
    message = F.to_json(
        F.map_concat(
            F.map_filter(fields, lambda k, v: k != F.lit("published_at")),
            F.create_map(F.lit("published_at"), stamp),
        )
    )
    return (
        lines.where(valid)
        .withColumn("published_at", published_at)
        .select(
            "message_id",
            F.variant_get(variant, "$.transaction_id", "string").alias("transaction_id"),
            "published_at",
            message.alias("message"),
        )
    )


class InvalidLineLog(StreamingQueryListener):
    """Counts and logs the invalid lines of every micro-batch from the observed metrics.

    Add it to ``spark.streams`` before the query starts. (A query's own list of
    recent progress holds the latest hundred batches only.)
    """

    NAME = "pos_lines"

    def __init__(self) -> None:
        self._invalid: Counter[str] = Counter()
        self._ended: defaultdict[str, threading.Event] = defaultdict(threading.Event)

    @staticmethod
    def observe(lines: DataFrame) -> DataFrame:
        valid = json_lines.is_json_object(F.col("payload"))
        return lines.observe(
            InvalidLineLog.NAME,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~valid).alias("invalid_lines"),
        )

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        metrics = (progress.observedMetrics or {}).get(self.NAME)
        if metrics is not None and metrics["invalid_lines"]:
            self._invalid[str(progress.runId)] += metrics["invalid_lines"]
            log.warning("batch %s: skipped %s invalid lines of %s", progress.batchId, metrics["invalid_lines"], metrics["lines"])

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def total(self, query: StreamingQuery, timeout: float = 60) -> int:
        """Invalid lines of all batches of a query that has ended; events arrive shortly after its end."""
        if not self._ended[str(query.runId)].wait(timeout):
            log.warning("no end of query %s was reported; its count may lack the last batches", query.runId)
        return self._invalid[str(query.runId)]


def publish(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the publishing stream into a Parquet file sink (exactly-once)."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    out = published_messages(InvalidLineLog.observe(lines))
    writer = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -------------------------------------------------------- to warehouse


@dataclass(frozen=True)
class Channel:
    """How messages of one sales channel are read, judged and named in the fact."""

    source_system: str
    schema: T.StructType
    valid: Callable[[], Column]
    reasons: Callable[[], list]
    quarantine_table: str
    transaction_id: str
    transaction_date: str
    total_amount: str


TILLS = Channel("pos", json_lines.POS_SCHEMA, cleanse.pos_valid, cleanse.pos_reasons, STREAM_QUARANTINE_TABLE,
                "transaction_id", "transaction_date", "amount")
WEB_ORDERS = Channel("ecommerce", json_lines.ORDER_SCHEMA, cleanse.order_valid, cleanse.order_reasons, STREAM_ORDER_QUARANTINE_TABLE,
                     "order_id", "order_date", "total_amount")


def parse_messages(lines: DataFrame, schema: T.StructType = json_lines.POS_SCHEMA) -> DataFrame:
    """Typed rows of good lines with their arrival columns (no file budget)."""
    parsed = json_lines.parse_lines(lines, schema)
    names = [f.name for f in schema.fields]
    return parsed.where("_good").select(
        *names,
        F.col("file_name").alias("source_file"),
        F.col("arrived_at").alias("ingestion_timestamp"),
        "message_id",
        "arrived_at",
    )


STREAM_FACT_COLUMNS = [
    "transaction_id", "customer_sk", "product_id", "transaction_date", "quantity", "unit_price", "total_amount",
    "source_system", "created_at", "arrived_at", "message_id",
]
ARRIVAL_ORDER = ("arrived_at", "message_id")  # latest arrival first
# Of one id in both channels the till's row wins if both arrived together.
FACT_ORDER = ("arrived_at", "source_system", "message_id")


def stream_fact_rows(rows: DataFrame, dimension: DataFrame, channel: Channel = TILLS) -> DataFrame:
    """Clean rows of a batch as fact rows, the latest arrival per transaction id.

    Customers with a large share of the batch are salted in the lookup.
    """
    clean = rows.where(is_clean(channel.valid()))
    latest = latest_per_key(clean, [channel.transaction_id], greatest_first(ARRIVAL_ORDER))
    looked_up = as_of_lookup(latest, dimension, "customer_id", "timestamp", hot=frequent_keys(rows, "customer_id"))
    return looked_up.select(
        F.col(channel.transaction_id).alias("transaction_id"),
        "customer_sk",
        "product_id",
        F.col(channel.transaction_date).alias("transaction_date"),
        "quantity",
        "unit_price",
        F.col(channel.total_amount).alias("total_amount"),
        F.lit(channel.source_system).alias("source_system"),
        F.col("timestamp").alias("created_at"),
        "arrived_at",
        "message_id",
    )


_MERGING = threading.Lock()


def merge_arrivals(store: Warehouse, rows: DataFrame) -> list:
    """Merge fact rows into the streaming fact, where the latest arrival of an id stays; return the dates rewritten.

    Besides the dates of ``rows`` these are the dates that hold an earlier version
    of one of their ids. Looking for them reads ids and dates only; everything
    else is read for the rewritten dates alone. The order of merges doesn't matter,
    and repeating one changes nothing.
    """
    dates = {r[0] for r in rows.select("transaction_date").distinct().collect()}  # one row per touched day
    if not dates:
        return []
    if store.exists(STREAM_FACT_TABLE):
        fact = store.read(STREAM_FACT_TABLE)
        ids = rows.select(F.col("transaction_id").alias("_id"))
        earlier = fact.join(ids, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi")
        dates |= {r[0] for r in earlier.select("transaction_date").distinct().collect()}
        rows = fact.where(is_one_of("transaction_date", list(dates))).unionByName(rows)
    latest = latest_per_key(rows, ["transaction_id"], greatest_first(FACT_ORDER)).select(STREAM_FACT_COLUMNS)
    store.replace_partitions(latest, STREAM_FACT_TABLE, "transaction_date", dates, sort_within=("customer_sk", "product_id"))
    return list(dates)


def to_warehouse(
    lines: DataFrame, dimension: DataFrame, store: Warehouse, checkpoint: str, available_now: bool = True, channel: Channel = TILLS
) -> StreamingQuery:
    """Start the stream that stores each batch's bad rows with their reason and merges its clean ones into the fact.

    The fact is right after every batch. A replayed batch changes nothing. Streams
    of both channels may run at the same time from one Spark application, which
    merges their batches one by one.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = parse_messages(batch, channel.schema).persist()
        try:
            quarantined = rows.where(~is_clean(channel.valid())).withColumn(
                "rejection_reason", first_reason(channel.reasons())
            ).withColumn("batch_id", F.lit(batch_id))
            store.append(quarantined, channel.quarantine_table, load=f"batch-{batch_id}")
            arrivals = stream_fact_rows(rows, dimension, channel).persist()
            with _MERGING:
                merge_arrivals(store, arrivals)
            arrivals.unpersist()
        finally:
            rows.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------- sales metrics


def count_sales(store: Warehouse, lines: DataFrame, batch_id: int, watermark: str = WATERMARK) -> None:
    """Add a batch's clean sales to the day totals, each transaction id once, with its first arrival.

    Sales older than the watermark (the greatest event time of earlier batches
    less two days) are dropped, so only sales since then have to be remembered.
    Each batch keeps its own rows and day sums, which a replay replaces.
    """
    load = f"batch-{batch_id}"
    clean = parse_messages(lines).where(is_clean(cleanse.pos_valid()))
    first = latest_per_key(clean, ["transaction_id"], [F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER])
    first = first.select("transaction_id", "timestamp", "amount", F.lit(batch_id).cast("long").alias("batch_id"))
    earlier = F.col("batch_id") < batch_id
    if store.exists(BATCH_SALES_TABLE):
        latest = store.read(BATCH_SALES_TABLE).where(earlier).agg(F.max("latest_micros")).first()[0]
        if latest is not None:
            recent = F.col("timestamp") >= F.timestamp_micros(F.lit(latest)) - F.expr(f"INTERVAL {watermark}")
            counted = store.read(COUNTED_SALES_TABLE).where(earlier & recent).select(F.col("transaction_id").alias("_counted"))
            first = first.where(recent).join(counted, F.col("transaction_id").eqNullSafe(F.col("_counted")), "left_anti")
    added = store.append(first, COUNTED_SALES_TABLE, load)
    days = added.groupBy(F.to_date("timestamp").alias("event_date"), "batch_id").agg(
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max(F.unix_micros("timestamp")).alias("latest_micros"),
    )
    store.append(days.coalesce(1), BATCH_SALES_TABLE, load)
    totals = store.read(BATCH_SALES_TABLE).groupBy("event_date").agg(
        money_sum("revenue").alias("revenue"), F.sum("transaction_count").alias("transaction_count")
    )
    store.replace(totals.coalesce(1), SALES_METRICS_TABLE)


def sales_metrics(lines: DataFrame, store: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the daily sales stream; each micro-batch updates the day totals."""

    def process(batch: DataFrame, batch_id: int) -> None:
        count_sales(store, batch, batch_id)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------- quarantine counts


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Each non-blank line's outcome: INVALID_JSON, its rejection reason, or CLEAN."""
    parsed = json_lines.parse_lines(lines, json_lines.POS_SCHEMA).where(~F.col("_blank"))
    outcome = (
        F.when(~F.col("_good"), F.lit("INVALID_JSON"))
        .when(is_clean(cleanse.pos_valid()), F.lit("CLEAN"))
        .otherwise(first_reason(cleanse.pos_reasons()))
    )
    return parsed.select(outcome.alias("outcome"))


def quarantine_counts(lines: DataFrame, store: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running outcome count; each micro-batch replaces the small count table."""

    def process(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch.coalesce(1), OUTCOME_TABLE)

    counts = line_outcomes(lines).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ jobs


def _drain(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    query = start()
    query.awaitTermination()
    return query


def run_stream_pos_events(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the landing lines as a stream until drained; return the published messages."""
    store = warehouse or Warehouse.default(spark)
    name = f"published_pos_messages/{new_version()}"
    sink = f"{store.root}/{name}"
    invalid = InvalidLineLog()
    spark.streams.addListener(invalid)
    try:
        query = _drain(lambda: publish(table_stream(spark, tables), sink, f"{checkpoint_root(spark, store)}/{name}"))
        log.warning("skipped %s invalid lines in all", invalid.total(query))
    finally:
        spark.streams.removeListener(invalid)
    return spark.read.parquet(sink)


def _fresh_run(spark: SparkSession, warehouse: Warehouse | None, label: str) -> tuple[Warehouse, str]:
    """A new stream output store and its own checkpoint folder: the run starts from scratch."""
    base = warehouse or Warehouse.default(spark)
    version = new_version()
    return Warehouse(spark, f"{base.root}/streams/{label}/{version}"), f"{checkpoint_root(spark, base)}/{label}/{version}"


def _drain_to_fact(spark: SparkSession, tables: str, warehouse: Warehouse | None, label: str, sources: dict[str, Channel]) -> DataFrame:
    store, checkpoint = _fresh_run(spark, warehouse, label)
    # Written once, so that no micro-batch builds it again.
    dim = store.replace(
        dimensions.build_customer_dimension(Inputs(spark, tables).crm_exports), dimensions.CUSTOMER_DIMENSION
    )
    for name, channel in sources.items():
        _drain(lambda: to_warehouse(table_stream(spark, tables, name), dim, store, f"{checkpoint}/{name}", channel=channel))
    return store.read(STREAM_FACT_TABLE).select(STREAM_FACT_COLUMNS[:-2])


def run_stream_to_warehouse(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Drain the till messages into a fresh stream fact; return its rows."""
    return _drain_to_fact(spark, tables, warehouse, "to_warehouse", {"pos_lines": TILLS})


def run_stream_orders_to_warehouse(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Drain the web orders and the till messages into one fresh stream fact; return its rows."""
    return _drain_to_fact(spark, tables, warehouse, "both_to_warehouse", {"order_lines": WEB_ORDERS, "pos_lines": TILLS})


def run_stream_sales_metrics(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    store, checkpoint = _fresh_run(spark, warehouse, "sales_metrics")
    _drain(lambda: sales_metrics(table_stream(spark, tables), store, checkpoint))
    return store.read(SALES_METRICS_TABLE)


def run_stream_quarantine_counts(spark: SparkSession, tables: str, warehouse: Warehouse | None = None) -> DataFrame:
    store, checkpoint = _fresh_run(spark, warehouse, "quarantine_counts")
    _drain(lambda: quarantine_counts(table_stream(spark, tables), store, checkpoint))
    return store.read(OUTCOME_TABLE)
