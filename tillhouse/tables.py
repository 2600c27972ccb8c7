"""Input tables and the warehouse's table store.

``Inputs`` reads the loaded feeds (one Parquet table per name) from a folder.

``Warehouse`` keeps output tables in Spark's own catalog. Every write goes to a
new folder, so writers never meet in one, and the catalog then points to it:

* ``replace``   a new external table, published by swapping the view that
  readers use;
* ``replace_partitions``  new locations for some partitions of the table;
* ``append``    one more partition. Appending under the same load id again
  replaces that partition, so a repeated step adds nothing.

No file is deleted or overwritten; expiring old folders is a task of storage
administration. The tables outlast the session if its catalog does (a Hive
metastore, for example).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.session import use_utc

SOURCE_TABLES = (
    "pos_txn",
    "web_orders",
    "crm_exports",
    "erp_stock",
    "pos_lines",
    "order_lines",
    "csv_lines",
    "retail_txns",
    "member_profiles",
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Inputs:
    """Lazily opened input tables under ``folder`` (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def message_lines(self) -> DataFrame:
        """The JSON landing lines of both sales channels."""
        return self.pos_lines.unionByName(self.order_lines)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    For CPU-heavy per-row work (parsing landing text) on an input that
    arrives in fewer partitions than cores, such as one small file. Large
    inputs already split into many partitions and pass through unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


# Per-file tables (headers, load order, bad-line counts) are broadcast when
# the number of files is at most this; above it the planner chooses the join.
MAX_BROADCAST_FILES = 200_000


def per_file(table: DataFrame, files: int) -> DataFrame:
    """``table`` (at most one row per landing file) marked for broadcast when the
    file count, measured by the caller, is within ``MAX_BROADCAST_FILES``."""
    return F.broadcast(table) if files <= MAX_BROADCAST_FILES else table


def file_count(lines: DataFrame, column: str = "file_name") -> int:
    """Distinct landing files: a one-column scan with map-side de-duplication."""
    if lines.isStreaming:
        return MAX_BROADCAST_FILES + 1
    return lines.select(column).distinct().count()


def new_version() -> str:
    """A sortable, unique version id: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def _partition_text(value) -> str:
    if value is None:
        return NULL_PARTITION
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


LOAD = "load_id"


def _spec(column: str, value: str) -> str:
    return f"PARTITION ({column} = {'null' if value == NULL_PARTITION else repr(value)})"


def _ddl(fields: Iterable[T.StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def is_shared(spark: SparkSession, root: str) -> bool:
    """Whether rows that the executors write under ``root`` are there for all machines.

    A path doesn't tell: ``file:`` may be a folder of one machine or one that all of them mount.
    """
    folder, tasks = f"{root}/_shared/{new_version()}", spark.sparkContext.defaultParallelism
    spark.range(0, tasks, 1, tasks).write.parquet(folder)
    return spark.read.schema("id long").parquet(folder).count() == tasks


class Warehouse:
    """Tables of one catalog database, whose files lie under ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"tillhouse_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")

    @classmethod
    def default(cls, spark: SparkSession) -> "Warehouse":
        """The warehouse that ``spark.tillhouse.warehouse`` names; without it, a new one for this run
        under ``spark.sql.warehouse.dir``, so that runs at the same time never share a table."""
        root = spark.conf.get("spark.tillhouse.warehouse", None)
        if not root:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillhouse/{new_version()}"
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local") and not is_shared(spark, root):
            raise ValueError(f"{root} is local to one machine; set spark.tillhouse.warehouse to a shared folder")
        return cls(spark, root)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        """The current rows of ``name``."""
        if not self.exists(name):
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.table(f"{self.database}.{name}")

    # ------------------------------------------------------------- writes
    def replace(self, df: DataFrame, name: str, partition_by: str | None = None, sort_within: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the new contents of ``name``; return exactly the rows written."""
        version = new_version()
        folder, column = f"{self.root}/{name}/{version}", partition_by or LOAD
        if partition_by:
            self._write_partitioned(df, folder, partition_by, sort_within)
        else:
            df.write.parquet(f"{folder}/{LOAD}={version}")
        table = f"{self.database}.`{name}__{version}`"
        self._create(table, df.schema, column, folder)
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self._publish(name, table, df.columns)
        return self.spark.table(table).select(df.columns)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: str, values: Iterable, sort_within: Sequence[str] = ()) -> None:
        """Replace the partitions ``values`` of ``name`` with the rows of ``df``, which holds no others.

        A listed partition without rows in ``df`` is dropped from the table, which is created if missing.
        """
        if not self.exists(name):
            self.replace(self.spark.createDataFrame([], df.schema), name, partition_by)
        folder = f"{self.root}/{name}/{new_version()}"
        self._write_partitioned(df, folder, partition_by, sort_within)
        wanted = {_partition_text(v) for v in values}
        found = self.spark.read.schema(df.schema).parquet(folder).select(F.col(partition_by).cast("string")).distinct()
        written = {_partition_text(r[0]) for r in found.collect()}  # one row per partition value
        if stray := written - wanted:
            raise ValueError(f"rows outside the replaced partitions: {sorted(stray)[:5]}")
        table, present = self._table(name), set(self.partitions(name))
        for value in sorted(wanted & present):
            change = f"SET LOCATION '{folder}/{partition_by}={value}'" if value in written else None
            spec = _spec(partition_by, value)
            self.spark.sql(f"ALTER TABLE {table} {spec} {change}" if change else f"ALTER TABLE {table} DROP IF EXISTS {spec}")
        if new := sorted(written - present):
            specs = " ".join(f"{_spec(partition_by, v)} LOCATION '{folder}/{partition_by}={v}'" for v in new)
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")

    def append(self, df: DataFrame, name: str, load: str | None = None) -> DataFrame:
        """Add the rows of ``df`` to ``name`` (created if missing); return exactly these rows.

        A load id that is already there is replaced. Columns that the table lacks
        are added to it; earlier rows read NULL in them.
        """
        load = load or new_version()
        folder = f"{self.root}/{name}/{new_version()}"
        df.write.parquet(folder)
        if not self.exists(name):
            first = f"{self.database}.`{name}__loads`"
            self._create(first, df.schema, LOAD, f"{self.root}/{name}/loads")
            self._publish(name, first, df.columns, only_new=True)
        table = self._table(name)
        known = self.spark.table(table).columns
        if added := [f for f in df.schema if f.name not in known]:
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(added)})")
            self._publish(name, table, [c for c in self.spark.table(table).columns if c != LOAD])
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {_spec(LOAD, load)} LOCATION '{folder}'")
        self.spark.sql(f"ALTER TABLE {table} {_spec(LOAD, load)} SET LOCATION '{folder}'")
        return self.spark.read.schema(df.schema).parquet(folder)

    def partitions(self, name: str) -> list[str]:
        """Current partition values of a partitioned table, as text."""
        return sorted(r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self._table(name)}").collect())

    # ------------------------------------------------------------ catalog
    def _create(self, table: str, schema: T.StructType, partition_by: str, folder: str) -> None:
        columns = [f for f in schema if f.name != partition_by]
        columns.append(schema[partition_by] if partition_by in schema.names else T.StructField(LOAD, T.StringType()))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(columns)}) USING parquet PARTITIONED BY (`{partition_by}`) LOCATION '{folder}'")

    def _publish(self, name: str, table: str, columns: Sequence[str], only_new: bool = False) -> None:
        """Point the view of that name to ``table``. Altering a view is one change of the catalog, so readers never miss it."""
        view, rows = f"{self.database}.{name}", f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {table}"
        try:
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {rows}")
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":  # another writer was first
                raise
        if not only_new:
            self.spark.sql(f"ALTER VIEW {view} AS {rows}")

    def _table(self, name: str) -> str:
        """The table behind the view of that name."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.database}.{name}").where("col_name = 'View Text'")
        return rows.first()["data_type"].rpartition(" FROM ")[2]

    def _write_partitioned(self, df: DataFrame, folder: str, column: str, sort_within: Sequence[str]) -> None:
        # Range partitioning on (partition value, clustering keys): a large day is
        # split over several tasks, each writes few folders, and sorting inside
        # keeps row groups tight on the clustering keys.
        staged = df.repartitionByRange(column, *sort_within).sortWithinPartitions(column, *sort_within)
        staged.write.partitionBy(column).parquet(folder)
