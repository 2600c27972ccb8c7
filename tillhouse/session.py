"""Session settings the engine relies on.

All times are UTC, so every job pins the session time zone. Adaptive query
execution re-plans joins and aggregations from runtime sizes, coalesces small
shuffle partitions and splits skewed join partitions (the house loyalty
account alone carries about a tenth of all till rows).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates of events are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def get_session(master: str | None = None, app_name: str = "tillhouse", **conf: str) -> SparkSession:
    """Build or fetch a session with the engine's settings.

    ``conf`` entries override the defaults, for example the number of shuffle
    partitions sized to the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**ENGINE_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None
