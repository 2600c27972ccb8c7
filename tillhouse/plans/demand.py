"""Expected sales of each product, for ordering stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import facts
from tillhouse.run import Run
from tillhouse.tables import Inputs

AS_OF = dt.datetime(2025, 1, 4, tzinfo=dt.timezone.utc)
PERIOD = dt.timedelta(days=28)
#: Four-week periods in a year.
PERIODS = 13


def forecast_demand(sales: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Units of each product sold in the four weeks before ``as_of``, and those expected in the four weeks from then on.

    The forecast is the median of a product's four-week periods of the last year, from
    its first sale on. Unlike the last weeks or a mean, it isn't moved by a holiday
    season or one large order. Returns are left out.
    """
    sold = sales.where("product_id is not null and total_amount >= 0 and not isnan(total_amount)")
    age = F.unix_micros(F.lit(as_of)) - F.unix_micros("tx_timestamp")
    sold = sold.withColumn("period", F.floor((age - 1) / (PERIOD // dt.timedelta(microseconds=1))))
    units = [F.coalesce(F.sum(F.when(F.col("period") == i, F.col("quantity"))), F.lit(0)).cast("bigint") for i in range(PERIODS)]
    known = F.least(F.greatest(F.max("period") + 1, F.lit(1)), F.lit(PERIODS)).cast("int")
    products = sold.groupBy("product_id").agg(F.array(*units).alias("units"), known.alias("known"))
    ordered = F.sort_array(F.slice("units", 1, F.col("known")))
    products = products.withColumn("ordered", ordered)
    middle = [F.get("ordered", F.floor(place).cast("int")) for place in ((F.col("known") - 1) / 2, F.col("known") / 2)]
    return products.select("product_id", F.get("units", F.lit(0)).alias("last_units"), ((middle[0] + middle[1]) / 2).alias("forecast_units"))


def known_sales(inputs: Inputs, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The latest versions of all transactions among the rows loaded before ``as_of``."""
    pos, orders = (rows.where(F.col("ingestion_timestamp") < F.lit(as_of)) for rows in (inputs.pos_txn, inputs.web_orders))
    return facts.dedup_latest(facts.unify(*facts.clean_sources(inputs, Run(), pos, orders)))


def run_forecast_demand(spark: SparkSession, tables: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return forecast_demand(known_sales(Inputs(spark, tables), as_of), as_of)
