"""Shards of nearly equal bytes through a fixed set of virtual slots.

Records hash into thousands of slots, far more than there are shards. Only the
small slot table decides which shard a slot belongs to: rebalancing edits that
map, as a new version, and leaves the hash alone. Slots stay where they are
until their shard has its fair share; the others go, largest first, to the
emptiest shard.

Records without text count one byte. The hash covers doc_id and text, so rows
without doc_id spread out too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.storage import stored

N_SLOTS = 4096
N_SHARDS = 16


def with_slots(docs: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every record."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> DataFrame:
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


def first_map(sizes: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Version 1: slots in turn."""
    return sizes.withColumn("shard", F.pmod("virtual_slot", F.lit(n_shards)).cast("int")).withColumn("version", F.lit(1))


def rebalanced(slot_map: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """The next version of a map, with nearly equal bytes per shard.

    The slots, a fixed number, are placed one after another in a single row.
    """

    def place(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        own = F.get(loads, slot["shard"])
        shard = F.when(own + slot["bytes"] <= slot["fair"], slot["shard"]).otherwise((F.array_position(loads, F.array_min(loads)) - 1).cast("int"))
        return F.struct(
            F.transform(loads, lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.array_append(state["shards"], shard).alias("shards"),
        )

    slots = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard", "records", "version")), asc=False)
    whole = slot_map.agg(slots.alias("slots"), F.sum("bytes").alias("total"))
    whole = whole.withColumn("slots", F.transform("slots", lambda s: s.withField("fair", F.col("total") / n_shards)))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), n_shards).alias("loads"), F.array().cast("array<int>").alias("shards"))
    placed = whole.select(F.explode(F.arrays_zip("slots", F.aggregate("slots", start, place)["shards"].alias("shards"))).alias("row"))
    return placed.select("row.slots.virtual_slot", "row.slots.bytes", "row.slots.records", F.col("row.shards").alias("shard"), (F.col("row.slots.version") + 1).alias("version"))


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds each record's shard and its place there, counted from 0 without gaps.

    A place is the number of records in the shard's earlier slots plus the rank
    within the slot, so no task ever orders a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    ranked = records.withColumn("rank", rank)
    return ranked.join(F.broadcast(starts), "virtual_slot").withColumn("place", (F.col("start") + F.col("rank") - 1).cast("long")).drop("start", "rank")


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, by the second version of the slot map."""
    records = with_slots(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    first = stored(first_map(slot_sizes(records)), "slot-map-1")
    current = stored(rebalanced(first), "slot-map-2")
    return place_records(records, current).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
