"""Balance, completeness and stability of the slot map."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from tillhouse.llm import sharding


def shards(docs, n_shards):
    records = sharding.with_slots(docs, 512)
    current = sharding.rebalanced(sharding.first_map(sharding.slot_sizes(records), n_shards), n_shards)
    return sharding.place_records(records, current).collect()


def test_bytes_are_nearly_equal_and_places_gapless(documents):
    texts = [None, "", "é" * 9] + ["x" * (i * 37 % 400) for i in range(3000)] + ["copy" * 50] * 1500
    rows = shards(documents(*texts), 5)
    assert len(rows) == len(texts)
    load, places = Counter(), {}
    for r in rows:
        text = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        load[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.place)
    assert set(load) == set(range(5))
    assert max(load.values()) - min(load.values()) < 0.002 * sum(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_balanced_slots_stay(spark):
    even = spark.range(64).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).cast("long").alias("bytes"), F.lit(1).cast("long").alias("records"))
    before = sharding.first_map(even, 4)
    after = sharding.rebalanced(before, 4)
    assert after.select("version").distinct().first()[0] == 2
    assert after.drop("version").exceptAll(before.drop("version").select(after.drop("version").columns)).count() == 0


def test_repeated_rows_null_ids_and_empty_table(spark, documents):
    docs = spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    assert len(shards(docs, 3)) == 4
    assert shards(documents("x").limit(0), 3) == []
