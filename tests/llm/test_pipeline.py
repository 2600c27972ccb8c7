"""The stages on a sample: nothing is lost but what a stage is there to remove."""

import hashlib
import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_round_trip(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.dtypes == before.dtypes
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
        assert docs.count() > 0.6 * before.count()
    texts = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect()}
    encoded = corpus_pipeline.encode_documents(spark, docs, folder)
    assert {r.doc_id: r.decoded_sha256 for r in encoded.select("doc_id", F.col("decoded_sha256")).collect()} == texts
