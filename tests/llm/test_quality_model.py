"""Held-out accuracy of the quality model, and texts without any statistics."""

import os

import numpy as np
from pyspark.sql import functions as F

from tillhouse.llm import quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rated = quality.run_quality_scores(spark, folder).where("held_out")
    rows = rated.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", "predicted", F.col("quality").alias("label")).toPandas()
    good, bad = rows[rows.label == 1], rows[rows.label == 0]
    above = np.mean([(good.score > s).mean() + (good.score == s).mean() / 2 for s in bad.score])
    print("ranking", above, "good kept", good.predicted.mean(), "bad kept", bad.predicted.mean())
    assert above > 0.97
    assert good.predicted.mean() > 0.98
    assert bad.predicted.mean() < 0.15


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents(None, "", " ", "\n\n", "word", "x" * 100_000)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_on_labels(docs, nothing)
    rows = quality.score(docs.withColumn("quality_score", F.lit("old")), model).collect()
    assert [r.quality_score for r in rows] == [0.5] * 6
    one_kind = spark.createDataFrame([(i, 1) for i in range(1, 7)], "doc_id long, quality int")
    assert {r.quality_score for r in quality.score(docs, quality.fit_on_labels(docs, one_kind)).collect()} == {1.0}
    assert quality.score(documents("x").limit(0), model).count() == 0


def test_isotonic_points_rise():
    x, y = quality.isotonic(np.arange(6.0), np.array([0, 1, 0, 0, 1, 1.0]), np.ones(6))
    assert list(y) == sorted(y)
    assert np.allclose(y, [0, 1 / 3, 1])
