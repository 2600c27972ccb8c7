import pytest


@pytest.fixture(scope="session")
def documents(spark):
    def make(*texts, first=1, **columns):
        rows = [(i, text) for i, text in enumerate(texts, first)]
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    return make
