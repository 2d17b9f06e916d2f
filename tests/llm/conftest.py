import pytest


@pytest.fixture
def texts(spark):
    """Documents from a list of texts, numbered from 0, with columns named like the operators' own."""

    def make(values):
        rows = [(i, v, "kept", 7) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, shard int")

    return make
