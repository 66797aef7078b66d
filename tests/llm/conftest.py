import pytest


@pytest.fixture()
def docs(spark):
    """Builds a documents table from (doc_id, text) rows, with a null and an odd extra column."""

    def build(rows):
        full = [(i, text, None, "x") for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, `n.words` string")

    return build
