"""Small tables for the corpus tests."""

import pytest


@pytest.fixture
def docs_of(spark):
    """Makes a documents table from (doc_id, text) rows, dealt over several partitions."""
    def make(rows, **more):
        columns = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(i, t, more.get("lang"), "made-up", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, columns).repartition(3)
    return make
