import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build ``documents`` rows from texts, numbered from 0, or from (doc_id, text) pairs."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "a", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture
def small_batches(spark):
    """Set how many rows reach a Python worker at once, so that groups run over batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    yield lambda rows: spark.conf.set(name, rows)
    spark.conf.set(name, before)
