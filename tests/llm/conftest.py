import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts (ids count up) or from (id, text) pairs."""
    def make(rows, extra=None):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        df = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA).repartition(3)
        return df.selectExpr("*", *(extra or []))
    return make


@pytest.fixture(scope="session")
def sample_texts():
    import duckdb

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    return [r[0] for r in duckdb.sql(f"select text from '{path}' order by doc_id").fetchall()]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
