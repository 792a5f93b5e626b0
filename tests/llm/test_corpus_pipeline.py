import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.write_table(stage(spark, docs, folder), name)
        sizes.append(docs.count())
        assert name == "packing" or docs.columns == columns
    assert sizes[1] == sizes[0] and sizes[4] > 0.7 * sizes[0]


def test_odd_rows_and_empty_tables(spark, make_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(1, None), (2, ""), (3, "12 34"), (None, "words without an id"), (4, "some words"), (4, "some words")]
    for given, expected in (([], 0), (rows, 4)):
        docs = make_docs(given).selectExpr("doc_id", "text", "'en' as lang", "source", "n_chars")
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.write_table(stage(spark, docs, folder), name)
        assert docs.count() == max(0, expected - 1)


def test_documents_without_languages_stay(spark, make_docs):
    rows = [(1, None), (2, ""), (3, "12 34"), (4, "some words"), (5, "é"), (6, "some more words")]
    docs = make_docs(rows)
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r["doc_id"], r["lang"]) for r in got.collect()) == [(4, None), (5, None), (6, None)]
    some = docs.selectExpr("doc_id", "text", "if(doc_id = 4, 'en', null) as lang", "source", "n_chars")
    got = corpus_pipeline.known_language(spark, some, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in got) == [(4, "en"), (5, "en"), (6, "en")]
