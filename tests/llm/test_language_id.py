import numpy as np

from dropwise.llm.language_id import identify_language, ngram_features, score, train


def test_features_of_a_batch_equal_those_of_each_text():
    texts = ["Ein  Wort, zwei!", "", "...", "a", "É\n\nè 12 x", "\U0001f600", "the end"]
    features, sizes = ngram_features(texts)
    assert sizes.tolist() == [ngram_features([t])[1][0] for t in texts]
    assert features.tolist() == [f for t in texts for f in ngram_features([t])[0]]
    assert sizes[1] == sizes[2] == sizes[5] == 0 and sizes[3] == 1


def test_held_out_accuracy_and_undetermined_texts(spark, sample_texts):
    import os

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    model = train(docs.filter("doc_id % 4 != 0"))
    rows = identify_language(docs, model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in rows if r["doc_id"] % 4 == 0]
    assert np.mean([r["lang_pred"] == r["lang"] for r in held_out]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert score([None, "", "123 !", "\n"], *model)[0] == ["und"] * 4


def test_empty_inputs(make_docs):
    model = train(make_docs([]))
    assert [tuple(r) for r in identify_language(make_docs(["words", None]), model).orderBy("doc_id").collect()] == \
        [(0, "und", 0.0), (1, "und", 0.0)]
    assert identify_language(make_docs([]), model).count() == 0
