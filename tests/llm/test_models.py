"""Trained operators by their accuracy on held-out rows, and vector search by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastra.llm import language, queries, search, toxicity


def test_toxicity_of_held_out_documents(spark, request):
    tables = request.getfixturevalue("sf001").replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.score_toxicity(spark, tables).join(labels, "doc_id").filter("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(caught) > 0.8 and np.mean(clean) < 0.02


def test_toxicity_of_odd_documents(odd_documents):
    model = toxicity.train(odd_documents.withColumn("toxic", (F.col("doc_id") % 2).cast("int")))
    scored = toxicity.with_scores(odd_documents, model).select("row.*", F.col("score").alias("p")).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.p <= 1 for r in scored)
    assert toxicity.remove_toxic(odd_documents, model, 2.0).columns == odd_documents.columns
    empty = toxicity.train(odd_documents.limit(0).withColumn("toxic", F.lit(1)))
    assert {r.p for r in toxicity.with_scores(odd_documents, empty).select(F.col("score").alias("p")).collect()} == {0.5}


def test_language_of_held_out_documents(spark, sf001):
    truth = queries.documents(spark, sf001).select("doc_id", "lang")
    rows = queries.identify_language(spark, sf001).join(truth, "doc_id").filter("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_code_lengths_sum_over_bytes():
    def count(text):
        data, _ = language._joined([text])
        return [np.unique(language.grams(data, k + 1), return_counts=True) for k in range(language.ORDER + 1)]

    model = language.build_model({"a": count(b"abracadabra " * 3), "b": count(b"hocus pocus " * 3)})
    indexes = [(language.Index(a), language.Index(b)) for a, b in zip(model.grams, model.contexts)]

    def bits(text, column):
        total, padded = 0.0, b" " * language.ORDER + text
        for i in range(language.ORDER, len(padded)):
            for k in range(language.ORDER, -1, -1):
                gram = int.from_bytes(padded[i - k:i + 1], "big")
                if gram in model.grams[k]:
                    total += model.costs[k][list(model.grams[k]).index(gram), column]
                    break
                if gram >> 8 in model.contexts[k]:
                    total += model.escapes[k][list(model.contexts[k]).index(gram >> 8), column]
            else:
                total += 8
        return total

    texts = [b"abracadabra", b"", b"pocus hocus!", b"cab \xc3\xa9"]
    assert np.allclose(language.code_lengths(texts, model, indexes), [[bits(t, j) for j in (0, 1)] for t in texts], atol=1e-3)


def test_language_of_odd_documents(odd_documents):
    found = {r.doc_id: r.lang_pred for r in language.predict_language(odd_documents, language.train(odd_documents)).collect()}
    assert [found[i] for i in (4, 5, 6, 10)] == ["und"] * 4 and found[1] in ("en", "fr")
    untrained = language.train(odd_documents.limit(0))
    assert {r.lang_pred for r in language.predict_language(odd_documents, untrained).collect()} == {"und"}


@pytest.mark.parametrize("shard_rows", [64, 10_000])
def test_nearest_vectors_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(700)]
    odd = [(1000, None), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1020, []), (None, [9.0] * 6)]
    df = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    points = np.floor(np.array([np.float32(v) for _, v in vectors]).astype(float) * 64)
    found = search.nearest(df, F.col("vec_id") % 20 == 0, k=5, shard_rows=shard_rows, block_rows=16).collect()
    expected = []
    for q in range(0, 700, 20):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert search.nearest(df.limit(0), F.col("vec_id") % 20 == 0).isEmpty()
