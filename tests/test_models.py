"""Metrics, vocabulary, classifiers and saved pipelines on small made-up corpora."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from chirpline.functions import text as T
from chirpline.operators import corpus as C
from chirpline.operators import evaluation as E
from chirpline.operators import features as V
from chirpline.operators import models as M


def _pairs(spark, counts):
    rows = [(float(l), float(p)) for (l, p), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_weighted_metrics_case(spark):
    df = _pairs(spark, {(1, 1): 3, (1, 0): 1, (0, 1): 2, (0, 0): 4})
    r = E.weighted_metrics(df, "label", "prediction").first()
    assert r["n_rows"] == 10
    assert r["weighted_precision"] == pytest.approx(0.72)
    assert r["weighted_recall"] == pytest.approx(0.70)
    assert r["f1"] == pytest.approx(0.703030, abs=1e-6)


@pytest.mark.parametrize("counts", [
    {(1, 1): 3, (1, 0): 1, (0, 1): 2, (0, 0): 4},
    {(1, 1): 5, (0, 1): 3},
    {(0, 0): 2, (1, 0): 2, (2, 2): 1, (2, 0): 1},
])
def test_metrics_equal_mllib_evaluator(spark, counts):
    df = _pairs(spark, counts)
    r = E.weighted_metrics(df, "label", "prediction").first()
    for name, col in (("f1", "f1"), ("weightedPrecision", "weighted_precision"),
                      ("weightedRecall", "weighted_recall")):
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                               metricName=name)
        assert r[col] == pytest.approx(ev.evaluate(df), abs=1e-12)


def test_never_predicted_class_and_nulls(spark):
    df = _pairs(spark, {(1, 1): 5, (0, 1): 3}).union(
        spark.createDataFrame([(None, 1.0), (1.0, None)], "label double, prediction double"))
    pc = {r["class"]: r for r in E.per_class(df, "label", "prediction").collect()}
    assert pc[0.0]["precision"] == 0.0 and pc[0.0]["f1"] == 0.0
    assert pc[0.0]["predicted_count"] == 0 and pc[1.0]["support"] == 5
    empty = spark.createDataFrame([(None, 1.0)], "label double, prediction double")
    r = E.weighted_metrics(empty, "label", "prediction").first()
    assert r["n_rows"] == 0 and r["f1"] is None


def separable(spark):
    # Made-up corpus: odd ids positive, even ids negative.
    rows = [
        (i, float(i % 2), "love great happy movie" if i % 2 else "hate awful angry movie")
        for i in range(200)
    ]
    return spark.createDataFrame(rows, "id long, class double, text string")


def test_vocabulary_order_and_idf(spark):
    docs = separable(spark).select(T.clean_tokens("text").alias("t"))
    vocab = V.vocabulary(docs, "t").orderBy("term_index").collect()
    assert [r["term"] for r in vocab] == ["movie", "angry", "awful", "great", "happy", "hate",
                                          "love"]
    tf = V.hashing_tf("t", "tf").transform(docs)
    idf = V.idf_table(spark, V.fit_idf(tf, "tf", "w"))
    from pyspark.ml.feature import HashingTF

    movie = HashingTF(numFeatures=2000).indexOf("movie")
    assert idf.where(F.col("bucket") == movie).first()["idf"] == pytest.approx(0.0)


def test_empty_vocabulary_is_an_error(spark):
    docs = spark.createDataFrame([(["rare"],)], "t array<string>")
    with pytest.raises(ValueError):
        V.fit_count_vectorizer(docs, "t")


@pytest.mark.parametrize("kind", M.CLASSIFIERS)
def test_classifiers_learn_separable_corpus(spark, kind):
    corpus = separable(spark)
    train, test = C.train_test(corpus)
    model, _ = M.fit_text_model(train, kind)
    scored = M.score(model, test)
    assert scored.where(F.col("predicted") != F.col("class")).count() == 0
    assert scored.count() == test.count()


def test_svm_predicts_by_margin_and_roundtrips(spark, scratch):
    corpus = separable(spark)
    model, vocab = M.fit_text_model(corpus, "svm")
    svm = M.classifier_of(model)
    w = dict(zip(M.vocabulary_of(model), svm.coefficients.toArray()))
    path = f"{scratch}/model"
    M.save_model(model, path)
    M.save_model(model, path)
    loaded = M.load_model(path)
    # Made-up texts to score.
    texts = spark.createDataFrame([("love it",), ("hate rain",), ("movie great movie",)],
                                  "text string")
    a = M.score(model, texts).collect()
    b = M.score(loaded, texts).collect()
    assert [r["predicted"] for r in a] == [r["predicted"] for r in b]
    for r in a:
        margin = svm.intercept + sum(w.get(t, 0.0) for t in r["clean_tokens"])
        assert r["predicted"] == (1.0 if margin > 0 else 0.0)


def test_naive_bayes_scores_match_formula(spark):
    corpus = separable(spark).union(
        spark.createDataFrame([(500, 1.0, "love movie movie")], "id long, class double, text string"))
    model, _ = M.fit_text_model(corpus, "naive_bayes")
    vocab = M.vocabulary_of(model)
    docs = corpus.select("class", T.clean_tokens("text").alias("t")).collect()
    n_docs, n_classes, n_terms = len(docs), 2, len(vocab)
    scored = M.raw_scores(M.score(model, spark.createDataFrame([("love hate movie zzz",)],
                                                               "text string"), keep_raw=True))
    row = scored.first()
    for c, col in ((0.0, "score_0"), (1.0, "score_1")):
        cls = [d["t"] for d in docs if d["class"] == c]
        total = sum(sum(1 for t in ts if t in vocab) for ts in cls)
        s = math.log((len(cls) + 1) / (n_docs + n_classes))
        for tok in ("love", "hate", "movie"):
            cnt = sum(ts.count(tok) for ts in cls)
            s += math.log((cnt + 1) / (total + n_terms))
        assert row[col] == pytest.approx(s, abs=1e-9)


def test_labels_are_checked(spark):
    bad = spark.createDataFrame([(1, 2.0, "love movie")] * 6 + [(2, 0.0, "love movie")] * 6,
                                "id long, class double, text string")
    with pytest.raises(ValueError):
        M.fit_text_model(bad, "svm")


def test_split_is_stable_and_balanced(spark, sf_dir):
    from chirpline.sources.tables import labelled

    corpus = labelled(spark, sf_dir)
    a = {r["id"]: r["side"] for r in C.split_sides(corpus).collect()}
    b = {r["id"]: r["side"] for r in C.split_sides(corpus.repartition(7).orderBy("text")).collect()}
    assert a == b
    n, t = len(a), sum(1 for s in a.values() if s == "test")
    assert abs(t / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    for cls in (0.0, 1.0):
        ids = {r["id"] for r in corpus.where(F.col("class") == cls).select("id").distinct().collect()}
        tc = sum(1 for i in ids if a[i] == "test")
        assert abs(tc / len(ids) - 0.2) <= 3 * math.sqrt(0.16 / len(ids))


def test_validation_partitions_the_corpus(spark):
    df = spark.createDataFrame(
        [(1, 0.0, "a"), (2, None, "b"), (3, 4.0, None), (3, 4.0, None), (4, 1.0, "")],
        "id long, class double, text string")
    accepted, rejected = C.validate_labels(df)
    assert accepted.count() + rejected.count() == df.count()
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_class", "bad_class",
                                                              "null_class"]


def test_min_max_scaling_with_odd_rows(spark):
    rows = [(1, [1.0, 5.0]), (2, [3.0, 5.0]), (3, None), (4, [1.0]), (5, [2.0, float("nan")]),
            (6, [2.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["scaled"] for r in V.min_max_scale_arrays(df, "embedding", "vec_id").collect()}
    assert got[1] == [0.0, 0.5] and got[2] == [1.0, 0.5] and got[6] == [0.5, 0.5]
    assert got[3] is None and got[4] is None and got[5] is None


def test_mean_word_vectors(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0, 3.0]), ("b", [3.0, 2.0, 1.0])],
                                    "word string, vec array<double>")
    rows = spark.createDataFrame([(1, ["a", "b", "a", "zz"]), (2, ["zz"]), (3, [])],
                                 "k long, t array<string>")
    got = {r["k"]: r["m"] for r in V.mean_word_vectors(rows, "t", vectors, "m", ["k"]).collect()}
    assert got[1] == pytest.approx([5 / 3, 2.0, 7 / 3])
    assert got[2] == [0.0, 0.0, 0.0] and got[3] == [0.0, 0.0, 0.0]


def test_mean_word_vectors_in_blocks(spark, monkeypatch):
    """Blocks of rows give the sums in token order, and tokens are not shuffled one by one."""
    monkeypatch.setattr(V, "W2V_ROWS", 50)
    vectors = {f"w{i}": [i / 7, -i / 3, 0.1] for i in range(30)}
    rows = [(i, None if i % 50 == 7 else [f"w{(i * k) % 37}" for k in range(i % 9)]) for i in range(400)] * 2
    table = spark.createDataFrame(list(vectors.items()), "word string, vec array<double>")
    result = V.mean_word_vectors(spark.createDataFrame(rows, "k long, t array<string>"), "t", table, "m", ["k"])
    expected = []
    for key, tokens in rows:
        known = [vectors[w] for w in tokens or [] if w in vectors]
        expected.append((key, [sum(column) / len(known) for column in zip(*known)] if known else [0.0] * 3))
    got = sorted((r.k, r.m) for r in result.collect())
    assert [k for k, _ in got] == [k for k, _ in sorted(expected)]
    assert all(a == pytest.approx(b, abs=1e-12) for (_, a), (_, b) in zip(got, sorted(expected)))
    assert "posexplode" not in result._jdf.queryExecution().optimizedPlan().toString()
    empty = V.mean_word_vectors(spark.createDataFrame(rows[:9], "k long, t array<string>"), "t", table.limit(0), "m", ["k"])
    assert {tuple(r.m) for r in empty.collect()} == {(0.0, 0.0, 0.0)}


def test_word_vectors_are_the_same_in_a_rerun(spark):
    # Made-up documents of two topics, many of them copies of each other.
    topics = ["love great happy movie song".split(), "hate awful angry rain cold".split()]
    rows = [([topics[i % 2][(i * k) % 5] for k in range(1, 9)],) for i in range(3000)] + [(None,), ([],)]
    docs = spark.createDataFrame(rows, "t array<string>").repartition(6)
    first, again = ({r.word: r.vec for r in V.fit_word2vec(docs, "t", dim=8, num_partitions=4).collect()} for _ in range(2))
    assert first == again and set(first) == {w for topic in topics for w in topic}
    assert "love" not in {r.word for r in V.fit_word2vec(docs.limit(2), "t", min_count=100).collect()}

    def cosine(a, b):
        size = lambda v: sum(x * x for x in v) ** 0.5
        return sum(x * y for x, y in zip(first[a], first[b])) / size(first[a]) / size(first[b])

    assert cosine("love", "happy") > cosine("love", "angry") and cosine("hate", "cold") > cosine("cold", "great")


def test_no_task_trains_on_too_many_rows(spark, monkeypatch):
    """Rows that come in one piece are dealt over tasks before a classifier sees them."""
    sizes = []

    class Recorder:
        def fit(self, train):
            sizes.extend(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(M, "make_classifier", lambda *args, **kwargs: Recorder())
    n = 3 * M.ROWS_PER_TASK
    text = F.when(F.col("id") % 2 == 0, "lovely morning").otherwise("awful evening")
    docs = spark.range(n, numPartitions=1).select(text.alias("text"), (F.col("id") % 2).cast("double").alias("class"))
    M.fit_text_model(docs, "random_forest")
    assert sum(sizes) == n and max(sizes) <= M.ROWS_PER_TASK + 1
