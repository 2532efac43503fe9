"""Laws of the jobs that have no exact SQL statement, on the test tables."""

from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from chirpline.functions import text as T
from chirpline.plans import model_jobs as MJ
from chirpline.plans import text_jobs as TJ
from chirpline.sources.csv import read_audit_csv, read_labelled_csv, write_csv
from chirpline.sources.tables import audit, feed, labelled


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_approx_top_words_within_error(spark, sf_dir):
    exact = {r["word"]: r["count"] for r in TJ.word_counts_job(spark, sf_dir).collect()}
    n = sum(exact.values())
    est = TJ.approx_top_words_job(spark, sf_dir).collect()
    assert len(est) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    for r in est:
        assert abs(r["est_count"] - exact[r["word"]]) <= 0.001 * n
    must = {w for w, c in exact.items() if c > tenth + 0.002 * n}
    assert must <= {r["word"] for r in est}


def test_approx_distinct_words_within_error(spark, odd_dir):
    df = feed(spark, odd_dir).select("lang", F.explode(T.clean_tokens("text")).alias("w"))
    exact = {r["lang"]: r["n"] for r in df.groupBy("lang").agg(F.countDistinct("w").alias("n"))
             .collect()}
    est = {r["lang"]: r["est_distinct_words"]
           for r in TJ.approx_distinct_words_job(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    for lang, true in exact.items():
        if true < 100:
            assert est[lang] == true
        assert abs(est[lang] - true) <= 0.15 * true


def test_hashed_frequencies_use_sparks_hash(spark, small_dir):
    tf = MJ.hashed_term_frequencies_job(spark, small_dir)
    toks = TJ.clean_tokens_job(spark, small_dir).collect()
    h = HashingTF(numFeatures=2000)
    want = collections.Counter()
    for r in toks:
        per = collections.Counter(h.indexOf(t) for t in r["clean_tokens"])
        for b, c in per.items():
            want[(r["msg_id"], r["received_at"], b, float(c))] += 1
    got = collections.Counter((r[0], r[1], r[2], r[3]) for r in tf.collect())
    assert got == want


def test_tfidf_is_tf_times_idf(spark, small_dir):
    idf = {r["bucket"]: r["idf"] for r in MJ.idf_weights_job(spark, small_dir).collect()}
    assert len(idf) == 2000
    tf = MJ.hashed_term_frequencies_job(spark, small_dir).collect()
    tfidf = MJ.tfidf_vectors_job(spark, small_dir).collect()
    want = collections.Counter((r[0], r[1], r[2], round(r[3] * idf[r[2]], 9)) for r in tf)
    got = collections.Counter((r[0], r[1], r[2], round(r[3], 9)) for r in tfidf)
    assert got == want


def test_forest_importances_and_logistic_softmax(spark, small_dir):
    imp = MJ.train_random_forest_job(spark, small_dir).collect()
    s = sum(r["importance"] for r in imp)
    assert all(r["importance"] >= 0 for r in imp)
    assert s == pytest.approx(1.0) or s == 0.0
    lr = MJ.train_logistic_job(spark, small_dir)
    assert lr.select("class").distinct().count() == 2
    assert lr.select(F.countDistinct("class", "term")).first()[0] == lr.count()


def test_naive_bayes_likelihoods_sum_to_one(spark, small_dir):
    nb = MJ.train_naive_bayes_job(spark, small_dir)
    for r in nb.groupBy("class").agg(F.sum(F.exp("log_likelihood")).alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)


def test_svm_margin_and_roundtrip(spark, small_dir):
    scored = MJ.score_batch_svm_job(spark, small_dir)
    assert scored.where((F.col("margin") > 0) != (F.col("predicted") == 1.0)).count() == 0
    rt = MJ.model_roundtrip_job(spark, small_dir)
    assert rt.where(F.col("predicted_before") != F.col("predicted_after")).count() == 0
    assert rt.count() == TJ.nonempty_messages_job(spark, small_dir).count()


def test_word2vec_features_laws(spark, small_dir):
    feats = MJ.word2vec_features_job(spark, small_dir)
    toks = TJ.clean_tokens_job(spark, small_dir)
    joined = feats.join(toks, ["msg_id", "received_at"]).collect()
    by_tokens = collections.defaultdict(set)
    for r in joined:
        assert len(r["features"]) == 3
        by_tokens[tuple(r["clean_tokens"])].add(tuple(r["features"]))
    assert all(len(v) == 1 for v in by_tokens.values())
    assert feats.count() == feed(spark, small_dir).count()
    scaled = MJ.word2vec_scaled_features_job(spark, small_dir).collect()
    assert all(0.0 <= x <= 1.0 for r in scaled for x in r["features"])


def test_csv_roundtrip_of_odd_tables(spark, odd_dir, scratch):
    corpus = labelled(spark, odd_dir).select("id", "class", "text")
    write_csv(corpus, f"{scratch}/labelled")
    back = read_labelled_csv(spark, f"{scratch}/labelled")
    assert collections.Counter(map(tuple, back.collect())) == \
        collections.Counter(map(tuple, corpus.collect()))
    aud = audit(spark, odd_dir).select("text", "pred", "hand")
    write_csv(aud, f"{scratch}/audit")
    back = read_audit_csv(spark, f"{scratch}/audit")
    assert collections.Counter(map(tuple, back.collect())) == \
        collections.Counter(map(tuple, aud.collect()))


def test_csv_unparsable_numbers_become_null(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        # Made-up file with a broken number in each numeric column.
        fh.write('Id,class,text\n12,1.0,"a, b"\nx,0.0,c\n13,zero,"d ""q"""\n')
    rows = read_labelled_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [(12, 1.0, "a, b"), (None, 0.0, "c"), (13, None, 'd "q"')]


def test_holdout_on_odd_corpus(spark, odd_dir):
    r = MJ.holdout_experiment(labelled(spark, odd_dir)).first()
    n = r["n_train"] + r["n_test"]
    assert n == labelled(spark, odd_dir).where(F.col("class").isin(0.0, 1.0)).count()
    assert abs(r["n_test"] / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    assert 0.0 <= r["f1"] <= 1.0


def test_naive_bayes_fits_a_corpus_with_one_class(spark, scratch):
    rows = [(i, 1.0, "love great movie") for i in range(8)]  # made up for the test
    spark.createDataFrame(rows, "id long, class double, text string").write.parquet(f"{scratch}/labelled_tweets.parquet")
    found = MJ.train_naive_bayes_job(spark, scratch).collect()
    assert {(r["class"], r["log_prior"]) for r in found} == {(1.0, 0.0)}
    assert [r["log_likelihood"] for r in found] == pytest.approx([math.log(1 / 3)] * 3)


def test_validation_passes_accepted_rows_on_unchanged(spark, small_dir, scratch):
    corpus = labelled(spark, small_dir)
    accepted, rejected = MJ.validated_corpus(corpus, scratch)
    both = accepted.unionByName(rejected.drop("reason"))
    assert both.exceptAll(corpus).isEmpty() and corpus.exceptAll(both).isEmpty()
