"""Batch jobs that fit features and sentiment models on the labelled corpus.

Documents are labelled rows whose class is 0.0 or 1.0 (every row counted,
repeats included); tokens are the clean tokens of their text.  Fitted
parameters that come back as tables (vocabulary, weights, IDF) are bounded
by the vocabulary or bucket count, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.functions import duckdb_text as D
from chirpline.functions import text as T
from chirpline.operators import corpus as C
from chirpline.operators import evaluation as E
from chirpline.operators import features as V
from chirpline.operators import models as M
from chirpline.operators import words as W
from chirpline.session import new_work_dir
from chirpline.sources.csv import write_csv
from chirpline.sources.tables import audit, feed, labelled, read_table

KEY = ("msg_id", "received_at")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.labelled_documents(labelled(spark, data_dir))


def _doc_tokens(docs: DataFrame, keep=("class",)) -> DataFrame:
    return docs.select(*keep, T.clean_tokens("text").alias("clean_tokens"))


def _feed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed(spark, data_dir).select(*KEY, T.clean_tokens("text").alias("clean_tokens"))


# ---------------------------------------------------------------------------
# Features
# ---------------------------------------------------------------------------


def vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count-feature vocabulary of the labelled corpus."""
    _, vocab = V.fit_count_vectorizer(_doc_tokens(_docs(spark, data_dir)), "clean_tokens")
    return vocab


def count_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary-term counts of every feed message (vocabulary from the corpus)."""
    vectorizer, _ = V.fit_count_vectorizer(_doc_tokens(_docs(spark, data_dir)), "clean_tokens")
    vec = vectorizer.transform(_feed_tokens(spark, data_dir))
    return V.sparse_entries(vec, "features", KEY, "term_index", "count")


def hashed_term_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies of feed messages in 2000 MurmurHash3 buckets."""
    tf = V.hashing_tf("clean_tokens", "tf").transform(_feed_tokens(spark, data_dir))
    return V.sparse_entries(tf, "tf", KEY, "bucket", "tf")


def _fit_idf(spark: SparkSession, data_dir: str):
    docs = _doc_tokens(_docs(spark, data_dir))
    tf = V.hashing_tf("clean_tokens", "tf").transform(docs)
    return V.fit_idf(tf, "tf", "tfidf")


def idf_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of each of the 2000 hash buckets over the labelled corpus."""
    return V.idf_table(spark, _fit_idf(spark, data_dir))


def tfidf_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed term frequencies weighted by the corpus IDF."""
    idf = _fit_idf(spark, data_dir)
    tf = V.hashing_tf("clean_tokens", "tf").transform(_feed_tokens(spark, data_dir))
    return V.sparse_entries(idf.transform(tf), "tfidf", KEY, "bucket", "tfidf")


def _fit_w2v(spark: SparkSession, data_dir: str):
    docs = _doc_tokens(_docs(spark, data_dir), keep=("id",))
    return V.fit_word2vec(docs, "clean_tokens"), docs


def word2vec_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-dimensional word vector of each feed message."""
    model, _ = _fit_w2v(spark, data_dir)
    return V.mean_word_vectors(_feed_tokens(spark, data_dir), "clean_tokens", model,
                               "features", KEY)


def word2vec_scaled_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word2Vec message vectors min-max scaled (bounds from the corpus) and clamped."""
    model, docs = _fit_w2v(spark, data_dir)
    doc_means = V.mean_word_vectors(docs, "clean_tokens", model, "features", ["id"])
    mins, maxs = V.fit_min_max(doc_means, "features")
    feed_means = V.mean_word_vectors(_feed_tokens(spark, data_dir), "clean_tokens", model,
                                     "features", KEY)
    return feed_means.select(
        *KEY, V.min_max_scaled(F.col("features"), mins, maxs, clamp=True).alias("features")
    )


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vectors scaled to [0, 1] per dimension."""
    return V.min_max_scale_arrays(read_table(spark, data_dir, "embeddings"), "embedding", "vec_id")


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------


def _weights_table(spark, vocab: DataFrame, values, extra: dict) -> DataFrame:
    """Join per-term model values (a list indexed by term_index) to the vocabulary."""
    rows = [(i, float(v)) for i, v in enumerate(values)]
    vals = spark.createDataFrame(rows, "term_index int, value double")
    out = vocab.select("term", "term_index").join(F.broadcast(vals), "term_index")
    for name, col in extra.items():
        out = out.withColumn(name, col)
    return out


def fit_model(spark: SparkSession, data_dir: str, classifier: str):
    return M.fit_labelled_text_model(labelled(spark, data_dir), classifier)


def train_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-term weights and the intercept of the linear SVM."""
    model, vocab = fit_model(spark, data_dir, "svm")
    svm = M.classifier_of(model)
    w = svm.coefficients.toArray().tolist()
    out = _weights_table(spark, vocab, w, {"intercept": F.lit(float(svm.intercept))})
    return out.select("term", "term_index", F.col("value").alias("weight"), "intercept")


def train_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-term feature importance of the random forest."""
    model, vocab = fit_model(spark, data_dir, "random_forest")
    imp = M.classifier_of(model).featureImportances.toArray().tolist()
    out = _weights_table(spark, vocab, imp, {})
    return out.select("term", "term_index", F.col("value").alias("importance"))


def train_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, per-term coefficients and intercepts of the logistic regression."""
    model, vocab = fit_model(spark, data_dir, "logistic")
    lr = M.classifier_of(model)
    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    rows = [
        (float(c), i, float(coef[c][i]), float(icpt[c]))
        for c in range(coef.shape[0])
        for i in range(coef.shape[1])
    ]
    vals = spark.createDataFrame(rows, "class double, term_index int, coefficient double, "
                                       "intercept double")
    return vocab.select("term", "term_index").join(F.broadcast(vals), "term_index").select(
        "class", "term", "term_index", "coefficient", "intercept"
    )


def train_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and per-term log likelihoods of naive Bayes, for each class present."""
    docs = _docs(spark, data_dir)
    model, vocab = M.fit_text_model(docs, "naive_bayes", both_classes=False)
    classes = sorted(r["class"] for r in docs.select("class").distinct().collect())
    nb = M.classifier_of(model)
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    rows = [
        (label, i, float(pi[c]), float(theta[c][i]))
        for c, label in enumerate(classes)
        for i in range(theta.shape[1])
    ]
    vals = spark.createDataFrame(rows, "class double, term_index int, log_prior double, "
                                       "log_likelihood double")
    return vocab.select("term", "term_index").join(F.broadcast(vals), "term_index").select(
        "class", "term", "term_index", "log_prior", "log_likelihood"
    )


def naive_bayes_scores(model, df: DataFrame, nonempty: bool = True) -> DataFrame:
    """``score_0``, ``score_1`` and ``predicted`` of a naive Bayes text model."""
    return M.raw_scores(M.score(model, df, nonempty=nonempty, keep_raw=True))


def score_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes scores of every feed message with clean tokens."""
    model, _ = fit_model(spark, data_dir, "naive_bayes")
    scored = naive_bayes_scores(model, feed(spark, data_dir).select(*KEY, "text"))
    return scored.select(*KEY, "score_0", "score_1", "predicted")


def train_and_save(spark: SparkSession, corpus: DataFrame, model_dir: str):
    """Fit the SVM text model on all documents and save it; returns model and vocabulary."""
    model, vocab = M.fit_labelled_text_model(corpus, "svm")
    M.save_model(model, model_dir)
    return model, vocab


def svm_weights(spark: SparkSession, model, vocab: DataFrame) -> DataFrame:
    svm = M.classifier_of(model)
    w = svm.coefficients.toArray().tolist()
    out = _weights_table(spark, vocab, w, {"intercept": F.lit(float(svm.intercept))})
    return out.select("term", "term_index", F.col("value").alias("weight"), "intercept")


def svm_margins(model, df: DataFrame) -> DataFrame:
    """``margin`` (intercept plus weighted counts) and ``predicted`` per scored row."""
    scored = M.score(model, df, keep_raw=True)
    margin = vector_to_array("rawPrediction")[1]
    return scored.withColumn("margin", margin)


def score_batch_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins and predictions of the saved SVM model over the whole feed."""
    model_dir = new_work_dir(spark, "svm_model")
    train_and_save(spark, labelled(spark, data_dir), model_dir)
    model = M.load_model(model_dir)
    scored = svm_margins(model, feed(spark, data_dir).select(*KEY, "text"))
    return scored.select(*KEY, "margin", "predicted")


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted and of the saved-and-reloaded SVM model, side by side."""
    model_dir = new_work_dir(spark, "svm_model")
    fitted, _ = train_and_save(spark, labelled(spark, data_dir), model_dir)
    loaded = M.load_model(model_dir)
    rows = feed(spark, data_dir).select(*KEY, "text")
    before = M.score(fitted, rows).select(*KEY, "text",
                                          F.col("predicted").alias("predicted_before"))
    after = M.score(loaded, before, nonempty=False)
    return after.select(*KEY, "predicted_before", F.col("predicted").alias("predicted_after"))


def export_day_for_labelling_job(
    spark: SparkSession, data_dir: str, day: str = "2026-03-05", out_path: str | None = None
) -> DataFrame:
    """Score one UTC day of the feed with the saved model and write it for hand labelling.

    Writes a headered CSV dataset with columns ``text, pred, hand`` (hand
    empty), one part per task with its own header, which ``read_audit_csv``
    reads back as one table; a day of messages is never funnelled through a
    single writer.  Returns ``scored_at, text, pred, hand``.
    """
    work = new_work_dir(spark, "export_day")
    train_and_save(spark, labelled(spark, data_dir), f"{work}/model")
    model = M.load_model(f"{work}/model")
    start = datetime.fromisoformat(day).replace(tzinfo=timezone.utc)
    rows = feed(spark, data_dir).where(
        (F.col("received_at") >= F.lit(start))
        & (F.col("received_at") < F.lit(start + timedelta(days=1)))
    )
    scored = M.score(model, rows.select("received_at", "text")).select(
        F.col("received_at").alias("scored_at"),
        F.regexp_replace("text", "[\\n\\r]", " ").alias("text"),
        F.col("predicted").alias("pred"),
        F.lit(None).cast("double").alias("hand"),
    )
    scored.write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    write_csv(scored.select("text", "pred", "hand"), out_path or f"{work}/export")
    return scored


# ---------------------------------------------------------------------------
# Evaluation
# ---------------------------------------------------------------------------


def weighted_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1, precision and recall of the audit's stored predictions."""
    return E.weighted_metrics(audit(spark, data_dir), "hand", "pred")


def per_class_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the audit per true class."""
    return E.per_class(audit(spark, data_dir), "hand", "pred")


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows counted by hand label and stored prediction."""
    return E.confusion(audit(spark, data_dir), "hand", "pred").select(
        "hand", "pred", F.col("n_rows").cast("bigint")
    )


def train_test_split_job(spark: SparkSession, data_dir: str, seed: int = C.SEED) -> DataFrame:
    """The train or test side of every labelled id."""
    return C.split_sides(labelled(spark, data_dir), "id", seed)


def validate_labelled_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected corpus rows (null or invalid class), from the quarantine table."""
    _, rejected = validated_corpus(labelled(spark, data_dir), new_work_dir(spark, "validated"))
    return rejected


def validated_corpus(corpus: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write a corpus as two tables below ``path``: ``accepted`` rows, unchanged, for
    training, and rejected rows with their reason in ``quarantine``.  Returns both."""
    spark = corpus.sparkSession
    accepted, rejected = C.validate_labels(corpus)
    accepted.write.mode("errorifexists").parquet(f"{path}/accepted")
    rejected.write.mode("errorifexists").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/accepted"), spark.read.parquet(f"{path}/quarantine")


def holdout(
    docs: DataFrame, classifier: str, id_col: str = "id", seed: int = C.SEED,
    token_filter: bool = False, keep_words: Sequence[str] = (),
) -> DataFrame:
    """Split by id, fit vocabulary and classifier on training rows, score the test rows.

    Returns one row: ``n_train, n_test, f1, weighted_precision, weighted_recall``.
    """
    train, test = C.train_test(docs, id_col, seed)
    model, _ = M.fit_text_model(train, classifier, keep_words=keep_words)
    scored = M.score(model, test.select("class", "text"), nonempty=token_filter)
    metrics = E.weighted_metrics(scored, "class", "predicted")
    sides = docs.agg(
        F.sum(F.when(~C.is_test(id_col, seed), 1).otherwise(0)).alias("n_train"),
        F.sum(F.when(C.is_test(id_col, seed), 1).otherwise(0)).alias("n_test"),
    ).first()
    return metrics.select(
        F.lit(int(sides["n_train"] or 0)).cast("bigint").alias("n_train"),
        F.lit(int(sides["n_test"] or 0)).cast("bigint").alias("n_test"),
        "f1", "weighted_precision", "weighted_recall",
    )


def holdout_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of naive Bayes on count features."""
    return holdout(_docs(spark, data_dir), "naive_bayes")


def hourly_sentiment_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per posting hour and the share naive Bayes scores positive.

    A message is a ``msg_id`` with a posting time and clean tokens, taken
    from its earliest-received row.  Rows are scored map-side first, so the
    deduplication by ``msg_id`` shuffles only ids, times and predictions,
    never the texts (rows of one id are identical up to ``received_at``).
    """
    scored = first_deliveries_scored(spark, data_dir, ("created_at",),
                                      F.col("created_at").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    return (
        scored.groupBy(hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum(F.when(F.col("predicted") == 1.0, 1).otherwise(0)).cast("bigint")
            .alias("n_positive"),
        )
        .withColumn("share_positive", F.col("n_positive") / F.col("n_messages"))
    )


VECTORIZERS = ("count", "tfidf", "word2vec")


def _featurize(kind: str, train: DataFrame, test: DataFrame):
    """Fit one vectorizer on training rows; return featurised train and test rows."""
    if kind == "count":
        vec, _ = V.fit_count_vectorizer(train, "clean_tokens", "features")
        return vec.transform(train), vec.transform(test)
    if kind == "tfidf":
        htf = V.hashing_tf("clean_tokens", "tf")
        tr = htf.transform(train)
        idf = V.fit_idf(tr, "tf", "features")
        return idf.transform(tr), idf.transform(htf.transform(test))
    if kind == "word2vec":
        w2v = V.fit_word2vec(train, "clean_tokens")
        keep = ["_row", "class"]
        tr = V.mean_word_vectors(train, "clean_tokens", w2v, "m", keep)
        te = V.mean_word_vectors(test, "clean_tokens", w2v, "m", keep)
        mins, maxs = V.fit_min_max(tr, "m")

        def scaled(df):
            arr = V.min_max_scaled(F.col("m"), mins, maxs, clamp=True)
            # The forest draws its samples by place, so a rerun needs the same order.
            return df.sortWithinPartitions("_row").select(*keep, array_to_vector(arr).alias("features"))

        return scaled(tr), scaled(te)
    raise ValueError(f"unknown vectorizer {kind!r}")


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of every vectorizer and classifier pairing, ranked by F1.

    One split serves all twelve pairings; every vectorizer is fitted on the
    training rows only.  Tokens are computed once and persisted for all fits.
    """
    docs = _docs(spark, data_dir)
    test_flag = C.is_test("id")
    toks = docs.select(
        F.monotonically_increasing_id().alias("_row"), "class",
        T.clean_tokens("text").alias("clean_tokens"), test_flag.alias("_test"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    train = toks.where(~F.col("_test")).drop("_test")
    test = toks.where(F.col("_test")).drop("_test")
    results = []
    try:
        n_train = train.count()
        for vkind in VECTORIZERS:
            tr, te = _featurize(vkind, train, test)
            tr = M.in_even_parts(tr.select("class", "features"), n_train).persist(StorageLevel.MEMORY_AND_DISK)
            te = te.select("class", "features").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                M.check_binary_labels(tr)
                for ckind in M.CLASSIFIERS:
                    model = M.make_classifier(ckind).fit(tr)
                    m = E.weighted_metrics(model.transform(te), "class", "predicted").first()
                    results.append((vkind, ckind, m["f1"], m["weighted_precision"],
                                    m["weighted_recall"]))
            finally:
                tr.unpersist()
                te.unpersist()
    finally:
        toks.unpersist()
    table = spark.createDataFrame(
        results, "vectorizer string, classifier string, f1 double, "
                 "weighted_precision double, weighted_recall double"
    )
    order = Window.orderBy(F.desc_nulls_last("f1"), "vectorizer", "classifier")
    return table.withColumn("rank", F.row_number().over(order))


def holdout_experiment(corpus: DataFrame) -> DataFrame:
    """Held-out metrics of the linear SVM on count features, split by id.

    ``corpus`` is the labelled corpus as read (for example from CSV); rows
    without a 0/1 class are left out of fitting and metrics.
    """
    return holdout(V.labelled_documents(corpus), "svm")


def train_and_save_model(spark: SparkSession, corpus: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save the SVM text model; return its per-term weights and intercept."""
    model, vocab = train_and_save(spark, corpus, model_dir)
    return svm_weights(spark, model, vocab)


def audit_hand_labels(audit_rows: DataFrame) -> DataFrame:
    """``n_rows, f1``: weighted F1 of stored predictions against hand labels."""
    return E.weighted_metrics(audit_rows, "hand", "pred").select("n_rows", "f1")


def first_deliveries_scored(spark: SparkSession, data_dir: str, extra: tuple[str, ...],
                             where=None) -> DataFrame:
    """``msg_id, extra..., predicted`` of each message's earliest-received row with tokens.

    Every row is scored map-side, then one aggregation by ``msg_id`` keeps
    the earliest-received row; the shuffle carries no text.
    """
    model, _ = fit_model(spark, data_dir, "naive_bayes")
    rows = feed(spark, data_dir)
    if where is not None:
        rows = rows.where(where)
    scored = M.score(model, rows.select("msg_id", "received_at", *extra, "text"))
    first = scored.groupBy("msg_id").agg(
        F.min(F.struct("received_at", *extra, "predicted")).alias("r")
    )
    return first.select("msg_id", *[f"r.{c}" for c in extra], "r.predicted")


def sentiment_by_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per feed language and the share naive Bayes scores positive.

    Shows whether a model trained on the labelled corpus leans one way on
    other languages.  A message counts once, from its earliest-received row
    with clean tokens; a null language is its own group.
    """
    scored = first_deliveries_scored(spark, data_dir, ("lang",))
    return (
        scored.groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum(F.when(F.col("predicted") == 1.0, 1).otherwise(0)).cast("bigint")
            .alias("n_positive"),
        )
        .withColumn("share_positive", F.col("n_positive") / F.col("n_messages"))
    )


def top_words_by_predicted_class_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used clean words among feed rows naive Bayes scores positive,
    and among those it scores negative (every row counts, as in the word counts)."""
    model, _ = fit_model(spark, data_dir, "naive_bayes")
    scored = M.score(model, feed(spark, data_dir).select("text"))
    counts = scored.select("predicted", F.explode("clean_tokens").alias("word")).groupBy(
        "predicted", "word").count()
    return W.top_words(counts, k, by=["predicted"]).select(
        "predicted", F.col("rank").cast("int"), "word", "count")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL, over tables registered under their
# names.  Naive Bayes is closed-form, so its fit, scores and holdout metrics
# have exact statements; so do the vocabulary, count vectors, split,
# validation, scaling and metrics.
# ---------------------------------------------------------------------------

_SPLIT_BUCKET = "(CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 100)"


def _docs_sql(where: str = "", keep_words: Sequence[str] = ()) -> str:
    extra = f" AND {where}" if where else ""
    return (
        f"SELECT row_number() OVER () AS rid, id, class, {D.clean_tokens('text', keep_words=keep_words)} AS t "
        f"FROM labelled_tweets WHERE class IN (0.0, 1.0){extra}"
    )


def _vocab_sql(docs: str) -> str:
    return f"""
SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
       term_count, doc_freq
FROM (SELECT w AS term, count(*) AS term_count, count(DISTINCT rid) AS doc_freq
      FROM (SELECT rid, unnest(t) AS w FROM ({docs})) GROUP BY w)
WHERE doc_freq >= 5
ORDER BY term_count DESC, term LIMIT 2000
"""


def _nb_sql(docs: str) -> str:
    """class, term, term_index, log_prior, log_likelihood of naive Bayes fitted on ``docs``."""
    return f"""
WITH d AS ({docs}),
v AS ({_vocab_sql('SELECT * FROM d')}),
n AS (SELECT count(*) AS n_docs, count(DISTINCT class) AS n_classes FROM d),
nc AS (SELECT class, count(*) AS n_c FROM d GROUP BY class),
occ AS (SELECT d2.class, v.term, count(*) AS cnt
        FROM (SELECT class, unnest(t) AS w FROM d) d2 JOIN v ON v.term = d2.w
        GROUP BY d2.class, v.term),
grid AS (SELECT nc.class, nc.n_c, v.term, v.term_index, coalesce(occ.cnt, 0) AS cnt
         FROM nc CROSS JOIN v LEFT JOIN occ ON occ.class = nc.class AND occ.term = v.term),
tot AS (SELECT class, sum(cnt) AS total_c FROM grid GROUP BY class),
vs AS (SELECT count(*) AS n_terms FROM v)
SELECT grid.class, grid.term, grid.term_index,
       ln((grid.n_c + 1.0) / (n.n_docs + n.n_classes)) AS log_prior,
       ln((grid.cnt + 1.0) / (tot.total_c + vs.n_terms)) AS log_likelihood
FROM grid JOIN tot ON tot.class = grid.class, n, vs
"""


def nb_scores_sql(model: str, rows: str, keep: str) -> str:
    """score_0, score_1, predicted of ``rows`` (with ``rid``, ``t`` and ``keep``)."""
    return f"""
WITH m AS ({model}),
pri AS (SELECT DISTINCT class, log_prior FROM m),
r AS ({rows}),
occ AS (SELECT x.rid, m.class, sum(m.log_likelihood) AS ll
        FROM (SELECT rid, unnest(t) AS w FROM r) x JOIN m ON m.term = x.w GROUP BY x.rid, m.class),
sc AS (SELECT r.rid, pri.class, pri.log_prior + coalesce(occ.ll, 0.0) AS score
       FROM r CROSS JOIN pri LEFT JOIN occ ON occ.rid = r.rid AND occ.class = pri.class)
SELECT {keep}, s0.score AS score_0, s1.score AS score_1,
       CASE WHEN s1.score > s0.score THEN 1.0 ELSE 0.0 END AS predicted
FROM r JOIN sc s0 ON s0.rid = r.rid AND s0.class = 0.0
       JOIN sc s1 ON s1.rid = r.rid AND s1.class = 1.0
"""


def weighted_sql(rows: str, label: str, pred: str) -> str:
    """n_rows, f1, weighted_precision, weighted_recall of ``rows``."""
    return f"""
WITH u AS (SELECT {label} AS l, {pred} AS p FROM ({rows}) WHERE {label} IS NOT NULL AND {pred} IS NOT NULL),
c AS (SELECT l AS class, count(*) AS support,
             (SELECT count(*) FROM u u2 WHERE u2.p = u.l) AS predicted_count,
             sum(CASE WHEN p = l THEN 1 ELSE 0 END) AS tp
      FROM u GROUP BY l),
pc AS (SELECT class, support, predicted_count,
              CASE WHEN predicted_count = 0 THEN 0.0 ELSE tp / predicted_count END AS precision,
              tp / support AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0.0 END AS f1 FROM pc)
SELECT coalesce(sum(support), 0) AS n_rows,
       sum(support * f1) / sum(support) AS f1,
       sum(support * precision) / sum(support) AS weighted_precision,
       sum(support * recall) / sum(support) AS weighted_recall
FROM f
"""


VOCABULARY_SQL = _vocab_sql(_docs_sql())

COUNT_VECTORS_SQL = f"""
WITH v AS ({VOCABULARY_SQL}),
f AS (SELECT row_number() OVER () AS rid, msg_id, received_at, {D.clean_tokens('text')} AS t
      FROM tweet_stream)
SELECT any_value(msg_id) AS msg_id, any_value(received_at) AS received_at, v.term_index,
       CAST(count(*) AS DOUBLE) AS count
FROM (SELECT rid, msg_id, received_at, unnest(t) AS w FROM f) x JOIN v ON v.term = x.w
GROUP BY rid, v.term_index
"""

TRAIN_NAIVE_BAYES_SQL = _nb_sql(_docs_sql())

_FEED_ROWS_SQL = (
    "SELECT row_number() OVER () AS rid, msg_id, received_at, "
    f"{D.clean_tokens('text')} AS t FROM tweet_stream"
)

SCORE_NAIVE_BAYES_SQL = nb_scores_sql(
    TRAIN_NAIVE_BAYES_SQL,
    f"SELECT * FROM ({_FEED_ROWS_SQL}) WHERE len(t) > 0",
    "r.msg_id, r.received_at",
)

def holdout_sql(keep_words: Sequence[str] = ()) -> str:
    """Held-out metrics of naive Bayes with ``keep_words`` exempt from the stop words."""
    return f"""
WITH scored AS ({nb_scores_sql(
    _nb_sql(_docs_sql(f"{_SPLIT_BUCKET} < 80", keep_words)),
    _docs_sql(f"{_SPLIT_BUCKET} >= 80", keep_words),
    "r.class",
)}),
sides AS (SELECT sum(CASE WHEN {_SPLIT_BUCKET} < 80 THEN 1 ELSE 0 END) AS n_train,
                 sum(CASE WHEN {_SPLIT_BUCKET} >= 80 THEN 1 ELSE 0 END) AS n_test
          FROM labelled_tweets WHERE class IN (0.0, 1.0)),
m AS ({weighted_sql('SELECT * FROM scored', 'class', 'predicted')})
SELECT sides.n_train, sides.n_test, m.f1, m.weighted_precision, m.weighted_recall FROM sides, m
"""


HOLDOUT_NAIVE_BAYES_SQL = holdout_sql()

HOURLY_SENTIMENT_SHARE_SQL = f"""
WITH f AS (SELECT msg_id, received_at, created_at, text, {D.clean_tokens('text')} AS t
           FROM tweet_stream WHERE created_at IS NOT NULL),
firsts AS (SELECT row_number() OVER () AS rid, msg_id, created_at, t FROM (
             SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS k
             FROM f WHERE len(t) > 0) WHERE k = 1),
scored AS ({nb_scores_sql(TRAIN_NAIVE_BAYES_SQL, 'SELECT * FROM firsts', 'r.created_at')})
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_messages,
       CAST(sum(CASE WHEN predicted = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       sum(CASE WHEN predicted = 1.0 THEN 1 ELSE 0 END) / count(*) AS share_positive
FROM scored GROUP BY 1
"""

WEIGHTED_METRICS_SQL = weighted_sql("SELECT * FROM hand_audit", "hand", "pred")

PER_CLASS_METRICS_SQL = """
WITH u AS (SELECT hand AS l, pred AS p FROM hand_audit WHERE hand IS NOT NULL AND pred IS NOT NULL),
c AS (SELECT l AS class, count(*) AS support,
             (SELECT count(*) FROM u u2 WHERE u2.p = u.l) AS predicted_count,
             sum(CASE WHEN p = l THEN 1 ELSE 0 END) AS tp
      FROM u GROUP BY l),
pc AS (SELECT class, support, predicted_count,
              CASE WHEN predicted_count = 0 THEN 0.0 ELSE tp / predicted_count END AS precision,
              tp / support AS recall FROM c)
SELECT class, support, predicted_count, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1
FROM pc
"""

CONFUSION_MATRIX_SQL = """
SELECT hand, pred, count(*) AS n_rows FROM hand_audit
WHERE hand IS NOT NULL AND pred IS NOT NULL GROUP BY hand, pred
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id, CASE WHEN {_SPLIT_BUCKET} >= 80 THEN 'test' ELSE 'train' END AS side
FROM (SELECT DISTINCT id FROM labelled_tweets)
"""

VALIDATE_LABELLED_CORPUS_SQL = """
SELECT id, class, text, CASE WHEN class IS NULL THEN 'null_class' ELSE 'bad_class' END AS reason
FROM labelled_tweets WHERE class IS NULL OR class NOT IN (0.0, 1.0)
"""

MINMAX_SCALE_SQL = """
WITH lens AS (SELECT len(embedding) AS n, count(*) AS c FROM embeddings
              WHERE embedding IS NOT NULL GROUP BY 1),
d AS (SELECT n FROM lens ORDER BY c DESC, n LIMIT 1),
fit AS (SELECT e.vec_id, e.embedding FROM embeddings e, d
        WHERE e.embedding IS NOT NULL AND len(e.embedding) = d.n
          AND NOT list_bool_or(list_transform(e.embedding, lambda x: x IS NULL OR isnan(x)))),
dims AS (SELECT i, min(x) AS mn, max(x) AS mx FROM (
           SELECT unnest(range(1, len(embedding) + 1)) AS i, unnest(embedding)::DOUBLE AS x
           FROM fit) GROUP BY i),
b AS (SELECT list(mn ORDER BY i) AS mns, list(mx ORDER BY i) AS mxs FROM dims)
SELECT e.vec_id,
       CASE WHEN f.vec_id IS NULL THEN NULL ELSE
         list_transform(range(1, len(e.embedding) + 1), lambda i:
           CASE WHEN b.mxs[i] = b.mns[i] THEN 0.5
                ELSE (e.embedding[i]::DOUBLE - b.mns[i]) / (b.mxs[i] - b.mns[i]) END)
       END AS scaled
FROM embeddings e LEFT JOIN fit f ON f.vec_id = e.vec_id, b
"""

SENTIMENT_BY_LANGUAGE_SQL = f"""
WITH f AS (SELECT msg_id, received_at, lang, text, {D.clean_tokens('text')} AS t FROM tweet_stream),
firsts AS (SELECT row_number() OVER () AS rid, msg_id, lang, t FROM (
             SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS k
             FROM f WHERE len(t) > 0) WHERE k = 1),
scored AS ({nb_scores_sql(TRAIN_NAIVE_BAYES_SQL, 'SELECT * FROM firsts', 'r.lang')})
SELECT lang, count(*) AS n_messages,
       CAST(sum(CASE WHEN predicted = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       sum(CASE WHEN predicted = 1.0 THEN 1 ELSE 0 END) / count(*) AS share_positive
FROM scored GROUP BY lang
"""

TOP_WORDS_BY_PREDICTED_CLASS_SQL = f"""
WITH scored AS ({nb_scores_sql(
    TRAIN_NAIVE_BAYES_SQL, f"SELECT * FROM ({_FEED_ROWS_SQL}) WHERE len(t) > 0", "r.t")}),
c AS (SELECT predicted, word, count(*) AS count
      FROM (SELECT predicted, unnest(t) AS word FROM scored) GROUP BY predicted, word)
SELECT predicted, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY predicted ORDER BY count DESC, word) AS rank FROM c)
WHERE rank <= 10
"""
