"""Sentiment classifiers and text pipelines.

A fitted text model is one ``PipelineModel``: a ``SQLTransformer`` that cleans
the raw text, a count vectorizer over a fixed vocabulary and a classifier.
Loading it needs no custom class, and callers score raw text directly.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chirpline.functions.text import clean_tokens_sql
from chirpline.operators.features import VOCAB_SIZE, fit_count_vectorizer, labelled_documents

SEED = 42
SVM_PENALTY = 0.1
#: Most rows that one task trains on; the random forest takes about 280 MB for them.
ROWS_PER_TASK = 2**15
PUBLISHED_SCHEMA = "version bigint, name string, n_train bigint"
CLASSIFIERS = ("svm", "random_forest", "logistic", "naive_bayes")


def make_classifier(kind: str, label: str = "class", features: str = "features",
                    prediction: str = "predicted", seed: int = SEED,
                    svm_penalty: float = SVM_PENALTY):
    """An unfitted classifier with the project's settings.

    * ``svm``: linear SVM, hinge loss, L2 0.1 (``svm_penalty``), 10 iterations, intercept.
    * ``random_forest``: 100 trees of depth at most 5, Gini, bootstrap,
      square root of the feature count tried per split.
    * ``logistic``: multinomial, 100 iterations, penalty 0.2, elastic-net 0.8.
    * ``naive_bayes``: multinomial, add-one smoothing.
    """
    common = dict(labelCol=label, featuresCol=features, predictionCol=prediction)
    if kind == "svm":
        return LinearSVC(maxIter=10, regParam=svm_penalty, fitIntercept=True, **common)
    if kind == "random_forest":
        return RandomForestClassifier(
            numTrees=100, maxDepth=5, impurity="gini", bootstrap=True,
            featureSubsetStrategy="sqrt", seed=seed, **common,
        )
    if kind == "logistic":
        return LogisticRegression(
            maxIter=100, regParam=0.2, elasticNetParam=0.8, family="multinomial", **common
        )
    if kind == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0, **common)
    raise ValueError(f"unknown classifier {kind!r}; pick one of {CLASSIFIERS}")


def in_even_parts(train: DataFrame, n: int) -> DataFrame:
    """Deal ``n`` featurised rows over tasks of at most about ``ROWS_PER_TASK``; so few are left where they are.

    Files decide otherwise how many rows a task has.  That is too many for the
    random forest, which keeps every feature of a row, zeros included.
    """
    return train.repartition(math.ceil(n / ROWS_PER_TASK)) if n > ROWS_PER_TASK else train


def check_binary_labels(docs: DataFrame, label: str = "class", both: bool = True) -> None:
    """Fail if a label is not 0.0 or 1.0 or, with ``both``, if one of them is missing."""
    seen = {r[0] for r in docs.select(label).distinct().limit(3).collect()}
    if seen - {0.0, 1.0}:
        raise ValueError(f"labels must be 0.0 or 1.0, found {sorted(seen)}")
    if both and seen != {0.0, 1.0}:
        raise ValueError(f"both classes 0.0 and 1.0 are needed to fit, found {sorted(seen)}")


def cleaning_stage(text: str = "text", tokens: str = "clean_tokens",
                   keep_words: Sequence[str] = ()) -> SQLTransformer:
    """The cleaning step as a stock, saveable pipeline stage."""
    return SQLTransformer(
        statement=f"SELECT *, {clean_tokens_sql(text, keep_words=keep_words)} AS {tokens} FROM __THIS__"
    )


def fit_text_model(
    docs: DataFrame,
    classifier: str = "svm",
    text: str = "text",
    label: str = "class",
    tokens: str = "clean_tokens",
    features: str = "features",
    prediction: str = "predicted",
    both_classes: bool = True,
    keep_words: Sequence[str] = (),
    vocab_size: int = VOCAB_SIZE,
    svm_penalty: float = SVM_PENALTY,
) -> tuple[PipelineModel, DataFrame]:
    """Fit cleaning, count features and a classifier on labelled raw text.

    ``docs`` holds raw text and a 0.0/1.0 label; other rows must be removed
    before (see ``labelled_documents``).  Returns the pipeline and the
    vocabulary table.  The cleaned rows are persisted while the vocabulary is
    chosen and the featurised rows while the iterative solver runs, so the
    text is cleaned once; both are released afterwards.

    A corpus with a single class is refused unless ``both_classes`` is false;
    such a model is of use for its parameters only, since a classifier numbers
    the classes it has seen from 0.  ``keep_words`` are exempt from the stop
    words.
    """
    clean = cleaning_stage(text, tokens, keep_words)
    cleaned = clean.transform(docs.select(text, label)).select(label, tokens)
    cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectorizer, vocab = fit_count_vectorizer(cleaned, tokens, features, vocab_size)
        check_binary_labels(cleaned, label, both_classes)
        train = in_even_parts(vectorizer.transform(cleaned).select(label, features), cleaned.count())
        train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = make_classifier(classifier, label, features, prediction,
                                    svm_penalty=svm_penalty).fit(train)
        finally:
            train.unpersist()
    finally:
        cleaned.unpersist()
    return PipelineModel(stages=[clean, vectorizer, model]), vocab


def fit_labelled_text_model(
    corpus: DataFrame, classifier: str = "svm", text: str = "text", label: str = "class"
) -> tuple[PipelineModel, DataFrame]:
    """``fit_text_model`` on the rows of a corpus whose label is 0.0 or 1.0."""
    return fit_text_model(labelled_documents(corpus, label), classifier, text, label)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to one folder, replacing an older model there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def publish_model(model: PipelineModel, store: str, n_train: int) -> None:
    """Make a model the live one of a store, the folder ``store``.

    The model gets a folder of its own, and one row in the store's log names
    it once it is written whole.  Readers follow the log, so they see the old
    model or the new one and never a part; older models stay.
    """
    spark = SparkSession.active()
    last = live_version(spark, store)
    name = f"model-{uuid.uuid4().hex}"
    model.save(f"{store}/{name}")
    row = [(last.version + 1 if last else 1, name, n_train)]
    spark.createDataFrame(row, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/published")


def live_version(spark: SparkSession, store: str) -> Row | None:
    """``version, name, n_train`` of a store's live model; None if it has none."""
    try:
        log = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{store}/published")
        return log.orderBy(F.desc("version"), "name").first()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_live_model(spark: SparkSession, store: str) -> PipelineModel:
    """The live model of a store."""
    live = live_version(spark, store)
    if live is None:
        raise ValueError(f"no model is published in {store}")
    return load_model(f"{store}/{live.name}")


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def vocabulary_of(model: PipelineModel) -> list[str]:
    return list(model.stages[1].vocabulary)


def score(model: PipelineModel, df: DataFrame, nonempty: bool = True,
          tokens: str = "clean_tokens", keep_raw: bool = False) -> DataFrame:
    """Apply a text pipeline to raw rows.

    With ``nonempty`` rows whose text has no clean token are dropped.  The
    filter is applied after scoring, on the pipeline's own token column, and
    through a one-element generator so Catalyst does not copy the cleaning
    into the filter.
    """
    out = model.transform(df)
    if nonempty:
        cols = [c for c in out.columns if c != tokens]
        out = out.select(*cols, F.explode(F.array(F.col(tokens))).alias(tokens)).where(
            F.size(tokens) > 0
        )
    if not keep_raw:
        drop = [c for c in ("features", "rawPrediction", "probability") if c in out.columns]
        out = out.drop(*drop)
    return out


def raw_scores(df: DataFrame, raw: str = "rawPrediction") -> DataFrame:
    """Adds ``score_0`` and ``score_1`` from a classifier's raw prediction."""
    arr = vector_to_array(F.col(raw))
    return df.withColumn("score_0", arr[0]).withColumn("score_1", arr[1])
