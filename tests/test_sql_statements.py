"""Each job with an exact SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from chirpline.plans import model_jobs as MJ
from chirpline.plans import report_jobs as RJ
from chirpline.plans import text_jobs as TJ
from tests.compare import assert_same_rows

CASES = {
    "strip_links": (TJ.strip_links_job, TJ.STRIP_LINKS_SQL),
    "strip_mentions": (TJ.strip_mentions_job, TJ.STRIP_MENTIONS_SQL),
    "strip_hashtags": (TJ.strip_hashtags_job, TJ.STRIP_HASHTAGS_SQL),
    "strip_punctuation": (TJ.strip_punctuation_job, TJ.STRIP_PUNCTUATION_SQL),
    "squeeze_spaces": (TJ.squeeze_spaces_job, TJ.SQUEEZE_SPACES_SQL),
    "lowercase_text": (TJ.lowercase_job, TJ.LOWERCASE_SQL),
    "drop_short_words": (TJ.drop_short_words_job, TJ.DROP_SHORT_WORDS_SQL),
    "tokenize": (TJ.tokenize_job, TJ.TOKENIZE_SQL),
    "remove_stop_words": (TJ.remove_stop_words_job, TJ.REMOVE_STOP_WORDS_SQL),
    "clean_tokens": (TJ.clean_tokens_job, TJ.CLEAN_TOKENS_SQL),
    "custom_stop_list": (TJ.custom_stop_list_job, TJ.CUSTOM_STOP_LIST_SQL),
    "remove_custom_stop_words": (TJ.remove_custom_stop_words_job,
                                 TJ.REMOVE_CUSTOM_STOP_WORDS_SQL),
    "clean_tokens_whole_urls": (TJ.clean_tokens_whole_urls_job, TJ.CLEAN_TOKENS_WHOLE_URLS_SQL),
    "clean_tokens_keep_negation": (TJ.clean_tokens_keep_negation_job,
                                   TJ.CLEAN_TOKENS_KEEP_NEGATION_SQL),
    "nonempty_messages": (TJ.nonempty_messages_job, TJ.NONEMPTY_MESSAGES_SQL),
    "tokens_as_text": (TJ.tokens_as_text_job, TJ.TOKENS_AS_TEXT_SQL),
    "explode_words": (TJ.explode_words_job, TJ.EXPLODE_WORDS_SQL),
    "word_counts": (TJ.word_counts_job, TJ.WORD_COUNTS_SQL),
    "top_words": (TJ.top_words_job, TJ.TOP_WORDS_SQL),
    "class_word_counts": (TJ.class_word_counts_job, TJ.CLASS_WORD_COUNTS_SQL),
    "top_words_by_class": (TJ.top_words_by_class_job, TJ.TOP_WORDS_BY_CLASS_SQL),
    "vocabulary": (MJ.vocabulary_job, MJ.VOCABULARY_SQL),
    "count_vectors": (MJ.count_vectors_job, MJ.COUNT_VECTORS_SQL),
    "train_naive_bayes": (MJ.train_naive_bayes_job, MJ.TRAIN_NAIVE_BAYES_SQL),
    "score_naive_bayes": (MJ.score_naive_bayes_job, MJ.SCORE_NAIVE_BAYES_SQL),
    "holdout_naive_bayes": (MJ.holdout_naive_bayes_job, MJ.HOLDOUT_NAIVE_BAYES_SQL),
    "hourly_sentiment_share": (MJ.hourly_sentiment_share_job, MJ.HOURLY_SENTIMENT_SHARE_SQL),
    "weighted_metrics": (MJ.weighted_metrics_job, MJ.WEIGHTED_METRICS_SQL),
    "per_class_metrics": (MJ.per_class_metrics_job, MJ.PER_CLASS_METRICS_SQL),
    "confusion_matrix": (MJ.confusion_matrix_job, MJ.CONFUSION_MATRIX_SQL),
    "train_test_split": (MJ.train_test_split_job, MJ.TRAIN_TEST_SPLIT_SQL),
    "minmax_scale": (MJ.minmax_scale_job, MJ.MINMAX_SCALE_SQL),
    "sentiment_by_language": (MJ.sentiment_by_language_job, MJ.SENTIMENT_BY_LANGUAGE_SQL),
    "top_words_by_predicted_class": (MJ.top_words_by_predicted_class_job,
                                     MJ.TOP_WORDS_BY_PREDICTED_CLASS_SQL),
    "trending_words": (RJ.trending_words_job, RJ.TRENDING_WORDS_SQL),
    "author_sentiment": (RJ.author_sentiment_job, RJ.AUTHOR_SENTIMENT_SQL),
    "negation_holdout": (RJ.negation_holdout_job, RJ.NEGATION_HOLDOUT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(name, spark, sf_dir, duck):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_validation_matches_sql(spark, sf_dir, duck):
    assert_same_rows(MJ.validate_labelled_corpus_job(spark, sf_dir), duck,
                     MJ.VALIDATE_LABELLED_CORPUS_SQL)


def test_rescored_messages(spark, sf_dir, duck):
    found = {r["model"]: tuple(r)[1:] for r in RJ.rescore_audited_messages_job(spark, sf_dir).collect()}
    assert set(found) == {"live", "svm", "random_forest", "logistic", "naive_bayes"}
    assert found["live"] == pytest.approx(duck.execute(RJ.LIVE_PREDICTIONS_SQL).fetchone())
    assert {r[0] for r in found.values()} == {found["live"][0]}
