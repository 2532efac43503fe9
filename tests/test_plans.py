"""The physical plans keep the shapes that make the jobs scale."""

from __future__ import annotations

from chirpline.functions import text as T
from chirpline.operators import features as V
from chirpline.operators import models as M
from chirpline.plans import model_jobs as MJ
from chirpline.plans import text_jobs as TJ
from chirpline.sources.tables import feed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_aggregate_before_the_shuffle(spark, sf_dir):
    plan = plan_of(TJ.word_counts_job(spark, sf_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_global_top_k_is_a_bounded_sort(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_of(TJ.top_words_job(spark, sf_dir))
    docs = feed(spark, sf_dir).select(T.clean_tokens("text").alias("t"))
    assert "TakeOrderedAndProject" in plan_of(V.vocabulary(docs, "t"))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_dir):
    plan = plan_of(TJ.top_words_by_class_job(spark, sf_dir)).splitlines()
    # The tree lists parents first: a group limit below the exchange that
    # gathers each class means every task sends at most k rows per class.
    by_class = [i for i, ln in enumerate(plan) if "Exchange hashpartitioning" in ln
                and "class" in ln and "_groupingexpression" not in ln]
    limits = [i for i, ln in enumerate(plan) if "WindowGroupLimit" in ln]
    assert by_class and limits and max(limits) > by_class[0]
    assert any("PushedFilters: [In(class" in ln for ln in plan)


def test_scoring_cleans_once_without_a_shuffle(spark, sf_dir):
    # Made-up corpus: odd ids positive, even ids negative.
    rows = [(i, float(i % 2), "love great movie" if i % 2 else "hate awful movie")
            for i in range(60)]
    model, _ = M.fit_text_model(
        spark.createDataFrame(rows, "id long, class double, text string"), "svm")
    plan = plan_of(M.score(model, feed(spark, sf_dir).select("msg_id", "text")))
    assert plan.count("regexp_extract_all") == 1
    assert "hashpartitioning" not in plan


def test_words_are_cleaned_once_before_the_shuffle(spark, sf_dir):
    for job in (TJ.explode_words_job, TJ.approx_top_words_job, TJ.approx_distinct_words_job):
        assert plan_of(job(spark, sf_dir)).count("regexp_extract_all") == 1, job.__name__


def test_vector_entries_are_read_without_json(spark, sf_dir):
    assert "json" not in plan_of(MJ.hashed_term_frequencies_job(spark, sf_dir)).lower()
