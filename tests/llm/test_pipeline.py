"""The pipeline over a small table, and odd rows in each of its stages."""

import os

import corpus_pipeline


def test_runs_over_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "source", "n_tokens", "tokens"]
    assert tokens.count() > 50


def test_stages_take_odd_and_empty_tables(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away " * 4
    rows = [(1, text, "en", "a", 1), (2, text, None, None, None), (3, None, "en", "a", 0), (None, "Other words here.", "en", "b", 2), (4, "", "de", None, 3)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    for data in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, data, "")
            assert out.count() <= 3 * len(rows)
            assert stage is corpus_pipeline.as_tokens or out.columns == list(corpus_pipeline.COLUMNS)


def prose(seed):
    """Made-up words that no other seed gives."""
    return " ".join(f"{word}{seed}" for word in "the house and the garden were quiet while seven old boats went slowly down the long river".split())


def test_repeated_identifiers_multiply_no_rows(spark):
    rows = [(1, prose("a"), "en", "a", 1)] * 3 + [(2, prose("b"), "en", "a", 1), (2, prose("c"), "en", "a", 1), (3, prose("d"), "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in once.collect()) == sorted({r[:2] for r in rows})
    cut = corpus_pipeline.no_repeated_passages(spark, docs.where("doc_id > 1"), "")
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted(r[:2] for r in rows[3:])
    mixed = corpus_pipeline.by_curriculum(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(len(r[1].split()) for r in rows)


def test_documents_without_identifier_stay(spark):
    rows = [(1, prose("a")), (None, prose("b")), (None, prose("c")), (None, prose("c")), (None, prose("a"))]
    docs = spark.createDataFrame([(*r, "en", "a", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in docs.collect()) == [(prose("a"), 1), (prose("b"), None), (prose("c"), None)]
