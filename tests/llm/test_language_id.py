"""Language identification: held-out accuracy and odd rows."""

import os

from pyspark.sql import functions as F

from chirpline.llm.language_id import fit_languages, identify_languages


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.pmod("doc_id", F.lit(4)) == 2
    fitted = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), fitted).where("lang is not null")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right / total > 0.95


def test_false_positives_are_corrected(spark):
    rows = [("abcd efgh", "xx"), ("mnop qrst uvwx", "yy")]
    fitted = fit_languages(spark.createDataFrame(rows, "text string, lang string"), slot_bits=5)
    chance = fitted.chance()
    assert (chance > 0.05).all()
    assert fitted.shares(b"abcd efgh", chance).tolist()[0] == 1


def test_filter_equals_plain_sets(spark):
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de"), ("la maison et le jardin", "fr")]
    fitted = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    grams = {lang: {f" {text} "[i : i + 4] for i in range(len(text) - 1)} for text, lang in rows}
    for text in ("the garden and das haus", "le jardin der maison", "et la"):
        own = [f" {text} "[i : i + 4] for i in range(len(text) - 1)]
        shares = fitted.shares(text.encode(), fitted.chance())
        assert all(abs(share - sum(g in grams[lang] for g in own) / len(own)) < 0.001 for lang, share in zip(fitted.languages, shares))


def test_odd_rows(spark):
    rows = [(1, "the house and the garden", "en", "a"), (2, "das Haus und der Garten", "de", None), (3, None, "de", None),
            (4, "", "en", "b"), (5, "123 !! ___", None, "c"), (None, "the the the", None, "d"), (6, "und " * 300_000, "de", "d"), (6, "Ж", None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    found = sorted(identify_languages(docs, fit_languages(docs)).collect(), key=str)
    assert len(found) == 8 and all(0 <= r.score <= 1 for r in found)
    names = [(r.doc_id, r.lang_pred) for r in found]
    assert {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (6, "de")} <= set(names)
    empty = docs.limit(0)
    assert identify_languages(empty, fit_languages(empty)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(empty)).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(f"the house number {i} and the garden", "en") for i in range(3000)] + [("სახლი და ბაღი", "ka")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    fitted = fit_languages(docs, sample=50)
    assert fitted.languages == ("en", "ka")
    assert {r.lang_pred for r in identify_languages(docs.where("lang = 'ka'"), fitted).collect()} == {"ka"}


def test_lettered_texts_always_get_a_language(spark):
    docs = spark.createDataFrame([("the house and the garden", "en"), ("A", None), ("Ж", None), ("7", None), ("½ ²", None)], "text string, lang string")
    found = {r.text: (r.lang_pred, r.score) for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert found["A"] == found["Ж"] == ("en", 0) and found["7"] == found["½ ²"] == ("und", 0)
