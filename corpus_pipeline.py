"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before kept, and returns the columns of ``documents``; the last returns tokens.
Nulls in any column pass through, and an empty table stays empty. Rows are told
apart by their content or by numbers of their own, so identifiers may be null or
occur again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.llm.bpe import encode_texts
from chirpline.llm.jobs import source_schedules
from chirpline.llm.language_id import UNKNOWN, fit_languages, identify_languages
from chirpline.llm.mixing import mix_sources
from chirpline.llm.near_duplicates import near_duplicates
from chirpline.llm.repeats import without_repeats
from chirpline.llm.storage import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that can be given one of the labelled languages; those without any letter go."""
    return identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN).select(*COLUMNS)


def _numbered(docs: DataFrame) -> DataFrame:
    """Give each row a number (``row``) that stays the same however often the table is read."""
    return saved(docs.withColumn("row", F.monotonically_increasing_id()))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; those without an identifier come last."""
    # Rows are told apart by their content, so equal ones count once and need no copy with numbers.
    rows = docs.withColumn("row", F.xxhash64(*(F.isnull(c) for c in COLUMNS), *COLUMNS))
    places = rows.select("row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"), "row").alias("place")).distinct()
    groups = near_duplicates(rows, doc_col="row").select("row", "component_id")
    kept = groups.join(places, "row").groupBy("component_id").agg(F.min("place").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents have; a document of which nothing is left goes.

    Documents without an identifier come after all others.
    """
    order = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    placed = docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    cut = without_repeats(placed, whole_characters=True, doc_col="place", carried=("doc_id", "lang", "source")).where("octet_length(kept) > 0")
    return cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def _first_words(text: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), F.lit(1), words), "")


def by_curriculum(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order documents as the mix asks for; a source's last document may be cut."""
    rows = _numbered(docs)
    uses = mix_sources(rows, source_schedules(rows), carried=("row",)).select("row", "size", F.inline("uses"))
    text = F.when(F.col("words") < F.col("size"), _first_words(F.col("text"), F.col("words").cast("int"))).otherwise(F.col("text"))
    return rows.join(uses, "row").withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).orderBy(
        "position", "doc_id"
    ).select(*COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with the word-level tokenizer of ``TOKENIZER_DIR``."""
    encoded = encode_texts(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("mixture", by_curriculum),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
