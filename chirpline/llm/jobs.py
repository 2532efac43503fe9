"""Jobs that run each operator over a whole table of a folder and report on every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.llm.bpe import decode_tokens, encode_texts
from chirpline.llm.chat_format import EDIT, final_messages, formatted, parse_chat, render_chats, unescape
from chirpline.llm.language_id import fit_languages, identify_languages
from chirpline.llm.main_text import extract_main_text, fit_blocks
from chirpline.llm.mixing import mix_sources
from chirpline.llm.near_duplicates import MinHash, near_duplicates
from chirpline.llm.periodic_runs import collapse_runs
from chirpline.llm.quality_rules import POLICIES, rejects, rule_ledger
from chirpline.llm.repeats import without_repeats
from chirpline.llm.storage import saved, work_folder
from chirpline.llm.url_filter import Rule, judge_urls
from chirpline.llm.vector_search import largest_products
from chirpline.llm.warc import read_chunks, write_archives

URL_RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles agree by 85 percent or more."""
    return near_duplicates(_table(spark, folder, "documents"), MinHash(shingle=3, percent=85))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents are held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), languages).drop("text")


def source_schedules(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 for the sources in the order of their names, over and over; null comes last.

    The heaviest sources are used more at first, the lightest more at the end.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    knots = lambda weight, start: F.array(  # weights at both ends average to the wanted one
        *(F.struct(F.lit(time).alias("time"), F.lit(weight * share).alias("weight")) for time, share in ((0.0, start), (1.0, 2 - start)))
    )
    choice = F.when(place == 1, knots(5.0, 1.2)).when(place == 2, knots(2.0, 1.0)).otherwise(knots(1.0, 0.5))
    return docs.select("source").distinct().select("source", choice.alias("knots"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decide how many words the training mix takes from each document, and when."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, source_schedules(docs)).select("doc_id", "size", "source_size", "target", "taken", "position")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 largest inner products for every twentieth vector, in steps of 1/64."""
    table = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # also false for NaN
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = table.where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = largest_products(vectors.where("id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and report what can be read back from them."""
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = turns.select(
        F.col("conv_id").alias("conversation"), order.alias("seq"), order.alias("message"), F.lit(EDIT).alias("kind"), "role", "text"
    )
    chats = render_chats(final_messages(events))
    loss = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: s["text"]), ""))
    read = chats.select("conversation", formatted(F.col("segments")).alias("chat"), loss.alias("loss")).withColumn("turns", parse_chat(F.col("chat")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("chat").cast("long").alias("formatted_chars"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the word-level tokenizer of ``TOKENIZER_DIR``, decode it, and report digests of both.

    The tokens take the place of the texts and are written before they are
    decoded, so that no task holds both or needs two Python processes.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, folder, "documents").select("doc_id", F.col("text").alias("tokens"))
    return decode_tokens(saved(encode_texts(docs, path, text_col="tokens")), path).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives and report what the archives say of each."""
    archives = write_archives(_table(spark, folder, "pages"), work_folder(spark))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).try_cast("long")
    records = read_chunks(archives, with_data=False).groupBy("archive", "offset").agg(
        *(F.first(c).alias(c) for c in ("record_id", "record_type", "refers_to", "payload_bytes")),
        F.max_by("digest", "chunk").alias("payload_digest"),
    )
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document, and judge it by the base rules and by the whole policy."""
    base, whole = rejects(POLICIES["base"]), rejects(POLICIES["v1"])
    return rule_ledger(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), (~base & ~whole).alias("kept"), "failed"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier, and report what is left of each document."""
    cut = without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span.stop - span.start)
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _table(spark, folder, "pages")
    return extract_main_text(pages, fit_blocks(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Report the periodic runs of each document (``doc_id``, ``text``), the strongest one, and what is left without repeats."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    strongest = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run"))))["run"]
    return collapse_runs(docs.select("doc_id", "text")).withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"top.{name}").alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
