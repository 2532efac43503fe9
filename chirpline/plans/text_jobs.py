"""Batch jobs over the message feed: cleaning steps, tokens and word counts.

Each job takes a session and the folder holding the Parquet tables and
returns a DataFrame; nothing runs until the caller acts on it.  Jobs that
keep one row per input row keep repeated rows repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions import duckdb_text as D
from chirpline.functions import text as T
from chirpline.functions.stopwords import (
    NEGATIONS,
    collect_stop_words,
    parse_stop_list,
)
from chirpline.operators import words as W
from chirpline.operators.features import labelled_documents
from chirpline.sources.tables import feed, labelled, stop_list

KEY = ("msg_id", "received_at")


def _feed_text(spark: SparkSession, data_dir: str, step) -> DataFrame:
    return feed(spark, data_dir).select(*KEY, step("text").alias("text"))


def strip_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text with one leading link prefix removed."""
    return _feed_text(spark, data_dir, T.strip_links)


def strip_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text trimmed, with ``@mentions`` removed."""
    return _feed_text(spark, data_dir, T.strip_mentions)


def strip_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text trimmed, with hashtags (up to the next whitespace) removed."""
    return _feed_text(spark, data_dir, T.strip_hashtags)


def strip_punctuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text with every non-ASCII-letter, non-space code point blanked."""
    return _feed_text(spark, data_dir, T.strip_punctuation)


def squeeze_spaces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text trimmed, quotes and whitespace runs collapsed to one space."""
    return _feed_text(spark, data_dir, T.squeeze_spaces)


def lowercase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text lower-cased."""
    return _feed_text(spark, data_dir, T.lowercase)


def drop_short_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One- and two-letter words removed from the punctuation-free feed text."""
    text = T.drop_short_words_sql(T.strip_punctuation_sql("text"))
    return feed(spark, data_dir).select(*KEY, F.expr(text).alias("text"))


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text lower-cased and split at every whitespace character."""
    return feed(spark, data_dir).select(*KEY, T.tokenize("text").alias("tokens"))


def remove_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of the feed minus the default English stop words."""
    tokens = T.remove_words_sql(T.tokenize_sql("text"), T.default_stop_words())
    return feed(spark, data_dir).select(*KEY, F.expr(tokens).alias("tokens"))


def clean_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens of every feed message."""
    return feed(spark, data_dir).select(*KEY, T.clean_tokens("text").alias("clean_tokens"))


def custom_stop_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct words defined by the custom stop-list file."""
    return parse_stop_list(stop_list(spark, data_dir))


def remove_custom_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens with the custom stop list in place of the English one.

    The list is inlined into the cleaning expression as a hash-set lookup.
    """
    words = collect_stop_words(parse_stop_list(stop_list(spark, data_dir)))
    tokens = T.clean_tokens("text", words)
    return feed(spark, data_dir).select(*KEY, tokens.alias("tokens"))


def clean_tokens_whole_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens after deleting every complete link anywhere in the text."""
    tokens = T.clean_tokens("text", whole_urls=True)
    return feed(spark, data_dir).select(*KEY, tokens.alias("tokens"))


def clean_tokens_keep_negation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens that keep the negations ``not`` and ``nor``."""
    tokens = T.clean_tokens("text", keep_words=NEGATIONS)
    return feed(spark, data_dir).select(*KEY, tokens.alias("tokens"))


def nonempty_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with at least one clean token, with their token count."""
    kept = T.with_clean_tokens(feed(spark, data_dir).select(*KEY, "text"), "text", nonempty=True)
    return kept.select(*KEY, F.size("clean_tokens").cast("int").alias("n_tokens"))


def tokens_as_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens joined by commas, for text formats."""
    joined = F.concat_ws(",", T.clean_tokens("text"))
    return feed(spark, data_dir).select(*KEY, joined.alias("tokens_text"))


def explode_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean-token occurrence, with its place in the message."""
    return W.explode_words(feed(spark, data_dir), T.clean_tokens("text"), keep=KEY).select(
        *KEY, F.col("position").cast("int").alias("position"), "word"
    )


def feed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.word_counts(feed(spark, data_dir), T.clean_tokens("text"))


def word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every clean word over the whole feed."""
    return feed_word_counts(spark, data_dir)


def top_words_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used clean words of the feed, ranked."""
    ranked = W.top_words(feed_word_counts(spark, data_dir), k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def _class_words(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = labelled_documents(labelled(spark, data_dir))
    df = docs.select("class", T.clean_tokens("text").alias("t"))
    return W.word_stats(df, "t", by=["class"])


def class_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and document counts of every clean word per class."""
    return _class_words(spark, data_dir).select("class", "word", "count", "doc_freq")


def top_words_by_class_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used clean words of each class of the labelled corpus."""
    ranked = W.top_words(_class_words(spark, data_dir), k, by=["class"])
    return ranked.select("class", F.col("rank").cast("int"), "word", "count")


def approx_top_words_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Estimated top words of the feed from a bounded-memory sketch."""
    return W.approx_word_counts(feed(spark, data_dir), T.clean_tokens("text"), k).select(F.col("rank").cast("int"), "word", "est_count")


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct clean words per feed language."""
    est = W.approx_distinct_words(feed(spark, data_dir), T.clean_tokens("text"), by=["lang"])
    return est.select("lang", F.col("est").cast("bigint").alias("est_distinct_words"))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL, over tables registered under their
# names.  Tests compare each job with its statement.
# ---------------------------------------------------------------------------

_FEED_COLS = "msg_id, received_at"


def _feed_select(expr: str, name: str) -> str:
    return f"SELECT {_FEED_COLS}, {expr} AS {name} FROM tweet_stream"


STRIP_LINKS_SQL = _feed_select(D.strip_links("text"), "text")
STRIP_MENTIONS_SQL = _feed_select(D.strip_mentions("text"), "text")
STRIP_HASHTAGS_SQL = _feed_select(D.strip_hashtags("text"), "text")
STRIP_PUNCTUATION_SQL = _feed_select(D.strip_punctuation("text"), "text")
SQUEEZE_SPACES_SQL = _feed_select(D.squeeze_spaces("text"), "text")
LOWERCASE_SQL = _feed_select("lower(text)", "text")
DROP_SHORT_WORDS_SQL = _feed_select(D.drop_short_words(D.strip_punctuation("text")), "text")
TOKENIZE_SQL = _feed_select(D.tokenize("text"), "tokens")
REMOVE_STOP_WORDS_SQL = _feed_select(
    D.remove_words(D.tokenize("text"), D.ENGLISH_STOP_WORDS), "tokens"
)
CLEAN_TOKENS_SQL = _feed_select(D.clean_tokens("text"), "clean_tokens")
CLEAN_TOKENS_WHOLE_URLS_SQL = _feed_select(D.clean_tokens("text", whole_urls=True), "tokens")
CLEAN_TOKENS_KEEP_NEGATION_SQL = _feed_select(
    D.clean_tokens("text", keep_words=NEGATIONS), "tokens"
)

CUSTOM_STOP_LIST_SQL = """
SELECT DISTINCT lower(piece) AS word
FROM (SELECT unnest(regexp_split_to_array(entry, '[^A-Za-z0-9_]+')) AS piece FROM stop_list)
WHERE piece <> ''
"""

REMOVE_CUSTOM_STOP_WORDS_SQL = f"""
WITH custom AS (SELECT list(word) AS words FROM ({CUSTOM_STOP_LIST_SQL}))
SELECT {_FEED_COLS},
       list_filter(coalesce(list_transform(regexp_extract_all({D.markup_removed('text')},
                   '[a-zA-Z]{{3,}}'), lambda t: lower(t)), []),
                   lambda t: NOT list_contains(custom.words, lower(t))) AS tokens
FROM tweet_stream, custom
"""

FEED_TOKENS_SQL = f"SELECT {_FEED_COLS}, {D.clean_tokens('text')} AS t FROM tweet_stream"

NONEMPTY_MESSAGES_SQL = f"""
SELECT {_FEED_COLS}, CAST(len(t) AS INTEGER) AS n_tokens FROM ({FEED_TOKENS_SQL}) WHERE len(t) > 0
"""

TOKENS_AS_TEXT_SQL = f"""
SELECT {_FEED_COLS}, array_to_string(t, ',') AS tokens_text FROM ({FEED_TOKENS_SQL})
"""

EXPLODE_WORDS_SQL = f"""
SELECT {_FEED_COLS}, CAST(unnest(range(0, len(t))) AS INTEGER) AS position, unnest(t) AS word
FROM ({FEED_TOKENS_SQL}) WHERE len(t) > 0
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(t) AS word FROM ({FEED_TOKENS_SQL}))
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 10
"""

DOC_TOKENS_SQL = f"""
SELECT row_number() OVER () AS rid, class, {D.clean_tokens('text')} AS t
FROM labelled_tweets WHERE class IN (0.0, 1.0)
"""

CLASS_WORD_COUNTS_SQL = f"""
SELECT class, word, count(*) AS count, count(DISTINCT rid) AS doc_freq
FROM (SELECT rid, class, unnest(t) AS word FROM ({DOC_TOKENS_SQL}))
GROUP BY class, word
"""

TOP_WORDS_BY_CLASS_SQL = f"""
SELECT class, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT class, word, count,
         row_number() OVER (PARTITION BY class ORDER BY count DESC, word) AS rank
  FROM ({CLASS_WORD_COUNTS_SQL}))
WHERE rank <= 10
"""
