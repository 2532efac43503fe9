"""Text-cleaning expressions for short messages.

Every step is a plain Spark SQL expression, so the same cleaning runs in
batch jobs, in streaming queries and inside a saved ``SQLTransformer``
stage.  Each step exists in two equivalent forms built from one source:

* ``*_sql(expr)`` returns a SQL expression string, and
* the function of the same name without the suffix returns a ``Column``.

The building blocks only use ``regexp_replace``, ``regexp_extract_all``,
``split``, ``lower``, ``trim`` and higher-order array functions, so the
work stays inside the JVM and is planned by Catalyst like any other
projection.  No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpline.functions.stopwords import default_stop_words

# Regular expressions of the cleaning chain, as the JVM regex engine sees them.
# Link prefix at offset 0 (case-sensitive): "http://www.", "https://www.",
# "http://", "https://" or "www.".
LINK_PREFIX_PATTERN = r"^(http[s]?://www\.|http[s]?://|www\.)"
# One or more "@", then everything up to the next word boundary on the line: a
# word, or the characters before one.  Word characters are letters and digits
# of any script, with their marks, and "_"; they are spelled out because the
# meaning of "\b" differs between Java versions.
MENTION_PATTERN = (
    r"@+(?:[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*"
    r"|[^\p{L}\p{Nd}_\n\r\x{85}\x{2028}\x{2029}]+(?=[\p{L}\p{Nd}_]))"
)
# "#" and everything up to the next whitespace character.
HASHTAG_PATTERN = r"#([^\s]*)"
# Any character that is not an ASCII letter or a space.
NON_LETTER_PATTERN = r"[^a-zA-Z ]"
# A double quote, or a run of two or more whitespace characters.
QUOTE_OR_SPACE_RUN_PATTERN = r"\"|\s{2,}"
# A one- or two-character word and at most one following whitespace.
SHORT_WORD_PATTERN = r"\b\w{1,2}\b\s?"
# One whitespace character: space, tab, line feed, vertical tab, form feed,
# carriage return.
WHITESPACE_PATTERN = r"\s"
# A clean token: a maximal run of three or more ASCII letters.
CLEAN_TOKEN_PATTERN = r"[a-zA-Z]{3,}"
# A whole link anywhere: at the start or after whitespace, any letter case,
# up to the next whitespace.
WHOLE_LINK_PATTERN = r"(?i)(^|(?<=\s))(https?://|www\.)\S*"


def _sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _col_sql(column: str | Column) -> str:
    if isinstance(column, Column):
        raise TypeError("pass a column name or a SQL expression string")
    return column


def _as_column(sql: str) -> Column:
    return F.expr(sql)


# ---------------------------------------------------------------------------
# SQL forms
# ---------------------------------------------------------------------------


def strip_links_sql(expr: str) -> str:
    """Delete one link prefix at the very start of the text."""
    return f"regexp_replace({expr}, {_sql_string(LINK_PREFIX_PATTERN)}, '')"


def strip_whole_links_sql(expr: str) -> str:
    """Delete every complete link (scheme or ``www.`` up to whitespace)."""
    return f"regexp_replace({expr}, {_sql_string(WHOLE_LINK_PATTERN)}, '')"


def strip_mentions_sql(expr: str) -> str:
    """Trim spaces, then delete ``@mentions`` up to the next word boundary."""
    return f"regexp_replace(trim({expr}), {_sql_string(MENTION_PATTERN)}, '')"


def strip_hashtags_sql(expr: str) -> str:
    """Trim spaces, then delete each ``#`` with everything up to whitespace."""
    return f"regexp_replace(trim({expr}), {_sql_string(HASHTAG_PATTERN)}, '')"


def strip_punctuation_sql(expr: str) -> str:
    """Replace every code point other than an ASCII letter or space by a space."""
    return f"regexp_replace({expr}, {_sql_string(NON_LETTER_PATTERN)}, ' ')"


def squeeze_spaces_sql(expr: str) -> str:
    """Trim spaces, then turn quotes and whitespace runs into one space."""
    return f"regexp_replace(trim({expr}), {_sql_string(QUOTE_OR_SPACE_RUN_PATTERN)}, ' ')"


def lowercase_sql(expr: str) -> str:
    return f"lower({expr})"


def drop_short_words_sql(expr: str) -> str:
    """Delete one- and two-letter words, each with one following space."""
    return f"regexp_replace({expr}, {_sql_string(SHORT_WORD_PATTERN)}, '')"


def tokenize_sql(expr: str) -> str:
    """Lower-case and split at every whitespace character, dropping empties.

    Null text gives an empty array.
    """
    return (
        f"coalesce(filter(split(lower({expr}), {_sql_string(WHITESPACE_PATTERN)}), "
        "t -> t != ''), array())"
    )


def remove_words_sql(tokens_expr: str, words: Iterable[str]) -> str:
    """Drop every token whose lower case is one of ``words``.

    Order and repeats of the kept tokens stay.  With ten or more words
    Catalyst turns the ``IN`` list into a hash-set lookup.
    """
    listed = ", ".join(_sql_string(w) for w in sorted(set(words)))
    if not listed:
        return tokens_expr
    return f"filter({tokens_expr}, t -> NOT (lower(t) IN ({listed})))"


def letter_runs_sql(expr: str) -> str:
    """Maximal runs of three or more ASCII letters, lower-cased, in order.

    The runs are extracted before lower-casing, because ``lower`` maps a few
    non-ASCII letters (such as the Kelvin sign) to ASCII ones.  Null text
    gives an empty array, never one empty string.
    """
    return (
        f"coalesce(transform(regexp_extract_all({expr}, "
        f"{_sql_string(CLEAN_TOKEN_PATTERN)}, 0), t -> lower(t)), array())"
    )


def strip_markup_sql(expr: str, whole_urls: bool = False) -> str:
    """Links, then mentions, then hashtags removed, in the cleaning order."""
    text = strip_whole_links_sql(expr) if whole_urls else expr
    return strip_hashtags_sql(strip_mentions_sql(strip_links_sql(text)))


def clean_tokens_sql(
    expr: str,
    stop_words: Iterable[str] | None = None,
    *,
    whole_urls: bool = False,
    keep_words: Sequence[str] = (),
) -> str:
    """SQL expression giving the clean tokens of a raw message.

    Links, mentions and hashtags are removed first; the tokens are then the
    lower-cased runs of three or more ASCII letters, minus stop words.  This
    equals the step-by-step chain (strip punctuation, squeeze spaces,
    lowercase, drop short words, tokenize, remove stop words) except that a
    text cleaning to nothing gives an empty array instead of one empty token.

    ``stop_words`` defaults to Spark's English list; ``keep_words`` exempts
    words from it (for example ``not`` and ``nor`` for sentiment);
    ``whole_urls`` removes complete links anywhere first.
    """
    words = set(default_stop_words() if stop_words is None else stop_words)
    words -= {w.lower() for w in keep_words}
    tokens = letter_runs_sql(strip_markup_sql(expr, whole_urls=whole_urls))
    return remove_words_sql(tokens, words)


# ---------------------------------------------------------------------------
# Column forms
# ---------------------------------------------------------------------------


def strip_links(column: str) -> Column:
    return _as_column(strip_links_sql(_col_sql(column)))


def strip_mentions(column: str) -> Column:
    return _as_column(strip_mentions_sql(_col_sql(column)))


def strip_hashtags(column: str) -> Column:
    return _as_column(strip_hashtags_sql(_col_sql(column)))


def strip_punctuation(column: str) -> Column:
    return _as_column(strip_punctuation_sql(_col_sql(column)))


def squeeze_spaces(column: str) -> Column:
    return _as_column(squeeze_spaces_sql(_col_sql(column)))


def lowercase(column: str) -> Column:
    return _as_column(lowercase_sql(_col_sql(column)))


def drop_short_words(column: str) -> Column:
    return _as_column(drop_short_words_sql(_col_sql(column)))


def tokenize(column: str) -> Column:
    return _as_column(tokenize_sql(_col_sql(column)))


def remove_stop_words(tokens: str, stop_words: Iterable[str] | None = None) -> Column:
    words = default_stop_words() if stop_words is None else stop_words
    return _as_column(remove_words_sql(_col_sql(tokens), words))


def clean_tokens(
    column: str,
    stop_words: Iterable[str] | None = None,
    *,
    whole_urls: bool = False,
    keep_words: Sequence[str] = (),
) -> Column:
    """Clean tokens of a raw text column, as a ``Column``."""
    return _as_column(
        clean_tokens_sql(
            _col_sql(column), stop_words, whole_urls=whole_urls, keep_words=keep_words
        )
    )


def tokens_as_text(tokens: str) -> Column:
    """Tokens joined by commas; an empty array gives the empty string."""
    return F.concat_ws(",", F.col(tokens))


def stepwise_clean_tokens(column: str, stop_words: Iterable[str] | None = None) -> Column:
    """The cleaning chain step by step: markup removal, punctuation blanked,
    spaces squeezed, lower-cased, short words dropped, split, stop words removed.

    Kept for comparison with the fused ``clean_tokens``: both give the same
    tokens, except that empty pieces (``""``) can remain here.
    """
    text = strip_markup_sql(_col_sql(column))
    text = drop_short_words_sql(lowercase_sql(squeeze_spaces_sql(strip_punctuation_sql(text))))
    tokens = f"split(lower({text}), {_sql_string(WHITESPACE_PATTERN)})"
    words = default_stop_words() if stop_words is None else stop_words
    return _as_column(remove_words_sql(tokens, words))


def with_clean_tokens(
    df: DataFrame,
    text: str,
    out: str = "clean_tokens",
    *,
    nonempty: bool = False,
    stop_words: Iterable[str] | None = None,
    whole_urls: bool = False,
    keep_words: Sequence[str] = (),
) -> DataFrame:
    """Add the clean tokens of ``text`` as column ``out``.

    With ``nonempty`` only rows with at least one token are kept.  The
    tokens are then produced by a one-element generator, so the filter reads
    the computed array instead of Catalyst copying the whole regex chain into
    the filter condition and running it twice.
    """
    tokens = clean_tokens(text, stop_words, whole_urls=whole_urls, keep_words=keep_words)
    if not nonempty:
        return df.withColumn(out, tokens)
    return df.select("*", F.explode(F.array(tokens)).alias(out)).where(F.size(out) > 0)
