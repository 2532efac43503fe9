"""The cleaning steps as DuckDB SQL expressions.

These state what the Spark cleaning computes in another engine's dialect,
so that results can be checked against an independent implementation.
DuckDB's regular expressions differ from the JVM's: ``\\b`` and ``\\w`` are
ASCII-only, ``\\s`` lacks the vertical tab, there is no look-ahead, and the
``g`` flag is needed to replace every match.  The patterns below spell out
the JVM behaviour with explicit classes:

* whitespace is space, tab, line feed, vertical tab, form feed, carriage return;
* a word character (for the JVM's ``\\b``) is a letter or decimal digit of any
  script, or ``_``;
* ``.`` stops at line feed, carriage return, U+0085, U+2028 and U+2029.
"""

from __future__ import annotations

from collections.abc import Iterable

from chirpline.functions.stopwords import ENGLISH_STOP_WORDS

WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
NOT_WHITESPACE_CLASS = r"[^ \t\n\x0B\f\r]"
WORD_CLASS = r"[\p{L}\p{Nd}_]"
NON_WORD_ON_LINE_CLASS = r"[^\p{L}\p{Nd}_\n\r\x{85}\x{2028}\x{2029}]"

# "@"s then either a run of word characters, or a run of non-word characters
# on the same line that a word character follows (kept via the group).
MENTION_PATTERN = rf"@+(?:{WORD_CLASS}+|{NON_WORD_ON_LINE_CLASS}+({WORD_CLASS}))"
LINK_PREFIX_PATTERN = r"^(http[s]?://www\.|http[s]?://|www\.)"
WHOLE_LINK_PATTERN = r"(?i)(^|[ \t\n\x0B\f\r])(https?://|www\.)[^ \t\n\x0B\f\r]*"


def lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def str_list(words: Iterable[str]) -> str:
    return "[" + ", ".join(lit(w) for w in words) + "]"


def strip_links(e: str) -> str:
    return f"regexp_replace({e}, {lit(LINK_PREFIX_PATTERN)}, '')"


def strip_whole_links(e: str) -> str:
    # The separator before a link is matched and put back, as DuckDB has no look-behind.
    return f"regexp_replace({e}, {lit(WHOLE_LINK_PATTERN)}, '\\1', 'g')"


def strip_mentions(e: str) -> str:
    return f"regexp_replace(trim({e}, ' '), {lit(MENTION_PATTERN)}, '\\1', 'g')"


def strip_hashtags(e: str) -> str:
    return f"regexp_replace(trim({e}, ' '), {lit('#' + NOT_WHITESPACE_CLASS + '*')}, '', 'g')"


def strip_punctuation(e: str) -> str:
    return f"regexp_replace({e}, '[^a-zA-Z ]', ' ', 'g')"


def squeeze_spaces(e: str) -> str:
    return f"regexp_replace(trim({e}, ' '), {lit(chr(34) + '|' + WHITESPACE_CLASS + '{2,}')}, ' ', 'g')"


def drop_short_words(e: str) -> str:
    # Only valid on text reduced to ASCII letters and spaces.
    return f"regexp_replace({e}, {lit(r'\b\w{1,2}\b\s?')}, '', 'g')"


def tokenize(e: str) -> str:
    return (
        f"coalesce(list_filter(regexp_split_to_array(lower({e}), {lit(WHITESPACE_CLASS)}), "
        "lambda t: t <> ''), [])"
    )


def remove_words(tokens: str, words: Iterable[str]) -> str:
    return f"list_filter({tokens}, lambda t: NOT list_contains({str_list(sorted(set(words)))}, lower(t)))"


def markup_removed(e: str, whole_urls: bool = False) -> str:
    text = strip_whole_links(e) if whole_urls else e
    return strip_hashtags(strip_mentions(strip_links(text)))


def clean_tokens(
    e: str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS, whole_urls: bool = False,
    keep_words: Iterable[str] = (),
) -> str:
    words = set(stop_words) - set(keep_words)
    runs = (
        f"coalesce(list_transform(regexp_extract_all({markup_removed(e, whole_urls)}, "
        "'[a-zA-Z]{3,}'), lambda t: lower(t)), [])"
    )
    return remove_words(runs, words)
