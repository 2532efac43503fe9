"""Stop lists.

The default list is Spark's own English list (``StopWordsRemover``), so the
cleaning matches what the MLlib stage removes.  A custom list is parsed from a
text file whose lines hold one or more words.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces of a stop-list line are separated by runs of characters other than
# ASCII letters, digits and "_".
STOP_ENTRY_SEPARATOR = r"[^A-Za-z0-9_]+"

# Words a sentiment model usually wants to keep although the English list
# drops them.  "no" is shorter than a clean token, so it is not listed.
NEGATIONS = ("not", "nor")

# A custom stop list is inlined into the cleaning expression as a hash-set
# lookup, so it must not be larger than this.
MAX_INLINE_STOP_WORDS = 100_000


# Spark's default English stop list (StopWordsRemover, "english"), in Spark's
# order.  The cleaning loads the list from Spark itself; this copy lets SQL
# engines outside Spark state the same cleaning, and a test keeps the two equal.
ENGLISH_STOP_WORDS_TEXT = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
"""
ENGLISH_STOP_WORDS = tuple(ENGLISH_STOP_WORDS_TEXT.split())


@lru_cache(maxsize=None)
def _default_stop_words() -> tuple[str, ...]:
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def default_stop_words() -> tuple[str, ...]:
    """Spark's default English stop list (needs an active Spark session)."""
    return _default_stop_words()


def parse_stop_list(lines: DataFrame, entry: str = "entry", word: str = "word") -> DataFrame:
    """One row per distinct stop word defined by the lines of a stop-list file.

    Each line is split at runs of non-word characters, empty pieces are
    dropped and the rest lower-cased: ``don't`` gives ``don`` and ``t``, a
    comment-like ``-- chat words --`` gives ``chat`` and ``words``, and a
    blank line gives nothing.
    """
    pieces = F.explode(F.split(F.col(entry), STOP_ENTRY_SEPARATOR))
    return (
        lines.select(pieces.alias("piece"))
        .where(F.col("piece") != "")
        .select(F.lower("piece").alias(word))
        .distinct()
    )


def collect_stop_words(words: DataFrame, word: str = "word") -> list[str]:
    """Bring a parsed stop list to the driver, after checking its size."""
    top = words.select(word).limit(MAX_INLINE_STOP_WORDS + 1).collect()
    if len(top) > MAX_INLINE_STOP_WORDS:
        raise ValueError(f"stop list has more than {MAX_INLINE_STOP_WORDS} words")
    return sorted(r[0] for r in top)
