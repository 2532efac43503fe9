"""Word occurrence operators: explode, count, rank.

Counting is a plain ``groupBy``: Spark aggregates partially inside each task
before the shuffle, so a word that holds a large share of all occurrences
reaches the shuffle once per task, not once per occurrence.  Rankings use
``row_number() <= k``, which Spark plans with a partial per-group limit before
the shuffle, so no group ever brings all its words into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_words(
    df: DataFrame, tokens: str | Column, keep: Sequence[str] = (), word: str = "word"
) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``position``, ``word``.

    Pass computed tokens as an expression: exploding a computed column makes
    Catalyst repeat the computation in a filter for non-empty arrays.
    """
    return df.select(*keep, F.posexplode(tokens).alias("position", word))


def word_counts(df: DataFrame, tokens: str | Column, word: str = "word") -> DataFrame:
    """``word, count``: occurrences of each word over all rows."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    return df.select(F.explode(col).alias(word)).groupBy(word).count()


def word_stats(
    df: DataFrame, tokens: str, by: Sequence[str] = (), word: str = "word"
) -> DataFrame:
    """``by..., word, count, doc_freq`` in one pass and one shuffle.

    ``count`` is the number of occurrences and ``doc_freq`` the number of
    rows containing the word.  Each row contributes its tokens flagged 0 and
    its distinct tokens flagged 1, so both sums come from one aggregation.
    """
    tagged = F.concat(
        F.transform(F.col(tokens), lambda t: F.struct(t.alias("w"), F.lit(0).alias("d"))),
        F.transform(
            F.array_distinct(F.col(tokens)),
            lambda t: F.struct(t.alias("w"), F.lit(1).alias("d")),
        ),
    )
    return (
        df.select(*by, F.explode(tagged).alias("e"))
        .groupBy(*by, F.col("e.w").alias(word))
        .agg(
            F.sum(1 - F.col("e.d")).cast("bigint").alias("count"),
            F.sum("e.d").cast("bigint").alias("doc_freq"),
        )
    )


def rank_top(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` first rows of each ``by`` group under ``order``, numbered 1..k.

    ``order`` must make rows unique within a group, so the result is unique.
    """
    if not by:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_words(
    counts: DataFrame, k: int = 10, by: Sequence[str] = (), word: str = "word",
    count: str = "count",
) -> DataFrame:
    """Top ``k`` words by count descending, then word ascending (byte order)."""
    ranked = rank_top(counts, k, [F.desc(count), F.asc(word)], by=by)
    return ranked.select(*by, "rank", word, count)


def approx_word_counts(
    df: DataFrame, tokens: str | Column, k: int = 10, max_items: int = 20_000, word: str = "word"
) -> DataFrame:
    """Estimated top ``k`` words with a bounded-memory frequent-items sketch.

    Uses Spark's ``approx_top_k`` aggregate (a mergeable frequent-items
    sketch tracking at most ``max_items`` words per task), so memory does not
    grow with the vocabulary.  Returns ``rank, word, est_count``.
    """
    items = df.select(F.explode(tokens).alias(word)).agg(
        F.expr(f"approx_top_k({word}, {int(max_items)}, {int(max_items)})").alias("top")
    )
    est = items.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias(word), F.col("e.count").cast("bigint").alias("est_count")
    )
    ranked = rank_top(est, k, [F.desc("est_count"), F.asc(word)])
    return ranked.select("rank", word, "est_count")


def approx_distinct_words(
    df: DataFrame, tokens: str | Column, by: Sequence[str], lg_config_k: int = 12,
    word: str = "word",
) -> DataFrame:
    """Estimated distinct words per group with HyperLogLog sketches.

    ``hll_sketch_agg`` builds one mergeable sketch per group and task, so a
    group holding most rows is merged from partial sketches.  With
    ``lg_config_k=12`` the relative standard error is about 1.6%, and small
    groups are counted exactly (the sketch stores its hashes until it fills).
    """
    return (
        df.select(*by, F.explode(tokens).alias(word))
        .groupBy(*by)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(word, lg_config_k)).alias("est"))
    )
