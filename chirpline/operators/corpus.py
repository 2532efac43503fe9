"""Checks and splits of the labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_PERCENT = 20


def split_bucket(id_col: str, seed: int = SEED) -> Column:
    """A bucket 0..99 from the MD5 of ``"<seed>:<id>"``.

    It depends on the seed and the id alone, so all rows of an id share it,
    whatever the partitioning or row order, and the same bucket can be
    computed in any SQL engine with ``md5``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def fold_of(id_col: str, folds: int, seed: int = SEED) -> Column:
    """A fold 0..``folds``-1 from the id alone; rows without an id share one."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}"), F.lit("fold"), F.col(id_col).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(folds)).cast("int")


def is_test(id_col: str, seed: int = SEED, test_percent: int = TEST_PERCENT) -> Column:
    """True for rows on the test side (about ``test_percent`` percent of ids)."""
    return split_bucket(id_col, seed) >= (100 - test_percent)


def split_sides(df: DataFrame, id_col: str = "id", seed: int = SEED) -> DataFrame:
    """``id, side`` for every distinct id: ``train`` or ``test``."""
    side = F.when(is_test(id_col, seed), F.lit("test")).otherwise(F.lit("train"))
    return df.select(id_col).distinct().select(id_col, side.alias("side"))


def train_test(df: DataFrame, id_col: str = "id", seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of a corpus, split by id."""
    test = is_test(id_col, seed)
    return df.where(~test), df.where(test)


def label_problem(label: str = "class") -> Column:
    """``null_class``, ``bad_class`` or null (a usable label)."""
    c = F.col(label)
    return (
        F.when(c.isNull(), F.lit("null_class"))
        .when(~c.isin(0.0, 1.0), F.lit("bad_class"))
    )


def validate_labels(df: DataFrame, label: str = "class") -> tuple[DataFrame, DataFrame]:
    """Split a corpus into accepted rows (unchanged) and rejected rows with a reason.

    Null or empty text is not a rejection; it just yields no tokens.
    """
    accepted = df.where(F.col(label).isin(0.0, 1.0))
    rejected = df.select("*", label_problem(label).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return accepted, rejected
