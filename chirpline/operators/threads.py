"""Conversations: messages tied together by their replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpline.session import materialized


def reply_threads(messages: DataFrame, id_col: str = "msg_id", parent_col: str = "reply_to") -> DataFrame:
    """``id, thread`` for every id that answers another one or is answered.

    ``messages`` has one row per id; ids that occur only as parents count as
    well.  All ids tied by answers over any number of steps, in either
    direction, share a ``thread`` value, which is one of them.

    An id answers at most one other, so the way upwards from it is a single
    path, which ends at an id without a parent or goes round in a loop.  Each
    pass doubles the distance that an id sees (``top``), together with the
    smallest id on the way (``low``); a thread as deep as ``n`` answers takes
    about log2(n) passes.  At the end every ``top`` is an end or in a loop, and
    its ``low`` is the same for the whole loop.
    """
    answers = messages.select(F.col(id_col).alias("id"), F.col(parent_col).alias("top")).where("id <> top")
    ids = answers.union(answers.select("top", F.lit(None).cast("bigint")))
    ways = materialized(
        ids.groupBy("id").agg(F.max("top").alias("top")).select("id", F.coalesce("top", "id").alias("top"), F.col("id").alias("low")), "threads"
    )
    seen = None
    while True:
        ahead = ways.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("low").alias("next_low"))
        # Ends and loops are all that is left once no further step drops a top;
        # loops are seen whole once no further step finds a smaller id.
        now = ways.agg(F.count_distinct("top"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if now == seen:
            return ways.join(ahead, "top").select("id", F.col("next_low").alias("thread"))
        seen = now
        ways = materialized(
            ways.join(ahead, "top").select("id", F.col("next").alias("top"), F.least("low", "next_low").alias("low")), "threads"
        )
