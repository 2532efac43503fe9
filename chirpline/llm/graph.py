"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpline.llm.storage import discard, saved


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to its smallest one, or to itself."""
    both = links.select("a", "b").union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them; links run from large to small."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has two columns of one orderable type. Returns ``node`` and
    ``component``, one row per node that has a link to another node; nulls and
    links of a node to itself count for nothing. Each round ties nodes closer
    to their smallest neighbour with joins and minima, so that no component
    and no node's links have to fit into one task.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = saved(links.where("a > b").distinct())
    checksum = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    state = links.agg(*checksum).first()
    while True:
        last, links = links, saved(_smaller_to_smallest(_larger_to_smallest(links).distinct()).where("a > b").distinct())
        discard(last)
        now = links.agg(*checksum).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
