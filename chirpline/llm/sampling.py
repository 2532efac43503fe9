"""Samples of large tables in which every group keeps examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def even_sample(rows: DataFrame, group: str, content: Column, most: int) -> DataFrame:
    """Bound a table to about ``most`` different rows, shared evenly among its groups.

    Small groups stay whole and leave their room to the others; each keeps at
    least one row. Rows are drawn by a hash of ``content``, so equal ones are
    drawn together. A table of up to ``most`` rows is returned as it is.
    """
    draw = F.xxhash64(content).bitwiseAND(0xFFFFFFFF)
    found = rows.groupBy(group).agg(F.count("*").alias("n"), F.approx_count_distinct(draw).alias("different"), F.min(draw).alias("least")).collect()
    if sum(g.n for g in found) <= most:
        return rows
    room, limits = float(most), []
    for i, g in enumerate(sorted(found, key=lambda g: g.different)):
        share = min(room / (len(found) - i), g.different)
        room -= share
        limits += [F.lit(g[group]), F.lit(max(g.least + 1, int(share / g.different * 2**32))).cast("long")]
    return rows.where(draw < F.create_map(*limits)[F.col(group)])
