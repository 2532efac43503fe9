"""Mix sources by a curriculum: how much of each source is trained on, and when.

Each source has a weight that changes over the training. The integral of its
schedule is its share of all words. Inverting the integral turns the words
taken from a source so far into the time at which the schedule asks for them,
which is a document's training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpline.llm.storage import saved

#: A source's documents are summed up in so many parts, so that no task gets all of a large source.
_PARTS = 4096


def word_count(text: Column) -> Column:
    """Words between white space of the ASCII range; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _integrated(schedules: DataFrame) -> DataFrame:
    """Cut each schedule into segments with the area before them, and its whole area as the weight."""
    segment = """
        aggregate(sequence(1, size(knots) - 1),
            cast(array() as array<struct<before: double, area: double, start: double, width: double, low: double, high: double>>),
            (done, i) -> array_append(done, named_struct(
                'before', coalesce(element_at(done, -1).before + element_at(done, -1).area, 0D),
                'area', (knots[i].time - knots[i - 1].time) * (knots[i].weight + knots[i - 1].weight) / 2,
                'start', knots[i - 1].time, 'width', knots[i].time - knots[i - 1].time,
                'low', knots[i - 1].weight, 'high', knots[i].weight)))"""
    knots = "cast(array_sort(knots) as array<struct<time: double, weight: double>>)"
    safe = segment.replace("element_at(done, -1)", "try_element_at(done, -1)")
    return schedules.select("source", F.expr(knots).alias("knots")).select("source", F.expr(safe).alias("segments")).withColumn(
        "weight", F.expr("aggregate(segments, 0D, (sum, s) -> sum + s.area)")
    )


def _targets(sizes: DataFrame, most: float) -> DataFrame:
    """Share the sum of all sizes by weight; no source gives more than ``most`` times its size.

    In order of the size that a unit of weight finds, sources fill up one
    after the other, until the rest can take what is left in proportion.
    """
    by_room = Window.orderBy("room", F.col("source").asc_nulls_first())
    done, left = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(done), F.lit(0.0))) / F.nullif(F.sum("weight").over(left), F.lit(0.0))
    return (
        sizes.withColumn("cap", most * F.col("source_size"))
        .withColumn("room", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("level", level)
        .withColumn("full", F.coalesce(F.col("room") <= F.col("level"), F.lit(False)))
        .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.lit(0.0)))))
        .select("source", "source_size", "weight", "segments", "target")
    )


def _time_of(share: str) -> str:
    """The time at which a schedule has asked for a share of its words."""
    return f"""
        element_at(transform(
            filter(segments, (s, i) -> {share} * weight <= s.before + s.area or i = size(segments) - 1),
            s -> s.start + coalesce(least(s.width, try_divide(2 * greatest({share} * weight - s.before, 0),
                s.low + sqrt(greatest(s.low * s.low + 2 * greatest({share} * weight - s.before, 0) * try_divide(s.high - s.low, s.width), 0)))), 0)), 1)"""


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Decide how often and when each document is trained on.

    ``schedules`` has one row per ``source`` (null is a source) with ``knots``,
    an array of two or more ``(time, weight)`` with times from 0 to 1 and
    weights of 0 or more, linear in between. A source without a schedule
    gives nothing. The mix has as many words as all documents; a source gives
    at most ``most`` times its own, and what it leaves goes to the others.

    Returns one row per row of ``docs``, sorted by position: the identifier
    under its own name, ``size`` in words, ``source``, ``source_size``,
    ``target`` (words to take from the source), ``taken`` (from this document,
    repeats counted), ``position`` (time of first use; null if there is none),
    ``uses``, an array of ``(position, words)``, and the columns of ``docs``
    that ``carried`` names. Documents come in a random order that depends only
    on their identifiers; the last one that a source gives may be cut. Equal
    rows are documents of their own.
    """
    order = F.xxhash64(F.col(id_col).cast("string"), F.col(source_col))
    others = [F.struct(*carried).alias("carried")] if carried else []
    size = word_count(F.col(text_col)).alias("size")
    rows = saved(docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), size, order.alias("order"), *others))
    rows = rows.withColumn("part", F.shiftright("order", 52) + _PARTS // 2)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    given = _integrated(schedules).withColumnRenamed("source", "named")
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = _targets(sizes.join(given, F.equal_null("source", "named"), "left").drop("named").fillna(0.0, ["weight"]), most)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0))).drop("part_size")
    parts = parts.join(targets.withColumnRenamed("source", "named"), F.equal_null("source", "named")).drop("named")
    parts = parts.withColumnsRenamed({"source": "named", "part": "of"})
    inside = Window.partitionBy("source", "part").orderBy("order", "doc", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("end", F.sum("size").over(inside))
        .join(parts, F.equal_null("source", "named") & (F.col("part") == F.col("of")))
        .withColumn("start", F.col("part_start") + F.col("end") - F.col("size"))
    )
    begin = "start + turn * source_size"
    uses = f"""
        filter(transform(sequence(0, {most - 1}), turn -> named_struct(
            'position', {_time_of(f"try_divide({begin}, target)")},
            'words', greatest(0L, least(size, cast(round(target) as long) - ({begin}))))), use -> use.words > 0)"""
    return (
        placed.withColumn("uses", F.expr(uses))
        .withColumn("taken", F.expr("aggregate(uses, 0L, (sum, use) -> sum + use.words)"))
        .withColumn("position", F.expr("get(uses, 0).position"))
        .orderBy("position", "doc")
        .select(
            F.col("doc").alias(id_col), "size", F.col("source").alias(source_col), "source_size", "target", "taken", "position", "uses",
            *(["carried.*"] if carried else []),
        )
    )
