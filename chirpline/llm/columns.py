"""Add columns that Python computes from one column, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def slices(values: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Offsets and lengths of runs of rows that hold up to ``most`` bytes, or one row."""
    start = size = 0
    for i, value in enumerate(values):
        length = value.as_buffer().size if value.is_valid else 0
        if i > start and size + length > most:
            yield start, i - start
            start, size = i, 0
        size += length
    if len(values):
        yield start, len(values) - start


def with_arrow_columns(
    docs: DataFrame, source: Column, added: list[StructField], function: Callable[[pa.Array], list[pa.Array]], most: int = 4 << 20
) -> DataFrame:
    """Keep the columns of ``docs`` and add those that ``function`` makes of the values of ``source``.

    It gets up to ``most`` bytes at a time, or one value.

    Columns that have the name of an added one are replaced.
    """
    names = {field.name for field in added}
    kept = [field for field in docs.schema if field.name not in names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(batch.num_columns - 1), most):
                part = batch.slice(start, length)
                columns = part.columns[:-1] + function(part.column(part.num_columns - 1))
                yield pa.record_batch(columns, names=[*batch.schema.names[:-1], *(field.name for field in added)])

    plain = docs.select(*(F.col(f"`{field.name}`") for field in kept), source.alias(max(docs.columns, key=len) + "_"))
    return plain.mapInArrow(apply, StructType([*kept, *added]))
