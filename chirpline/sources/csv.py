"""CSV readers and writers with fixed schemas.

Columns bind by position to a fixed schema, the header line is skipped and
nothing is inferred.  Fields that do not parse as numbers become null
(permissive mode).  Quotes inside fields are doubled, fields may span lines,
and surrounding spaces are kept, so texts survive a write and read unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chirpline.sources.tables import AUDIT_SCHEMA, LABELLED_SCHEMA

# Timestamps are written with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The reader turns an unquoted empty field into this marker, which no real
# field equals, and the marker into null; a quoted empty field stays "".
# With the default marker ("") both would read as null.
NULL_MARKER = "\u0000"

# Only a line feed ends a record, so that carriage returns in a text stay.
READ_OPTIONS = {
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "enforceSchema": "true",
}

WRITE_OPTIONS = {
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read CSV with a fixed schema bound by position."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("header", str(header).lower())
        .schema(schema)
        .csv(path)
    )


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled corpus: ``id long, class double, text string``."""
    return read_csv(spark, path, LABELLED_SCHEMA)


def read_audit_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-label audit: ``text string, pred double, hand double``."""
    return read_csv(spark, path, AUDIT_SCHEMA)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write CSV that ``read_csv`` reads back unchanged, replacing ``path``.

    ``single_file`` coalesces to one task; use it only for bounded output.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**WRITE_OPTIONS)
        .option("header", str(header).lower())
        .csv(path)
    )
