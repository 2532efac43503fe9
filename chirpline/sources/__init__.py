"""Table schemas, Parquet readers and fixed-schema CSV readers and writers."""
