"""Sentiment analysis of short messages on Spark, in batch and as a stream.

Subpackages: ``functions`` (cleaning expressions and stop lists), ``sources``
(schemas, Parquet and CSV), ``operators`` (word counts, features, models,
metrics), ``plans`` (ready jobs over a folder of tables) and ``streaming``
(Structured Streaming sources and queries).
"""
