"""Cleaning steps as Spark SQL expressions, and stop lists."""
