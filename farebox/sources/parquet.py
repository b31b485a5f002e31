"""Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan Parquet as it is: the footer's names, order and types, no casts."""
    return spark.read.parquet(*paths)
