"""Projections that add or compute columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, **exprs: Column) -> DataFrame:
    """Select computed columns under the given names."""
    return df.select(*[c.alias(name) for name, c in exprs.items()])


def with_period(df: DataFrame, month: int, name: str = "month") -> DataFrame:
    """Add a constant 64-bit integer period column, with no range check."""
    return df.withColumn(name, F.lit(int(month)).cast("long"))
