"""Aggregations of the trip questions.

Every one is a plain ``groupBy().agg()``, so Spark combines partial
aggregates on the map side before the shuffle: a hot key (an airport zone
with a tenth of all pickups) costs one partial row per task, not a hot
reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.nulls import nan_to_null
from farebox.functions.scalar import cents, dollars


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Global row count: one row, 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def max_by_group(df: DataFrame, keys: Sequence[str | Column], col: str, name: str) -> DataFrame:
    """Largest value per group, NaN read as NULL and NULLs skipped."""
    return df.groupBy(*keys).agg(F.max(nan_to_null(F.col(col))).alias(name))


def sum_by_group(df: DataFrame, keys: Sequence[str | Column], sums: Mapping[str, str]) -> DataFrame:
    """Exact money sums per group: ``{output name: input column}``.

    NaN is read as NULL, NULLs are skipped and an all-NULL group gives NULL.
    The sum runs over whole cents in 64-bit integers, so it equals the exact
    sum of the cent values whatever order rows arrive in.
    """
    aggs = [dollars(F.sum(cents(nan_to_null(F.col(src))))).alias(out) for out, src in sums.items()]
    return df.groupBy(*keys).agg(*aggs)


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """The rows whose ``value`` equals the largest non-NULL value of ``value``.

    Several rows on a tie, none when every value is NULL. The maximum is one
    row, so joining it back is a broadcast of a proven single row; no window
    over the whole input and no collection to the driver.
    """
    top = df.agg(F.max(F.col(value)).alias("_top"))
    return df.join(F.broadcast(top), F.col(value) == F.col("_top"), "inner").drop("_top")
