"""Sorts and row limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_desc(df: DataFrame, col: str) -> DataFrame:
    """Full descending sort with NULLs first, as SQL databases order ``DESC``."""
    return df.orderBy(F.col(col).desc_nulls_first())


def head(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable only when ``order_by`` gives a total order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
