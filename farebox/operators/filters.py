"""Row filters of the trip questions, written on the raw columns so that
Spark pushes them into the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.scalar import ts_literal


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_threshold(df: DataFrame, col: str | Column, limit: float, inclusive: bool = True) -> DataFrame:
    """Keep rows whose value is under a bound (``<=`` or ``<``).

    NULL never passes. NaN never passes either, because Spark orders NaN
    above every number, so the raw-column test equals the test on the
    value with NaN read as NULL, and it stays pushable.
    """
    c = _col(col)
    return df.where(c <= F.lit(limit) if inclusive else c < F.lit(limit))


def filter_time_range(
    df: DataFrame, col: str | Column, start: str | dt.datetime | dt.date, end: str | dt.datetime | dt.date
) -> DataFrame:
    """Keep the half-open range ``[start, end)``; a date means its midnight."""
    c = _col(col)
    return df.where((c >= ts_literal(start)) & (c < ts_literal(end)))


def filter_date_between(df: DataFrame, col: str | Column, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Keep timestamps whose calendar date lies in ``[first, last]``.

    Written as the equal timestamp range ``[first 00:00, last + 1 day)`` so
    the bound reaches the scan instead of a per-row date cast.
    """
    first_d = dt.date.fromisoformat(first) if isinstance(first, str) else first
    last_d = dt.date.fromisoformat(last) if isinstance(last, str) else last
    return filter_time_range(df, col, first_d, last_d + dt.timedelta(days=1))


def filter_label(df: DataFrame, label: str | Column, value: str) -> DataFrame:
    """Keep rows whose label equals a text exactly (case, blanks, accents)."""
    return df.where(_col(label) == F.lit(value))
