"""Scalar column functions used by the trip questions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = " | "


def pickup_day(ts: Column) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return ts.cast("date")


def pickup_month(ts: Column) -> Column:
    """The calendar month of a timestamp as text ``YYYY-MM``."""
    return F.date_format(ts, "yyyy-MM")


def zone_label(borough: Column, zone: Column, sep: str = LABEL_SEPARATOR) -> Column:
    """``Borough | Zone`` with a NULL part read as empty text.

    ``concat`` would return NULL and ``concat_ws(sep, ...)`` would drop the
    separator, so the separator is joined as a literal between the parts.
    """
    return F.concat_ws("", borough, F.lit(sep), zone)


def cents(amount: Column) -> Column:
    """A dollar amount with two decimals as a whole number of cents."""
    return F.round(amount * 100).cast("long")


def dollars(cents_col: Column) -> Column:
    """Whole cents back to dollars as the double nearest the exact value."""
    return cents_col.cast("double") / F.lit(100.0)


def exact_money_sum(amount: Column) -> Column:
    """Sum of dollar amounts that equals the exact sum of their cent values.

    Plain double sums depend on the order rows arrive in; summing whole
    cents as 64-bit integers is exact, order-free and stays in codegen.
    NULLs are skipped and an all-NULL group gives NULL.
    """
    return dollars(F.sum(cents(amount)))


# Wall-clock timestamp text as the loads accept it.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text into a wall-clock timestamp.

    Anything else, including impossible dates, gives NULL.
    """
    ok = text.rlike(TIMESTAMP_TEXT)
    return F.when(ok, text.try_cast("timestamp_ntz"))


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")
