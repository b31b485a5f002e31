"""Find repeated rows without shuffling the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import stored


def split_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that surely occur once, and those whose 64-bit hash occurs again.

    Only hashes are shuffled, so what compares whole rows needs to move the
    second part alone. Columns that can't be hashed (maps) are not supported.
    """
    hashed = df.withColumn("_row_hash", F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)))
    # Stored, so that Spark knows its size before it decides how to join.
    again = stored(hashed.groupBy("_row_hash").count().filter("count > 1").select("_row_hash"), "repeated-hashes")
    single, alike = (hashed.join(again, "_row_hash", how).drop("_row_hash") for how in ("left_anti", "left_semi"))
    return single, alike


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, like ``distinct()``, for tables with few repeats."""
    single, alike = split_repeats(df)
    return single.union(alike.distinct())
