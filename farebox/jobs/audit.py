"""Compare a loaded trip table with the rows of the files it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import small_methods, stored

POSITION = ("source_file", "index")
_RANGE = 10_000


def audit_loaded_rows(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per position with a fault: ``source_file``, ``index``, ``finding``.

    ``expected`` holds the files' rows. The finding is the first that applies:
    ``missing`` (only in the file), ``unexpected`` (only in the table),
    ``repeated`` (several table rows) or ``altered`` (any column differs; NULL
    equals NULL). A column that one side lacks is NULL there.

    Each side is read once, into a stored hash per row. These are summed up per
    file and ``_RANGE`` positions, and only those of ranges that differ are
    compared by position, so no whole row is ever shuffled.
    """
    spark = expected.sparkSession
    mark = lambda df, in_table: df.withColumn("_in_table", F.lit(in_table))
    both = mark(expected, 0).unionByName(mark(loaded, 1), allowMissingColumns=True)
    columns = [F.col(f"`{c}`") for c in both.columns if c != "_in_table"]
    gaps = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))  # hashes skip NULLs
    with small_methods(spark):
        hashed = stored(both.select(*POSITION, "_in_table", F.xxhash64(gaps, *columns).alias("h")), "row-hashes")
    hashed = hashed.withColumn("_range", F.floor(F.col("index") / _RANGE))
    differing = hashed.join(_differing_ranges(hashed), F.expr("source_file <=> _file and _range <=> _number"), "left_semi")
    in_table = F.sum("_in_table")
    finding = (
        F.when(in_table == 0, "missing").when(F.min("_in_table") == 1, "unexpected")
        .when(in_table > 1, "repeated").when(F.min("h") != F.max("h"), "altered")
    )
    return differing.groupBy(*POSITION).agg(finding.alias("finding")).filter("finding is not null")


def _differing_ranges(hashed: DataFrame) -> DataFrame:
    """The ranges of positions that don't hold the same rows on both sides."""
    side = lambda i: F.struct(*(f(F.when(F.col("_in_table") == i, v)) for f, v in (
        (F.count, F.col("h")), (F.bit_xor, F.col("h")), (F.sum, F.col("h").bitwiseAND(0xFFFFFFFF)))))
    summed = hashed.groupBy(F.col("source_file").alias("_file"), F.col("_range").alias("_number")).agg(side(0).alias("a"), side(1).alias("b"))
    return summed.filter(~F.col("a").eqNullSafe(F.col("b"))).select("_file", "_number")
