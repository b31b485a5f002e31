"""Store a sorted result in numbered pages, of which any can be read alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import intermediate_files, stored

_IN_PARTITION = 33  # bits of an increasing id that count within its partition


def store_pages(df: DataFrame, path: str, order: Sequence[Column], page_size: int = 100) -> DataFrame:
    """Write ``df`` to the new folder ``path`` with ``page`` and ``position``, both from 1, in front.

    ``order`` must leave no ties, so that every run gives the same pages. Rows
    are sorted in parallel; counts per sorted range, one row each, give every
    range its first position.
    """
    if page_size < 1:
        raise ValueError("a page has at least one row")
    with intermediate_files(df.sparkSession):
        ranged = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted")
        part = F.shiftright("_at", _IN_PARTITION)
        earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        counts = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))
        before = counts.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        position = F.col("before") + F.col("_at").bitwiseAND((1 << _IN_PARTITION) - 1) + 1
        placed = ranged.withColumn("_part", part).join(before, "_part").withColumn("position", position)
        paged = placed.select((F.floor((F.col("position") - 1) / page_size) + 1).alias("page"), "position", *df.columns)
        paged.repartitionByRange(F.col("position")).sortWithinPartitions("position").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """One page in order; files and row groups that hold other pages only are skipped."""
    return spark.read.parquet(path).filter(F.col("page") == page).orderBy("position")
