"""Parquet folder sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Bounds what a task buffers for each file it has open, and lets a scan share
# one large file among many tasks.
SMALL_ROW_GROUPS = {"parquet.block.size": str(32 * 1024 * 1024)}
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_partitions(spark: SparkSession, open_files: int = 16) -> Iterator[None]:
    """Let writes in this block keep a file open per partition value.

    Otherwise each task first sorts all its rows by that value, in memory that
    grows with the rows. A task that meets more than ``open_files`` values
    sorts only the rows that are left.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def write_period_parquet(df: DataFrame, root: str, period_col: str = "month") -> None:
    """Write ``df`` as a Parquet folder partitioned by ``period_col``.

    Dynamic partition overwrite: a rerun replaces only the periods present
    in ``df``; periods already in the folder stay untouched.
    """
    with unsorted_partitions(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**SMALL_ROW_GROUPS)
            .partitionBy(period_col)
            .parquet(root)
        )
