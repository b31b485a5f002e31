"""Where a job keeps the files and tables it makes.

The cluster names a shared folder in ``spark.checkpoint.dir``; jobs put
their progress logs, staged files and run databases below it. Without that
setting a session on one machine uses its warehouse folder, and others fail.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Up to this many partitions, Spark writes shuffled rows straight to disk. Beyond it, each task collects its rows in memory first.
UNBUFFERED_PARTITIONS = 200
_RUN_DATABASES: dict[int, str] = {}
_BLOCKS: ContextVar[tuple[list[str], ...]] = ContextVar("open intermediate_files blocks", default=())  # folders made in each


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the checkpoint folder, or on one machine the warehouse."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never used folder path below :func:`work_root`."""
    return f"{work_root(spark)}/farebox-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, keep: bool = False, row_group_mb: int | None = None) -> DataFrame:
    """Write ``df`` once below :func:`work_root` and read it back.

    The result no longer depends on executors or on the plan that made it, so
    later jobs neither repeat the work nor lose it with a machine. It is
    deleted at the end of the :func:`intermediate_files` block around this
    call; with ``keep``, at the end of the next one further out, if any.
    A scan splits files between row groups only: a small ``row_group_mb`` spreads
    rows that one task wrote over many.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    blocks = _BLOCKS.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    writer = df.write.option("compression", "zstd")
    if row_group_mb:
        writer = writer.option("parquet.block.size", row_group_mb * 1024 * 1024)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_files(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`stored` writes within this block when the block ends.

    Write or store the block's result inside it: a DataFrame that still reads
    intermediate files can't be computed afterwards.
    """
    folders: list[str] = []
    blocks = _BLOCKS.set((*_BLOCKS.get(), folders))
    try:
        yield
    finally:
        _BLOCKS.reset(blocks)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Let rows computed in this block run in methods that the JVM compiles.

    It leaves methods above 8 KB uncompiled, such as the one that Spark generates
    to parse a wide CSV line. Spark then computes the row in smaller methods.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 8000)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_database(spark: SparkSession) -> str:
    """A database of this session's own, with its own fresh location.

    Entry points that must write named tables use it, so that tables left
    behind by other sessions never collide with the ones written now.
    """
    key = id(spark._jsparkSession)
    if key not in _RUN_DATABASES:
        name = f"farebox_{uuid.uuid4().hex[:12]}"
        location = new_run_folder(spark, "db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
        _RUN_DATABASES[key] = name
    return _RUN_DATABASES[key]
