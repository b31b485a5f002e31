"""Convert trip CSV files once into a typed Parquet folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.csv import read_typed_csv, trip_month_path


def convert_csv_to_parquet(spark: SparkSession, csv_path: str, out: str, batch_rows: int = 1_000_000) -> DataFrame:
    """Parse CSV files by the load rules and write them as a Parquet folder.

    The files are parsed into a new folder beside ``out``, which takes the
    name ``out`` once it is complete. A folder that was there before is set
    aside as ``<out>.before-<id>`` and never deleted. A bad line or any other
    failure leaves it in place. Returns the folder read back.
    """
    run = uuid.uuid4().hex[:12]
    path = spark._jvm.org.apache.hadoop.fs.Path
    target, fresh, before = (path(out.rstrip("/") + end) for end in ("", f".new-{run}", f".before-{run}"))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        read_typed_csv(spark, csv_path).write.option("maxRecordsPerFile", batch_rows).parquet(fresh.toString())
    except BaseException:
        files.delete(fresh, True)
        raise
    replaces = files.exists(target)
    if replaces and not files.rename(target, before):
        raise OSError(f"{out} can't be set aside; the new rows are in {fresh.toString()}")
    if not files.rename(fresh, target):
        if replaces:
            files.rename(before, target)
        raise OSError(f"{out} can't be replaced; the new rows are in {fresh.toString()}")
    return spark.read.parquet(out)


def convert_trip_month(spark: SparkSession, base: str, out: str, year: int = 2021, month: int = 1) -> DataFrame:
    """One month of yellow trip CSV files below ``base`` as a Parquet folder."""
    return convert_csv_to_parquet(spark, trip_month_path(base, year, month, "yellow"), out)
