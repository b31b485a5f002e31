"""Export trip tables as Parquet folders partitioned by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.project import with_period
from farebox.session import new_run_folder
from farebox.sinks.parquet import write_period_parquet


def _read_back(spark: SparkSession, root: str, data_schema: T.StructType, period_col: str) -> DataFrame:
    """The folder read back with the period column as a 64-bit integer."""
    fields = [f for f in data_schema.fields if f.name != period_col]
    schema = T.StructType(fields + [T.StructField(period_col, T.LongType(), True)])
    return spark.read.schema(schema).parquet(root)


def export_period(df: DataFrame, month: int, root: str) -> DataFrame:
    """Stamp ``month`` on every row and write it to ``root`` partitioned by
    month, replacing that month only. Returns the month's partition read back.

    Rows stay as they are (NaN and repeats included). The write has no
    shuffle: every task writes the rows it holds.
    """
    stamped = with_period(df, month)
    write_period_parquet(stamped, root)
    return _read_back(df.sparkSession, root, stamped.schema, "month").where(F.col("month") == F.lit(int(month)))


def file_month(source_file: Column) -> Column:
    """The ``MM`` of a ``<kind>_tripdata_YYYY-MM.<ext>`` file name, as bigint."""
    return F.regexp_extract(source_file, r"_tripdata_\d{4}-(\d{2})", 1).try_cast("long")


def export_by_file_month(df: DataFrame, root: str, file_col: str = "source_file") -> DataFrame:
    """Write a whole trip table to ``root`` with one partition per delivery month.

    The month comes from each row's file name, not its pickup time, so late
    rows stay with their file. A rerun replaces the months it writes and
    leaves the others. Returns the folder read back.
    """
    stamped = df.withColumn("month", file_month(F.col(file_col)))
    write_period_parquet(stamped, root)
    return _read_back(df.sparkSession, root, stamped.schema, "month")


def export_month_parquet(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Green trips of the November 2025 file stamped with month 11 and exported."""
    df = spark.read.parquet(f"{tables_dir}/green_trips.parquet")
    df = df.where(F.col("source_file") == F.lit("green_tripdata_2025-11.parquet"))
    return export_period(df, 11, root or new_run_folder(spark, "export-month"))


def export_trips_by_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All yellow trips exported with one partition per delivery month."""
    df = spark.read.parquet(f"{tables_dir}/yellow_trips.parquet")
    return export_by_file_month(df, root or new_run_folder(spark, "export-by-month"))
