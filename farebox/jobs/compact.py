"""Rewrite the partitions of a table that small loads left in many files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BITS = 10


def interleaved(df: DataFrame, columns: Sequence[str]) -> Column:
    """A place on a curve through all ``columns``, on which rows alike in every one of them are near.

    Each column's values are dealt to equally wide steps between its first and
    last percentile, and the bits of the steps' numbers are interleaved.
    """
    values = {c: F.col(c).cast("timestamp").cast("double") if dict(df.dtypes)[c].startswith("timestamp") else F.col(c).cast("double") for c in columns}
    ends = df.agg(*(F.percentile_approx(v, [0.01, 0.99]).alias(c) for c, v in values.items())).first()
    place = F.lit(0).cast("long")
    for i, (c, v) in enumerate(values.items()):
        low, high = ends[c] or (0.0, 0.0)
        step = F.floor((v - low) / ((high - low) or 1.0) * (1 << _BITS))
        step = F.coalesce(F.greatest(F.lit(0), F.least(F.lit((1 << _BITS) - 1), step)), F.lit(0)).cast("long")
        for bit in range(_BITS):
            place = place + F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), bit * len(columns) + i)
    return place


def partition_files(spark: SparkSession, table: str, partition: str) -> DataFrame:
    """Files and bytes of each partition, from the files' own names and sizes."""
    files = spark.table(table).select(partition, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    each = files.groupBy(partition, "path").agg(F.first("size").alias("size"))
    return each.groupBy(partition).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact_table(spark: SparkSession, table: str, near: Sequence[str], partition: str = "source_file", file_bytes: int = 64 << 20) -> list[str]:
    """Rewrite partitions with more files than their bytes need; returns their names.

    A partition gets at most one file per ``file_bytes``, rounded up. Rows that
    are alike in the columns ``near`` lie together, so that filters on any of
    them skip files and row groups. No row changes.

    The new files are written in full to a folder of their own, to which one
    catalog change then points the partition. A run that stops midway leaves
    each partition whole, and the next run finishes the rest. The earlier files
    stay where they are, for readers still at work; delete them afterwards.
    """
    location = spark.sql(f"DESCRIBE FORMATTED {table}").filter("col_name = 'Location'").first().data_type
    rewritten = []
    for name, files, size in partition_files(spark, table, partition).sort(partition).collect():
        wanted = -(-size // file_bytes)
        if files <= wanted:
            continue
        own = F.col(partition).eqNullSafe(F.lit(name))
        rows = spark.table(table).where(own).drop(partition)
        folder = f"{location}/_compacted/{uuid.uuid4().hex}"
        placed = rows.withColumn("_place", interleaved(rows, near))
        dealt = placed.repartitionByRange(wanted, "_place") if wanted > 1 else placed.coalesce(1)
        dealt.sortWithinPartitions("_place").drop("_place").write.parquet(folder)
        value = "null" if name is None else "'" + str(name).replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = {value}) SET LOCATION '{folder}'")
        rewritten.append(name)
    spark.catalog.refreshTable(table)
    return rewritten
