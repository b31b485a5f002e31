"""Resumable loads of many files into one table, file by file.

The target table is partitioned by ``source_file`` and created with dynamic
partition overwrite, so writing a file's rows replaces exactly that file's
partition: loading a file twice leaves it once. A ledger table records every
file whose load committed; a rerun skips those files and finishes the rest,
whatever point the previous run stopped at. Files are loaded in groups of
``files_per_commit``; each group is one parallel Spark job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.nulls import nan_as_null
from farebox.profiles import YELLOW, Profile
from farebox.session import intermediate_files
from farebox.sinks.parquet import SMALL_ROW_GROUPS
from farebox.sinks.tables import align_to_table, create_empty_table, overwrite_partitions, table_exists
from farebox.sources.csv import number_lines, parse_lines, scan_text_lines, typed_rows

LEDGER_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("problem", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
])
DYNAMIC = {"partitionOverwriteMode": "dynamic", **SMALL_ROW_GROUPS}

# The yellow CSV files, extended by the airport fee column later months add.
YELLOW_WITH_AIRPORT_FEE = Profile(
    "yellow", {**YELLOW.types, "airport_fee": T.DoubleType()}, YELLOW.timestamps
)


@dataclass(frozen=True)
class BackfillResult:
    loaded: list[str]
    skipped: list[str]
    rejected: list[str]


def ledger_name(table: str) -> str:
    return f"{table}_files"


def ensure_ledger(spark: SparkSession, table: str) -> str:
    name = ledger_name(table)
    if not table_exists(spark, name):
        empty = spark.createDataFrame([], LEDGER_SCHEMA)
        create_empty_table(empty, name, partition_by=["file_name"], options=DYNAMIC)
    return name


def recorded_files(spark: SparkSession, table: str, status: str | None = None, among: Sequence[str] | None = None) -> set[str]:
    """Names of the files the ledger holds, optionally of one status or only those ``among`` some names."""
    name = ledger_name(table)
    if not table_exists(spark, name):
        return set()
    df = spark.table(name)
    if status:
        df = df.where(F.col("status") == status)
    if among is not None:
        df = df.where(F.col("file_name").isin(list(among)))
    return {r.file_name for r in df.select("file_name").distinct().collect()}


def record_files(spark: SparkSession, table: str, entries: Sequence[tuple[str, str, int | None, str | None,
                                                                              int | None]]) -> None:
    """Record ``(file_name, status, rows, problem, line_no)`` entries; idempotent per file."""
    if not entries:
        return
    now = dt.datetime.now().replace(microsecond=0)
    rows = [(status, rows, problem, line_no, now, name) for name, status, rows, problem, line_no in entries]
    overwrite_partitions(spark.createDataFrame(rows, LEDGER_SCHEMA), ensure_ledger(spark, table))


def write_file_rows(df: DataFrame, table: str) -> None:
    """Replace the partitions of the files in ``df`` (column ``source_file``)."""
    create_empty_table(df, table, partition_by=["source_file"], options=DYNAMIC)
    overwrite_partitions(df, table)


def written_rows(spark: SparkSession, table: str, names: list[str]) -> dict[str, int]:
    """Rows per file in the table's partitions of those files (pruned to them)."""
    rows = (spark.table(table).where(F.col("source_file").isin(names))
            .groupBy("source_file").count().collect())
    return {r.source_file: int(r["count"]) for r in rows}


def _base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def backfill_files(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    load: Callable[[list[str]], DataFrame],
    files_per_commit: int = 8,
    stop_after: int | None = None,
) -> BackfillResult:
    """Load ``paths`` into ``table`` file by file, resuming where a previous run stopped.

    ``load`` turns a group of paths into rows with a ``source_file`` column.
    ``stop_after`` ends the run after that many groups (to pause a backfill).
    """
    ordered = sorted(paths, key=_base_name)
    done = recorded_files(spark, table, "loaded", among=[_base_name(p) for p in ordered])
    pending = [p for p in ordered if _base_name(p) not in done]
    skipped = [_base_name(p) for p in ordered if _base_name(p) in done]
    loaded: list[str] = []
    for n, start in enumerate(range(0, len(pending), files_per_commit)):
        if stop_after is not None and n >= stop_after:
            break
        group = pending[start:start + files_per_commit]
        names = [_base_name(p) for p in group]
        with intermediate_files(spark):
            write_file_rows(load(group), table)
        counts = written_rows(spark, table, names)
        record_files(spark, table, [(nm, "loaded", counts.get(nm, 0), None, None) for nm in names])
        loaded += names
    return BackfillResult(loaded, skipped, [])


def reload_file(spark: SparkSession, path: str, table: str, load: Callable[[list[str]], DataFrame]) -> None:
    """Replace the rows of a file that was delivered again; all other files' rows stay.

    The new rows are written to a folder of their own within the table. Then
    one catalog change points the file's partition there, so readers find the
    old delivery or the new one, never a part. After a stop at any point, run
    it again. The folder of the old delivery stays until the table is dropped.
    """
    name = _base_name(path)
    with intermediate_files(spark):
        delivered = load([path])
        create_empty_table(delivered, table, partition_by=["source_file"], options=DYNAMIC)
        location = spark.sql(f"DESCRIBE FORMATTED {table}").filter("col_name = 'Location'").first().data_type
        folder = f"{location}/_reloaded/{uuid.uuid4().hex}"
        align_to_table(delivered, table).drop("source_file").write.parquet(folder)
    rows = spark.read.parquet(folder).count()
    partition = f"PARTITION (source_file = {_quoted(name)})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {_quoted(folder)}")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {_quoted(folder)}")
    spark.catalog.refreshTable(table)
    record_files(spark, table, [(name, "loaded", rows, None, None)])


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def load_csv_files(spark: SparkSession, paths: list[str], profile: Profile = YELLOW_WITH_AIRPORT_FEE,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Typed rows of CSV files with ``source_file`` and a per-file ``index``.

    ``columns`` fixes the output columns (by name); a profile column a file
    lacks is NULL.
    """
    parsed = parse_lines(number_lines(scan_text_lines(spark, paths), lambda _n: profile))
    df = typed_rows(parsed, profile, index_scope="file", with_source_file=True)
    if columns is None:
        return df
    have = set(df.columns)
    extra = [c for c in df.columns if c not in columns]
    if extra:
        raise ValueError(f"columns {extra} are not part of the target table")
    return df.select(*[F.col(c) if c in have else F.lit(None).cast(profile.declared(c) or T.StringType()).alias(c)
                       for c in columns])


def load_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of monthly Parquet files as stored, NaN read as NULL, plus ``source_file``."""
    frames = [nan_as_null(spark.read.parquet(p)).withColumn("source_file", F.lit(_base_name(p))) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a glob, from Spark's own file listing on the driver (no job)."""
    return sorted(spark.read.format("text").load(pattern).inputFiles())
