"""Continuous ingestion of trip files landing in a folder.

A Structured Streaming file source discovers new files and its checkpoint
remembers which ones it has handed out. Each micro-batch is loaded by the
batch rules in ``foreachBatch``: rows go to a table partitioned by
``source_file`` with dynamic partition overwrite, so a replayed batch
rewrites the same partitions instead of adding rows twice, and the file
ledger records each file as loaded or rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.nulls import nan_as_null
from farebox.jobs.backfill import YELLOW_WITH_AIRPORT_FEE, record_files, write_file_rows
from farebox.profiles import Profile
from farebox.session import intermediate_files
from farebox.sources.csv import number_lines, parse_lines, typed_rows


def _start(stream: DataFrame, handler, checkpoint: str, files_per_batch: int | None,
           available_now: bool, name: str | None) -> StreamingQuery:

    def handle(batch: DataFrame, batch_id: int) -> None:
        with intermediate_files(batch.sparkSession):
            handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def csv_batch_loader(table: str, profile: Profile, columns: Sequence[str]):
    """The ``foreachBatch`` body for CSV files: load clean files, reject the rest.

    A header without one of the profile's timestamps, or with a column that
    the table lacks, rejects its file on line 0, as does a missing header.
    """

    def header_fault(header: tuple[str, ...]) -> str | None:
        if not set(profile.timestamps) <= set(header):
            return "missing_column"
        return None if set(header) <= set(columns) else "unknown_column"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        numbered = number_lines(batch, lambda _n: profile, header_fault)
        record_files(spark, table, [(n, "rejected", 0, fault, 0) for n, fault in numbered.refused.items()])
        if not numbered.files:
            return
        parsed = parse_lines(numbered)
        bad_line = F.when(F.col("problem").isNotNull(), F.col("line_no"))
        outcome = {
            r.file_name: r
            for r in parsed.df.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("rows"),
                F.min(bad_line).alias("bad_line"),
                F.min_by("problem", bad_line).alias("problem"),
            ).collect()
        }
        names = [n for _p, n, _g in numbered.files]
        bad = {n: outcome[n] for n in names if n in outcome and outcome[n].bad_line is not None}
        good = [n for n in names if n not in bad]
        if good:
            parsed.df = parsed.df.where(F.col("file_name").isin(good))
            rows = typed_rows(parsed, profile, index_scope="file", with_source_file=True)
            have = set(rows.columns)
            rows = rows.select(*[F.col(c) if c in have else
                                 F.lit(None).cast(profile.declared(c) or T.StringType()).alias(c) for c in columns])
            write_file_rows(rows, table)
        record_files(spark, table,
                     [(n, "loaded", int(outcome[n].rows) if n in outcome else 0, None, None) for n in good]
                     + [(n, "rejected", 0, r.problem, int(r.bad_line)) for n, r in bad.items()])

    return handle


def stream_csv_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    name_glob: str = "yellow_tripdata_*",
    profile: Profile = YELLOW_WITH_AIRPORT_FEE,
    columns: Sequence[str] | None = None,
    files_per_batch: int = 8,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every CSV file that lands in ``landing`` to ``table`` exactly once.

    A file breaking the load rules adds no rows and is recorded as rejected
    in the ledger (``<table>_files``). ``available_now`` processes what has
    landed and stops; otherwise the query polls every ten seconds.
    """
    from farebox.profiles import YELLOW_CSV_COLUMNS

    columns = list(columns or ["source_file", "index", *YELLOW_CSV_COLUMNS, "airport_fee"])
    stream = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", name_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("raw"),
        )
    )
    return _start(stream, csv_batch_loader(table, profile, columns), checkpoint, files_per_batch, available_now,
                  query_name)


def parquet_batch_loader(table: str):
    """The ``foreachBatch`` body for Parquet files: rows as stored, NaN read as NULL."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = {r._src: r["count"] for r in batch.groupBy("_src").count().collect()}
        if not counts:
            return
        write_file_rows(nan_as_null(batch).withColumnRenamed("_src", "source_file"), table)
        record_files(spark, table, [(n, "loaded", int(c), None, None) for n, c in counts.items()])

    return handle


def stream_parquet_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    schema: T.StructType,
    name_glob: str = "*.parquet",
    files_per_batch: int = 8,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every Parquet file that lands in ``landing`` to ``table`` exactly once,
    names, order and types kept, NaN read as NULL, plus ``source_file``."""
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", name_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .withColumn("_src", F.col("_metadata.file_name"))
    )
    return _start(stream, parquet_batch_loader(table), checkpoint, files_per_batch, available_now, query_name)
