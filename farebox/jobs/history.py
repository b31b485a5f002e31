"""Build one trip table from everything that was delivered, CSV and Parquet, yellow and green."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.plans.feeds import combine_feeds
from farebox.profiles import choose_profile
from farebox.session import intermediate_files
from farebox.sinks.tables import replace_table
from farebox.sources.csv import CsvLoadError, ParsedLines, number_lines, parse_lines, scan_text_lines

# Columns that only some deliveries have, typed here so that their values are checked as well.
OPTIONAL_TYPES = {
    "airport_fee": T.DoubleType(), "Airport_fee": T.DoubleType(), "ehail_fee": T.DoubleType(), "trip_type": T.LongType(),
}
CSV_NAMES = {
    "pickup_datetime": ("tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    "Airport_fee": ("Airport_fee", "airport_fee"),
}


def history_profile(file_name: str):
    """The profile that a file's name selects, with the optional columns typed too."""
    profile = choose_profile(file_name)
    return replace(profile, types=profile.types | OPTIONAL_TYPES)


def shared_columns(parsed: ParsedLines, schema: T.StructType) -> DataFrame:
    """The sound lines of CSV files of both feeds, as rows of ``schema``; a column that a file lacks is NULL."""
    def column(name: str, dtype: T.DataType):
        found = [c for c in CSV_NAMES.get(name, (name,)) if c in parsed.columns]
        values = [parsed.typed_value(c) if c in parsed.typed else parsed.value(c) for c in found]
        return F.coalesce(*values, F.lit(None).cast(dtype)).alias(name)

    green = F.lower("file_name").contains("green")
    own = {"service": F.when(green, "green").otherwise("yellow").alias("service"), "source_file": F.col("file_name").alias("source_file")}
    sound = parsed.df.filter("problem is null")
    return sound.select(*(own[f.name] if f.name in own else column(f.name, f.dataType) for f in schema))


def build_trip_history(
    spark: SparkSession, csv_paths: str | Sequence[str], yellow: DataFrame, green: DataFrame, table: str, quarantine: str,
) -> None:
    """Replace ``table`` by every trip of the CSV files and of both Parquet feeds, repeats kept.

    Columns are those of :func:`farebox.plans.feeds.combine_feeds`. A CSV line
    that breaks its file's profile goes to ``quarantine`` with ``file_name``,
    ``line_no``, ``problem``, ``column_name`` and its text, and the rest of its
    file still loads, so both tables together hold each data line once. Only a
    file whose header lacks a pickup or drop-off time stops the build, before
    either table changes. No row is shuffled.
    """
    combined = combine_feeds(yellow, green)
    with intermediate_files(spark):
        numbered = number_lines(scan_text_lines(spark, csv_paths), history_profile)
        for group in numbered.groups:
            missing = set(group.profile.timestamps) - set(group.columns)
            if missing:
                names = [name for _, name, gid in numbered.files if gid == group.gid]
                raise CsvLoadError(f"{names[0]}: no column {min(missing)} in the header")
        parsed = parse_lines(numbered)
        bad = parsed.df.filter("problem is not null")
        replace_table(bad.select("file_name", "line_no", "problem", "column_name", "line"), quarantine)
        replace_table(combined.union(shared_columns(parsed, combined.schema)), table)
