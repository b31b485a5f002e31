"""A summary per day and route that follows deliveries and corrections of single files.

For each file the table holds its own counts, sums and maxima per group. A new
or corrected file replaces only its part, for which only that file is read.
Readers merge the parts, of which a day has few: late trips come with the next
month's file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.nulls import nan_as_null
from farebox.functions.scalar import cents, dollars, pickup_day
from farebox.jobs.backfill import load_parquet_files, reload_file
from farebox.operators.joins import join_route, zone_labels
from farebox.session import UNBUFFERED_PARTITIONS

GROUP = ["pickup_date", "pickup_loc", "dropoff_loc"]


def route_parts(trips: DataFrame, zones: DataFrame, pickup_col: str, below: float = 100) -> DataFrame:
    """Per ``source_file``, day and route: trips, whole cents and the longest distance under ``below``."""
    chosen = nan_as_null(trips.select("source_file", pickup_day(F.col(pickup_col)).alias("pickup_date"),
                                      "PULocationID", "DOLocationID", "total_amount", "trip_distance"))
    return join_route(chosen, zone_labels(zones)).groupBy("source_file", *GROUP).agg(
        F.count("*").alias("trips"),
        F.sum(cents(F.col("total_amount"))).alias("total_cents"),
        F.max(F.when(F.col("trip_distance") < below, F.col("trip_distance"))).alias("max_trip_distance"),
    )


def update_route_summary(spark: SparkSession, path: str, table: str, zones: DataFrame, pickup_col: str,
                         load: Callable[[SparkSession, list[str]], DataFrame] = load_parquet_files) -> None:
    """Bring ``table`` up to date with the file at ``path``, delivered for the first time or again.

    One catalog change puts the file's new part in place, so a failed update
    leaves the summary as it was, and the same delivery twice changes nothing.
    """
    reload_file(spark, path, table, lambda paths: route_parts(load(spark, paths), zones, pickup_col))


def route_summary(spark: SparkSession, table: str) -> DataFrame:
    """The current summary: the group, ``trips``, ``total_amount`` and ``max_trip_distance``.

    Most groups have a single part. Merging before the shuffle would only make
    each task hold nearly every group it reads, so parts are shuffled first.
    """
    parts = spark.table(table).repartition(UNBUFFERED_PARTITIONS, *GROUP)
    return parts.groupBy(*GROUP).agg(
        F.sum("trips").alias("trips"), dollars(F.sum("total_cents")).alias("total_amount"),
        F.max("max_trip_distance").alias("max_trip_distance"),
    )
