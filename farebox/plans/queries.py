"""Entry points that answer the trip questions over a folder of tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds
``green_trips.parquet``, ``yellow_trips.parquet`` and ``taxi_zones.parquet``.
Green questions read ``lpep_pickup_datetime``, yellow ones
``tpep_pickup_datetime``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.pages import store_pages
from farebox.operators.filters import filter_time_range
from farebox.plans import demand, feeds
from farebox.plans import trips as q
from farebox.plans.quality import trip_file_quality as file_quality
from farebox.sinks.tables import replace_table
from farebox.session import intermediate_files, new_run_folder, run_database, stored
from farebox.sources.parquet import read_parquet

GREEN_PICKUP = "lpep_pickup_datetime"
YELLOW_PICKUP = "tpep_pickup_datetime"
AIRPORT_PICKUP_LABEL = "Eastmere | Vell Airport"


def _green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, f"{tables_dir}/green_trips.parquet")


def _yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, f"{tables_dir}/yellow_trips.parquet")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, f"{tables_dir}/taxi_zones.parquet")


def short_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips of at most one mile picked up in November 2025."""
    return q.short_trip_count(_green(spark, tables_dir), GREEN_PICKUP)


def daily_max_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest green trip under 100 miles per pickup day."""
    return q.daily_max_distance(_green(spark, tables_dir), GREEN_PICKUP)


def daily_route_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green revenue per pickup day and route."""
    return q.daily_route_revenue(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP)


def daily_route_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green revenue and tips per day and route from zone 74's label, 1 Nov to 1 Dec 2025."""
    return q.daily_route_tips(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP)


def top_pickup_zone_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green pickup label with the largest revenue on 18 November 2025."""
    return q.top_pickup_zone_on_day(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP)


def largest_tip_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off label with the largest single green tip from zone 74's label in November 2025."""
    return q.largest_tip_dropoff_zone(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP)


def pickup_zone_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green revenue per pickup day and pickup label."""
    return q.pickup_zone_daily_revenue(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP)


def yellow_short_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips of at most one mile picked up in November 2025."""
    return q.short_trip_count(_yellow(spark, tables_dir), YELLOW_PICKUP)


def yellow_daily_max_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest yellow trip under 100 miles per pickup day."""
    return q.daily_max_distance(_yellow(spark, tables_dir), YELLOW_PICKUP)


def yellow_daily_route_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow revenue per pickup day and route (zone 132 holds a tenth of the pickups)."""
    return q.daily_route_revenue(_yellow(spark, tables_dir), _zones(spark, tables_dir), YELLOW_PICKUP)


def yellow_daily_route_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow revenue and tips per day and route from the airport zone 132, 1 Nov to 1 Dec 2025."""
    return q.daily_route_tips(
        _yellow(spark, tables_dir), _zones(spark, tables_dir), YELLOW_PICKUP, pickup_label=AIRPORT_PICKUP_LABEL
    )


def yellow_top_pickup_zone_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow pickup label with the largest revenue on 18 November 2025."""
    return q.top_pickup_zone_on_day(_yellow(spark, tables_dir), _zones(spark, tables_dir), YELLOW_PICKUP)


def yellow_largest_tip_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off label with the largest single yellow tip from the airport zone 132 in November 2025."""
    return q.largest_tip_dropoff_zone(
        _yellow(spark, tables_dir), _zones(spark, tables_dir), YELLOW_PICKUP, pickup_label=AIRPORT_PICKUP_LABEL
    )


def monthly_short_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips of at most one mile per calendar month of pickup."""
    return q.monthly_short_trip_counts(_yellow(spark, tables_dir), YELLOW_PICKUP)


def enrich_trips_with_zones(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write green trips with pickup date and zone labels as a table and read it back.

    Without ``table`` the rows go to ``green_trips_enriched`` in a database
    of this session's own (see :func:`farebox.session.run_database`).
    """
    table = table or f"{run_database(spark)}.green_trips_enriched"
    df = q.enrich_trips_with_zones(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP)
    replace_table(df, table)
    return spark.table(table)


def trip_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dirt counts per delivered yellow trip file."""
    return file_quality(_yellow(spark, tables_dir), _zones(spark, tables_dir), YELLOW_PICKUP,
                        "tpep_dropoff_datetime")


def green_trip_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dirt counts per delivered green trip file."""
    return file_quality(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP,
                        "lpep_dropoff_datetime")


def monthly_route_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green revenue per pickup month and route."""
    return q.monthly_route_revenue(_green(spark, tables_dir), _zones(spark, tables_dir), GREEN_PICKUP)


def clean_trips(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Write each plausible yellow trip once to ``yellow_trips_clean`` and read it back.

    The others go to ``yellow_trips_quarantine`` with the rules they break.
    Without ``database`` both tables are in one of this session's own.
    """
    database = database or run_database(spark)
    trips = _yellow(spark, tables_dir)
    plausible = F.size("broken_rules") == 0
    with intermediate_files(spark):
        checked = stored(feeds.check_trips(trips, _zones(spark, tables_dir), YELLOW_PICKUP), "checked-trips")
        replace_table(checked.filter(~plausible), f"{database}.yellow_trips_quarantine")
        replace_table(checked.filter(plausible).select(trips.columns), f"{database}.yellow_trips_clean")
    return spark.table(f"{database}.yellow_trips_clean")


def combine_trip_feeds(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the yellow and green feeds as one table with shared column names and read it back.

    Without ``table`` the rows go to ``all_trips`` in a database of this session's own.
    """
    table = table or f"{run_database(spark)}.all_trips"
    replace_table(feeds.combine_feeds(_yellow(spark, tables_dir), _green(spark, tables_dir)), table)
    return spark.table(table)


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and slow yellow travel times per route and hour of pickup."""
    return feeds.route_travel_times(
        _yellow(spark, tables_dir), _zones(spark, tables_dir), YELLOW_PICKUP, "tpep_dropoff_datetime")


def page_route_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow revenue per day and route in numbered pages of 100 rows, highest first."""
    revenue = q.daily_route_revenue_groups(_yellow(spark, tables_dir), _zones(spark, tables_dir), YELLOW_PICKUP)
    revenue = revenue.select("pickup_date", "pickup_loc", "dropoff_loc", "total_amount")
    order = [F.col("total_amount").desc_nulls_first(), F.col("pickup_date"), F.col("pickup_loc"), F.col("dropoff_loc")]
    return store_pages(revenue, new_run_folder(spark, "pages"), order)


def forecast_zone_pickups(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Write the yellow pickups of every zone and hour of December 2025, with their forecast, and read them back.

    They go to ``zone_pickup_forecast``, and the forecast's error against that
    of repeating the pickups of 35 days earlier to ``zone_pickup_forecast_accuracy``.
    Without ``database`` both tables are in one of this session's own.
    """
    database = database or run_database(spark)
    month, weeks = dt.date(2025, 12, 1), 13
    needed = filter_time_range(_yellow(spark, tables_dir), YELLOW_PICKUP, month - dt.timedelta(weeks=weeks), dt.date(2026, 1, 1))
    with intermediate_files(spark):
        hourly = stored(demand.hourly_pickups(needed, YELLOW_PICKUP), "hourly-pickups")
        forecast = demand.forecast_pickups(hourly, _zones(spark, tables_dir), month, weeks)
        replace_table(forecast, f"{database}.zone_pickup_forecast")
        accuracy = demand.forecast_accuracy(spark.table(f"{database}.zone_pickup_forecast"), hourly)
        replace_table(accuracy, f"{database}.zone_pickup_forecast_accuracy")
    return spark.table(f"{database}.zone_pickup_forecast")
