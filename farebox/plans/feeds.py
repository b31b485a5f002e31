"""Whole trip feeds prepared for analysis: cleaned, combined, and timed by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.nulls import nan_as_null
from farebox.operators.joins import join_route, zone_labels
from farebox.operators.repeats import distinct_rows
from farebox.plans.quality import file_month_start

COMBINED_COLUMNS = (
    "service", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "ehail_fee", "trip_type", "source_file",
)


def check_trips(trips: DataFrame, zones: DataFrame, pickup_col: str, below: float = 100) -> DataFrame:
    """Each distinct trip once, with ``broken_rules``, the names of the rules it breaks.

    ``month``: the pickup lies in the month that ``source_file`` names.
    ``distance``: the trip is shorter than ``below`` miles. ``pickup_zone`` and
    ``dropoff_zone``: the lookup knows the zone. NULL breaks a rule, and NaN
    counts as NULL. Only trips whose hash occurs again are shuffled.
    """
    ids = zones.select("LocationID").distinct()
    distinct = distinct_rows(nan_as_null(trips))
    known = distinct.join(ids.toDF("_pu_zone"), F.col("PULocationID") == F.col("_pu_zone"), "left")
    known = known.join(ids.toDF("_do_zone"), F.col("DOLocationID") == F.col("_do_zone"), "left")
    start, pickup = file_month_start(), F.col(pickup_col)
    rules = {
        "month": (pickup >= start) & (pickup < F.add_months(start, 1)),
        "distance": F.col("trip_distance") < below,
        "pickup_zone": F.col("_pu_zone").isNotNull(),
        "dropoff_zone": F.col("_do_zone").isNotNull(),
    }
    broken = F.array_compact(F.array(*(F.when(~F.coalesce(kept, F.lit(False)), name) for name, kept in rules.items())))
    return known.withColumn("broken_rules", broken).drop("_pu_zone", "_do_zone")


def combine_feeds(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """All rows of both feeds under shared column names, with ``service`` naming the feed.

    Columns are bound by name; one that a feed lacks is NULL there, and NaN
    becomes NULL.
    """
    def shared(trips: DataFrame, service: str, prefix: str) -> DataFrame:
        names = {f"{prefix}_pickup_datetime": "pickup_datetime", f"{prefix}_dropoff_datetime": "dropoff_datetime"}
        return nan_as_null(trips).withColumnsRenamed(names).withColumn("service", F.lit(service))

    both = shared(yellow, "yellow", "tpep").unionByName(shared(green, "green", "lpep"), allowMissingColumns=True)
    return both.select(*COMBINED_COLUMNS)


def route_travel_times(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Median and 90th percentile of trip durations per route and hour of pickup.

    Output: ``pickup_loc``, ``dropoff_loc``, ``pickup_hour``, ``trips``,
    ``median_seconds``, ``p90_seconds``. Both are durations of real trips: the
    shortest that half, or nine tenths, of the trips don't exceed. Trips that
    don't end after they start are left out.

    Trips are first counted by duration, so a busy route reaches one task as
    its distinct durations only.
    """
    pickup, dropoff = F.col(pickup_col), F.col(dropoff_col)
    seconds = (dropoff - pickup).cast("interval second").cast("decimal(18,6)")
    timed = trips.filter(dropoff > pickup).select(
        "PULocationID", "DOLocationID", F.hour(pickup).alias("pickup_hour"), seconds.alias("seconds"))
    group = ["pickup_loc", "dropoff_loc", "pickup_hour"]
    counted = join_route(timed, zone_labels(zones)).groupBy(*group, "seconds").agg(F.count("*").alias("n"))
    by_duration = Window.partitionBy(*group).orderBy("seconds")
    placed = counted.withColumns({"up_to": F.sum("n").over(by_duration), "trips": F.sum("n").over(Window.partitionBy(*group))})
    reaches = lambda tenths: F.min(F.when(10 * F.col("up_to") >= tenths * F.col("trips"), F.col("seconds"))).cast("double")
    return placed.groupBy(*group).agg(
        F.max("trips").alias("trips"), reaches(5).alias("median_seconds"), reaches(9).alias("p90_seconds"))
