"""Per-file data quality of a trip feed.

Before a month of trips is published, a team counts how dirty each delivered
file is: exact repeated rows, pickups outside the file's month, drop-offs
not after pickup, zero, negative or NaN distances, refunds and trips whose
zone IDs name no zone.

The counts need no shuffle of the rows. Repeats are found by a 64-bit hash of
each row: only rows whose hash occurs again are compared in full, so repeats
are counted exactly and a feed with few of them moves little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.repeats import split_repeats


def file_month_start(source_file: str = "source_file"):
    """First midnight of the month a ``<kind>_tripdata_YYYY-MM.*`` file delivers."""
    ym = F.regexp_extract(F.col(source_file), r"_tripdata_(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.concat(ym, F.lit("-01 00:00:00")).try_cast("timestamp_ntz"))


def trip_file_quality(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Counts per ``source_file``: ``rows``, ``repeated_rows`` (rows equal to an
    earlier row of the file), ``outside_file_month``, ``dropoff_not_after_pickup``,
    ``bad_distance`` (zero, negative or NaN), ``refunds`` (negative total) and
    ``unknown_zone`` (pickup or drop-off ID NULL or not in the lookup)."""
    alike = split_repeats(trips)[1].groupBy(*(F.col(f"`{c}`") for c in trips.columns)).count()
    repeats = alike.groupBy(F.col("source_file").alias("_file")).agg(F.sum(F.col("count") - 1).alias("_repeats"))

    ids = zones.select(F.col("LocationID").alias("_zone")).distinct()
    pu = ids.select(F.col("_zone").alias("_pu_zone"))
    do = ids.select(F.col("_zone").alias("_do_zone"))
    g = trips.join(pu, F.col("PULocationID") == F.col("_pu_zone"), "left")
    g = g.join(do, F.col("DOLocationID") == F.col("_do_zone"), "left")

    start = file_month_start()
    pickup = F.col(pickup_col)
    dropoff = F.col(dropoff_col)
    dist = F.col("trip_distance")
    flags = {
        "outside_file_month": (pickup < start) | (pickup >= F.add_months(start, 1)),
        "dropoff_not_after_pickup": dropoff <= pickup,
        "bad_distance": F.isnan(dist) | (dist <= 0),
        "refunds": ~F.isnan(F.col("total_amount")) & (F.col("total_amount") < 0),
        "unknown_zone": F.col("_pu_zone").isNull() | F.col("_do_zone").isNull(),
    }
    counts = g.groupBy("source_file").agg(
        F.count("*").alias("rows"), *(F.count_if(cond).alias(name) for name, cond in flags.items()))
    return counts.join(repeats, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        "source_file", "rows", F.coalesce("_repeats", F.lit(0)).alias("repeated_rows"), *flags)
