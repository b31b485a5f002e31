"""The trip questions as DataFrame plans.

Every function takes a trips DataFrame as stored (yellow or green feed) and
the name of its pickup timestamp column, and returns a lazy DataFrame. The
literals of the original questions are the defaults of the parameters.

Plans at a glance (all checked with ``explain``): the distance and time
bounds reach the Parquet scan as pushed filters, the zone dimension is a
broadcast hash join, sums and maxima aggregate partially before the one hash
exchange on the group keys, and the final sort is a range exchange over the
(small) aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.nulls import nan_as_null
from farebox.functions.scalar import pickup_day, pickup_month
from farebox.operators.aggregates import count_rows, max_by_group, rows_at_max, sum_by_group
from farebox.operators.filters import filter_date_between, filter_label, filter_threshold, filter_time_range
from farebox.operators.joins import join_route, join_zone, zone_labels
from farebox.operators.ordering import order_desc

NOV_START = "2025-11-01"
NOV_END = "2025-12-01"
TIPS_PICKUP_LABEL = "Northbank | Kestrel Heights North"


def short_trip_count(
    trips: DataFrame,
    pickup_col: str,
    start: str | dt.date = NOV_START,
    end: str | dt.date = NOV_END,
    max_distance: float = 1,
) -> DataFrame:
    """Trips of at most ``max_distance`` miles picked up in ``[start, end)``.

    Output: one row, ``count``. Zero and negative distances count; NULL and
    NaN never do.
    """
    t = filter_time_range(trips, pickup_col, start, end)
    t = filter_threshold(t, "trip_distance", max_distance, inclusive=True)
    return count_rows(t)


def daily_max_distance_groups(trips: DataFrame, pickup_col: str, below: float = 100) -> DataFrame:
    """:func:`daily_max_distance` without the final sort (also runs on streams)."""
    t = filter_threshold(trips, "trip_distance", below, inclusive=False)
    t = t.select(pickup_day(F.col(pickup_col)).alias("pickup_day"), "trip_distance")
    return max_by_group(t, ["pickup_day"], "trip_distance", "max_trip_distance")


def daily_max_distance(trips: DataFrame, pickup_col: str, below: float = 100) -> DataFrame:
    """Longest trip strictly under ``below`` miles per pickup day, longest first.

    Output: ``pickup_day``, ``max_trip_distance``. No month filter: late and
    bogus pickup dates form their own days.
    """
    return order_desc(daily_max_distance_groups(trips, pickup_col, below), "max_trip_distance")


def _with_route(trips: DataFrame, zones: DataFrame, pickup_col: str, *cols: str) -> DataFrame:
    t = trips.select(
        pickup_day(F.col(pickup_col)).alias("pickup_date"), "PULocationID", "DOLocationID", *cols
    )
    return join_route(t, zone_labels(zones))


def daily_route_revenue_groups(trips: DataFrame, zones: DataFrame, pickup_col: str) -> DataFrame:
    """:func:`daily_route_revenue` without the final sort (also runs on streams)."""
    t = _with_route(trips, zones, pickup_col, "total_amount")
    agg = sum_by_group(t, ["pickup_date", "pickup_loc", "dropoff_loc"], {"total_amount": "total_amount"})
    return agg.select("pickup_date", "total_amount", "pickup_loc", "dropoff_loc")


def daily_route_revenue(trips: DataFrame, zones: DataFrame, pickup_col: str) -> DataFrame:
    """Revenue per pickup day, pickup label and drop-off label, highest first.

    Output: ``pickup_date``, ``total_amount``, ``pickup_loc``, ``dropoff_loc``.
    Both zones must match; groups are labels, so zones sharing a label merge.
    """
    return order_desc(daily_route_revenue_groups(trips, zones, pickup_col), "total_amount")


def daily_route_tips(
    trips: DataFrame,
    zones: DataFrame,
    pickup_col: str,
    pickup_label: str = TIPS_PICKUP_LABEL,
    first: str | dt.date = NOV_START,
    last: str | dt.date = NOV_END,
) -> DataFrame:
    """Revenue and tips per day and route for one pickup label over the closed
    date range ``[first, last]``, highest tips first.

    Output: ``pickup_date``, ``total_amount``, ``total_tip_amount``,
    ``pickup_loc``, ``dropoff_loc``.
    """
    out = daily_route_tips_groups(trips, zones, pickup_col, pickup_label, first, last)
    return order_desc(out, "total_tip_amount")


def daily_route_tips_groups(
    trips: DataFrame,
    zones: DataFrame,
    pickup_col: str,
    pickup_label: str = TIPS_PICKUP_LABEL,
    first: str | dt.date = NOV_START,
    last: str | dt.date = NOV_END,
) -> DataFrame:
    """:func:`daily_route_tips` without the final sort (also runs on streams)."""
    t = filter_date_between(trips, pickup_col, first, last)
    t = _with_route(t, zones, pickup_col, "total_amount", "tip_amount")
    t = filter_label(t, "pickup_loc", pickup_label)
    agg = sum_by_group(
        t,
        ["pickup_date", "pickup_loc", "dropoff_loc"],
        {"total_amount": "total_amount", "total_tip_amount": "tip_amount"},
    )
    return agg.select("pickup_date", "total_amount", "total_tip_amount", "pickup_loc", "dropoff_loc")


def pickup_zone_daily_revenue(trips: DataFrame, zones: DataFrame, pickup_col: str) -> DataFrame:
    """Revenue per pickup day and pickup label, highest first; only the pickup
    zone is joined.

    Output: ``pickup_date``, ``pickup_loc``, ``total_amount``.
    """
    t = trips.select(pickup_day(F.col(pickup_col)).alias("pickup_date"), "PULocationID", "total_amount")
    t = join_zone(t, zone_labels(zones), "PULocationID", "pickup_loc")
    agg = sum_by_group(t, ["pickup_date", "pickup_loc"], {"total_amount": "total_amount"})
    return order_desc(agg.select("pickup_date", "pickup_loc", "total_amount"), "total_amount")


def top_pickup_zone_on_day(
    trips: DataFrame, zones: DataFrame, pickup_col: str, day: str | dt.date = "2025-11-18"
) -> DataFrame:
    """The pickup label(s) with the largest summed ``total_amount`` on one day.

    Output: ``pickup_loc``, ``total_amount``; several rows on a tie, none when
    no sum is non-NULL.
    """
    t = filter_date_between(trips, pickup_col, day, day)
    t = t.select("PULocationID", "total_amount")
    t = join_zone(t, zone_labels(zones), "PULocationID", "pickup_loc")
    agg = sum_by_group(t, ["pickup_loc"], {"total_amount": "total_amount"})
    return rows_at_max(agg, "total_amount").select("pickup_loc", "total_amount")


def largest_tip_dropoff_zone(
    trips: DataFrame,
    zones: DataFrame,
    pickup_col: str,
    pickup_label: str = TIPS_PICKUP_LABEL,
    start: str | dt.date = NOV_START,
    end: str | dt.date = NOV_END,
) -> DataFrame:
    """The drop-off label(s) that got the largest single tip from one pickup
    label in ``[start, end)``.

    Output: ``dropoff_loc``, ``max_tip_amount``; several rows on a tie, none
    when no tip is non-NULL.
    """
    t = filter_time_range(trips, pickup_col, start, end)
    t = join_route(t.select("PULocationID", "DOLocationID", "tip_amount"), zone_labels(zones))
    t = filter_label(t, "pickup_loc", pickup_label)
    agg = max_by_group(t, ["dropoff_loc"], "tip_amount", "max_tip_amount")
    return rows_at_max(agg, "max_tip_amount").select("dropoff_loc", "max_tip_amount")


def monthly_route_revenue(trips: DataFrame, zones: DataFrame, pickup_col: str) -> DataFrame:
    """Revenue per pickup month (``YYYY-MM``) and route, highest first.

    Output: ``pickup_month``, ``total_amount``, ``pickup_loc``, ``dropoff_loc``;
    the same joins, labels, NULL and cent rules as :func:`daily_route_revenue`.
    """
    t = trips.select(pickup_month(F.col(pickup_col)).alias("pickup_month"), "PULocationID", "DOLocationID",
                     "total_amount")
    t = join_route(t, zone_labels(zones))
    agg = sum_by_group(t, ["pickup_month", "pickup_loc", "dropoff_loc"], {"total_amount": "total_amount"})
    return order_desc(agg.select("pickup_month", "total_amount", "pickup_loc", "dropoff_loc"), "total_amount")


def monthly_short_trip_counts(trips: DataFrame, pickup_col: str, max_distance: float = 1) -> DataFrame:
    """Trips of at most ``max_distance`` miles per calendar month of pickup.

    Output: ``pickup_month`` (``YYYY-MM``), ``count``; months without such a
    trip are absent, late and bogus months are present.
    """
    t = filter_threshold(trips, "trip_distance", max_distance, inclusive=True)
    t = t.select(pickup_month(F.col(pickup_col)).alias("pickup_month"))
    return t.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("count"))


def enrich_trips_with_zones(trips: DataFrame, zones: DataFrame, pickup_col: str) -> DataFrame:
    """Every trip row that matches both zones, NaN read as NULL, with
    ``pickup_date``, ``pickup_loc`` and ``dropoff_loc`` appended.

    No aggregation and no shuffle: two broadcast joins and a projection.
    """
    cols = trips.columns
    t = nan_as_null(trips)
    t = t.withColumn("pickup_date", pickup_day(F.col(pickup_col)))
    t = join_route(t, zone_labels(zones))
    return t.select(*[F.col(f"`{c}`") for c in cols], "pickup_date", "pickup_loc", "dropoff_loc")


__all__ = [
    "daily_max_distance",
    "daily_max_distance_groups",
    "daily_route_revenue",
    "daily_route_revenue_groups",
    "daily_route_tips",
    "daily_route_tips_groups",
    "enrich_trips_with_zones",
    "largest_tip_dropoff_zone",
    "monthly_route_revenue",
    "monthly_short_trip_counts",
    "pickup_zone_daily_revenue",
    "short_trip_count",
    "top_pickup_zone_on_day",
]
