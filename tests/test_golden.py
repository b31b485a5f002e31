"""Hand-worked edge cases of the trip questions, with exact row order.

The trips and zones are made up for these tests; each row exercises one
rule (bounds, shared labels, NULL zone names, NULL sums sorting first,
repeated and dirty rows).
"""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import trips as q
from farebox.plans.quality import trip_file_quality

P = "lpep_pickup_datetime"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "North", "Alpha", "core"), (2, "South", "Beta", "outer"), (3, "South", "Beta", "outer"),
            (4, "Unknown", "NA", "N/A")]
    return spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        (ts("2025-11-01 00:00:00"), 1, 2, 1.0, 3.0, 10.0),
        (ts("2025-11-01 09:00:00"), 1, 3, 5.0, 3.0, 20.0),
        (ts("2025-11-18 12:00:00"), 1, 4, 99.5, 5.0, 40.0),
        (ts("2025-11-18 13:00:00"), 2, 1, 100.0, 1.0, 25.0),
        (ts("2025-11-18 14:00:00"), 3, 2, 0.5, 0.0, 26.0),
        (ts("2025-11-30 23:59:59"), 1, 1, None, None, None),
        (ts("2025-12-01 00:00:00"), 1, 2, 0.2, 9.0, 12.0),
        (ts("2025-10-31 23:59:59"), 1, 99, 0.3, 2.0, 7.0),
        (ts("2025-11-02 01:30:00"), None, 1, 0.4, 1.0, 8.0),
    ]
    schema = (f"{P} timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, "
              "tip_amount double, total_amount double")
    return spark.createDataFrame(rows, schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_short_trip_count(trips):
    assert q.short_trip_count(trips, P).collect()[0]["count"] == 3


def test_short_trip_count_empty(trips):
    assert q.short_trip_count(trips.limit(0), P).collect()[0]["count"] == 0


def test_daily_max_distance_order(trips):
    got = [tuple(r) for r in q.daily_max_distance(trips, P).collect()]
    assert got == [(d("2025-11-18"), 99.5), (d("2025-11-01"), 5.0), (d("2025-11-02"), 0.4),
                   (d("2025-10-31"), 0.3), (d("2025-12-01"), 0.2)]


def test_daily_route_revenue_order(trips, zones):
    got = [tuple(r) for r in q.daily_route_revenue(trips, zones, P).collect()]
    assert got[0] == (d("2025-11-30"), None, "North | Alpha", "North | Alpha")
    assert got[1:3] == [(d("2025-11-18"), 40.0, "North | Alpha", "Unknown | "),
                        (d("2025-11-01"), 30.0, "North | Alpha", "South | Beta")]
    assert got[3:] == [(d("2025-11-18"), 26.0, "South | Beta", "South | Beta"),
                       (d("2025-11-18"), 25.0, "South | Beta", "North | Alpha"),
                       (d("2025-12-01"), 12.0, "North | Alpha", "South | Beta")]


def test_daily_route_tips_order(trips, zones):
    got = [tuple(r) for r in q.daily_route_tips(trips, zones, P, "North | Alpha").collect()]
    assert got == [
        (d("2025-11-30"), None, None, "North | Alpha", "North | Alpha"),
        (d("2025-12-01"), 12.0, 9.0, "North | Alpha", "South | Beta"),
        (d("2025-11-01"), 30.0, 6.0, "North | Alpha", "South | Beta"),
        (d("2025-11-18"), 40.0, 5.0, "North | Alpha", "Unknown | "),
    ]


def test_question_five_as_worded(trips, zones):
    got = [tuple(r) for r in q.top_pickup_zone_on_day(trips, zones, P, "2025-11-18").collect()]
    assert got == [("South | Beta", 51.0)]


def test_question_six_as_worded(trips, zones):
    got = [tuple(r) for r in q.largest_tip_dropoff_zone(trips, zones, P, "North | Alpha").collect()]
    assert got == [("Unknown | ", 5.0)]


def test_ties_give_every_label(spark, zones):
    rows = [(ts("2025-11-18 10:00:00"), 1, 1, 1.0, 1.0, 10.0), (ts("2025-11-18 11:00:00"), 2, 1, 1.0, 1.0, 10.0)]
    schema = (f"{P} timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, "
              "tip_amount double, total_amount double")
    t = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in q.top_pickup_zone_on_day(t, zones, P, "2025-11-18").collect())
    assert got == [("North | Alpha", 10.0), ("South | Beta", 10.0)]


def test_no_non_null_sum_gives_no_row(spark, zones):
    rows = [(ts("2025-11-18 10:00:00"), 1, 1, 1.0, None, None)]
    schema = (f"{P} timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, "
              "tip_amount double, total_amount double")
    t = spark.createDataFrame(rows, schema)
    assert q.top_pickup_zone_on_day(t, zones, P, "2025-11-18").count() == 0
    assert q.largest_tip_dropoff_zone(t, zones, P, "North | Alpha").count() == 0


def test_sums_are_exact_in_cents(spark, zones):
    # 0.1 + 0.2 summed as doubles is 0.30000000000000004; in cents it is 0.3.
    rows = [(ts("2025-11-18 10:00:00"), 1, 1, 1.0, 0.1, 0.1), (ts("2025-11-18 11:00:00"), 1, 1, 1.0, 0.2, 0.2),
            (ts("2025-11-18 12:00:00"), 1, 1, 1.0, float("nan"), float("nan"))]
    schema = (f"{P} timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, "
              "tip_amount double, total_amount double")
    t = spark.createDataFrame(rows, schema)
    got = q.daily_route_revenue(t, zones, P).collect()
    assert [r.total_amount for r in got] == [0.3]


def test_nan_distance_never_counts(spark):
    rows = [(ts("2025-11-05 10:00:00"), float("nan")), (ts("2025-11-05 11:00:00"), -2.0),
            (ts("2025-11-05 12:00:00"), 0.0)]
    t = spark.createDataFrame(rows, f"{P} timestamp_ntz, trip_distance double")
    assert q.short_trip_count(t, P).collect()[0]["count"] == 2
    got = q.daily_max_distance(t, P).collect()
    assert [tuple(r) for r in got] == [(d("2025-11-05"), 0.0)]


def test_monthly_counts_by_pickup_month(spark):
    rows = [(ts("2025-10-31 23:59:59"), 0.5), (ts("2025-11-01 00:00:00"), 1.0), (ts("2009-01-01 00:00:00"), 0.1),
            (ts("2025-11-15 00:00:00"), 1.01)]
    t = spark.createDataFrame(rows, f"{P} timestamp_ntz, trip_distance double")
    got = sorted(tuple(r) for r in q.monthly_short_trip_counts(t, P).collect())
    assert got == [("2009-01", 1), ("2025-10", 1), ("2025-11", 1)]


def test_trip_file_quality_counts(spark, zones):
    f9, f10 = "yellow_tripdata_2025-09.parquet", "yellow_tripdata_2025-10.parquet"
    rows = [
        (ts("2025-09-02 10:00:00"), ts("2025-09-02 10:20:00"), 1, 2, 1.0, 10.0, f9),
        (ts("2025-09-02 10:00:00"), ts("2025-09-02 10:20:00"), 1, 2, 1.0, 10.0, f9),
        (ts("2025-09-02 10:00:00"), ts("2025-09-02 10:20:00"), 1, 2, 1.0, 10.0, f9),
        (ts("2025-08-31 23:00:00"), ts("2025-08-31 22:00:00"), 1, 99, 0.0, -5.0, f9),
        (ts("2025-10-01 00:00:00"), ts("2025-10-01 00:00:00"), None, 2, float("nan"), float("nan"), f9),
        (ts("2025-10-31 23:59:59"), ts("2025-11-01 00:10:00"), 3, 4, -1.0, 7.0, f10),
        (ts("2025-09-02 10:00:00"), ts("2025-09-02 10:20:00"), 1, 2, 1.0, 10.0, f10),
    ]
    schema = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, "
              "DOLocationID long, trip_distance double, total_amount double, source_file string")
    t = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in trip_file_quality(t, zones, "tpep_pickup_datetime",
                                                     "tpep_dropoff_datetime").collect())
    assert got == [(f9, 5, 2, 2, 2, 2, 1, 2), (f10, 2, 0, 1, 0, 1, 0, 0)]


def test_monthly_route_revenue_order(trips, zones):
    got = [tuple(r) for r in q.monthly_route_revenue(trips, zones, P).collect()]
    assert got == [
        ("2025-11", None, "North | Alpha", "North | Alpha"),
        ("2025-11", 40.0, "North | Alpha", "Unknown | "),
        ("2025-11", 30.0, "North | Alpha", "South | Beta"),
        ("2025-11", 26.0, "South | Beta", "South | Beta"),
        ("2025-11", 25.0, "South | Beta", "North | Alpha"),
        ("2025-12", 12.0, "North | Alpha", "South | Beta"),
    ]
