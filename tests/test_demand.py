"""Hourly pickups and their forecast: hand-made cases, and the error on trips the forecast has not seen."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from farebox.plans import queries
from farebox.plans.demand import forecast_accuracy, forecast_pickups, hourly_pickups
from tests.conftest import data_dir

MONTH = dt.date(2025, 12, 1)


def forecast(spark, pickups, zones=(1, 2, 3), weeks=2):
    trips = spark.createDataFrame(pickups, "PULocationID long, pickup timestamp_ntz")
    lookup = spark.createDataFrame([(z,) for z in zones], "LocationID long")
    hourly = hourly_pickups(trips, "pickup")
    return forecast_pickups(hourly, lookup, MONTH, weeks), hourly


def by_hour(df):
    return {(r.LocationID, r.hour_start): (r.pickups, r.forecast) for r in df.collect()}


def test_zone_follows_the_city_unless_it_clearly_differs(spark):
    monday, tuesday = dt.datetime(2025, 11, 24, 8), dt.datetime(2025, 11, 25, 8)
    past = [(1, monday)] * 300 + [(2, tuesday)] * 100 + [(3, monday), (3, tuesday)]
    found, _ = forecast(spark, past)
    found = by_hour(found)
    assert len(found) == 3 * 744
    at = lambda zone, day, hour=8: found[zone, dt.datetime(2025, 12, day, hour)][1]
    assert at(1, 1) > 5 * at(1, 2) and at(2, 2) > 5 * at(2, 1)  # 1 December is a Monday
    assert at(3, 1) == pytest.approx(2 * 301 / 402 / 2) and at(3, 2) == pytest.approx(2 * 101 / 402 / 2)
    assert at(3, 8) == at(3, 1) and at(3, 1, 9) == 0


def test_later_trips_change_no_forecast(spark):
    past = [(1, dt.datetime(2025, 11, 30, 23, 59, 59)), (1, dt.datetime(2002, 1, 1)), (None, dt.datetime(2025, 11, 20))]
    later = [(1, dt.datetime(2025, 12, 1)), (1, dt.datetime(2025, 12, 1, 0, 59)), (2, dt.datetime(2026, 1, 1)), (266, dt.datetime(2025, 12, 3))]
    before, after = (by_hour(forecast(spark, rows)[0]) for rows in (past, past + later))
    assert {k: v[1] for k, v in before.items()} == {k: v[1] for k, v in after.items()}
    assert {k: v[0] for k, v in after.items() if v[0]} == {(1, dt.datetime(2025, 12, 1)): 2}


def test_no_trips_and_no_zones(spark):
    found, hourly = forecast(spark, [])
    assert set(by_hour(found).values()) == {(0, 0.0)}
    assert forecast_accuracy(found, hourly).first().error_ratio is None
    assert forecast(spark, [(1, dt.datetime(2025, 11, 3))], zones=())[0].count() == 0


def test_accuracy_is_measured_against_the_repetition(spark):
    pickups = [(1, dt.datetime(2025, 10, 27, 5))] * 3 + [(1, dt.datetime(2025, 12, 1, 5))]
    found, hourly = forecast(spark, pickups)
    row = forecast_accuracy(found, hourly).first()
    assert (row.squared_error, row.repeated_error, row.error_ratio) == (1, 4, 0.25)  # nothing within the two weeks before


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_repetition_on_unseen_trips(spark, scale):
    tables = data_dir(scale)
    database = f"demand_{scale.replace('.', '_')}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = queries.forecast_zone_pickups(spark, tables, database).collect()
    counts = {tuple(r[:2]): r[2] for r in duckdb.sql(f"""
        SELECT z.LocationID, date_trunc('hour', tpep_pickup_datetime), count(*)
        FROM '{tables}/yellow_trips.parquet' t JOIN (SELECT DISTINCT LocationID FROM '{tables}/taxi_zones.parquet') z
        ON z.LocationID = t.PULocationID GROUP BY ALL""").fetchall()}
    assert all(r.pickups == counts.get((r.LocationID, r.hour_start), 0) and r.forecast >= 0 for r in rows)
    repeated = [counts.get((r.LocationID, r.hour_start - dt.timedelta(days=35)), 0) for r in rows]
    error = sum((r.forecast - r.pickups) ** 2 for r in rows)
    repeated_error = sum((n - r.pickups) ** 2 for n, r in zip(repeated, rows))
    assert len(rows) == len({(r.LocationID, r.hour_start) for r in rows}) and error <= 0.6 * repeated_error
    measured = spark.table(f"{database}.zone_pickup_forecast_accuracy").first()
    assert measured.error_ratio == pytest.approx(error / repeated_error)
