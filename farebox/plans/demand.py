"""How many trips start in each zone and hour, counted and forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = ["LocationID", "day", "hour"]
WEEK_HOUR = ["LocationID", "weekday", "hour"]


def hourly_pickups(trips: DataFrame, pickup_col: str) -> DataFrame:
    """Trips per pickup zone, ``day`` and ``hour``; hours without trips have no row."""
    pickup = F.col(pickup_col)
    keys = F.col("PULocationID").alias("LocationID"), pickup.cast("date").alias("day"), F.hour(pickup).alias("hour")
    return trips.groupBy(*keys).agg(F.count("*").alias("pickups"))


def expected_week(hourly: DataFrame, zones: DataFrame, before: dt.date, weeks: int = 13) -> DataFrame:
    """Expected trips per zone, ``weekday`` and ``hour``, learned from the ``weeks`` before a date.

    A zone is first given the city's weekly pattern, scaled to its own trips.
    Each hour's own count then corrects that, and weighs more the further the
    zone's counts stray from the city's pattern beyond what chance explains
    (the mean of a gamma-Poisson model). A quiet zone thus follows the city,
    and a busy one its own habits. A zone without trips is expected to have none.
    """
    known = zones.select("LocationID").dropna().distinct()
    past = hourly.filter((F.col("day") >= before - dt.timedelta(weeks=weeks)) & (F.col("day") < before))
    counted = past.withColumn("weekday", F.weekday("day")).groupBy(*WEEK_HOUR).agg(F.sum("pickups").alias("n"))
    slots = known.select("LocationID", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot")).select(
        "LocationID", F.floor(F.col("slot") / 24).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"))
    cells = slots.join(counted, WEEK_HOUR, "left").fillna(0, ["n"])

    city = cells.groupBy("weekday", "hour").agg(F.sum("n").alias("in_hour"))
    share = F.coalesce(F.try_divide("in_hour", F.sum("in_hour").over(Window.partitionBy())), F.lit(0.0))  # 168 rows
    zone = Window.partitionBy("LocationID")
    scaled = cells.join(city.select("weekday", "hour", share.alias("share")), ["weekday", "hour"]).withColumn(
        "scaled", F.sum("n").over(zone) * F.col("share"))
    n, e = F.col("n"), F.col("scaled")
    beyond_chance = F.greatest(F.sum((n - e) * (n - e) - e).over(zone), F.lit(0.0))
    own = F.coalesce(F.try_divide(beyond_chance, F.sum(e * e).over(zone)), F.lit(0.0))
    fitted = scaled.withColumn("own", own)
    return fitted.select(*WEEK_HOUR, (e * (1 + n * F.col("own")) / (1 + e * F.col("own")) / weeks).alias("forecast"))


def forecast_pickups(hourly: DataFrame, zones: DataFrame, month: dt.date, weeks: int = 13) -> DataFrame:
    """Actual and forecast trips of every zone and hour of the month that begins at ``month``.

    Output: ``LocationID``, ``hour_start``, ``pickups``, ``forecast``. ``hourly``
    comes from :func:`hourly_pickups`. Only trips before the month shape the
    forecast; it is never NULL or negative. Hours without trips are listed too.
    """
    hours = F.expr(f"sequence(timestamp_ntz'{month}', add_months(date'{month}', 1)::timestamp_ntz - interval 1 hour, interval 1 hour)")
    grid = zones.select("LocationID").dropna().distinct().select("LocationID", F.explode(hours).alias("hour_start"))
    grid = grid.withColumns({
        "day": F.col("hour_start").cast("date"), "weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    known = grid.join(hourly, HOUR, "left").join(expected_week(hourly, zones, month, weeks), WEEK_HOUR)
    return known.select("LocationID", "hour_start", F.coalesce("pickups", F.lit(0)).alias("pickups"), "forecast")


def forecast_accuracy(forecast: DataFrame, hourly: DataFrame, days: int = 35) -> DataFrame:
    """One row that compares a forecast with repeating each zone's trips of ``days`` days earlier.

    Output: ``squared_error`` and ``repeated_error``, summed over all hours, and
    their quotient ``error_ratio``, NULL if the repetition makes no error.
    """
    earlier = hourly.select("LocationID", F.date_add("day", days).alias("day"), "hour", F.col("pickups").alias("repeated"))
    both = forecast.withColumns({"day": F.col("hour_start").cast("date"), "hour": F.hour("hour_start")}).join(earlier, HOUR, "left")
    error = lambda guess: F.sum(F.pow(guess - F.col("pickups"), 2))
    errors = both.agg(
        error(F.col("forecast")).alias("squared_error"), error(F.coalesce("repeated", F.lit(0))).alias("repeated_error"))
    return errors.withColumn("error_ratio", F.try_divide("squared_error", "repeated_error"))
