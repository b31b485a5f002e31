"""Joins from trips to the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.nulls import null_if_token
from farebox.functions.scalar import zone_label

def zone_labels(zones: DataFrame) -> DataFrame:
    """``(LocationID, label)`` for every zone of the lookup.

    Zone texts go through the CSV null tokens first, as the zone load stores
    them: ``NA`` and ``N/A`` become NULL, so zone 265 is ``Unknown | ``.
    """
    borough = null_if_token(F.col("Borough"))
    zone = null_if_token(F.col("Zone"))
    return zones.select(F.col("LocationID"), zone_label(borough, zone).alias("label"))


def join_zone(trips: DataFrame, labels: DataFrame, key: str, label_name: str) -> DataFrame:
    """Inner equi-join of trips to one role of the zone dimension.

    ``labels`` is the output of :func:`zone_labels`. A NULL key, or a key that
    names no zone, drops the trip. The dimension's columns are renamed per
    role first, so the same lookup can join twice without ambiguity. Spark
    broadcasts the dimension while it is below its own size limit.
    """
    side = labels.select(F.col("LocationID").alias(f"_{label_name}_id"), F.col("label").alias(label_name))
    return trips.join(side, trips[key] == side[f"_{label_name}_id"], "inner").drop(f"_{label_name}_id")


def join_route(
    trips: DataFrame,
    labels: DataFrame,
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
) -> DataFrame:
    """Join the zone dimension twice, as pickup and as drop-off; both must match."""
    return join_zone(join_zone(trips, labels, pickup_key, "pickup_loc"), labels, dropoff_key, "dropoff_loc")
