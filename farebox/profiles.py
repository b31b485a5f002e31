"""Schema profiles for the trip and zone files.

A profile types columns *by name*: the file header decides which columns
exist and in which order, the profile only says how a named column is
typed. Columns a profile does not name are kept and their type is inferred
from the data (see ``farebox.sources.csv``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Trip columns typed the same way in the yellow and the green profile.
TRIP_TYPES: dict[str, T.DataType] = {
    "VendorID": T.LongType(),
    "passenger_count": T.LongType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.LongType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.LongType(),
    "DOLocationID": T.LongType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
}

ZONE_TYPES: dict[str, T.DataType] = {
    "LocationID": T.LongType(),
    "Borough": T.StringType(),
    "Zone": T.StringType(),
    "service_zone": T.StringType(),
}


@dataclass(frozen=True)
class Profile:
    """How a CSV file of one kind is typed.

    ``types`` maps column names to Spark types; ``timestamps`` names the
    columns parsed as wall-clock ``timestamp_ntz`` values, which must be
    present in the header.
    """

    name: str
    types: dict[str, T.DataType] = field(default_factory=dict)
    timestamps: tuple[str, ...] = ()

    def declared(self, column: str) -> T.DataType | None:
        if column in self.timestamps:
            return T.TimestampNTZType()
        return self.types.get(column)


YELLOW = Profile("yellow", TRIP_TYPES, ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
GREEN = Profile("green", TRIP_TYPES, ("lpep_pickup_datetime", "lpep_dropoff_datetime"))
ZONES = Profile("zones", ZONE_TYPES, ())

PROFILES = {p.name: p for p in (YELLOW, GREEN, ZONES)}


def choose_profile(path: str, is_zones: bool = False, profile: str | Profile | None = None) -> Profile:
    """Pick the profile for a file: an explicit profile wins, then the zones
    flag, then the word ``green`` anywhere in the lower-cased path, else yellow."""
    if isinstance(profile, Profile):
        return profile
    if profile is not None:
        return PROFILES[profile]
    if is_zones:
        return ZONES
    if "green" in path.lower():
        return GREEN
    return YELLOW


# Column order of the yellow output tables built from CSV files: the yellow
# header order of the files, which is also the order of the profile above
# with the two timestamps after VendorID.
YELLOW_CSV_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
