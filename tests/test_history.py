"""One trip table from files of every kind, with damaged lines set aside."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from farebox.jobs.history import build_trip_history
from farebox.plans.feeds import COMBINED_COLUMNS
from farebox.sources.csv import CsvLoadError

YELLOW = "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, tip_amount double, source_file string"
GREEN = YELLOW.replace("tpep", "lpep") + ", ehail_fee double, trip_type long"
SHARED = ", ".join(f"{c} {'string' if c == 'store_and_fwd_flag' else 'double'}" for c in COMBINED_COLUMNS
                   if c not in ("service", "VendorID", "pickup_datetime", "dropoff_datetime", "tip_amount", "source_file", "ehail_fee", "trip_type", "Airport_fee"))
START, END = dt.datetime(2021, 1, 1, 8), dt.datetime(2021, 1, 1, 9)
TIMES = "2021-01-01 08:00:00,2021-01-01 09:00:00"


def feeds(spark):
    row = [None] * len(SHARED.split(", "))
    yellow = spark.createDataFrame([(1, START, END, float("nan"), "y.parquet", *row, 1.5)], f"{YELLOW}, {SHARED}, Airport_fee double")
    green = spark.createDataFrame([(2, START, END, 3.0, "g.parquet", None, 1, *row)] * 2, f"{GREEN}, {SHARED}")
    return yellow, green


def test_every_delivery_in_one_table(spark, scratch):
    # Lines made up for the test, some damaged on purpose.
    with gzip.open(f"{scratch}/yellow_2021-02.csv.gz", "wt", newline="") as f:
        f.write(f"tip_amount,tpep_pickup_datetime,tpep_dropoff_datetime,VendorID,airport_fee\r\n2,{TIMES},1.0,0.5\r\n\r\n2,{TIMES},1,much\r\n2,{TIMES},1\r\n")
    with open(f"{scratch}/Green_2025-11.csv", "w") as f:
        f.write(f'VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,trip_type\n2,{TIMES},"N",1\n2,{TIMES},"N",1\n2,{TIMES},"N",1.5\nNA,{TIMES},NA,\n')
    yellow, green = feeds(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS history_test")
    for _ in range(2):  # a rerun gives the same tables
        build_trip_history(spark, f"{scratch}/*", yellow, green, "history_test.trips", "history_test.bad")
        trips = spark.table("history_test.trips")
        assert trips.columns == list(COMBINED_COLUMNS)
        assert trips.filter(trips.pickup_datetime != START).count() == 0
        found = trips.select("service", "VendorID", "tip_amount", "store_and_fwd_flag", "Airport_fee", "trip_type", "source_file").collect()
        assert sorted(map(tuple, found), key=str) == sorted([
            ("yellow", 1, None, None, 1.5, None, "y.parquet"), *[("green", 2, 3.0, None, None, 1, "g.parquet")] * 2,
            ("yellow", 1, 2.0, None, 0.5, None, "yellow_2021-02.csv.gz"), *[("green", 2, None, "N", None, 1, "Green_2025-11.csv")] * 2,
            ("green", None, None, None, None, None, "Green_2025-11.csv"),
        ], key=str)
        assert {tuple(r) for r in spark.table("history_test.bad").collect()} == {
            ("yellow_2021-02.csv.gz", 3, "number", "airport_fee", f"2,{TIMES},1,much"),
            ("yellow_2021-02.csv.gz", 4, "field_count", None, f"2,{TIMES},1"),
            ("Green_2025-11.csv", 3, "integer", "trip_type", f'2,{TIMES},"N",1.5'),
        }

    with open(f"{scratch}/yellow_2021-03.csv", "w") as f:
        f.write("VendorID,tpep_pickup_datetime\n1,2021-01-01 08:00:00\n")
    with pytest.raises(CsvLoadError, match="yellow_2021-03.csv: no column tpep_dropoff_datetime"):
        build_trip_history(spark, f"{scratch}/*", yellow, green, "history_test.trips", "history_test.bad")
    assert spark.table("history_test.trips").count() == 7
