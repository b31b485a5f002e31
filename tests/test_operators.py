"""The small building blocks on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.functions import exact_money_sum, normalize_nulls, pickup_day, zone_label
from farebox.operators import (
    count_rows,
    filter_date_between,
    filter_label,
    filter_threshold,
    filter_time_range,
    head,
    max_by_group,
    order_desc,
    project,
    with_period,
)
from farebox.profiles import YELLOW
from farebox.sinks import append_table, replace_table, write_period_parquet
from farebox.sources.csv import apply_profile, parse_timestamps, read_trip_month
from farebox.sources.tables import read_table


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_normalize_nulls_turns_tokens_and_nan_into_null(spark):
    df = spark.createDataFrame([("NA", float("nan"), 1), ("x", 2.0, None), ("", None, 3), (" NA", 1.0, 4)],
                               "s string, d double, i long")
    got = [tuple(r) for r in normalize_nulls(df).collect()]
    assert got == [(None, None, 1), ("x", 2.0, None), (None, None, 3), (" NA", 1.0, 4)]
    assert normalize_nulls(df).dtypes == df.dtypes


def test_zone_label_reads_null_as_empty(spark):
    df = spark.createDataFrame([("A", "B"), ("Unknown", None), (None, None)], "b string, z string")
    got = [r[0] for r in df.select(zone_label(F.col("b"), F.col("z"))).collect()]
    assert got == ["A | B", "Unknown | ", " | "]


def test_filters_bounds(spark):
    rows = [(ts("2025-11-01 00:00:00"), 1.0, "a"), (ts("2025-12-01 00:00:00"), 0.5, "b"),
            (ts("2025-12-01 23:59:59"), None, "a"), (ts("2025-10-31 23:59:59"), 2.0, "A")]
    df = spark.createDataFrame(rows, "t timestamp_ntz, d double, k string")
    assert filter_threshold(df, "d", 1, inclusive=True).count() == 2
    assert filter_threshold(df, "d", 1, inclusive=False).count() == 1
    assert filter_time_range(df, "t", "2025-11-01", "2025-12-01").count() == 1
    assert filter_date_between(df, "t", "2025-11-01", "2025-12-01").count() == 3
    assert filter_label(df, "k", "a").count() == 2


def test_project_count_max_order_and_head(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 7.0), (2, None), (3, 1.0)], "k long, v double")
    assert project(df, key=F.col("k") * 10).columns == ["key"]
    assert count_rows(df.limit(0)).collect()[0]["count"] == 0
    maxima = order_desc(max_by_group(df, ["k"], "v", "m"), "m").collect()
    assert [tuple(r) for r in maxima] == [(2, None), (1, 7.0), (3, 1.0)]
    assert [r.k for r in head(df, 2, order_by=[F.col("k").desc(), "v"]).collect()] == [3, 2]


def test_exact_money_sum_and_pickup_day(spark):
    df = spark.createDataFrame([(ts("2025-11-30 23:59:59"), 0.1), (ts("2025-11-30 00:00:00"), 0.2),
                                (ts("2025-11-30 12:00:00"), None)], "t timestamp_ntz, m double")
    got = df.groupBy(pickup_day(F.col("t")).alias("d")).agg(exact_money_sum(F.col("m")).alias("s")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 11, 30), 0.3)]


def test_apply_profile_and_parse_timestamps(spark):
    df = spark.createDataFrame([("1.0", "2.5", "N", "2021-01-01 00:00:00", "extra"),
                                ("NA", "nan", "NULL", "", "kept")],
                               "passenger_count string, trip_distance string, store_and_fwd_flag string, "
                               "tpep_pickup_datetime string, note string")
    typed = apply_profile(df, YELLOW)
    assert dict(typed.dtypes) == {"passenger_count": "bigint", "trip_distance": "double",
                                  "store_and_fwd_flag": "string", "tpep_pickup_datetime": "timestamp_ntz",
                                  "note": "string"}
    assert [tuple(r) for r in typed.collect()] == [(1, 2.5, "N", ts("2021-01-01 00:00:00"), "extra"),
                                                   (None, None, None, None, "kept")]
    bad = spark.createDataFrame([("1.5",)], "passenger_count string")
    with pytest.raises(Exception, match="integer passenger_count"):
        apply_profile(bad, YELLOW).collect()
    good = spark.createDataFrame([("2021-03-14 02:30:00", "x"), ("N/A", "y")], "a string, b string")
    assert [r.a for r in parse_timestamps(good, ["a"]).collect()] == [ts("2021-03-14 02:30:00"), None]
    bad_day = spark.createDataFrame([("2021-02-30 10:00:00", "y")], "a string, b string")
    with pytest.raises(Exception, match="timestamp a"):
        parse_timestamps(bad_day, ["a"]).collect()


def test_tables_period_parquet_and_month_read(spark, scratch):
    db = f"o_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    df = spark.createDataFrame([(1, 3), (2, 4)], "day long, num_passengers long")
    replace_table(df, f"{db}.t", batch_rows=1)
    append_table(df.select("day"), f"{db}.t")
    got = sorted((tuple(r) for r in read_table(spark, f"{db}.t").collect()), key=lambda r: (r[0], r[1] or 0))
    assert got == [(1, None), (1, 3), (2, None), (2, 4)]
    root = os.path.join(scratch, "periods")
    write_period_parquet(with_period(df, 7), root)
    assert spark.read.parquet(root).where("month = 7").count() == 2
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "yellow_tripdata_2021-04.csv"), "w") as f:
        f.write("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime\n2,2021-04-01 00:00:00,2021-04-01 00:05:00\n")
    month = read_trip_month(spark, folder, 2021, 4)
    assert [tuple(r) for r in month.collect()] == [(0, 2, ts("2021-04-01 00:00:00"), ts("2021-04-01 00:05:00"))]


def test_rows_for_a_database_get_an_all_nullable_schema(spark):
    from pyspark.sql import types as T

    from farebox.sinks.jdbc import as_nullable

    schema = T.StructType([T.StructField("index", T.LongType(), False), T.StructField("v", T.StringType(), True)])
    df = spark.createDataFrame([(0, "a"), (1, None)], schema)
    out = as_nullable(df)
    assert all(f.nullable for f in out.schema.fields)
    assert [tuple(r) for r in out.orderBy("index").collect()] == [(0, "a"), (1, None)]
