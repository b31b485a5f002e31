"""CSV and Parquet loading rules, on small files written by the tests.

All trip rows below are made up for these tests; some are deliberately
malformed to exercise the load's failure rules.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.jobs.convert import convert_csv_to_parquet
from farebox.jobs.export import export_by_file_month, export_period
from farebox.jobs.ingest import ingest
from farebox.jobs.preview import preview_rows
from farebox.jobs.validate import find_bad_lines, quarantine_bad_lines
from farebox.profiles import GREEN, YELLOW, ZONES, choose_profile
from farebox.sinks import tables
from farebox.sources.csv import CsvLoadError, read_source, read_typed_csv

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def row(i: int, passengers: str = "1", flag: str = "N", pickup: str | None = None) -> str:
    pickup = pickup or f"2021-01-01 00:{i % 60:02d}:00"
    return (f"1,{pickup},2021-01-01 01:00:00,{passengers},{i}.5,1,{flag},{i % 5 + 1},2,1,"
            f"10.00,0.50,0.50,{i}.25,0.00,0.30,12.55,2.50")


def write(folder: str, name: str, lines: list[str], sep: str = "\n", gz: bool = False) -> str:
    path = os.path.join(folder, name)
    data = sep.join(lines) + sep
    if gz:
        with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
            f.write(data)
    else:
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(data)
    return path


def table_name(spark) -> str:
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    return db


def test_header_binds_by_name_and_infers_undeclared(spark, scratch):
    header = ("tpep_pickup_datetime,tpep_dropoff_datetime,VendorID,passenger_count,trip_distance,"
              "whole,frac,text,empty")
    lines = [header, "2021-02-01 10:00:00,2021-02-01 10:10:00,2,1.0,3.5,7,1.5,x,",
             "2021-02-01 11:00:00,2021-02-01 11:10:00,1,2,0.5,8,2,y,NA"]
    path = write(scratch, "yellow_tripdata_2021-02.csv", lines)
    df = read_typed_csv(spark, path)
    types = dict(df.dtypes)
    assert df.columns == ["index", "tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID",
                          "passenger_count", "trip_distance", "whole", "frac", "text", "empty"]
    assert types["VendorID"] == "bigint" and types["passenger_count"] == "bigint"
    assert types["whole"] == "bigint" and types["frac"] == "double" and types["text"] == "string"
    assert types["empty"] == "double" and types["tpep_pickup_datetime"] == "timestamp_ntz"
    got = df.orderBy("index").collect()
    assert [r.passenger_count for r in got] == [1, 2]
    assert [r.VendorID for r in got] == [2, 1]


def test_missing_declared_column_loads_but_missing_timestamp_fails(spark, scratch):
    ok = write(scratch, "a.csv", ["VendorID,tpep_pickup_datetime,tpep_dropoff_datetime", "1,2021-01-01 00:00:00,"])
    assert read_typed_csv(spark, ok).count() == 1
    bad = write(scratch, "b.csv", ["VendorID,tpep_pickup_datetime", "1,2021-01-01 00:00:00"])
    with pytest.raises(CsvLoadError):
        read_typed_csv(spark, bad)


def test_crlf_doubled_quote_and_blank_line(spark, scratch):
    lines = ['"LocationID","Borough","Zone","service_zone"', '1,"EWR","Newark ""Liberty"", Airport","EWR"', "",
             '2,"Queens","Harrow Bay ","N/A"', '3,"Manhattan","NA","Rue Élan"']
    path = write(scratch, "zones.csv", lines, sep="\r\n")
    got = read_typed_csv(spark, path, is_zones=True).orderBy("index").collect()
    assert [tuple(r) for r in got] == [
        (0, 1, "EWR", 'Newark "Liberty", Airport', "EWR"),
        (1, 2, "Queens", "Harrow Bay ", None),
        (2, 3, "Manhattan", None, "Rue Élan"),
    ]


def test_integer_forms(spark, scratch):
    ok = write(scratch, "ok.csv", [HEADER, row(1, "1.0"), row(2, ""), row(3, "NULL")])
    assert [r.passenger_count for r in read_typed_csv(spark, ok).orderBy("index").collect()] == [1, None, None]
    bad = write(scratch, "bad.csv", [HEADER, row(1), row(2, "1.5")])
    with pytest.raises(Exception, match="integer passenger_count"):
        read_typed_csv(spark, bad).collect()


def test_bad_timestamp_and_field_count_fail(spark, scratch):
    for name, line in [("day32.csv", row(1, pickup="2021-03-32 10:00:00")), ("long.csv", row(1) + ",9"),
                       ("short.csv", row(1).rsplit(",", 1)[0])]:
        path = write(scratch, name, [HEADER, row(0), line])
        with pytest.raises(Exception, match="bad CSV line"):
            read_typed_csv(spark, path).collect()


def test_wall_clock_time_in_a_gap_is_kept(spark, scratch):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        path = write(scratch, "dst.csv", [HEADER, row(1, pickup="2021-03-14 02:30:00")])
        got = read_typed_csv(spark, path).collect()[0].tpep_pickup_datetime
        assert got == dt.datetime(2021, 3, 14, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_nan_in_parquet_becomes_null(spark, scratch):
    path = os.path.join(scratch, "trips.PARQUET")
    spark.createDataFrame([(1, float("nan")), (2, 1.5)], "VendorID long, tip_amount double").write.parquet(path)
    got = sorted(tuple(r) for r in read_source(spark, path).collect())
    assert got == [(1, None), (2, 1.5)]


def test_profile_choice():
    assert choose_profile("/data/GREEN_x.csv", is_zones=True) is ZONES
    assert choose_profile("/data/GREEN_x.csv") is GREEN
    assert choose_profile("/green/folder/yellow_tripdata_2021-01.csv") is GREEN
    assert choose_profile("/data/yellow_tripdata_2021-01.csv") is YELLOW


def test_csv_gzip_and_parquet_agree(spark, scratch):
    lines = [HEADER] + [row(i) for i in range(20)]
    plain = read_typed_csv(spark, write(scratch, "m.csv", lines))
    zipped = read_typed_csv(spark, write(scratch, "m.csv.gz", lines, gz=True))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, zipped.collect()))
    pq = os.path.join(scratch, "m.parquet")
    plain.drop("index").write.parquet(pq)
    from_pq = read_source(spark, pq)
    assert "index" not in from_pq.columns
    assert sorted(map(tuple, from_pq.collect())) == sorted(map(tuple, plain.drop("index").collect()))


def test_index_is_exact_across_splits_and_files(spark, scratch):
    lines_a = [HEADER] + [row(i) if i % 7 else "" for i in range(1, 400)]
    lines_b = [HEADER] + [row(i) for i in range(1000, 1300)]
    write(scratch, "yellow_tripdata_2021-01_000.csv", lines_a)
    write(scratch, "yellow_tripdata_2021-01_001.csv", lines_b)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_typed_csv(spark, os.path.join(scratch, "yellow_tripdata_2021-01*"))
        got = [(r["index"], r.trip_distance) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want_distances = [float(f"{i}.5") for i in range(1, 400) if i % 7] + [float(f"{i}.5") for i in range(1000, 1300)]
    assert sorted(got) == list(enumerate(want_distances))


def test_replace_append_and_failed_replace(spark, scratch):
    db = table_name(spark)
    good = write(scratch, "yellow_tripdata_2021-01.csv", [HEADER] + [row(i) for i in range(5)])
    t = f"{db}.yellow_taxi_data"
    for _ in range(2):
        assert ingest(spark, good, table=t).rows == 5
    assert spark.table(t).count() == 5
    ingest(spark, good, table=t, mode="append")
    assert spark.table(t).count() == 10
    bad = write(scratch, "yellow_tripdata_2021-03.csv", [HEADER, row(1), row(2, "1.5")])
    with pytest.raises(Exception):
        ingest(spark, bad, table=t)
    assert spark.table(t).count() == 10
    assert [x.name for x in spark.catalog.listTables(db)] == ["yellow_taxi_data"]


@pytest.mark.parametrize("fails_at", [1, 2])
def test_a_replace_that_stops_between_renames_keeps_the_old_table(spark, monkeypatch, fails_at):
    db = table_name(spark)
    tables.replace_table(spark.range(3), f"{db}.t")
    rename, calls = tables._rename, []

    def failing(*args):
        calls.append(args)
        if len(calls) == fails_at:
            raise RuntimeError("made up for the test")
        rename(*args)

    monkeypatch.setattr(tables, "_rename", failing)
    with pytest.raises(RuntimeError):
        tables.replace_table(spark.range(5), f"{db}.t")
    assert spark.table(f"{db}.t").count() == 3
    assert [x.name for x in spark.catalog.listTables(db)] == ["t"]


def test_append_pads_missing_columns_and_rejects_extra(spark, scratch):
    db = table_name(spark)
    t = f"{db}.trips"
    full = write(scratch, "full.csv", [HEADER, row(1)])
    ingest(spark, full, table=t, mode="append")
    short_header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime"
    short = write(scratch, "short.csv", [short_header, "2,2021-01-02 00:00:00,2021-01-02 00:10:00"])
    ingest(spark, short, table=t, mode="append")
    got = spark.table(t).where("VendorID = 2").collect()[0]
    assert got.trip_distance is None and got.passenger_count is None
    extra = write(scratch, "extra.csv", [short_header + ",surprise", "3,2021-01-02 00:00:00,,1"])
    with pytest.raises(ValueError):
        ingest(spark, extra, table=t, mode="append")


def test_export_replaces_only_its_month(spark, scratch):
    root = os.path.join(scratch, "export")
    df = spark.createDataFrame([(1, 3), (2, 4)], "day long, num_passengers long")
    export_period(df, 1, root)
    export_period(df, 2, root)
    back = export_period(df.limit(1), 2, root)
    assert back.dtypes[-1] == ("month", "bigint")
    every = spark.read.schema("day long, num_passengers long, month long").parquet(root)
    assert sorted(tuple(r) for r in every.collect()) == [(1, 3, 1), (1, 3, 2), (2, 4, 1)]


def test_export_by_file_month_keeps_late_rows_with_their_file(spark, scratch):
    rows = [(dt.datetime(2025, 8, 31, 23, 0), "yellow_tripdata_2025-09.parquet"),
            (dt.datetime(2025, 9, 2, 0, 0), "yellow_tripdata_2025-09.parquet"),
            (dt.datetime(2025, 10, 1, 0, 0), "yellow_tripdata_2025-10.parquet")]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, source_file string")
    back = export_by_file_month(df, os.path.join(scratch, "bymonth"))
    assert sorted((r.source_file[-10:-8], r.month) for r in back.collect()) == [("09", 9), ("09", 9), ("10", 10)]


def test_validation_reports_first_problem_per_line(spark, scratch):
    lines = [HEADER, row(1), row(2, "1.5"), row(3, pickup="2021-03-32 10:00:00"), row(4) + ",x",
             row(5, "abc", pickup="bad"), row(2, "1.5"), "", row(6, flag="NA")]
    write(scratch, "yellow_tripdata_2021-03_000.csv", lines)
    write(scratch, "green_tripdata_2025-11_000.csv",
          ["VendorID,lpep_pickup_datetime,lpep_dropoff_datetime", '2,2025-11-01 00:00:00,"2025-11-01 00:10:00"'])
    got = sorted(tuple(r) for r in find_bad_lines(spark, os.path.join(scratch, "*.csv")).collect())
    assert got == [
        ("yellow_tripdata_2021-03_000.csv", 2, "integer", "passenger_count"),
        ("yellow_tripdata_2021-03_000.csv", 3, "timestamp", "tpep_pickup_datetime"),
        ("yellow_tripdata_2021-03_000.csv", 4, "field_count", None),
        ("yellow_tripdata_2021-03_000.csv", 5, "timestamp", "tpep_pickup_datetime"),
        ("yellow_tripdata_2021-03_000.csv", 6, "integer", "passenger_count"),
    ]
    db = table_name(spark)
    quarantined = quarantine_bad_lines(spark, os.path.join(scratch, "yellow*.csv"), f"{db}.bad_lines")
    assert quarantined.count() == 5 and "line" in quarantined.columns
    clean = read_typed_csv(spark, os.path.join(scratch, "yellow*.csv"), on_problem="skip")
    assert clean.count() == 2


def test_preview_takes_first_rows_by_index(spark, scratch):
    folder = os.path.join(scratch, "preview")
    os.makedirs(folder)
    write(folder, "yellow_tripdata_2021-01_000.csv", [HEADER, "", row(1), row(1), row(2)])
    write(folder, "yellow_tripdata_2021-01_001.csv", [HEADER] + [row(i) for i in range(3, 10)] + [row(1, "1.5")])
    got = [(r["index"], r.trip_distance) for r in preview_rows(spark, folder, 2021, 1, 5).collect()]
    assert got == [(0, 1.5), (1, 1.5), (2, 2.5), (3, 3.5), (4, 4.5)]


def test_preview_reaches_a_file_with_more_columns(spark, scratch):
    write(scratch, "yellow_tripdata_2021-01_000.csv", [HEADER, row(1)])
    write(scratch, "yellow_tripdata_2021-01_001.csv", [HEADER + ",surprise", row(2) + ",7"])
    got = [(r["index"], r.surprise) for r in preview_rows(spark, scratch, 2021, 1, 5).collect()]
    assert got == [(0, None), (1, 7)]


def test_convert_keeps_types_and_a_failed_parse_keeps_the_folder(spark, scratch):
    out = os.path.join(scratch, "converted")
    good = write(scratch, "yellow_tripdata_2021-01.csv", [HEADER] + [row(i) for i in range(4)])
    back = convert_csv_to_parquet(spark, good, out)
    assert dict(back.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz" and back.count() == 4
    bad = write(scratch, "yellow_tripdata_2021-03.csv", [HEADER, row(1, "1.5")])
    with pytest.raises(Exception):
        convert_csv_to_parquet(spark, bad, out)
    assert spark.read.parquet(out).count() == 4
    assert spark.read.parquet(out).agg(F.max("index")).collect()[0][0] == 3
    assert os.listdir(scratch).count("converted") == 1 and not [f for f in os.listdir(scratch) if ".new-" in f]
    more = write(scratch, "yellow_tripdata_2021-02.csv", [HEADER] + [row(i) for i in range(6)])
    assert convert_csv_to_parquet(spark, more, out).count() == 6
    [before] = [f for f in os.listdir(scratch) if ".before-" in f]
    assert spark.read.parquet(os.path.join(scratch, before)).count() == 4


def test_index_is_exact_over_many_splits(spark, scratch):
    lines_a = [HEADER] + [row(i) if i % 5 else "" for i in range(1, 300)]
    lines_b = [HEADER] + [row(i) for i in range(500, 700)]
    write(scratch, "yellow_tripdata_2021-02_000.csv", lines_a)
    write(scratch, "yellow_tripdata_2021-02_001.csv", lines_b)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_typed_csv(spark, os.path.join(scratch, "yellow_tripdata_2021-02*"))
        got = [(r["index"], r.trip_distance) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [float(f"{i}.5") for i in range(1, 300) if i % 5] + [float(f"{i}.5") for i in range(500, 700)]
    assert sorted(got) == list(enumerate(want))


@pytest.mark.parametrize("files", [1, 12])
def test_no_row_is_lost_when_files_split_differently_later(spark, scratch, files):
    """Executors may come or go between building a load and running it; small files share tasks."""
    for i in range(files):
        lines = [HEADER, ""] + [row(n) if n % 7 else "" for n in range(i * 1000, i * 1000 + 12000 // files)]
        write(scratch, f"yellow_tripdata_2021-02_{i:03}.csv", lines)
    want = sum(n % 7 > 0 for i in range(files) for n in range(i * 1000, i * 1000 + 12000 // files))
    setting = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(setting, "2")
    try:
        df = read_typed_csv(spark, os.path.join(scratch, "yellow_tripdata_2021-02*"))
        spark.conf.set(setting, "5")
        assert sorted(r["index"] for r in df.select("index").collect()) == list(range(want))
    finally:
        spark.conf.unset(setting)


@pytest.mark.parametrize("column, value", [("passenger_count", " 12 "), ("trip_distance", "0x1p3"), ("trip_distance", " NaN")])
def test_loosely_written_numbers_are_bad_values(spark, scratch, column, value):
    fields = row(1).split(",")
    fields[HEADER.split(",").index(column)] = value
    path = write(scratch, "yellow_tripdata_2021-01.csv", [HEADER, ",".join(fields)])
    assert [r.column_name for r in find_bad_lines(spark, path).collect()] == [column]
