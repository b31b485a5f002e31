"""Backfills and streams that stop midway and resume without losing or doubling rows.

Trip files here are made up for the tests (CSV ones written line by line,
Parquet ones split from the test tables).
"""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.jobs.audit import audit_loaded_rows
from farebox.jobs.backfill import (
    backfill_files,
    ledger_name,
    list_files,
    load_csv_files,
    load_parquet_files,
    recorded_files,
    reload_file,
    write_file_rows,
)
from farebox.plans import trips as q
from farebox.profiles import YELLOW_CSV_COLUMNS
from farebox.streaming.aggregates import COLUMNS as QUESTION_COLUMNS
from farebox.streaming.aggregates import read_result, start_trip_question, write_changed_groups
from farebox.streaming.file_ingest import stream_csv_files, stream_parquet_files
from tests.conftest import data_dir
from tests.test_csv_loader import HEADER, row, write

COLUMNS = ["source_file", "index", *YELLOW_CSV_COLUMNS, "airport_fee"]


def new_db(spark) -> str:
    db = f"r_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    return db


def csv_files(folder: str) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    names = []
    for m in range(1, 5):
        lines = [HEADER] + [row(i) for i in range(m * 10)] + [row(0)]
        names.append(write(folder, f"yellow_tripdata_2021-0{m}_000.csv", lines))
    return names


def test_backfill_resumes_without_doubling(spark, scratch):
    folder = os.path.join(scratch, "landing")
    csv_files(folder)
    files = list_files(spark, os.path.join(folder, "yellow_tripdata_*"))
    assert len(files) == 4
    table = f"{new_db(spark)}.yellow_taxi_data"

    def load(group):
        return load_csv_files(spark, group, columns=COLUMNS)

    first = backfill_files(spark, files, table, load, files_per_commit=1, stop_after=2)
    assert len(first.loaded) == 2
    # A stop between the write and the ledger: the file's rows are in the table
    # but not recorded, so the rerun loads it again and must not double it.
    write_file_rows(load([files[2]]), table)
    second = backfill_files(spark, files, table, load, files_per_commit=2)
    assert second.skipped == [os.path.basename(f) for f in files[:2]]
    counts = {r.source_file: r["count"] for r in spark.table(table).groupBy("source_file").count().collect()}
    assert counts == {os.path.basename(f): m * 10 + 1 for m, f in enumerate(files, start=1)}
    assert recorded_files(spark, table, "loaded") == set(counts)
    idx = spark.table(table).groupBy("source_file").agg(F.min("index"), F.max("index")).collect()
    assert all(r[1] == 0 and r[2] == counts[r[0]] - 1 for r in idx)


def test_parquet_backfill_equals_table(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "yellow_trips.parquet"))
    folder = os.path.join(scratch, "months")
    names = [r.source_file for r in src.select("source_file").distinct().collect()]
    for n in names:
        src.where(F.col("source_file") == n).drop("source_file").coalesce(1).write.parquet(os.path.join(folder, n))
    paths = [os.path.join(folder, n) for n in names]
    table = f"{new_db(spark)}.yellow_taxi_data"
    backfill_files(spark, paths, table, lambda g: load_parquet_files(spark, g), files_per_commit=1, stop_after=1)
    backfill_files(spark, paths, table, lambda g: load_parquet_files(spark, g), files_per_commit=3)
    assert spark.table(table).count() == src.count()
    assert spark.table(table).columns == src.columns


def test_csv_stream_survives_restart_and_rejects_bad_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    staged = csv_files(os.path.join(scratch, "staged"))
    os.makedirs(landing)
    bad = write(landing, "yellow_tripdata_2021-05_000.csv", [HEADER, row(1), row(2, "1.5")])
    assert bad
    table = f"{new_db(spark)}.yellow_taxi_data"
    checkpoint = os.path.join(scratch, "ckpt")
    for f in staged[:2]:
        shutil.copy(f, landing)
    stream_csv_files(spark, landing, table, checkpoint, files_per_batch=1, available_now=True).awaitTermination()
    for f in staged[2:]:
        shutil.copy(f, landing)
    stream_csv_files(spark, landing, table, checkpoint, files_per_batch=1, available_now=True).awaitTermination()
    # A third run with nothing new changes nothing.
    stream_csv_files(spark, landing, table, checkpoint, files_per_batch=2, available_now=True).awaitTermination()
    counts = {r.source_file: r["count"] for r in read_result(spark, table).groupBy("source_file").count().collect()}
    assert counts == {os.path.basename(f): m * 10 + 1 for m, f in enumerate(staged, start=1)}
    rejected = read_result(spark, ledger_name(table)).where("status = 'rejected'").collect()
    assert [(r.file_name, r.problem, r.line_no) for r in rejected] == [
        ("yellow_tripdata_2021-05_000.csv", "integer", 2)]
    assert spark.table(table).where("airport_fee IS NOT NULL").count() == 0


@pytest.mark.parametrize("together", [False, True])
def test_csv_stream_rejects_bad_headers_and_goes_on(spark, scratch, together):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write(landing, "yellow_tripdata_2021-01.csv", ["", HEADER, row(1)])
    write(landing, "yellow_tripdata_2021-02.csv", ["VendorID,trip_distance", "1,2.5"])
    write(landing, "yellow_tripdata_2021-03.csv", [HEADER + ",surprise", row(1) + ",7"])
    write(landing, "yellow_tripdata_2021-04.csv", [HEADER, row(1), row(2)])
    table = f"{new_db(spark)}.yellow_taxi_data"
    stream_csv_files(spark, landing, table, os.path.join(scratch, "ckpt"), files_per_batch=4 if together else 1,
                     available_now=True).awaitTermination()
    ledger = read_result(spark, ledger_name(table)).orderBy("file_name").collect()
    assert [(r.status, r.rows, r.problem, r.line_no) for r in ledger] == [
        ("rejected", 0, "no_header", 0), ("rejected", 0, "missing_column", 0), ("rejected", 0, "unknown_column", 0),
        ("loaded", 2, None, None)]
    assert read_result(spark, table).count() == 2


def test_parquet_stream_appends_each_file_once(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "yellow_trips.parquet"))
    landing = os.path.join(scratch, "landing")
    names = sorted(r.source_file for r in src.select("source_file").distinct().collect())
    parts = os.path.join(scratch, "parts")
    for n in names:
        src.where(F.col("source_file") == n).drop("source_file").coalesce(1).write.parquet(os.path.join(parts, n))
    os.makedirs(landing)

    def land(n):
        part = [p for p in os.listdir(os.path.join(parts, n)) if p.endswith(".parquet")][0]
        shutil.copy(os.path.join(parts, n, part), os.path.join(landing, n))

    schema = src.drop("source_file").schema
    table = f"{new_db(spark)}.yellow_taxi_data"
    checkpoint = os.path.join(scratch, "ckpt")
    land(names[0])
    stream_parquet_files(spark, landing, table, checkpoint, schema, files_per_batch=1,
                         available_now=True).awaitTermination()
    for n in names[1:]:
        land(n)
    stream_parquet_files(spark, landing, table, checkpoint, schema, files_per_batch=1,
                         available_now=True).awaitTermination()
    assert read_result(spark, table).count() == src.count()
    spark.catalog.refreshTable(ledger_name(table))
    assert sorted(recorded_files(spark, table, "loaded")) == names


def test_streamed_question_equals_batch_after_restart(spark, scratch):
    tables = data_dir("sf0.001")
    green = spark.read.parquet(os.path.join(tables, "green_trips.parquet"))
    zones = spark.read.parquet(os.path.join(tables, "taxi_zones.parquet"))
    landing = os.path.join(scratch, "landing")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in green.columns]), F.lit(4))
    staged = os.path.join(scratch, "batches")
    green.withColumn("_b", bucket).write.partitionBy("_b").parquet(staged)
    os.makedirs(landing)

    def land(b):
        d = os.path.join(staged, f"_b={b}")
        for i, p in enumerate(x for x in os.listdir(d) if x.endswith(".parquet")):
            shutil.copy(os.path.join(d, p), os.path.join(landing, f"batch{b}-{i}.parquet"))

    table = f"{new_db(spark)}.route_revenue"
    checkpoint = os.path.join(scratch, "ckpt")
    zones_path = os.path.join(tables, "taxi_zones.parquet")
    for b in (0, 1):
        land(b)
    start_trip_question(spark, "daily_route_revenue", landing, green.schema, table, checkpoint,
                        zones_path=zones_path, files_per_batch=1, available_now=True,
                        state_partitions=4).awaitTermination()
    partial = read_result(spark, table).count()
    for b in (2, 3):
        land(b)
    start_trip_question(spark, "daily_route_revenue", landing, green.schema, table, checkpoint,
                        zones_path=zones_path, files_per_batch=1, available_now=True,
                        state_partitions=4).awaitTermination()
    got = sorted(tuple(r) for r in read_result(spark, table, QUESTION_COLUMNS["daily_route_revenue"]).collect())
    want = sorted(tuple(r) for r in q.daily_route_revenue(green, zones, "lpep_pickup_datetime").collect())
    assert 0 < partial <= len(want)
    assert got == want


def test_streamed_result_survives_a_kill_at_any_point(spark):
    """Batches run again after their own rows, or part of the gathered ones, are gone, as a kill leaves them."""
    table, keys = f"{new_db(spark)}.revenue", ["day", "zone"]
    totals: dict[tuple, int] = {}
    for batch_id in range(12):
        changed = [(f"2025-11-{1 + (batch_id + i) % 5:02d}", None if i == 2 else f"zone {i}", 100 * batch_id + i) for i in range(4)]
        totals |= {row[:2]: row[2] for row in changed}
        rows = spark.createDataFrame(changed, "day string, zone string, total long")
        write_changed_groups(rows, batch_id, table, keys, gather_after=3)
        versions = [r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
        for lost in {f"result_version={2 * batch_id}", f"result_version={2 * batch_id + 1}"} & set(versions):
            if lost.endswith(str(2 * batch_id)) or batch_id % 2:
                spark.sql(f"ALTER TABLE {table} DROP PARTITION ({lost})")
        write_changed_groups(rows, batch_id, table, keys, gather_after=3)
        found = {(r.day, r.zone): r.total for r in read_result(spark, table).collect()}
        assert found == totals
    assert len(versions) < 12


def test_reload_replaces_one_file_and_survives_a_failure(spark, scratch):
    table = f"{new_db(spark)}.trips"
    load = lambda group: load_parquet_files(spark, group)

    def deliver(folder, month, ids):
        path = os.path.join(scratch, folder, f"trips_{month}.parquet")
        spark.createDataFrame([(i,) for i in ids], "VendorID long").write.parquet(path)
        return path

    def held():
        return sorted((r.source_file[6:8], r.VendorID) for r in spark.table(table).collect())

    files = [deliver("first", "01", [1, 2]), deliver("first", "02", [3])]
    backfill_files(spark, files, table, load)
    corrected = deliver("second", "01", [7])
    failing = lambda group: load(group).withColumn("VendorID", F.col("VendorID") + F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        reload_file(spark, corrected, table, failing)
    assert held() == [("01", 1), ("01", 2), ("02", 3)]
    for _ in range(2):
        reload_file(spark, corrected, table, load)
        assert held() == [("01", 7), ("02", 3)]
    assert backfill_files(spark, files, table, load).loaded == []
    reload_file(spark, deliver("third", "01", []), table, load)
    assert held() == [("02", 3)]


def test_audit_names_each_fault_once(spark):
    schema = "source_file string, index long, flag string, amount double"
    files = spark.createDataFrame([("a", i, None, float(i)) for i in range(5)] + [("b", 0, "Y", None)], schema)
    table = spark.createDataFrame(
        [("a", 0, None, 0.0), ("a", 1, None, 1.0), ("a", 1, None, 9.0), ("a", 2, None, None), ("a", 3, "", 3.0),
         ("a", 9, None, 9.0), ("a", 9, None, 9.0)], schema)
    found = {(r.source_file, r["index"]): r.finding for r in audit_loaded_rows(files, table).collect()}
    assert found == {("a", 1): "repeated", ("a", 2): "altered", ("a", 3): "altered", ("a", 4): "missing",
                     ("a", 9): "unexpected", ("b", 0): "missing"}
    assert audit_loaded_rows(files, files).isEmpty()


def test_audit_reads_each_side_once(spark, scratch):
    path = os.path.join(scratch, "audited")
    spark.range(10).selectExpr("'a' source_file", "id index", "id amount").write.parquet(path)
    files, read = spark.read.parquet(path), spark.sparkContext.accumulator(0)
    counted = files.rdd.map(lambda r: read.add(1) or r).toDF(files.schema)
    assert [r.finding for r in audit_loaded_rows(counted, files.filter("index > 0")).collect()] == ["missing"]
    assert read.value == 10
