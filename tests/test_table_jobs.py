"""Pages, compaction, summaries per file and files whose columns changed, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.jobs import compact, drift, pages, summaries


def new_table(spark) -> str:
    name = f"j_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return f"{name}.trips"


def trips(spark, n: int = 4000):
    """Trips of two files, each with all pickup hours and zones."""
    return spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 2 == 0, "a.parquet").otherwise("b.parquet").alias("source_file"),
        (F.lit(dt.datetime(2025, 11, 1)).cast("timestamp_ntz") + F.make_dt_interval(hours=((F.col("id") * 7) % 700).cast("int"))).alias("pickup"),
        (F.col("id") * 13 % 260 + 1).alias("zone"), F.when(F.col("id") % 9 > 0, F.lit(float("nan"))).alias("gap"))


def rows(df) -> list:
    return sorted(map(str, df.collect()))


def test_any_page_is_that_part_of_the_sorted_rows(spark, scratch):
    df = spark.range(1003).select((F.col("id") * 37 % 1003).alias("n"), F.when(F.col("id") % 5 > 0, F.col("id") % 7).alias("value"))
    order = [F.col("value").desc_nulls_first(), F.col("n")]
    pages.store_pages(df.repartition(5), f"{scratch}/pages", order, page_size=50)
    want = df.orderBy(*order).collect()
    for page in (1, 2, 13, 21):
        found = pages.read_page(spark, f"{scratch}/pages", page).collect()
        assert [r.position for r in found] == list(range(50 * page - 49, min(50 * page, 1003) + 1))
        assert [(r.n, r.value) for r in found] == [tuple(r) for r in want[50 * page - 50 : 50 * page]]
    assert pages.read_page(spark, f"{scratch}/pages", 22).count() == 0
    assert pages.store_pages(df.limit(0), f"{scratch}/none", order).count() == 0


def test_compaction_changes_no_row_and_skips_files(spark):
    table = new_table(spark)
    trips(spark).repartition(40).write.partitionBy("source_file").saveAsTable(table)
    before = rows(spark.table(table))
    sizes = {r.source_file: r.bytes for r in compact.partition_files(spark, table, "source_file").collect()}
    wanted = {name: -(-size // 8000) for name, size in sizes.items()}
    assert compact.compact_table(spark, table, ["pickup", "zone"], file_bytes=8000) == ["a.parquet", "b.parquet"]
    files = {r.source_file: r.files for r in compact.partition_files(spark, table, "source_file").collect()}
    assert rows(spark.table(table)) == before and all(4 < files[name] <= wanted[name] for name in files)
    ranges = spark.table(table).groupBy(F.col("_metadata.file_path")).agg(*(f(c) for c in ("pickup", "zone") for f in (F.min, F.max))).collect()
    for low, high, value in ((1, 2, dt.datetime(2025, 11, 3)), (3, 4, 20)):  # a filter on either column needs few files
        assert sum(r[low] <= value <= r[high] for r in ranges) <= 0.6 * len(ranges)


def test_a_stopped_compaction_is_finished_by_the_next(spark, monkeypatch):
    table = new_table(spark)
    trips(spark, 400).repartition(6).write.partitionBy("source_file").saveAsTable(table)
    before, place, calls = rows(spark.table(table)), compact.interleaved, []

    def stop_at_second(df, columns):
        calls.append(columns)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return place(df, columns)

    monkeypatch.setattr(compact, "interleaved", stop_at_second)
    with pytest.raises(RuntimeError):
        compact.compact_table(spark, table, ["pickup"])
    spark.catalog.refreshTable(table)
    assert rows(spark.table(table)) == before
    assert compact.compact_table(spark, table, ["pickup"]) == ["b.parquet"]
    assert compact.compact_table(spark, table, ["pickup"]) == [] and rows(spark.table(table)) == before


def test_reading_a_summary_merges_no_parts_before_the_shuffle(spark):
    table = new_table(spark)
    parts = [(dt.date(2025, 11, 1), "Pier", "Park", n, 100 * n, float(n), name) for n, name in ((1, "a"), (2, "b"))]
    columns = "pickup_date date, pickup_loc string, dropoff_loc string, trips long, total_cents long, max_trip_distance double, source_file string"
    spark.createDataFrame(parts, columns).write.partitionBy("source_file").saveAsTable(table)
    found = summaries.route_summary(spark, table)
    merged, _, read = found._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    assert "Aggregate" in merged and read and "Aggregate" not in read
    assert [tuple(r) for r in found.collect()] == [(dt.date(2025, 11, 1), "Pier", "Park", 3, 3.0, 2.0)]


def test_a_summary_reads_only_the_delivered_file_and_survives_a_failure(spark):
    table, read = new_table(spark), []
    zones = spark.createDataFrame([(1, "North", "Pier"), (2, "North", "Pier")], "LocationID long, Borough string, Zone string")
    day, late = dt.datetime(2025, 11, 1, 8), dt.datetime(2025, 12, 1)
    files = {"nov.parquet": [(day, 1, 2, 10.1, 3.0), (day, 2, 1, 0.2, 150.0), (late, 1, 1, None, None)],
             "dec.parquet": [(day, 1, 1, 5.0, 7.0), (late, 1, 9, 1.0, 1.0)]}
    schema = "pickup timestamp_ntz, PULocationID long, DOLocationID long, total_amount double, trip_distance double"

    def load(spark, paths):
        read.extend(paths)
        return spark.createDataFrame(files[paths[0]], schema).withColumn("source_file", F.lit(paths[0]))

    deliver = lambda name: summaries.update_route_summary(spark, name, table, zones, "pickup", load)
    found = lambda: {(r.pickup_date.month, r.pickup_loc, r.trips, r.total_amount, r.max_trip_distance) for r in summaries.route_summary(spark, table).collect()}
    deliver("nov.parquet")
    deliver("dec.parquet")
    both = {(11, "North | Pier", 3, 15.3, 7.0), (12, "North | Pier", 1, None, None)}
    assert found() == both
    read.clear()
    deliver("nov.parquet")
    assert set(read) == {"nov.parquet"} and found() == both
    kept, files["nov.parquet"] = files["nov.parquet"], [(day, "x", 1, 1.0, 1.0)]
    with pytest.raises(Exception):
        deliver("nov.parquet")
    assert found() == both
    files["nov.parquet"] = kept[:1]
    deliver("nov.parquet")
    assert found() == {(11, "North | Pier", 2, 15.1, 7.0)}


def test_columns_get_the_widest_type_in_any_order(spark, scratch):
    spark.sql("select 3L as n, 2L as code, 1L as only").write.parquet(f"{scratch}/a.parquet")
    spark.sql("select 'V1' as code, 2.5D as n").write.parquet(f"{scratch}/b.parquet")
    spark.sql("select double('nan') as n, 7L as code").write.parquet(f"{scratch}/c.parquet")
    paths = [f"{scratch}/{name}.parquet" for name in "abc"]
    for order in (paths, paths[::-1]):
        found = drift.load_drifted_files(spark, order)
        assert dict(found.dtypes) == {"n": "double", "code": "string", "only": "bigint", "source_file": "string"}
        assert sorted(map(tuple, found.select("source_file", "n", "code", "only").collect())) == [
            ("a.parquet", 3.0, "2", 1), ("b.parquet", 2.5, "V1", None), ("c.parquet", None, "7", None)]
    spark.sql("select date'2025-01-01' as n").write.parquet(f"{scratch}/d.parquet")
    with pytest.raises(ValueError, match="column n is both"):
        drift.load_drifted_files(spark, [*paths, f"{scratch}/d.parquet"])
