"""Partitioned writes and CSV loads whose tasks don't grow with the largest file."""

import gzip
import random
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farebox.jobs.backfill import write_file_rows
from farebox.profiles import YELLOW
from farebox.sinks.parquet import unsorted_partitions, write_period_parquet
from farebox.sources.csv import number_lines, scan_text_lines


@pytest.mark.parametrize("method", ["insertInto", "parquet"])
def test_partitioned_writes_do_not_sort_their_rows(spark, tmp_path, monkeypatch, method):
    name = f"writes_{uuid.uuid4().hex[:12]}"
    rows = spark.range(100).withColumn("source_file", F.concat(F.lit("file"), F.col("id") % 3))
    rows.limit(0).write.partitionBy("source_file").saveAsTable(f"{name}_plan")
    rows.createOrReplaceTempView(f"{name}_rows")
    explain = f"EXPLAIN INSERT INTO {name}_plan SELECT * FROM {name}_rows"
    assert "Sort [" in spark.sql(explain).first()[0]
    plans, write = [], getattr(DataFrameWriter, method)

    def planned(self, *args, **options):
        plans.append(spark.sql(explain).first()[0])
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, method, planned)
    if method == "insertInto":
        write_file_rows(rows, name)
        written = spark.table(name)
    else:
        write_period_parquet(rows, str(tmp_path / "out"), "source_file")
        written = spark.read.parquet(str(tmp_path / "out"))
    assert len(plans) == 1 and "Sort [" not in plans[0]
    assert "Sort [" in spark.sql(explain).first()[0]  # the session's own setting is back
    assert sorted(written.collect()) == sorted(rows.collect())


def test_wide_rows_are_written_by_methods_that_the_jvm_compiles(spark, monkeypatch):
    setting, seen, write = "spark.sql.codegen.hugeMethodLimit", [], DataFrameWriter.insertInto
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "insertInto", lambda *a, **k: seen.append(spark.conf.get(setting)) or write(*a, **k))
    write_file_rows(spark.range(3).withColumn("source_file", F.lit("file")), f"writes_{uuid.uuid4().hex[:12]}")
    assert [int(limit) <= 8000 for limit in seen] == [True]
    assert spark.conf.get(setting) == before


def test_more_partitions_than_open_files_are_all_written(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 2).withColumn("part", F.col("id") % 7)
    with unsorted_partitions(spark, open_files=2):
        rows.write.partitionBy("part").parquet(str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out")).select("id", F.col("part").cast("long"))
    assert sorted(written.collect()) == sorted(rows.collect())


def test_lines_of_one_gzip_file_are_parsed_by_many_tasks(spark, tmp_path):
    path = str(tmp_path / "yellow_tripdata_2021-01_000.csv.gz")
    texts = random.Random(1)  # made-up text that hardly compresses
    with gzip.open(path, "wt", compresslevel=1) as f:
        f.write("VendorID,note\r\n")
        f.writelines(f"{i},{texts.randbytes(400).hex()}\r\n" for i in range(40_000))
    numbered = number_lines(scan_text_lines(spark, path), lambda _name: YELLOW)
    assert numbered.scan.groupBy(F.spark_partition_id()).count().count() > 1
    assert numbered.data_rows == 40_000
    assert numbered.scan.filter(F.col("line").endswith("\r")).isEmpty()
