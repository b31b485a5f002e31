"""CSV records that span lines, also across the splits of a file."""

from __future__ import annotations

import csv
import random
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.jobs.ingest import ingest
from farebox.sources.csv import CsvLoadError, read_typed_csv

NOTES = ["plain", "", "a\nb", "\n\n", "\n", 'say ""\n"" twice', 'quote " here', "x\r\ny", "a,b\n,c", "NA", "NA\nNA", "long\n" * 40, None]


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write_notes(path: str, notes: list[str | None]) -> None:
    """A made-up file with the csv module's quoting."""
    with open(path, "w", newline="") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(["LocationID", "Zone"])
        writer.writerows([i, n] for i, n in enumerate(notes))


@pytest.mark.parametrize("seed", range(3))
def test_records_across_splits_are_those_written(spark, scratch, small_splits, seed):
    pick = random.Random(seed)
    files = [[pick.choice(NOTES) for _ in range(120)] for _ in range(2)]
    for i, notes in enumerate(files):
        write_notes(f"{scratch}/zones_{i}.csv", notes)
    found = read_typed_csv(spark, f"{scratch}/zones_*.csv", is_zones=True, multiline=True).orderBy("index").collect()
    want = [(i, None if n in ("", "NA", None) else n) for notes in files for i, n in enumerate(notes)]
    assert [r["index"] for r in found] == list(range(240))
    assert [(r.LocationID, r.Zone) for r in found] == want


def test_a_blank_line_between_records_is_no_row(spark, scratch):
    with open(f"{scratch}/zones.csv", "w") as f:
        f.write('LocationID,Zone\n1,"a\n\nb"\n\n2,c\n\n')
    found = read_typed_csv(spark, f"{scratch}/zones.csv", is_zones=True, multiline=True).orderBy("index")
    assert [tuple(r) for r in found.collect()] == [(0, 1, "a\n\nb"), (1, 2, "c")]


def test_an_open_quote_fails_the_load_and_keeps_the_table(spark, scratch):
    table = f"default.zones_{uuid.uuid4().hex[:8]}"
    write_notes(f"{scratch}/zones.csv", ["a\nb"])
    assert ingest(spark, f"{scratch}/zones.csv", table=table, is_zones=True, multiline=True).rows == 1
    with open(f"{scratch}/open.csv", "w") as f:
        f.write('LocationID,Zone\n1,"a\n2,b\n')
    with pytest.raises(CsvLoadError, match="not closed"):
        ingest(spark, f"{scratch}/open.csv", table=table, is_zones=True, multiline=True)
    assert spark.table(table).select("Zone", F.length("Zone")).collect() == [("a\nb", 3)]


def test_loads_leave_no_intermediate_files(spark, scratch):
    from farebox.session import work_root

    left = lambda: {str(s.getPath()) for s in _folders(spark, work_root(spark))}
    before, table = left(), f"default.zones_{uuid.uuid4().hex[:8]}"
    write_notes(f"{scratch}/zones.csv", ["a\nb", "c"])
    ingest(spark, f"{scratch}/zones.csv", table=table, is_zones=True, multiline=True)
    assert left() == before


def _folders(spark, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
