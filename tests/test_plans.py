"""Physical plan shape: pushed filters, pruned columns, broadcast joins, no Python."""

from __future__ import annotations

import os

import pytest

from farebox.plans import queries
from farebox.sources.csv import read_typed_csv
from tests.conftest import data_dir
from tests.test_csv_loader import HEADER, row, write


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_short_trip_count_pushes_filters_and_prunes(spark, capsys):
    plan = plan_of(queries.short_trip_count(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(trip_distance)" in plan
    assert "LessThanOrEqual(trip_distance,1.0)" in plan
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-01T00:00)" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan


@pytest.mark.parametrize("name", ["daily_route_revenue", "daily_route_tips", "yellow_daily_route_revenue",
                                  "largest_tip_dropoff_zone", "pickup_zone_daily_revenue"])
def test_zone_joins_broadcast_and_stay_in_the_jvm(spark, capsys, name):
    plan = plan_of(getattr(queries, name)(spark, data_dir("sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "HashAggregate" in plan and ("partial_sum" in plan or "partial_max" in plan)
    assert not any(n in plan for n in PYTHON_NODES)


def test_route_tips_filters_the_zone_side_and_the_scan(spark, capsys):
    plan = plan_of(queries.daily_route_tips(spark, data_dir("sf0.001")), capsys)
    assert "Northbank | Kestrel Heights North" in plan
    assert "LessThan(lpep_pickup_datetime,2025-12-02T00:00)" in plan


def test_csv_load_shuffles_no_lines(spark, scratch, capsys):
    path = write(scratch, "yellow_tripdata_2021-01.csv", [HEADER] + [row(i) for i in range(50)])
    plan = plan_of(read_typed_csv(spark, path), capsys)
    scan_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in scan_side
    assert "from_csv" in plan
    assert not any(n in plan for n in PYTHON_NODES)
    assert os.path.exists(path)


def test_problem_filters_do_not_copy_the_parse(spark, scratch, capsys):
    from farebox.jobs.validate import find_bad_lines

    path = write(scratch, "yellow_tripdata_2021-03.csv", [HEADER, row(1), row(2, "1.5")])
    bad = find_bad_lines(spark, path)
    bad.explain(mode="simple")
    plan = capsys.readouterr().out
    assert plan.count("from_csv(") == 1
    assert [tuple(r)[2:] for r in bad.collect()] == [("integer", "passenger_count")]
