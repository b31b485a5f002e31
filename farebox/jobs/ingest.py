"""Load a trip or zone file into a table.

The loader's options are parameters: a path, or a year and
month below a base folder; the table; the zones flag; replace or append;
the batch size; and optionally an external database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.profiles import Profile
from farebox.session import intermediate_files
from farebox.sinks.jdbc import write_jdbc
from farebox.sinks.tables import DEFAULT_BATCH_ROWS, append_table, replace_table
from farebox.sources.csv import read_source, trip_month_path


@dataclass(frozen=True)
class LoadResult:
    table: str
    path: str
    rows: int


def resolve_path(path: str | None, base: str | None, year: int, month: int) -> str:
    """A given path wins; otherwise the month's yellow files below ``base``."""
    if path is not None:
        return path
    if base is None:
        raise ValueError("give a path, or a base folder with year and month")
    return trip_month_path(base, year, month, "yellow")


def ingest(
    spark: SparkSession,
    path: str | None = None,
    *,
    base: str | None = None,
    year: int = 2021,
    month: int = 1,
    table: str = "yellow_taxi_data",
    is_zones: bool = False,
    mode: str = "replace",
    chunksize: int = DEFAULT_BATCH_ROWS,
    profile: str | Profile | None = None,
    jdbc: Mapping[str, str] | None = None,
    max_connections: int | None = None,
    multiline: bool = False,
) -> LoadResult:
    """Load one file (or a month's files) into ``table``.

    ``replace`` swaps in a new table only once every row has loaded, so a
    failed load leaves the old table; ``append`` adds rows by column name
    and creates a missing table, duplicating rows on a rerun. ``chunksize``
    bounds the rows per written file or per database batch. ``jdbc`` holds
    ``url``, ``user``, ``password`` and ``driver`` of an external database, which
    at most ``max_connections`` writers use at once. ``multiline`` allows line
    breaks inside quoted CSV fields.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    src = resolve_path(path, base, year, month)
    obs = Observation("load")
    with intermediate_files(spark):
        df = read_source(spark, src, is_zones=is_zones, profile=profile, multiline=multiline)
        _write(df.observe(obs, F.count(F.lit(1)).alias("rows")), table, mode, chunksize, jdbc, max_connections)
    return LoadResult(table, src, int(obs.get["rows"]))


def _write(df: DataFrame, table: str, mode: str, chunksize: int, jdbc: Mapping[str, str] | None,
           max_connections: int | None) -> None:
    if jdbc is not None:
        props = dict(jdbc)
        url = props.pop("url")
        write_jdbc(df, url, table, mode=mode, batch_rows=chunksize, properties=props,
                   max_connections=max_connections)
    elif mode == "replace":
        replace_table(df, table, batch_rows=chunksize)
    else:
        append_table(df, table, batch_rows=chunksize)
