"""Check trip CSV files against their schema profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.profiles import choose_profile
from farebox.sinks.tables import replace_table
from farebox.sources.csv import number_lines, parse_lines, scan_text_lines


def find_bad_lines(spark: SparkSession, paths: str | Sequence[str], with_text: bool = False) -> DataFrame:
    """One row per data line that would fail the load, with its first problem.

    Each file uses the profile its name selects (``green`` in any case, else
    yellow). Output: ``file_name``, ``line_no``, ``problem``, ``column_name``
    (NULL for ``field_count``), and ``line`` when ``with_text``. Clean files
    give no rows; every copy of a repeated bad line is its own row.
    """
    numbered = number_lines(scan_text_lines(spark, paths), lambda name: choose_profile(name))
    bad = parse_lines(numbered).df.where("problem IS NOT NULL")
    cols = ["file_name", "line_no", "problem", "column_name"] + (["line"] if with_text else [])
    return bad.select(*cols)


def quarantine_bad_lines(spark: SparkSession, paths: str | Sequence[str], table: str) -> DataFrame:
    """Write the bad lines, with their text, to ``table`` and return them.

    The files are left as they are: their clean lines stay loadable with
    ``farebox.sources.csv.read_typed_csv(..., on_problem='skip')``.
    """
    replace_table(find_bad_lines(spark, paths, with_text=True), table)
    return spark.table(table)
