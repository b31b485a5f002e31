"""First rows of a trip file, typed as the load types them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.profiles import choose_profile
from farebox.sources.csv import (
    infer_undeclared,
    number_lines,
    parse_lines,
    scan_text_lines,
    trip_month_path,
    typed_rows,
)


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def preview_rows(spark: SparkSession, base: str, year: int = 2021, month: int = 1, n: int = 5,
                 kind: str = "yellow") -> DataFrame:
    """Rows with index 0 to n-1 of a month's files: the first n data rows in
    file order, the same rows every run.

    Files are read one at a time in file-name order until n data rows are
    found, so previewing a large month reads only its first file or few.
    Rows are chosen by their exact index, not by an unordered limit, and only
    those rows are typed, so a bad line further down does not stop the
    preview. Columns the profile does not name are typed as the load types
    them, from the whole month.
    """
    path = trip_month_path(base, year, month, kind)
    prof = choose_profile(path)
    files = sorted(spark.read.format("text").load(path).inputFiles(), key=_name)
    types: dict[str, T.DataType] = {}
    frames = []
    taken = 0
    for f in files:
        if taken >= n:
            break
        numbered = number_lines(scan_text_lines(spark, f), lambda _name: prof)
        parsed = parse_lines(numbered)
        if any(prof.declared(c) is None and c not in types for c in parsed.columns):
            whole = parse_lines(number_lines(scan_text_lines(spark, path), lambda _name: prof))
            types = infer_undeclared(whole, prof)
        want = n - taken
        parsed.df = parsed.df.where(F.col("data_no") < F.lit(int(want)))
        rows = typed_rows(parsed, prof, inferred=types)
        frames.append(rows.withColumn("index", F.col("index") + F.lit(int(taken))))
        taken += min(numbered.data_rows, want)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.orderBy("index")
