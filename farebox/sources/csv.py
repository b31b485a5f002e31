"""CSV sources typed by schema profile.

A CSV load follows these rules:

* Columns bind by header name, in header order; a profile types the columns
  it names, the rest are kept and their type is inferred from the data.
* Null markers (:data:`farebox.functions.nulls.NULL_TOKENS`) become NULL in
  any column, quoted or not.
* Integer columns take whole numbers, also written ``1.0``; timestamps are
  ``YYYY-MM-DD HH:MM:SS`` wall-clock values. Any other value in a typed
  column, or a line with the wrong field count, fails the load.
* Blank lines are skipped, a trailing carriage return is no data, and
  ``index`` numbers the data rows 0 to n-1 in file order.

How it runs on Spark: files are scanned as text lines, so gzip files are one
task each and plain files split. Two monotonically increasing ids, one over
all lines and one over non-blank lines, give every line its position inside
its split. The lines are written once with these ids, as a later scan may
split the files differently. One aggregate with a row per split turns the
positions into exact line numbers and data-row indexes. Lines are never
shuffled or collected. Each line is parsed once with ``from_csv`` and each
value typed once with built-in expressions, written as SQL text so a wide
parse costs one JVM call per projection.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.nulls import NULL_TOKENS, null_if_token
from farebox.functions.scalar import TIMESTAMP_TEXT, parse_timestamp_ntz
from farebox.profiles import Profile, choose_profile
from farebox.session import stored

INTEGER_CHARACTERS = "0123456789+-"
NUMBER_CHARACTERS = INTEGER_CHARACTERS + ".eE"
INTEGER_TEXT = r"^[+-]?\d+(\.0*)?$"
QUOTED_FIELD = r'"[^"]*"'


class CsvLoadError(ValueError):
    """A CSV file that the profile's rules cannot load."""


@dataclass(frozen=True)
class HeaderGroup:
    """Files sharing one profile and one header."""

    gid: int
    profile: Profile
    columns: tuple[str, ...]


@dataclass
class NumberedLines:
    """Every line of a set of files with its position.

    ``lines`` has ``file_path``, ``file_name``, ``line_no`` (0-based line in
    the file), ``line`` (text without a trailing carriage return),
    ``data_no`` (0-based data row within the file, NULL for the header and
    blank lines), ``rows_before`` (data rows of the files before this one in
    file-name order) and ``gid`` (the file's header group).
    """

    scan: DataFrame  # file_path, file_name, block_start, line, _mid, _nb
    offsets: DataFrame  # one row per split
    file_groups: DataFrame  # file_path, gid, rows_before: one row per file
    groups: list[HeaderGroup]
    files: list[tuple[str, str, int]]  # (file_path, file_name, gid) in file-name order
    data_rows: int = 0  # data rows of all files together
    refused: dict[str, str] = field(default_factory=dict)  # file name and fault of headers that were refused

    @property
    def lines(self) -> DataFrame:
        return attach_positions(self.scan, self.offsets)


def attach_positions(scan: DataFrame, offsets: DataFrame, *extra: str) -> DataFrame:
    """Join split offsets to scanned lines: exact ``line_no`` and ``data_no``."""
    lines = scan.join(offsets, ["file_path", "block_start"], "inner")
    line_no = F.col("lines_before") + (F.col("_mid") - F.col("mid0"))
    nb_rank = F.col("nb_before") + (F.col("_nb") - F.col("nb0"))
    return lines.select(
        "file_path",
        "file_name",
        line_no.alias("line_no"),
        "line",
        F.when(line_no > 0, nb_rank - 1).alias("data_no"),
        "rows_before",
        "gid",
        *extra,
    )


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of text files with the file and split they come from."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("raw"),
    )


def join_quoted_lines(raw: DataFrame) -> DataFrame:
    """Records of CSV files whose quoted fields may hold line breaks.

    Takes and returns rows as :func:`scan_text_lines` does, one per record
    instead of one per line. A line begins a record if an even number of quotes
    comes before it in its file. That number is summed within each split of the
    file and over the splits before, so a record may cross from one split into
    the next ones; it then belongs to the split in which it begins. Only lines
    of records that span several are gathered, one record at a time.

    A file that ends within quotes raises :class:`CsvLoadError`.
    """
    quotes = F.length("raw") - F.length(F.replace("raw", F.lit('"')))
    lines = stored(raw.select("*", F.monotonically_increasing_id().alias("at"), (quotes % 2).alias("odd")), "csv-lines")
    in_split = Window.partitionBy("file_path", "block_start").orderBy("at")
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)

    open_at = lines.groupBy("file_path", "file_name", "block_start").agg((F.sum("odd") % 2).alias("odd"))
    unclosed = open_at.groupBy("file_name").agg(F.sum("odd").alias("odd")).filter("odd % 2 = 1").first()
    if unclosed:
        raise CsvLoadError(f"{unclosed.file_name}: a quoted field is not closed")
    open_at = open_at.select("file_path", "block_start", F.coalesce(F.sum("odd").over(earlier) % 2, F.lit(0)).alias("open"))

    def with_begin(columns: list[str]) -> DataFrame:
        """Lines with the place at which their record begins, NULL if that is in an earlier split."""
        before = F.coalesce(F.sum("odd").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        joined = lines.select(*columns).join(open_at, ["file_path", "block_start"])
        begins = joined.withColumn("begins", (F.col("open") + before) % 2 == 0)
        return begins.withColumn("begin", F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(in_split))

    last = with_begin(["file_path", "block_start", "at", "odd"]).groupBy("file_path", "block_start").agg(F.max("begin").alias("begin"))
    place = F.when(F.col("begin").isNotNull(), F.struct(F.col("block_start").alias("block"), F.col("begin").alias("at")))
    carried = last.select("file_path", "block_start", F.last(place, ignorenulls=True).over(earlier).alias("carried"))
    placed = with_begin(lines.columns).join(carried, ["file_path", "block_start"]).withColumn("record", F.coalesce(place, "carried"))

    alone = F.col("begins") & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block_start", "at", "raw")))
    joined = placed.filter(~alone).groupBy("file_path", "file_name", "record").agg(F.array_join(F.transform(parts, lambda p: p["raw"]), "\n").alias("raw"))
    records = placed.filter(alone).select("file_path", "file_name", "record", "raw").union(joined)
    return (
        records.select("file_path", "file_name", F.col("record.block").alias("block_start"), F.col("record.at").alias("at"), "raw")
        .repartition("file_path", "block_start").sortWithinPartitions("file_path", "block_start", "at").drop("at")
    )


def _parse_header(text: str) -> tuple[str, ...]:
    return tuple(next(csv.reader(io.StringIO(text))))


def number_lines(
    raw: DataFrame,
    profile_for: Callable[[str], Profile],
    header_fault: Callable[[tuple[str, ...]], str | None] | None = None,
) -> NumberedLines:
    """Number the lines of ``raw`` (from :func:`scan_text_lines`).

    ``profile_for`` maps a file name to its profile; files are grouped by
    profile and header. A file without a header on line 0 is an error. With
    ``header_fault``, which names what is wrong with a header's columns, such
    files and those with a fault are left out and listed as ``refused``.
    """
    spark = raw.sparkSession
    t = raw.select(
        "file_path",
        "file_name",
        "block_start",
        F.when(F.contains("raw", F.lit("\r")), F.regexp_replace("raw", "\r$", "")).otherwise(F.col("raw")).alias("line"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Counts only non-blank lines: the branch, and so the id's counter, is
    # evaluated for non-blank lines alone.
    t = t.withColumn("_nb", F.when(F.col("line") != "", F.monotonically_increasing_id()))
    # Spark may split the files differently in each scan, so the ids are made
    # once and kept; everything below reads the stored lines. One task reads a
    # whole gzip file, but many can parse its lines.
    t = stored(t, "csv-lines", row_group_mb=8)

    splits = t.groupBy("file_path", "file_name", "block_start").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.min("_mid").alias("mid0"),
        F.count("_nb").alias("n_nb"),
        F.min("_nb").alias("nb0"),
        F.min_by("line", "_mid").alias("first_line"),
    )
    return _with_offsets(spark, t, stored(splits, "csv-splits"), profile_for, header_fault)


OFFSET_SCHEMA = ("file_path string, block_start long, mid0 long, nb0 long, lines_before long, "
                 "nb_before long, gid int, rows_before long")


def _group_files(file_rows, profile_for: Callable[[str], Profile], header_fault=None):
    """Header groups and per-file offsets from one row per file in file-name order.

    Each row has ``file_path``, ``file_name``, ``n_nb`` (non-blank lines) and
    ``header`` (line 0).
    """
    groups: dict[tuple[str, tuple[str, ...]], HeaderGroup] = {}
    files: list[tuple[str, str, int]] = []
    per_file: dict[str, tuple[int, int]] = {}
    refused: dict[str, str] = {}
    rows_before = 0
    for r in file_rows:
        if not r["header"] and not header_fault:
            raise CsvLoadError(f"{r['file_name']}: no header on line 0")
        cols = _parse_header(r["header"]) if r["header"] else ()
        fault = header_fault and (header_fault(cols) if cols else "no_header")
        if fault:
            refused[r["file_name"]] = fault
            continue
        profile = profile_for(r["file_name"])
        key = (profile.name, cols)
        if key not in groups:
            groups[key] = HeaderGroup(len(groups), profile, cols)
        gid = groups[key].gid
        files.append((r["file_path"], r["file_name"], gid))
        per_file[r["file_path"]] = (gid, rows_before)
        rows_before += r["n_nb"] - 1
    return sorted(groups.values(), key=lambda g: g.gid), files, per_file, rows_before, refused


def _with_offsets(spark: SparkSession, t: DataFrame, splits: DataFrame, profile_for, header_fault) -> NumberedLines:
    """Place each split in its file: prefix sums run as windows per file."""
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "*",
        F.coalesce(F.sum("n_all").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("n_nb").over(earlier), F.lit(0)).alias("nb_before"),
    )
    per_file = splits.groupBy("file_path", "file_name").agg(
        F.sum("n_nb").alias("n_nb"),
        F.min_by("first_line", "block_start").alias("header"),
    )
    # One row per input file, the same listing Spark keeps on the driver.
    file_rows = sorted((r.asDict() for r in per_file.collect()), key=lambda r: (r["file_name"], r["file_path"]))
    groups, files, per_file_info, data_rows, refused = _group_files(file_rows, profile_for, header_fault)
    # Both are stored, so that Spark knows their sizes before it joins them to the
    # lines: it overrates an unfinished join, and would shuffle every line for it.
    file_df = stored(spark.createDataFrame(
        [(p, gid, before) for p, (gid, before) in per_file_info.items()],
        "file_path string, gid int, rows_before long").coalesce(1), "csv-files")
    offsets = stored(splits.join(file_df, "file_path").select(
        "file_path", "block_start", "mid0", "nb0", "lines_before", "nb_before", "gid", "rows_before"
    ), "csv-offsets")
    return NumberedLines(t, offsets, file_df, groups, files, data_rows, refused)


def _kind(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.LongType):
        return "integer"
    if isinstance(dtype, T.DoubleType):
        return "number"
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return None


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS_SQL = ", ".join(sql_string(t) for t in NULL_TOKENS)


def _null_if_token_sql(expr: str) -> str:
    return f"CASE WHEN NOT ({expr} IN ({_TOKENS_SQL})) THEN {expr} END"


def typed_sql(col: str, kind: str) -> str:
    """SQL text of :func:`typed_value` for a column name (same rules)."""
    if kind == "integer":
        whole = f"try_cast(regexp_extract({col}, {sql_string(r'^([+-]?\d+)')}, 1) AS BIGINT)"
        return (f"coalesce(CASE WHEN translate({col}, '{INTEGER_CHARACTERS}', '') = '' THEN try_cast({col} AS BIGINT) END, "
                f"CASE WHEN {col} RLIKE {sql_string(INTEGER_TEXT)} THEN {whole} END)")
    if kind == "number":
        return f"CASE WHEN translate({col}, '{NUMBER_CHARACTERS}', '') = '' THEN try_cast({col} AS DOUBLE) END"
    if kind == "timestamp":
        return f"CASE WHEN {col} RLIKE {sql_string(TIMESTAMP_TEXT)} THEN try_cast({col} AS TIMESTAMP_NTZ) END"
    return col


# Number of comma-separated fields of ``line``, commas inside quotes not
# counted: lines without a quote count commas with a plain replace; quoted
# spans (a doubled quote splits into two spans, which changes nothing) are
# cut out first otherwise.
FIELD_COUNT_SQL = (
    "CASE WHEN contains(line, '\"') "
    f"THEN length(regexp_replace(line, {sql_string(QUOTED_FIELD)}, '')) "
    f"- length(replace(regexp_replace(line, {sql_string(QUOTED_FIELD)}, ''), ',', '')) "
    "ELSE length(line) - length(replace(line, ',', '')) END + 1"
)


def typed_value(v: Column, kind: str) -> Column:
    """``v`` typed as ``kind``, or NULL when it is not valid for it.

    ``try_cast`` does the work on texts of the allowed characters alone, as it
    would also take blanks around a value, hexadecimal numbers and type
    suffixes. The regular expression only runs for integers such as ``1.0``.
    """
    if kind == "integer":
        whole = F.regexp_extract(v, r"^([+-]?\d+)", 1).try_cast("long")
        plain = F.translate(v, INTEGER_CHARACTERS, "") == ""
        return F.coalesce(F.when(plain, v.try_cast("long")), F.when(v.rlike(INTEGER_TEXT), whole))
    if kind == "number":
        return F.when(F.translate(v, NUMBER_CHARACTERS, "") == "", v.try_cast("double"))
    if kind == "timestamp":
        return parse_timestamp_ntz(v)
    return v


def _kind_of_type(dtype: T.DataType) -> str:
    return _kind(dtype) or "string"


@dataclass
class ParsedLines:
    """Data lines split into header-named text fields, with their first problem."""

    df: DataFrame  # file_path, file_name, line_no, line, data_no, rows_before, gid, problem, column_name, _v<i>, _y<i>
    columns: list[str]  # output column names, in header order of first appearance
    groups: list[HeaderGroup]
    files: list[tuple[str, str, int]]
    typed: dict[str, T.DataType]  # declared columns with a typed ``_y<i>`` value

    def value(self, name: str) -> Column:
        """The column's text, null markers read as NULL."""
        return F.col(f"_v{self.columns.index(name)}")

    def typed_value(self, name: str) -> Column:
        """The declared column typed by its profile (NULL when invalid)."""
        return F.col(f"_y{self.columns.index(name)}")


def parse_lines(numbered: NumberedLines) -> ParsedLines:
    """Split the data lines into fields by header, type them and find each
    line's first problem.

    The problem is ``field_count`` when the line's field count differs from
    its header's; else ``integer``, ``number`` or ``timestamp`` for the first
    declared column, in header order, whose value is neither a null marker
    nor valid for its type. Undeclared and string columns never fail.

    Fields are parsed and typed by position on the scan side, before the
    positions are joined, and the outcome of every header group is computed
    there too; after the join only small ``CASE gid`` choices remain. This
    keeps filters on the result from dragging the parse into the join
    condition, and types every value once.
    """
    groups = numbered.groups
    width = max(len(g.columns) for g in groups)
    schema = ", ".join(f"`_c{i}` STRING" for i in range(width))

    columns: list[str] = []
    for g in groups:
        for c in g.columns:
            if c not in columns:
                columns.append(c)

    # The projections are written as SQL text: one call builds each of them,
    # however many columns and header groups there are.
    scan_cols = ["file_path", "file_name", "block_start", "line", "_mid", "_nb"]
    options = "map('escape', '\"', 'mode', 'PERMISSIVE', 'multiLine', 'true', 'lineSep', '\\n')"
    t = numbered.scan.selectExpr(
        *scan_cols,
        f"from_csv(line, {sql_string(schema)}, {options}) AS _p",
        f"{FIELD_COUNT_SQL} AS _fc",
    )
    fields = [f"_f{j}" for j in range(width)]
    t = t.selectExpr(*scan_cols, "_fc", *[f"{_null_if_token_sql(f'_p._c{j}')} AS {fields[j]}" for j in range(width)])

    # One typed value per (position, kind) that some group declares.
    typed_at: dict[tuple[int, str], str] = {}
    needed_by: dict[tuple[int, str], list[int]] = {}
    for g in groups:
        for pos, name in enumerate(g.columns):
            dtype = g.profile.declared(name)
            kind = _kind(dtype) if dtype is not None else None
            if kind:
                typed_at.setdefault((pos, kind), f"_t{len(typed_at)}")
                needed_by.setdefault((pos, kind), []).append(g.gid)

    # With several header groups, each line is typed only for its own group.
    gated = len(groups) > 1
    if gated:
        t = t.join(numbered.file_groups.select("file_path", F.col("gid").alias("_sgid")), "file_path")

    def typed_for(pos: int, kind: str) -> str:
        value = typed_sql(fields[pos], kind)
        gids = needed_by[(pos, kind)]
        if gated and len(gids) < len(groups):
            return f"CASE WHEN _sgid IN ({', '.join(map(str, gids))}) THEN {value} END"
        return value

    typed_cols = [f"{typed_for(pos, kind)} AS {name}" for (pos, kind), name in typed_at.items()]
    t = t.selectExpr(*scan_cols, "_fc", *fields, *(["_sgid"] if gated else []), *typed_cols)

    outcomes = []
    for g in groups:
        problem_whens = [f"WHEN _fc <> {len(g.columns)} THEN 'field_count'"]
        column_whens = [f"WHEN _fc <> {len(g.columns)} THEN CAST(NULL AS STRING)"]
        for pos, name in enumerate(g.columns):
            dtype = g.profile.declared(name)
            kind = _kind(dtype) if dtype is not None else None
            if kind is None:
                continue
            bad = f"{fields[pos]} IS NOT NULL AND {typed_at[(pos, kind)]} IS NULL"
            problem_whens.append(f"WHEN {bad} THEN '{kind}'")
            column_whens.append(f"WHEN {bad} THEN {sql_string(name)}")
        g_problem = f"CASE {' '.join(problem_whens)} END"
        g_column = f"CASE {' '.join(column_whens)} END"
        if gated:
            g_problem = f"CASE WHEN _sgid = {g.gid} THEN {g_problem} END"
            g_column = f"CASE WHEN _sgid = {g.gid} THEN {g_column} END"
        outcomes += [f"{g_problem} AS _problem{g.gid}", f"{g_column} AS _column{g.gid}"]
    typed_names = list(typed_at.values())
    t = t.selectExpr(*scan_cols, *fields, *typed_names, *outcomes)

    extra = fields + typed_names + [f"_problem{g.gid}" for g in groups] + [f"_column{g.gid}" for g in groups]
    df = attach_positions(t, numbered.offsets, *extra).where(F.col("data_no").isNotNull())

    def pick_sql(pick) -> str:
        whens = [f"WHEN gid = {g.gid} THEN {pick(g)}" for g in groups if pick(g) is not None]
        return f"CASE {' '.join(whens)} END" if whens else "CAST(NULL AS STRING)"

    values = [
        f"{pick_sql(lambda g, n=name: fields[g.columns.index(n)] if n in g.columns else None)} AS _v{i}"
        for i, name in enumerate(columns)
    ]
    # A declared column gets one typed value when every group declares it alike.
    typed: dict[str, T.DataType] = {}
    typed_values = []
    for i, name in enumerate(columns):
        decl = {g.profile.declared(name) for g in groups if name in g.columns}
        if len(decl) != 1 or None in decl:
            continue
        dtype = decl.pop()
        kind = _kind(dtype)
        if kind is None:
            continue
        typed[name] = dtype
        typed_values.append(f"{pick_sql(lambda g, n=name, k=kind: typed_at[(g.columns.index(n), k)] if n in g.columns else None)} AS _y{i}")
    # Problem and column are always chosen through the join-side group id: a
    # filter on them then stays above the join and reads the computed
    # column, instead of being pushed into the scan with the parse inlined.
    problem = f"{pick_sql(lambda g: f'_problem{g.gid}')} AS problem"
    column_name = f"{pick_sql(lambda g: f'_column{g.gid}')} AS column_name"
    base = ["file_path", "file_name", "line_no", "line", "data_no", "rows_before", "gid"]
    df = df.selectExpr(*base, *values, *typed_values, problem, column_name)
    return ParsedLines(df, columns, groups, numbered.files, typed)


def infer_undeclared(parsed: ParsedLines, profile: Profile) -> dict[str, T.DataType]:
    """Types of the columns the profile does not name, from one aggregate.

    bigint when every non-NULL value is a whole number written without a
    point, double when every value is a number or none is non-NULL, else
    string.
    """
    undeclared = [c for c in parsed.columns if profile.declared(c) is None]
    if not undeclared:
        return {}
    aggs = []
    for i, c in enumerate(undeclared):
        v = parsed.value(c)
        whole = (F.translate(v, "0123456789+-", "") == F.lit("")) & v.try_cast("long").isNotNull()
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.bool_and(v.isNull() | whole).alias(f"w{i}"),
            F.bool_and(v.isNull() | typed_value(v, "number").isNotNull()).alias(f"d{i}"),
        ]
    row = parsed.df.agg(*aggs).collect()[0]
    out: dict[str, T.DataType] = {}
    for i, c in enumerate(undeclared):
        n, whole, number = row[f"n{i}"], row[f"w{i}"], row[f"d{i}"]
        if n and whole:
            out[c] = T.LongType()
        elif n == 0 or number:
            out[c] = T.DoubleType()
        else:
            out[c] = T.StringType()
    return out


def guard_problems(value: Column) -> Column:
    """``value``, raising an error inside the job for a line with a problem.

    Put on a column every load writes (the row index) rather than in a
    filter, so the optimizer neither drops it nor moves it into a join.
    """
    msg = F.concat(
        F.lit("bad CSV line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(": "), F.col("problem"), F.lit(" "), F.coalesce(F.col("column_name"), F.lit("")),
    )
    return F.when(F.col("problem").isNull(), value).otherwise(F.raise_error(msg).cast("long"))


def typed_rows(
    parsed: ParsedLines,
    profile: Profile,
    index_scope: str = "all",
    with_source_file: bool = False,
    on_problem: str = "fail",
    inferred: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """The typed data rows of ``parsed``, read with one ``profile``.

    ``index_scope`` ``all`` numbers rows across the files in file-name order,
    ``file`` restarts at 0 in each file. ``on_problem`` ``fail`` raises at
    the first bad line while the rows are computed, ``check`` first runs one
    pass over the input and raises :class:`CsvLoadError` before any row is
    produced, ``skip`` leaves bad lines out (see
    :func:`farebox.jobs.validate.find_bad_lines` to list them). ``inferred``
    gives the types of undeclared columns when they are already known.
    """
    missing = [c for c in profile.timestamps if c not in parsed.columns]
    if missing:
        raise CsvLoadError(f"timestamp columns {missing} are not in the header")
    if on_problem == "check":
        bad = first_problem(parsed)
        if bad is not None:
            raise CsvLoadError(f"bad CSV line {bad.file_name}:{bad.line_no}: {bad.problem} {bad.column_name or ''}")
        on_problem = "fail"
    if inferred is None:
        inferred = infer_undeclared(parsed, profile)
    df = parsed.df
    if on_problem == "skip":
        df = df.where(F.col("problem").isNull())
    elif on_problem != "fail":
        raise ValueError("on_problem must be 'fail', 'check' or 'skip'")
    if index_scope == "all":
        index = F.col("rows_before") + F.col("data_no")
    elif index_scope == "file":
        index = F.col("data_no")
    else:
        raise ValueError("index_scope must be 'all' or 'file'")
    cols = []
    if with_source_file:
        cols.append(F.col("file_name").alias("source_file"))
    if on_problem == "fail":
        index = guard_problems(index)
    cols.append(index.alias("index"))
    for name in parsed.columns:
        if name in parsed.typed:
            cols.append(parsed.typed_value(name).alias(name))
        elif profile.declared(name) is not None:
            cols.append(parsed.value(name).alias(name))
        else:
            cols.append(typed_value(parsed.value(name), _kind_of_type(inferred[name])).alias(name))
    return df.select(*cols)


def first_problem(parsed: ParsedLines):
    """The first bad data line (file order) as a Row, or None when all load.

    One aggregate over the parsed lines; no rows are written or collected.
    """
    bad = F.when(F.col("problem").isNotNull(), F.struct("file_name", "line_no", "problem", "column_name"))
    order = F.when(F.col("problem").isNotNull(), F.struct("file_name", "line_no"))
    return parsed.df.agg(F.min_by(bad, order).alias("first")).collect()[0]["first"]


def read_typed_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    profile: str | Profile | None = None,
    is_zones: bool = False,
    index_scope: str = "all",
    with_source_file: bool = False,
    on_problem: str = "fail",
    multiline: bool = False,
) -> DataFrame:
    """Read headed CSV files, plain or gzip, typed by a schema profile.

    All files read together count as one CSV file in file-name order, each
    repeating the header on line 0. Without ``profile`` it is chosen from the
    first path: the zones flag, else ``green`` in the lower-cased path, else
    yellow. Output: ``index`` and the header's columns, typed.

    With ``multiline`` quoted fields may hold line breaks, which are kept; line
    numbers in errors then count records. Without it such a field is an error,
    and lines are never shuffled.
    """
    first = paths if isinstance(paths, str) else paths[0]
    prof = choose_profile(first, is_zones=is_zones, profile=profile)
    raw = scan_text_lines(spark, paths)
    numbered = number_lines(join_quoted_lines(raw) if multiline else raw, lambda _name: prof)
    parsed = parse_lines(numbered)
    return typed_rows(parsed, prof, index_scope=index_scope, with_source_file=with_source_file,
                      on_problem=on_problem)


def is_parquet_path(path: str) -> bool:
    """A ``.parquet`` suffix in any letter case selects the Parquet path."""
    return path.rstrip("/").lower().endswith(".parquet")


def trip_month_path(base: str, year: int = 2021, month: int = 1, kind: str = "yellow") -> str:
    """All files of one month's trip delivery below ``base``: the monthly
    file and its shards, ``<kind>_tripdata_<year>-<MM>*``."""
    return f"{base.rstrip('/')}/{kind}_tripdata_{int(year)}-{int(month):02d}*"


def read_trip_month(spark: SparkSession, base: str, year: int = 2021, month: int = 1,
                    kind: str = "yellow") -> DataFrame:
    """One month of trip CSV files below ``base``, typed by the kind's profile."""
    return read_typed_csv(spark, trip_month_path(base, year, month, kind))


def read_source(spark: SparkSession, path: str, is_zones: bool = False,
                profile: str | Profile | None = None, multiline: bool = False) -> DataFrame:
    """Read any supported file: Parquet as it is, else typed CSV.

    Parquet keeps the file's names, order and types with NaN read as NULL and
    no index; CSV is typed by the profile chosen from the path and flag.
    """
    if is_parquet_path(path):
        from farebox.functions.nulls import nan_as_null

        return nan_as_null(spark.read.parquet(path))
    return read_typed_csv(spark, path, profile=profile, is_zones=is_zones, multiline=multiline)


def apply_profile(df: DataFrame, profile: Profile) -> DataFrame:
    """Type the text columns a profile names, keeping every other column as is.

    Null markers become NULL first; a value that is not valid for its declared
    type raises an error inside the job (the same rules as a CSV load).
    """
    cols = []
    for name in df.columns:
        dtype = profile.declared(name)
        kind = _kind(dtype) if dtype is not None else None
        c = F.col(f"`{name}`")
        if kind is None:
            cols.append(null_if_token(c).alias(name) if dtype is not None else c)
            continue
        v = null_if_token(c)
        typed = typed_value(v, kind)
        msg = F.concat(F.lit(f"{kind} {name}: "), v)
        cols.append(F.when(v.isNotNull() & typed.isNull(), F.raise_error(msg).cast(dtype)).otherwise(typed)
                    .alias(name))
    return df.select(*cols)


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text columns into wall-clock ``timestamp_ntz``.

    Null markers become NULL; any other text that is not a real date and time
    raises an error inside the job.
    """
    names = set(columns)
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in names:
            v = null_if_token(c)
            ts = parse_timestamp_ntz(v)
            bad = F.raise_error(F.concat(F.lit(f"timestamp {name}: "), v)).cast("timestamp_ntz")
            c = F.when(v.isNotNull() & ts.isNull(), bad).otherwise(ts).alias(name)
        out.append(c)
    return df.select(*out)
