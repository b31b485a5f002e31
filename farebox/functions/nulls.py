"""NULL handling shared by every loader and query.

CSV files mark missing values with a set of text tokens, and float columns
can hold NaN; the tables store both as SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The texts read as NULL in any CSV column, quoted or not: the empty string
# and these eighteen markers, matched exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


_TOKEN_COLUMNS: dict[tuple[int, tuple[str, ...]], list[Column]] = {}


def _token_columns(tokens: tuple[str, ...]) -> list[Column]:
    """Literal columns for the tokens, made once per Spark context and reused.

    Building a plan with many columns would otherwise create the same
    literals again for every column, one JVM round trip each.
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), tokens)
    if key not in _TOKEN_COLUMNS:
        _TOKEN_COLUMNS[key] = [F.lit(t) for t in tokens]
    return _TOKEN_COLUMNS[key]


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The text, or NULL when it is one of the null tokens (exact match)."""
    return F.when(~c.isin(*_token_columns(tokens)), c)


def nan_to_null(c: Column) -> Column:
    """The double, or NULL when it is NaN."""
    return F.nanvl(c, F.lit(None).cast("double"))


def normalize_nulls(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn null tokens in string columns and NaN in float columns into NULL,
    keeping every column's name, order and type."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = null_if_token(c, tokens)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        else:
            cols.append(c)
            continue
        cols.append(c.alias(f.name))
    return df.select(*cols)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float column and leave the rest alone."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType)).alias(f.name)
        cols.append(c)
    return df.select(*cols)
