"""External SQL database sink over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farebox.sinks.tables import DEFAULT_BATCH_ROWS


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def as_nullable(df: DataFrame) -> DataFrame:
    """The same rows with every column nullable.

    Spark creates ``NOT NULL`` database columns for non-nullable fields, which
    would break a later append of rows lacking a column. A union with an
    empty all-nullable frame widens the flags without leaving the JVM.
    """
    if all(f.nullable for f in df.schema.fields):
        return df
    empty = df.sparkSession.createDataFrame([], _nullable(df.schema))
    return empty.unionByName(df)


def write_jdbc(
    df: DataFrame,
    url: str,
    name: str,
    mode: str = "replace",
    batch_rows: int = DEFAULT_BATCH_ROWS,
    properties: Mapping[str, str] | None = None,
    max_connections: int | None = None,
) -> None:
    """Replace or append a database table over JDBC in batches of ``batch_rows``.

    The connection (``url`` plus ``user``, ``password`` and driver in
    ``properties``) comes from the caller; there are no built-in defaults.
    Every column is created nullable. ``max_connections`` caps the number of
    parallel writers the database sees.
    """
    writer = as_nullable(df).write.option("batchsize", int(batch_rows))
    if max_connections:
        writer = writer.option("numPartitions", int(max_connections))
    if mode == "replace":
        writer = writer.mode("overwrite")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    writer.jdbc(url, name, properties=dict(properties or {}))
