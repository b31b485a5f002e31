"""Catalog table sinks: replace and append.

Tables are Parquet catalog tables. A replace writes a staging table first
and swaps it in only after the write job has committed, so a load that
fails midway leaves the previous table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import small_methods
from farebox.sinks.parquet import unsorted_partitions

DEFAULT_BATCH_ROWS = 100_000


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (".".join(parts[:-1]) or None, parts[-1])


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _rename(spark: SparkSession, name: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(to)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def replace_table(
    df: DataFrame,
    name: str,
    batch_rows: int | None = DEFAULT_BATCH_ROWS,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Replace table ``name`` with the rows of ``df``, schema taken from ``df``.

    The rows go to a staging table ``<name>__staging_<id>`` in the same
    database. Only after that write commits is the old table set aside as
    ``<name>__old_<id>``, the staging table renamed, and the old table dropped
    last. A failure before that drops the staging table, gives the old table
    its name back and re-raises. ``batch_rows`` caps the rows per
    written file, the unit of each write batch.
    """
    spark = df.sparkSession
    db, bare = _split(name)
    run = uuid.uuid4().hex[:12]
    staging, old = (".".join(filter(None, [db, f"{bare}__{use}_{run}"])) for use in ("staging", "old"))
    replaces = False
    writer = df.write.format("parquet").mode("errorifexists")
    if batch_rows:
        writer = writer.option("maxRecordsPerFile", int(batch_rows))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(staging)
        if table_exists(spark, name):
            _rename(spark, name, old)
            replaces = True
        _rename(spark, staging, name)
    except BaseException:
        if replaces:
            _rename(spark, old, name)
        spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
        raise
    if replaces:
        spark.sql(f"DROP TABLE {_quote(old)}")
    # The new table lives where the old one did; drop cached file listings.
    spark.catalog.refreshTable(name)


def create_empty_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                       options: dict[str, str] | None = None) -> None:
    """Create table ``name`` with ``df``'s schema and no rows, unless it exists."""
    spark = df.sparkSession
    if table_exists(spark, name):
        return
    writer = df.limit(0).write.format("parquet")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def align_to_table(df: DataFrame, name: str) -> DataFrame:
    """Arrange ``df``'s columns by name into the table's order.

    A table column the input lacks becomes NULL of the table's type; an input
    column the table lacks is an error, as appending it would change the
    table's schema.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    have = {c.lower(): c for c in df.columns}
    wanted = {f.name.lower() for f in target.fields}
    extra = [c for c in df.columns if c.lower() not in wanted]
    if extra:
        raise ValueError(f"columns {extra} are not in table {name}")
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        c = F.col(f"`{src}`").cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def append_table(df: DataFrame, name: str, batch_rows: int | None = DEFAULT_BATCH_ROWS) -> None:
    """Append rows to table ``name`` by column name, creating it when missing.

    Nothing is deduplicated: appending the same rows twice stores them twice.
    """
    spark = df.sparkSession
    writer_df = align_to_table(df, name) if table_exists(spark, name) else df
    writer = writer_df.write.format("parquet").mode("append")
    if batch_rows:
        writer = writer.option("maxRecordsPerFile", int(batch_rows))
    writer.saveAsTable(name)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace exactly the partitions of table ``name`` that ``df`` has rows for.

    The table must have been created with ``partitionOverwriteMode=dynamic``
    among its options (see :func:`create_empty_table`); other partitions are
    left untouched, so rewriting a partition is idempotent.
    """
    with unsorted_partitions(df.sparkSession), small_methods(df.sparkSession):
        align_to_table(df, name).write.mode("overwrite").insertInto(name)
