"""Load Parquet files whose columns and types changed over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.nulls import nan_as_null

WIDENING = (T.LongType(), T.DoubleType(), T.StringType())


def widest_schema(schemas: Sequence[T.StructType]) -> T.StructType:
    """All columns in order of first appearance, each with the widest type that any schema gives it.

    Whole numbers widen to numbers, and both to text. Other types must agree.
    """
    types: dict[str, T.DataType] = {}
    for field in (field for schema in schemas for field in schema):
        known = types.setdefault(field.name, field.dataType)
        if known != field.dataType:
            if known not in WIDENING or field.dataType not in WIDENING:
                raise ValueError(f"column {field.name} is both {known.simpleString()} and {field.dataType.simpleString()}")
            types[field.name] = max(known, field.dataType, key=WIDENING.index)
    return T.StructType([T.StructField(name, dtype) for name, dtype in types.items()])


def load_drifted_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every row of all files, with ``source_file`` last; the order of ``paths`` changes no value.

    Columns bind by exact name; one that a file lacks is NULL in its rows. NaN
    is read as NULL. Only the files' footers are read to find the types, and
    files with one schema are read together.
    """
    by_schema: dict[str, tuple[T.StructType, list[str]]] = {}
    for path in sorted(paths, key=lambda p: p.rstrip("/").rsplit("/", 1)[-1]):
        schema = spark.read.parquet(path).schema
        by_schema.setdefault(schema.json(), (schema, []))[1].append(path)
    target = widest_schema([schema for schema, _ in by_schema.values()])
    loaded = None
    for schema, files in by_schema.values():
        own = {f.name: f for f in schema}
        # The file's name, or that of the folder that a job wrote in its place.
        name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+\.parquet)(/part-[^/]*)?$", 1)
        rows = nan_as_null(spark.read.schema(schema).parquet(*files).withColumn("source_file", name))
        rows = rows.select(*((F.col(f"`{f.name}`") if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in target), "source_file")
        loaded = rows if loaded is None else loaded.union(rows)
    return loaded
