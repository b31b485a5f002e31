"""Loaded tables, from the catalog or from an external SQL database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str, jdbc: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a loaded table.

    ``jdbc`` holds the connection the caller supplies (``url`` and any driver
    properties such as ``user`` and ``password``); timestamps without a time
    zone come back as ``timestamp_ntz``. Without it the catalog table is read.
    """
    if jdbc is None:
        return spark.table(name)
    props = dict(jdbc)
    url = props.pop("url")
    return spark.read.option("preferTimestampNTZ", True).jdbc(url, name, properties=props)
