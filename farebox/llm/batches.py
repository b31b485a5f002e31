"""How many texts Python workers hold at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(rows: int = 1000) -> None:
    """Hand texts to Python at most ``rows`` at a time in this session, so that long ones fit in memory.

    A lower setting of the session's own stays.
    """
    spark = SparkSession.active()
    if not 0 < int(spark.conf.get(_SETTING)) <= rows:
        spark.conf.set(_SETTING, rows)
