"""Trip questions kept current over a stream of trip rows.

Trip rows arrive as Parquet files in a landing folder. The same grouped
plans as the batch questions run as stateful streaming aggregations with no
watermark, so no row is ever dropped for arriving late; the state holds one
entry per group (day, route), not per row, and the checkpoint makes a
restart continue with every row counted exactly once.

Day-keyed questions run in update mode: a micro-batch emits only the groups
whose totals changed, with their full current values. They are written beside
the older rows, in a partition of their own, and readers take each group's
newest row. A batch so never touches what earlier ones wrote: after a kill at
any point, repeating it gives the same result. From time to time the newest rows
are gathered in one partition, and those that they replace are dropped. The
single-row count runs in complete mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.plans import trips as q
from farebox.sinks.tables import create_empty_table, overwrite_partitions, replace_table, table_exists

GREEN_PICKUP = "lpep_pickup_datetime"
_VERSION, _KEYS = "result_version", "farebox.group_keys"


def read_trip_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 8,
                     name_glob: str = "*.parquet") -> DataFrame:
    """Trip rows of the Parquet files landing in ``landing``, as a stream."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", name_glob)
            .parquet(landing))


def run_complete(result: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                 query_name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate, replacing ``table`` with the full result per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table, batch_rows=None)

    writer = (result.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def write_changed_groups(changed: DataFrame, batch_id: int, table: str, keys: list[str], gather_after: int = 32) -> None:
    """Write the groups that a micro-batch changed; repeating a batch replaces its own rows only.

    Each batch has a partition with an even number, twice its id. Once the
    table has more than ``gather_after`` partitions, every group's newest row
    is also written to the next odd number. Partitions below the odd number
    before that are dropped, so readers that are at work keep their files.
    """
    spark = changed.sparkSession
    if not table_exists(spark, table):
        create_empty_table(changed.withColumn(_VERSION, F.lit(0).cast("long")), table, partition_by=[_VERSION], options={"partitionOverwriteMode": "dynamic"})
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_KEYS}' = '{','.join(keys)}')")
    overwrite_partitions(changed.withColumn(_VERSION, F.lit(2 * batch_id).cast("long")), table)

    versions = sorted(int(r.partition.split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    if len(versions) > gather_after:
        overwrite_partitions(read_result(spark, table).withColumn(_VERSION, F.lit(2 * batch_id + 1).cast("long")), table)
        gathered = max((v for v in versions if v % 2 and v < 2 * batch_id), default=0)
        for version in versions:
            if version < gathered:
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_VERSION} = {version})")


def run_update(result: DataFrame, table: str, keys: list[str], checkpoint: str,
               available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Run a day-keyed streaming aggregate, writing changed groups to ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changed_groups(batch, batch_id, table, keys)

    writer = (result.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_result(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """The current result table, columns in ``columns`` order when given.

    The stream writes the table from its own session, so the caller's
    session refreshes its cached file listing before reading. Where the table
    holds older rows of a group too, only the newest is read.
    """
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    if _VERSION in df.columns:
        keys = spark.sql(f"SHOW TBLPROPERTIES {table} ('{_KEYS}')").first()["value"].split(",")
        values = [c for c in df.columns if c not in (*keys, _VERSION)]
        df = df.groupBy(*keys).agg(F.max_by(F.struct(*values), _VERSION).alias("newest")).select(*keys, "newest.*")
    return df.select(*columns) if columns else df


def _zones(spark: SparkSession, zones_path: str) -> DataFrame:
    return spark.read.parquet(zones_path)


def short_trip_count_stream(trips: DataFrame, pickup_col: str = GREEN_PICKUP) -> DataFrame:
    return q.short_trip_count(trips, pickup_col)


def daily_max_distance_stream(trips: DataFrame, pickup_col: str = GREEN_PICKUP) -> DataFrame:
    return q.daily_max_distance_groups(trips, pickup_col)


def daily_route_revenue_stream(trips: DataFrame, zones: DataFrame, pickup_col: str = GREEN_PICKUP) -> DataFrame:
    return q.daily_route_revenue_groups(trips, zones, pickup_col)


def daily_route_tips_stream(trips: DataFrame, zones: DataFrame, pickup_col: str = GREEN_PICKUP,
                            pickup_label: str = q.TIPS_PICKUP_LABEL) -> DataFrame:
    return q.daily_route_tips_groups(trips, zones, pickup_col, pickup_label)


PLANS: dict[str, Callable[..., DataFrame]] = {
    "short_trip_count": short_trip_count_stream,
    "daily_max_distance": daily_max_distance_stream,
    "daily_route_revenue": daily_route_revenue_stream,
    "daily_route_tips": daily_route_tips_stream,
}
NEEDS_ZONES = {"daily_route_revenue", "daily_route_tips"}
# Group keys of the day-keyed questions (run in update mode).
DAY_KEYS: dict[str, list[str]] = {
    "daily_max_distance": ["pickup_day"],
    "daily_route_revenue": ["pickup_date", "pickup_loc", "dropoff_loc"],
    "daily_route_tips": ["pickup_date", "pickup_loc", "dropoff_loc"],
}
# Result columns of each question, in their order.
COLUMNS: dict[str, list[str]] = {
    "short_trip_count": ["count"],
    "daily_max_distance": ["pickup_day", "max_trip_distance"],
    "daily_route_revenue": ["pickup_date", "total_amount", "pickup_loc", "dropoff_loc"],
    "daily_route_tips": ["pickup_date", "total_amount", "total_tip_amount", "pickup_loc", "dropoff_loc"],
}


def start_trip_question(
    spark: SparkSession,
    question: str,
    landing: str,
    schema: T.StructType,
    table: str,
    checkpoint: str,
    zones_path: str | None = None,
    files_per_batch: int = 8,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping one trip question current in ``table``.

    ``question`` is one of ``short_trip_count``, ``daily_max_distance``,
    ``daily_route_revenue`` or ``daily_route_tips``; the route questions
    join the fixed zone table at ``zones_path``. ``state_partitions`` fixes
    how many partitions the aggregation state has (it cannot change after a
    checkpoint's first start); the query then runs in a session of its own,
    leaving the caller's settings alone.
    """
    session = spark
    if state_partitions:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    trips = read_trip_stream(session, landing, schema, files_per_batch)
    plan = PLANS[question]
    result = plan(trips, _zones(session, zones_path)) if question in NEEDS_ZONES else plan(trips)
    if question in DAY_KEYS:
        return run_update(result, table, DAY_KEYS[question], checkpoint, available_now)
    return run_complete(result, table, checkpoint, available_now)
