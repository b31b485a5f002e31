"""Reference SQL for the trip questions, for checking the DataFrame plans.

Each constant is plain SQL over views named after the tables
(``green_trips``, ``yellow_trips``, ``taxi_zones``). It is written for
DuckDB and states the answers independently of the Spark plans: NaN is
read as NULL, zone texts go through the CSV null tokens, labels join
``Borough | Zone`` with NULL read as empty, and money is summed as
``DECIMAL(18,2)``, which is exact in cents.
"""

from __future__ import annotations

from farebox.functions.nulls import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

ZONE_LABELS_SQL = f"""
SELECT LocationID,
       concat(coalesce(CASE WHEN Borough IN ({_TOKENS}) THEN NULL ELSE Borough END, ''),
              ' | ',
              coalesce(CASE WHEN Zone IN ({_TOKENS}) THEN NULL ELSE Zone END, '')) AS label
FROM taxi_zones
"""


def is_nan(c: str) -> str:
    """NaN test by the value's text: DuckDB's ``isnan`` misses some NaN encodings."""
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _nan(c: str) -> str:
    return f"CASE WHEN {is_nan(c)} THEN NULL ELSE {c} END"


def _money(c: str) -> str:
    # TRY_CAST because DuckDB may evaluate the cast before the NaN guard.
    return f"CAST(SUM(CASE WHEN {is_nan(c)} THEN NULL ELSE TRY_CAST({c} AS DECIMAL(18,2)) END) AS DOUBLE)"


def _short_trip_count(table: str, ts: str) -> str:
    return f"""
SELECT COUNT(*) AS count
FROM {table}
WHERE trip_distance <= 1 AND NOT {is_nan('trip_distance')}
  AND {ts} >= TIMESTAMP '2025-11-01 00:00:00' AND {ts} < TIMESTAMP '2025-12-01 00:00:00'
"""


def _daily_max_distance(table: str, ts: str) -> str:
    return f"""
SELECT CAST({ts} AS DATE) AS pickup_day, MAX(trip_distance) AS max_trip_distance
FROM {table}
WHERE trip_distance < 100 AND NOT {is_nan('trip_distance')}
GROUP BY 1
ORDER BY max_trip_distance DESC NULLS FIRST
"""


def _daily_route_revenue(table: str, ts: str) -> str:
    return f"""
WITH z AS ({ZONE_LABELS_SQL})
SELECT CAST(t.{ts} AS DATE) AS pickup_date,
       {_money('t.total_amount')} AS total_amount,
       zpu.label AS pickup_loc,
       zdo.label AS dropoff_loc
FROM {table} t
JOIN z zpu ON t.PULocationID = zpu.LocationID
JOIN z zdo ON t.DOLocationID = zdo.LocationID
GROUP BY 1, 3, 4
ORDER BY total_amount DESC NULLS FIRST
"""


def _daily_route_tips(table: str, ts: str, label: str) -> str:
    return f"""
WITH z AS ({ZONE_LABELS_SQL})
SELECT CAST(t.{ts} AS DATE) AS pickup_date,
       {_money('t.total_amount')} AS total_amount,
       {_money('t.tip_amount')} AS total_tip_amount,
       zpu.label AS pickup_loc,
       zdo.label AS dropoff_loc
FROM {table} t
JOIN z zpu ON t.PULocationID = zpu.LocationID
JOIN z zdo ON t.DOLocationID = zdo.LocationID
WHERE zpu.label = '{label}'
  AND CAST(t.{ts} AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-12-01'
GROUP BY 1, 4, 5
ORDER BY total_tip_amount DESC NULLS FIRST
"""


def _top_pickup_zone_on_day(table: str, ts: str) -> str:
    return f"""
WITH z AS ({ZONE_LABELS_SQL}),
s AS (
  SELECT zpu.label AS pickup_loc, {_money('t.total_amount')} AS total_amount
  FROM {table} t JOIN z zpu ON t.PULocationID = zpu.LocationID
  WHERE CAST(t.{ts} AS DATE) = DATE '2025-11-18'
  GROUP BY 1
)
SELECT pickup_loc, total_amount FROM s
WHERE total_amount = (SELECT MAX(total_amount) FROM s)
"""


def _largest_tip_dropoff_zone(table: str, ts: str, label: str) -> str:
    return f"""
WITH z AS ({ZONE_LABELS_SQL}),
m AS (
  SELECT zdo.label AS dropoff_loc, MAX({_nan('t.tip_amount')}) AS max_tip_amount
  FROM {table} t
  JOIN z zpu ON t.PULocationID = zpu.LocationID
  JOIN z zdo ON t.DOLocationID = zdo.LocationID
  WHERE zpu.label = '{label}'
    AND t.{ts} >= TIMESTAMP '2025-11-01 00:00:00' AND t.{ts} < TIMESTAMP '2025-12-01 00:00:00'
  GROUP BY 1
)
SELECT dropoff_loc, max_tip_amount FROM m
WHERE max_tip_amount = (SELECT MAX(max_tip_amount) FROM m)
"""


GREEN_TIPS_LABEL = "Northbank | Kestrel Heights North"
YELLOW_TIPS_LABEL = "Eastmere | Vell Airport"

SHORT_TRIP_COUNT_SQL = _short_trip_count("green_trips", "lpep_pickup_datetime")
DAILY_MAX_DISTANCE_SQL = _daily_max_distance("green_trips", "lpep_pickup_datetime")
DAILY_ROUTE_REVENUE_SQL = _daily_route_revenue("green_trips", "lpep_pickup_datetime")
DAILY_ROUTE_TIPS_SQL = _daily_route_tips("green_trips", "lpep_pickup_datetime", GREEN_TIPS_LABEL)
TOP_PICKUP_ZONE_ON_DAY_SQL = _top_pickup_zone_on_day("green_trips", "lpep_pickup_datetime")
LARGEST_TIP_DROPOFF_ZONE_SQL = _largest_tip_dropoff_zone("green_trips", "lpep_pickup_datetime", GREEN_TIPS_LABEL)

YELLOW_SHORT_TRIP_COUNT_SQL = _short_trip_count("yellow_trips", "tpep_pickup_datetime")
YELLOW_DAILY_MAX_DISTANCE_SQL = _daily_max_distance("yellow_trips", "tpep_pickup_datetime")
YELLOW_DAILY_ROUTE_REVENUE_SQL = _daily_route_revenue("yellow_trips", "tpep_pickup_datetime")
YELLOW_DAILY_ROUTE_TIPS_SQL = _daily_route_tips("yellow_trips", "tpep_pickup_datetime", YELLOW_TIPS_LABEL)
YELLOW_TOP_PICKUP_ZONE_ON_DAY_SQL = _top_pickup_zone_on_day("yellow_trips", "tpep_pickup_datetime")
YELLOW_LARGEST_TIP_DROPOFF_ZONE_SQL = _largest_tip_dropoff_zone(
    "yellow_trips", "tpep_pickup_datetime", YELLOW_TIPS_LABEL
)

PICKUP_ZONE_DAILY_REVENUE_SQL = f"""
WITH z AS ({ZONE_LABELS_SQL})
SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date,
       zpu.label AS pickup_loc,
       {_money('t.total_amount')} AS total_amount
FROM green_trips t
JOIN z zpu ON t.PULocationID = zpu.LocationID
GROUP BY 1, 2
ORDER BY total_amount DESC NULLS FIRST
"""

MONTHLY_SHORT_TRIP_COUNTS_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS count
FROM yellow_trips
WHERE trip_distance <= 1 AND NOT {is_nan('trip_distance')}
GROUP BY 1
"""

_GREEN_COLUMNS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "trip_type", "congestion_surcharge", "source_file",
)
_GREEN_DOUBLES = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                  "improvement_surcharge", "total_amount", "congestion_surcharge")

ENRICH_TRIPS_WITH_ZONES_SQL = f"""
WITH z AS ({ZONE_LABELS_SQL})
SELECT {", ".join(f"{_nan('t.' + c)} AS {c}" if c in _GREEN_DOUBLES else "t." + c for c in _GREEN_COLUMNS)},
       CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date,
       zpu.label AS pickup_loc,
       zdo.label AS dropoff_loc
FROM green_trips t
JOIN z zpu ON t.PULocationID = zpu.LocationID
JOIN z zdo ON t.DOLocationID = zdo.LocationID
"""

def _trip_file_quality(table: str, pickup: str, dropoff: str) -> str:
    return f"""
WITH g AS (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL),
f AS (
  SELECT g.*,
         CAST(regexp_extract(source_file, '_tripdata_(\\d{{4}}-\\d{{2}})', 1) || '-01' AS TIMESTAMP) AS start,
         zpu.LocationID AS pu_zone, zdo.LocationID AS do_zone
  FROM g
  LEFT JOIN (SELECT DISTINCT LocationID FROM taxi_zones) zpu ON g.PULocationID = zpu.LocationID
  LEFT JOIN (SELECT DISTINCT LocationID FROM taxi_zones) zdo ON g.DOLocationID = zdo.LocationID
)
SELECT source_file,
       CAST(SUM(n) AS BIGINT) AS rows,
       CAST(SUM(n - 1) AS BIGINT) AS repeated_rows,
       CAST(SUM(CASE WHEN {pickup} < start OR {pickup} >= start + INTERVAL 1 MONTH
                     THEN n ELSE 0 END) AS BIGINT) AS outside_file_month,
       CAST(SUM(CASE WHEN {dropoff} <= {pickup} THEN n ELSE 0 END) AS BIGINT)
         AS dropoff_not_after_pickup,
       CAST(SUM(CASE WHEN {is_nan('trip_distance')} OR trip_distance <= 0 THEN n ELSE 0 END) AS BIGINT)
         AS bad_distance,
       CAST(SUM(CASE WHEN NOT {is_nan('total_amount')} AND total_amount < 0 THEN n ELSE 0 END) AS BIGINT)
         AS refunds,
       CAST(SUM(CASE WHEN pu_zone IS NULL OR do_zone IS NULL THEN n ELSE 0 END) AS BIGINT) AS unknown_zone
FROM f
GROUP BY source_file
"""


TRIP_FILE_QUALITY_SQL = _trip_file_quality("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_TRIP_FILE_QUALITY_SQL = _trip_file_quality("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")

MONTHLY_ROUTE_REVENUE_SQL = f"""
WITH z AS ({ZONE_LABELS_SQL})
SELECT strftime(t.lpep_pickup_datetime, '%Y-%m') AS pickup_month,
       {_money('t.total_amount')} AS total_amount,
       zpu.label AS pickup_loc,
       zdo.label AS dropoff_loc
FROM green_trips t
JOIN z zpu ON t.PULocationID = zpu.LocationID
JOIN z zdo ON t.DOLocationID = zdo.LocationID
GROUP BY 1, 3, 4
ORDER BY total_amount DESC NULLS FIRST
"""

_YELLOW_DOUBLES = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee")
_NO_NAN = "SELECT * REPLACE ({}) FROM {}"


def _without_nan(table: str, doubles: tuple[str, ...]) -> str:
    return _NO_NAN.format(", ".join(f"{_nan(c)} AS {c}" for c in doubles), table)


CLEAN_TRIPS_SQL = f"""
SELECT DISTINCT * FROM ({_without_nan("yellow_trips", _YELLOW_DOUBLES)})
WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '_tripdata_(\\d{{4}}-\\d{{2}})', 1)
  AND trip_distance < 100
  AND PULocationID IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
  AND DOLocationID IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
"""

_SHARED = """VendorID, {0}_pickup_datetime AS pickup_datetime, {0}_dropoff_datetime AS dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"""
COMBINE_TRIP_FEEDS_SQL = f"""
SELECT 'yellow' AS service, {_SHARED.format("tpep")}, Airport_fee, NULL::DOUBLE AS ehail_fee, NULL::BIGINT AS trip_type, source_file
FROM ({_without_nan("yellow_trips", _YELLOW_DOUBLES)})
UNION ALL
SELECT 'green', {_SHARED.format("lpep")}, NULL, ehail_fee, trip_type, source_file
FROM ({_without_nan("green_trips", _GREEN_DOUBLES)})
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
WITH z AS ({ZONE_LABELS_SQL}),
t AS (
  SELECT zpu.label AS pickup_loc, zdo.label AS dropoff_loc, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS took
  FROM yellow_trips JOIN z zpu ON PULocationID = zpu.LocationID JOIN z zdo ON DOLocationID = zdo.LocationID
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
s AS (SELECT pickup_loc, dropoff_loc, pickup_hour, list_sort(list(took)) AS all_took FROM t GROUP BY ALL)
SELECT pickup_loc, dropoff_loc, pickup_hour, len(all_took) AS trips,
       all_took[(len(all_took) + 1) // 2] / 1e6 AS median_seconds,
       all_took[(9 * len(all_took) + 9) // 10] / 1e6 AS p90_seconds
FROM s
"""

PAGE_ROUTE_REVENUE_SQL = f"""
WITH n AS (
  SELECT row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, pickup_date, pickup_loc, dropoff_loc) AS position, *
  FROM ({YELLOW_DAILY_ROUTE_REVENUE_SQL})
)
SELECT (position - 1) // 100 + 1 AS page, position, pickup_date, pickup_loc, dropoff_loc, total_amount FROM n
"""

PEAK_TAXIS_IN_USE_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
  FROM (SELECT DISTINCT * FROM yellow_trips) WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
d AS (SELECT DISTINCT CAST(a AS DATE) AS day FROM t),
m AS (SELECT day, CAST(day AS TIMESTAMP) AS moment FROM d UNION SELECT CAST(a AS DATE), a FROM t),
s AS (SELECT a, row_number() OVER (ORDER BY a) AS n FROM t),
e AS (SELECT b, row_number() OVER (ORDER BY b) AS n FROM t),
starts AS (SELECT a, MAX(n) AS n FROM s GROUP BY a),
ends AS (SELECT b, MAX(n) AS n FROM e GROUP BY b),
u AS (
  SELECT m.day, m.moment, coalesce(starts.n, 0) - coalesce(ends.n, 0) AS n
  FROM m ASOF LEFT JOIN starts ON m.moment >= starts.a ASOF LEFT JOIN ends ON m.moment >= ends.b
)
SELECT day AS pickup_date, CAST(MAX(n) AS BIGINT) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_time FROM u GROUP BY day
"""

SHARED_RIDE_SAVINGS_SQL = f"""
WITH z AS ({ZONE_LABELS_SQL}),
t AS (
  SELECT p.label AS pickup_loc, d.label AS dropoff_loc, tpep_pickup_datetime AS moment
  FROM (SELECT DISTINCT * FROM yellow_trips) JOIN z p ON PULocationID = p.LocationID JOIN z d ON DOLocationID = d.LocationID
),
g AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY pickup_loc, dropoff_loc ORDER BY moment) > INTERVAL 5 MINUTE, false) AS late FROM t
),
r AS (
  SELECT *, SUM(CAST(late AS INT)) OVER (PARTITION BY pickup_loc, dropoff_loc ORDER BY moment ROWS UNBOUNDED PRECEDING) AS row FROM g
),
c AS (SELECT pickup_loc, dropoff_loc, row, COUNT(*) AS n FROM r GROUP BY ALL)
SELECT pickup_loc, dropoff_loc, CAST(SUM(n) AS BIGINT) AS trips, CAST(SUM(n // 2) AS BIGINT) AS saved_rides FROM c GROUP BY ALL
"""
