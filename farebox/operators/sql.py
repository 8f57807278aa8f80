"""DuckDB reference SQL that the tests compare this package's query results against.

The first section defines the subqueries shared by the reference SQL of all packages.
"""

from farebox.schemas import TRIP_COLUMNS, TRIP_FIELDS


def derived_trips_sql(raw_trips: str) -> str:
    """Build SQL adding derived measures and ``plausible``, which checks all rules but duration."""
    return f"""(
        SELECT *,
               tpep_pickup_datetime AS pickup_ts,
               tpep_dropoff_datetime AS dropoff_ts,
               date_sub('minute', date_trunc('minute', pickup_ts), date_trunc('minute', dropoff_ts))
                   AS trip_minutes,
               date_sub('second', date_trunc('second', pickup_ts), date_trunc('second', dropoff_ts))
                   / 60 AS elapsed_minutes,
               ifnull(cbd_congestion_fee, 0) AS district_fee,
               fare_amount + tip_amount + tolls_amount + congestion_surcharge + district_fee
                   AS gross_revenue,
               CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS fare_per_mile,
               CASE WHEN payment_type BETWEEN 1 AND 6 THEN
                   ['Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided']
                   [payment_type]
               END AS description,
               trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
                   AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AS plausible
        FROM {raw_trips}
    )"""


def clean(raw_trips: str, duration_col: str = "trip_minutes") -> str:
    """Build SQL selecting the raw trips that pass all validation rules."""
    return f"(SELECT * FROM {derived_trips_sql(raw_trips)} WHERE plausible AND {duration_col} BETWEEN 1 AND 240)"


def json_value(document: str, key: str, data_type: str) -> str:
    """Build SQL extracting a JSON field as a Spark column type, or null on a type mismatch."""
    json_type = f"json_type({document}, '$.{key}')"
    value = f"({document} ->> '$.{key}')"
    if data_type == "string":
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {value} END"
    if data_type == "timestamp_ntz":
        iso_pattern = (
            r"^(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d:\d\d)?$"
        )
        return f"try_cast(regexp_extract({value}, '{iso_pattern}', 1) AS TIMESTAMP)"
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if data_type == "double" else ""
    )
    is_finite = f"isfinite(try_cast({value} AS DOUBLE))"
    return f"CASE WHEN {json_type} IN ({allowed_types}) AND {is_finite} THEN try_cast({value} AS {data_type}) END"


def json_object(text: str) -> str:
    """Build SQL casting ``text`` to JSON, or null if it is not a single JSON object."""
    starts_with_brace = f"ltrim({text}, E' \\t') LIKE '{{%'"
    return f"CASE WHEN json_valid({text}) AND {starts_with_brace} THEN {text}::JSON END"


TRIP_VALUES = ", ".join(
    f"{json_value('record', key, data_type)} AS {key.lower()}"
    for key, data_type in TRIP_FIELDS.items()
)
TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)
RIDE_KEY = "vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid"

DERIVED_TRIPS = derived_trips_sql("yellow_trips")
CLEAN_TRIPS = clean("yellow_trips")
ELAPSED_CLEAN_TRIPS = clean("yellow_trips", "elapsed_minutes")

ZONES = r"""(
    SELECT locationid AS location_id,
           regexp_replace(borough, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS borough,
           regexp_replace(zone_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS "zone",
           regexp_replace(service_zone, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS service_zone
    FROM zone_lookup
)"""

LINES = rf"""(
    SELECT *, {json_object("line_text")} AS record,
           regexp_full_match(line_text, '[\s\p{{Z}}]*') AS blank
    FROM landed_lines
)"""

LANDED_TRIPS = f"""(
    SELECT file_path, line_no, source_month, {TRIP_VALUES} FROM {LINES} WHERE record IS NOT NULL
)"""

PICKUPS = """(
    SELECT 'yellow' AS dataset, source_month, tpep_pickup_datetime AS pickup_ts, pulocationid
    FROM yellow_trips
    UNION ALL SELECT 'green', source_month, lpep_pickup_datetime, pulocationid FROM green_trips
    UNION ALL SELECT 'fhv', source_month, pickup_datetime, pulocationid FROM fhv_trips
)"""


def zone_hourly_metrics_sql(trips: str, zones: str = ZONES) -> str:
    """Build SQL aggregating clean trips by pickup zone and hour."""
    return f"""
        SELECT date_trunc('hour', pickup_ts) AS pickup_hour,
               borough AS pickup_borough, "zone" AS pickup_zone, count(*) AS trips,
               sum(passenger_count)::BIGINT AS passengers, sum(trip_distance) AS total_miles,
               avg(trip_distance) AS avg_miles, sum(gross_revenue) AS gross_revenue,
               sum(district_fee) AS congestion_fees, sum(tip_amount) AS tips,
               count(*) FILTER (ratecodeid = 2) AS jfk_trips
        FROM {trips} JOIN {zones} ON pulocationid = location_id GROUP BY ALL
    """


def payment_metrics_sql(trips: str, extra_aggregates: str = "") -> str:
    """Build SQL aggregating clean trips by day and payment type, with optional extra aggregates."""
    return f"""
        SELECT pickup_ts::DATE::TIMESTAMP AS service_day, description, count(*) AS trips,
               sum(gross_revenue) AS revenue, avg(fare_amount / trip_distance) AS fare_per_mile,
               {extra_aggregates}
        FROM {trips} GROUP BY ALL
    """


_NUMBERED_TRIPS = """(
    SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY record_id) - 1 AS row_position
    FROM yellow_trips
)"""

FLAG_INVALID_TRIPS = f"""
SELECT record_id, trip_minutes, elapsed_minutes, gross_revenue, fare_per_mile,
       CASE WHEN trip_distance > 0 THEN fare_per_mile END AS guarded_fare_per_mile,
       (plausible AND trip_minutes BETWEEN 1 AND 240) IS FALSE AS invalid_trip_flag
FROM {DERIVED_TRIPS}
"""

LABEL_CLEAN_TRIPS = f"""
SELECT record_id, pickup_ts, pulocationid, borough AS pickup_borough, "zone" AS pickup_zone,
       service_zone, payment_type, description
FROM {CLEAN_TRIPS} JOIN {ZONES} ON pulocationid = location_id
"""

SOURCE_ROW_COUNTS = f"""
SELECT *, (sum(messages) OVER run - messages + 1)::BIGINT AS first_batch_id,
       (sum(messages) OVER run)::BIGINT AS last_batch_id
FROM (SELECT dataset, source_month, count(*) AS row_count,
             ceil(count(*) / 5000)::BIGINT AS pages, ceil(count(*) / 1000)::BIGINT AS messages
      FROM {PICKUPS} GROUP BY ALL)
WINDOW run AS (PARTITION BY dataset ORDER BY source_month)
"""

PAGE_SOURCE_ROWS = f"""
SELECT source_month, row_position, record_id, {TRIP_COLUMN_LIST}
FROM {_NUMBERED_TRIPS} WHERE row_position BETWEEN 200 AND 299
"""

ASSIGN_BATCHES = f"""
SELECT record_id, source_month,
       dense_rank() OVER (ORDER BY source_month, page, piece) AS batch_id,
       min(row_position) OVER message AS row_offset,
       row_number() OVER message AS line_no
FROM (SELECT *, row_position // 250 AS page, row_position % 250 // 100 AS piece FROM {_NUMBERED_TRIPS})
WINDOW message AS (PARTITION BY source_month, page, piece ORDER BY row_position)
"""

DEDUPE_TRIPS = f"""
SELECT min(record_id) AS record_id, arg_min(source_month, record_id) AS source_month,
       count(*) AS copies, count(DISTINCT source_month) AS months_seen
FROM yellow_trips GROUP BY {TRIP_COLUMN_LIST}
"""

MATCH_FARE_REVERSALS = f"""
WITH turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY {RIDE_KEY}, fare_amount, total_amount ORDER BY record_id) AS turn
    FROM {DERIVED_TRIPS})
SELECT r.record_id AS reversal_id, o.record_id AS original_id, -r.total_amount AS refund,
       CASE WHEN o.record_id IS NOT NULL
            THEN (o.plausible AND o.trip_minutes BETWEEN 1 AND 240) IS TRUE END AS original_is_clean
FROM turns r LEFT JOIN turns o
  ON r.vendorid = o.vendorid AND r.pickup_ts = o.pickup_ts AND r.dropoff_ts = o.dropoff_ts
 AND r.pulocationid = o.pulocationid AND r.dolocationid = o.dolocationid AND r.turn = o.turn
 AND -r.fare_amount = o.fare_amount AND -r.total_amount = o.total_amount
WHERE r.fare_amount < 0 AND r.total_amount < 0
"""

REISSUE_DIFF = f"""
WITH editions AS (
    SELECT 'removed' AS change_kind, * FROM yellow_trips
    WHERE source_month IN (SELECT source_month FROM yellow_reissues)
    UNION ALL SELECT 'added', * FROM yellow_reissues),
turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY change_kind, source_month, {TRIP_COLUMN_LIST} ORDER BY record_id) AS turn
    FROM editions)
SELECT change_kind, record_id, source_month, tpep_pickup_datetime AS pickup_ts, total_amount
FROM turns QUALIFY count(*) OVER (PARTITION BY source_month, {TRIP_COLUMN_LIST}, turn) = 1
"""
