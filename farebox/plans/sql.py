"""DuckDB reference SQL that gives the tests the expected results of this package's queries."""

from farebox.operators.sql import (
    CLEAN_TRIPS,
    DERIVED_TRIPS,
    LANDED_TRIPS,
    clean,
    payment_metrics_sql,
    zone_hourly_metrics_sql,
)
from farebox.schemas import TRIP_COLUMNS
from farebox.streaming.sql import CURRENT_MESSAGES, RECONCILE_RUNS, USABLE_MESSAGES

SILVER_TRIPS_CLEAN = f"""
SELECT record_id, source_month, vendorid, pickup_ts, dropoff_ts, {", ".join(TRIP_COLUMNS[3:-1])},
       district_fee AS cbd_congestion_fee, trip_minutes, gross_revenue, fare_per_mile,
       false AS invalid_trip_flag
FROM {CLEAN_TRIPS}
"""

# The summary counts, excluding the run timestamp.
SUMMARY_COUNTS = f"""
SELECT count(*) AS bronze_rows, sum((kept IS FALSE)::INT)::BIGINT AS invalid_bronze_rows,
       count(*) FILTER (kept) AS silver_rows
FROM (SELECT plausible AND trip_minutes BETWEEN 1 AND 240 AS kept FROM {DERIVED_TRIPS})
"""

GOLD_ZONE_HOURLY_METRICS = zone_hourly_metrics_sql(CLEAN_TRIPS)

_GREEN_TRIPS = """(
    SELECT *, lpep_pickup_datetime AS tpep_pickup_datetime,
           lpep_dropoff_datetime AS tpep_dropoff_datetime
    FROM green_trips
)"""

GOLD_GREEN_ZONE_HOURLY_METRICS = zone_hourly_metrics_sql(clean(_GREEN_TRIPS))

GOLD_PAYMENT_TYPE_METRICS = payment_metrics_sql(CLEAN_TRIPS)

GOLD_LATEST_HOURLY_VIEW = f"""
SELECT * FROM ({GOLD_ZONE_HOURLY_METRICS})
QUALIFY date_sub('hour', pickup_hour, max(pickup_hour) OVER ()) <= 168
"""

QUARANTINE_REJECTED_TRIPS = f"""
SELECT record_id, source_month, if(bool_or(holds IS FALSE), 'invalid', 'undecided') AS verdict,
       ifnull(string_agg(name, ',' ORDER BY turn) FILTER (NOT holds), '') AS failed_rules,
       ifnull(string_agg(name, ',' ORDER BY turn) FILTER (holds IS NULL), '') AS unknown_rules
FROM (SELECT record_id, source_month, unnest(range(6)) AS turn,
             unnest(['distance', 'fare', 'passengers', 'minutes', 'pickup_zone', 'dropoff_zone'])
                 AS name,
             unnest([trip_distance > 0, fare_amount > 0, passenger_count BETWEEN 1 AND 6,
                     trip_minutes BETWEEN 1 AND 240, pulocationid IS NOT NULL,
                     dolocationid IS NOT NULL]) AS holds
      FROM {DERIVED_TRIPS})
WHERE holds IS NOT TRUE GROUP BY 1, 2
"""

INCREMENTAL_MONTH_LOAD = payment_metrics_sql(
    CLEAN_TRIPS, "count(DISTINCT source_month) AS months_merged"
)

_LATEST_TRIP_VERSIONS = """(
    SELECT * FROM yellow_trips WHERE source_month NOT IN (SELECT source_month FROM yellow_reissues)
    UNION ALL SELECT * FROM yellow_reissues
)"""

REISSUE_REFRESH_GOLD = f"""
SELECT now.pickup_hour, now.pickup_borough, now.pickup_zone, now.trips,
       ifnull(past.trips, 0) AS previous_trips, now.gross_revenue
FROM ({zone_hourly_metrics_sql(clean(_LATEST_TRIP_VERSIONS))}) now LEFT JOIN ({GOLD_ZONE_HOURLY_METRICS}) past
  ON now.pickup_hour = past.pickup_hour
 AND now.pickup_borough IS NOT DISTINCT FROM past.pickup_borough
 AND now.pickup_zone IS NOT DISTINCT FROM past.pickup_zone
"""

COMPACT_LANDED_TO_PARQUET = f"SELECT * FROM {LANDED_TRIPS}"

LANDED_TO_GOLD = f"""
SELECT pickup_hour, pickup_borough, pickup_zone, trips, passengers, total_miles
FROM ({zone_hourly_metrics_sql(clean(LANDED_TRIPS))})
"""

REPLACE_MONTH_FROM_COMPLETE_RUN = f"""
WITH suppliers AS (
    SELECT dataset, source_month, first(run_id ORDER BY started_at DESC, run_id DESC) AS run_id
    FROM (SELECT *, unnest(source_months) AS source_month FROM ingest_runs)
    WHERE run_id IN (SELECT run_id FROM ({RECONCILE_RUNS}) WHERE status = 'ok' AND published > 0)
    GROUP BY 1, 2),
kept AS (
    SELECT dataset, source_month, run_id, batch_id, arg_max(record_count, queue_offset) AS size
    FROM {USABLE_MESSAGES} GROUP BY ALL)
SELECT dataset, source_month, run_id, count(batch_id) AS batches,
       ifnull(sum(size), 0)::BIGINT AS records
FROM suppliers LEFT JOIN kept USING (dataset, source_month, run_id) GROUP BY 1, 2, 3
"""

_METERED_TRIP_COLUMNS = """
    record_id, source_month, vendorid, NULL AS dispatching_base_num, pickup_ts, dropoff_ts,
    pulocationid, dolocationid, trip_minutes, passenger_count, trip_distance, payment_type,
    fare_amount, total_amount, gross_revenue"""

CONFORM_TRIP_DATASETS = f"""
SELECT 'yellow' AS dataset, {_METERED_TRIP_COLUMNS} FROM {CLEAN_TRIPS}
UNION ALL BY NAME
SELECT 'fhv' AS dataset, record_id, source_month, dispatching_base_num, pulocationid, dolocationid,
       pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts,
       date_sub('minute', date_trunc('minute', pickup_ts), date_trunc('minute', dropoff_ts))
           AS trip_minutes
FROM fhv_trips WHERE trip_minutes BETWEEN 1 AND 240
UNION ALL BY NAME
SELECT 'green' AS dataset, {_METERED_TRIP_COLUMNS} FROM {clean(_GREEN_TRIPS)}
"""

INFER_BRONZE_SCHEMAS = rf"""
WITH records AS (
    SELECT dataset, record, count(*) OVER (PARTITION BY dataset) AS row_count
    FROM (SELECT dataset, unnest(json_extract(envelope, '$.records[*]')) AS record FROM {CURRENT_MESSAGES})
    WHERE json_type(record) = 'OBJECT'),
cells AS (
    SELECT dataset, row_count, field_name, json_type(record -> field_name) AS kind,
           record ->> field_name AS spelled,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN spelled::DOUBLE END AS number,
           CASE WHEN regexp_full_match(spelled, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?')
                THEN try_cast(spelled AS TIMESTAMP) END AS moment,
           spelled IS NOT NULL AND isnan(number) IS NOT TRUE AS filled
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records))
SELECT dataset, field_name,
       CASE WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(spelled AS BIGINT) IS NOT NULL)
                 FILTER (filled) THEN 'bigint'
            WHEN bool_and(number IS NOT NULL) FILTER (filled) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') FILTER (filled) THEN 'boolean'
            WHEN bool_and(moment IS NOT NULL) FILTER (filled) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       row_count, count(*) FILTER (filled) AS filled_values,
       if(inferred_type <> 'string', min(number) FILTER (filled), NULL) AS min_value,
       if(inferred_type <> 'string', max(number) FILTER (filled), NULL) AS max_value,
       if(inferred_type <> 'string', min(moment), NULL) AS earliest,
       if(inferred_type <> 'string', max(moment), NULL) AS latest
FROM cells GROUP BY dataset, field_name, row_count
"""
