"""DuckDB reference SQL that the tests use to verify this package's queries."""

from farebox.operators.sql import (
    CLEAN_TRIPS,
    DERIVED_TRIPS,
    LANDED_TRIPS,
    LINES,
    PICKUPS,
    RIDE_KEY,
    TRIP_COLUMN_LIST,
    TRIP_VALUES,
    derived_trips_sql,
)
from farebox.quality.profiles import NUMERIC_TRIP_COLUMNS
from farebox.quality.rules import KEY_COLUMNS
from farebox.schemas import JSON_KEYS, TRIP_FIELDS, TRIP_TYPES


def percent(numerator: str, denominator: str = "records") -> str:
    """Build a SQL expression for a percentage, correctly rounded to two decimal places."""
    return f"printf('%.2f', CASE WHEN {denominator} = 0 THEN 0 ELSE {numerator} / {denominator} * 100 END)::DOUBLE"


_VALUE_COUNTS = """
    count(*) FILTER (trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0
                     AND NOT isnan(trip_distance + fare_amount + total_amount))
        AS valid_amount_rows,
    count(*) FILTER (pulocationid BETWEEN 1 AND 265 AND dolocationid BETWEEN 1 AND 265)
        AS valid_zone_rows,
    count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') = source_month) AS in_month_rows
"""


def line_counts_sql(group_key: str) -> str:
    """Build a query that counts landed lines and rows passing each rule, per ``group_key``."""
    is_complete = " AND ".join(
        f"(record ->> '$.{JSON_KEYS[name]}') <> ''" for name in KEY_COLUMNS
    )
    return f"""
        SELECT {group_key}, max(modified_at) AS modified_at, count(record) AS records,
               count(*) FILTER (blank) AS blank_lines,
               count(*) FILTER (record IS NULL AND NOT blank) AS broken_lines,
               count(*) FILTER ({is_complete}) AS complete_rows, {_VALUE_COUNTS}
        FROM (SELECT *, {TRIP_VALUES} FROM {LINES}) GROUP BY 1
    """


QUALITY_BY_LANDED_FILE = line_counts_sql("file_path")

# The quality report, excluding its three descriptive text columns.
REPORT_VALUES = f"""
WITH landed AS (SELECT * FROM ({line_counts_sql("source_month")}) WHERE broken_lines = 0),
shares AS (
    SELECT source_month, unnest([
        {{name: 'Completeness of key columns', pct: {percent("complete_rows")}, goal: 99}},
        {{name: 'Validity of amount and distance values', pct: {percent("valid_amount_rows")},
          goal: 90}},
        {{name: 'Validity of taxi zone IDs', pct: {percent("valid_zone_rows")}, goal: 99}},
        {{name: 'Pickup month consistency', pct: {percent("in_month_rows")}, goal: 99}}
    ], recursive := true) FROM landed)
SELECT source_month, name, pct || '%' AS current_value, if(pct >= goal, 'pass', 'fail') AS status
FROM shares
UNION ALL SELECT source_month, 'Row count', records::VARCHAR, if(records >= 3500000, 'pass', 'fail')
          FROM landed
UNION ALL SELECT source_month, 'Data freshness', strftime(modified_at, '%Y-%m-%dT%H:%M:%S+00:00'),
                 'informational' FROM landed
UNION ALL SELECT source_month, 'Metrics generated at', '2025-10-01T00:00:00+00:00', 'informational'
          FROM landed
"""

QUALITY_GATED_PUBLISH = f"""
SELECT source_month, records AS row_count,
       {percent("complete_rows")} AS complete_pct, {percent("valid_amount_rows")} AS amount_pct,
       {percent("valid_zone_rows")} AS zone_pct, {percent("in_month_rows")} AS month_pct,
       records >= 3500000 AS volume_ok,
       least(complete_pct, zone_pct, month_pct) >= 99 AND amount_pct >= 90 AS published,
       if(published, records, 0) AS published_rows
FROM (SELECT source_month, count(*) AS records, {_VALUE_COUNTS},
             count(*) FILTER ({" AND ".join(f"{name} IS NOT NULL" for name in KEY_COLUMNS)})
                 AS complete_rows
      FROM yellow_trips GROUP BY 1)
"""

BRONZE_PROFILE = f"""
SELECT count(*) AS trips, avg(trip_distance) AS avg_trip_distance,
       avg(total_amount) AS avg_total_amount
FROM {LANDED_TRIPS}
"""

BRONZE_PAYMENT_MIX = f"""
SELECT payment_type, count(*) AS trips, avg(total_amount) AS avg_total_amount,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS trips_rank
FROM {LANDED_TRIPS} GROUP BY 1 ORDER BY trips_rank
"""

LANDED_SCHEMA_CONFORMANCE = f"""
SELECT source_month, field_name,
       CASE ifnull(json_type(record, '/' || field_name), 'absent')
           WHEN 'absent' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'text'
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
           WHEN 'BOOLEAN' THEN 'boolean' ELSE 'nested' END AS json_kind,
       list_contains({list(TRIP_FIELDS)}, field_name) AS declared, count(*) AS records
FROM (SELECT source_month, record,
             unnest(list_distinct(json_keys(record) || {list(TRIP_FIELDS)})) AS field_name
      FROM {LINES} WHERE record IS NOT NULL)
GROUP BY 1, 2, 3, 4
"""

COLUMN_PROFILE = f"""
SELECT source_month, column_name, count(*) AS row_count, count(*) - count(v) AS missing_values,
       count(*) FILTER (v = 0) AS zero_values, count(*) FILTER (v < 0) AS negative_values,
       count(DISTINCT v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT source_month, unnest({list(NUMERIC_TRIP_COLUMNS)}) AS column_name,
             nullif(unnest([{", ".join(NUMERIC_TRIP_COLUMNS)}]::DOUBLE[]), 'NaN'::DOUBLE) AS v
      FROM yellow_trips)
GROUP BY 1, 2
"""

_BINS = ", ".join(
    (
        f"floor(asinh(nullif({name}, 'NaN'::DOUBLE)) * 10)"
        if TRIP_TYPES[name] == "double"
        else name
    )
    for name in NUMERIC_TRIP_COLUMNS
)

COLUMN_DRIFT = f"""
WITH shares AS (
    SELECT source_month, column_name, bin,
           count(*) / sum(count(*)) OVER (PARTITION BY source_month, column_name) AS part
    FROM (SELECT source_month, unnest({list(NUMERIC_TRIP_COLUMNS)}) AS column_name,
                 unnest([{_BINS}]) AS bin
          FROM yellow_trips)
    GROUP BY 1, 2, 3),
months AS (
    SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
    FROM yellow_trips GROUP BY 1 QUALIFY previous_month IS NOT NULL)
SELECT now.source_month, now.column_name, previous_month,
       1 - sum(least(now.part, ifnull(past.part, 0))) AS drift
FROM shares now JOIN months USING (source_month)
LEFT JOIN shares past ON past.source_month = previous_month AND past.column_name = now.column_name
                     AND past.bin IS NOT DISTINCT FROM now.bin
GROUP BY 1, 2, 3
"""

_DEDUPLICATED_TRIPS = f"""(
    SELECT {TRIP_COLUMN_LIST}, count(*) AS copies, min(record_id) AS record_id
    FROM yellow_trips GROUP BY ALL
)"""

DAILY_NET_REVENUE = f"""
WITH trips AS {derived_trips_sql(_DEDUPLICATED_TRIPS)},
judged AS (
    SELECT *, ifnull(nullif(gross_revenue, 'NaN'::DOUBLE), 0) AS revenue,
           total_amount > 0 AND vendorid IS NOT NULL
               AND count(*) FILTER (fare_amount > 0 AND total_amount > 0)
                   OVER (ride ORDER BY record_id)
                <= count(*) FILTER (fare_amount < 0 AND total_amount < 0) OVER ride AS refunded
    FROM trips WINDOW ride AS (PARTITION BY {RIDE_KEY}, abs(fare_amount), abs(total_amount)))
SELECT pickup_ts::DATE AS pickup_day, sum(copies)::BIGINT AS silver_trips,
       silver_trips - count(*) AS repeated_trips, count(*) FILTER (refunded) AS refunded_trips,
       sum(copies * revenue) AS silver_revenue, silver_revenue - sum(revenue) AS repeated_revenue,
       sum(if(refunded, revenue, 0)) AS refunded_revenue,
       silver_revenue - repeated_revenue - refunded_revenue AS net_revenue
FROM judged WHERE plausible AND trip_minutes BETWEEN 1 AND 240 GROUP BY 1
"""

RULE_FAILURES_BY_VENDOR = f"""
SELECT source_month, vendorid, count(*) AS trips,
       count(*) FILTER (trip_distance <= 0) AS bad_distance,
       count(*) FILTER (fare_amount <= 0) AS bad_fare,
       count(*) FILTER (passenger_count < 1 OR passenger_count > 6) AS bad_passengers,
       count(*) FILTER (trip_minutes < 1 OR trip_minutes > 240) AS bad_minutes,
       count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS missing_zone,
       count(*) FILTER (kept IS FALSE) AS invalid_trips,
       count(*) FILTER (kept IS NULL) AS undecided_trips,
       count(*) FILTER (kept) AS clean_trips
FROM (SELECT *, plausible AND trip_minutes BETWEEN 1 AND 240 AS kept FROM {DERIVED_TRIPS}) GROUP BY 1, 2
"""

MINUTES_RULE_DISAGREEMENT = f"""
SELECT record_id, source_month, trip_minutes, elapsed_minutes,
       if(elapsed_minutes > 240, 'too_long', 'too_short') AS reason, fare_amount
FROM {CLEAN_TRIPS} WHERE elapsed_minutes < 1 OR elapsed_minutes > 240
"""

RECONCILE_LAYERS = f"""
SELECT pickup_ts::DATE AS pickup_day, count(*) AS bronze_rows,
       count(*) FILTER (kept) AS silver_rows,
       count(*) FILTER (kept AND matches = 0) AS unmatched_trips,
       sum(if(kept AND matches > 0, matches - 1, 0))::BIGINT AS extra_copies,
       silver_rows - unmatched_trips + extra_copies AS hourly_trips,
       count(*) FILTER (kept AND gross_revenue IS NULL) AS trips_without_revenue
FROM (SELECT *, plausible AND trip_minutes BETWEEN 1 AND 240 AS kept,
             (SELECT count(*) FROM zone_lookup WHERE locationid = pulocationid) AS matches
      FROM {DERIVED_TRIPS})
GROUP BY 1
"""

ZONE_LOOKUP_COVERAGE = """
WITH uses AS (
    SELECT 'pickup' AS trip_end, pulocationid AS location_id, source_month FROM yellow_trips
    UNION ALL SELECT 'dropoff', dolocationid, source_month FROM yellow_trips)
SELECT trip_end, location_id, lookup_rows, count(*) AS trips,
       (location_id BETWEEN 1 AND 265) IS TRUE AS in_range,
       min(source_month) AS first_month, max(source_month) AS last_month
FROM (SELECT *, (SELECT count(*) FROM zone_lookup WHERE locationid = location_id) AS lookup_rows
      FROM uses)
WHERE lookup_rows <> 1 GROUP BY 1, 2, 3
"""

STRAY_PICKUP_MONTHS = f"""
SELECT dataset, source_month, pickup_month,
       CASE WHEN pickup_month = source_month THEN 'in_month'
            WHEN pickup_month < source_month THEN 'earlier'
            WHEN pickup_month > source_month THEN 'later' ELSE 'unknown' END AS timing,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, source_month) AS "share"
FROM (SELECT *, strftime(pickup_ts, '%Y-%m') AS pickup_month FROM {PICKUPS}) GROUP BY 1, 2, 3
"""

_MATCH_KEY = """source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                pulocationid, dolocationid, total_amount"""

RECONCILE_SOURCE_TO_LANDED = f"""
WITH sent AS (SELECT {_MATCH_KEY} FROM yellow_trips),
landed AS (SELECT {_MATCH_KEY} FROM {LANDED_TRIPS}),
paired AS (FROM sent INTERSECT ALL FROM landed)
SELECT m AS source_month,
       (SELECT count(*) FROM sent WHERE sent.source_month = m) AS source_rows,
       (SELECT count(*) FROM landed WHERE landed.source_month = m) AS landed_rows,
       (SELECT count(*) FROM paired WHERE paired.source_month = m) AS matched_rows,
       (SELECT count(*) FROM (FROM sent EXCEPT ALL FROM landed) x WHERE x.source_month = m)
           AS missing_rows,
       (SELECT count(*) FROM (FROM landed EXCEPT ALL FROM sent) x WHERE x.source_month = m)
           AS surplus_rows
FROM (SELECT source_month AS m FROM yellow_trips UNION SELECT source_month FROM landed_lines)
"""
