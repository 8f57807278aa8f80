"""DuckDB reference SQL that the tests use to verify this package's queries."""

from farebox.operators.sql import CLEAN_TRIPS, PICKUPS, ZONES

_TRIPS_WITH_ZONES = f"""(
    SELECT *, borough AS pickup_borough, "zone" AS pickup_zone
    FROM {CLEAN_TRIPS} JOIN {ZONES} ON pulocationid = location_id
)"""


def _sum_cents_sql(*amount_columns: str) -> str:
    return " + ".join(
        f"(CASE WHEN isfinite({name}) THEN round({name} * 100) ELSE 0 END)::BIGINT"
        for name in amount_columns
    )


DAILY_VOLUME_TREND = f"""
SELECT *,
       sum(trips) OVER (ORDER BY pickup_day RANGE INTERVAL 6 DAY PRECEDING) / 7 AS trips_7day_mean,
       trips / sum(trips) OVER (
           ORDER BY pickup_day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
       ) AS week_ratio
FROM (SELECT pickup_ts::DATE AS pickup_day, count(*) AS trips, sum(gross_revenue) AS revenue
      FROM {CLEAN_TRIPS} GROUP BY ALL)
"""

WEEKDAY_HOUR_DEMAND = f"""
SELECT pulocationid, isodow(pickup_ts)::INT AS iso_weekday, hour(pickup_ts)::INT AS hour_of_day,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share,
       60 * sum(trip_distance) / sum(trip_minutes) AS miles_per_hour
FROM {CLEAN_TRIPS} GROUP BY 1, 2, 3
"""

TOP_ZONES_PER_DAY = f"""
SELECT *, (rank() OVER (PARTITION BY pickup_day ORDER BY trips DESC))::INT AS trips_rank,
       trips / sum(trips) OVER (PARTITION BY pickup_day) AS day_share
FROM (SELECT pickup_ts::DATE AS pickup_day, pickup_borough, pickup_zone, count(*) AS trips
      FROM {_TRIPS_WITH_ZONES} GROUP BY ALL)
QUALIFY trips_rank <= 5
"""

HOURLY_DEMAND_SURGES = f"""
WITH counts AS (
    SELECT pulocationid, date_trunc('hour', pickup_ts) AS pickup_hour, count(*) AS trips
    FROM {CLEAN_TRIPS} GROUP BY ALL)
SELECT now.pulocationid, now.pickup_hour, now.trips,
       ifnull(sum(past.trips), 0) / 4 AS usual_trips, count(past.trips)::INT AS weeks_seen
FROM (SELECT *, unnest([7, 14, 21, 28]) AS back FROM counts WHERE trips >= 5) now
LEFT JOIN counts past
  ON past.pulocationid = now.pulocationid AND past.pickup_hour = now.pickup_hour - to_days(back)
GROUP BY 1, 2, 3 HAVING now.trips >= 3 * usual_trips
"""

ZONE_HOURLY_NET_FLOW = f"""
WITH ends AS (
    SELECT pulocationid AS location_id, pickup_ts AS moment, -1 AS inflow FROM {CLEAN_TRIPS}
    UNION ALL SELECT dolocationid, dropoff_ts, 1 FROM {CLEAN_TRIPS})
SELECT *, (sum(net_inflow) OVER (
           PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM (SELECT location_id, date_trunc('hour', moment) AS hour_start,
             count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
             sum(inflow)::BIGINT AS net_inflow
      FROM ends GROUP BY ALL)
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH changes AS (
    SELECT pickup_ts AS moment, 1 AS step FROM {CLEAN_TRIPS}
    UNION ALL SELECT dropoff_ts, -1 FROM {CLEAN_TRIPS}
    UNION ALL SELECT unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 1 HOUR)), 0
              FROM {CLEAN_TRIPS}),
levels AS (
    SELECT moment, (sum(sum(step)) OVER (ORDER BY moment))::BIGINT AS under_way
    FROM changes GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels WHERE under_way > 0 GROUP BY 1
"""

DATASET_SHARE_BY_ZONE = f"""
SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month, pulocationid,
       count(*) FILTER (dataset = 'yellow') AS yellow_rows,
       count(*) FILTER (dataset = 'green') AS green_rows,
       count(*) FILTER (dataset = 'fhv') AS fhv_rows,
       yellow_rows / count(*) AS yellow_share
FROM {PICKUPS} WHERE pickup_ts IS NOT NULL GROUP BY 1, 2
"""

FHV_BASE_ACTIVITY = """
SELECT source_month, base, count(*) AS trips, count(*) FILTER (sr_flag = 1) AS shared_trips,
       count(*) FILTER (upper(trim(affiliated_base_number, ' ')) NOT IN (base, ''))
           AS borrowed_trips,
       count(*) - count(pulocationid) AS unlocated_trips,
       count(*) - count(*) FILTER (length BETWEEN 1 AND 240) AS untimed_trips,
       avg(length) FILTER (length BETWEEN 1 AND 240) AS avg_minutes
FROM (SELECT *, nullif(upper(trim(dispatching_base_num, ' ')), '') AS base,
             date_diff('minute', pickup_datetime, dropoff_datetime) AS length
      FROM fhv_trips)
GROUP BY 1, 2
"""

REVENUE_ROLLUP = f"""
SELECT CASE grouping(pickup_month, pickup_borough, pickup_zone)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
       pickup_month, pickup_borough, pickup_zone,
       count(*) AS trips, sum(gross_revenue) AS gross_revenue
FROM (SELECT *, strftime(pickup_ts, '%Y-%m') AS pickup_month FROM {_TRIPS_WITH_ZONES})
GROUP BY ROLLUP (pickup_month, pickup_borough, pickup_zone) HAVING count(*) > 0
"""

FARE_BY_DISTANCE_BAND = f"""
SELECT ratecodeid, floor(least(trip_distance, 30))::INT AS mile_band, count(*) AS trips,
       avg(fare_amount) AS avg_fare,
       list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare,
       list(fare_amount ORDER BY fare_amount)[(9 * count(*) + 9) // 10] AS p90_fare,
       avg(fare_per_mile) AS fare_per_mile
FROM {CLEAN_TRIPS} GROUP BY 1, 2
"""

TIPPING_BY_PAYMENT_TYPE = f"""
SELECT pickup_month, description, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS month_share,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       sum(tip_amount) / sum(fare_amount) FILTER (tip_amount IS NOT NULL) AS tip_rate
FROM (SELECT *, strftime(pickup_ts, '%Y-%m') AS pickup_month FROM {CLEAN_TRIPS}) GROUP BY 1, 2
"""

CHARGE_BREAKDOWN = f"""
SELECT source_month, vendorid, count(*) AS trips, sum(earned)::BIGINT AS revenue_cents,
       sum(passed_on)::BIGINT AS other_cents, sum(billed)::BIGINT AS billed_cents,
       billed_cents - revenue_cents - other_cents AS unexplained_cents,
       count(*) FILTER (billed <> earned + passed_on) AS mismatched_trips
FROM (SELECT source_month, vendorid, {_sum_cents_sql("total_amount")} AS billed,
             {_sum_cents_sql("fare_amount", "tip_amount", "tolls_amount")}
                 + {_sum_cents_sql("congestion_surcharge", "district_fee")} AS earned,
             {_sum_cents_sql("extra", "mta_tax", "improvement_surcharge", "airport_fee")} AS passed_on
      FROM {CLEAN_TRIPS})
GROUP BY 1, 2
"""

ROUTE_FARE_OUTLIERS = f"""
WITH fares AS (
    SELECT record_id, pulocationid, dolocationid,
           CASE WHEN fare_amount < 9e16 THEN {_sum_cents_sql("fare_amount")} END AS fare_cents
    FROM {CLEAN_TRIPS}),
routes AS (
    SELECT pulocationid, dolocationid,
           list(fare_cents ORDER BY fare_cents NULLS LAST)[(count(*) + 3) // 4] AS q1_cents,
           list(fare_cents ORDER BY fare_cents NULLS LAST)[(3 * count(*) + 3) // 4] AS q3_cents
    FROM fares GROUP BY 1, 2 HAVING count(*) >= 8)
SELECT fares.*, q1_cents, q3_cents,
       CASE WHEN fare_cents < q1_cents THEN 'low' ELSE 'high' END AS side
FROM fares JOIN routes USING (pulocationid, dolocationid)
WHERE greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * (q3_cents - q1_cents)
   OR fare_cents IS NULL AND q3_cents IS NOT NULL
"""

FARE_LINE_BY_ZONE = f"""
WITH centred AS (
    SELECT pulocationid, trip_distance, fare_amount,
           trip_distance - avg(trip_distance) OVER (PARTITION BY pulocationid) AS x,
           fare_amount - avg(fare_amount) OVER (PARTITION BY pulocationid) AS y
    FROM {CLEAN_TRIPS} WHERE ratecodeid = 1)
SELECT pulocationid, count(*) AS trips,
       avg(fare_amount) - sum(x * y) / sum(x * x) * avg(trip_distance) AS base_fare,
       sum(x * y) / sum(x * x) AS per_mile,
       sum(x * y) * sum(x * y) / sum(x * x) / sum(y * y) AS r_squared
FROM centred GROUP BY 1
HAVING count(*) >= 10 AND count(DISTINCT trip_distance) > 1 AND count(DISTINCT fare_amount) > 1
"""

ZONE_PAIR_FLOWS = f"""
SELECT a.borough AS pickup_borough, a."zone" AS pickup_zone,
       b.borough AS dropoff_borough, b."zone" AS dropoff_zone,
       count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
       avg(trip_distance) AS avg_miles, avg(trip_minutes) AS avg_minutes,
       avg(fare_amount) AS avg_fare
FROM {CLEAN_TRIPS} JOIN {ZONES} a ON a.location_id = pulocationid
             JOIN {ZONES} b ON b.location_id = dolocationid
GROUP BY 1, 2, 3, 4
"""

ZONE_CATCHMENTS = f"""
WITH RECURSIVE favourites AS (
    SELECT pulocationid AS location_id, dolocationid AS main_destination
    FROM {CLEAN_TRIPS} WHERE pulocationid <> dolocationid GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) = 1),
links AS (
    SELECT location_id AS here, main_destination AS there FROM favourites
    UNION SELECT main_destination, location_id FROM favourites),
reach AS (
    SELECT id AS location_id, id AS reached
    FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS id FROM {CLEAN_TRIPS})
    UNION SELECT location_id, there FROM reach JOIN links ON here = reached)
SELECT location_id, main_destination, min(reached) AS catchment_id, count(*) AS catchment_zones
FROM reach LEFT JOIN favourites USING (location_id) GROUP BY 1, 2
"""

APPROX_HEAVY_ROUTES = f"""
SELECT pulocationid, dolocationid, count(*) AS estimated_trips,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM {CLEAN_TRIPS} GROUP BY 1, 2 QUALIFY estimated_trips >= 0.002 * total_trips
"""
