"""DuckDB reference SQL for this package's queries, used by the tests as expected results."""

from farebox.operators.sql import (
    CLEAN_TRIPS,
    TRIP_COLUMN_LIST,
    TRIP_VALUES,
    clean,
    json_object,
    json_value,
    zone_hourly_metrics_sql,
)
from farebox.quality.sql import line_counts_sql, percent

_DECODED_MESSAGES = f"""(
    SELECT *,
           {json_value("envelope", "dataset", "string")} AS dataset,
           {json_value("envelope", "month", "string")} AS source_month,
           {json_value("envelope", "run_id", "string")} AS run_id,
           {json_value("envelope", "batch_id", "bigint")} AS batch_id,
           {json_value("envelope", "offset", "bigint")} AS row_offset,
           {json_value("envelope", "row_count", "bigint")} AS row_count,
           CASE WHEN json_type(envelope, '$.records') = 'ARRAY'
                THEN json_array_length(envelope, '$.records')::BIGINT END AS record_count,
           dataset || source_month || batch_id || record_count IS NOT NULL AS usable
    FROM (SELECT *, {json_object("payload")} AS envelope FROM queue_messages)
)"""

USABLE_MESSAGES = f"(SELECT * FROM {_DECODED_MESSAGES} WHERE usable)"

CURRENT_MESSAGES = f"""(
    SELECT * FROM {USABLE_MESSAGES}
    QUALIFY queue_offset = max(queue_offset) OVER (PARTITION BY dataset, source_month, batch_id)
)"""


def queue_trips_sql(messages: str) -> str:
    """Build a subquery that unnests the records of decoded messages into typed trip rows."""
    return f"""(
        SELECT queue_offset, dataset, source_month, batch_id, line_no, {TRIP_VALUES}
        FROM (SELECT queue_offset, dataset, source_month, batch_id,
                     unnest(json_extract(envelope, '$.records[*]')) AS record,
                     unnest(range(1, record_count + 1)) AS line_no
              FROM {messages})
    )"""


_CURRENT_YELLOW_TRIPS = queue_trips_sql(
    f"(SELECT * FROM {CURRENT_MESSAGES} WHERE dataset = 'yellow')"
)

LAND_QUEUE_TO_BRONZE = f"""
SELECT dataset, source_month, batch_id,
       printf('%s/%s/batch_%05d', dataset, source_month, batch_id) AS batch_name,
       run_id, queue_offset, record_count AS line_count
FROM {CURRENT_MESSAGES}
"""

DRAIN_BOUNDED = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY queue_offset))::INT AS message_no,
       queue_offset, batch_id, record_count
FROM {USABLE_MESSAGES} WHERE run_id IN (SELECT run_id FROM ingest_runs) QUALIFY message_no <= 25
"""

CONSUME_ONE_RUN = f"""
WITH chosen AS (
    SELECT run_id FROM ingest_runs WHERE dataset = 'yellow'
    ORDER BY started_at DESC, run_id DESC LIMIT 1),
replayed AS (
    SELECT * FROM {USABLE_MESSAGES} JOIN chosen USING (run_id)
    WHERE (queue_offset < (SELECT min(queue_offset)
                           FROM publish_receipts JOIN chosen USING (run_id))) IS NOT TRUE)
SELECT queue_offset, line_no, batch_id, source_month, {TRIP_COLUMN_LIST} FROM {queue_trips_sql("replayed")}
"""

RECONCILE_RUNS = f"""
WITH sent AS (
    SELECT run_id, count(DISTINCT batch_id) AS batches, min(queue_offset) AS first_offset
    FROM publish_receipts GROUP BY 1),
got AS (
    SELECT run_id, count(DISTINCT batch_id) AS batches, count(*) AS messages
    FROM {USABLE_MESSAGES} GROUP BY 1)
SELECT run_id, dataset, ifnull(sent.batches, 0) AS published, first_offset,
       ifnull(messages, 0) AS deliveries, ifnull(got.batches, 0) AS consumed,
       if(consumed = published, 'ok', 'mismatch') AS status
FROM ingest_runs LEFT JOIN sent USING (run_id) LEFT JOIN got USING (run_id)
"""

MISSING_BATCH_RANGES = f"""
SELECT run_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS batches, sum(row_count)::BIGINT AS missing_rows
FROM (SELECT run_id, batch_id, arg_max(row_count, queue_offset) AS row_count,
             batch_id - row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS island
      FROM publish_receipts ANTI JOIN {USABLE_MESSAGES} USING (run_id, batch_id)
      WHERE run_id IS NOT NULL GROUP BY 1, 2)
GROUP BY run_id, island
"""

STALE_LANDED_BATCHES = f"""
SELECT dataset, source_month, batch_id, run_id AS stale_run_id,
       first_value(run_id) OVER (PARTITION BY dataset, source_month ORDER BY queue_offset DESC)
           AS current_run_id,
       queue_offset, record_count
FROM {CURRENT_MESSAGES} QUALIFY stale_run_id IS DISTINCT FROM current_run_id
"""

LANDED_ROW_COVERAGE = f"""
SELECT dataset, source_month, count(*) AS landed_rows, count(DISTINCT place) AS covered_rows,
       max(place) + 1 - covered_rows AS missing_rows, landed_rows - covered_rows AS surplus_rows
FROM (SELECT dataset, source_month, row_offset + unnest(range(record_count)) AS place
      FROM {CURRENT_MESSAGES} WHERE row_offset >= 0)
GROUP BY 1, 2
"""

STREAM_QUEUE_TO_SILVER = f"""
SELECT source_month, batch_id, line_no, pickup_ts, pulocationid, trip_minutes, gross_revenue
FROM {clean(_CURRENT_YELLOW_TRIPS)}
"""

STREAM_QUEUE_PAYMENT_MIX = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_day, payment_type, count(*) AS trips,
       count(*) FILTER (total_amount < 0) AS refunds,
       ifnull(sum(total_amount) FILTER (total_amount > 0), 0) AS charged_amount
FROM {_CURRENT_YELLOW_TRIPS} GROUP BY 1, 2
"""

STREAM_ZONE_HOURLY_UPSERT = zone_hourly_metrics_sql(CLEAN_TRIPS)

STREAM_SLIDING_ZONE_DEMAND = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pulocationid,
       count(*) AS trips, sum(passenger_count)::BIGINT AS passengers
FROM (SELECT pulocationid, passenger_count,
             time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(unnest([0, 15, 30, 45]))
                 AS window_start
      FROM {CLEAN_TRIPS})
GROUP BY 1, 2, 3
"""

STREAM_ENVELOPE_VALIDATION = f"""
SELECT queue_offset,
       CASE WHEN envelope IS NULL THEN 'unreadable'
            WHEN NOT usable THEN 'missing_field'
            WHEN dataset NOT IN ('yellow', 'green', 'fhv', 'fhvhv') THEN 'unknown_dataset'
            WHEN row_count = record_count THEN 'ok' ELSE 'count_mismatch' END AS verdict,
       dataset, source_month, run_id, batch_id, row_offset, row_count, record_count
FROM {_DECODED_MESSAGES}
"""

STREAM_INGEST_THROUGHPUT = f"""
SELECT run_id, date_trunc('minute', appended_at) AS minute_start, count(*) AS messages,
       sum(record_count)::BIGINT AS records, sum(strlen(payload))::BIGINT AS payload_bytes,
       count(*) FILTER (delivery > 1) AS repeated_messages
FROM (SELECT *, row_number() OVER (
          PARTITION BY run_id, dataset, source_month, batch_id ORDER BY queue_offset) AS delivery
      FROM {USABLE_MESSAGES})
GROUP BY 1, 2
"""

STREAM_IDLE_SESSIONS = f"""
WITH marked AS (
    SELECT run_id, appended_at, record_count,
           appended_at > lag(appended_at) OVER (PARTITION BY run_id ORDER BY appended_at)
               + INTERVAL 60 SECOND AS opens
    FROM {USABLE_MESSAGES})
SELECT run_id, min(appended_at) AS session_start, max(appended_at) AS session_end,
       count(*) AS messages, sum(record_count)::BIGINT AS records
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY appended_at) AS turn
      FROM marked)
GROUP BY run_id, turn
"""

STREAM_RECEIPT_MATCHING = """
SELECT queue_offset,
       CASE WHEN acked_at IS NULL THEN 'unacknowledged' WHEN appended_at IS NULL THEN 'lost'
            WHEN acked_at > appended_at + INTERVAL 60 SECOND THEN 'slow' ELSE 'ok' END AS status,
       run_id, batch_id, epoch_us(acked_at) - epoch_us(appended_at) AS ack_micros
FROM (SELECT DISTINCT * FROM publish_receipts) FULL JOIN queue_messages USING (queue_offset)
"""

STREAM_QUALITY_MONITOR = f"""
SELECT * EXCLUDE (modified_at, blank_lines),
       broken_lines > 0 OR records = 0
           OR {percent("complete_rows")} < 99 OR {percent("valid_amount_rows")} < 90
           OR {percent("valid_zone_rows")} < 99 OR {percent("in_month_rows")} < 99 AS alert
FROM ({line_counts_sql("source_month")})
"""
