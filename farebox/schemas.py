"""Column names and schemas for the records and tables that the library reads."""

DATASETS = ("yellow", "green", "fhv", "fhvhv")

# The twenty JSON field names of a yellow trip record, mapped to their Spark types.
TRIP_FIELDS = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "Airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# Column names are always lowercase; only JSON keys keep the casing above.
JSON_KEYS = {key.lower(): key for key in TRIP_FIELDS}
TRIP_TYPES = {key.lower(): dtype for key, dtype in TRIP_FIELDS.items()}
TRIP_COLUMNS = tuple(TRIP_TYPES)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# Pickup timestamp column for each dataset.
PICKUP_COLUMNS = {
    "yellow": PICKUP,
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
    "fhvhv": "pickup_datetime",
}

# Lineage metadata, propagated with each row but not part of the trip data.
LINEAGE_COLUMNS = ("record_id", "source_month", "file_path", "batch_id", "line_no")

# Inclusive range of the zone IDs assigned by the city.
ZONE_ID_RANGE = (1, 265)

_LINEAGE_SCHEMA = "record_id bigint, source_month string"

TRIPS_SCHEMA = ", ".join(
    [_LINEAGE_SCHEMA, *(f"{name} {dtype}" for name, dtype in TRIP_TYPES.items())]
)
QUEUE_SCHEMA = "queue_offset bigint, appended_at timestamp_ntz, payload string"
RECEIPTS_SCHEMA = "queue_offset bigint, run_id string, batch_id bigint, row_count int, acked_at timestamp_ntz"
RUNS_SCHEMA = (
    "run_id string, dataset string, source_months array<string>, chunk_size int, "
    "max_records int, started_at timestamp_ntz"
)
LINES_SCHEMA = (
    "file_path string, line_no bigint, source_month string, modified_at timestamp_ntz, "
    "line_text string"
)
LOOKUP_SCHEMA = "locationid int, borough string, zone_name string, service_zone string"
