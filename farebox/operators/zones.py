"""Normalize the zone dimension and enrich trips with pickup and dropoff zone names."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import money

# Leading and trailing Unicode space separators. Matches no-break spaces but not tabs.
_OUTER_SPACES = r"\A\p{Zs}+|\p{Zs}+\z"

ZONE_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def normalize_zones(lookup: DataFrame) -> DataFrame:
    """Return the silver zones with integer IDs and trimmed names. Duplicates are preserved."""
    renames = {
        "borough": "borough",
        "zone_name": "zone",
        "service_zone": "service_zone",
    }
    return lookup.select(
        F.col("locationid").try_cast("int").alias("location_id"),
        *(
            F.regexp_replace(old, _OUTER_SPACES, "").alias(new)
            for old, new in renames.items()
        ),
    )


def join_zone(
    df: DataFrame, zones: DataFrame, trip_end: Literal["pickup", "dropoff"] = "pickup"
) -> DataFrame:
    """Add ``borough``, ``zone`` and ``service_zone`` columns prefixed with ``<trip_end>_``.

    This is an inner join: each row appears once per matching zone row, and unmatched rows are
    dropped. No join hint is set; Spark broadcasts the lookup when its file size allows.
    """
    prefixed_zones = zones.selectExpr(
        f"location_id AS {ZONE_COLUMNS[trip_end]}",
        *(
            f"{name} AS {trip_end}_{name}"
            for name in ("borough", "zone", "service_zone")
        ),
    )
    return df.join(prefixed_zones, ZONE_COLUMNS[trip_end])


def label_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich trips with pickup zone names and the payment type ``description``."""
    return join_zone(trips, zones).withColumn("description", money.payment_label())
