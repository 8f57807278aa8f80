"""Quality gate that publishes only the months that meet the thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import json_values
from farebox.quality.rules import Thresholds, check_trips, passing_percent, rule_counts
from farebox.schemas import JSON_KEYS
from farebox.session import checkpoint
from farebox.sinks.folders import LINES_PER_FILE, overwrite_parquet
from farebox.sinks.partitions import overwrite_partitions


def score_months(raw: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return each source month's four pass rates, with ``published`` set if all meet thresholds.

    A low row count is reported in ``volume_ok`` but does not block publishing.
    """
    by_month = check_trips(raw).groupBy("source_month")
    return by_month.agg(F.count("*").alias("records"), *rule_counts()).select(
        "source_month",
        F.col("records").alias("row_count"),
        passing_percent("complete").alias("complete_pct"),
        passing_percent("valid_amount").alias("amount_pct"),
        passing_percent("valid_zone").alias("zone_pct"),
        passing_percent("in_month").alias("month_pct"),
        (F.col("records") >= thresholds.rows).alias("volume_ok"),
        thresholds.all_reached().alias("published"),
    )


def publish_passing_months(
    raw: DataFrame,
    product_path: str,
    scores_path: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Overwrite each passing month's JSON Lines partition in ``product_path`` and save the scores.

    Partitions of failing months are left unchanged. ``published_rows`` in the returned scores is
    the number of lines in the month's partition after the write.
    """
    scores = checkpoint(score_months(raw, thresholds))
    passed_by_month = dict(scores.select("source_month", "published").collect())
    passing_months = [month for month, passed in passed_by_month.items() if passed]
    records = raw.filter(F.col("source_month").isin(passing_months)).selectExpr(
        "source_month", *(f"{name} AS {key}" for name, key in JSON_KEYS.items())
    )
    overwrite_partitions(
        records,
        product_path,
        ["source_month"],
        [(month,) for month in passing_months],
        "json",
        maxRecordsPerFile=LINES_PER_FILE,
        **json_values.WRITE_OPTIONS,
    )
    published_counts = (
        raw.sparkSession.read.schema("value string, source_month string")
        .text(product_path)
        .filter(F.col("source_month").isin(list(passed_by_month)))
        .groupBy("source_month")
        .agg(F.count("*").alias("published_rows"))
    )
    scores = scores.join(published_counts, "source_month", "left").fillna(
        0, "published_rows"
    )
    return overwrite_parquet(scores, scores_path)
