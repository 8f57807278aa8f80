"""Queries that run the models on a data folder. The latest month is held out and scored."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.data_folder import read_clean_trips, read_table
from farebox.functions import money
from farebox.models import anomalies, forecast, predictions, rhythms
from farebox.operators.cleansing import clean_trips
from farebox.session import scratch_folder

HELD_OUT_FROM = "2025-08"


def _train_and_score_holdout(
    predictor: predictions.Predictor, trips: DataFrame, is_training: Column
) -> DataFrame:
    path = scratch_folder(trips.sparkSession, "model")
    return predictor.train_and_score(
        trips.filter(is_training), trips.filter(~is_training), path
    )


def predict_trip_minutes(
    spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Return the actual and predicted duration of each held-out trip."""
    is_training = F.col("source_month") < held_out_from
    scored = _train_and_score_holdout(
        predictions.TRIP_MINUTES, read_clean_trips(spark, data_dir), is_training
    )
    return scored.select("record_id", "trip_minutes", "predicted_minutes")


def predict_cash_payment(
    spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability of cash payment for each held-out card or cash trip."""
    trips = read_clean_trips(spark, data_dir)
    trips = trips.filter(F.col("payment_type").isin(money.CARD, money.CASH))
    scored = _train_and_score_holdout(
        predictions.CASH_PAYMENT, trips, F.col("source_month") < held_out_from
    )
    return scored.select(
        "record_id", predictions.is_cash().alias("is_cash"), "cash_probability"
    )


def estimate_missing_revenue(
    spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Estimate gross revenue where it is missing, and on held-out trips for validation."""
    is_training = (F.col("source_month") < held_out_from) & F.col(
        "gross_revenue"
    ).isNotNull()
    scored = _train_and_score_holdout(
        predictions.GROSS_REVENUE, read_clean_trips(spark, data_dir), is_training
    )
    return scored.select("record_id", "gross_revenue", "estimated_revenue")


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 8, 25)
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for one week."""
    return forecast.forecast_week(read_clean_trips(spark, data_dir), first_day)


def cluster_zones_by_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into up to four clusters by hourly demand profile."""
    return rhythms.cluster_zones(read_clean_trips(spark, data_dir))


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and per-aspect deviations of each clean trip."""
    return anomalies.score_anomalies(read_clean_trips(spark, data_dir))


def screen_supplement_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in the clean supplemental trips, using the monthly files as the baseline."""
    supplement_trips = clean_trips(read_table(spark, data_dir, "yellow_supplement"))
    return anomalies.screen_trips(
        supplement_trips, known=read_clean_trips(spark, data_dir)
    )
