"""Tests that evaluate each model against a simple baseline on held-out trips."""

import math
import random
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.data_folder import read_clean_trips
from farebox.models import anomalies, forecast, predictions, queries, rhythms
from tests.builders import (
    MORNING,
    collect_column,
    collect_sorted_rows,
    silver_trips,
    trip,
)

PREDICTORS = [
    predictions.TRIP_MINUTES,
    predictions.CASH_PAYMENT,
    predictions.GROSS_REVENUE,
]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, scales) -> str:
    return str(scales / request.param)


@pytest.fixture(scope="module")
def clean(spark, folder) -> pd.DataFrame:
    return read_clean_trips(spark, folder).toArrow().to_pandas()


@pytest.fixture(scope="module")
def training(clean) -> pd.DataFrame:
    return clean[clean.source_month < queries.HELD_OUT_FROM]


def run_query(query, spark, folder) -> pd.DataFrame:
    return query(spark, folder).toArrow().to_pandas()


def test_duration_predictions_beat_median_baseline(spark, folder, clean, training):
    scored_df = run_query(queries.predict_trip_minutes, spark, folder)
    mae = (scored_df.trip_minutes - scored_df.predicted_minutes).abs().mean()
    assert len(scored_df) == len(clean) - len(training)
    assert scored_df.predicted_minutes.between(1, 240).all()
    assert (
        mae
        <= 0.6 * (scored_df.trip_minutes - training.trip_minutes.median()).abs().mean()
    )


def test_cash_probabilities_meet_auc_and_calibration_thresholds(spark, folder):
    scored_df = run_query(queries.predict_cash_payment, spark, folder)
    cash_count = scored_df.is_cash.sum()
    card_count = (~scored_df.is_cash).sum()
    cash_rank_sum = scored_df.cash_probability.rank()[scored_df.is_cash].sum()
    area_under_roc = (cash_rank_sum - cash_count * (cash_count + 1) / 2) / (
        cash_count * card_count
    )
    assert area_under_roc >= 0.65
    assert scored_df.cash_probability.mean() == pytest.approx(
        scored_df.is_cash.mean(), abs=0.05
    )


def test_revenue_estimates_beat_median_markup_baseline(spark, folder, clean, training):
    scored_df = run_query(queries.estimate_missing_revenue, spark, folder)
    scored_df = scored_df.merge(clean[["record_id", "fare_amount"]])
    baseline = (
        scored_df.fare_amount + (training.gross_revenue - training.fare_amount).median()
    )
    mae = (scored_df.gross_revenue - scored_df.estimated_revenue).abs().mean()
    assert len(scored_df) == len(clean) - training.gross_revenue.count()
    assert (scored_df.estimated_revenue >= scored_df.fare_amount).all()
    assert mae <= 0.75 * (scored_df.gross_revenue - baseline).abs().mean()


def test_forecast_beats_seasonal_naive_baseline(spark, folder, clean):
    forecast_df = run_query(queries.forecast_zone_demand, spark, folder)
    counts = clean.groupby(["pulocationid", clean.pickup_ts.dt.floor("h")]).size()

    def get_actuals(lag_days: int) -> np.ndarray:
        zone_hours = [
            forecast_df.pulocationid,
            forecast_df.pickup_hour - timedelta(lag_days),
        ]
        return counts.reindex(
            pd.MultiIndex.from_arrays(zone_hours), fill_value=0
        ).to_numpy()

    by_hour = forecast_df.groupby(forecast_df.pickup_hour.dt.hour)[
        ["actual_trips", "forecast_trips"]
    ].sum()
    error = np.linalg.norm(forecast_df.forecast_trips - get_actuals(0))
    assert (
        len(forecast_df)
        == 168 * clean[clean.pickup_ts < "2025-08-25"].pulocationid.nunique()
    )
    assert (forecast_df.actual_trips == get_actuals(0)).all()
    assert error <= 0.9 * np.linalg.norm(get_actuals(7) - get_actuals(0))
    assert forecast_df.forecast_trips.sum() == pytest.approx(
        get_actuals(0).sum(), rel=0.25
    )
    assert by_hour.actual_trips.corr(by_hour.forecast_trips) >= 0.6


def test_clusters_converge_and_explain_hourly_profile_variance(spark, folder, clean):
    zones = run_query(queries.cluster_zones_by_rhythm, spark, folder).set_index(
        "pulocationid"
    )
    counts = pd.crosstab(clean.pulocationid, clean.pickup_ts.dt.hour)
    profiles = counts.loc[zones.index].div(zones.trips, axis=0)
    centroids = profiles.groupby(zones.cluster_id).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert set(zones.index) == set(counts.index[counts.sum(axis=1) >= 20])
    assert len(centroids) <= 4
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in zones.groupby("cluster_id")
    )
    assert zones.squared_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert zones.squared_distance.sum() <= 0.65 * profiles.var(ddof=0).sum() * len(
        profiles
    )


def generate_typical_trips(count: int) -> list[dict]:
    rng = random.Random(8)
    return [
        trip(
            minutes=rng.randint(9, 12),
            trip_distance=rng.uniform(2, 2.4),
            payment_type=rng.choice([1, 2]),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "predictor", PREDICTORS, ids=lambda predictor: predictor.column
)
def test_saved_model_scores_edge_cases_without_target_leakage(
    spark, tmp_path, predictor
):
    edge_cases = [
        trip(pulocationid=999, dolocationid=-1, ratecodeid=None, payment_type=2),
        trip(trip_distance=math.nan, ratecodeid=99),
        trip(trip_distance=math.inf, tip_amount=math.nan),
        trip(trip_distance=1e-9, fare_amount=1e9),
    ]
    changed_target_trip = trip(
        minutes=200, tip_amount=90.0, tolls_amount=None, total_amount=0.0
    )
    assert predictor.train(
        silver_trips(spark, generate_typical_trips(40) + edge_cases), str(tmp_path)
    )

    scored_df = predictor.score(
        silver_trips(spark, [trip(), changed_target_trip, *edge_cases]), str(tmp_path)
    )

    values = collect_column(scored_df, predictor.column, by="record_id")
    assert values[0] == values[1]
    assert np.isfinite(values).all()


def test_predicted_minutes_increase_with_distance_beyond_typical_range(
    spark, sample_data, tmp_path
):
    miles = [0.05, 0.1, 0.125, 0.5, 2, 8, 30, 63, 64, 65, 90, 100]
    test_df = silver_trips(
        spark, [trip(trip_distance=float(distance)) for distance in miles]
    )
    train_df = read_clean_trips(spark, sample_data)
    scored_df = predictions.TRIP_MINUTES.train_and_score(
        train_df, test_df, str(tmp_path)
    )

    minutes = collect_column(scored_df, "predicted_minutes", by="record_id")
    assert all(
        prev < curr or prev == curr in (1, 240) for prev, curr in pairwise(minutes)
    )
    assert minutes[0] < 3 and minutes[-1] > 120


def test_zone_ids_and_fare_range_are_learned_from_training_data(spark, tmp_path):
    def make_high_fare_trip(zone: int, fare: float) -> dict:
        tolls = 100.0 * (zone == 9001)
        return trip(
            pulocationid=zone, fare_amount=fare, tip_amount=fare / 5, tolls_amount=tolls
        )

    train_trips = [
        make_high_fare_trip(zone, float(fare))
        for zone in (9000, 9001)
        for fare in range(300, 900)
    ]
    test_df = silver_trips(
        spark, [make_high_fare_trip(9000, 400.0), make_high_fare_trip(9001, 800.0)]
    )
    model = predictions.GROSS_REVENUE
    scored_df = model.train_and_score(
        silver_trips(spark, train_trips), test_df, str(tmp_path)
    )
    assert collect_column(scored_df, model.column, "record_id") == pytest.approx(
        [483.25, 1063.25], abs=1
    )


def test_predictions_are_null_without_training_trips(spark, tmp_path):
    empty_df = silver_trips(spark, [])
    test_df = silver_trips(spark, [trip()])
    for predictor in PREDICTORS:
        scored_df = predictor.train_and_score(empty_df, test_df, str(tmp_path))
        assert collect_sorted_rows(scored_df, predictor.column) == [(None,)]


def test_forecast_does_not_leak_future_data(spark):
    history = [trip(MORNING + timedelta(hours=5 * i)) for i in range(60)]
    future_trips = [
        trip(MORNING + timedelta(15), pulocationid=zone) for zone in (1, 2)
    ] * 30
    forecasts = [
        forecast.forecast_week(silver_trips(spark, trips), date(2025, 1, 20))
        for trips in (history, history + future_trips)
    ]
    without_future, with_future = (
        collect_column(df, "forecast_trips", by="pickup_hour") for df in forecasts
    )
    assert len(without_future) == 168
    assert with_future == pytest.approx(without_future)


@pytest.mark.parametrize(("hours_later", "cluster"), [(0, 5), (9, 7)])
def test_zones_with_identical_hourly_profiles_share_cluster(
    spark, hours_later, cluster
):
    third_zone_trip = trip(MORNING + timedelta(hours=hours_later), pulocationid=7)
    trips = silver_trips(
        spark,
        [trip(pulocationid=5), trip(pulocationid=6), third_zone_trip] * 20 + [trip()],
    )
    clusters = collect_sorted_rows(rhythms.cluster_zones(trips))
    assert clusters == [(5, 20, 5, 0.0), (6, 20, 5, 0.0), (7, 20, cluster, 0.0)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    injected_anomalies = {
        "distance": trip(trip_distance=30.0),
        "duration": trip(minutes=200),
        "fare": trip(fare_amount=150.0, tip_amount=30.0, total_amount=185.75),
        "tip": trip(tip_amount=60.0, total_amount=75.75),
        "total": trip(total_amount=400.0),
    }
    trips = [
        *injected_anomalies.values(),
        *generate_typical_trips(300),
        trip(tip_amount=None, vendorid=None),
    ]

    scored_df = anomalies.score_anomalies(silver_trips(spark, trips))

    top_anomalies = scored_df.orderBy(F.desc("anomaly_score")).limit(
        len(injected_anomalies)
    )
    assert collect_column(top_anomalies, "main_reason", by="record_id") == list(
        injected_anomalies
    )
    assert scored_df.where("anomaly_score >= 0").count() == len(trips)


def test_very_long_trips_are_scored_against_trips_of_similar_distance(spark):
    typical_trips = [
        trip(trip_distance=miles, fare_amount=3 * miles) for miles in (70.0, 700.0)
    ] * 20
    overcharged_trips = [
        trip(trip_distance=70.0, fare_amount=fare) for fare in (2100.0, 1e6, 1e9)
    ]
    scored_df = anomalies.score_anomalies(
        silver_trips(spark, overcharged_trips + typical_trips)
    )
    deviations = collect_column(scored_df, "fare_deviation", by="record_id")
    assert max(deviations[3:]) < 1 < deviations[0] < deviations[1] < deviations[2]


def test_screening_flags_values_copied_from_other_trips(spark, scales):
    trips = read_clean_trips(spark, str(scales / "sf0.1"))
    is_training = F.col("source_month") < queries.HELD_OUT_FROM
    # Inject synthetic errors: about 30% of trips have one value replaced with another trip's.
    bucket = F.pmod(F.xxhash64("record_id"), F.lit(10))
    hash_window = Window.orderBy(F.hash("record_id"))
    corrupted_columns = {
        name: F.when(bucket == index, F.lag(name).over(hash_window)).otherwise(
            F.col(name)
        )
        for index, name in enumerate(["trip_distance", "trip_minutes", "fare_amount"])
    }
    test_df = trips.where(~is_training).withColumns(corrupted_columns)

    screened_df = anomalies.screen_trips(test_df, trips.where(is_training))

    flag_rates = dict(
        screened_df.groupBy(bucket < 3)
        .agg(F.avg(F.col("suspect").cast("int")))
        .collect()
    )
    assert flag_rates[False] < 0.015 and flag_rates[True] > 0.4
    assert anomalies.screen_trips(test_df, trips.limit(0)).where("suspect").isEmpty()
