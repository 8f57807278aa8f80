"""Predictions for individual clean trips: duration, cash payment and missing revenue.

Training saves a model, and scoring loads it, so the two can run as separate jobs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import money
from farebox.models.linear import Features, distance_band, time_of_week
from farebox.operators.cleansing import BOUNDARY_RULES


@dataclass(frozen=True)
class Predictor:
    """A prediction task: its output column, features, fit function and output expression."""

    column: str
    features: Callable[[], Features]
    fit: Callable[[Features, DataFrame], PipelineModel | None]
    result: Callable[[], Column]

    def train(self, trips: DataFrame, path: str) -> bool:
        """Fit and save a model, overwriting ``path``. Return False if there are no trips."""
        model = self.fit(self.features(), trips)
        if model is not None:
            model.write().overwrite().save(path)
        return model is not None

    def score(self, trips: DataFrame, path: str) -> DataFrame:
        """Add a prediction to each trip using the model saved at ``path``."""
        scored = PipelineModel.load(path).transform(self.features().extract(trips))
        return scored.select(*trips.columns, self.result().alias(self.column))

    def train_and_score(
        self, training_trips: DataFrame, scoring_trips: DataFrame, path: str
    ) -> DataFrame:
        """Train a model and score ``scoring_trips``. Predictions are null without training trips."""
        if self.train(training_trips, path):
            return self.score(scoring_trips, path)
        return scoring_trips.withColumn(self.column, F.lit(None).cast("double"))


def _duration_features() -> Features:
    return Features(
        categories={
            "origin": F.col("pulocationid"),
            "destination": F.col("dolocationid"),
            "time_of_week": time_of_week(),
            "tariff": F.col("ratecodeid"),
        },
        numbers={"log_miles": F.log("trip_distance")},
    )


def _bounded_minutes() -> Column:
    min_minutes, max_minutes = BOUNDARY_RULES.minutes
    return F.expr(f"least(greatest(exp(prediction), {min_minutes}), {max_minutes})")


# Zone and rush-hour effects on duration are multiplicative, so the model uses a log scale.
TRIP_MINUTES = Predictor(
    column="predicted_minutes",
    features=_duration_features,
    fit=lambda features, trips: features.fit_regression(trips, F.log("trip_minutes")),
    result=_bounded_minutes,
)


def _cash_features() -> Features:
    return Features(
        {
            "origin": F.col("pulocationid"),
            "time_of_week": time_of_week(),
            "band": distance_band(),
        }
    )


def is_cash() -> Column:
    """Return whether a trip was paid in cash."""
    return F.col("payment_type") == money.CASH


# Tips and totals are excluded to avoid target leakage, as cash tips are not recorded.
CASH_PAYMENT = Predictor(
    column="cash_probability",
    features=_cash_features,
    fit=lambda features, trips: features.fit_classifier(trips, is_cash()),
    result=lambda: vector_to_array(F.col("probability"))[1],
)


def _revenue_features() -> Features:
    """Build revenue features. Card fares are clipped, as tips scale with real fares but not typos."""
    card_fare = F.when(
        F.col("payment_type") == money.CARD, F.col("fare_amount")
    ).otherwise(0)
    return Features(
        categories={
            "origin": F.col("pulocationid"),
            "destination": F.col("dolocationid"),
            "band": distance_band(),
            "tariff": F.col("ratecodeid"),
            "payment": F.col("payment_type"),
            "in_district": F.col("cbd_congestion_fee") > 0,
        },
        numbers={"card_fare": card_fare},
        extrapolates=False,
    )


def _fit_revenue_above_fare(
    features: Features, trips: DataFrame
) -> PipelineModel | None:
    return features.fit_regression(trips, F.col("gross_revenue") - F.col("fare_amount"))


# The fare is known, so the model only predicts the remainder: tip, tolls and surcharges.
GROSS_REVENUE = Predictor(
    column="estimated_revenue",
    features=_revenue_features,
    fit=_fit_revenue_above_fare,
    result=lambda: F.expr("fare_amount + greatest(prediction, 0)"),
)
