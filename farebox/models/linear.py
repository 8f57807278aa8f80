"""Regularised linear models over categorical and numeric features, fitted with Spark ML.

Category levels and numeric feature ranges are learnt from the training trips and saved with the
model. Unseen categories contribute nothing to a prediction. Fitting either a regression or a
classifier scans the trips once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock, json_values
from farebox.session import checkpoint

# Each category's coefficient is shrunk towards zero as if this many average trips were added.
_PRIOR_TRIPS = 5

# Ranges are estimated from histograms with a relative bin width of about 3%.
_BINS_PER_UNIT = 32


def time_of_week() -> Column:
    """Return the pickup hour as 0 to 23 on weekdays, and 24 to 47 on weekends."""
    is_weekend = (clock.iso_weekday("pickup_ts") >= 6).cast("int")
    return clock.hour_of_day("pickup_ts") + is_weekend * 24


def distance_band() -> Column:
    """Bin trip distance into bands that double in width."""
    return F.floor(F.log2(json_values.finite("trip_distance")))


class _Range(NamedTuple):
    """A column's training median and central 98% range, padded by half its width on each side."""

    low: float
    median: float
    high: float

    @classmethod
    def from_bins(cls, low_bin: float, median_bin: float, high_bin: float) -> "_Range":
        low, median, high = (
            math.sinh(index / _BINS_PER_UNIT)
            for index in (low_bin - 1, median_bin, high_bin + 1)
        )
        return cls(low - (high - low) / 2, median, high + (high - low) / 2)


@dataclass(frozen=True)
class Features:
    """The categorical and numeric input features of a model.

    Trips with out-of-range numeric features or targets are mostly data entry errors and are
    excluded from training. During scoring, numeric features are clipped to the training range
    unless ``extrapolates`` is set. Null and non-finite values are imputed with the median.
    """

    categories: dict[str, Column]
    numbers: dict[str, Column] = field(default_factory=dict)
    extrapolates: bool = True

    def extract(self, trips: DataFrame) -> DataFrame:
        """Add the feature columns that a fitted model expects."""
        categories = {
            name: F.coalesce(value.cast("string"), F.lit("null"))
            for name, value in self.categories.items()
        }
        return trips.withColumns(categories | self.numbers)

    def fit_regression(self, trips: DataFrame, target: Column) -> PipelineModel | None:
        """Fit a ridge regression, or return ``None`` if there are no trips."""

        def build_estimator(num_trips: int) -> Estimator:
            penalty = _PRIOR_TRIPS / num_trips
            return LinearRegression(
                weightCol="trips", standardization=False, regParam=penalty
            )

        return self._fit(
            trips.withColumn("label", target), build_estimator, [*self.numbers, "label"]
        )

    def fit_classifier(self, trips: DataFrame, target: Column) -> PipelineModel | None:
        """Fit a logistic regression on a boolean target, or return ``None`` if there are no trips."""

        def build_estimator(num_trips: int) -> Estimator:
            # Each trip contributes at most 1/4 to the Fisher information of the log-odds.
            return LogisticRegression(
                weightCol="trips",
                standardization=False,
                regParam=_PRIOR_TRIPS / 4 / num_trips,
                tol=1e-4,
            )

        labelled = trips.withColumn("label", target.cast("double"))
        return self._fit(labelled, build_estimator, [*self.numbers])

    def _fit(
        self,
        trips: DataFrame,
        build_estimator: Callable[[int], Estimator],
        range_cols: list[str],
    ) -> PipelineModel | None:
        weighted_rows = self._cells(trips)
        bins = (F.rint(F.asinh(name) * _BINS_PER_UNIT) for name in range_cols)
        percentiles = (
            F.percentile(value, [0.01, 0.5, 0.99], F.col("trips")) for value in bins
        )
        num_trips, *percentile_bins = weighted_rows.agg(
            F.sum("trips"), *percentiles
        ).first()
        if not num_trips:
            return None
        ranges = {
            name: _Range.from_bins(*bins)
            for name, bins in zip(range_cols, percentile_bins)
        }
        for name, bounds in ranges.items():
            weighted_rows = weighted_rows.filter(
                F.col(name).between(bounds.low, bounds.high)
            )

        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in self.categories]
            for suffix in ("slot", "hot")
        )
        select_exprs = [
            "*",
            *(self._input(name, ranges[name]) for name in self.numbers),
        ]
        feature_cols = [*one_hot_cols, *(f"{name}_input" for name in self.numbers)]
        stages = [
            SQLTransformer(statement=f"SELECT {', '.join(select_exprs)} FROM __THIS__"),
            StringIndexer(
                inputCols=list(self.categories),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            build_estimator(num_trips),
        ]
        return Pipeline(stages=stages).fit(weighted_rows)

    def _cells(self, trips: DataFrame) -> DataFrame:
        """Aggregate trips into one weighted row per combination of categories and numeric bins."""
        numeric_cols = [*self.numbers, "label"]
        magnitudes = [F.rint(F.asinh(name) * 2) for name in numeric_cols]
        return checkpoint(
            self.extract(trips)
            .withColumns({name: json_values.finite(name) for name in numeric_cols})
            .dropna(subset=numeric_cols)
            .groupBy(*self.categories, F.struct(*magnitudes).alias("magnitudes"))
            .agg(
                F.count("*").alias("trips"),
                *(F.avg(name).alias(name) for name in numeric_cols),
            )
        )

    def _input(self, name: str, bounds: _Range) -> str:
        value = f"if(abs({name}) < double('Infinity'), {name}, {bounds.median}D)"
        if not self.extrapolates:
            value = f"least(greatest({value}, {bounds.low}D), {bounds.high}D)"
        return f"{value} AS {name}_input"
