"""Anomaly scoring for clean trips whose values pass validation but are unusual in combination.

Each trip is compared with a peer group on five aspects: distance by route, duration by distance
band and time of day, and so on. Each group's baseline is a median and a spread, both of which are
robust to outliers.
"""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock, money
from farebox.operators.joins import join_lookup
from farebox.schemas import ROUTE_COLUMNS
from farebox.session import checkpoint

# Histogram resolution for the metrics, which are on a log scale.
_BINS_PER_UNIT = 50

# Floor the spread at about 10%, so a one-cent difference from a flat fare is not flagged.
_MIN_SPREAD = 0.1

# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE = 2.563

_SCREENED_ASPECTS = ("distance", "duration", "fare")


def _replace_non_finite(metric: str) -> Column:
    """Replace NaN and infinities with the signed asinh of the largest float, preserving nulls."""
    signed_max = f"{math.asinh(sys.float_info.max)}D * nanvl(signum({metric}), 1)"
    return F.expr(f"if(abs({metric}) >= double('Infinity'), {signed_max}, {metric})")


def _aspect_definitions() -> dict[str, tuple[Column, Column]]:
    """Map each aspect to its peer group key and the metric compared within that group."""
    distance_band = F.floor(_replace_non_finite("log2(trip_distance)") * 3)
    charges = " + ".join(
        f"coalesce({name}, 0)"
        for name in (*money.REVENUE_CHARGES, *money.OTHER_CHARGES)
    )
    aspects = {
        "distance": (ROUTE_COLUMNS, "ln(trip_distance)"),
        "duration": (
            (distance_band, F.floor(clock.hour_of_day("pickup_ts") / 4)),
            "ln(trip_minutes)",
        ),
        "fare": ((distance_band, "ratecodeid"), "ln(fare_amount)"),
        "tip": (("payment_type",), "asinh(tip_amount / fare_amount)"),
        "total": (("vendorid",), f"asinh(try_divide(total_amount, {charges}) - 1)"),
    }
    return {
        name: (F.xxhash64(*group_cols), _replace_non_finite(metric))
        for name, (group_cols, metric) in aspects.items()
    }


def fit_baselines(trips: DataFrame, min_peers: int = 5) -> DataFrame:
    """Estimate the median (``usual``) and ``spread`` per aspect and peer group from histograms."""
    binned_metrics = [
        F.struct(
            F.lit(name).alias("aspect"),
            group_key.alias("peers"),
            F.rint(metric * _BINS_PER_UNIT).alias("bin"),
        )
        for name, (group_key, metric) in _aspect_definitions().items()
    ]
    # Small samples underestimate the spread, so it is inflated for small groups.
    spread = f"(deciles[2] - deciles[0]) / {_BINS_PER_UNIT * _NORMAL_INTERDECILE}"
    return (
        trips.select(F.inline(F.array(*binned_metrics)))
        .groupBy("aspect", "peers", "bin")
        .count()
        .filter("bin IS NOT NULL")
        .groupBy("aspect", "peers")
        .agg(
            F.sum("count").alias("trips"),
            F.expr("percentile(bin, array(0.1, 0.5, 0.9), count) AS deciles"),
        )
        .filter(F.col("trips") >= min_peers)
        .selectExpr(
            "aspect",
            "peers",
            f"deciles[1] / {_BINS_PER_UNIT} AS usual",
            f"greatest({spread}, {_MIN_SPREAD}) * (1 + {min_peers} / trips) AS spread",
        )
    )


def score_anomalies(trips: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Score trips against ``baselines``, which by default are fitted on the same trips.

    ``ASPECT_deviation`` is a robust z-score, or 0 if the peer group is too small or the value is
    missing. ``anomaly_score`` is the Euclidean norm of the deviations, and ``main_reason`` is the
    aspect with the largest absolute deviation.
    """
    baselines = checkpoint(fit_baselines(trips)) if baselines is None else baselines
    aspects = _aspect_definitions()
    for name, (group_key, metric) in aspects.items():
        deviation = F.coalesce((metric - F.col("usual")) / F.col("spread"), F.lit(0.0))
        aspect_baselines = baselines.filter(F.col("aspect") == name)
        trips = (
            join_lookup(
                trips.withColumn("peers", group_key),
                aspect_baselines,
                ["peers"],
                "record_id",
                "left",
            )
            .withColumn(f"{name}_deviation", deviation)
            .drop(*baselines.columns)
        )
    deviations = [f"{name}_deviation" for name in aspects]
    magnitudes = [
        f"struct(abs({name}_deviation) AS size, '{name}' AS name)" for name in aspects
    ]
    return trips.selectExpr(
        "record_id",
        "source_month",
        f"sqrt({' + '.join(f'{name} * {name}' for name in deviations)}) AS anomaly_score",
        f"greatest({', '.join(magnitudes)}).name AS main_reason",
        *deviations,
    )


def screen_trips(
    trips: DataFrame, known: DataFrame, false_positive_rate: float = 0.01
) -> DataFrame:
    """Flag trips with inconsistent distance, duration and fare as ``suspect``.

    Baselines are fitted only on ``known`` trips, so a bad batch cannot mask its own anomalies.
    ``misfit`` is the Euclidean norm of the three deviations. A trip is flagged if this exceeds the
    ``1 - false_positive_rate`` quantile for known trips. If ``known`` is empty, none are flagged.
    """
    baselines = checkpoint(
        fit_baselines(known).filter(F.col("aspect").isin(*_SCREENED_ASPECTS))
    )
    score = F.col("anomaly_score")
    by_bin = score_anomalies(known, baselines).groupBy(
        F.ceil(score * _BINS_PER_UNIT).alias("bin")
    )
    threshold_bin = (
        by_bin.count()
        .agg(F.percentile("bin", 1 - false_positive_rate, F.col("count")))
        .first()[0]
    )
    return score_anomalies(trips, baselines).select(
        "record_id",
        "source_month",
        score.alias("misfit"),
        F.when(score > 0, F.col("main_reason")).alias("main_reason"),
        (score * _BINS_PER_UNIT > (threshold_bin or 0)).alias("suspect"),
    )
