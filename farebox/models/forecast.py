"""Forecast a week of hourly pickups per zone as recent citywide demand times historical share."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.analytics.demand import count_hourly_pickups
from farebox.functions import clock
from farebox.session import checkpoint

_LEVEL_HALF_LIFE_DAYS = 21

# A zone's own hourly profile outweighs the citywide prior once it has more trips than this.
_PRIOR_TRIPS = 30


def _hour_slot(hour_col: str) -> Column:
    """Map an epoch hour to a slot: 0 to 23 on weekdays, and 24 to 47 on weekends."""
    return F.expr(
        f"pmod({hour_col}, 24) + if(pmod(floor({hour_col} / 24) + 3, 7) >= 5, 24, 0) AS slot"
    )


def _estimate_daily_level(history: DataFrame, first_hour: int) -> Column:
    """Estimate recent trips per day as an exponentially weighted average.

    Days are also weighted by trip count, so sparse outlier dates do not lower the estimate.
    """
    daily_counts = history.groupBy(F.expr("floor(hour / 24) AS day")).agg(
        F.sum("trips").alias("trips")
    )
    weight = f"trips * power(0.5, ({first_hour // 24} - day) / {_LEVEL_HALF_LIFE_DAYS})"
    level = f"coalesce(try_divide(sum(trips * {weight}), sum({weight})), 0)"
    return daily_counts.selectExpr(level).scalar()


def forecast_week(trips: DataFrame, first_day: date) -> DataFrame:
    """Forecast the 168 hours from ``first_day`` for every zone with earlier pickups.

    Only those earlier pickups are used. Later ones appear as ``actual_trips``, for comparison.
    """
    first_hour = (first_day - date(1970, 1, 1)).days * 24
    hourly_counts = checkpoint(count_hourly_pickups(trips))
    history = hourly_counts.filter(F.col("hour") < first_hour)
    zone_slot_counts = checkpoint(
        history.groupBy("pulocationid", _hour_slot("hour")).agg(
            F.sum("trips").alias("own")
        )
    )
    zone_totals = zone_slot_counts.groupBy("pulocationid").agg(
        F.sum("own").alias("zone_trips")
    )
    city_slot_counts = (
        zone_slot_counts.groupBy("slot")
        .agg(F.sum("own").alias("slot_trips"))
        .withColumn("all_trips", zone_slot_counts.agg(F.sum("own")).scalar())
    )

    prior = f"{_PRIOR_TRIPS} * slot_trips / all_trips"
    smoothed_share = f"(coalesce(own, 0) + {prior}) / (zone_trips + {_PRIOR_TRIPS})"
    share_of_week = F.expr(
        f"zone_trips / all_trips * {smoothed_share} / if(slot < 24, 5, 2)"
    )
    forecast = F.coalesce(
        7 * _estimate_daily_level(history, first_hour) * share_of_week, F.lit(0.0)
    )
    last_hour = first_hour + clock.HOURS_PER_WEEK - 1
    return (
        zone_totals.selectExpr(
            "*", f"explode(sequence({first_hour}L, {last_hour}L)) AS hour"
        )
        .select("*", _hour_slot("hour"))
        .join(zone_slot_counts, ["pulocationid", "slot"], "left")
        .join(city_slot_counts, "slot", "left")
        .join(
            hourly_counts.filter(F.col("hour") >= first_hour),
            ["pulocationid", "hour"],
            "left",
        )
        .select(
            "pulocationid",
            clock.period_start("hour", clock.HOUR).alias("pickup_hour"),
            F.zeroifnull("trips").alias("actual_trips"),
            forecast.alias("forecast_trips"),
        )
    )
