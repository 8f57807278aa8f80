"""Trip demand by time and zone. Window functions run only over aggregates or a single minute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.operators.zones import join_zone


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue, with a seven-day moving average and week-over-week ratio.

    Each daily aggregate is exploded onto the following seven days to avoid a global sort.
    """
    daily_totals = trips.groupBy(clock.day("pickup_ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum("gross_revenue").alias("earned")
    )
    return (
        daily_totals.selectExpr("*", "explode(sequence(0, 7)) AS days_ago")
        .groupBy(F.date_add("day", "days_ago").alias("pickup_day"))
        .agg(
            F.expr("sum(n) FILTER (WHERE days_ago = 0) AS trips"),
            F.expr("sum(earned) FILTER (WHERE days_ago = 0) AS revenue"),
            F.expr("sum(n) FILTER (WHERE days_ago < 7) / 7 AS trips_7day_mean"),
            F.expr("sum(n) FILTER (WHERE days_ago = 7) AS week_before"),
        )
        .filter("trips IS NOT NULL")
        .selectExpr("* EXCEPT (week_before)", "trips / week_before AS week_ratio")
    )


def compute_weekly_demand_profile(trips: DataFrame) -> DataFrame:
    """Compute each pickup zone's trip distribution and average speed by weekday and hour."""
    zone_share = F.col("trips") / F.sum("trips").over(
        Window.partitionBy("pulocationid")
    )
    group_keys = ["pulocationid", "iso_weekday", "hour_of_day"]
    return (
        trips.withColumns(
            {
                "iso_weekday": clock.iso_weekday("pickup_ts"),
                "hour_of_day": clock.hour_of_day("pickup_ts"),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trips"),
            F.expr("60 * sum(trip_distance) / sum(trip_minutes) AS miles_per_hour"),
        )
        .select(*group_keys, "trips", zone_share.alias("zone_share"), "miles_per_hour")
    )


def rank_busiest_zones(trips: DataFrame, zones: DataFrame, top: int = 5) -> DataFrame:
    """Return each day's ``top`` pickup zones, including ties, with their share of daily trips."""
    daily_counts = trips.groupBy(
        clock.day("pickup_ts").alias("pickup_day"), "pulocationid"
    ).count()
    day_window = Window.partitionBy("pickup_day")
    ranking_columns = {
        "trips_rank": F.rank().over(day_window.orderBy(F.desc("trips"))),
        "day_share": F.col("trips") / F.sum("trips").over(day_window),
    }
    return (
        join_zone(daily_counts, zones)
        .groupBy("pickup_day", "pickup_borough", "pickup_zone")
        .agg(F.sum("count").alias("trips"))
        .withColumns(ranking_columns)
        .filter(F.col("trips_rank") <= top)
    )


def count_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ``pulocationid`` and ``hour`` index."""
    hour = clock.period_number("pickup_ts", clock.HOUR).alias("hour")
    return trips.groupBy("pulocationid", hour).agg(F.count("*").alias("trips"))


def detect_demand_surges(
    trips: DataFrame,
    min_trips: int = 5,
    surge_factor: float = 3,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Find zone-hours with at least ``min_trips`` pickups and ``surge_factor`` times the baseline.

    The baseline is the mean for the same hour of the week over the previous ``lookback_weeks``.
    Hours without pickups count as 0.
    """
    hours_per_week = clock.HOURS_PER_WEEK
    window = (
        Window.partitionBy("pulocationid", F.pmod("hour", F.lit(hours_per_week)))
        .orderBy("hour")
        .rangeBetween(-lookback_weeks * hours_per_week, -hours_per_week)
    )
    return (
        count_hourly_pickups(trips)
        .withColumns(
            {
                "usual_trips": F.coalesce(F.sum("trips").over(window), F.lit(0))
                / lookback_weeks,
                "weeks_seen": F.count("*").over(window).cast("int"),
            }
        )
        .filter(f"trips >= {min_trips} AND trips >= {surge_factor} * usual_trips")
        .withColumn("pickup_hour", clock.period_start("hour", clock.HOUR))
        .select("pulocationid", "pickup_hour", "trips", "usual_trips", "weeks_seen")
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight."""
    unpivot_expr = (
        "stack(2, pulocationid, pickup_ts, true, dolocationid, dropoff_ts, false)"
    )
    day_window = Window.partitionBy("location_id", F.floor(F.col("hour") / 24)).orderBy(
        "hour"
    )
    net_inflow = F.col("dropoffs") - F.col("pickups")
    return (
        trips.selectExpr(f"{unpivot_expr} AS (location_id, time, leaves)")
        .groupBy("location_id", clock.period_number("time", clock.HOUR).alias("hour"))
        .agg(
            F.expr("count_if(leaves) AS pickups"),
            F.expr("count_if(NOT leaves) AS dropoffs"),
        )
        .select(
            "location_id",
            clock.period_start("hour", clock.HOUR).alias("hour_start"),
            "pickups",
            "dropoffs",
            net_inflow.alias("net_inflow"),
            F.sum(net_inflow).over(day_window).alias("day_balance"),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each hour's peak number of concurrent trips and the time it is first reached.

    A sweep line over all pickups and dropoffs would need a global sort. Instead, each trip emits
    a start event in every hour it overlaps, so hours are independent. Running totals are computed
    within each minute, then combined across the at most sixty minutes of each hour.
    """
    events = trips.select(
        "pickup_ts",
        "dropoff_ts",
        clock.period_number("pickup_ts", clock.HOUR).alias("first_hour"),
        clock.period_number("dropoff_ts", clock.HOUR).alias("last_hour"),
    ).selectExpr("*", "explode(sequence(first_hour, last_hour + 1)) AS step")
    event_time = (
        F.when(F.expr("step = first_hour"), F.col("pickup_ts"))
        .when(F.expr("step > last_hour"), F.col("dropoff_ts"))
        .otherwise(clock.period_start("step", clock.HOUR))
    )
    minute_window = Window.partitionBy("minute").orderBy("instant")
    minute_peaks = (
        events.groupBy(event_time.alias("instant"))
        .agg(F.expr("sum(if(step > last_hour, -1, 1)) AS change"))
        .withColumn("minute", clock.period_number("instant", clock.MINUTE))
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            F.expr("min(struct(-level AS depth, instant)) AS top"),
        )
        .withColumn("hour", F.floor(F.col("minute") / 60))
    )
    offset = F.sum("change").over(Window.partitionBy("hour").orderBy("minute")) - F.col(
        "change"
    )
    return (
        minute_peaks.withColumn("carried", offset)
        .groupBy("hour")
        .agg(F.expr("min(struct(top.depth - carried AS depth, top.instant)) AS top"))
        .filter("top.depth < 0")
        .withColumn("hour_start", clock.period_start("hour", clock.HOUR))
        .selectExpr("hour_start", "-top.depth AS peak_trips", "top.instant AS peak_at")
    )


def compute_dataset_shares(pickups: DataFrame) -> DataFrame:
    """Count yellow, green and for-hire pickups per month and zone, with the yellow share."""
    datasets = ("yellow", "green", "fhv")
    count_columns = [f"{dataset}_rows" for dataset in datasets]
    return (
        pickups.filter(
            F.col("pickup_ts").isNotNull() & F.col("dataset").isin(*datasets)
        )
        .groupBy(clock.first_of_month("pickup_ts").alias("month"), "pulocationid")
        .agg(
            *(
                F.expr(f"count_if(dataset = '{name}') AS {name}_rows")
                for name in datasets
            )
        )
        .select(
            clock.month_label("month").alias("pickup_month"),
            "pulocationid",
            *count_columns,
            F.expr(f"yellow_rows / ({' + '.join(count_columns)}) AS yellow_share"),
        )
    )
