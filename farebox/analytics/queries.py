"""Named queries that run the analytics reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farebox.analytics import demand, fares, for_hire, network, sketches
from farebox.data_folder import read_clean_trips, read_datasets, read_table, read_zones
from farebox.operators.datasets import union_pickups


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue, with a seven-day moving average and week-over-week ratio."""
    return demand.compute_daily_trend(read_clean_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and average speed by pickup zone, weekday and hour."""
    return demand.compute_weekly_demand_profile(read_clean_trips(spark, data_dir))


def top_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones for each day."""
    return demand.rank_busiest_zones(
        read_clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def hourly_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a zone's pickups far exceed its baseline for that hour of the week."""
    return demand.detect_demand_surges(read_clean_trips(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net vehicle inflow (dropoffs minus pickups) by zone and hour."""
    return demand.compute_net_flow(read_clean_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips in each hour."""
    return demand.compute_peak_concurrency(read_clean_trips(spark, data_dir))


def dataset_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow, green and for-hire pickup counts by month and zone."""
    return demand.compute_dataset_shares(union_pickups(read_datasets(spark, data_dir)))


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips per for-hire base, and those missing a zone or a valid duration."""
    return for_hire.summarize_base_activity(read_table(spark, data_dir, "fhv_trips"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by month, borough and zone, with subtotals."""
    return fares.roll_up_revenue(
        read_clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fares by rate code and distance band, with exact medians and 90th percentiles."""
    return fares.summarize_fares_by_band(read_clean_trips(spark, data_dir))


def tipping_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trip share and tip rate for each payment type."""
    return fares.summarize_tips(read_clean_trips(spark, data_dir))


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross revenue to the billed total, by month and vendor."""
    return fares.reconcile_charges(read_clean_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose fare is an outlier for their route."""
    return fares.detect_fare_outliers(read_clean_trips(spark, data_dir))


def fare_line_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fare and price per mile for each pickup zone by linear regression."""
    return fares.fit_fare_regressions(read_clean_trips(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination table, keyed by borough and zone name."""
    return network.build_origin_destination_flows(
        read_clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the route graph, weighted by trip count."""
    return network.flow_rank(read_clean_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by their most frequent destinations."""
    return network.catchments(read_clean_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone-to-zone travel times from shortest paths over observed routes."""
    return network.travel_times(read_clean_trips(spark, data_dir))


def approx_fare_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare, distance and duration percentiles, by month and overall."""
    return sketches.estimate_monthly_quantiles(read_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day and per trailing week."""
    return sketches.estimate_distinct_routes(read_clean_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all trips."""
    return sketches.find_frequent_routes(read_clean_trips(spark, data_dir))
