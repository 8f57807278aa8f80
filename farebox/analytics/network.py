"""Graph analytics on the zone network. Trips are first aggregated to one row per route."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import graphs
from farebox.operators.quantiles import exact_quantiles
from farebox.operators.zones import join_zone
from farebox.schemas import ROUTE_COLUMNS
from farebox.session import checkpoint


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE_COLUMNS).count().toDF("source", "target", "weight")


def build_origin_destination_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the origin-destination table, keyed by borough and zone name."""
    route_totals = trips.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("n"),
        F.sum("passenger_count").alias("riders"),
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_minutes").alias("minutes"),
        F.sum("fare_amount").alias("fare"),
    )
    means = [
        F.expr(f"sum({name}) / sum(n) AS avg_{name}")
        for name in ("miles", "minutes", "fare")
    ]
    return (
        join_zone(join_zone(route_totals, zones, "pickup"), zones, "dropoff")
        .groupBy("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
        .agg(F.sum("n").alias("trips"), F.sum("riders").alias("passengers"), *means)
    )


def flow_rank(trips: DataFrame, follow: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count, with damping factor ``follow``."""
    scores = graphs.compute_pagerank(_build_route_edges(trips), follow)
    return scores.selectExpr("node AS location_id", "out_weight AS departures", "score")


def catchments(trips: DataFrame) -> DataFrame:
    """Group zones into connected components by linking each to its most frequent destination.

    Trips within a zone do not count towards its destination. Ties go to the smallest id.
    """
    unpivot_expr = (
        "stack(2, source, nullif(target, source), target, NULL) AS (source, onward)"
    )
    top_edge_expr = "min(struct(-weight, onward)) FILTER (WHERE onward IS NOT NULL)"
    main_destinations = checkpoint(
        _build_route_edges(trips)
        .selectExpr(unpivot_expr, "weight")
        .groupBy("source")
        .agg(F.expr(f"({top_edge_expr}).onward AS main_destination"))
    )
    edges = main_destinations.selectExpr(
        "source", "coalesce(main_destination, source) AS target"
    )
    components = graphs.find_pointer_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("source").alias("catchment_id"), F.count("*").alias("catchment_zones")
    )
    return (
        main_destinations.join(components, "source")
        .join(component_stats, "component")
        .selectExpr(
            "source AS location_id",
            "main_destination",
            "catchment_id",
            "catchment_zones",
        )
    )


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find all-pairs shortest paths between zones, weighting each route by median duration."""
    interzone_trips = trips.filter("pulocationid <> dolocationid")
    edges = checkpoint(
        exact_quantiles(
            interzone_trips, ROUTE_COLUMNS, "trip_minutes", {"length": Fraction(1, 2)}
        )
        .filter(f"size >= {min_trips}")
        .selectExpr("pulocationid AS source", "dolocationid AS target", "length")
    )
    direct_routes = edges.withColumnRenamed("length", "direct_minutes")
    return (
        graphs.find_shortest_paths(edges)
        .join(direct_routes, ["source", "target"], "left")
        .toDF("from_id", "to_id", "best_minutes", "legs", "direct_minutes")
    )
