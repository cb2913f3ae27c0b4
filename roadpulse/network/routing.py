"""Shortest-path queries: fastest routes, links upstream of incidents, and detours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numbers import KMH_PER_METRE_PER_SECOND
from roadpulse.fusion.incidents import get_latest_incident_reports
from roadpulse.operators.joins import join_lookup, join_salted
from roadpulse.operators.paths import find_shortest_paths, find_shortest_detours
from roadpulse.scratch import materialize


def filter_routable_links(road_links: DataFrame) -> DataFrame:
    """Return the links with non-null `from_node` and `to_node`."""
    return road_links.dropna(subset=["from_node", "to_node"])


def compute_fastest_routes(
    road_links: DataFrame, readings: DataFrame, origin: int | None = None
) -> DataFrame:
    """Return the minimum driving time from `origin` (default: the smallest source node ID) to each reachable junction.

    A link's cost is its latest measured travel time, falling back to its travel time at the speed limit.
    """
    travel_times = readings.where("travel_time > 0").groupBy("link_id")
    travel_times = travel_times.agg(
        F.max_by("travel_time", "timestamp").alias("measured")
    )
    free_flow_time = KMH_PER_METRE_PER_SECOND * F.col("length_m") / F.col("speed_limit")
    cost = F.coalesce(
        "measured", F.when(F.expr("length_m > 0 AND speed_limit > 0"), free_flow_time)
    )
    links = (
        filter_routable_links(road_links)
        .join(travel_times, "link_id", "left")
        .withColumn("cost", cost)
    )
    edges = materialize(
        links.selectExpr(
            "link_id AS edge", "from_node AS src", "to_node AS dst", "cost"
        ).dropna()
    )

    if origin is None:
        source = edges.agg(F.min("src").alias("node")).dropna()
    else:
        source = edges.sparkSession.range(1).select(F.lit(origin).alias("node"))
    paths = find_shortest_paths(
        edges, source.selectExpr("'' AS search", "node", "0 AS cost")
    )
    return paths.selectExpr("node AS node_id", "cost AS seconds", "via AS via_link_id")


def find_upstream_links(
    reports: DataFrame, road_links: DataFrame, max_distance_m: int = 1000
) -> DataFrame:
    """For each incident, return the other links that end at most `max_distance_m` upstream of its link's start.

    Incidents whose links start at the same junction share a single backward search.
    """
    links = filter_routable_links(road_links).where("length_m > 0")
    incidents = get_latest_incident_reports(reports).select("incident_id", "link_id")
    locations = join_lookup(
        incidents, links.select("link_id", "from_node"), ["link_id"]
    )
    locations = materialize(
        locations.selectExpr(
            "incident_id", "link_id AS own_link", "string(from_node) AS search"
        )
    )

    reversed_edges = links.selectExpr(
        "link_id AS edge", "to_node AS src", "from_node AS dst", "length_m AS cost"
    )
    sources = locations.selectExpr(
        "search", "bigint(search) AS node", "0 AS cost"
    ).distinct()
    upstream_nodes = find_shortest_paths(reversed_edges, sources, max_distance_m).drop(
        "via"
    )
    incoming_links = join_salted(
        links.selectExpr("link_id", "to_node AS node"), upstream_nodes, ["node"]
    )
    upstream_links = join_salted(locations, incoming_links, ["search"]).where(
        "link_id != own_link"
    )
    return upstream_links.selectExpr(
        "incident_id", "link_id", "bigint(cost) AS distance_m"
    )


def find_detours(
    reports: DataFrame, road_links: DataFrame, max_detour_m: int = 3000
) -> DataFrame:
    """For each link with an incident, return the shortest distance between its endpoints with only that link closed."""
    links = filter_routable_links(road_links).where(
        "length_m > 0 AND from_node != to_node"
    )
    incident_counts = (
        get_latest_incident_reports(reports)
        .groupBy("link_id")
        .agg(F.count("*").alias("n_incidents"))
    )
    closed_links = materialize(links.join(incident_counts, "link_id"))

    edge_exprs = [
        "link_id AS edge",
        "from_node AS src",
        "to_node AS dst",
        "length_m AS cost",
    ]
    detours = find_shortest_detours(
        links.selectExpr(edge_exprs), closed_links.selectExpr(edge_exprs), max_detour_m
    )
    detour_lengths = detours.selectExpr("edge AS link_id", "bigint(cost) AS detour_m")
    return closed_links.join(detour_lengths, "link_id", "left").selectExpr(
        "link_id", "n_incidents", "detour_m", "detour_m - length_m AS extra_m"
    )
