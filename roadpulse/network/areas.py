"""Network connectivity analysis: congestion clusters, bottlenecks, and strongly connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.analytics.series import JAM_BELOW_KMH
from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import hour_start, utc_day
from roadpulse.fusion.roads import with_adjacent_link_flag
from roadpulse.network.routing import filter_routable_links
from roadpulse.operators.components import connected_components, strong_components
from roadpulse.operators.joins import join_lookup
from roadpulse.scratch import materialize


def _find_congested_link_hours(
    readings: DataFrame, road_links: DataFrame, slow_below: float
) -> DataFrame:
    """Return the (link, hour) pairs where most valid speeds are below `slow_below`, with the link's endpoints."""
    is_congested = 2 * F.count_if(F.col("avg_speed") < slow_below) > F.count("*")
    hourly = filter_valid_speeds(readings).groupBy(
        "link_id", hour_start().alias("hour_start")
    )
    congested = hourly.agg(is_congested.alias("jammed")).where("jammed")
    return congested.join(road_links, "link_id").select(
        "link_id", "hour_start", "from_node", "to_node"
    )


def find_bottlenecks(
    readings: DataFrame, road_links: DataFrame, slow_below: float = JAM_BELOW_KMH
) -> DataFrame:
    """Return links that were congested in an hour when no link directly downstream was.

    `n_head_hours` counts those hours and `n_head_days` their distinct days. `n_spillback_hours` counts those in which
    a link directly upstream was also congested. A link with no readings in an hour is treated as uncongested.
    """
    congested = materialize(
        _find_congested_link_hours(readings, road_links, slow_below)
    )
    flagged = with_adjacent_link_flag(congested, congested, "jam_ahead", ahead=True)
    flagged = with_adjacent_link_flag(flagged, congested, "jam_behind", ahead=False)
    is_bottleneck = ~F.col("jam_ahead")
    counts = flagged.groupBy("link_id").agg(
        F.count("*").alias("n_jammed_hours"),
        F.count_if(is_bottleneck).alias("n_head_hours"),
        F.count_distinct(F.when(is_bottleneck, utc_day("hour_start"))).alias(
            "n_head_days"
        ),
        F.count_if(is_bottleneck & F.col("jam_behind")).alias("n_spillback_hours"),
    )
    return counts.where("n_head_hours > 0")


def find_congestion_clusters(
    readings: DataFrame, road_links: DataFrame, slow_below: float = JAM_BELOW_KMH
) -> DataFrame:
    """Group each hour's congested links into connected components by shared junctions."""
    endpoint_exprs = [
        "coalesce(from_node, to_node) AS one",
        "coalesce(to_node, from_node) AS other",
    ]
    congested = _find_congested_link_hours(readings, road_links, slow_below)
    congested = materialize(
        congested.selectExpr("hour_start AS scope", "link_id", *endpoint_exprs)
    )
    components = connected_components(congested.dropna()).withColumnRenamed(
        "node", "one"
    )
    labelled = join_lookup(congested, components, ["scope", "one"], "left")
    clusters = labelled.groupBy("scope", "component").agg(
        F.min("link_id").alias("least"), F.count("*").alias("size")
    )
    # A link with no known junction has a null component, so it is unmatched here and becomes a singleton cluster.
    return join_lookup(
        labelled, materialize(clusters), ["scope", "component"], "left"
    ).selectExpr(
        "scope AS hour_start",
        "link_id",
        "coalesce(least, link_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def label_strong_components(road_links: DataFrame) -> DataFrame:
    """Return each junction's strongly connected component, the component's size, and whether it is the largest."""
    assignments = strong_components(
        filter_routable_links(road_links).selectExpr(
            "from_node AS src", "to_node AS dst"
        )
    )
    components = materialize(
        assignments.groupBy("component").agg(
            F.min("node").alias("component_id"), F.count("*").alias("component_size")
        )
    )
    largest_id = (
        components.orderBy(F.desc("component_size"), "component_id")
        .limit(1)
        .select("component_id")
        .scalar()
    )
    return join_lookup(assignments, components, ["component"]).select(
        F.col("node").alias("node_id"),
        "component_id",
        "component_size",
        (F.col("component_id") == largest_id).alias("in_main"),
    )
