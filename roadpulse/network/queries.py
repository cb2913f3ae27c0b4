"""Graph jobs that run on the road network in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.analytics.series import JAM_BELOW_KMH
from roadpulse.functions.clock import HOUR
from roadpulse.network import areas, routing
from roadpulse.network.speed_map import build_speed_map
from roadpulse.sources.datasets import load, get_latest_reading_time


def fastest_routes(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Return the minimum driving time from one junction to all others, using the latest measured travel times."""
    return routing.compute_fastest_routes(
        load(spark, data_dir, "road_links"),
        load(spark, data_dir, "traffic_data"),
        origin,
    )


def incident_upstream_reach(
    spark: SparkSession, data_dir: str, max_distance_m: int = 1000
) -> DataFrame:
    """Return the links upstream of each incident, where queues may form and traffic should be warned."""
    reports = load(spark, data_dir, "incident_reports")
    road_links = load(spark, data_dir, "road_links")
    return routing.find_upstream_links(reports, road_links, max_distance_m)


def incident_detours(
    spark: SparkSession, data_dir: str, max_detour_m: int = 3000
) -> DataFrame:
    """Return the shortest detour around each link with an incident, or null if none is within `max_detour_m`."""
    return routing.find_detours(
        load(spark, data_dir, "incident_reports"),
        load(spark, data_dir, "road_links"),
        max_detour_m,
    )


def congestion_clusters(
    spark: SparkSession, data_dir: str, slow_below: float = JAM_BELOW_KMH
) -> DataFrame:
    """Group each hour's congested links into connected clusters."""
    return areas.find_congestion_clusters(
        load(spark, data_dir, "traffic_data"),
        load(spark, data_dir, "road_links"),
        slow_below,
    )


def recurring_bottlenecks(
    spark: SparkSession, data_dir: str, slow_below: float = JAM_BELOW_KMH
) -> DataFrame:
    """Return the links where congestion starts and how often it spills back to upstream links."""
    return areas.find_bottlenecks(
        load(spark, data_dir, "traffic_data"),
        load(spark, data_dir, "road_links"),
        slow_below,
    )


def network_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each junction with its strongly connected component, as a connectivity check before routing."""
    return areas.label_strong_components(load(spark, data_dir, "road_links"))


def network_speed_map(
    spark: SparkSession, data_dir: str, max_age_s: float = HOUR
) -> DataFrame:
    """Return current link speeds, estimated from neighbouring links where there are no recent readings."""
    cutoff = get_latest_reading_time(spark, data_dir) - max_age_s
    recent_readings = load(spark, data_dir, "traffic_data", cutoff).where(
        F.col("timestamp") >= cutoff
    )
    return build_speed_map(load(spark, data_dir, "road_links"), recent_readings)
