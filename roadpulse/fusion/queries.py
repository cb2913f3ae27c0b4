"""Jobs that join the stored readings in a data directory with its other feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.wire import is_json_object
from roadpulse.fusion import causes, dashboard, incidents, roads, weather
from roadpulse.schemas import FEEDS
from roadpulse.scratch import scratch_path
from roadpulse.serving.readings import get_latest_timestamp
from roadpulse.sources.datasets import load
from roadpulse.sources.store import open_feed_tables

_TABLES = ["traffic_data", "road_links", "incident_reports", "weather_forecasts"]


def dashboard_fusion_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard table: each link's latest reading with its road, open incident count and rain."""
    readings, *enrichment_tables = (load(spark, data_dir, name) for name in _TABLES)
    fused = dashboard.fuse_links(
        readings, *enrichment_tables, now=get_latest_timestamp(readings)
    )
    return dashboard.refresh_fused_table(
        fused, output or scratch_path(spark, "dashboard")
    )


def all_feeds_fusion(
    spark: SparkSession,
    data_dir: str,
    now: float | None = None,
    feeds: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the dashboard table enriched with each link's stored cameras and notices from the six auxiliary feeds.

    If `now` is set, the table is built as of that time. If `feeds` is set to the output path of
    `stream_route_topics`, notices are read from there instead of from the topic.
    """
    if feeds:
        notices = open_feed_tables(spark, feeds).read_parts(FEEDS)
    else:
        notices = load(spark, data_dir, "topic_messages").select(
            "topic", F.col("value").cast("string").alias("text")
        )
        notices = notices.where(
            F.col("topic").isin(*FEEDS) & is_json_object(F.col("text"))
        )
    fused = dashboard.fuse_all(
        load(spark, data_dir, "traffic_data"), notices, data_dir, now
    )
    return dashboard.refresh_fused_table(
        fused, output or scratch_path(spark, "dashboard")
    )


def incident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each finished incident slowed its link relative to the preceding hour."""
    return incidents.compute_speed_impact(
        load(spark, data_dir, "incident_reports"), load(spark, data_dir, "traffic_data")
    )


def rain_speed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each link's speed in dry and rainy hours, using the latest forecast as of each reading."""
    tables = (
        load(spark, data_dir, name)
        for name in ("traffic_data", "road_links", "weather_forecasts")
    )
    return weather.compute_speed_by_weather(*tables)


def road_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's hourly travel time and flag whether all of its links were measured."""
    return roads.compute_road_travel_times(
        load(spark, data_dir, "traffic_data"), load(spark, data_dir, "road_links")
    )


def district_speed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up speed by district and day, weighting link-hours equally so frequently polled links do not dominate."""
    return roads.compute_district_rollup(
        load(spark, data_dir, "traffic_data"), load(spark, data_dir, "road_links")
    )


def neighbour_speed_correlation(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Compute the speed correlation between each link and the links directly downstream."""
    readings = load(spark, data_dir, "traffic_data")
    road_links = load(spark, data_dir, "road_links")
    return roads.compute_neighbour_correlation(readings, road_links, min_hours)


def congestion_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each link's delay to rush hours, incidents, downstream queues, rain and other causes."""
    return causes.attribute_delay_by_cause(
        *(load(spark, data_dir, name) for name in _TABLES)
    )
