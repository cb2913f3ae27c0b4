"""Build the denormalized dashboard table: one row per link with its latest state from every feed."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numbers import is_finite
from roadpulse.fusion.incidents import get_latest_incident_reports
from roadpulse.fusion.weather import get_rain_as_of
from roadpulse.operators.joins import join_lookup
from roadpulse.schemas import (
    CAMERA_COLUMNS,
    DISTRICT_FEEDS,
    FEEDS,
    LINK_FEEDS,
    READING_COLUMNS,
)
from roadpulse.scratch import materialize
from roadpulse.serving.readings import get_latest_per_link, get_latest_timestamp
from roadpulse.sources.datasets import load
from roadpulse.sources.tables import VersionedTable


def fuse_links(
    readings: DataFrame,
    road_links: DataFrame,
    reports: DataFrame,
    forecasts: DataFrame,
    now: float,
) -> DataFrame:
    """Enrich each link's latest reading with its road, plus the open incident count and rain as of `now`."""
    is_open = (F.col("started_at") <= now) & (
        F.col("ended_at").isNull() | (F.col("ended_at") > now)
    )
    incident_counts = (
        get_latest_incident_reports(reports)
        .where(is_open)
        .groupBy("link_id")
        .agg(F.count("*").alias("open_incidents"))
    )
    links = (
        get_latest_per_link(readings)
        .join(road_links, "link_id", "left")
        .join(incident_counts, "link_id", "left")
    )
    fused = join_lookup(
        links, get_rain_as_of(forecasts, now), ["district"], "left"
    ).fillna({"open_incidents": 0})
    return fused.select(
        *READING_COLUMNS, "road_name", "district", "open_incidents", "rain_mm"
    )


def _parse_notices(feeds: DataFrame) -> DataFrame:
    """Parse and deduplicate auxiliary feed notices, dropping those without a location or a finite timestamp."""
    schema = "link_id string, district string, detail string, timestamp double"
    parsed = feeds.select("topic", F.inline(F.array(F.from_json("text", schema))))
    location = F.when(F.col("topic").isin(*LINK_FEEDS), F.col("link_id")).otherwise(
        F.col("district")
    )
    notices = parsed.where(F.col("topic").isin(*FEEDS)).select(
        "topic", location.alias("place"), "timestamp", "detail"
    )
    return notices.where(F.col("place").isNotNull() & is_finite("timestamp")).distinct()


def _pivot_feed_summaries(
    summaries: DataFrame, topic_prefixes: Mapping[str, str], join_key: str
) -> DataFrame:
    aggregates = [
        F.max(F.when(F.col("topic") == topic, F.col(source_column))).alias(
            f"{prefix}_{suffix}"
        )
        for topic, prefix in topic_prefixes.items()
        for suffix, source_column in (
            ("detail", "newest.detail"),
            ("at", "newest.timestamp"),
            ("count", "n_notices"),
        )
    ]
    return (
        summaries.where(F.col("topic").isin(*topic_prefixes))
        .groupBy(F.col("place").alias(join_key))
        .agg(*aggregates)
    )


def fuse_feeds(
    links: DataFrame, feeds: DataFrame, until: float = math.inf
) -> DataFrame:
    """Add three columns per auxiliary feed to the output of `fuse_links`, joining on link or district.

    `feeds` must have `topic` and `text` columns. Only notices timestamped at or before `until` are included:
    `<feed>_detail` and `<feed>_at` come from the latest one, and `<feed>_count` is their count.
    """
    grouped_notices = (
        _parse_notices(feeds)
        .where(F.col("timestamp") <= until)
        .groupBy("topic", "place")
    )
    latest_notice = F.max(F.struct("timestamp", "detail")).alias("newest")
    summaries = materialize(
        grouped_notices.agg(latest_notice, F.count("*").alias("n_notices"))
    )
    by_link = _pivot_feed_summaries(summaries, LINK_FEEDS, "link_id")
    by_district = _pivot_feed_summaries(summaries, DISTRICT_FEEDS, "district")
    fused = join_lookup(
        links.join(by_link, "link_id", "left"), by_district, ["district"], "left"
    )
    default_counts = {f"{prefix}_count": 0 for prefix in FEEDS.values()}
    return fused.fillna(default_counts).select(
        *links.columns, *by_link.columns[1:], *by_district.columns[1:]
    )


def fuse_cameras(
    links: DataFrame, cameras: DataFrame, camera_links: DataFrame
) -> DataFrame:
    """Add `cameras`, an array of the link's stored cameras, deduplicated and sorted by ID.

    The array length is bounded by the size of the camera table.
    """
    link_camera_pairs = camera_links.selectExpr("link_id", "camera_id AS id").distinct()
    camera_array = F.sort_array(F.collect_list(F.struct(*CAMERA_COLUMNS))).alias(
        "cameras"
    )
    cameras_by_link = (
        join_lookup(link_camera_pairs, cameras.select(CAMERA_COLUMNS), ["id"])
        .groupBy("link_id")
        .agg(camera_array)
    )
    return links.join(cameras_by_link, "link_id", "left").withColumn(
        "cameras", F.coalesce("cameras", F.array())
    )


def fuse_all(
    readings: DataFrame, feeds: DataFrame, data_dir: str, now: float | None = None
) -> DataFrame:
    """Build the full dashboard table as of `now`, using the roads, incidents, forecasts and cameras in `data_dir`.

    If `now` is omitted, all readings and notices are included, and incidents and rain are evaluated as of the
    latest reading.
    """
    load_table = partial(load, readings.sparkSession, data_dir)
    until = math.inf if now is None else now
    now = get_latest_timestamp(readings) if now is None else now
    enrichment_tables = map(
        load_table, ["road_links", "incident_reports", "weather_forecasts"]
    )
    links = fuse_links(
        readings.where(F.col("timestamp") <= until), *enrichment_tables, now=now
    )
    return fuse_cameras(
        fuse_feeds(links, feeds, until),
        load_table("cctv_streams"),
        load_table("camera_links"),
    )


def refresh_fused_table(fused: DataFrame, path: str) -> DataFrame:
    """Overwrite the fused table at `path` and read it back. On failure, the previous version remains readable."""
    table = VersionedTable(
        fused.sparkSession, path, fused.schema.toNullable().toDDL(), ["link_id"]
    )
    table.replace(fused)
    return table.read()
