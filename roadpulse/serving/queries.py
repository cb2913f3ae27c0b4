"""Dashboard queries over the tables in a data directory. `now` defaults to the latest stored reading's timestamp."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.clock import MINUTE
from roadpulse.scratch import scratch_path
from roadpulse.serving import cameras, readings, requests, rules
from roadpulse.sources.datasets import load, get_latest_reading_time

DEFAULT_LINK = "9000000100"


def recent_page(
    spark: SparkSession,
    data_dir: str,
    minutes: int = rules.DEFAULT_MINUTES,
    skip: int = 0,
    limit: int = rules.DEFAULT_RECENT_LIMIT,
    now: float | None = None,
) -> DataFrame:
    """Return a page of the latest readings in the `minutes` before `now`.

    Unlike this query, `TrafficApi.recent` defaults `now` to wall-clock time.
    """
    now = get_latest_reading_time(spark, data_dir) if now is None else now
    traffic = load(spark, data_dir, "traffic_data", since=now - minutes * MINUTE)
    return readings.recent(traffic, minutes, skip, limit, now)


def recent_latest_per_link(
    spark: SparkSession,
    data_dir: str,
    minutes: int = rules.MAX_MINUTES,
    skip: int = 3,
    limit: int = rules.MAX_RECENT_LIMIT,
    now: float | None = None,
) -> DataFrame:
    """Deduplicate a page of recent readings, keeping each link's latest reading on that page."""
    return readings.deduplicate_by_link(
        recent_page(spark, data_dir, minutes, skip, limit, now)
    )


def link_history(
    spark: SparkSession,
    data_dir: str,
    link_id: str = DEFAULT_LINK,
    limit: int = rules.DEFAULT_HISTORY_LIMIT,
) -> DataFrame:
    """Return the latest readings for one link. `TrafficApi.link` raises `NotFound` for an empty result."""
    return readings.get_link_history(
        load(spark, data_dir, "traffic_data"), link_id, limit
    )


def link_history_latest(
    spark: SparkSession, data_dir: str, link_id: str = DEFAULT_LINK
) -> DataFrame:
    """Return only the latest reading from one link's history."""
    return readings.deduplicate_by_link(link_history(spark, data_dir, link_id))


def link_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the network: the latest reading for every link."""
    return readings.get_latest_per_link(load(spark, data_dir, "traffic_data"))


def link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed and reading count per link, over the whole store."""
    return readings.statistics(load(spark, data_dir, "traffic_data"))


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's statistics table with speed labels."""
    return readings.format_statistics_table(load(spark, data_dir, "traffic_data"))


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result counts shown on the dashboard."""
    return readings.count_results(
        load(spark, data_dir, "traffic_data"),
        now=get_latest_reading_time(spark, data_dir),
    )


def smoke_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary stored readings as an ingestion smoke test."""
    return readings.sample_readings(load(spark, data_dir, "traffic_data"))


def response_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that would violate the API's response schema."""
    return readings.find_invalid_fields(load(spark, data_dir, "traffic_data"))


def link_history_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every link's default history response to a serving table."""
    traffic = load(spark, data_dir, "traffic_data")
    return readings.export_histories(
        spark, traffic, output or scratch_path(spark, "histories")
    ).read()


def camera_list_response(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all cameras as one JSON response. `TrafficApi.cctv_list` raises `NotFound` for an empty table."""
    return cameras.publish_list_response(
        load(spark, data_dir, "cctv_streams"),
        output or scratch_path(spark, "camera-list"),
    )


def camera_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cameras assigned to the dashboard's four video slots."""
    return cameras.assign_video_slots(load(spark, data_dir, "cctv_streams"))


def camera_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each logged single-camera request."""
    return requests.build_camera_responses(
        load(spark, data_dir, "api_requests"), load(spark, data_dir, "cctv_streams")
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the API's defaults to each logged request and validate its parameter bounds."""
    validated = requests.validate_requests(load(spark, data_dir, "api_requests"))
    return validated.select(
        "request_id", "verdict", "window_minutes", "skip_rows", "limit_rows"
    )


def recent_requests_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged request for recent readings as of its request time."""
    return requests.answer_recent(
        load(spark, data_dir, "api_requests"), load(spark, data_dir, "traffic_data")
    )


def link_requests_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged link history request as of its request time."""
    return requests.answer_history(
        load(spark, data_dir, "api_requests"), load(spark, data_dir, "traffic_data")
    )


def approx_popular_links(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find frequently requested links whose responses are worth precomputing."""
    return requests.find_popular_links(
        load(spark, data_dir, "api_requests"), min_percent
    )
