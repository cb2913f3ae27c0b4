"""Analytics queries over the traffic readings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import series, sketches, speeds
from roadpulse.scratch import scratch_path
from roadpulse.sources.datasets import load
from roadpulse.sources.tables import VersionedTable


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's typical speed by hour of day, for weekdays and weekends."""
    return speeds.compute_weekly_profile(load(spark, data_dir, "traffic_data"))


def speed_anomalies(
    spark: SparkSession, data_dir: str, spreads: float = 6
) -> DataFrame:
    """Detect readings whose speed is an outlier for their link and time of day."""
    return speeds.detect_anomalies(load(spark, data_dir, "traffic_data"), spreads)


def slowest_links_by_hour(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the slowest links in each hour."""
    return speeds.rank_slowest_links_by_hour(
        load(spark, data_dir, "traffic_data"), count
    )


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time reliability metrics per link from exact percentiles."""
    return speeds.compute_travel_time_reliability(load(spark, data_dir, "traffic_data"))


def rolling_speed(
    spark: SparkSession, data_dir: str, window_s: int = 3600
) -> DataFrame:
    """Compute each link's rolling mean speed and the change from its previous reading."""
    return series.compute_rolling_means(load(spark, data_dir, "traffic_data"), window_s)


def daily_time_weighted_speed(
    spark: SparkSession, data_dir: str, max_hold_s: float = 1800
) -> DataFrame:
    """Compute daily coverage and mean speed, time-weighted to avoid bias from irregular polling."""
    return series.compute_daily_time_weighted_means(
        load(spark, data_dir, "traffic_data"), max_hold_s
    )


def speed_grid_fill(
    spark: SparkSession, data_dir: str, step_s: int = 600, max_gap_s: float = 3600
) -> DataFrame:
    """Resample irregular readings to a fixed time grid, interpolating short gaps."""
    return series.resample_to_grid(
        load(spark, data_dir, "traffic_data"), step_s, max_gap_s
    )


def congestion_episodes(
    spark: SparkSession,
    data_dir: str,
    slow_below: float = series.JAM_BELOW_KMH,
    max_gap_s: float = 1800,
    min_seconds: float = 1200,
) -> DataFrame:
    """Detect sustained periods of low speed on each link."""
    return series.detect_congestion_episodes(
        load(spark, data_dir, "traffic_data"), slow_below, max_gap_s, min_seconds
    )


def approx_speed_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of mergeable daily sketches and estimate each link's speed percentiles from it."""
    path = output or scratch_path(spark, "speed-summaries")
    sketch_table = VersionedTable(
        spark, path, sketches.SPEED_SKETCH_SCHEMA, ["link_id", "day"]
    )
    sketch_table.replace(
        sketches.build_daily_speed_sketches(load(spark, data_dir, "traffic_data"))
    )
    return sketches.estimate_speed_percentiles(sketch_table.read())


def approx_active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting links per hour and over the trailing 24 hours."""
    return sketches.estimate_active_links(load(spark, data_dir, "traffic_data"))


def sample_per_link(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to `size` readings per link."""
    return sketches.sample_readings_per_link(
        load(spark, data_dir, "traffic_data"), size, seed
    )
