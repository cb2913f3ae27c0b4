"""Speed and travel time statistics, and anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import hour_of_day, hour_start, is_weekend
from roadpulse.functions.numbers import is_positive
from roadpulse.operators.quantiles import (
    exact_median,
    exact_percentiles,
    with_median_and_mad,
)
from roadpulse.operators.ranking import top_per_key

LINK_HOUR_KEYS = ["link_id", "hour_start"]
WEEK_SLOT_KEYS = ["link_id", "day_type", "hour_of_day"]


def filter_valid_speeds(readings: DataFrame) -> DataFrame:
    """Select link, timestamp and speed where the speed is finite and positive. The collector uses 0 for missing."""
    return readings.where(is_positive("avg_speed")).select(
        "link_id", "timestamp", "avg_speed"
    )


def with_week_slot(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    day_type = F.when(is_weekend(time_col), "weekend").otherwise("weekday")
    return df.withColumns({"day_type": day_type, "hour_of_day": hour_of_day(time_col)})


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the mean `speed` of valid readings per link and hour."""
    by_hour = filter_valid_speeds(readings).groupBy(
        "link_id", hour_start().alias("hour_start")
    )
    return by_hour.agg(F.avg("avg_speed").alias("speed"))


def compute_hourly_medians(readings: DataFrame) -> DataFrame:
    """Compute the `median_speed` and count (`n_rows`) of valid readings per link and hour."""
    speeds = filter_valid_speeds(readings).withColumn("hour_start", hour_start())
    return exact_median(speeds, LINK_HOUR_KEYS, "avg_speed", "median_speed")


def compute_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean, median and standard deviation of speed by link, weekday/weekend and hour of day."""
    moments = [
        F.avg("avg_speed").alias("mean_speed"),
        F.stddev_samp("avg_speed").alias("stddev_speed"),
    ]
    profile = exact_median(
        with_week_slot(filter_valid_speeds(readings)),
        WEEK_SLOT_KEYS,
        "avg_speed",
        "median_speed",
        *moments
    )
    return profile.selectExpr(
        *WEEK_SLOT_KEYS,
        "n_rows AS n_readings",
        "mean_speed",
        "median_speed",
        "stddev_speed"
    )


def detect_anomalies(
    readings: DataFrame, mad_threshold: float = 6, min_readings: int = 10
) -> DataFrame:
    """Return readings more than `mad_threshold` median absolute deviations from their link's week-slot median."""
    speeds = with_median_and_mad(
        with_week_slot(filter_valid_speeds(readings)), WEEK_SLOT_KEYS, "avg_speed"
    )
    has_baseline = (F.col("n_rows") >= min_readings) & (F.col("spread") > 0)
    is_outlier = F.abs(F.col("avg_speed") - F.col("median")) > mad_threshold * F.col(
        "spread"
    )
    return speeds.where(has_baseline & is_outlier).selectExpr(
        "link_id",
        "timestamp",
        "avg_speed",
        "median AS typical_speed",
        "spread",
        "if(avg_speed < median, 'slow', 'fast') AS direction",
    )


def rank_slowest_links_by_hour(
    readings: DataFrame, count: int = 10, min_readings: int = 3
) -> DataFrame:
    """Return the `count` links with the lowest median speed in each hour."""
    hourly_medians = compute_hourly_medians(readings).where(
        F.col("n_rows") >= min_readings
    )
    ranked = top_per_key(
        hourly_medians, ["hour_start"], ["median_speed", "link_id"], count
    )
    return ranked.selectExpr(
        "hour_start", "position", "link_id", "median_speed", "n_rows AS n_readings"
    )


def compute_travel_time_reliability(readings: DataFrame) -> DataFrame:
    """Compute each link's travel time percentiles, buffer index and planning time index."""
    valid_readings = readings.where(F.col("travel_time") > 0)
    percentiles = exact_percentiles(
        valid_readings,
        ["link_id"],
        "travel_time",
        {"p10_s": 10, "p50_s": 50, "p95_s": 95},
    )
    return percentiles.withColumnRenamed("n_rows", "n_readings").withColumns(
        {
            "buffer_index": F.expr("(p95_s - p50_s) / p50_s"),
            "planning_index": F.expr("p95_s / p10_s"),
        }
    )
