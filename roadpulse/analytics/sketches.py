"""Approximate analytics over readings: mergeable sketches and stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import HOUR, hour_start, utc_day
from roadpulse.operators.ranking import top_per_key

SPEED_SKETCH_SCHEMA = "link_id string, day date, n_readings bigint, sketch binary"

# A KLL sketch of this size has a rank error below 0.4% at 99% confidence, regardless of the number of merges.
KLL_SIZE = 800
# 2**15 HyperLogLog registers give a standard error of about 0.6%.
HLL_BITS = 15


def build_daily_speed_sketches(readings: DataFrame) -> DataFrame:
    """Build one mergeable KLL sketch of valid speeds per link and day."""
    by_day = filter_valid_speeds(readings).groupBy("link_id", utc_day().alias("day"))
    return by_day.agg(
        F.count("*").alias("n_readings"),
        F.kll_sketch_agg_double("avg_speed", KLL_SIZE).alias("sketch"),
    )


def estimate_speed_percentiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each link's 15th, 50th and 85th speed percentiles across all days in `daily_sketches`."""
    merged = daily_sketches.groupBy("link_id").agg(
        F.sum("n_readings").alias("n_readings"),
        F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in (15, 50, 85)
    )
    return merged.select("link_id", "n_readings", *estimates)


def estimate_active_links(readings: DataFrame) -> DataFrame:
    """Estimate distinct links per hour and over the trailing 24 hours by merging hourly HyperLogLog sketches."""
    # Hash the id first because the sketch ignores empty strings.
    hourly_sketches = readings.groupBy(hour_start().alias("own_hour")).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg(F.xxhash64("link_id"), HLL_BITS).alias("sketch"),
    )
    window_hours = F.expr(f"sequence(own_hour, own_hour + {23 * HOUR}, {HOUR})")
    exploded = hourly_sketches.withColumn("hour_start", F.explode_outer(window_hours))
    is_current_hour = F.col("own_hour").eqNullSafe(F.col("hour_start"))
    windows = exploded.groupBy("hour_start").agg(
        F.max(F.when(is_current_hour, F.col("n_readings"))).alias("n_readings"),
        F.max(F.when(is_current_hour, F.hll_sketch_estimate("sketch"))).alias(
            "links_hour"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("links_24h"),
    )
    return windows.where(F.col("n_readings").isNotNull())


def sample_readings_per_link(
    readings: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `size` readings per link, ranked by a hash of seed and key so that row order has no effect."""
    sample_hash = F.xxhash64(F.lit(seed), "link_id", "timestamp")
    sampled = top_per_key(
        readings.withColumn("lot", sample_hash), ["link_id"], ["lot", "timestamp"], size
    )
    sampled = sampled.withColumn(
        "draw_no",
        F.row_number().over(Window.partitionBy("link_id").orderBy("timestamp")),
    )
    link_counts = readings.groupBy("link_id").agg(F.count("*").alias("n_stored"))
    sampled_with_counts = sampled.join(link_counts, "link_id")
    return sampled_with_counts.select(
        "link_id", "draw_no", "avg_speed", "travel_time", "timestamp", "n_stored"
    )
