"""Per-link speed time series: rolling means, resampling, time-weighted means and congestion detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import DAY, HOUR, period_index, utc_day
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.runs import find_runs
from roadpulse.operators.sequences import with_next, with_previous, with_rolling_sum
from roadpulse.scratch import materialize
from roadpulse.settings import SLICE_ROWS

JAM_BELOW_KMH = 20

# Generate grid points in chunks so that a multi-year gap does not build one huge array.
_GRID_CHUNK_SIZE = 4096


def _compute_rolling_means_by_period(
    speeds: DataFrame, period_stats: DataFrame, period_s: int, window_s: int
) -> DataFrame:
    """Compute rolling aggregates partitioned by link and period, replicating the lookback rows each partition needs."""
    overlaps_next = period_index(F.col("timestamp") + window_s, period_s) > F.col(
        "period"
    )
    period_offsets = F.when(overlaps_next, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    replicated = speeds.withColumn("ahead", F.explode(period_offsets)).withColumn(
        "period", F.expr("period + ahead")
    )
    last_readings = period_stats.where(
        F.col("next_period") - overlaps_next.cast("int") > F.col("period")
    )
    carried_forward = last_readings.selectExpr(
        "link_id", "timestamp", "avg_speed", "next_period AS period", "1 AS ahead"
    )
    period_window = Window.partitionBy("link_id", "period").orderBy("timestamp")
    trailing_window = period_window.rangeBetween(-window_s, Window.currentRow)
    window_cols = {
        "previous_speed": F.lag("avg_speed").over(period_window),
        "n_window": F.count("*").over(trailing_window),
        "window_sum": F.sum("avg_speed").over(trailing_window),
    }
    return (
        replicated.unionByName(carried_forward)
        .withColumns(window_cols)
        .where("ahead = 0")
        .drop("ahead")
    )


def compute_rolling_means(readings: DataFrame, window_s: int = HOUR) -> DataFrame:
    """Return each valid reading with its trailing mean speed and the change from the previous reading.

    The first pass finds the row count and last reading per link and period (at least a day). The second computes the
    window aggregates. Skewed links, which have an oversized period, use running sums over slices instead.
    """
    period_s = max(DAY, window_s)
    speeds = filter_valid_speeds(readings).withColumn(
        "period", period_index("timestamp", period_s)
    )
    last_reading_aggs = F.max("timestamp").alias("timestamp"), F.max_by(
        "avg_speed", "timestamp"
    ).alias("avg_speed")
    period_stats = speeds.groupBy("link_id", "period").agg(
        F.count("*").alias("n_rows"), *last_reading_aggs
    )
    next_period = F.lead("period").over(Window.partitionBy("link_id").orderBy("period"))
    period_stats = materialize(period_stats.withColumn("next_period", next_period))
    skewed_links = (
        period_stats.where(F.col("n_rows") > SLICE_ROWS.of(speeds))
        .select("link_id")
        .distinct()
    )
    if skewed_links.isEmpty():
        totals = _compute_rolling_means_by_period(
            speeds, period_stats, period_s, window_s
        )
    else:
        skewed, non_skewed = (
            join_lookup(speeds, skewed_links, ["link_id"], how)
            for how in ("left_semi", "left_anti")
        )
        skewed = materialize(
            with_previous(
                materialize(skewed), "link_id", "timestamp", previous_speed="avg_speed"
            )
        )
        totals = _compute_rolling_means_by_period(
            non_skewed, period_stats, period_s, window_s
        )
        totals = totals.unionByName(
            with_rolling_sum(skewed, "link_id", "timestamp", "avg_speed", window_s)
        )
    return totals.selectExpr(
        "link_id",
        "timestamp",
        "avg_speed",
        "n_window",
        "window_sum / n_window AS rolling_mean",
        "avg_speed - previous_speed AS speed_change",
    )


def compute_daily_time_weighted_means(
    readings: DataFrame, max_hold_s: float = 1800
) -> DataFrame:
    """Compute daily mean speeds, weighting each reading by the time until the next, capped at `max_hold_s`."""
    intervals = with_next(
        filter_valid_speeds(readings), "link_id", "timestamp", next_at="timestamp"
    )
    intervals = intervals.withColumn(
        "held_until", F.least("next_at", F.col("timestamp") + max_hold_s)
    )
    days = F.sequence(period_index("timestamp", DAY), period_index("held_until", DAY))
    overlap_s = F.expr(
        f"least(held_until, (day_no + 1D) * {DAY}) - greatest(timestamp, day_no * {DAY}D)"
    )
    return (
        intervals.withColumn("day_no", F.explode(days))
        .withColumn("held", overlap_s)
        .where("held > 0")
        .groupBy("link_id", utc_day(F.col("day_no") * float(DAY)).alias("day"))
        .agg(
            F.sum("held").alias("covered_s"),
            F.expr("sum(avg_speed * held) / sum(held) AS mean_speed"),
        )
    )


def resample_to_grid(
    readings: DataFrame, step_s: int = 600, max_gap_s: float = HOUR
) -> DataFrame:
    """Resample each link's speed to multiples of `step_s` in its time range, labelled observed, interpolated or gap.

    Each reading generates the grid times after the previous reading, up to and including its own timestamp.
    """
    intervals = with_previous(
        filter_valid_speeds(readings),
        "link_id",
        "timestamp",
        before_at="timestamp",
        before="avg_speed",
    )
    intervals = intervals.withColumns(
        {
            "first_point": F.coalesce(
                period_index("before_at", step_s) + 1,
                F.ceil(F.col("timestamp") / step_s),
            ),
            "last_point": period_index("timestamp", step_s),
        }
    )
    grid_points = (
        intervals.where("first_point <= last_point")
        .withColumn(
            "chunk",
            F.expr(f"explode(sequence(first_point, last_point, {_GRID_CHUNK_SIZE}))"),
        )
        .withColumn(
            "point",
            F.expr(
                f"explode(sequence(chunk, least(chunk + {_GRID_CHUNK_SIZE - 1}, last_point)))"
            ),
        )
        .withColumn("grid_time", F.col("point") * step_s)
    )
    is_observed = F.col("grid_time") == F.col("timestamp")
    can_interpolate = F.col("timestamp") - F.col("before_at") <= max_gap_s
    interpolated_speed = F.expr(
        "before + (avg_speed - before) * ((grid_time - before_at) / (timestamp - before_at))"
    )
    return grid_points.select(
        "link_id",
        "grid_time",
        F.when(is_observed, F.col("avg_speed"))
        .when(can_interpolate, interpolated_speed)
        .alias("speed"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("gap")
        .alias("source"),
    )


def detect_congestion_episodes(
    readings: DataFrame,
    speed_threshold: float = JAM_BELOW_KMH,
    max_gap_s: float = 1800,
    min_duration_s: float = 1200,
) -> DataFrame:
    """Detect sustained runs of slow readings. A non-slow reading or a gap longer than `max_gap_s` ends a run."""
    speeds = filter_valid_speeds(readings).withColumn(
        "slow", F.col("avg_speed") < speed_threshold
    )
    is_episode = F.col("slow") & (
        F.col("ended_at") - F.col("started_at") >= min_duration_s
    )
    aggregations = {"min_speed": (F.min, F.col("avg_speed"))}
    runs = find_runs(
        speeds,
        "link_id",
        "timestamp",
        ["slow"],
        is_episode,
        aggregations,
        max_gap=max_gap_s,
    )
    return runs.selectExpr(
        "link_id", "started_at", "ended_at", "n_rows AS n_readings", "min_speed"
    )
