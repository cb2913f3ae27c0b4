"""Per-link baseline speeds by time of week, shared by all speed models. Speeds are log-transformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import hour_of_day, is_weekend
from roadpulse.functions.numbers import clamp
from roadpulse.operators.joins import join_lookup

# Quantizing to multiples of a power of two keeps sums exact, so baselines do not depend on task completion order.
_LOG_STEPS = 2**20
_MAX_LOG_SPEED = 700

# Pseudo-count used to smooth each time-of-week slot towards the link's overall mean.
_LEVEL_WEIGHT = 0.5


def log_speed(speed: Column | str) -> Column:
    return F.rint(F.log(speed) * _LOG_STEPS) / _LOG_STEPS


def speed_from_log(log_value: Column) -> Column:
    """Convert a log speed back to a speed, clamped so that the result is finite and positive."""
    return F.exp(clamp(log_value, -_MAX_LOG_SPEED, _MAX_LOG_SPEED))


def _week_slot(time_col: str) -> Column:
    """Return the time-of-week slot: 0-23 for weekday hours and 24-47 for weekend hours."""
    return hour_of_day(time_col) + 24 * is_weekend(time_col).cast("int")


def compute_baselines(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Aggregate `known` (a nullable log speed) into each link's mean (`level`) and per-slot count and sum (`slots`)."""
    return compute_baselines_from_sums(
        df.selectExpr("link_id", time_col, "1 AS n", "known AS total"), time_col
    )


def compute_baselines_from_sums(
    sums: DataFrame, time_col: str = "timestamp"
) -> DataFrame:
    """Compute baselines from log speed counts (`n`) and sums (`total`), each covering a period within one hour."""
    by_slot = sums.where(F.col("total").isNotNull()).groupBy(
        "link_id", _week_slot(time_col).alias("slot")
    )
    slot_totals = by_slot.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return slot_totals.groupBy("link_id").agg(
        (F.sum("total") / F.sum("n")).alias("level"),
        F.map_from_entries(
            F.collect_list(F.struct("slot", F.struct("n", "total")))
        ).alias("slots"),
    )


def with_baseline(
    df: DataFrame, baselines: DataFrame, time_col: str = "timestamp"
) -> DataFrame:
    """Add the link's mean log speed (`level`) and slot baseline (`usual`); both are null if it has no baseline.

    Each row's `known` value is excluded from its slot (leave-one-out), so that training rows resemble unseen rows.
    """
    joined = join_lookup(df, baselines, ["link_id"], "left")
    baseline = F.expr(f"""
        (coalesce(habit.total, 0) - coalesce(known, 0) + {_LEVEL_WEIGHT}D * level)
        / (coalesce(habit.n, 0) - int(known IS NOT NULL) + {_LEVEL_WEIGHT}D)""")
    with_slot_stats = joined.withColumn(
        "habit", F.try_element_at("slots", _week_slot(time_col))
    )
    return with_slot_stats.select(*df.columns, "level", baseline.alias("usual"))
