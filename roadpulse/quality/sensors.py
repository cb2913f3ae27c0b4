"""Plausibility checks on sensor readings, beyond the collector's validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numbers import KMH_PER_METRE_PER_SECOND, is_finite, is_positive
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.quantiles import exact_median
from roadpulse.operators.runs import find_runs
from roadpulse.schemas import READING_COLUMNS
from roadpulse.scratch import materialize


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 6, min_seconds: float = 1800
) -> DataFrame:
    """Find long runs of identical speed and travel time per link. Incomplete readings do not break a run."""
    complete_readings = readings.where(
        is_finite("avg_speed") & F.col("travel_time").isNotNull()
    )
    is_long_run = (F.col("n_rows") >= min_readings) & (
        F.col("ended_at") - F.col("started_at") >= min_seconds
    )
    runs = find_runs(
        complete_readings,
        "link_id",
        "timestamp",
        ["avg_speed", "travel_time"],
        keep=is_long_run,
    )
    return runs.selectExpr(
        "link_id",
        "started_at",
        "ended_at",
        "n_rows AS n_readings",
        "avg_speed",
        "travel_time",
    )


def find_length_outliers(readings: DataFrame, factor: float = 2) -> DataFrame:
    """Find readings whose implied length (speed * time) is over `factor` times above or below the link's median."""
    products = readings.where(is_positive("avg_speed") & (F.col("travel_time") > 0))
    products = products.withColumn("product", F.col("avg_speed") * F.col("travel_time"))
    medians = materialize(
        exact_median(products, ["link_id"], "product", "typical").drop("n_rows")
    )
    is_outlier = (F.col("product") > F.col("typical") * factor) | (
        F.col("product") < F.col("typical") / factor
    )
    outliers = join_lookup(products, medians, ["link_id"]).where(is_outlier)
    return outliers.select(
        *READING_COLUMNS,
        (F.col("product") / KMH_PER_METRE_PER_SECOND).alias("implied_length_m"),
        (F.col("typical") / KMH_PER_METRE_PER_SECOND).alias("typical_length_m"),
    )
