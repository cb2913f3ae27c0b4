"""Forecast each link's mean speed one hour ahead."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import HOUR, hour_start
from roadpulse.models import linear
from roadpulse.models.habits import (
    compute_baselines,
    log_speed,
    speed_from_log,
    with_baseline,
)
from roadpulse.scratch import materialize
from roadpulse.serving.readings import get_latest_timestamp

logger = logging.getLogger(__name__)

TEST_HOURS = 24

# Each feature is a log speed minus the target hour's baseline. The default weights predict the previous hour's speed.
_DEFAULT_WEIGHTS = {
    "last_hour": 1.0,
    "last_reading": 0.0,
    "last_usual": 0.0,
    "link_level": 0.0,
}


def _with_features(hourly_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add lag features from each link's previous observed hour. Expects one row per link and hour."""
    link_window = Window.partitionBy("link_id").orderBy("hour_start")
    lag_cols = {
        "last_speed": "actual_speed",
        "last_hour": "log_mean",
        "last_reading": "log_last",
        "last_usual": "usual",
    }
    lagged_df = (
        with_baseline(hourly_df, baselines, "hour_start")
        .withColumns(
            {name: F.lag(source).over(link_window) for name, source in lag_cols.items()}
        )
        .where(F.col("last_speed").isNotNull())
        .withColumns(
            {"usual": F.coalesce("usual", "last_hour"), "link_level": F.col("level")}
        )
    )
    return lagged_df.withColumns(
        {name: F.expr(f"coalesce({name} - usual, 0)") for name in _DEFAULT_WEIGHTS}
    )


def backtest(readings: DataFrame, model_path: str) -> DataFrame:
    """Train on all but the last `TEST_HOURS`, save and reload the model, and forecast the held-out hours.

    The forecast is the link's time-of-week baseline, adjusted by how far the last observed hour and its final
    reading deviated from the baseline. The mean absolute errors are logged and saved under `metrics`.
    """
    spark = readings.sparkSession
    in_test = (
        F.col("hour_start")
        >= (get_latest_timestamp(readings) // HOUR - TEST_HOURS + 1) * HOUR
    )
    hourly_df = filter_valid_speeds(readings).groupBy(
        "link_id", hour_start().alias("hour_start")
    )
    hourly_df = hourly_df.agg(
        F.avg("avg_speed").alias("actual_speed"),
        log_speed(F.avg("avg_speed")).alias("log_mean"),
        log_speed(F.max_by("avg_speed", "timestamp")).alias("log_last"),
    )
    hourly_df = materialize(hourly_df).withColumn(
        "known", F.when(~in_test, F.col("log_mean"))
    )

    baselines = materialize(compute_baselines(hourly_df, "hour_start"))
    train_df = _with_features(hourly_df.where(~in_test), baselines).selectExpr(
        *_DEFAULT_WEIGHTS, "log_mean - usual AS label"
    )
    linear.SpeedModel(
        baselines, linear.fit_least_squares(train_df, _DEFAULT_WEIGHTS)
    ).save(model_path)

    model = linear.SpeedModel.load(spark, model_path)
    predicted = speed_from_log(F.col("usual") + model.weighted_sum())
    forecasts = materialize(
        _with_features(hourly_df, model.habits)
        .where(in_test)
        .select(
            "link_id",
            "hour_start",
            "actual_speed",
            "last_speed",
            predicted.alias("predicted_speed"),
        )
    )
    errors = forecasts.selectExpr(
        "avg(abs(predicted_speed - actual_speed)) AS model_error",
        "avg(abs(last_speed - actual_speed)) AS last_error",
    ).first()
    logger.info("mean absolute error: %s for the model, %s for the last speed", *errors)
    linear.write_scalars(spark, errors.asDict(), f"{model_path}/metrics")
    return forecasts
