"""Detect incidents from readings alone, using historical incident reports as training labels."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import DAY
from roadpulse.fusion.incidents import with_incident_label
from roadpulse.models import linear
from roadpulse.models.habits import compute_baselines, log_speed, with_baseline
from roadpulse.scratch import materialize
from roadpulse.serving.readings import get_latest_timestamp

logger = logging.getLogger(__name__)

TEST_SECONDS = 2 * DAY

# Features are log speed differences. The default weights give higher scores to speeds below the baseline.
_DEFAULT_WEIGHTS = {"against_usual": -1.0, "against_level": 0.0}


def _with_features(df: DataFrame, baselines: DataFrame) -> DataFrame:
    return with_baseline(df, baselines).selectExpr(
        "*",
        "coalesce(log_speed - usual, 0) AS against_usual",
        "coalesce(log_speed - level, 0) AS against_level",
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC, or None if either class is missing."""
    if not linear.has_both_labels(scored):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored
    )


def backtest(readings: DataFrame, reports: DataFrame, model_path: str) -> DataFrame:
    """Train on all but the last `TEST_SECONDS`, save and reload the model, and score the held-out readings.

    The model is a logistic regression on each speed's deviation from the link's time-of-week baseline and from its
    overall mean. The ROC AUC is logged and saved under `metrics`.
    """
    spark = readings.sparkSession
    in_test = F.col("timestamp") >= get_latest_timestamp(readings) - TEST_SECONDS
    speeds = filter_valid_speeds(readings).select(
        "link_id", "timestamp", log_speed("avg_speed").alias("log_speed")
    )
    speeds = speeds.withColumn("known", F.when(~in_test, F.col("log_speed")))

    baselines = materialize(compute_baselines(speeds))
    train_df = _with_features(
        with_incident_label(speeds.where(~in_test), reports), baselines
    )
    linear.SpeedModel(baselines, linear.fit_logistic(train_df, _DEFAULT_WEIGHTS)).save(
        model_path
    )

    model = linear.SpeedModel.load(spark, model_path)
    score = 1 / (1 + F.exp(-model.weighted_sum()))
    test_df = _with_features(
        with_incident_label(speeds.where(in_test), reports), model.habits
    )
    scored = materialize(
        test_df.select("link_id", "timestamp", "label", score.alias("score"))
    )
    auc = area_under_roc(scored)
    logger.info("area under the ROC curve: %s", auc)
    linear.write_scalars(spark, {"area_under_roc": auc}, f"{model_path}/metrics")
    return scored
