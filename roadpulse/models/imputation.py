"""Impute missing and invalid speeds from neighbouring known readings."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadpulse.functions.clock import DAY, HOUR, period_index
from roadpulse.functions.numbers import is_positive
from roadpulse.models import linear
from roadpulse.models.habits import (
    compute_baselines_from_sums,
    log_speed,
    speed_from_log,
    with_baseline,
)
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.sequences import non_null_boundary_aggs, with_nearest_values
from roadpulse.scratch import materialize

# A valid speed is held out for evaluation if its timestamp, in whole seconds, is a multiple of this value.
HOLD_OUT_EVERY = 10
# Exponential decay constant: a neighbouring reading's weight falls to 1/e over this many seconds.
MEMORY_S = HOUR

_DEFAULT_WEIGHTS = {"before_pull": 0.5, "after_pull": 0.5}


def _summarize_days(df: DataFrame) -> DataFrame:
    """Precompute the row count, first and last known values, and hourly sums for each link and day."""
    hourly_df = df.groupBy(
        "link_id",
        period_index("timestamp", DAY).alias("day_no"),
        period_index("timestamp", HOUR),
    )
    sum_aggs = (
        F.count("known").alias("n"),
        F.sum("known").alias("total"),
        F.sum("speed").alias("speed_sum"),
    )
    hourly_df = hourly_df.agg(*non_null_boundary_aggs("timestamp", "known"), *sum_aggs)
    daily_aggs = {
        "_rows": F.sum,
        "_first": F.min,
        "_last": F.max,
        "n": F.sum,
        "speed_sum": F.sum,
    }
    return hourly_df.groupBy("link_id", "day_no").agg(
        F.collect_list(
            F.struct(F.col("_first.at").alias("timestamp"), "n", "total")
        ).alias("hours"),
        *(agg_fn(name).alias(name) for name, agg_fn in daily_aggs.items()),
    )


def estimate_speeds(readings: DataFrame) -> DataFrame:
    """Impute every invalid or held-out speed for links with at least one known speed.

    The estimate is the link's time-of-week baseline, adjusted towards the previous and next known readings with
    time-decayed weights. The coefficients are fitted by predicting each known reading from the others. For
    evaluation, held-out rows include their `actual_speed`, and all rows include `link_mean` as a naive benchmark.
    """
    valid_speed = F.when(is_positive("avg_speed"), F.col("avg_speed"))
    in_test = F.floor("timestamp") % HOLD_OUT_EVERY == 0
    speeds = readings.select(
        "link_id",
        "timestamp",
        F.when(in_test, valid_speed).alias("actual_speed"),
        F.when(~in_test, valid_speed).alias("speed"),
    )
    speeds = speeds.withColumn("known", log_speed("speed"))
    daily_df = materialize(_summarize_days(speeds))
    link_means = (
        daily_df.groupBy("link_id")
        .agg(F.try_divide(F.sum("speed_sum"), F.sum("n")).alias("link_mean"))
        .dropna()
    )
    baselines = materialize(
        compute_baselines_from_sums(daily_df.select("link_id", F.inline("hours")))
    )

    with_neighbours = with_baseline(
        with_nearest_values(
            speeds.drop("speed"), "link_id", "timestamp", "known", daily_df
        ),
        baselines,
    )
    feature_exprs = [
        f"coalesce(({side}.value - usual) * exp(-abs({side}.at - timestamp) / {MEMORY_S}), 0) AS {side}_pull"
        for side in ("before", "after")
    ]
    features_df = with_neighbours.selectExpr(
        "link_id",
        "timestamp",
        "actual_speed",
        "usual",
        "known - usual AS label",
        *feature_exprs,
    )
    # Accumulate the normal equations over the known rows in the same pass, so only the rows to impute are written.
    observation = Observation()
    observed_df = features_df.observe(
        observation, linear.normal_equations(_DEFAULT_WEIGHTS).alias("sums")
    )
    missing_df = materialize(observed_df.where("label IS NULL"))
    model = linear.SpeedModel(
        baselines, linear.solve_least_squares(observation.get["sums"], _DEFAULT_WEIGHTS)
    )
    return join_lookup(missing_df, link_means, ["link_id"]).select(
        "link_id",
        "timestamp",
        F.expr("if(actual_speed IS NULL, 'unusable', 'held_out') AS kind"),
        "actual_speed",
        "link_mean",
        speed_from_log(F.col("usual") + model.weighted_sum()).alias("estimated_speed"),
    )
