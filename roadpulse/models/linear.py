"""Fit linear models on a small number of features, and save their weights with the per-link baselines."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.scratch import materialize

logger = logging.getLogger(__name__)

INTERCEPT = "intercept"

# Round the weights to remove floating-point noise that depends on task completion order.
_WEIGHT_DECIMALS = 5
# L2 regularization towards the default weights. It resolves underdetermined fits and has little effect otherwise.
_RIDGE_PENALTY = 0.01
_CONVERGENCE_TOLERANCE = 1e-4


def _to_weight_dict(
    features: Iterable[str], values: Iterable[float]
) -> dict[str, float]:
    return {
        name: round(float(value), _WEIGHT_DECIMALS)
        for name, value in zip([INTERCEPT, *features], values)
    }


def normal_equations(
    features: Iterable[str],
    weight: str = "int(label IS NOT NULL)",
    target: str = "label",
) -> Column:
    """Aggregate the normal equations into a flat, row-major augmented matrix. Unlabelled rows are ignored."""
    terms = ["1D", *features]
    factors = [*(f"{term} * {weight}" for term in terms), target]
    return F.array(
        *(
            F.expr(f"coalesce(sum({term} * {factor}), 0)")
            for term in terms
            for factor in factors
        )
    )


def _solve_ridge(sums: list[float], prior: np.ndarray) -> np.ndarray:
    equations = np.reshape(sums, (len(prior), -1))
    return np.linalg.solve(
        equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(prior)),
        equations[:, -1] + _RIDGE_PENALTY * prior,
    )


def solve_least_squares(
    sums: list[float], defaults: Mapping[str, float]
) -> dict[str, float]:
    """Solve the aggregated `normal_equations` for the weights, with ridge regularization towards `defaults`."""
    return _to_weight_dict(
        defaults, _solve_ridge(sums, np.array([0.0, *defaults.values()]))
    )


def fit_least_squares(
    examples: DataFrame, defaults: Mapping[str, float]
) -> dict[str, float]:
    """Fit a ridge regression of `label` on the features named in `defaults`, in one pass over the examples."""
    return solve_least_squares(
        examples.agg(normal_equations(defaults)).first()[0], defaults
    )


def fit_logistic(
    examples: DataFrame, defaults: Mapping[str, float]
) -> dict[str, float]:
    """Fit a logistic regression of `label` on the features named in `defaults`, regularized towards those weights.

    Each Newton iteration makes one pass over the examples. The step is halved if it increases the loss.
    """
    examples = materialize(examples.select(*defaults, "label"))
    n_positive, n_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_positive and n_negative):
        logger.warning(
            "the examples do not have both labels, so the model learns nothing to tell them apart"
        )
    prior = np.array([0.0, *defaults.values()])
    weights = np.array(
        [np.log((n_positive + 1) / (n_negative + 1)), *defaults.values()]
    )
    step, best_loss = np.zeros(len(prior)), np.inf
    while np.isinf(best_loss) or np.abs(step).max() > _CONVERGENCE_TOLERANCE:
        intercept, *coefs = (candidate := weights + step).tolist()
        log_odds = sum(
            (coef * F.col(name) for name, coef in zip(defaults, coefs)),
            F.lit(intercept),
        )
        scored = examples.withColumn("z", log_odds).withColumn(
            "p", F.expr("1 / (1 + exp(-z))")
        )
        loss_expr = F.expr(
            "coalesce(sum(greatest(z, 0) + log1p(exp(-abs(z))) - label * z), 0)"
        )
        loss, sums = scored.agg(
            loss_expr, normal_equations(defaults, "p * (1 - p)", "(label - p)")
        ).first()
        loss += _RIDGE_PENALTY / 2 * np.sum((candidate - prior) ** 2)
        if loss > best_loss:
            step = step / 2
        else:
            weights = candidate
            step = _solve_ridge(sums, prior - candidate)
            best_loss = loss
    return _to_weight_dict(defaults, weights)


def has_both_labels(examples: DataFrame) -> bool:
    return tuple(examples.agg(F.min("label"), F.max("label")).first()) == (0, 1)


@dataclass(frozen=True)
class SpeedModel:
    habits: DataFrame
    weights: Mapping[str, float]

    def weighted_sum(self) -> Column:
        terms = (
            weight * F.col(name)
            for name, weight in sorted(self.weights.items())
            if name != INTERCEPT
        )
        return sum(terms, F.lit(self.weights[INTERCEPT]))

    def save(self, path: str) -> None:
        self.habits.write.parquet(f"{path}/habits")
        write_scalars(self.habits.sparkSession, self.weights, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(f"{path}/habits"), read_scalars(spark, f"{path}/weights")
        )


def write_scalars(
    spark: SparkSession, scalars: Mapping[str, float | None], path: str
) -> None:
    """Write a small set of named scalars as JSON Lines."""
    values = F.array(*(F.lit(value).cast("double") for value in scalars.values()))
    entries = F.explode(F.map_from_arrays(F.lit(list(scalars)), values)).alias(
        "name", "value"
    )
    spark.range(0, 1, numPartitions=1).select(entries).write.json(path)


def read_scalars(spark: SparkSession, path: str) -> dict[str, float | None]:
    return dict(spark.read.schema("name string, value double").json(path).collect())
