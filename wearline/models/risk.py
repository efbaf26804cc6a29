"""Logistic regression for the probability of failure within each of several horizons.

Each horizon has its own model. One pass over the examples computes a Newton step for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.sqltext import double, quoted
from wearline.models.base import resident
from wearline.models.training import TrainingSet
from wearline.operators.profile import Ranges
from wearline.operators.reduction import reduce_rows
from wearline.operators.scaling import apply_minmax
from wearline.schema import READING_KEYS, RUL, Keys
from wearline.sources.versions import VersionLog

_MIN_ROWS_PER_TASK = 20_000
_MAX_ITERATIONS = 100
# A small L2 penalty keeps the weights finite when the classes are perfectly separable.
_PENALTY = 0.01
# The fit has converged once a step would reduce the mean loss by less than this.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FailureRiskModel:
    """One logistic regression model per horizon, fitted on scaled features.

    ``weights`` holds each model's intercept and coefficients, or None if there was no training data.
    """

    ranges: Ranges
    horizons: Sequence[int]
    weights: Sequence[Sequence[float]] | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, horizons: Sequence[int], keys: Keys = READING_KEYS
    ) -> FailureRiskModel:
        """Fit on all run-to-failure readings with no missing features."""
        horizons = sorted(set(horizons))
        training = TrainingSet.of(train_df, cap=horizons[-1] + 1, keys=keys)
        ranges = training.profile.feature_ranges
        columns = [*training.features, RUL]
        with resident(training.examples, columns, _MIN_ROWS_PER_TASK) as (df, n_rows):
            weights = (
                _fit_newton(df, n_rows, np.array(horizons)).tolist() if n_rows else None
            )
        return cls(ranges, horizons, weights)

    def predict(self, readings: DataFrame) -> DataFrame:
        """Return one row per reading and ``horizon`` with its failure ``probability``.

        The probability is null if any feature is null. Feature columns are dropped.

        The per-horizon models may cross, so their probabilities are sorted. The true probability
        is monotonic in the horizon, so this rearrangement never increases the error (Chernozhukov,
        Fernandez-Val and Galichon, 2010).
        """
        inputs = ["1D", *map(quoted, self.ranges)]
        logits = [
            " + ".join(
                f"{double(weight)} * {value}" for weight, value in zip(weights, inputs)
            )
            for weights in self.weights or [[None]] * len(self.horizons)
        ]
        sorted_probs = F.sort_array(
            F.array(*(F.expr(f"1 / (1 + exp(-({logit})))") for logit in logits))
        )
        horizons = F.lit(list(self.horizons))
        pairs = F.arrays_zip(
            horizons.alias("horizon"), sorted_probs.alias("probability")
        )
        return (
            apply_minmax(readings, self.ranges)
            .select("*", F.inline(pairs))
            .drop(*self.ranges)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``."""
        VersionLog(spark, path).publish(lambda _: asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FailureRiskModel:
        """Load the latest version of the model from ``path``."""
        return cls(**VersionLog(spark, path).current().manifest)


def _fit_newton(df: DataFrame, n_rows: int, horizons: np.ndarray) -> np.ndarray:
    weights = np.zeros((len(horizons), len(df.columns)))
    for _ in range(_MAX_ITERATIONS):
        derivatives = reduce_rows(df, partial(_log_loss_derivatives, weights, horizons))
        hessians = derivatives[:, :-1] + _PENALTY * np.eye(weights.shape[1])
        gradients = derivatives[:, -1] + _PENALTY * weights
        steps = np.linalg.solve(hessians, gradients[:, :, None])[:, :, 0]
        weights = weights - steps
        if (steps * gradients).sum(axis=1).max() < 2 * _TOLERANCE * n_rows:
            return weights
    raise ArithmeticError(
        f"The failure risk has not converged in {_MAX_ITERATIONS} passes"
    )


def _log_loss_derivatives(
    weights: np.ndarray, horizons: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    """Return the log loss Hessian for each horizon, with the gradient appended as the last row."""
    design = np.column_stack([np.ones(len(batch)), batch[:, :-1]])
    probs = np.exp(-np.logaddexp(0, -weights @ design.T))
    gradients = (probs - (batch[:, -1] <= horizons[:, None])) @ design
    hessians = np.stack([design.T * (prob * (1 - prob)) @ design for prob in probs])
    return np.concatenate([hessians, gradients[:, None]], axis=1)
