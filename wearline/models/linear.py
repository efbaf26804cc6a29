"""Ordinary least squares with an intercept."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.sqltext import double, quoted
from wearline.models.base import Regressor
from wearline.models.moments import compute_moments
from wearline.schema import PREDICTION, RUL


@dataclass(frozen=True, eq=False)
class LinearRegressor(Regressor):
    """A fitted linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: np.ndarray

    def predict(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        coef_pairs = zip(self.coefficients, inputs, strict=True)
        terms = [
            double(self.intercept),
            *(f"{double(w)} * {quoted(c)}" for w, c in coef_pairs),
        ]
        return df.withColumn(PREDICTION, F.expr(" + ".join(terms)))


@dataclass(frozen=True)
class LeastSquares:
    """Exact single-pass least squares. Returns one of the optimal fits for collinear features."""

    def fit(self, examples: DataFrame, inputs: Sequence[str]) -> Regressor:
        moments = compute_moments(examples.select(*inputs, RUL))
        if moments is None:
            return Regressor(0)
        solution = moments.solve(range(len(inputs)), label=len(inputs))
        return LinearRegressor(moments.n, solution.intercept, solution.coefficients)
