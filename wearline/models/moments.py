"""Sufficient statistics for least squares: row count, means and centred cross-products.

They are computed in one distributed pass. Fitting and evaluating a model on any subset of columns,
with any column as the label, then needs only a matrix whose size depends on the column count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wearline.operators.reduction import reduce_groups, reduce_rows, unpack

# Relative cutoff below which singular values of the feature correlation matrix are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Solution:
    """A least-squares fit. If ``is_unique`` is False, other coefficients fit equally well."""

    intercept: float
    coefficients: np.ndarray
    is_unique: bool


@dataclass(frozen=True)
class Moments:
    """The moments of k columns, stored as a (k + 1) x (k + 1) matrix.

    The first row and column hold the count and means; the rest holds the centred cross-products.
    """

    matrix: np.ndarray

    @classmethod
    def of_no_rows(cls, n_columns: int) -> Moments:
        """Return the moments of an empty table."""
        return cls(np.zeros((n_columns + 1, n_columns + 1)))

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.matrix[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The mean of each column."""
        return self.matrix[0, 1:]

    @property
    def products(self) -> np.ndarray:
        """The scatter matrix: the sum of centred cross-products for each pair of columns."""
        return self.matrix[1:, 1:]

    def __add__(self, other: Moments) -> Moments:
        return Moments(merge_moments(self.matrix, other.matrix))

    def solve(self, inputs: Sequence[int], label: int) -> Solution:
        """Solve least squares with an intercept. ``inputs`` and ``label`` are column indices."""
        inputs = list(inputs)
        scale = np.sqrt(self.products.diagonal()[inputs])
        scale[scale == 0] = 1
        correlations = self.products[np.ix_(inputs, inputs)] / np.outer(scale, scale)
        weights, _, rank, _ = np.linalg.lstsq(
            correlations, self.products[inputs, label] / scale, rcond=_RANK_TOLERANCE
        )
        coefficients = weights / scale
        intercept = self.means[label] - self.means[inputs] @ coefficients
        return Solution(
            float(intercept), coefficients, bool(self.n and rank == len(inputs))
        )

    def rmse(self, solution: Solution, inputs: Sequence[int], label: int) -> float:
        """Compute the RMSE of ``solution`` on this data. It may have been fitted on other data."""
        columns = [*inputs, label]
        weights = np.append(solution.coefficients, -1)
        bias = solution.intercept + self.means[columns] @ weights
        variance = weights @ self.products[np.ix_(columns, columns)] @ weights / self.n
        return float(np.sqrt(max(variance, 0) + bias**2))


def compute_moments(df: DataFrame) -> Moments | None:
    """Compute the moments of all columns, or None if ``df`` is empty. It must contain no nulls."""
    matrix = reduce_rows(df, batch_moments, merge_moments)
    return None if matrix is None else Moments(matrix)


def compute_grouped_moments(df: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and return the serialised moments of the other columns as ``summary``."""
    return reduce_groups(df, key, batch_moments, merge_moments)


def collect_moments_by_key(df: DataFrame, key: str) -> dict[object, Moments]:
    """Collect the result of ``compute_grouped_moments`` to the driver.

    Intended for keys with bounded cardinality, such as folds.
    """
    groups = compute_grouped_moments(df, key).collect()
    return {value: Moments(unpack(summary)) for value, summary in groups}


def batch_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute the moments of one batch of rows."""
    # Subtract the first row so that constant columns have exactly zero variance.
    offsets = matrix - matrix[0]
    mean_offset = offsets.mean(axis=0)
    offsets -= mean_offset
    return _build_moment_matrix(
        len(matrix), matrix[0] + mean_offset, offsets.T @ offsets
    )


def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left[0, 0] + right[0, 0]
    right_weight = right[0, 0] / n
    delta = right[0, 1:] - left[0, 1:]
    products = (
        left[1:, 1:]
        + right[1:, 1:]
        + np.outer(delta, delta) * left[0, 0] * right_weight
    )
    return _build_moment_matrix(n, left[0, 1:] + delta * right_weight, products)


def _build_moment_matrix(
    n: float, means: np.ndarray, products: np.ndarray
) -> np.ndarray:
    return np.block([[float(n), means], [means[:, None], products]])
