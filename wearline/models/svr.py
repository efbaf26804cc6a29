"""Support-vector regression with a linear or Gaussian kernel, which MLlib does not provide.

Both minimise ``|w|^2 / 2 + C * sum(max(0, |residual| - epsilon))`` over all rows by iteratively
reweighted least squares (IRLS). Each iteration is one Spark job that sums a weighted Gram matrix,
whose size depends only on the number of basis functions. On large tables the kernel model uses
Newton's method on the same objective, which needs fewer and cheaper passes.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.defaults import SEED, SVR_C, SVR_EPSILON
from wearline.functions.statistics import hash_uniform
from wearline.models.base import Regressor, resident
from wearline.models.linear import LinearRegressor
from wearline.models.moments import compute_moments
from wearline.operators.reduction import Summarise, reduce_rows, to_matrix
from wearline.schema import PREDICTION, RUL

log = logging.getLogger(__name__)

_MIN_ROWS_PER_TASK = 10_000

# Keeps the weight finite for a row that lies exactly on the boundary of the epsilon tube.
_MIN_DISTANCE = 1e-4

# Any step size below 2 reduces the objective; over-relaxation halves the number of iterations.
_STEP = 1.8

# Kernel eigenvalues below this fraction of the largest are treated as numerical noise.
_MIN_EIGENVALUE = 1e-9

# Above this row count the loss's breakpoints are dense enough to treat it as smooth and use Newton.
_MAX_REWEIGHTED_ROWS = 400_000

# The Hessian uses a smoothed loss. This is its bandwidth, as a fraction of the typical error.
_BAND = 0.05

# Divided by the typical error and added to each row's curvature to bound steps in sparse regions.
_DAMPING = 0.15

# Rows per chunk, chosen so that a chunk's kernel values fit in the CPU cache.
_ROWS_PER_SLAB = 1000


@dataclass(frozen=True, eq=False)
class LinearSVRegressor(LinearRegressor):
    """A fitted linear SVR model and its final ``objective`` value."""

    objective: float
    converged: bool = True


@dataclass(frozen=True, eq=False)
class KernelRegressor(Regressor):
    """An intercept plus a weighted sum of Gaussian kernels centred on the landmarks."""

    intercept: float
    weights: np.ndarray
    landmarks: np.ndarray
    gamma: float
    converged: bool = True

    def predict(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        # BLAS rounding depends on a row's position in the batch. With einsum, identical readings
        # get identical predictions, so their uncertainty band is exactly zero.
        inner = partial(np.einsum, "pi,...i->p...")
        kernel = partial(
            gaussian_kernel, landmarks=self.landmarks, gamma=self.gamma, inner=inner
        )
        intercept, weights = self.intercept, self.weights

        @F.arrow_udf("double")
        def predict_batch(readings: pa.Array) -> pa.Array:
            points = np.ascontiguousarray(
                to_matrix(pa.RecordBatch.from_struct_array(readings))
            )
            return pa.array(
                intercept + inner(kernel(points), weights), from_pandas=True
            )

        return df.withColumn(PREDICTION, predict_batch(F.struct(*feature_cols)))


@dataclass(frozen=True)
class LinearSVR:
    """Linear support-vector regression, which is more robust to outliers than least squares.

    Iteration stops once the relative decrease in the objective is below ``tolerance``. If that does
    not happen within ``max_passes``, a warning is logged and ``converged`` is set to False.
    """

    c: float = SVR_C
    epsilon: float = SVR_EPSILON
    tolerance: float = 1e-4
    max_passes: int = 200

    def fit(self, examples: DataFrame, feature_cols: Sequence[str]) -> Regressor:
        with resident(examples, [*feature_cols, RUL], _MIN_ROWS_PER_TASK) as (
            df,
            n_rows,
        ):
            return self._fit(df, n_rows, feature_cols) if n_rows else Regressor(0)

    def _fit(
        self, df: DataFrame, n_rows: int, feature_cols: Sequence[str]
    ) -> Regressor:
        fit, objective, converged = self._minimise(
            df, lambda points: points, np.eye(len(feature_cols))
        )
        return LinearSVRegressor(n_rows, float(fit[0]), fit[1:], objective, converged)

    def _minimise(
        self,
        df: DataFrame,
        basis: Callable[[np.ndarray], np.ndarray],
        projection: np.ndarray,
        start: np.ndarray | None = None,
        completed_passes: int = 0,
    ) -> tuple[np.ndarray, float, bool]:
        """Run IRLS and return the best fit, its objective value and whether it converged.

        The fit is the intercept followed by the weights on ``basis``. The weights are
        ``projection @ w``, where ``w`` is the vector whose norm is penalised. To warm-start, pass
        the intercept and ``w`` reached after ``completed_passes`` passes as ``start``.
        """
        expansion, penalty = _expansion_and_penalty(projection)
        params = np.zeros(len(penalty)) if start is None else start
        best_params = params
        best_objective = np.inf
        converged = False
        for pass_no in range(completed_passes, self.max_passes):
            summarise = partial(
                _weighted_gram_matrix,
                basis,
                expansion @ params,
                self.epsilon,
                pass_no > 0,
            )
            sums = reduce_rows(df, summarise)
            objective = params @ penalty @ params / 2 + self.c * sums[-1, -1]
            converged = pass_no > 1 and objective >= best_objective * (
                1 - self.tolerance
            )
            if objective < best_objective:
                best_params, best_objective = params, objective
            if converged:
                break
            gram = expansion.T @ sums[:-1, :-1] @ expansion
            rhs = expansion.T @ sums[:-1, -1]
            weighted_fit = np.linalg.solve(penalty + self.c * gram, self.c * rhs)
            params = params + (_STEP if pass_no else 1) * (weighted_fit - params)
        if not converged:
            log.warning("%r has not converged; raise max_passes", self)
        return expansion @ best_params, float(best_objective), bool(converged)


@dataclass(frozen=True)
class KernelSVR(LinearSVR):
    """Support-vector regression with a Gaussian (RBF) kernel.

    An exact solver is quadratic in the row count. Here all rows contribute to the loss, but only
    ``n_landmarks`` of them form the basis (the Nystroem method; Williams and Seeger, 2001). The
    kernel coefficient is ``gamma = 1 / (number of features * variance of all feature values)``.
    """

    n_landmarks: int = 256
    seed: int = SEED

    def fit(self, examples: DataFrame, feature_cols: Sequence[str]) -> Regressor:
        """Fit the model.

        Large inputs are scanned several times without caching, so materialize them first if they
        are expensive to compute.
        """
        n_rows = examples.count()
        if feature_cols and n_rows > _MAX_REWEIGHTED_ROWS:
            return self._fit(examples.select(*feature_cols, RUL), n_rows, feature_cols)
        return super().fit(examples, feature_cols)

    def _fit(
        self, df: DataFrame, n_rows: int, feature_cols: Sequence[str]
    ) -> Regressor:
        if not feature_cols:
            return super()._fit(df, n_rows, feature_cols)
        points = df.select(*feature_cols)
        gamma = _default_gamma(points)
        landmarks = self._landmarks(points, n_rows)
        kernel = partial(gaussian_kernel, landmarks=landmarks, gamma=gamma)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks))
        above_cutoff = eigenvalues > _MIN_EIGENVALUE * eigenvalues[-1]
        minimise = (
            self._minimise_by_newton
            if n_rows > _MAX_REWEIGHTED_ROWS
            else self._minimise
        )
        fit, _, converged = minimise(
            df,
            kernel,
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]),
        )
        return KernelRegressor(
            n_rows, float(fit[0]), fit[1:], landmarks, gamma, converged
        )

    def _minimise_by_newton(
        self,
        df: DataFrame,
        basis: Callable[[np.ndarray], np.ndarray],
        projection: np.ndarray,
    ) -> tuple[np.ndarray, float, bool]:
        """Minimise the objective with damped Newton steps, starting from the least-squares fit.

        Each pass computes the exact objective and gradient over all rows. The fit has converged
        once the predicted relative decrease is below ``tolerance``. A step that overshoots is
        halved. If progress stalls first, fall back to IRLS (``_minimise``) from the best fit so far.
        """
        expansion, penalty = _expansion_and_penalty(projection)
        sums = reduce_rows(
            df, partial(_summarise_in_chunks, partial(_gram_matrix, basis))
        )
        gram = expansion.T @ sums[:-1, :-1] @ expansion
        rhs = expansion.T @ sums[:-1, -1]
        params = np.linalg.solve(penalty + self.c * gram, self.c * rhs)
        n_rows = sums[0, 0]
        error = math.sqrt(
            max(sums[-1, -1] + params @ (gram @ params - 2 * rhs), 0) / n_rows
        )

        best_params = params
        best_objective = np.inf
        n_passes = 1
        while n_passes < self.max_passes and error > _MIN_DISTANCE:
            summarise = partial(
                _newton_statistics,
                basis,
                expansion @ params,
                self.epsilon,
                _BAND * error,
            )
            sums = reduce_rows(df, partial(_summarise_in_chunks, summarise))
            n_passes = n_passes + 1
            objective = params @ penalty @ params / 2 + self.c * sums[-1, -1]
            stalled = abs(best_objective - objective) <= self.tolerance * objective
            if objective < best_objective:
                best_params, best_objective = params, objective
            elif not stalled:
                params = (best_params + params) / 2
                continue
            error = max(sums[-1, -1] / n_rows, _MIN_DISTANCE)
            hessian = expansion.T @ sums[:-1, :-1] @ expansion + _DAMPING / error * gram
            neg_gradient = self.c * expansion.T @ sums[:-1, -1] - penalty @ params
            step = np.linalg.solve(penalty + self.c * hessian, neg_gradient)
            if (
                error > _MIN_DISTANCE
                and neg_gradient @ step / 2 <= self.tolerance * best_objective
            ):
                return expansion @ best_params, float(best_objective), True
            if stalled:
                break
            params = params + step
        return self._minimise(df, basis, projection, best_params, n_passes)

    def _landmarks(self, points: DataFrame, n_rows: int) -> np.ndarray:
        """Sample the distinct points with the lowest hashes, raising the hash cutoff as needed."""
        row_hash = hash_uniform(F.lit(self.seed), *points.columns)
        fraction = 4 * self.n_landmarks / n_rows
        while True:
            candidates_df = points.where(row_hash < fraction).distinct()
            landmarks = (
                candidates_df.orderBy(row_hash).limit(self.n_landmarks).collect()
            )
            if len(landmarks) == self.n_landmarks or fraction >= 1:
                return np.array(landmarks, dtype=float)
            fraction *= 32


def gaussian_kernel(
    points: np.ndarray, landmarks: np.ndarray, gamma: float, inner: Callable = np.inner
) -> np.ndarray:
    """Compute ``exp(-gamma * squared distance)`` between every point and every landmark."""
    exponent = inner(points, 2 * gamma * landmarks)
    exponent -= gamma * (points * points).sum(axis=1, keepdims=True)
    exponent -= gamma * (landmarks * landmarks).sum(axis=1)
    return np.exp(exponent, out=exponent)


def _default_gamma(points: DataFrame) -> float:
    moments = compute_moments(points)
    variance = moments.products.diagonal().mean() / moments.n + moments.means.var()
    return float(1 / (len(points.columns) * variance)) if variance > 0 else 1.0


def _expansion_and_penalty(projection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix mapping (intercept, ``w``) to a fit, and the L2 penalty matrix for ``w``."""
    expansion = np.zeros(np.add(projection.shape, 1))
    expansion[0, 0], expansion[1:, 1:] = 1, projection
    return expansion, np.diag([0.0] + [1.0] * projection.shape[1])


def _summarise_in_chunks(summarise: Summarise, batch: np.ndarray) -> np.ndarray:
    return sum(
        map(summarise, np.array_split(batch, math.ceil(len(batch) / _ROWS_PER_SLAB)))
    )


def _gram_matrix(
    basis: Callable[[np.ndarray], np.ndarray], batch: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of (1, basis, label)."""
    design = np.column_stack([np.ones(len(batch)), basis(batch[:, :-1]), batch[:, -1]])
    return design.T @ design


def _newton_statistics(
    basis: Callable[[np.ndarray], np.ndarray],
    fit: np.ndarray,
    epsilon: float,
    band: float,
    batch: np.ndarray,
) -> np.ndarray:
    """Return the loss Hessian at ``fit``, with the negative gradient and loss in the last column.

    Only rows within ``band`` of an epsilon tube boundary contribute to the Hessian.
    """
    basis_values = basis(batch[:, :-1])
    residuals = batch[:, -1] - fit[0] - basis_values @ fit[1:]
    losses = np.maximum(np.abs(residuals) - epsilon, 0)
    signs = np.sign(residuals) * (losses > 0)
    n_boundaries = sum(
        np.abs(residuals - boundary) < band for boundary in (-epsilon, epsilon)
    )
    near_boundary = np.flatnonzero(n_boundaries)
    design = np.column_stack(
        [
            np.ones(len(near_boundary)),
            basis_values[near_boundary],
            np.zeros(len(near_boundary)),
        ]
    )
    design *= np.sqrt(n_boundaries[near_boundary] / (2 * band))[:, None]
    sums = design.T @ design
    sums[:, -1] = np.concatenate([[signs.sum()], signs @ basis_values, [losses.sum()]])
    return sums


def _weighted_gram_matrix(
    basis: Callable[[np.ndarray], np.ndarray],
    fit: np.ndarray,
    epsilon: float,
    reweight: bool,
    batch: np.ndarray,
) -> np.ndarray:
    """Return the weighted Gram matrix of (1, basis, target), with the loss as its last entry.

    The loss is half the sum of the distances to the two tube boundaries, minus epsilon. Each
    distance is majorised by a quadratic tangent to it at ``fit``, and the two quadratics sum to a
    single weighted squared error against a slightly shifted target.
    """
    basis_values = basis(batch[:, :-1])
    labels = batch[:, -1]
    residuals = labels - fit[0] - basis_values @ fit[1:]
    weights, targets = np.ones(len(batch)), labels
    if reweight:
        upper = 1 / np.maximum(np.abs(residuals - epsilon), _MIN_DISTANCE)
        lower = 1 / np.maximum(np.abs(residuals + epsilon), _MIN_DISTANCE)
        weights = (upper + lower) / 2
        targets = labels - epsilon * (upper - lower) / (upper + lower)
    design = np.column_stack([np.ones(len(batch)), basis_values, targets])
    design *= np.sqrt(weights)[:, None]
    sums = design.T @ design
    sums[-1, -1] = np.maximum(np.abs(residuals) - epsilon, 0).sum()
    return sums
