"""Pearson correlation between columns, using pairwise-complete observations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.reduction import reduce_rows
from wearline.runtime import create_local_df
from wearline.schema import RUL


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute correlations in a single pass, returning one row per ordered pair of ``columns``.

    The correlation is null if either column is constant over the rows where both are non-null.
    """
    moments = reduce_rows(
        df.select(*columns), _pairwise_moments, _merge_pairwise_moments
    )
    if moments is None:
        moments = np.zeros((6, len(columns), len(columns)))
    n, _, m2, comoment, lo, hi = moments
    is_defined = (lo < hi) & (lo < hi).T
    denominator = np.sqrt(np.where(is_defined, m2 * m2.T, 1))
    correlation = np.clip((comoment + comoment.T) / 2 / denominator, -1, 1)
    pairs = [
        (a, b, int(n[i, j]), correlation[i, j] if is_defined[i, j] else None)
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    schema = "column_a string, column_b string, n_pairs bigint, correlation double"
    return create_local_df(df.sparkSession, pairs, schema)


def rank_correlations(
    df: DataFrame, columns: Sequence[str], target_col: str = RUL
) -> DataFrame:
    """Rank ``columns`` by descending signed correlation with ``target_col``, nulls last.

    ``target_col`` must be one of ``columns``.
    """
    target_correlations = correlation_matrix(df, columns).filter(
        F.col("column_b") == target_col
    )
    # Round so that correlations differing only by floating-point error are treated as ties.
    rank_window = Window.orderBy(
        F.round("correlation", 12).desc_nulls_last(), "column_a"
    )
    return target_correlations.select(
        F.row_number().over(rank_window).alias("rank_no"),
        F.col("column_a").alias("column_name"),
        "correlation",
    )


def _pairwise_moments(matrix: np.ndarray) -> np.ndarray:
    """Return six square matrices where [a, b] summarises column a over rows that also have b.

    They hold the count, mean, sum of squared deviations (M2), co-moment with b, min and max.
    """
    present = ~np.isnan(matrix)
    # Shift by values from the most complete rows, so nearly every pair is centred on its own data.
    # Sensors vary little around a large baseline, so raw sums would suffer catastrophic cancellation.
    by_completeness = np.argsort(-present.sum(axis=1), kind="stable")
    reference_rows = by_completeness[present[by_completeness].argmax(axis=0)]
    shift = np.nan_to_num(matrix[reference_rows, np.arange(matrix.shape[1])])
    shifted = np.where(present, matrix - shift, 0)
    mask = present.astype(float)
    n, sums = mask.T @ mask, shifted.T @ mask
    mean = sums / np.maximum(n, 1)
    m2 = (shifted * shifted).T @ mask - sums * mean
    comoment = shifted.T @ shifted - sums * mean.T
    lo = _pairwise_minimum(matrix, present)
    hi = -_pairwise_minimum(-matrix, present)
    return np.stack([n, mean + shift[:, None], m2, comoment, lo, hi])


def _pairwise_minimum(matrix: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Return a matrix where [a, b] is the minimum of column a over rows that also have b.

    A pair is only rescanned if b is missing from the row holding the overall minimum of a.
    """
    filled = np.where(present, matrix, np.inf)
    minimum = np.repeat(filled.min(axis=0)[:, None], matrix.shape[1], axis=1)
    for a, b in np.argwhere(~present[filled.argmin(axis=0)]):
        minimum[a, b] = filled[:, a].min(where=present[:, b], initial=np.inf)
    return minimum


def _merge_pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_left, mean_left, m2_left, comoment_left, lo_left, hi_left = left
    n_right, mean_right, m2_right, comoment_right, lo_right, hi_right = right
    n = n_left + n_right
    weight_right = n_right / np.maximum(n, 1)
    delta = mean_right - mean_left
    return np.stack(
        [
            n,
            mean_left + delta * weight_right,
            m2_left + m2_right + delta * delta * n_left * weight_right,
            comoment_left + comoment_right + delta * delta.T * n_left * weight_right,
            np.minimum(lo_left, lo_right),
            np.maximum(hi_left, hi_right),
        ]
    )
