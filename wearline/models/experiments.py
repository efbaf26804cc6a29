"""Experiments that compare many least-squares fits, computed from one pass over the examples."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wearline.defaults import N_FOLDS
from wearline.functions.metrics import mae, rmse
from wearline.functions.sqltext import quoted
from wearline.models.moments import (
    Moments,
    Solution,
    collect_moments_by_key,
    compute_moments,
)
from wearline.models.training import TrainingSet, fold_no
from wearline.operators.evaluation import error_metrics, select_best
from wearline.operators.histories import last_observation
from wearline.operators.labels import join_truth, clip_upper
from wearline.operators.readings import with_columns_computed_once
from wearline.operators.scaling import apply_minmax
from wearline.runtime import create_local_df
from wearline.schema import PREDICTION, RUL, UNIT

_EMPTY_METRICS = Row(n_units=0, rmse=None, mae=None)


def sweep_caps(
    failed: DataFrame, in_service: DataFrame, truth: DataFrame, caps: Sequence[int]
) -> DataFrame:
    """Compute the linear model's test error for each label cap and flag the best cap."""
    training = TrainingSet.of(failed, cap=max(caps))
    n_features = len(training.features)
    label_cols = [
        clip_upper(F.col(RUL), cap).alias(f"label_{i}") for i, cap in enumerate(caps)
    ]
    moments = compute_moments(training.examples.select(*training.features, *label_cols))
    fits = {
        cap: moments.solve(range(n_features), label_idx)
        for label_idx, cap in enumerate(caps if moments else (), start=n_features)
    }
    metrics = _evaluate_fits(fits, training, in_service, truth)
    rows = [(cap, *metrics.get(cap, _EMPTY_METRICS)) for cap in caps]
    schema = "label_cap int, n_units bigint, rmse double, mae double"
    return select_best(
        create_local_df(failed.sparkSession, rows, schema), "rmse", "label_cap"
    )


def ablate_features(
    training: TrainingSet, in_service: DataFrame, truth: DataFrame
) -> DataFrame:
    """Rank features by the test error after refitting without each, on the same rows and units."""
    features = training.features
    moments = compute_moments(training.examples.select(*features, RUL))
    drop_indices = range(len(features) + 1)
    fits = {i: _fit_without_feature(moments, i) for i in drop_indices if moments}
    metrics = _evaluate_fits(fits, training, in_service, truth)
    *ablated_rmses, full_rmse = (
        metrics.get(i, _EMPTY_METRICS).rmse for i in drop_indices
    )
    rows = [
        (i, feature, ablated_rmses[i], full_rmse) for i, feature in enumerate(features)
    ]
    schema = "position int, feature string, rmse_without double, full_rmse double"
    rank_window = Window.orderBy(F.desc_nulls_last("rmse_without"), "position")
    return (
        create_local_df(in_service.sparkSession, rows, schema)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .drop("position")
    )


def cross_validate(training: TrainingSet, n_folds: int = N_FOLDS) -> DataFrame:
    """Run k-fold cross-validation grouped by unit and return the error for each fold.

    A fold's error is null if the fit on the remaining folds is not unique.
    """
    features = training.features
    examples = with_columns_computed_once(training.examples, fold_no=fold_no(n_folds))
    fold_moments = collect_moments_by_key(
        examples.select("fold_no", *features, RUL), "fold_no"
    )

    fits = {}
    for fold in fold_moments:
        train = [
            moments
            for other_fold, moments in fold_moments.items()
            if other_fold != fold
        ]
        fit = (
            reduce(add, train).solve(range(len(features)), len(features))
            if train
            else None
        )
        if fit and fit.is_unique:
            fits[fold] = fit

    metric_cols = (F.col(RUL), F.col(PREDICTION))
    return (
        _predict_by_key("fold_no", fits, examples, features)
        .groupBy("fold_no")
        .agg(
            (sum(moments.n for moments in fold_moments.values()) - F.count("*")).alias(
                "n_train"
            ),
            F.count_distinct(UNIT).alias("n_units"),
            F.count("*").alias("n_rows"),
            rmse(*metric_cols).alias("rmse"),
            mae(*metric_cols).alias("mae"),
        )
    )


def select_forward(training: TrainingSet, min_gain: float = 0.01) -> DataFrame:
    """Greedily add features until the RMSE on held-out units improves by less than ``min_gain``."""
    features = training.features
    label_idx = len(training.features)
    held_out = (fold_no() == 0).alias("held_out")
    splits = collect_moments_by_key(
        training.examples.select(held_out, *features, RUL), "held_out"
    )

    def evaluate(inputs: list[int]) -> float:
        return splits[True].rmse(
            splits[False].solve(inputs, label_idx), inputs, label_idx
        )

    selected: list[int] = []
    steps = [(0, None, evaluate(selected))] if len(splits) == 2 else []
    while steps and len(selected) < len(features):
        best_rmse, best_idx = min(
            (evaluate([*selected, i]), i) for i in range(label_idx) if i not in selected
        )
        if evaluate(selected) - best_rmse < min_gain:
            break
        selected.append(best_idx)
        steps.append((len(selected), features[best_idx], best_rmse))
    schema = "step_no int, feature string, valid_rmse double"
    return create_local_df(training.examples.sparkSession, steps, schema)


def _fit_without_feature(moments: Moments, drop_idx: int) -> Solution:
    """Regress the last column on the others, fixing the coefficient at ``drop_idx`` to 0."""
    label_idx = len(moments.means) - 1
    feature_indices = [i for i in range(label_idx) if i != drop_idx]
    fit = moments.solve(feature_indices, label_idx)
    coefficients = np.zeros(label_idx)
    coefficients[feature_indices] = fit.coefficients
    return replace(fit, coefficients=coefficients)


def _predict_by_key(
    key: str, fits: Mapping[int, Solution], df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a prediction from the fit matching each row's ``key``, or null if there is no match."""
    coef_cols = [f"_weight_{i}" for i in range(len(features))]
    schema = ", ".join(
        [f"{key} int", "_intercept double", *(f"{w} double" for w in coef_cols)]
    )
    coef_rows = [
        (fit_id, fit.intercept, *fit.coefficients) for fit_id, fit in fits.items()
    ]
    joined = df.join(
        F.broadcast(create_local_df(df.sparkSession, coef_rows, schema)), key, "left"
    )
    terms = ["_intercept", *(f"{w} * {quoted(c)}" for w, c in zip(coef_cols, features))]
    return joined.select(*df.columns, F.expr(" + ".join(terms)).alias(PREDICTION))


def _evaluate_fits(
    fits: Mapping[int, Solution],
    training: TrainingSet,
    in_service: DataFrame,
    truth: DataFrame,
) -> dict[int, Row]:
    """Return ``n_units``, ``rmse`` and ``mae`` per fit, over units with no missing features."""
    latest = last_observation(in_service, training.features)
    test_units = join_truth(
        apply_minmax(latest, training.profile.feature_ranges), truth
    )
    per_fit = test_units.withColumn(
        "fit_no", F.explode(F.lit(list(fits)).cast("array<int>"))
    )
    scored = _predict_by_key("fit_no", fits, per_fit, training.features)
    metrics = scored.groupBy("fit_no").agg(*error_metrics())
    return dict(metrics.select("fit_no", F.struct("n_units", "rmse", "mae")).collect())
