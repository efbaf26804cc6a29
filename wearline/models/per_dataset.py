"""One linear model per delivered dataset, for any number of datasets of any size.

Features, moments and coefficients all stay in DataFrames keyed by ``dataset``. A large dataset is
aggregated across many tasks, and only its moments are sent to a single task to solve for the fit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.models.moments import Moments, compute_grouped_moments
from wearline.operators.evaluation import error_metrics
from wearline.operators.histories import last_observation
from wearline.operators.labels import join_truth, clip_upper, label_rul
from wearline.operators.readings import drop_null_rows, with_columns_computed_once
from wearline.operators.reduction import unpack
from wearline.operators.skew import lookup_join
from wearline.runtime import materialize
from wearline.schema import CHANNELS, DELIVERY_KEYS, PREDICTION, RUL, TRUE_RUL

_MODEL_SCHEMA = (
    "dataset string, features array<string>, n_train bigint, "
    "is_unique boolean, intercept double, coefficients array<double>"
)


def fit_per_dataset(train_df: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Return ``features``, ``n_train``, ``intercept`` and unscaled ``coefficients`` per dataset.

    ``is_unique`` is false when a dataset has no unique least-squares solution.
    """
    non_constant_sql = ", ".join(f"NOT min({c}) <=> max({c})" for c in CHANNELS)
    feature_mask_df = materialize(
        train_df.groupBy("dataset").agg(F.expr(f"array({non_constant_sql}) AS is_live"))
    )
    # Zero out constant and all-null channels so that all datasets can share one schema.
    feature_exprs = (f"IF(is_live[{i}], {c}, 0) AS {c}" for i, c in enumerate(CHANNELS))
    labelled_df = with_columns_computed_once(
        label_rul(train_df, DELIVERY_KEYS), label=clip_upper(F.col(RUL), cap)
    )
    joined_df = lookup_join(labelled_df, feature_mask_df, ["dataset"])
    examples = drop_null_rows(joined_df.selectExpr("dataset", *feature_exprs, "label"))
    moments_df = feature_mask_df.join(
        compute_grouped_moments(examples, "dataset"), "dataset", "left"
    )
    return moments_df.mapInArrow(_solve_batches, _MODEL_SCHEMA)


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "dataset": pa.string(),
            "features": pa.list_(pa.string()),
            "n_train": pa.int64(),
            "is_unique": pa.bool_(),
            "intercept": pa.float64(),
            "coefficients": pa.list_(pa.float64()),
        }
    )
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_solve_dataset(**row) for row in batch.to_pylist()], schema
        )


def _solve_dataset(dataset: str, is_live: list[bool], summary: bytes | None) -> dict:
    feature_indices = [i for i, is_feature in enumerate(is_live) if is_feature]
    empty_moments = Moments.of_no_rows(len(is_live) + 1)
    moments = Moments(unpack(summary)) if summary else empty_moments
    # If the squared values overflow, treat the dataset as empty so that it gets no fit.
    fit = (moments if np.isfinite(moments.matrix).all() else empty_moments).solve(
        feature_indices, len(is_live)
    )
    return {
        "dataset": dataset,
        "features": [CHANNELS[i] for i in feature_indices],
        "n_train": moments.n,
        "is_unique": fit.is_unique,
        "intercept": fit.intercept,
        "coefficients": fit.coefficients,
    }


def forecast_per_dataset(
    models_df: DataFrame, in_service: DataFrame, truth: DataFrame
) -> DataFrame:
    """Predict each unit's RUL with its dataset's model and join its ``true_rul``.

    The prediction is null unless ``has_features`` is true and the dataset's fit is unique.
    """
    channel_map_sql = f"map({', '.join(f'{c!r}, {c}' for c in CHANNELS)}) AS latest"
    latest_df = last_observation(in_service, CHANNELS, DELIVERY_KEYS)
    units_df = latest_df.selectExpr(*DELIVERY_KEYS.unit, "last_cycle", channel_map_sql)
    terms = F.zip_with(
        "features", "coefficients", lambda f, weight: F.col("latest")[f] * weight
    )
    prediction = F.aggregate(terms, F.col("intercept"), lambda acc, term: acc + term)
    scored_df = lookup_join(units_df, models_df, ["dataset"]).select(
        *DELIVERY_KEYS.unit,
        "last_cycle",
        prediction.isNotNull().alias("has_features"),
        F.when(F.col("is_unique"), prediction).alias(PREDICTION),
    )
    return join_truth(scored_df, truth, DELIVERY_KEYS)


def score_per_dataset(models_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Return each dataset's feature, training row and scorable unit counts and error metrics."""
    scorable_df = forecast_df.filter(
        F.col("has_features") & F.col(TRUE_RUL).isNotNull()
    )
    metrics_df = scorable_df.groupBy("dataset").agg(
        F.count("*").alias("n_scorable"), *error_metrics()
    )
    return models_df.join(metrics_df, "dataset", "left").select(
        "dataset",
        F.size("features").alias("n_features"),
        "n_train",
        F.zeroifnull("n_scorable").alias("n_units"),
        "rmse",
        "mae",
        "r2",
    )
