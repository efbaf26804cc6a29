"""A linear model that captures level and trend using short and long rolling feature means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.models.linear import LeastSquares
from wearline.operators.histories import recent_readings
from wearline.operators.labels import join_truth, cap_rul, profile_and_label
from wearline.operators.readings import drop_null_rows
from wearline.operators.rolling import rolling_mean_names, rolling_means
from wearline.operators.scaling import select_features
from wearline.schema import PREDICTION, READING_KEYS, RUL, Keys


def window_linear_forecast(
    failed: DataFrame,
    in_service: DataFrame,
    truth: DataFrame,
    window_sizes: Sequence[int] = (5, 30),
    cap: int = RUL_CAP,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Fit on the rolling means at every training reading, and score each unit's latest reading."""
    profile, labelled = profile_and_label(failed, keys)
    features = profile.live
    rolling_cols = rolling_mean_names(features, window_sizes)
    readings = cap_rul(labelled, cap).select(*keys.columns, *features, RUL)
    examples = drop_null_rows(rolling_means(readings, features, window_sizes, keys))
    regressor = LeastSquares().fit(examples, list(rolling_cols))

    recency_window = Window.partitionBy(*keys.unit).orderBy(*map(F.desc, keys.order))
    mean_exprs = [
        F.expr(f"avg({c}) FILTER (WHERE _age <= {window_size}) AS {name}")
        for name, (c, window_size) in rolling_cols.items()
    ]
    latest = (
        recent_readings(
            select_features(in_service, features, keys), max(window_sizes), keys
        )
        .withColumn("_age", F.row_number().over(recency_window))
        .groupBy(*keys.unit)
        .agg(F.max(keys.cycle).alias("last_cycle"), *mean_exprs)
    )
    scored = regressor.predict(latest, list(rolling_cols)).select(
        *keys.unit, "last_cycle", PREDICTION
    )
    return join_truth(scored, truth, keys)
