"""Batch scoring of the in-service fleet, per unit or per reading."""

from pyspark.sql import DataFrame

from wearline.defaults import BAND_WINDOW, WARNING_LEVEL
from wearline.models.life import LifeModel, Model
from wearline.models.linear import LinearRegressor
from wearline.operators.evaluation import score_forecast
from wearline.operators.labels import join_truth, end_of_life
from wearline.operators.skew import lookup_join
from wearline.operators.trajectories import with_uncertainty_band, with_warning_flag
from wearline.runtime import materialize, materialize_as_parquet
from wearline.schema import READING_KEYS, TRUE_RUL, Keys


def forecast(
    model: Model, in_service: DataFrame, truth: DataFrame, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return each unit's ``last_cycle``, the prediction from its latest values and ``true_rul``."""
    return join_truth(model.forecast(in_service, keys), truth, keys)


def evaluate_model(
    model: Model, in_service: DataFrame, truth: DataFrame, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return one row of error metrics for ``forecast`` against the uncapped ground truth."""
    return score_forecast(forecast(model, in_service, truth, keys))


def trajectories(
    model: Model,
    in_service: DataFrame,
    warning_level: float = WARNING_LEVEL,
    window: int = BAND_WINDOW,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Return the prediction, uncertainty band and warning flag for every reading."""
    scored_df = model.score_readings(in_service, keys)
    # Computing the band may scan its input twice, and only linear predictions are cheap to recompute.
    if not (
        isinstance(model, LifeModel) and isinstance(model.regressor, LinearRegressor)
    ):
        scored_df = materialize_as_parquet(scored_df)
    return with_warning_flag(
        with_uncertainty_band(scored_df, window, keys), warning_level
    )


def score_trajectories(
    model: Model,
    in_service: DataFrame,
    truth: DataFrame | None = None,
    warning_level: float = WARNING_LEVEL,
    window: int = BAND_WINDOW,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Return ``trajectories`` with each unit's ``last_cycle`` and, if known, ``failure_cycle``."""
    trajectories_df = trajectories(model, in_service, warning_level, window, keys)
    end_of_life_df = materialize(end_of_life(in_service, truth, keys).drop(TRUE_RUL))
    return lookup_join(trajectories_df, end_of_life_df, keys.unit).select(
        *trajectories_df.columns, "last_cycle", "failure_cycle"
    )
