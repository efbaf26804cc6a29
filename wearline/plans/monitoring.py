"""Failure warnings for in-service units, and backtests that measure their reliability.

Each job fits a linear model on the training data, or loads the saved model at ``model_path``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import BAND_WINDOW, CANDIDATE_LEVELS, WARNING_LEVEL
from wearline.models import explanations, scoring
from wearline.models.life import Model, load_model
from wearline.models.training import TrainingSet, fit_linear
from wearline.operators import evaluation, trajectories, wear
from wearline.operators.labels import end_of_life, label_from_truth
from wearline.operators.lifespans import forecast_from_age, unit_lifespans
from wearline.operators.profile import profile_channels
from wearline.operators.readings import filter_units
from wearline.operators.skew import sparse_lookup_join
from wearline.runtime import materialize, materialize_as_parquet
from wearline.schema import PREDICTION, TRUE_RUL, UNIT
from wearline.sources.store import Outputs
from wearline.sources.tables import (
    read_train_readings,
    read_test_readings,
    has_table,
    read_test_truth,
)


def fleet_warning_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    level: int = WARNING_LEVEL,
) -> DataFrame:
    """Flag the in-service units that are predicted to fail soon, and include their true RUL.

    Writes ``warning_report``, and reports the counts of unusable training rows and unscored
    units as ``left_out``.
    """
    outputs = Outputs(spark, output_dir)
    model = _load_or_fit_model(spark, data_dir, model_path)
    flagged_df = trajectories.with_warning_flag(
        _forecast_in_service(spark, data_dir, model), level
    )
    report_df = flagged_df.select(UNIT, "last_cycle", PREDICTION, "warning", TRUE_RUL)
    stored_df = outputs.write("warning_report", report_df)
    skipped_counts = {
        "units_lacking_a_feature": stored_df.filter(F.col(PREDICTION).isNull()).count()
    }
    if model_path is None:
        skipped_counts["training_rows"] = (
            read_train_readings(spark, data_dir).count() - model.regressor.n_train
        )
    outputs.report("left_out", **skipped_counts)
    return stored_df


def score_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    level: int = WARNING_LEVEL,
    window: int = BAND_WINDOW,
    units: Sequence[int] | None = None,
) -> DataFrame:
    """Predict RUL per in-service reading, with a prediction band, warning flag and failure cycle.

    Writes ``trajectories``, filtered to ``units`` if given. Failure cycles are null when there is
    no ground truth table.
    """
    model = _load_or_fit_model(spark, data_dir, model_path)
    truth_df = (
        read_test_truth(spark, data_dir)
        if has_table(spark, data_dir, "test_truth")
        else None
    )
    test_df = filter_units(read_test_readings(spark, data_dir), units)
    scored_df = scoring.score_trajectories(model, test_df, truth_df, level, window)
    return Outputs(spark, output_dir).write("trajectories", scored_df)


def most_urgent_units(
    spark: SparkSession, data_dir: str, model_path: str | None = None, n: int = 20
) -> DataFrame:
    """Return the top ``n`` units to inspect, by the lower bound of their latest prediction band."""
    model = _load_or_fit_model(spark, data_dir, model_path)
    return trajectories.rank_most_urgent(
        model.score_readings(read_test_readings(spark, data_dir)), n
    )


def warning_causes(
    spark: SparkSession, data_dir: str, level: int = WARNING_LEVEL
) -> DataFrame:
    """Break down each flagged unit's loss of predicted RUL by channel, to guide inspection."""
    training_set = TrainingSet.of(read_train_readings(spark, data_dir))
    return explanations.explain_warnings(
        training_set, read_test_readings(spark, data_dir), level
    )


def warned_unit_dossiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    level: int = WARNING_LEVEL,
    units: Sequence[int] | None = None,
) -> DataFrame:
    """Compare each flagged unit's sensor history with failed units' wear curves at the same RUL.

    Pass ``units`` to override the selection. Writes ``dossiers`` and ``trajectories``.
    """
    model = _load_or_fit_model(spark, data_dir, model_path)
    train_df = read_train_readings(spark, data_dir)
    test_df = filter_units(read_test_readings(spark, data_dir), units)
    selected_df = model.forecast(test_df)
    if units is None:
        selected_df = selected_df.filter(trajectories.is_warning(level))
    histories_df = materialize_as_parquet(
        sparse_lookup_join(test_df, materialize(selected_df), [UNIT])
    )
    sensors = profile_channels(train_df).live_sensors
    tables = {
        "dossiers": wear.join_wear_curves(
            histories_df, wear.wear_curves(train_df, sensors), sensors
        ),
        "trajectories": scoring.trajectories(
            model, histories_df.select(test_df.columns), level
        ),
    }
    return Outputs(spark, output_dir).write_all(tables)[0]


def warning_episodes(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    level: int = WARNING_LEVEL,
) -> DataFrame:
    """Group each in-service unit's warnings into episodes and flag those that are still open."""
    model = _load_or_fit_model(spark, data_dir, model_path)
    scored_df = model.score_readings(read_test_readings(spark, data_dir))
    return trajectories.warning_episodes(scored_df, level)


def warning_lead_times(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    level: int = WARNING_LEVEL,
) -> DataFrame:
    """Backtest warnings on the failed units to measure the lead time before failure, in cycles."""
    model = _load_or_fit_model(spark, data_dir, model_path)
    scored_df = model.score_readings(read_train_readings(spark, data_dir))
    return trajectories.warning_lead_times(scored_df, level)


def warning_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    levels: Sequence[int] = CANDIDATE_LEVELS,
) -> DataFrame:
    """Compare missed failures and false alarms across a range of warning thresholds."""
    forecast_df = _forecast_in_service(
        spark, data_dir, _load_or_fit_model(spark, data_dir, model_path)
    )
    return evaluation.sweep_warning_levels(forecast_df, levels)


def error_by_horizon(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return prediction error and prediction band coverage by time to failure."""
    test_df = read_test_readings(spark, data_dir)
    trajectories_df = scoring.trajectories(
        _load_or_fit_model(spark, data_dir, model_path), test_df
    )
    end_of_life_df = end_of_life(test_df, read_test_truth(spark, data_dir))
    return evaluation.error_by_horizon(
        label_from_truth(trajectories_df, end_of_life_df)
    )


def approx_prediction_intervals(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Estimate empirical prediction intervals from the true RUL observed at each predicted RUL."""
    test_df = read_test_readings(spark, data_dir)
    scored_df = _load_or_fit_model(spark, data_dir, model_path).score_readings(test_df)
    end_of_life_df = end_of_life(test_df, read_test_truth(spark, data_dir))
    return evaluation.prediction_intervals(label_from_truth(scored_df, end_of_life_df))


def gain_over_age_baseline(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Evaluate the sensor model and the age-only baseline on the same units.

    The metrics include an asymmetric penalty that weights late predictions more than early ones.
    """
    forecast_df = _forecast_in_service(
        spark, data_dir, _load_or_fit_model(spark, data_dir, model_path)
    )
    sensor_forecast_df = materialize(
        forecast_df.withColumnRenamed(PREDICTION, "sensors")
    )
    lifespans_df = unit_lifespans(read_train_readings(spark, data_dir))
    combined_df = forecast_from_age(sensor_forecast_df, lifespans_df).withColumnRenamed(
        PREDICTION, "age"
    )
    return evaluation.compare_forecasts(combined_df, ["sensors", "age"])


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> Model:
    if model_path is None:
        return fit_linear(read_train_readings(spark, data_dir))
    return load_model(spark, model_path)


def _forecast_in_service(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    return scoring.forecast(model, test_df, truth_df)
