"""Jobs that analyse which sensors show degradation, its onset and its consistency across units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.defaults import BAND_WINDOW, RUL_CAP
from wearline.models.health import HealthIndex
from wearline.operators import correlation, wear
from wearline.operators.labels import cap_rul, label_rul
from wearline.operators.profile import drop_constant_columns, profile_channels
from wearline.operators.readings import filter_units, filter_valid_keys
from wearline.operators.rolling import rolling_std
from wearline.schema import READING_KEYS, SENSORS, SETTINGS
from wearline.sources.store import Outputs
from wearline.sources.tables import read_train_readings, read_test_readings


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise column correlations for the pruned, labelled training table."""
    labelled = _load_pruned_and_labelled(spark, data_dir)
    return correlation.correlation_matrix(labelled, labelled.columns)


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training columns by their signed correlation with capped RUL."""
    labelled = _load_pruned_and_labelled(spark, data_dir)
    return correlation.rank_correlations(labelled, labelled.columns)


def sensor_traces(
    spark: SparkSession,
    data_dir: str,
    sensors: Sequence[str] = ("p2", "t50"),
    units: Sequence[int] | None = None,
) -> DataFrame:
    """Return the selected sensors' values by cycle for each failed unit, flagging constant sensors.

    ``units`` filters the result. Constant sensors are still detected on the whole fleet.
    """
    train_readings = read_train_readings(spark, data_dir)
    constant_sensors = profile_channels(train_readings, sensors).dead
    return wear.sensor_traces(
        filter_units(train_readings, units), sensors, constant_sensors
    )


def degradation_profile(
    spark: SparkSession,
    data_dir: str,
    sensors: Sequence[str] = ("t50",),
    knee: int = RUL_CAP,
    units: Sequence[int] | None = None,
) -> DataFrame:
    """Return sensor values by RUL, flagging whether each is past the knee point."""
    train_readings = filter_units(read_train_readings(spark, data_dir), units)
    return wear.degradation_profile(train_readings, sensors, knee)


def rolling_sensor_std(
    spark: SparkSession, data_dir: str, window: int = BAND_WINDOW
) -> DataFrame:
    """Compute each sensor's rolling standard deviation per unit, at every training reading."""
    return rolling_std(
        read_train_readings(spark, data_dir).drop(*SETTINGS), SENSORS, window
    )


def fleet_wear_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-constant sensor's mean degradation curve, with units aligned at failure."""
    return wear.wear_curves(*_load_with_live_sensors(spark, data_dir))


def approx_wear_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal range of each non-constant sensor per RUL bin."""
    return wear.wear_bands(*_load_with_live_sensors(spark, data_dir))


def sensor_trend_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistent each sensor's degradation trend is across units."""
    return wear.trend_consistency(*_load_with_live_sensors(spark, data_dir))


def knee_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long before failure each sensor starts to drift, to check the label cap."""
    return wear.estimate_knees(*_load_with_live_sensors(spark, data_dir))


def recent_sensor_trends(
    spark: SparkSession, data_dir: str, window: int = 30
) -> DataFrame:
    """Compute the recent mean and slope of each non-constant sensor for every in-service unit."""
    _, sensors = _load_with_live_sensors(spark, data_dir)
    return wear.recent_trends(read_test_readings(spark, data_dir), sensors, window)


def health_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compute a health index per reading from non-constant sensors: 1 when healthy, 0 at failure.

    A large ``residual`` indicates a reading that normal wear doesn't explain. The index is loaded
    from ``model_path`` if given; otherwise it is fitted and saved as ``models/health``.
    """
    if model_path:
        model = HealthIndex.load(spark, model_path)
    else:
        model = HealthIndex.fit(*_load_with_live_sensors(spark, data_dir))
        model.save(spark, Outputs(spark, output_dir).path("models/health"))
    scored = model.score(filter_valid_keys(read_test_readings(spark, data_dir)))
    return scored.select(*READING_KEYS.columns, "health", "residual")


def _load_pruned_and_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    [pruned] = drop_constant_columns(read_train_readings(spark, data_dir))
    return cap_rul(label_rul(pruned)).drop("row_id")


def _load_with_live_sensors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequence[str]]:
    train_readings = read_train_readings(spark, data_dir)
    return train_readings, profile_channels(train_readings).live_sensors
