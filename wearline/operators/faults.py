"""Sensor fault detection: stuck, silent or biased sensors per unit, and outlier readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.functions.statistics import varies
from wearline.operators.profile import summarise_columns
from wearline.operators.readings import unpivot_columns, drop_null_units
from wearline.operators.wear import with_wear_stage
from wearline.schema import READING_KEYS, Keys


def sensor_health(
    readings: DataFrame, sensors: Sequence[str], keys: Keys = READING_KEYS
) -> DataFrame:
    """Classify the health of each sensor per unit.

    A sensor is 'silent' (all null), 'unknown' (a single value), 'stuck' (constant) or 'active'.
    """
    statistics = {
        "n_rows": "count(*)",
        "n_values": "count({0})",
        "moves": "min({0}) < max({0})",
    }
    health = (
        F.when(F.col("n_values") == 0, "silent")
        .when(F.col("n_values") == 1, "unknown")
        .when(F.col("moves"), "active")
        .otherwise("stuck")
    )
    return summarise_columns(
        drop_null_units(readings, keys), sensors, statistics, keys.unit
    ).select(
        *keys.unit,
        F.col("column_name").alias("sensor"),
        "n_rows",
        "n_values",
        health.alias("health"),
    )


def sensor_offsets(
    in_service: DataFrame,
    failed: DataFrame,
    sensors: Sequence[str],
    max_cycle: int = 30,
    z_threshold: float = 4.0,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Compute the early-life mean per unit and sensor, and its ``z_score`` against failed units.

    Only cycles up to ``max_cycle`` are used, because later offsets are indistinguishable from wear.
    ``early_level`` is the mean of ``n_values`` readings, so its expected variance is the
    between-unit variance plus the sampling variance. ``is_biased`` is set when the absolute z-score
    exceeds ``z_threshold``.
    """
    statistics = {
        "n_values": "count({0})",
        "early_level": "avg({0})",
        "noise": "var_samp({0})",
    }

    def summarise_early_cycles(readings: DataFrame) -> DataFrame:
        early_readings = drop_null_units(readings, keys).filter(
            F.col(keys.cycle) <= max_cycle
        )
        summary = summarise_columns(early_readings, sensors, statistics, keys.unit)
        return summary.withColumnRenamed("column_name", "sensor").filter("n_values > 0")

    level = F.col("early_level")
    within_var = F.zeroifnull(F.avg("noise"))
    between_var = F.greatest(
        F.var_samp(level) - within_var * F.avg(1 / F.col("n_values")), F.lit(0)
    )
    failed_stats = summarise_early_cycles(failed)
    baseline = failed_stats.groupBy("sensor").agg(
        F.avg(level).alias("_mean"),
        F.when(varies(level), between_var).alias("_between"),
        within_var.alias("_within"),
    )
    z_score = F.try_divide(
        level - F.col("_mean"), F.expr("sqrt(_between + _within / n_values)")
    )
    return (
        summarise_early_cycles(in_service)
        .join(F.broadcast(baseline), "sensor", "left")
        .select(*keys.unit, "sensor", "n_values", level, z_score.alias("z_score"))
        .withColumn("is_biased", _exceeds_z_threshold(z_threshold))
    )


def find_outliers(
    failed: DataFrame,
    sensors: Sequence[str],
    z_threshold: float = 6.0,
    bin_width: int = 10,
    cap: int = RUL_CAP,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Return values whose absolute z-score for their sensor and RUL bin exceeds ``z_threshold``."""
    binned = with_wear_stage(failed, bin_width, cap, keys)
    values = unpivot_columns(binned, sensors, "sensor", [*keys.columns, "rul_bin"])
    outliers = _with_z_score(values, values, ["sensor", "rul_bin"]).filter(
        _exceeds_z_threshold(z_threshold)
    )
    return outliers.selectExpr(*keys.columns, "sensor", "value AS reading", "z_score")


def _with_z_score(
    df: DataFrame, population: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add the ``z_score`` of ``value`` relative to its group in ``population``.

    Group statistics are broadcast, so the number of groups must not grow with the data.
    """
    value = F.col("value")
    baseline = population.groupBy(group_cols).agg(
        F.avg(value).alias("_mean"),
        F.when(varies(value), F.stddev_samp(value)).alias("_spread"),
    )
    z_score = F.try_divide(value - F.col("_mean"), F.col("_spread"))
    return df.join(F.broadcast(baseline), group_cols, "left").withColumn(
        "z_score", z_score
    )


def _exceeds_z_threshold(z_threshold: float) -> Column:
    return F.abs("z_score") > z_threshold
