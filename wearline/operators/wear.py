"""Analysis of how sensor values change as units degrade."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.functions.statistics import pearson, round_down, slope, varies, zero_below
from wearline.operators.histories import recent_readings
from wearline.operators.labels import cap_rul, clip_upper, label_rul
from wearline.operators.profile import summarise_columns
from wearline.operators.quantiles import NORMAL_RANGE, approx_quantiles
from wearline.operators.readings import (
    unpivot_columns,
    fill_missing_column_summaries,
    filter_valid_keys,
)
from wearline.operators.skew import lookup_join
from wearline.runtime import materialize
from wearline.schema import PREDICTION, READING_KEYS, RUL, Keys

KNEE_CANDIDATES = tuple(range(20, 201, 5))


def sensor_traces(
    readings: DataFrame,
    sensors: Sequence[str],
    constant_sensors: Collection[str],
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Unpivot to one row per reading and sensor, flagging ``constant_sensors`` as ``is_dead``."""
    return unpivot_columns(
        filter_valid_keys(readings, keys), sensors, "sensor", keys.columns
    ).select(
        *keys.sequence,
        "sensor",
        *keys.unit_cycle,
        F.col("value").alias("reading"),
        F.col("sensor").isin(*constant_sensors).alias("is_dead"),
    )


def degradation_profile(
    run_to_failure: DataFrame,
    sensors: Sequence[str],
    knee: int = RUL_CAP,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Return sensor values by uncapped RUL, flagging those within ``knee`` cycles of failure."""
    labelled = label_rul(filter_valid_keys(run_to_failure, keys), keys)
    return unpivot_columns(labelled, sensors, "sensor", [*keys.columns, RUL]).select(
        *keys.sequence,
        "sensor",
        *keys.unit,
        RUL,
        F.col("value").alias("reading"),
        (F.col(RUL) <= knee).alias("past_knee"),
    )


def wear_curves(
    run_to_failure: DataFrame, sensors: Sequence[str], keys: Keys = READING_KEYS
) -> DataFrame:
    """Compute each sensor's mean and standard deviation across units, per RUL value.

    A unit's readings for the same cycle are averaged first, so that every unit has equal weight.
    """
    labelled = label_rul(filter_valid_keys(run_to_failure, keys), keys)
    cycle_means = labelled.groupBy(*keys.unit, RUL).agg(
        F.count("*"), *(F.avg(s).alias(s) for s in sensors)
    )
    statistics = {
        "n_units": "count({0})",
        "mean_level": "avg({0})",
        "spread": "stddev_samp({0})",
    }
    curves = summarise_columns(cycle_means, sensors, statistics, [RUL])
    return curves.filter(F.col("n_units") > 0).select(
        F.col("column_name").alias("sensor"),
        RUL,
        "n_units",
        "mean_level",
        zero_below(F.col("spread"), 1e-9).alias("std_level"),
    )


def join_wear_curves(
    readings: DataFrame,
    curves: DataFrame,
    sensors: Sequence[str],
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Join each sensor value to the ``wear_curves`` at the reading's estimated RUL.

    The estimate is back-calculated from the ``prediction`` and ``last_cycle`` in ``readings``.
    """
    predicted_rul = F.when(F.col(PREDICTION) < 0, 0).otherwise(F.floor(PREDICTION))
    with_rul = readings.withColumn(
        RUL, F.try_add(predicted_rul, F.try_subtract("last_cycle", keys.cycle))
    )
    sensor_values = unpivot_columns(
        filter_valid_keys(with_rul, keys), sensors, "sensor", [*keys.columns, RUL]
    )
    return lookup_join(
        sensor_values, materialize(curves), ["sensor", RUL], "left"
    ).select(
        *keys.sequence,
        "sensor",
        *keys.unit_cycle,
        F.col(RUL).alias("estimated_rul"),
        F.col("value").alias("reading"),
        F.zeroifnull("n_units").alias("fleet_units"),
        F.col("mean_level").alias("fleet_mean"),
        F.col("std_level").alias("fleet_std"),
    )


def with_wear_stage(
    run_to_failure: DataFrame,
    bin_width: int = 10,
    cap: int = RUL_CAP,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Add ``rul_bin``: the capped RUL, rounded down to a multiple of ``bin_width``."""
    labelled = label_rul(filter_valid_keys(run_to_failure, keys), keys)
    return labelled.withColumn(
        "rul_bin", round_down(clip_upper(F.col(RUL), cap), bin_width)
    )


def wear_bands(
    run_to_failure: DataFrame,
    sensors: Sequence[str],
    bin_width: int = 10,
    cap: int = RUL_CAP,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Compute each sensor's approximate 5th, 50th and 95th percentiles per capped RUL bin."""
    binned = with_wear_stage(run_to_failure, bin_width, cap, keys)
    bands = approx_quantiles(binned, sensors, NORMAL_RANGE, ["rul_bin"])
    return bands.filter(F.col("n_values") > 0).select(
        F.col("column_name").alias("sensor"), "rul_bin", "n_values", *NORMAL_RANGE
    )


def trend_consistency(
    readings: DataFrame,
    sensors: Sequence[str],
    threshold: float = 0.5,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Count the units with a rising or falling trend, and average the trend strength, per sensor.

    A unit's trend is the correlation of the sensor with the cycle.
    """
    trends = (
        unpivot_columns(
            filter_valid_keys(readings, keys), sensors, "sensor", keys.unit_cycle
        )
        .groupBy(*keys.unit, "sensor")
        .agg(pearson(F.col("value"), F.col(keys.cycle)).alias("trend"))
    )
    # A short history can have a trend of exactly 0.5; floating-point error must not flip the comparison.
    trend = F.round("trend", 9)
    summary = trends.groupBy("sensor").agg(
        F.count("trend").alias("n_units"),
        F.count_if(trend >= threshold).alias("n_rising"),
        F.count_if(trend <= -threshold).alias("n_falling"),
        F.avg("trend").alias("mean_trend"),
        F.avg(F.abs("trend")).alias("mean_abs_trend"),
    )
    return fill_missing_column_summaries(
        summary, sensors, "sensor", ["n_units", "n_rising", "n_falling"]
    )


def recent_trends(
    readings: DataFrame,
    sensors: Sequence[str],
    window: int = 30,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Compute the mean and per-cycle slope over the last ``window`` readings, by unit and sensor."""
    recent = recent_readings(readings.select(*keys.columns, *sensors), window, keys)
    return (
        unpivot_columns(recent, sensors, "sensor", keys.unit_cycle)
        .groupBy(*keys.unit, "sensor")
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_level"),
            zero_below(slope(F.col("value"), F.col(keys.cycle)), 1e-10).alias("slope"),
        )
    )


def knee_fits(
    run_to_failure: DataFrame,
    sensors: Sequence[str],
    knees: Sequence[int] = KNEE_CANDIDATES,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Compute each sensor's squared correlation with ``min(knee, rul)`` per candidate ``knee``.

    Readings are first aggregated to moments per RUL value, so the cost of evaluating the
    candidates is independent of fleet size.
    """
    labelled = cap_rul(
        label_rul(filter_valid_keys(run_to_failure, keys), keys), max(knees)
    )
    moments = {
        "n": "count({0})",
        "level": "avg({0})",
        "variance": "var_pop({0})",
        "lo": "min({0})",
        "hi": "max({0})",
    }
    n = F.col("n")
    knee_window = Window.partitionBy("sensor", "knee")
    rul_moments = (
        summarise_columns(labelled, sensors, moments, [RUL])
        .filter(n > 0)
        .withColumnRenamed("column_name", "sensor")
        .withColumn("knee", F.explode(F.lit(list(knees))))
        .withColumn("label", F.least("knee", RUL))
        .withColumns(
            {
                f"d_{c}": F.col(c)
                - F.sum(n * F.col(c)).over(knee_window) / F.sum(n).over(knee_window)
                for c in ("level", "label")
            }
        )
    )
    d_level = F.col("d_level")
    d_label = F.col("d_label")
    co_moment = F.sum(n * d_level * d_label)
    denominator = F.sum(n * (F.col("variance") + d_level * d_level)) * F.sum(
        n * d_label * d_label
    )
    is_defined = varies(F.col("label")) & (F.min("lo") < F.max("hi"))
    r_squared = F.when(is_defined, F.try_divide(co_moment * co_moment, denominator))
    return rul_moments.groupBy("sensor", "knee").agg(r_squared.alias("fit"))


def estimate_knees(
    run_to_failure: DataFrame,
    sensors: Sequence[str],
    cap: int = RUL_CAP,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Return each sensor's best-fitting knee point, along with the fit at the current ``cap``."""
    fits = knee_fits(
        run_to_failure, sensors, sorted({*KNEE_CANDIDATES, cap}), keys
    ).dropna()
    # Knees beyond the longest lifespan tie, up to floating-point error; choose the smallest.
    sort_key = F.struct(F.round("fit", 12), -F.col("knee"))
    best_fits = fits.groupBy("sensor").agg(
        F.max_by("knee", sort_key).alias("knee"),
        F.max("fit").alias("best_fit"),
        F.max(F.when(F.col("knee") == cap, F.col("fit"))).alias(f"fit_at_{cap}"),
    )
    return fill_missing_column_summaries(best_fits, sensors, "sensor")
