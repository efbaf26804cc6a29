"""Uncertainty bands, warnings, warning episodes and urgency rankings from per-reading predictions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearline.defaults import BAND_WINDOW, WARNING_LEVEL
from wearline.operators.histories import segment_histories, recent_readings
from wearline.operators.skew import lookup_join
from wearline.runtime import materialize, materialize_as_parquet
from wearline.schema import PREDICTION, READING_KEYS, Keys


def is_warning(level: float = WARNING_LEVEL) -> Column:
    """Return whether the prediction is at or below the warning level; null without a prediction."""
    return F.col(PREDICTION) <= level


def with_warning_flag(scored: DataFrame, level: float = WARNING_LEVEL) -> DataFrame:
    """Add a ``warning`` flag to scored rows."""
    return scored.withColumn("warning", is_warning(level))


def band_columns(frame: WindowSpec) -> dict[str, Column]:
    """Return the predictions' standard deviation over ``frame`` and the bounds prediction +/- std."""
    prediction = F.col(PREDICTION)
    stddev = F.stddev_samp(prediction).over(frame)
    return {
        "rolling_std": stddev,
        "band_low": prediction - stddev,
        "band_high": prediction + stddev,
    }


def with_uncertainty_band(
    scored: DataFrame, window: int = BAND_WINDOW, keys: Keys = READING_KEYS
) -> DataFrame:
    """Add ``band_columns`` over a trailing window of ``window`` readings per unit.

    The band measures recent prediction volatility. It is not a confidence interval.
    """
    return segment_histories(scored, window, keys).trailing(
        scored, window, band_columns
    )


def rank_most_urgent(
    scored: DataFrame, n: int = 20, window: int = BAND_WINDOW, keys: Keys = READING_KEYS
) -> DataFrame:
    """Rank the ``n`` units with the smallest lower band bound at their latest prediction.

    Only the ``window`` readings that make up that band are sorted for each unit.
    """
    sort_key = F.struct(*keys.order)
    prediction = F.col(PREDICTION)
    predicted = scored.filter(prediction.isNotNull())
    cutoffs = predicted.groupBy(*keys.unit).agg(F.max(sort_key).alias("_end"))
    history = lookup_join(scored, materialize(cutoffs), keys.unit).filter(
        sort_key <= F.col("_end")
    )
    latest_prediction = F.max_by(prediction, sort_key)
    band_readings = recent_readings(history, window, keys)
    per_unit = band_readings.groupBy(*keys.unit).agg(
        F.max(keys.cycle).alias(keys.cycle),
        latest_prediction.alias(PREDICTION),
        (latest_prediction - F.zeroifnull(F.stddev_samp(prediction))).alias(
            "cautious_rul"
        ),
    )
    order = ("cautious_rul", *keys.unit)
    rank_no = F.row_number().over(Window.orderBy(*order)).alias("rank_no")
    return per_unit.orderBy(*order).limit(n).select(rank_no, "*")


def warning_episodes(
    scored: DataFrame, level: float = WARNING_LEVEL, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return one row per run of consecutive warnings. Null predictions don't break a run."""
    predicted = materialize_as_parquet(scored.select(*keys.columns, PREDICTION)).dropna(
        subset=PREDICTION
    )
    segments = segment_histories(predicted, 2, keys)
    warning = is_warning(level)
    flagged = segments.trailing(
        predicted,
        2,
        lambda frame: {"_starts": warning & (F.count_if(warning).over(frame) == 1)},
    )
    # Non-warning readings after an episode share its number, so it is open if there are none.
    numbered = segments.running_sum(
        flagged, {"episode_no": F.col("_starts").cast("bigint")}
    )
    warning_cycle = F.when(warning, F.col(keys.cycle))
    return (
        numbered.filter(F.col("episode_no") > 0)
        .groupBy(*keys.unit, "episode_no")
        .agg(
            F.min(warning_cycle).alias("first_cycle"),
            F.max(warning_cycle).alias("last_cycle"),
            F.count_if(warning).alias("n_rows"),
            F.min(PREDICTION).alias("min_prediction"),
            F.every(warning).alias("is_open"),
        )
    )


def warning_lead_times(
    scored: DataFrame, level: float = WARNING_LEVEL, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return each failed unit's first warning cycle, lead time and count of later retractions."""
    flags = materialize_as_parquet(
        scored.select(*keys.unit_cycle, is_warning(level).alias("warning"))
    )
    cycle = F.col(keys.cycle)
    warning = F.col("warning")
    onset_cycle = F.col("first_warning_cycle")
    onsets = (
        flags.filter(warning)
        .groupBy(*keys.unit)
        .agg(F.min(cycle).alias("first_warning_cycle"))
    )
    return (
        lookup_join(flags, onsets, keys.unit, "left")
        .groupBy(*keys.unit)
        .agg(
            F.max(cycle).alias("lifespan"),
            F.min(onset_cycle).alias("first_warning_cycle"),
            (F.max(cycle) - F.min(onset_cycle)).alias("lead_cycles"),
            F.count_if(warning).alias("n_warnings"),
            F.count_if(~warning & (cycle > onset_cycle)).alias("n_retractions"),
        )
    )
