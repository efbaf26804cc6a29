"""Remaining useful life (RUL) labels, derived from observed failures or ground-truth data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.operators.lifespans import last_cycles
from wearline.operators.profile import ChannelProfile, profile_channels
from wearline.operators.readings import filter_valid_keys, drop_null_units
from wearline.operators.skew import lookup_join
from wearline.runtime import run_concurrently, materialize
from wearline.schema import CHANNELS, READING_KEYS, RUL, TRUE_RUL, Keys


def label_rul(failed: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Add ``rul``, the number of cycles between each reading and its unit's last cycle.

    Rows with a null unit are dropped. The label is null for a null cycle or on 64-bit overflow.
    """
    failures = materialize(last_cycles(failed, keys))
    joined = lookup_join(drop_null_units(failed, keys), failures, keys.unit, "left")
    return joined.withColumn(RUL, F.try_subtract("last_cycle", keys.cycle)).drop(
        "last_cycle"
    )


def profile_and_label(
    failed: DataFrame, keys: Keys = READING_KEYS, channels: Sequence[str] = CHANNELS
) -> tuple[ChannelProfile, DataFrame]:
    """Run ``profile_channels`` and ``label_rul`` concurrently so their initial scans overlap."""
    jobs = [
        partial(profile_channels, failed, channels, keys),
        partial(label_rul, failed, keys),
    ]
    return tuple(run_concurrently(failed.sparkSession, jobs))


def clip_upper(rul: Column, cap: int = RUL_CAP) -> Column:
    """Clip ``rul`` to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return F.when(rul > cap, cap).otherwise(rul)


def cap_rul(labelled: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Cap the RUL label, since early-life sensor readings are not predictive of remaining life."""
    return labelled.withColumn(RUL, clip_upper(F.col(RUL), cap))


def join_truth(df: DataFrame, truth: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Left-join the uncapped ``true_rul`` to a DataFrame with one row per unit; null if unknown."""
    labels = truth.select(*keys.unit, F.col(RUL).alias(TRUE_RUL))
    return df.join(labels, list(keys.unit), "left")


def end_of_life(
    in_service: DataFrame, truth: DataFrame | None, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return each unit's ``last_cycle``, ``true_rul`` and their sum, ``failure_cycle``."""
    lifespans = last_cycles(in_service, keys)
    if truth is None:
        lifespans = lifespans.withColumn(TRUE_RUL, F.lit(None).cast("bigint"))
    else:
        lifespans = join_truth(lifespans, truth, keys)
    return lifespans.withColumn("failure_cycle", F.try_add("last_cycle", TRUE_RUL))


def label_from_truth(
    df: DataFrame, lifespans: DataFrame, keys: Keys = READING_KEYS
) -> DataFrame:
    """Add the uncapped ``rul`` from ``end_of_life`` output, dropping units with no known failure."""
    failures = materialize(lifespans.select(*keys.unit, "failure_cycle").dropna())
    joined = lookup_join(filter_valid_keys(df, keys), failures, keys.unit)
    return joined.withColumn(RUL, F.col("failure_cycle") - F.col(keys.cycle)).drop(
        "failure_cycle"
    )


def preview_labelled_readings(
    failed: DataFrame, n: int = 5, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return the first ``n`` readings in key order, with row numbers and RUL from full histories."""
    sort_cols = (*keys.unit, *keys.order)
    readings = filter_valid_keys(failed, keys).select(*keys.columns)
    preview = readings.orderBy(*sort_cols).limit(n)
    histories = readings.join(
        F.broadcast(preview.select(*keys.unit)), list(keys.unit), "left_semi"
    )
    return preview.join(
        F.broadcast(last_cycles(histories, keys)), list(keys.unit)
    ).select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"),
        *keys.columns,
        (F.col("last_cycle") - F.col(keys.cycle)).alias(RUL),
    )
