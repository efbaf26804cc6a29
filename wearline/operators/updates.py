"""Incremental updates to stored readings: new units, additional cycles and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.operators.labels import clip_upper
from wearline.operators.lifespans import last_cycles
from wearline.operators.readings import filter_valid_keys, union_all
from wearline.operators.skew import lookup_join, sparse_lookup_join
from wearline.runtime import materialize, materialize_as_parquet
from wearline.schema import READING_KEYS, RUL, Keys


def deduplicate_cycles(readings: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Return the most recently loaded reading for each unit and cycle, with all its columns.

    Only key columns are shuffled to find the duplicated cycles. The wide rows of all other
    cycles are not shuffled.
    """
    valid_readings = filter_valid_keys(readings, keys)
    # A plain number, unlike a struct, can be aggregated without sorting.
    load_order = (
        F.struct(*keys.sequence) if len(keys.sequence) > 1 else F.col(keys.sequence[0])
    )
    duplicate_keys = materialize(
        valid_readings.groupBy(*keys.unit_cycle)
        .agg(F.max(load_order).alias("_last"), F.count("*").alias("_n"))
        .filter("_n > 1")
        .drop("_n")
    )
    joined = sparse_lookup_join(valid_readings, duplicate_keys, keys.unit_cycle, "left")
    return joined.filter(F.coalesce(F.col("_last") == load_order, F.lit(True))).select(
        valid_readings.columns
    )


def upsert_readings(
    existing: DataFrame, updates: DataFrame, keys: Keys = READING_KEYS
) -> DataFrame:
    """Upsert ``updates`` into ``existing``. Both must have one row per unit and cycle."""
    update_keys = updates.select(*keys.unit_cycle, F.lit(1).alias("_replaced"))
    unchanged = sparse_lookup_join(
        existing, update_keys, keys.unit_cycle, "left"
    ).filter("_replaced IS NULL")
    return unchanged.select(existing.columns).unionByName(updates)


def compute_labelled_changes(
    existing: DataFrame,
    updates: DataFrame,
    cap: int = RUL_CAP,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Return the rows to merge into a labelled table so that it reflects ``updates``.

    These are the updates themselves, plus existing rows whose label changes because their unit's
    lifespan increased. Both inputs must have one row per unit and cycle. The table is first
    filtered to the units that have an update.
    """
    updated_units = updates.select(*keys.unit).distinct()
    affected = materialize_as_parquet(
        sparse_lookup_join(existing, updated_units, keys.unit).select(existing.columns)
    )
    cycles = union_all(df.select(*keys.unit_cycle) for df in (affected, updates))
    unit_last_cycles = materialize(last_cycles(cycles, keys))
    label = clip_upper(F.col("last_cycle") - F.col(keys.cycle), cap)
    merged = upsert_readings(
        affected, updates.withColumn(RUL, F.lit(None).cast("bigint")), keys
    )
    changed = lookup_join(merged, unit_last_cycles, keys.unit).filter(
        ~F.col(RUL).eqNullSafe(label)
    )
    return changed.withColumn(RUL, label).select(existing.columns)
