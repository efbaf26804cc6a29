"""Data quality: invalid unit histories, missing ground truth, sensor faults and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators import faults, validation
from wearline.operators.profile import profile_channels
from wearline.operators.readings import union_with_source, find_missing_key_rows
from wearline.operators.repair import repair_histories
from wearline.schema import UNIT, Keys
from wearline.sources.store import Outputs
from wearline.sources.tables import (
    read_train_readings,
    read_test_readings,
    read_test_truth,
)


def validate_unit_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each unit's cycles start at 1 and are in order, with no duplicates or gaps.

    Rows with a null unit are excluded and counted in the ``rows_without_unit`` report.
    """
    splits = {
        "train": read_train_readings(spark, data_dir),
        "test": read_test_readings(spark, data_dir),
    }
    readings_df = union_with_source(splits, "split_name")
    null_counts_df = readings_df.filter(F.col(UNIT).isNull()).agg(
        *(F.count_if(F.col("split_name") == split).alias(split) for split in splits)
    )
    Outputs(spark, output_dir).report(
        "rows_without_unit", **null_counts_df.first().asDict()
    )
    return validation.check_histories(readings_df, Keys(unit=("split_name", UNIT)))


def repair_unit_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_gap: int = 5
) -> DataFrame:
    """Deduplicate cycles, fill short gaps and forward-fill missing values in both splits.

    Writes ``repaired_histories``. Rows missing a unit or cycle go to ``quarantine``.
    """
    splits = {
        "train": read_train_readings(spark, data_dir),
        "test": read_test_readings(spark, data_dir),
    }
    readings_df = union_with_source(splits, "split_name")
    repaired_df = repair_histories(
        readings_df, max_gap, keys=Keys(unit=("split_name", UNIT))
    )
    tables = {
        "repaired_histories": repaired_df,
        "quarantine": find_missing_key_rows(readings_df),
    }
    return Outputs(spark, output_dir).write_all(tables)[0]


def validate_truth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that evaluation would drop because they lack readings or ground truth."""
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    return validation.check_truth_coverage(test_df, truth_df)


def sensor_health_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors that vary in the training data but are stuck or all null for a test unit."""
    sensors = profile_channels(read_train_readings(spark, data_dir)).live_sensors
    return faults.sensor_health(read_test_readings(spark, data_dir), sensors)


def sensor_offsets_by_unit(
    spark: SparkSession, data_dir: str, young_until: int = 30, limit: float = 4.0
) -> DataFrame:
    """Detect sensor bias in each test unit's early cycles, which could be mistaken for wear."""
    train_df = read_train_readings(spark, data_dir)
    test_df = read_test_readings(spark, data_dir)
    sensors = profile_channels(train_df).live_sensors
    return faults.sensor_offsets(test_df, train_df, sensors, young_until, limit)


def outlying_readings(
    spark: SparkSession, data_dir: str, limit: float = 6.0
) -> DataFrame:
    """Find training outliers by z-score within each RUL bucket, as they distort min-max scaling."""
    train_df = read_train_readings(spark, data_dir)
    return faults.find_outliers(
        train_df, profile_channels(train_df).live_sensors, limit
    )


def fleet_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per channel by counting test readings outside the training range."""
    train_profile = profile_channels(read_train_readings(spark, data_dir))
    return validation.range_drift(read_test_readings(spark, data_dir), train_profile)
