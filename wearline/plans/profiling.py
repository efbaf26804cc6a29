"""Data profiling: table shapes, missing values, distributions and constant channels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import histories, profile, quantiles, readings
from wearline.operators.readings import nullify_non_finite, union_with_source
from wearline.schema import CHANNELS, READING_COLUMNS
from wearline.sources.tables import (
    READINGS_SCHEMA,
    read_train_readings,
    read_test_readings,
    read_table,
)

_FLEETS = ("train_readings", "test_readings")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the three input tables, with and without constant channels."""
    constant_cols = profile.profile_channels(read_train_readings(spark, data_dir)).dead
    shapes = {
        name: profile.table_shape(
            read_table(spark, data_dir, name).drop("row_id"), constant_cols
        )
        for name in (*_FLEETS, "test_truth")
    }
    return union_with_source(shapes, "table_name")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in the training and test readings, per column and per table."""
    tables = {
        name: read_table(spark, data_dir, name, READINGS_SCHEMA) for name in _FLEETS
    }
    counts = {
        name: profile.missing_counts(df, READING_COLUMNS) for name, df in tables.items()
    }
    return union_with_source(counts, "table_name")


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each training column's position, stored data type and non-missing value count."""
    train_df = read_table(spark, data_dir, "train_readings").drop("row_id")
    return profile.column_info(train_df, train_df.columns)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per training column."""
    return quantiles.describe_columns(
        read_train_readings(spark, data_dir), READING_COLUMNS
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each training column's quartiles in one scan, shuffling only the sketches."""
    train_df = read_train_readings(spark, data_dir)
    return quantiles.approx_quantiles(train_df, READING_COLUMNS, quantiles.QUARTILES)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's distinct training values and flag constant channels."""
    return profile.constant_columns(read_train_readings(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality in both splits to detect constant and low-resolution sensors."""
    tables = {
        name: read_table(spark, data_dir, name, READINGS_SCHEMA) for name in _FLEETS
    }
    estimates = {
        name: profile.approx_distinct_values(nullify_non_finite(df), READING_COLUMNS)
        for name, df in tables.items()
    }
    return union_with_source(estimates, "table_name")


def filter_units(
    spark: SparkSession, data_dir: str, units: Sequence[int] = (24, 31)
) -> DataFrame:
    """Return the raw test readings for the given units."""
    test_df = read_table(spark, data_dir, "test_readings", READINGS_SCHEMA)
    return readings.filter_units(test_df, units)


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of every channel for each test unit."""
    return histories.last_observation(read_test_readings(spark, data_dir), CHANNELS)
