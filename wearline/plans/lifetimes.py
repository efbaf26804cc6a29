"""Lifespan statistics and remaining useful life (RUL) labels. These jobs read only key columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.operators import labels, lifespans
from wearline.operators.profile import value_counts
from wearline.operators.quantiles import describe_counts
from wearline.runtime import materialize
from wearline.schema import READING_KEYS, RUL
from wearline.sources.tables import (
    read_train_readings,
    read_test_readings,
    read_test_truth,
)


def label_rul(spark: SparkSession, data_dir: str, cap: int = RUL_CAP) -> DataFrame:
    """Label each training reading with its uncapped and capped RUL, in cycles."""
    labelled_df = labels.label_rul(read_train_readings(spark, data_dir))
    rul_capped = labels.clip_upper(F.col(RUL), cap).alias("rul_capped")
    return labelled_df.select(*READING_KEYS.columns, RUL, rul_capped)


def label_summary(spark: SparkSession, data_dir: str, cap: int = RUL_CAP) -> DataFrame:
    """Return summary statistics for the capped training label and the number of rows at the cap."""
    labelled_df = labels.cap_rul(
        labels.label_rul(read_train_readings(spark, data_dir)), cap
    )
    counts_df = materialize(value_counts(labelled_df, [RUL]))
    n_at_cap = (
        counts_df.filter(F.col("value") == cap)
        .agg(F.zeroifnull(F.sum("weight")))
        .scalar()
    )
    return (
        describe_counts(counts_df, [RUL])
        .drop("column_name")
        .withColumn("n_at_cap", n_at_cap)
    )


def preview_labels(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` labelled training readings in a deterministic order."""
    return labels.preview_labelled_readings(read_train_readings(spark, data_dir), n)


def unit_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifespan of each unit that ran to failure."""
    return lifespans.unit_lifespans(read_train_readings(spark, data_dir))


def lifespan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum lifespan of the failed units."""
    return lifespans.lifespan_summary(unit_lifespans(spark, data_dir))


def lifespan_histogram(
    spark: SparkSession, data_dir: str, width: int = 10
) -> DataFrame:
    """Count the failed units in fixed-width lifespan bins."""
    return lifespans.lifespan_histogram(unit_lifespans(spark, data_dir), width)


def lifespan_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Return a kernel density estimate of the failed units' lifespans."""
    return lifespans.lifespan_density(unit_lifespans(spark, data_dir), points)


def fleet_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve, treating in-service units as right-censored."""
    ages_df = lifespans.last_cycles(read_test_readings(spark, data_dir))
    return lifespans.survival_curve(unit_lifespans(spark, data_dir), ages_df)


def end_of_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observed cycle and actual failure cycle of each in-service unit."""
    return labels.end_of_life(
        read_test_readings(spark, data_dir), read_test_truth(spark, data_dir)
    )


def age_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict RUL from age and historical lifespans only, as a baseline for the sensor models."""
    ages_df = lifespans.last_cycles(read_test_readings(spark, data_dir))
    forecast_df = lifespans.forecast_from_age(ages_df, unit_lifespans(spark, data_dir))
    return labels.join_truth(forecast_df, read_test_truth(spark, data_dir))
