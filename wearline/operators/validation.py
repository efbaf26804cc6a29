"""Data quality checks for the study's assumptions about histories, ground truth and sensor ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.sqltext import double
from wearline.operators.profile import ChannelProfile, Ranges, summarise_columns
from wearline.operators.readings import filter_valid_keys, drop_null_units
from wearline.operators.skew import Segments
from wearline.runtime import create_local_df
from wearline.schema import READING_KEYS, RUL, Keys


def check_histories(readings: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Count the null, duplicate, skipped and late-arriving cycles of each unit.

    A reading is late if a higher cycle of its unit was loaded before it.
    """
    cycle = F.col(keys.cycle)
    keys_df = drop_null_units(readings, keys).select(*keys.columns)
    load_order_segments = Segments.of(keys_df, keys.unit, keys.sequence)
    n_distinct = F.count_distinct(cycle)
    per_unit = (
        load_order_segments.earlier_max(keys_df, {"_highest": cycle})
        .groupBy(*keys.unit)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(cycle.isNull()).alias("n_no_cycle"),
            F.min(cycle).alias("first_cycle"),
            F.max(cycle).alias("last_cycle"),
            (F.count(cycle) - n_distinct).alias("n_repeated"),
            F.zeroifnull(F.max(cycle) - F.min(cycle) - (n_distinct - 1)).alias(
                "n_skipped"
            ),
            F.count_if(cycle < F.col("_highest")).alias("n_late"),
        )
    )
    max_issue_count = F.greatest("n_no_cycle", "n_repeated", "n_skipped", "n_late")
    return per_unit.withColumn(
        "is_clean", F.col("first_cycle").eqNullSafe(1) & (max_issue_count == 0)
    )


def check_truth_coverage(
    in_service: DataFrame, ground_truth: DataFrame, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return the units that lack readings or ground truth, with the reason in ``problem``."""
    row_counts = filter_valid_keys(in_service, keys).groupBy(*keys.unit).count()
    joined = row_counts.join(
        ground_truth.withColumn("_listed", F.lit(True)), list(keys.unit), "full"
    )
    problem = (
        F.when(F.col("count").isNull(), "no_readings")
        .when(F.col("_listed").isNull(), "no_truth")
        .when(F.col(RUL).isNull(), "null_truth")
    )
    return joined.select(
        *keys.unit, problem.alias("problem"), F.zeroifnull("count").alias("n_rows")
    ).filter(F.col("problem").isNotNull())


def range_statistics(
    df: DataFrame, ranges: Ranges, group_by: Sequence[str]
) -> DataFrame:
    """Compute non-null, null and out-of-range counts, min and max per group and ``channel``."""
    statistics = {
        "n_values": "count({0})",
        "n_missing": "count(*) - count({0})",
        "n_below": "count_if({0} < {1})",
        "n_above": "count_if({0} > {2})",
        "min_value": "min({0})",
        "max_value": "max({0})",
    }
    summary = summarise_columns(
        df, list(ranges), statistics, group_by, lambda c: map(double, ranges[c])
    )
    return summary.selectExpr(*group_by, "column_name AS channel", *statistics)


def range_drift(
    in_service: DataFrame, train_profile: ChannelProfile, keys: Keys = READING_KEYS
) -> DataFrame:
    """Count values and units outside each channel's training range; flag channels no longer constant."""
    per_unit = range_statistics(
        drop_null_units(in_service, keys), train_profile.ranges, keys.unit
    )
    count_columns = ["n_values", "n_below", "n_above"]
    drift = per_unit.groupBy("channel").agg(
        *(F.sum(c).alias(c) for c in count_columns),
        F.count_if(F.expr("n_below + n_above > 0")).alias("n_units_outside"),
        (F.min("min_value") < F.max("max_value")).alias("varies"),
    )
    ranges = [(channel, lo, hi) for channel, (lo, hi) in train_profile.ranges.items()]
    return (
        create_local_df(
            in_service.sparkSession, ranges, "channel string, lo double, hi double"
        )
        .join(F.broadcast(drift), "channel", "left")
        .fillna(0, [*count_columns, "n_units_outside"])
        .selectExpr("* EXCEPT (varies)", "lo <=> hi AND varies IS TRUE AS came_alive")
    )
