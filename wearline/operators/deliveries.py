"""Data quality checks per delivery: a dataset made up of training, test and ground-truth files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.parsing import is_blank, parse_integer
from wearline.operators.lines import ACCEPTED, line_counts
from wearline.operators.readings import unpivot_columns
from wearline.runtime import materialize
from wearline.schema import CHANNELS, UNIT


def intake_report(parsed_lines: DataFrame, truth_lines: DataFrame) -> DataFrame:
    """Report each dataset's row, unit, missing-value and rejected-line counts.

    ``truth_aligned`` indicates whether the ground truth matches the test units. ``parsed_lines``
    holds both the training and test lines, distinguished by ``split_name``.
    """
    accepted_unit = F.when(F.col("status") == ACCEPTED, F.col(UNIT))
    split_stats = parsed_lines.groupBy("dataset", "split_name").agg(
        *line_counts(),
        F.count_distinct(accepted_unit).alias("n_units"),
        F.min(accepted_unit).alias("first_unit"),
        F.max(accepted_unit).alias("last_unit"),
    )

    def get_metric(split: str, metric: str) -> Column:
        return F.max(F.when(F.col("split_name") == split, F.col(metric)))

    counts = {
        f"{split}_{name}": get_metric(split, metric)
        for split in ("train", "test")
        for name, metric in (
            ("rows", "n_accepted"),
            ("units", "n_units"),
            ("missing", "n_missing"),
        )
    }
    has_sequential_ids = (get_metric("test", "first_unit") == 1) & (
        get_metric("test", "last_unit") == get_metric("test", "n_units")
    )
    telemetry_stats = split_stats.groupBy("dataset").agg(
        *(expr.alias(name) for name, expr in counts.items()),
        F.sum("n_rejected").alias("rejected_lines"),
        has_sequential_ids.alias("counts_from_one"),
    )
    text = F.col("line_text")
    truth_stats = truth_lines.groupBy("dataset").agg(
        F.count_if(~is_blank(text)).alias("truth_rows"),
        F.every(is_blank(text) | parse_integer(text).isNotNull()).alias("readable"),
    )
    is_aligned = F.expr(
        "(counts_from_one AND readable AND test_units = truth_rows) IS TRUE"
    )
    return (
        telemetry_stats.join(truth_stats, "dataset", "full")
        .select(
            "dataset",
            *counts,
            "rejected_lines",
            "truth_rows",
            is_aligned.alias("truth_aligned"),
        )
        .fillna(0)
    )


def channel_ranges_by_dataset(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return count, min and max per dataset and channel, flagging constant or all-null channels."""
    return (
        unpivot_columns(readings, channels, "channel", ["dataset"])
        .groupBy("dataset", "channel")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .withColumn("is_dead", F.col("lo").eqNullSafe(F.col("hi")))
    )


def find_constant_channels(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Extend ``channel_ranges_by_dataset`` with a flag for channels constant across all datasets."""
    ranges = materialize(channel_ranges_by_dataset(readings, channels))
    is_globally_constant = F.min("lo").eqNullSafe(F.max("hi")).alias("dead_when_pooled")
    pooled = ranges.groupBy("channel").agg(is_globally_constant)
    return ranges.join(F.broadcast(pooled), "channel").select(
        *ranges.columns, "dead_when_pooled"
    )
