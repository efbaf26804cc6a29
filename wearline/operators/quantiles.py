"""Summary statistics with exact or approximate quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.operators.profile import summarise_columns, value_counts
from wearline.operators.readings import fill_missing_column_summaries
from wearline.operators.skew import Segments
from wearline.runtime import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
NORMAL_RANGE = {"q05": 0.05, "q50": 0.5, "q95": 0.95}

# A KLL sketch's rank error is below about 3 / size with 99% confidence (Karnin, Lang and Liberty,
# 2016). Each sketch retains about 3 * size values.
SKETCH_SIZE = 8192


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per column."""
    return describe_counts(materialize(value_counts(df, columns)), columns)


def describe_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``describe_columns`` from the output of ``value_counts``, scanning it more than once.

    Spark's exact ``percentile`` collects all distinct values of a column in one task. Ranking the
    counts in segments gives the same result and scales to any cardinality.
    """
    value, weight = F.col("value"), F.col("weight")
    is_constant = F.min(value) == F.max(value)
    mean = F.when(is_constant, F.min(value)).otherwise(
        F.sum(value * weight) / F.sum(weight)
    )
    totals = counts.groupBy("column_name").agg(
        F.sum(weight).alias("n_values"), mean.alias("mean_value")
    )
    ranked = Segments.of(counts, ["column_name"], ["value"]).running_sum(
        counts, {"_up_to": weight}
    )
    sum_squares = F.sum(weight * (value - F.col("mean_value")) ** 2)
    summary = (
        ranked.join(F.broadcast(totals), "column_name")
        .groupBy("column_name", "n_values", "mean_value")
        .agg(
            F.sqrt(F.try_divide(sum_squares, F.col("n_values") - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )
    return fill_missing_column_summaries(summary, columns, "column_name", ["n_values"])


def _interpolate_quantile(quantile: float) -> Column:
    position = (F.col("n_values") - 1) * quantile
    lower, upper = (
        F.min(F.when(F.col("_up_to") > rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Compute approximate ``quantiles`` and the exact count, min and max per group and column."""
    statistics = {
        "n_values": "count({0})",
        "min_value": "double(min({0}))",
        "sketch": f"kll_sketch_agg_double(double({{0}}), {sketch_size})",
        "max_value": "double(max({0}))",
    }
    estimates = (
        f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch, {quantile}D), NULL) AS {name}"
        for name, quantile in quantiles.items()
    )
    return summarise_columns(df, columns, statistics, group_by).selectExpr(
        *group_by, "column_name", "n_values", "min_value", *estimates, "max_value"
    )
