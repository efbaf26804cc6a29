"""Data profiling: table shapes, missing values, distinct counts and constant channels."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.sqltext import double, quoted, string_array_literal
from wearline.operators.readings import all_not_null, fill_missing_column_summaries
from wearline.schema import CHANNELS, READING_KEYS, SENSORS, Keys

# Minimum and maximum per channel; both are None for a channel with no values.
Ranges = Mapping[str, tuple[float | None, float | None]]

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class ChannelProfile:
    """A table's non-constant channels, and each channel's range over rows with a non-null unit."""

    n_rows: int
    ranges: Ranges
    live: tuple[str, ...]

    @property
    def dead(self) -> tuple[str, ...]:
        """The channels with at most one distinct value."""
        return tuple(c for c in self.ranges if c not in self.live)

    @property
    def live_sensors(self) -> tuple[str, ...]:
        """The non-constant channels, excluding operating settings."""
        return tuple(c for c in self.live if c in SENSORS)

    @property
    def feature_ranges(self) -> Ranges:
        """The ranges of the non-constant channels, which are used as model features."""
        return {c: self.ranges[c] for c in self.live}


def profile_channels(
    readings: DataFrame, channels: Sequence[str] = CHANNELS, keys: Keys = READING_KEYS
) -> ChannelProfile:
    """Compute ranges and detect non-constant channels in one scan by comparing min and max."""
    mins, maxes = (
        F.expr(f"array({', '.join(f'{agg_name}({quoted(c)})' for c in channels)})")
        for agg_name in ("min", "max")
    )
    group_stats = (
        readings.groupBy(all_not_null(keys.unit).alias("has_unit"))
        .agg(F.count("*").alias("n_rows"), mins.alias("lows"), maxes.alias("highs"))
        .collect()
    )
    ranges = dict.fromkeys(channels, (None, None))
    extrema = {c: set() for c in channels}
    for row in group_stats:
        for channel, lo, hi in zip(channels, row.lows, row.highs):
            extrema[channel] |= {lo, hi} - {None}
            if row.has_unit:
                ranges[channel] = (lo, hi)
    non_constant = tuple(c for c in channels if len(extrema[c]) > 1)
    return ChannelProfile(sum(row.n_rows for row in group_stats), ranges, non_constant)


def drop_constant_columns(
    train_df: DataFrame, *other_dfs: DataFrame, channels: Sequence[str] = CHANNELS
) -> list[DataFrame]:
    """Drop the channels that are constant in ``train_df`` from all the given DataFrames."""
    constant_channels = profile_channels(train_df, channels, Keys(unit=())).dead
    return [df.drop(*constant_channels) for df in (train_df, *other_dfs)]


def table_shape(df: DataFrame, constant_channels: Sequence[str] = ()) -> DataFrame:
    """Return one row: the row count, and column counts with and without ``constant_channels``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(sum(c not in constant_channels for c in df.columns)).alias(
            "n_columns_kept"
        ),
    )


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    group_by: Sequence[str] = (),
    template_args: Callable[[str], Iterable[str]] = lambda column: (),
) -> DataFrame:
    """Aggregate columns in one pass, returning a row per group and column with its index and name.

    ``statistics`` maps output names to SQL aggregate templates, where ``{0}`` is the column and
    ``{1}`` onwards are the values from ``template_args(column)``.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    summaries = [
        f"struct({fields.format(quoted(c), *template_args(c))})" for c in columns
    ]
    # With no columns the result is empty, but it still needs a typed schema.
    summaries = summaries or [f"struct({fields.format(double(None))})"]
    return (
        df.groupBy(*group_by)
        .agg(F.expr(f"array({', '.join(summaries)})").alias("_summaries"))
        .select("*", F.expr(f"posexplode({string_array_literal(columns)})"))
        .selectExpr(
            *group_by,
            "pos AS column_no",
            "col AS column_name",
            "_summaries[pos] AS _summary",
        )
        .select(*group_by, "column_no", "column_name", "_summary.*")
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null or NaN values per column and in total."""
    counts = summarise_columns(
        df, columns, {"n_missing": "count_if({0} IS NULL OR isnan({0}))"}
    )
    total = F.sum("n_missing").over(Window.partitionBy())
    return counts.select("column_name", "n_missing", total.alias("table_missing"))


def column_info(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, data type and count of non-null, non-NaN values."""
    statistics = {"n_present": "count_if({0} IS NOT NULL AND NOT isnan({0}))"}
    dtypes = dict(df.dtypes)
    type_name = F.lit([dtypes[c] for c in columns])[F.col("column_no")].alias(
        "type_name"
    )
    counts = summarise_columns(df, columns, statistics)
    return counts.select("column_no", "column_name", type_name, "n_present")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per ``column_name``, as ``weight``."""
    values = ", ".join(f"double({quoted(c)})" for c in columns)
    return (
        df.selectExpr(f"posexplode(array({values}))")
        .filter("col IS NOT NULL")
        .groupBy("pos", "col")
        .count()
        .selectExpr(
            f"{string_array_literal(columns)}[pos] AS column_name",
            "col AS value",
            "count AS weight",
        )
    )


def constant_columns(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return each channel's exact distinct count and whether it is constant (``is_dead``).

    ``profile_channels`` is much cheaper when the distinct counts are not needed.
    """
    by_channel = value_counts(readings, channels).groupBy(
        F.col("column_name").alias("channel")
    )
    counts = by_channel.agg(F.count("*").alias("n_distinct"))
    all_counts = fill_missing_column_summaries(
        counts, channels, "channel", ["n_distinct"]
    )
    return all_counts.withColumn("is_dead", F.col("n_distinct") <= 1)


def approx_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog. The ``is_constant`` flag is exact."""
    hash_sql = "IF({0} IS NULL, NULL, xxhash64({0}))"
    statistics = {
        "n_values": "count({0})",
        "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_SKETCH_BITS}))",
        "is_constant": "min({0}) <=> max({0})",
    }
    return summarise_columns(df, columns, statistics).drop("column_no")
