"""Deduplicate histories to one row per cycle, fill short gaps and forward-fill missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.sqltext import quoted
from wearline.operators.readings import filter_valid_keys
from wearline.operators.skew import Segments
from wearline.runtime import materialize_as_parquet
from wearline.schema import CHANNELS, READING_KEYS, Keys


def repair_histories(
    readings: DataFrame,
    max_gap: int = 5,
    channels: Sequence[str] = CHANNELS,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Return one row per unit and cycle, inserting rows for gaps of up to ``max_gap`` cycles.

    Each channel is forward-filled with the unit's last non-null value, and never back-filled.
    ``n_source_rows`` is 0 for inserted rows, and ``n_carried`` counts the forward-filled values.
    """
    order_sql = ", ".join(map(quoted, keys.sequence))
    last_non_null_sql = (
        f"max_by({{0}}, IF({{0}} IS NULL, NULL, ({order_sql}))) AS {{0}}"
    )
    deduplicated = materialize_as_parquet(
        filter_valid_keys(readings, keys)
        .groupBy(*keys.unit_cycle)
        .agg(
            F.count("*").alias("_n"),
            *(F.expr(last_non_null_sql.format(quoted(c))) for c in channels),
        )
    )
    lag_channels = {f"_earlier_{i}": channel for i, channel in enumerate(channels)}
    lag_columns = {
        name: F.col(column)
        for name, column in {"_previous": keys.cycle, **lag_channels}.items()
    }
    lagged = Segments.of(deduplicated, keys.unit, [keys.cycle]).earlier_value(
        deduplicated, lag_columns
    )

    # Each row generates the rows for the gap before it, so no lookahead is needed.
    cycle = F.col(keys.cycle)
    is_short_gap = F.try_subtract(cycle, "_previous") <= max_gap + 1
    cycle_range = F.sequence(
        F.when(is_short_gap, F.col("_previous") + 1).otherwise(cycle), cycle
    )
    is_observed = f"_cycle = {quoted(keys.cycle)}"
    observed = {
        name: f"IF({is_observed}, {quoted(channel)}, NULL)"
        for name, channel in lag_channels.items()
    }
    fill_flags = (
        f"int({observed[name]} IS NULL AND {name} IS NOT NULL)" for name in lag_channels
    )
    return lagged.withColumn("_cycle", F.explode(cycle_range)).selectExpr(
        *map(quoted, keys.unit),
        f"_cycle AS {quoted(keys.cycle)}",
        f"IF({is_observed}, _n, 0) AS n_source_rows",
        f"{' + '.join(['0', *fill_flags])} AS n_carried",
        *(
            f"coalesce({observed[name]}, {name}) AS {quoted(c)}"
            for name, c in lag_channels.items()
        ),
    )
