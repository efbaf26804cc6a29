"""Latest values and trailing windows over each unit's readings, ordered by cycle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wearline.functions.sqltext import quoted
from wearline.operators.readings import latest_per_key, filter_valid_keys
from wearline.operators.skew import Segments, last_rows
from wearline.schema import READING_KEYS, Keys

_BITS_PER_MASK = 63


def last_observation(
    readings: DataFrame, columns: Sequence[str], keys: Keys = READING_KEYS
) -> DataFrame:
    """Return one row per unit with its ``last_cycle`` and each column's latest non-null value.

    Columns are handled independently, so a null in the last reading is forward-filled.
    """
    df = filter_valid_keys(readings, keys).select(*keys.columns, *columns)
    sort_key = _packed_sort_key(df, keys)
    df = (
        _latest_value_candidates(df, columns, keys)
        if sort_key is None
        else df.withColumn("_place", sort_key)
    )
    latest_sql = "max_by({0}, IF({0} IS NULL, NULL, _place)) AS {0}"
    return df.groupBy(*keys.unit).agg(
        F.max(keys.cycle).alias("last_cycle"),
        *(F.expr(latest_sql.format(quoted(c))) for c in columns),
    )


def _packed_sort_key(df: DataFrame, keys: Keys) -> Column | None:
    """Pack the ordering columns into one bigint so that Spark can aggregate without sorting.

    Return None if any column is non-integral or the packed key would overflow.
    """
    if not all(isinstance(df.schema[c].dataType, IntegralType) for c in keys.order):
        return None
    bounds = df.agg(*(F.array(F.min(c), F.max(c)) for c in keys.order)).first()
    sort_key, key_space = F.lit(0).cast("bigint"), 1
    for column, (low, high) in zip(keys.order, bounds):
        span = (high or 0) - (low or 0) + 1
        if (key_space := key_space * span) >= 2**63:
            return None
        sort_key = sort_key * span + (F.col(column).cast("bigint") - (low or 0))
    return sort_key


def _latest_value_candidates(
    df: DataFrame, columns: Sequence[str], keys: Keys
) -> DataFrame:
    """Deduplicate to the latest reading per unit and null pattern, numbered in order as ``_place``.

    Only these readings can hold a latest non-null value, and each task drops the others before
    the shuffle.
    """
    masks = _null_bitmasks(columns)
    candidates = latest_per_key(df.withColumns(masks), [*keys.unit, *masks], keys.order)
    unit_window = Window.partitionBy(*keys.unit).orderBy(*keys.order)
    return candidates.withColumn("_place", F.row_number().over(unit_window))


def _null_bitmasks(columns: Sequence[str]) -> dict[str, Column]:
    """Build bigint bitmasks with one bit per column, set when that column is null."""
    masks = {}
    for start in range(0, len(columns), _BITS_PER_MASK):
        chunk = enumerate(columns[start : start + _BITS_PER_MASK])
        bits = (f"IF({quoted(c)} IS NULL, {1 << bit}L, 0L)" for bit, c in chunk)
        masks[f"_gaps_{start}"] = F.expr(" | ".join(bits))
    return masks


def recent_readings(
    readings: DataFrame, n: int, keys: Keys = READING_KEYS
) -> DataFrame:
    """Return each unit's last ``n`` readings, or all of them if it has fewer."""
    return last_rows(filter_valid_keys(readings, keys), keys.unit, keys.order, n)


def segment_histories(
    readings: DataFrame, window_size: int = 1, keys: Keys = READING_KEYS
) -> Segments:
    """Split unit histories into segments. All ``readings`` must have a non-null unit and cycle."""
    return Segments.of(readings, keys.unit, keys.order, window_size)


def sliding_windows(
    readings: DataFrame,
    columns: Sequence[str],
    window_size: int,
    partial: bool = False,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Collect ``columns`` over the last ``window_size`` readings into ``window_values``.

    Values are ordered oldest first with nulls preserved, and ``first_cycle`` marks the window's
    start. Incomplete windows at the start of a history are kept only if ``partial`` is true.
    """
    values = F.array(*columns).cast("array<double>")
    df = filter_valid_keys(readings, keys).withColumn("window_values", values)
    windows = segment_histories(df, window_size, keys).trailing(
        df,
        window_size,
        lambda frame: {
            "first_cycle": F.min(keys.cycle).over(frame),
            "window_values": F.collect_list("window_values").over(frame),
        },
    )
    return (
        windows if partial else windows.filter(F.size("window_values") == window_size)
    )
