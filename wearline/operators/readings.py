"""Row-level filtering, deduplication and reshaping of readings."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.sqltext import quoted
from wearline.runtime import create_local_df
from wearline.schema import CHANNELS, READING_KEYS, UNIT, Keys


def nullify_non_finite(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Replace NaN and infinite channel values with null, so missing data has one representation."""
    finite_sql = "IF(abs({0}) < double('inf'), {0}, NULL) AS {0}"
    return readings.selectExpr(
        *(
            finite_sql.format(quoted(c)) if c in channels else quoted(c)
            for c in readings.columns
        )
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a single-row generator so that each is evaluated only once.

    Projected columns are re-evaluated in every filter that Spark pushes below them. A generator
    also splits a wide stage's generated code, which can be too long for the JVM to compile as a
    single method.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def all_not_null(columns: Iterable[str]) -> Column:
    """Build a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{quoted(c)} IS NOT NULL" for c in columns) or "true")


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null in any column.

    ``dropna`` builds one predicate over all columns, from which the optimizer infers a number of
    constraints that is exponential in the column count. Per-column predicates avoid this.
    """
    return df.filter(all_not_null(df.columns))


def drop_null_units(readings: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Drop readings with a null unit key."""
    return readings.filter(all_not_null(keys.unit))


def filter_valid_keys(readings: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Keep readings whose unit and cycle are both non-null."""
    return readings.filter(all_not_null(keys.unit_cycle))


def find_missing_key_rows(readings: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Return the readings that ``filter_valid_keys`` drops, with a ``reason`` column."""
    reason = F.when(all_not_null(keys.unit), "no_cycle").otherwise("no_unit")
    return readings.filter(~all_not_null(keys.unit_cycle)).withColumn("reason", reason)


def filter_units(
    readings: DataFrame, units: Iterable | None, unit_column: str = UNIT
) -> DataFrame:
    """Keep the rows of the given ``units``, or all rows if None. Supports predicate pushdown."""
    return (
        readings
        if units is None
        else readings.filter(F.col(unit_column).isin(list(units)))
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, deduplicating map-side before the shuffle."""
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_columns = [c for c in df.columns if c not in key]
    packed = df.select(
        *key,
        F.struct(*value_columns).alias("_row"),
        F.struct(*order_by).alias("_order"),
    )
    return (
        packed.groupBy(*key)
        .agg(agg_fn("_row", "_order").alias("_row"))
        .select(*key, "_row.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``source_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to rows of ``id_columns``, ``name_column`` and ``value`` as a double."""
    if not columns:
        null_name = F.lit(None).cast("string")
        null_value = F.lit(None).cast("double")
        return df.select(
            *id_columns, null_name.alias(name_column), null_value.alias("value")
        ).filter(F.lit(False))
    values = [F.expr(f"double({quoted(c)}) AS {quoted(c)}") for c in columns]
    return df.unpivot(list(id_columns), values, name_column, "value")


def fill_missing_column_summaries(
    summary: DataFrame,
    columns: Sequence[str],
    name_column: str,
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Add a row with zero counts for each column missing from a summary of ``unpivot_columns``."""
    names_df = create_local_df(
        summary.sparkSession, [(c,) for c in columns], f"{name_column} string"
    )
    return names_df.join(F.broadcast(summary), name_column, "left").fillna(
        0, list(count_columns)
    )
