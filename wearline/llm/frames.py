"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.skew import lookup_join
from wearline.runtime import materialize_as_parquet

# Broadcast up to this many fixed-width keys (tens of megabytes) to avoid shuffling document text.
BROADCAST_KEYS_SETTING = "spark.wearline.llm.maxBroadcastKeys"
_DEFAULT_BROADCAST_KEYS = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, computing the struct once."""
    struct_col = unique_column_name(df, "_fields")
    return flatten_struct(df.withColumn(struct_col, struct), struct_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace ``struct_col`` with one top-level column per field."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join the materialized ``lookup_df`` on ``key``, adding its ``value`` as ``output_col``.

    The join is null-safe, and unmatched rows get null. The lookup table is broadcast if its
    measured size is small; otherwise hot keys are salted.
    """
    row_col = unique_column_name(df, "_row")
    key_col = unique_column_name(df, "_key")
    keyed_df = df.select(
        F.struct(key.alias("key")).alias(key_col), F.struct("*").alias(row_col)
    )
    values_df = lookup_df.select(F.struct("key").alias(key_col), "value")
    joined_df = lookup_join(keyed_df, values_df, [key_col], "left")
    passthrough_cols = [
        F.col(row_col)[c].alias(c)
        for c in df.columns
        if c.lower() != output_col.lower()
    ]
    return joined_df.select(*passthrough_cols, F.col("value").alias(output_col))


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, a materialized single-column table.

    With ``how="left_anti"``, keep the unmatched rows instead.
    """
    key_col = unique_column_name(df, "_key")
    max_broadcast_keys = int(
        df.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(_DEFAULT_BROADCAST_KEYS))
    )
    keys_df = keys_df.toDF(key_col)
    return df.join(
        F.broadcast(keys_df) if keys_df.count() <= max_broadcast_keys else keys_df,
        key == F.col(key_col),
        how,
    )


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``sample_key``, a value in [0, 1)."""
    # Pre-filter so that each task doesn't send its own ``max_rows`` rows to the final merge.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def with_rank(
    df: DataFrame,
    output_col: str,
    group_col: str,
    block_col: str,
    order_cols: Sequence[str],
    blocks_df: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number per group, without shuffling a whole group to one task.

    ``block_col`` must partition each group into contiguous ranges of ``order_cols``. Rows are
    numbered within their block, then offset by the row count of the preceding blocks. The optional
    ``blocks_df`` supplies every row's group and block from a table cheaper to scan than ``df``.
    """
    key = F.struct(F.col(group_col).alias("group"), F.col(block_col).alias("block"))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = (
        (df if blocks_df is None else blocks_df)
        .groupBy(group_col, block_col)
        .agg(F.count("*").alias("n"))
    )
    block_offsets = block_sizes.select(
        key.alias("key"), F.sum("n").over(preceding_window).alias("value")
    )
    offset_col = unique_column_name(df, "_offset")
    local_rank = (
        F.row_number().over(
            Window.partitionBy(group_col, block_col).orderBy(*order_cols)
        )
        - 1
    )
    joined_df = with_lookup_value(
        df.withColumn(output_col, local_rank),
        key,
        materialize_as_parquet(block_offsets.dropna()),
        offset_col,
    )
    return joined_df.withColumn(
        output_col, F.col(output_col) + F.zeroifnull(offset_col)
    ).drop(offset_col)
