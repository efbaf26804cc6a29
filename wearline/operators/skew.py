"""Skew-resistant ordered windows and joins, for tables where one key holds many of the rows.

A test rig can log a third of a fleet's rows, over a few cycles or over millions. A window or a
shuffle join on the unit alone would send all of them to one task. This module splits such
*skewed* groups and leaves all other groups unchanged.

Skewed groups are detected from a random sample of keys. The sample only determines where the work
is split. Every row is processed, and results do not depend on the split points.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wearline.defaults import SEED
from wearline.functions.sqltext import quoted
from wearline.functions.statistics import hash_uniform
from wearline.runtime import get_shuffle_partitions, materialize_as_parquet

SEGMENT_ROWS_SETTING = "spark.wearline.minSegmentRows"
_DEFAULT_SEGMENT_ROWS = 50_000

# Maximum number of segments per table. Bounds the sample size and the broadcast segment
# metadata, regardless of table size.
MAX_SEGMENTS = 100_000
_SEGMENTS_PER_PARTITION = 4
_SAMPLES_PER_SEGMENT = 32

# Maximum number of 64-bit words in a Bloom filter, which limits its broadcast to about 20 MB.
_MAX_FILTER_WORDS = 2**21
_MIN_FILTER_WORDS = 2**12
_WORDS_PER_FILTER_ROW = 64
_KEYS_PER_FILTER_WORD = 6
_MAX_KEYS_PER_FILTER_WORD = 8

SEGMENT_COLUMN = "_segment"
OVERLAP_COLUMN = "_borrowed"


def _sample_fraction(
    keys_df: DataFrame, samples_per_segment: int, n_tasks: int | None = None
) -> float | None:
    """Return the fraction that yields ``samples_per_segment``; None if the input is too small to split."""
    spark = keys_df.sparkSession
    total_rows = keys_df.count()
    n_segments = min(
        MAX_SEGMENTS,
        _SEGMENTS_PER_PARTITION * (n_tasks or get_shuffle_partitions(spark)),
    )
    min_rows = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(_DEFAULT_SEGMENT_ROWS)))
    segment_rows = max(min_rows, samples_per_segment, total_rows / n_segments)
    return None if total_rows < 2 * segment_rows else samples_per_segment / segment_rows


def _materialise_splits(
    splits: DataFrame, collected_splits: pa.Table
) -> DataFrame | None:
    """Materialize the sampled splits so that every plan branch and every retry uses the same ones."""
    if collected_splits.num_rows == 0:
        return None
    return F.broadcast(
        splits.sparkSession.createDataFrame(collected_splits, splits.schema)
    )


@dataclass(frozen=True)
class Segments:
    """A range partitioning of ordered groups into contiguous segments that fit one task each.

    ``cuts`` lists the split points of each skewed group: the sort keys at which segments start.
    It is None if no group is skewed, in which case the methods reduce to plain window functions.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    min_rows: int
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        window: int = 1,
        n_tasks: int | None = None,
    ) -> Segments:
        """Plan segments for ``df`` that support trailing windows of up to ``window`` rows.

        ``group`` and ``order`` must not be null, and ``order`` must be unique within a group.
        Split points depend only on the data and ``n_tasks`` (default: the shuffle partition count).
        """
        # Each sample is a row, so a segment with this many samples has at least this many rows.
        step = max(_SAMPLES_PER_SEGMENT, window)
        fraction = _sample_fraction(df.select(*group, *order), step, n_tasks)
        if fraction is None:
            return cls(tuple(group), tuple(order), step)
        sampled = df.filter(hash_uniform(*group, *order) < fraction)
        sorted_keys = F.sort_array(F.collect_list(F.struct(*order)))
        segment_starts = F.transform(
            F.sequence(F.lit(step), F.size("_probes") - step, F.lit(step)),
            lambda index: F.col("_probes")[index],
        )
        cuts = (
            sampled.groupBy(*group)
            .agg(sorted_keys.alias("_probes"))
            .filter(F.size("_probes") >= 2 * step)
            .select(*group, segment_starts.alias("_cuts"))
        )
        collected_cuts = cuts.toArrow()
        max_cuts = pc.max(pc.list_value_length(collected_cuts["_cuts"])).as_py() or 0
        return cls(
            tuple(group),
            tuple(order),
            step,
            _materialise_splits(cuts, collected_cuts),
            max_cuts,
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by group and segment."""
        return Window.partitionBy(*self.group, SEGMENT_COLUMN).orderBy(*self.order)

    def with_lead_in(self, df: DataFrame, window_size: int) -> DataFrame:
        """Number the segments and prepend copies of the preceding ``window_size - 1`` rows to each.

        The copies are flagged in ``OVERLAP_COLUMN``. They complete the segment's first windows.
        """
        if not 1 <= window_size <= self.min_rows:
            raise ValueError(
                f"These segments serve windows of 1 to {self.min_rows} rows"
            )
        segmented = self._numbered(df).withColumn(OVERLAP_COLUMN, F.lit(False))
        if self.cuts is None:
            return segmented
        tails = last_rows(
            self._numbered(df, heavy_only=True),
            (*self.group, SEGMENT_COLUMN),
            self.order,
            window_size - 1,
        )
        overlap = tails.withColumns(
            {SEGMENT_COLUMN: F.col(SEGMENT_COLUMN) + 1, OVERLAP_COLUMN: F.lit(True)}
        )
        return segmented.unionByName(overlap)

    def trailing(
        self,
        df: DataFrame,
        window_size: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add ``build_columns(frame)`` over each row and the ``window_size - 1`` preceding rows."""
        frame = self.window.rowsBetween(1 - window_size, Window.currentRow)
        windowed = self.with_lead_in(df, window_size).withColumns(build_columns(frame))
        return windowed.filter(~F.col(OVERLAP_COLUMN)).drop(
            SEGMENT_COLUMN, OVERLAP_COLUMN
        )

    def running_sum(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the cumulative sum of each non-null value per group, including the current row."""
        return self._running(
            df,
            values,
            F.sum,
            lambda local_sum, offset: local_sum + F.zeroifnull(offset),
            Window.currentRow,
        )

    def earlier_max(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the maximum of each value over the group's preceding rows; null for its first row."""
        return self._running(df, values, F.max, F.greatest, -1)

    def earlier_value(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the last non-null value of each expression over the group's preceding rows."""

        def get_last_in_segment(value: Column) -> Column:
            sort_key = (
                F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
            )
            return F.max_by(value, F.when(value.isNotNull(), sort_key))

        last_non_null = partial(F.last, ignorenulls=True)
        return self._running(
            df, values, last_non_null, F.coalesce, -1, get_last_in_segment
        )

    def _running(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
        aggregate_segment: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Accumulate within each segment, then combine with the preceding segments' aggregates."""
        aggregate_segment = aggregate_segment or aggregate
        frame = self.window.rowsBetween(Window.unboundedPreceding, frame_end)
        local_aggregates = {
            name: aggregate(value).over(frame) for name, value in values.items()
        }
        accumulated = self._numbered(df).withColumns(local_aggregates)
        if self.cuts is None:
            return accumulated.drop(SEGMENT_COLUMN)

        segment_keys = [*self.group, SEGMENT_COLUMN]
        prefix_columns = {name: f"_before_{name}" for name in values}
        preceding_segments = Window.partitionBy(*self.group).orderBy(SEGMENT_COLUMN)
        preceding_segments = preceding_segments.rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggregates = (
            self._numbered(df, heavy_only=True)
            .groupBy(segment_keys)
            .agg(
                *(
                    aggregate_segment(value).alias(prefix_columns[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    c: aggregate(F.col(c)).over(preceding_segments)
                    for c in prefix_columns.values()
                }
            )
        )
        return (
            accumulated.join(F.broadcast(prefix_aggregates), segment_keys, "left")
            .withColumns(
                {
                    name: combine(F.col(name), F.col(prefix_columns[name]))
                    for name in values
                }
            )
            .drop(SEGMENT_COLUMN, *prefix_columns.values())
        )

    def _numbered(self, df: DataFrame, heavy_only: bool = False) -> DataFrame:
        """Add ``SEGMENT_COLUMN``: the count of split points at or before the row, by binary search."""
        segmented = df.withColumn(SEGMENT_COLUMN, F.lit(0))
        if self.cuts is None:
            return segmented
        segmented = segmented.join(
            self.cuts, list(self.group), "inner" if heavy_only else "left"
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = F.col(SEGMENT_COLUMN) + 2**bit
            cut_reached = F.try_element_at("_cuts", candidate) <= F.struct(*self.order)
            segmented = segmented.withColumn(
                SEGMENT_COLUMN,
                F.when(cut_reached, candidate).otherwise(F.col(SEGMENT_COLUMN)),
            )
        return segmented.select(*df.columns, SEGMENT_COLUMN)


def last_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group.

    Spark applies the limit in every task before the shuffle, so skewed groups shrink map-side.
    """
    newest_first = Window.partitionBy(*group).orderBy(*(F.desc(c) for c in order))
    ranked = df.withColumn("_recency", F.row_number().over(newest_first))
    return ranked.filter(F.col("_recency") <= n).drop("_recency")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per join key; ``how`` is inner or left.

    The lookup table is broadcast if ``fits_broadcast`` allows. Otherwise both sides are shuffled,
    with each skewed key salted across several tasks and its lookup row replicated to each. The
    lookup table is read twice either way, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return _salted_join(
        df, lookup_df, list(on), how, _heavy_key_salt_counts(df.select(*on))
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, for a ``lookup_df`` that matches few rows, such as a change set.

    If it is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the
    rows that pass the filter are shuffled. A left join then reads ``df`` twice.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    lookup_df = materialize_as_parquet(lookup_df)
    flagged = _with_bloom_filter_match(df, lookup_df.select(*on), "_passes")
    # Detect skewed keys on the unfiltered rows; otherwise each pass would fetch the filter again.
    salt_counts = _heavy_key_salt_counts(df.select(*on))
    joined = _salted_join(
        flagged.filter("_passes").drop("_passes"), lookup_df, list(on), how, salt_counts
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        flagged.filter("NOT _passes").drop("_passes"), allowMissingColumns=True
    )


def _with_bloom_filter_match(
    df: DataFrame, keys_df: DataFrame, output_column: str
) -> DataFrame:
    """Flag rows whose key may be in ``keys_df``. Each key sets four bits of one Bloom filter word."""
    n_keys, on = keys_df.count(), keys_df.columns
    if n_keys > _MAX_FILTER_WORDS * _MAX_KEYS_PER_FILTER_WORD:
        # This many keys would saturate the filter. The first column (unit) has far lower cardinality.
        on = on[:1]
    key_hash = F.xxhash64(*(F.col(c).cast(df.schema[c].dataType) for c in on))
    n_words = min(
        max(n_keys // _KEYS_PER_FILTER_WORD, _MIN_FILTER_WORDS), _MAX_FILTER_WORDS
    )
    word_index = (F.shiftrightunsigned(key_hash, 24) % _WORDS_PER_FILTER_ROW).cast(
        "int"
    )
    row_index = F.shiftrightunsigned(key_hash, 32) % (n_words // _WORDS_PER_FILTER_ROW)
    bitmask = F.lit(0).cast("long")
    for shift in range(0, 24, 6):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    word_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_FILTER_ROW - 1))
    bloom_filter = materialize_as_parquet(
        keys_df.groupBy(row_index.alias("_filter_row"), word_index.alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .groupBy("_filter_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("known")
        )
        .select(
            "_filter_row",
            F.transform(word_indices, lambda i: F.col("known")[i]).alias("_words"),
        )
    )
    joined = df.join(
        F.broadcast(bloom_filter), row_index == F.col("_filter_row"), "left"
    )
    might_contain = (
        F.zeroifnull(F.get("_words", word_index)).bitwiseAND(bitmask) == bitmask
    )
    return joined.withColumn(output_column, might_contain).drop("_filter_row", "_words")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    salt_counts: DataFrame | None,
) -> DataFrame:
    # Hint a merge join: Spark uses a stored table's compressed size and would broadcast millions of keys.
    if salt_counts is None:
        return df.join(lookup_df.hint("merge"), on, how)

    n_salts = F.coalesce("_shares", F.lit(1))
    salted = df.join(salt_counts, on, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = (
        lookup_df.join(salt_counts, on, "left")
        .withColumn("_salt", salts)
        .drop("_shares")
    )
    return (
        salted.drop("_shares")
        .join(replicated.hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is under ``spark.sql.autoBroadcastJoinThreshold``.

    Spark can't tell the size of an aggregate in advance, so it is measured: eight bytes per row
    and cell, plus the length as text of every cell that isn't a number.
    """
    non_numeric_columns = [
        f.name for f in df.schema if not isinstance(f.dataType, NumericType)
    ]
    lengths = (
        f"coalesce(octet_length(string({quoted(c)})), 0)" for c in non_numeric_columns
    )
    row_size = " + ".join([str(8 * (len(df.columns) + 1)), *lengths])
    [(size_bytes,)] = df.selectExpr(f"coalesce(sum({row_size}), 0)").collect()
    return size_bytes <= _broadcast_threshold(df.sparkSession)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, prefix = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(prefix)


def _heavy_key_salt_counts(keys_df: DataFrame) -> DataFrame | None:
    """Estimate the number of salt buckets for each skewed key; None if no key is skewed."""
    fraction = _sample_fraction(keys_df, _SAMPLES_PER_SEGMENT)
    if fraction is None:
        return None
    sampled = keys_df.sample(fraction, SEED)
    n_salts = (F.count("*") / _SAMPLES_PER_SEGMENT).cast("int").alias("_shares")
    salt_counts = sampled.groupBy(keys_df.columns).agg(n_salts).filter("_shares > 1")
    return _materialise_splits(salt_counts, salt_counts.toArrow())
