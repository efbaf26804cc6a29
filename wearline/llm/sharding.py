"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

Each node is split along its widest dimension at the byte-weighted median, so a shard is a bounding
box in metadata space and readers can skip irrelevant shards. A node with an odd number of shards
is split at the corresponding quantile. All nodes in a level are split by the same few aggregations
over a metadata-only table, and only one row per node is collected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from wearline.llm.frames import unique_column_name, with_rank
from wearline.operators.readings import with_columns_computed_once
from wearline.runtime import get_shuffle_partitions, materialize_as_parquet

ROW_OVERHEAD = 8

# A position along a dimension packs the scaled value (high bits) and a tie-breaker hash (low bits).
_VALUE_BITS, _TIE_BITS = 30, 32
_LAST_POSITION = 2 ** (_VALUE_BITS + _TIE_BITS)
_BINS = 4096
# The median search stops once the median bin holds at most this fraction of a shard's bytes.
_PRECISION = 1e-3
_SLOT_BLOCK_BYTES = 2**26


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[Column | str] = (),
    target_bytes: float = math.inf,
    n_shards: int = 1,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 8) and zero-based ``shard`` and ``slot`` columns.

    Creates ``n_shards`` shards, or more if their mean size would exceed ``target_bytes``. Sizes
    differ from the mean by about one document. The default ``dimensions`` are lang, source and log
    length. Numbers and timestamps are split by value and other types by hash, with widths
    normalised to the corpus-wide range. Slots are contiguous and give each shard a deterministic
    pseudo-random order.

    Null, NaN and infinite values sort first, and a null text counts as zero bytes. Ties are broken
    by a hash of id and text, so a hot source or a group of duplicates is spread across shards. Only
    rows with the same id, text and dimensions must share a shard. Small inputs may leave some
    shards empty.
    """
    if target_bytes < 1 or n_shards < 1:
        raise ValueError("target_bytes and n_shards must be 1 or more")
    dimensions = dimensions or ("lang", "source", F.log1p(F.octet_length("text")))
    point_col = unique_column_name(docs, "_point")
    block_col = unique_column_name(docs, "_block")
    docs_with_points = with_columns_computed_once(
        docs, **{point_col: _point(docs, dimensions)}
    )
    points = materialize_as_parquet(docs_with_points.select(point_col))
    tree = _KdTree.grow(points.toDF("point"), len(dimensions), target_bytes, n_shards)

    # Use enough blocks to saturate the cluster. The block count does not affect slot assignment.
    n_tasks = 4 * get_shuffle_partitions(docs.sparkSession)
    n_blocks = math.ceil(
        max(n_tasks, tree.total_bytes / _SLOT_BLOCK_BYTES) / tree.n_shards
    )
    partition_exprs = {
        "shard": tree.shard(F.col(point_col)),
        block_col: F.shiftright(F.col(point_col)["tie"] * n_blocks, _TIE_BITS),
    }
    sharded_docs = docs_with_points.withColumns(partition_exprs)
    sharded_points = points.withColumns(partition_exprs)
    ranked = with_rank(
        sharded_docs,
        "slot",
        "shard",
        block_col,
        [f"{point_col}.tie", "doc_id"],
        sharded_points,
    )
    return ranked.withColumn("size", F.col(point_col)["size"]).drop(
        point_col, block_col
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _point(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    values = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        column = F.col(dimension) if isinstance(dimension, str) else dimension
        split_by_value = isinstance(field.dataType, (NumericType, TimestampType))
        value = (column if split_by_value else F.xxhash64(column)).cast("double")
        values.append(F.when(column.isNotNull() & (F.abs(value) < math.inf), value))
    return F.struct(
        (F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD).alias(
            "size"
        ),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _TIE_BITS).alias("tie"),
        F.array(*values).alias("values"),
    )


def _lookup_by_node(values: Sequence[int | None], node: Column) -> Column:
    """Return ``values[node]``. JSON encoding keeps the list a single literal at any length."""
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<long>"), node)


@dataclass
class _Split:
    """Search state for a node's split point, between ``low`` and ``high`` along ``dimension``."""

    dimension: int
    low: int
    high: int
    wanted: float
    cut: int | None = None

    def narrow(self, median_bin: Row, tolerance_bytes: float) -> None:
        """Narrow the range to the median bin and, if it is small enough, cut at its nearer edge."""
        self.low, self.high, self.wanted = (
            median_bin.low,
            median_bin.high,
            self.wanted - median_bin.before,
        )
        if self.low == self.high or median_bin.bytes <= tolerance_bytes:
            self.cut = (
                self.high if 2 * self.wanted >= median_bin.bytes else self.low - 1
            )


@dataclass
class _KdTree:
    """A complete binary tree stored in level order: node i has children 2i + 1 and 2i + 2.

    ``splits`` holds the internal nodes. The leaves follow, with shard counts in ``shards_below``.
    """

    ranges: list[tuple[float | None, float | None]]
    total_bytes: int
    splits: list[_Split]
    shards_below: list[int]

    @property
    def n_shards(self) -> int:
        """The number of shards in the finished tree."""
        return sum(self.shards_below)

    @classmethod
    def grow(
        cls, points: DataFrame, n_dimensions: int, target_bytes: float, min_shards: int
    ) -> _KdTree:
        """Build a tree over the ``point`` column, splitting until no leaf has multiple shards."""
        point = F.col("point")
        values = [point["values"][i] for i in range(n_dimensions)]
        range_exprs = [F.array(F.min(value), F.max(value)) for value in values]
        [(total_bytes, *ranges)] = points.select(
            F.zeroifnull(F.sum(point["size"])), *range_exprs
        ).collect()
        tree = cls(
            ranges,
            total_bytes,
            [],
            [max(min_shards, math.ceil(total_bytes / target_bytes))],
        )
        scaled_points = materialize_as_parquet(
            points.select("point.size", tree._positions(point).alias("positions"))
        )
        while total_bytes and max(tree.shards_below) > 1:
            tree._split_leaves(
                with_columns_computed_once(
                    scaled_points, leaf=tree._leaf(F.col("positions"))
                )
            )
        return tree

    def shard(self, point: Column) -> Column:
        """Return the id of the shard whose bounding box contains the point."""
        leaf = F.transform(F.array(self._positions(point)), self._leaf)[0]
        return _lookup_by_node([0, *accumulate(self.shards_below)], leaf).cast("int")

    def _positions(self, point: Column) -> Column:
        positions = []
        for i, (low, high) in enumerate(self.ranges):
            # Halve before subtracting so that very wide ranges don't overflow a double.
            low, high = (low or 0.0) / 2, (high or 0.0) / 2
            fraction = F.try_divide(point["values"][i] / 2 - low, F.lit(high - low))
            scaled = (F.zeroifnull(fraction) * (2**_VALUE_BITS - 1)).cast("long")
            positions.append(F.shiftleft(scaled, _TIE_BITS) + point["tie"])
        return F.array(*positions)

    def _leaf(self, positions: Column) -> Column:
        def select_child(node: Column, _: Column) -> Column:
            cut = _lookup_by_node([split.cut for split in self.splits], node)
            return (
                2 * node
                + 1
                + (_position_on_split_axis(self.splits, node, positions) > cut).cast(
                    "int"
                )
            )

        levels = F.array_repeat(F.lit(0), len(self.splits).bit_length())
        return F.aggregate(levels, F.lit(0), select_child) - len(self.splits)

    def _split_leaves(self, points: DataFrame) -> None:
        positions = [F.col("positions")[i] for i in range(len(self.ranges))]
        extents = [F.array(F.min(position), F.max(position)) for position in positions]
        splits = [_Split(0, 0, 0, 0, cut=_LAST_POSITION) for _ in self.shards_below]
        for leaf, n_bytes, *bounds in (
            points.groupBy("leaf").agg(F.sum("size"), *extents).collect()
        ):
            if (n := self.shards_below[leaf]) > 1:
                widths = [
                    (high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in bounds
                ]
                split_axis = widths.index(max(widths))
                splits[leaf] = _Split(
                    split_axis, *bounds[split_axis], n_bytes * (n // 2) / n
                )
        tolerance_bytes = _PRECISION * self.total_bytes / self.n_shards
        while any(split.cut is None for split in splits):
            for median_bin in _find_median_bins(points, splits):
                splits[median_bin.leaf].narrow(median_bin, tolerance_bytes)
        self.splits += splits
        child_counts = (
            (n // 2, n - n // 2) if n > 1 else (n, 0) for n in self.shards_below
        )
        self.shards_below = [n for pair in child_counts for n in pair]


def _position_on_split_axis(
    splits: Sequence[_Split], node: Column, positions: Column
) -> Column:
    return F.get(
        positions,
        _lookup_by_node([split.dimension for split in splits], node).cast("int"),
    )


def _find_median_bins(points: DataFrame, splits: Sequence[_Split]) -> list[Row]:
    """Return the median bin of a ``_BINS``-bin equal-width histogram for each unresolved split."""
    leaf, position = F.col("leaf"), F.col("position")
    low = _lookup_by_node(
        [split.low if split.cut is None else None for split in splits], leaf
    )
    high = _lookup_by_node([split.high for split in splits], leaf)
    bin_width = _lookup_by_node(
        [(split.high - split.low) // _BINS + 1 for split in splits], leaf
    )
    target_offset = _lookup_by_node([math.ceil(split.wanted) for split in splits], leaf)
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("leaf").orderBy("low"))
    return (
        points.withColumn(
            "position", _position_on_split_axis(splits, leaf, F.col("positions"))
        )
        .filter(position.between(low, high))
        .groupBy("leaf", F.call_function("div", position - low, bin_width).alias("bin"))
        .agg(
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.sum("size").alias("bytes"),
        )
        .select(
            "leaf",
            "low",
            "high",
            "bytes",
            (cumulative_bytes - F.col("bytes")).alias("before"),
        )
        .filter(
            (F.col("before") < target_offset)
            & (target_offset <= F.col("before") + F.col("bytes"))
        )
        .collect()
    )
