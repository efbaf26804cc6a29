"""Histogram-based tree ensembles for large tables, trained level by level on all rows.

The algorithm follows MLlib: each feature is discretised into up to 32 bins, and each node uses the
split that most reduces squared error. Each pass is much cheaper than in MLlib, however. Rows are
cached in blocks with one byte per feature, and a histogram is built only for a node's smaller
child, since the sibling's is obtained by subtraction from the parent's. Near the root, rows are
routed with bitsets, and features are aggregated in pairs.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.sqltext import quoted
from wearline.functions.statistics import hash_uniform
from wearline.models.base import Regressor
from wearline.operators.readings import all_not_null
from wearline.operators.reduction import (
    serialise_summary,
    reduce_rows,
    to_matrix,
    unpack,
)
from wearline.runtime import run_concurrently, materialize, create_local_df
from wearline.schema import PREDICTION, RUL

# Each level is a dense array of all possible nodes, which would be too large for deeper trees.
MAX_DEPTH = 14

_BINS = 32
_ROWS_FOR_BIN_EDGES = 20_000
_BATCHES_PER_BLOCK = 24

# Use large partitions: a forest task shuffles histograms for every node regardless of row count.
_ROWS_PER_FOREST_TASK = 4_000_000
_MIN_FOREST_TASKS = 4
_MIN_GROVES = 6
_TREES_PER_SPLIT_TASK = 4

# Labels are quantised to this fraction of a cycle so sums are exact and independent of row order.
_LABEL_STEP = 2.0**-20

_MIN_ROWS_PER_BOOSTING_TASK = 250_000
_MAX_ROWS_PER_BOOSTING_TASK = 10_000_000

# Residuals are updated incrementally, but recomputed from the labels at this interval to truncate
# the RDD lineage.
_ROUNDS_PER_LINEAGE = 20

# Up to this depth, routing with per-node bitsets is faster than looking up each row's node.
_NARROW_LEVELS = 8

# A joint histogram of two features halves the additions, but only pays off with at least this many
# rows per cell.
_MIN_ROWS_PER_JOINT_CELL = 2

# Differences between means below this tolerance are treated as rounding error.
_MIN_CONTRAST = 1e-9

# Bin indices with shape (feature, row), per-row targets, and per-row hashes.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]


class BinnedRows:
    """Bin indices with shape (feature, row), plus cached derived arrays shared across trees."""

    def __init__(self, bins: np.ndarray):
        self.bins = bins
        self._above = {}

    def __len__(self) -> int:
        return self.bins.shape[1]

    def above(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a packed bitset per split, marking the rows whose bin exceeds the threshold."""
        splits = list(zip(features.tolist(), thresholds.tolist()))
        for feature, threshold in set(splits).difference(self._above):
            self._above[feature, threshold] = np.packbits(
                self.bins[feature] > threshold
            )
        return np.array([self._above[split] for split in splits])

    @cached_property
    def pairs(self) -> np.ndarray:
        """Joint bin indices for features (0, 1), (2, 3), etc., omitting any unpaired last one."""
        joint = self.bins[:-1:2].astype(np.uint16)
        joint *= _BINS
        joint += self.bins[1::2]
        return joint

    def add_to(
        self,
        histogram: np.ndarray,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate the selected rows' ``stats`` into ``histogram`` by feature, node and bin."""

        def accumulate(
            cells: np.ndarray, node_offsets: np.ndarray, column: np.ndarray
        ) -> None:
            bins = (
                column if len(row_indices) == len(column) else column.take(row_indices)
            )
            np.add.at(cells.ravel(), node_offsets + bins, stats)

        n_nodes, n_paired = histogram.shape[1], 0
        if len(row_indices) >= _MIN_ROWS_PER_JOINT_CELL * n_nodes * _BINS**2:
            node_offsets, n_paired = nodes * _BINS**2, 2 * len(self.pairs)
            for i, column in enumerate(self.pairs):
                joint = np.zeros((n_nodes, _BINS, _BINS), complex)
                accumulate(joint, node_offsets, column)
                histogram[2 * i] += joint.sum(axis=2)
                histogram[2 * i + 1] += joint.sum(axis=1)
        node_offsets = nodes * _BINS
        for cells, column in zip(histogram[n_paired:], self.bins[n_paired:]):
            accumulate(cells, node_offsets, column)


@dataclass(frozen=True, eq=False)
class Tree:
    """A full binary tree in which node ``k`` (1-based) has children ``2k`` and ``2k + 1``.

    A row goes right if its bin for feature ``features[k]`` exceeds the threshold ``cuts[k]``; an
    unsplit node sends all rows left. ``values`` and ``sizes`` hold the leaf predictions and row
    counts, and ``gains`` holds the total reduction in squared error per feature.

    Histograms are indexed by feature, node and bin. Cells are complex numbers, so a single addition
    updates both the target sum (real part) and the row count (imaginary part).
    """

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    sizes: np.ndarray
    gains: np.ndarray

    @classmethod
    def root(cls, n_inputs: int) -> Tree:
        """Create a tree with a single leaf."""
        zero_arrays = (
            np.zeros(1, dtype) for dtype in (np.int32, np.uint8, float, float)
        )
        return cls(*zero_arrays, np.zeros(n_inputs))

    def leaves(
        self, rows: BinnedRows, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the 0-based leaf index of each row, restricted to ``row_indices`` if given."""
        nodes = self._narrow_nodes(rows)
        nodes = (nodes if row_indices is None else nodes.take(row_indices)).astype(
            np.intp
        )
        if self._depth <= _NARROW_LEVELS:
            return nodes
        row_indices = np.arange(len(rows)) if row_indices is None else row_indices
        feature_offsets = self.features * np.intp(len(rows))
        nodes += 2**_NARROW_LEVELS
        for _ in range(_NARROW_LEVELS, self._depth):
            flat_indices = feature_offsets.take(nodes)
            flat_indices += row_indices
            right = rows.bins.take(flat_indices) > self.cuts.take(nodes)
            nodes += nodes
            nodes += right
        nodes -= len(self.values)
        return nodes

    def _narrow_nodes(self, rows: BinnedRows) -> np.ndarray:
        """Route rows through the top levels using bitsets and return their 0-based node indices."""
        nodes = np.zeros(len(rows), np.uint8)
        bitsets = np.full((1, math.ceil(len(rows) / 8)), 255, np.uint8)
        n_levels = min(self._depth, _NARROW_LEVELS)
        for level in range(n_levels):
            splits = slice(2**level, 2 ** (level + 1))
            right = rows.above(self.features[splits], self.cuts[splits])
            right &= bitsets
            nodes += nodes
            nodes += np.unpackbits(np.bitwise_or.reduce(right), count=len(rows))
            if level + 1 < n_levels:
                parents = bitsets
                bitsets = np.empty((2 * len(right), right.shape[1]), np.uint8)
                np.bitwise_xor(parents, right, out=bitsets[::2])
                bitsets[1::2] = right
        return nodes

    def predict(self, rows: BinnedRows) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.values.take(self.leaves(rows))

    def empty_histogram(self) -> np.ndarray:
        """Create a zeroed histogram with one node per pair of sibling leaves."""
        return np.zeros((len(self.gains), (len(self.values) + 1) // 2, _BINS), complex)

    def to_tally(
        self, rows: BinnedRows, in_bag: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and sibling-pair indices of the rows in the smaller leaf of each pair.

        If the ``in_bag`` mask is given, only sampled rows are included.
        """
        if in_bag is not None and self._depth > _NARROW_LEVELS:
            row_indices = np.flatnonzero(in_bag)
            leaves = self.leaves(rows, row_indices)
            smaller = np.flatnonzero(self._is_smaller.take(leaves))
            return row_indices.take(smaller), leaves.take(smaller) >> 1
        leaves = self.leaves(rows)
        is_smaller = self._is_smaller.take(leaves)
        row_indices = np.flatnonzero(
            is_smaller if in_bag is None else is_smaller & in_bag
        )
        return row_indices, leaves.take(row_indices) >> 1

    def deepened(
        self, smaller_hist: np.ndarray, parents: np.ndarray
    ) -> tuple[Tree, np.ndarray]:
        """Apply each leaf's best split and return the new tree and the split leaves' histogram."""
        histogram = smaller_hist
        if len(self.values) > 1:
            histogram = np.repeat(parents - smaller_hist, 2, axis=1)
            histogram[:, self._is_smaller] = smaller_hist
        left = histogram.cumsum(axis=2)
        gains = np.array([_split_gains(sums) for sums in left])
        nodes = np.arange(len(self.values))
        features = gains.max(axis=2).argmax(axis=0)
        best_gains = gains[features, nodes]
        thresholds = np.where(
            best_gains.max(axis=1) > 0, best_gains.argmax(axis=1), _BINS - 1
        )
        left_stats = left[features, nodes, thresholds]
        children = np.column_stack(
            [left_stats, left[features, nodes, -1] - left_stats]
        ).ravel()
        tree = Tree(
            np.append(self.features, features.astype(np.int32)),
            np.append(self.cuts, thresholds.astype(np.uint8)),
            _histogram_means(children),
            children.imag.copy(),
            self.gains + np.bincount(features, best_gains.max(axis=1), len(self.gains)),
        )
        return tree, histogram

    @property
    def _depth(self) -> int:
        return len(self.values).bit_length() - 1

    @cached_property
    def _is_smaller(self) -> np.ndarray:
        if len(self.sizes) == 1:
            return np.ones(1, bool)
        left_is_smaller = self.sizes[::2] <= self.sizes[1::2]
        return np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()

    @property
    def arrays(self) -> list[np.ndarray]:
        """The dataclass field values in declaration order."""
        return [getattr(self, field.name) for field in fields(self)]


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Regressor):
    """Bins features by ``edges``, sums the predictions of ``trees`` and divides by ``divisor``."""

    edges: np.ndarray
    trees: Sequence[Tree]
    divisor: int

    def importances(self) -> np.ndarray:
        """Return each feature's share of the squared error reduction, or zeros if no node split."""
        totals = sum(tree.gains / (tree.gains.sum() or 1) for tree in self.trees)
        return totals / (totals.sum() or 1)

    def predict(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        @F.arrow_udf("double")
        def predict_batch(readings: pa.Array) -> pa.Array:
            matrix = to_matrix(pa.RecordBatch.from_struct_array(readings))
            binned = BinnedRows(_bin_points(matrix, self.edges))
            return pa.array(
                sum(tree.predict(binned) for tree in self.trees) / self.divisor
            )

        prediction = predict_batch(F.struct(*map(quoted, inputs)))
        return df.withColumn(PREDICTION, F.when(all_not_null(inputs), prediction))

    def errors_by_round(
        self, examples: DataFrame, inputs: Sequence[str]
    ) -> list[float]:
        """Compute the mean squared error after each boosting round in a single pass."""

        def summarise(batch: np.ndarray) -> np.ndarray:
            rows = BinnedRows(_bin_points(batch, self.edges))
            residuals, sums = batch[:, -1], [len(batch)]
            for tree in self.trees:
                residuals = residuals - tree.predict(rows)
                sums.append(np.square(residuals).sum())
            return np.array(sums)

        sums = reduce_rows(examples.select(*map(quoted, inputs), RUL), summarise)
        return (sums[1:] / sums[0]).tolist()

    def save(self, spark: SparkSession, folder: str) -> dict:
        rows = [
            (i, [serialise_summary(array) for array in tree.arrays])
            for i, tree in enumerate(self.trees)
        ]
        trees_df = create_local_df(spark, rows, "tree_no int, arrays array<binary>")
        trees_df.write.parquet(f"{folder}/trees")
        return {
            "n_train": self.n_train,
            "edges": self.edges.tolist(),
            "divisor": self.divisor,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> TreeEnsemble:
        rows = sorted(spark.read.parquet(f"{folder}/trees").collect())
        trees = [Tree(*map(unpack, row.arrays)) for row in rows]
        return cls(saved["n_train"], np.array(saved["edges"]), trees, saved["divisor"])


@dataclass(frozen=True, eq=False)
class BinnedTable:
    """All ``n_rows`` examples, binned by ``edges`` and stored as serialised ``batches``."""

    n_rows: int
    edges: np.ndarray
    batches: DataFrame


class Binner:
    """Bins the ``inputs`` of ``examples`` once per seed and shares them across concurrent fits."""

    def __init__(self, examples: DataFrame, inputs: Sequence[str]):
        self._examples = examples
        self._inputs = inputs
        self._lock = threading.Lock()
        self._tables = {}

    def table(self, n_rows: int, seed: int) -> BinnedTable:
        """Get or build the binned table for ``seed``. ``n_rows`` is the number of examples."""
        with self._lock:
            if seed not in self._tables:
                edges = _bin_edges(self._examples, self._inputs, n_rows, seed)
                batches = materialize(
                    _build_binned_batches(self._examples, self._inputs, edges)
                )
                self._tables[seed] = BinnedTable(n_rows, edges, batches)
            return self._tables[seed]


def grow_forest(
    table: BinnedTable, trees: int, depth: int, seed: int, memory_mb: int
) -> TreeEnsemble:
    """Train a random forest, with each tree on its own Poisson bootstrap of the full ``table``.

    Trees are trained in batches, sized so a task's histograms fit in half of ``memory_mb``.
    """
    n_rows, edges = table.n_rows, table.edges
    salts = (
        np.random.default_rng(seed).integers(2**32, size=(trees, 2), dtype=np.uint32)
        | 1
    )
    histogram_mb = (
        len(edges) * 2 ** (depth - 1) * _BINS * np.dtype(complex).itemsize / 2**20
    )
    n_batches = max(_MIN_GROVES, math.ceil(2 * trees * histogram_mb / memory_mb))
    n_tasks = max(_MIN_FOREST_TASKS, math.ceil(n_rows / _ROWS_PER_FOREST_TASK))
    with _cache_blocks(table, n_tasks) as blocks:
        salt_batches = np.array_split(salts, min(trees, n_batches))
        fits = (
            partial(_grow_tree_batch, blocks, len(edges), depth, batch)
            for batch in salt_batches
        )
        max_concurrency = math.ceil(blocks.context.defaultParallelism / n_tasks) + 1
        tree_batches = run_concurrently(
            table.batches.sparkSession, fits, max_concurrency
        )
    return TreeEnsemble(
        n_rows, edges, [tree for batch in tree_batches for tree in batch], trees
    )


def _grow_tree_batch(
    blocks: RDD, n_inputs: int, depth: int, salts: np.ndarray
) -> list[Tree]:
    """Train a batch of trees with one Spark job per level.

    Histograms are shuffled by tree, and only the trees are collected to the driver.
    """
    trees, parents = [Tree.root(n_inputs)] * len(salts), blocks.context.emptyRDD()
    n_tasks = math.ceil(len(trees) / _TREES_PER_SPLIT_TASK)
    with _rolling_cache() as cache:
        for level in range(1, depth + 1):
            histograms = blocks.mapPartitions(
                partial(_build_batch_histograms, trees, salts)
            )
            by_tree = histograms.union(parents).partitionBy(n_tasks)
            results = cache(
                by_tree.mapPartitions(partial(_split_tree_batch, trees, level < depth))
            )
            arrays = results.mapValues(lambda result: result[0]).collectAsMap()
            trees = [Tree(*arrays[i]) for i in range(len(trees))]
            parents = results.map(lambda pair: (pair[0], (True, pair[1][1])))
    results.cleanShuffleDependencies()
    return trees


def _build_batch_histograms(
    trees: Sequence[Tree], salts: np.ndarray, blocks: Iterable[Block]
) -> Iterator:
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf * 2**16, np.arange(2**16) + 0.5
    ).astype(np.uint8)
    in_bag_threshold = np.uint32(np.count_nonzero(poisson_lookup == 0) << 16)
    histograms = [tree.empty_histogram() for tree in trees]
    for bins, labels, hashes in blocks:
        rows = BinnedRows(bins)
        stats = np.trunc(labels / _LABEL_STEP) * _LABEL_STEP + 1j
        for tree, (multiplier, offset), histogram in zip(trees, salts, histograms):
            salted_hashes = hashes * multiplier + offset
            row_indices, nodes = tree.to_tally(rows, salted_hashes >= in_bag_threshold)
            weights = poisson_lookup.take(salted_hashes.take(row_indices) >> 16)
            rows.add_to(
                histogram, row_indices, nodes, stats.take(row_indices) * weights
            )
    return (
        (i, (False, _compress_histogram(histogram)))
        for i, histogram in enumerate(histograms)
    )


def _split_tree_batch(
    trees: Sequence[Tree], goes_on: bool, histograms: Iterable
) -> Iterator:
    sums = {}
    for i, (is_parent, compact) in histograms:
        if i not in sums:
            sums[i] = (trees[i].empty_histogram(), trees[i].empty_histogram())
        _add_compressed_histogram(sums[i][is_parent], compact)
    for i in list(sums):
        tree, histogram = trees[i].deepened(*sums.pop(i))
        yield i, (tree.arrays, _compress_histogram(histogram) if goes_on else None)


def boost(table: BinnedTable, rounds: int, depth: int, rate: float) -> TreeEnsemble:
    """Train gradient-boosted trees on the full ``table``. The first is not scaled by ``rate``."""
    n_rows = table.n_rows
    edges = table.edges
    trees = []
    n_cores = table.batches.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / n_cores / _MAX_ROWS_PER_BOOSTING_TASK)
    n_tasks = min(
        tasks_per_core * n_cores, math.ceil(n_rows / _MIN_ROWS_PER_BOOSTING_TASK)
    )
    with _cache_blocks(table, n_tasks) as labelled, _rolling_cache() as cache:
        residuals = labelled
        for round_no in range(1, rounds + 1):
            tree = _grow_tree(residuals, len(edges), depth)
            trees.append(replace(tree, values=rate * tree.values) if trees else tree)
            if round_no % _ROUNDS_PER_LINEAGE:
                residuals = cache(residuals.map(partial(_update_residuals, trees[-1:])))
            else:
                residuals = cache(labelled.map(partial(_update_residuals, trees[:])))
    return TreeEnsemble(n_rows, edges, trees, 1)


def _grow_tree(blocks: RDD, n_inputs: int, depth: int) -> Tree:
    """Train a single tree with one Spark job per level.

    A shallow tree's histograms take only kilobytes, so they are collected without a shuffle.
    """
    tree = Tree.root(n_inputs)
    parents = tree.empty_histogram()
    for _ in range(depth):
        histogram = tree.empty_histogram()
        for compact in blocks.mapPartitions(
            partial(_build_tree_histogram, tree)
        ).collect():
            _add_compressed_histogram(histogram, compact)
        tree, parents = tree.deepened(histogram, parents)
    return tree


def _build_tree_histogram(tree: Tree, blocks: Iterable[Block]) -> Iterator:
    histogram = tree.empty_histogram()
    for bins, targets, _ in blocks:
        rows = BinnedRows(bins)
        row_indices, nodes = tree.to_tally(rows)
        rows.add_to(histogram, row_indices, nodes, targets.take(row_indices) + 1j)
    yield _compress_histogram(histogram)


def _update_residuals(trees: Sequence[Tree], block: Block) -> Block:
    bins, residuals, _ = block
    rows = BinnedRows(bins)
    for tree in trees:
        residuals = residuals - tree.predict(rows)
    return bins, residuals, None


def _bin_edges(
    examples: DataFrame, inputs: Sequence[str], n_rows: int, seed: int
) -> np.ndarray:
    """Estimate equal-frequency bin edges for each feature from a sample, as MLlib does."""
    in_sample = (
        hash_uniform(F.lit(seed), *map(quoted, examples.columns))
        < _ROWS_FOR_BIN_EDGES / n_rows
    )
    sample = examples.filter(in_sample).select(*map(quoted, inputs)).toArrow()
    edges = np.full((len(inputs), _BINS - 1), np.finfo(float).max)
    for bounds, column in zip(edges, sample.columns):
        values, counts = np.unique(column.to_numpy().astype(float), return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > _BINS:
            quantiles = np.arange(1, _BINS) * len(column) / _BINS
            split_indices = np.unique(np.searchsorted(counts.cumsum()[:-2], quantiles))
        bounds[: len(split_indices)] = (
            values[split_indices] / 2 + values[split_indices + 1] / 2
        )
    return edges


def _bin_points(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin the leading columns of ``points`` and return bin indices with shape (feature, row)."""
    masks = (column > bounds[:, None] for bounds, column in zip(edges, points.T))
    return np.array([mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in masks])


def _build_binned_batches(
    examples: DataFrame, inputs: Sequence[str], edges: np.ndarray
) -> DataFrame:
    """Bin the examples without a shuffle. Each output row holds one serialised batch."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(to_matrix, batches):
            arrays = (
                _bin_points(rows, edges),
                rows[:, -2],
                rows[:, -1].astype(np.uint32),
            )
            yield pa.record_batch(
                [[serialise_summary(array)] for array in arrays],
                ["bins", "labels", "hashes"],
            )

    row_hash = F.shiftrightunsigned(F.xxhash64(*map(quoted, examples.columns)), 32)
    df = examples.select(*map(quoted, inputs), RUL, row_hash.alias("_hash"))
    return df.mapInArrow(encode, "bins binary, labels binary, hashes binary")


@contextmanager
def _cache_blocks(table: BinnedTable, n_tasks: int) -> Iterator[RDD]:
    """Repartition the batches into ``n_tasks`` partitions and cache them as blocks."""

    def decode(batches: Iterator) -> Iterator[Block]:
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield tuple(
                np.hstack([unpack(cell) for cell in column]) for column in zip(*chunk)
            )

    with _rolling_cache() as cache:
        yield cache(table.batches.repartition(n_tasks).rdd.mapPartitions(decode))


@contextmanager
def _rolling_cache() -> Iterator:
    """Yield a function that persists RDDs, keeping only the latest two cached until exit."""
    cached_rdds = []

    def cache(rdd: RDD) -> RDD:
        cached_rdds.append(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if len(cached_rdds) > 2:
            cached_rdds.pop(0).unpersist()
        return rdd

    try:
        yield cache
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _histogram_means(cells: np.ndarray) -> np.ndarray:
    return cells.real / np.maximum(cells.imag, 1)


def _split_gains(left: np.ndarray) -> np.ndarray:
    """Compute each split's reduction in squared error from cumulative (node, bin) sums."""
    right = left[:, -1:] - left
    squared_diffs = np.square(_histogram_means(left) - _histogram_means(right))
    squared_diffs[squared_diffs < _MIN_CONTRAST**2] = 0
    return squared_diffs * left.imag * right.imag / np.maximum(left[:, -1:].imag, 1)


def _compress_histogram(histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compress a histogram by dropping empty cells and losslessly downcasting the rest."""
    non_empty = histogram.imag.ravel() > 0
    cells = histogram.take(np.flatnonzero(non_empty))
    return (
        np.packbits(non_empty),
        _downcast_lossless(cells.real),
        _downcast_lossless(cells.imag),
    )


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        casts = (values.astype(dtype) for dtype in (np.uint16, np.float32))
        return next((cast for cast in casts if (cast == values).all()), values)


def _add_compressed_histogram(
    histogram: np.ndarray, compact: tuple[np.ndarray, ...]
) -> None:
    non_empty, sums, counts = compact
    cell_indices = np.flatnonzero(np.unpackbits(non_empty).view(bool))
    np.add.at(histogram.ravel(), cell_indices, sums + counts * np.complex128(1j))
