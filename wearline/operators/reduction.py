"""Matrix-valued aggregates.

Model fitting and correlation need hundreds to tens of thousands of sums of products at once. One
matrix product per Arrow batch is far cheaper than the equivalent SQL aggregates. Each task reduces
its rows to one small array, and only those arrays are shuffled or collected.
"""

import io
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.runtime import get_shuffle_partitions

Summarise = Callable[[np.ndarray], np.ndarray]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]

# The number of partial summaries scales with cluster size rather than table size.
_TASKS_PER_CORE = 4
FAN_IN_SETTING = "spark.wearline.maxSummariesPerMerge"
_DEFAULT_FAN_IN = 256

# A task flushes its per-group summaries once it has buffered this many.
_MAX_OPEN_GROUPS = 4096


def serialise_summary(summary: np.ndarray) -> bytes:
    """Serialise an array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, summary, allow_pickle=False)
    return buffer.getvalue()


def unpack(value: bytes) -> np.ndarray:
    """Deserialise an array written by ``serialise_summary``."""
    return np.load(io.BytesIO(value), allow_pickle=False)


def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of numeric columns to a matrix of doubles, with nulls as NaN."""
    matrix = np.empty((batch.num_rows, batch.num_columns), order="F")
    for i, column in enumerate(batch.columns):
        matrix[:, i] = column.to_numpy(zero_copy_only=False)
    return matrix


def reduce_tasks(
    rows: DataFrame,
    summarise_task: Callable[[Iterator[np.ndarray]], np.ndarray | None],
    merge: Merge = np.add,
    n_tasks: int | None = None,
) -> np.ndarray | None:
    """Apply ``summarise_task`` to each task's iterator of row matrices and merge the results.

    The input is coalesced to ``n_tasks`` partitions, by default a few per core. Returns None if
    the input is empty.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = summarise_task(
            to_matrix(batch) for batch in batches if batch.num_rows
        )
        if summary is not None:
            yield pa.record_batch({"summary": [serialise_summary(summary)]})

    partials = _compute_partial_summaries(
        rows, map_partition, "summary binary", merge, n_tasks
    ).collect()
    return (
        reduce(merge, (unpack(row.summary) for row in partials)) if partials else None
    )


def reduce_rows(
    rows: DataFrame, summarise: Summarise, merge: Merge = np.add
) -> np.ndarray | None:
    """Summarise each batch of ``rows`` and merge the summaries. Returns None for empty input."""

    def summarise_task(matrices: Iterator[np.ndarray]) -> np.ndarray | None:
        summaries = map(summarise, matrices)
        return reduce(merge, summaries, next(summaries, None))

    return reduce_tasks(rows, summarise_task, merge)


def reduce_groups(
    rows: DataFrame, key: str, summarise: Summarise, merge: Merge
) -> DataFrame:
    """Reduce the non-key columns to one serialised ``summary`` per non-null ``key``.

    Scales to any number of keys.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = {}

        def flush() -> pa.RecordBatch:
            keys = pa.array(buffer, key_type)
            summaries = [serialise_summary(s) for s in buffer.values()]
            buffer.clear()
            return pa.record_batch({key: keys, "summary": summaries})

        for batch in batches:
            key_type = batch.schema.field(key).type
            for value, matrix in _split_by_key(batch, key):
                summary = summarise(matrix)
                buffer[value] = (
                    merge(buffer[value], summary) if value in buffer else summary
                )
            if len(buffer) >= _MAX_OPEN_GROUPS:
                yield flush()
        if buffer:
            yield flush()

    schema = f"{key} {rows.schema[key].dataType.simpleString()}, summary binary"
    return _merge_partial_summaries(
        _compute_partial_summaries(rows, map_partition, schema, merge), merge
    )


def _split_by_key(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[object, np.ndarray]]:
    encoded = batch.column(key).dictionary_encode()
    codes = encoded.indices.to_numpy()
    sorted_matrix = to_matrix(batch.drop_columns(key))[np.argsort(codes, kind="stable")]
    groups = np.split(sorted_matrix, np.cumsum(np.bincount(codes))[:-1])
    return zip(encoded.dictionary.to_pylist(), groups)


def _compute_partial_summaries(
    rows: DataFrame,
    map_partition: Callable,
    schema: str,
    merge: Merge,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute partial summaries, with one tree-merge step if ``n_tasks`` exceeds the max fan-in."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_tasks or max(_TASKS_PER_CORE * n_cores, get_shuffle_partitions(spark))
    partials = rows.coalesce(n_tasks).mapInArrow(map_partition, schema)
    if n_tasks <= int(spark.conf.get(FAN_IN_SETTING, str(_DEFAULT_FAN_IN))):
        return partials
    branches = partials.withColumn(
        "_branch", F.spark_partition_id() % math.isqrt(n_tasks)
    )
    return _merge_partial_summaries(branches, merge).drop("_branch")


def _merge_partial_summaries(partials: DataFrame, merge: Merge) -> DataFrame:
    """Merge partial summaries, grouping by every column except ``summary``."""

    def merge_group(group: pa.Table) -> pa.Table:
        summary = reduce(merge, map(unpack, group["summary"].to_pylist()))
        return (
            group.slice(0, 1)
            .drop_columns("summary")
            .append_column("summary", [[serialise_summary(summary)]])
        )

    group_columns = [c for c in partials.columns if c != "summary"]
    return partials.groupBy(group_columns).applyInArrow(merge_group, partials.schema)
