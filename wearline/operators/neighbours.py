"""Approximate nearest neighbour search with an inverted file (IVF) index.

Each point is assigned to the cell of its nearest centroid, and each query probes its nearest cells
(Jegou, Douze and Schmid, 2011). Centroids are fitted on a bounded sample; every point is indexed,
and all distances are exact.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wearline.functions.statistics import hash_uniform
from wearline.runtime import materialize_as_parquet

MAX_CELLS = 8192
_SAMPLE_PER_CELL = 20
_LLOYD_ROUNDS = 5
# Approximate number of points, and of queries, a task compares at once. Larger cells are split.
_BLOCK_ROWS = 2000


def find_nearest_owners(
    points: DataFrame, queries: DataFrame, n: int, n_probes: int = 16
) -> DataFrame:
    """Rank the ``n`` nearest owners for each query, returning each owner's nearest point.

    ``points`` is a materialized table of owner, point and vector; ``queries`` has query and vector.
    All non-vector columns are integers. The result has query, rank_no, owner, point and distance.
    Each query probes ``n_probes`` cells and continues until a probed cell has at least ``n``
    owners, so it returns fewer than ``n`` rows only if there are fewer owners in total.
    """
    centroids = _fit_centroids(points)

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_assign_cells(_to_matrix(vectors), centroids), pa.int32())

    indexed = materialize_as_parquet(points.withColumn("cell", assign_cell("vector")))
    owner_counts = indexed.groupBy("cell").agg(F.count_distinct("owner").alias("n"))
    has_enough_owners = np.isin(
        np.arange(len(centroids)),
        [row.cell for row in owner_counts.collect() if row.n >= n],
    )
    probe_cells = _nearest_cells(centroids, n_probes, has_enough_owners)
    probes = materialize_as_parquet(queries.withColumn("cell", F.explode(probe_cells)))

    def search(block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(block, query_block, n)

    point_blocks = _count_blocks(indexed, "n_point")
    query_blocks = _count_blocks(probes, "n_query")
    block_counts = F.broadcast(
        materialize_as_parquet(point_blocks.join(query_blocks, "cell"))
    )
    block_pairs = _group_by_block_pair(
        indexed.join(block_counts, "cell"), "point", "query"
    ).cogroup(_group_by_block_pair(probes.join(block_counts, "cell"), "query", "point"))
    rank_window = Window.partitionBy("query").orderBy("distance", "owner")
    return (
        block_pairs.applyInArrow(
            search, "query long, owner long, point long, distance double"
        )
        .groupBy("query", "owner")
        .agg(F.min(F.struct("distance", "point")).alias("best"))
        .select("query", "owner", "best.*")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= n)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _relative_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared distances minus each query's squared norm, which does not affect ranking."""
    return (points * points).sum(axis=1) - 2 * queries @ points.T


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // 256 + 1)


def _assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _relative_squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in _split_into_chunks(vectors)
        ]
    )


def _fit_centroids(points: DataFrame) -> np.ndarray:
    """Fit about sqrt(n_points) k-means centroids, up to ``MAX_CELLS``, on a hash-based sample."""
    n_points = points.count()
    n_cells = min(MAX_CELLS, math.isqrt(n_points))
    sample_key = hash_uniform("owner", "point")
    sample_size = _SAMPLE_PER_CELL * n_cells
    sample_df = (
        points.filter(sample_key * n_points < 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    sample = _to_matrix(sample_df.toArrow()["vector"])
    centroids = sample[:n_cells]
    for _ in range(_LLOYD_ROUNDS if n_cells else 0):
        cells = _assign_cells(sample, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(cells, minlength=len(centroids))
        np.add.at(sums, cells, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_cells(
    centroids: np.ndarray, min_probes: int, has_enough_owners: np.ndarray
) -> Column:
    @F.arrow_udf("array<int>")
    def select_probe_cells(vectors: pa.Array) -> pa.Array:
        probe_cells = []
        for chunk in _split_into_chunks(_to_matrix(vectors)) if len(centroids) else ():
            order = np.argsort(_relative_squared_distances(chunk, centroids))
            n_probes = (
                has_enough_owners[order].argmax(1) + 1
                if has_enough_owners.any()
                else [len(centroids)] * len(chunk)
            )
            probe_cells += [
                cells[: max(min_probes, n)].tolist()
                for cells, n in zip(order, n_probes)
            ]
        return pa.array(probe_cells or [[]] * len(vectors), pa.list_(pa.int32()))

    return select_probe_cells.asNondeterministic()("vector")


def _count_blocks(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK_ROWS).alias(name))


def _group_by_block_pair(df: DataFrame, side: str, other: str) -> GroupedData:
    """Hash each row to one block of ``side`` and replicate it for every block of ``other``."""
    block_columns = {
        f"{side}_block": F.pmod(F.xxhash64(*df.columns), F.col(f"n_{side}")),
        f"{other}_block": F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)),
    }
    replicated = df.withColumns(block_columns).drop("n_point", "n_query")
    return replicated.groupBy("cell", "point_block", "query_block")


def _search_block(block: pa.Table, query_block: pa.Table, n: int) -> pa.Table:
    """Find the ``n`` nearest owners in a block of points for each query in ``query_block``."""
    block = block.sort_by([("owner", "ascending"), ("point", "ascending")])
    query_idx = np.empty(0, int)
    point_idx = np.empty(0, int)
    distances = np.empty(0)
    if len(block) and len(query_block):
        points = _to_matrix(block["vector"])
        queries = _to_matrix(query_block["vector"])
        relative_distances = _relative_squared_distances(queries, points)
        _, owner_offsets = np.unique(block["owner"].to_numpy(), return_index=True)
        by_owner = np.split(relative_distances, owner_offsets[1:], axis=1)
        nearest_idx = owner_offsets + np.column_stack(
            [group.argmin(axis=1) for group in by_owner]
        )
        ranking = np.argsort(
            np.take_along_axis(relative_distances, nearest_idx, 1), kind="stable"
        )[:, :n]
        point_idx = np.take_along_axis(nearest_idx, ranking, 1).ravel()
        query_idx = np.repeat(np.arange(len(query_block)), ranking.shape[1])
        distances = np.linalg.norm(queries[query_idx] - points[point_idx], axis=1)
    matches = block.select(["owner", "point"]).take(point_idx)
    columns = [query_block["query"].take(query_idx), *matches.columns, distances]
    return pa.table(columns, ["query", "owner", "point", "distance"])
