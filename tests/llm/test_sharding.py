"""Test k-d tree sharding: balanced byte sizes, metadata range partitioning and contiguous slots."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    folder,
    create_df,
    in_order,
    sample,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from wearline.llm import jobs
from wearline.llm.sharding import shard_documents, write_shards
from wearline.runtime import settings


def group_by_shard(rows) -> dict:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_within_one_document_despite_duplicates(
    spark, medium_dir, tmp_path
):
    duplicates = [(10_000 + i, "é copy " * 300, "en", "hot") for i in range(500)]
    rows = [*sample(medium_dir), *duplicates, *EDGE_CASE_ROWS[:5]]
    result = jobs.assign_shards(spark, folder(tmp_path, documents=rows)).collect()
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    assert in_order(
        (r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in result
    ) == (
        in_order(
            (i, len(data) + 8, zlib.crc32(data), "bytes", None)
            for i, data in encoded_docs
        )
    )
    sizes = {
        shard: sum(r.size for r in shard_rows)
        for shard, shard_rows in group_by_shard(result).items()
    }
    mean_shard_size = sum(sizes.values()) / 24
    max_doc_size = max(row.size for row in result)
    assert set(sizes) == set(range(24)) and all(
        abs(n - mean_shard_size) <= max_doc_size for n in sizes.values()
    )


def test_grid_splits_into_quadrants_regardless_of_partitioning(spark, tmp_path):
    columns = ["id AS doc_id", "'ab' AS text", "id % 8 AS x", "id DIV 8 AS y"]
    grid_df = spark.range(64).selectExpr(columns)
    sharded_df = shard_documents(grid_df, ["x", 1000 * F.col("y")], target_bytes=160)
    assert all(
        row.shard == 2 * (row.x // 4) + row.y // 4 for row in sharded_df.collect()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        resharded_df = shard_documents(grid_df.repartition(5), ["x", "y"], n_shards=4)
        write_shards(resharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )


def test_median_is_weighted_by_bytes(spark):
    docs = create_df(spark, [(1, "a" * 22), (2, "ab"), (3, "ab"), (4, "ab")])
    sharded_df = shard_documents(docs, ["doc_id"], n_shards=2)
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_assigns_shards_to_edge_case_rows_and_extreme_values(spark):
    extreme_value = F.expr(
        "array(double('nan'), double('inf'), 1e308, -1e308)[pmod(doc_id, 4)]"
    )
    docs = with_colliding_columns(create_df(spark, EDGE_CASE_ROWS)).withColumn(
        "extreme", extreme_value
    )
    sharded_df = shard_documents(docs, ["extreme", "source"], n_shards=3)
    assert set(group_by_shard(sharded_df.collect())) <= {0, 1, 2}
    passthrough_columns = [
        name for name in docs.columns if name not in ("Size", "shard")
    ]
    assert collect_sorted_rows(
        sharded_df, *passthrough_columns[:-1]
    ) == collect_sorted_rows(docs, *passthrough_columns[:-1])


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(create_df(spark, []), n_shards=24).collect() == []
    with pytest.raises(ValueError):
        shard_documents(create_df(spark, []), n_shards=0)
