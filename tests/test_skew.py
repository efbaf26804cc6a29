"""Skew handling splits large groups without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from wearline.operators.skew import (
    SEGMENT_COLUMN,
    Segments,
    lookup_join,
    sparse_lookup_join,
)
from wearline.runtime import settings

N_ROWS = 30_000

pytestmark = pytest.mark.usefixtures("as_if_large")


def in_order():
    return Window.partitionBy("key").orderBy("cycle", "id")


@pytest.fixture
def rows(spark):
    """Skewed data: key 0 has half of the rows, spread over only three cycles."""
    return spark.range(N_ROWS, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id % 400) AS key",
        "id % 3 AS cycle",
        "id",
        "bigint(hash(id) % 1000) AS x",
    )


@pytest.fixture
def segments(rows):
    return Segments.of(rows, ["key"], ["cycle", "id"], window=40)


def test_segment_sizes_are_bounded(rows, segments):
    sizes = segments.with_lead_in(rows, 1).groupBy("key", SEGMENT_COLUMN).count()
    assert sizes.agg(F.max("count")).first()[0] < N_ROWS / 10


def test_trailing_window_spans_segments(rows, segments):
    actual = segments.trailing(
        rows, 40, lambda window: {"total": F.sum("x").over(window)}
    )
    expected = rows.withColumn("total", F.sum("x").over(in_order().rowsBetween(-39, 0)))
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_max_of_preceding_rows_spans_segments(rows, segments):
    actual = segments.earlier_max(rows, {"top": F.col("x")})
    window = in_order().rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        actual.toArrow(), rows.withColumn("top", F.max("x").over(window)).toArrow()
    )


def test_running_sum_spans_hundreds_of_segments(spark, rows):
    with settings(spark, {"spark.sql.shuffle.partitions": 300}):
        segments = Segments.of(rows, ["key"], ["cycle", "id"])
    assert segments.most_cuts > 300
    actual = segments.running_sum(rows, {"total": F.col("x")})
    expected = rows.withColumn("total", F.sum("x").over(in_order()))
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_rejects_window_larger_than_configured(rows, segments):
    with pytest.raises(ValueError, match="1 to 40 rows"):
        segments.with_lead_in(rows, 41)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_join_balances_partitions(spark, rows, how):
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS found")
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        joined = lookup_join(rows, lookup_df, ["key"], how)
        partition_sizes = joined.groupBy(F.spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < N_ROWS / 5
        assert_same_rows(joined.toArrow(), rows.join(lookup_df, "key", how).toArrow())


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (500, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, rows, capsys, width, is_broadcast
):
    lookup_df = rows.groupBy("key").agg(
        F.repeat(F.max("x").cast("string"), width).alias("text")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        lookup_join(rows, lookup_df, ["key"]).explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast


def test_sparse_lookup_join_broadcasts_under_two_bytes_per_key(
    spark, rows, monkeypatch
):
    lookup_df = spark.range(0, 600_000, 10).selectExpr("id", "-id AS found")
    broadcast, broadcast_dfs = F.broadcast, []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or broadcast(df)
    )
    joined = sparse_lookup_join(rows, lookup_df, ["id"], "left")
    assert 0 < sum(df.toArrow().nbytes for df in broadcast_dfs) < 2 * lookup_df.count()
    assert_same_rows(joined.toArrow(), rows.join(lookup_df, "id", "left").toArrow())
