"""Table writes are atomic, and replaying a batch is idempotent."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from wearline.runtime import create_local_df
from wearline.sources.store import PARTS_PER_COMPACTION


def pairs(spark, *rows):
    return create_local_df(spark, rows, "k bigint, v string")


def read_manifest_parts(outputs, table_name, version) -> list[str]:
    commit_json = Path(
        outputs.path(table_name), "_versions", f"{version}.json"
    ).read_text()
    return list(json.loads(commit_json)["manifest"]["parts"])


def test_write_overwrites_existing_table(spark, outputs):
    outputs.write("t", pairs(spark, (1, "old")))
    assert collect_sorted_rows(outputs.write("t", pairs(spark, (2, "new")))) == [
        (2, "new")
    ]


def test_merge_replaces_all_rows_with_matching_keys(spark, outputs):
    table = outputs.table("t", key=["k"])
    table.replace(pairs(spark, (1, "a"), (1, "b"), (2, "a")))
    table.merge(pairs(spark, (1, "c"), (3, "c")))
    table.merge(pairs(spark, (3, "d")))
    assert collect_sorted_rows(outputs.read("t")) == [(1, "c"), (2, "a"), (3, "d")]
    assert collect_sorted_rows(table.read(before=1)) == [(1, "a"), (1, "b"), (2, "a")]


def test_append_is_idempotent_per_version(spark, outputs):
    table = outputs.table("t")
    for version, value in [(1, "a"), (4, "b"), (4, "replayed")]:
        table.append(pairs(spark, (version, value)), version)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (4, "b")]


def test_failed_write_leaves_table_unchanged(spark, outputs):
    table = outputs.table("t", key=["k"])
    table.replace(pairs(spark, (1, "a")))
    failing_df = spark.range(8).selectExpr(
        "id AS k", "IF(id = 7, raise_error('stop'), 'b') AS v"
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.merge(pairs(spark, (1, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "b")]


def test_small_merges_are_compacted_without_rewriting_large_part(spark, outputs):
    table = outputs.table("t", key=["k"])
    table.replace(spark.range(20_000).selectExpr("id AS k", "sha1(string(id)) AS v"))
    n_merges = PARTS_PER_COMPACTION + 1
    for i in range(n_merges):
        table.merge(pairs(spark, (0, f"#{i}"), (i + 1, "#")))
    large_part, _ = read_manifest_parts(outputs, "t", n_merges)
    assert [large_part] == read_manifest_parts(outputs, "t", 0)
    updated_rows = [(0, f"#{n_merges - 1}"), *((i + 1, "#") for i in range(n_merges))]
    assert collect_sorted_rows(table.read().filter("v LIKE '#%'")) == updated_rows
    assert table.read().count() == 20_000


def test_reading_missing_table_raises_unless_schema_is_given(spark, outputs):
    with pytest.raises(FileNotFoundError):
        outputs.read("t")
    assert (
        collect_sorted_rows(outputs.table("t").read(like=pairs(spark, (1, "a")))) == []
    )


def test_latest_report_is_returned(outputs):
    assert outputs.reported("run") is None
    outputs.report("run", n=1)
    outputs.report("run", n=2)
    assert outputs.reported("run") == {"n": 2}
