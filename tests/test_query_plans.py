"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tests.support import count_shuffled_rows
from wearline.operators.histories import recent_readings
from wearline.operators.updates import upsert_readings, deduplicate_cycles
from wearline.plans import degradation, lifetimes, preparation, profiling
from wearline.runtime import settings
from wearline.schema import CYCLE, UNIT
from wearline.sources.tables import read_test_readings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_unit_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(profiling.filter_units(spark, small_dir))
    assert "PushedFilters: [In(unit_number, [24,31])]" in plan


@pytest.mark.parametrize(
    "job", [degradation.sensor_traces, degradation.degradation_profile]
)
def test_unit_selection_is_pushed_down_to_every_scan(spark, small_dir, plan_of, job):
    filters = re.findall(
        r"PushedFilters: .*", plan_of(job(spark, small_dir, units=[1, 24]))
    )
    assert filters and all("In(unit_number, [1,24])" in pushed for pushed in filters)


def test_non_broadcast_merge_does_not_shuffle_unchanged_units(spark, outputs):
    existing_df = spark.range(20_000).selectExpr(
        "id AS row_id",
        f"id DIV 100 AS {UNIT}",
        f"id % 100 AS {CYCLE}",
        "double(id) AS wide",
    )
    updates_df = existing_df.filter(f"{UNIT} < 5").withColumn(
        "row_id", -existing_df.row_id - 1
    )
    table = outputs.table("t", key=[UNIT, CYCLE])
    table.replace(existing_df)
    table.merge(updates_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        combined_df = existing_df.unionByName(updates_df)
        for merged_df in (
            upsert_readings(existing_df, updates_df),
            deduplicate_cycles(combined_df),
            table.read(),
        ):
            # At most both versions of the 500 changed rows, plus a few Bloom filter false positives.
            assert 500 <= count_shuffled_rows(merged_df, "wide") < 1020
            assert merged_df.count() == 20_000


def test_large_update_key_set_is_not_broadcast_even_if_compressible(spark, plan_of):
    existing_df = spark.range(40_000).selectExpr(
        f"id DIV 100 AS {UNIT}", f"id % 100 AS {CYCLE}"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        merged_df = upsert_readings(existing_df, existing_df.filter(f"{CYCLE} < 50"))
        assert "SortMergeJoin" in plan_of(merged_df) and merged_df.count() == 40_000


def test_scan_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(degradation.degradation_profile(spark, small_dir))
    schemas = "".join(re.findall(r"ReadSchema: struct(<.*>)", plan))
    assert set(re.findall(r"(\w+):", schemas)) == {
        "row_id",
        "unit_number",
        "time_cycles",
        "t50",
    }


def test_scaling_does_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(preparation.scale_test_readings(spark, small_dir))


def test_last_observation_uses_one_shuffle_and_no_sort(spark, small_dir, plan_of):
    plan = plan_of(profiling.last_observation(spark, small_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == 1 and "Sort" not in operators


def test_rul_labelling_does_not_use_window_operator(spark, small_dir, plan_of):
    assert "Window" not in plan_of(lifetimes.label_rul(spark, small_dir))


def test_recent_readings_applies_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(recent_readings(read_test_readings(spark, small_dir), 30))
    assert "row_number(), 30, Partial" in plan


def test_age_baseline_avoids_nested_loop_and_cartesian_joins(spark, small_dir, plan_of):
    plan = plan_of(lifetimes.age_baseline_forecast(spark, small_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
