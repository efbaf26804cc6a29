"""Test the persisted outputs, idempotency and failure recovery of the preparation jobs."""

import shutil

import pytest

from tests.fleet import VARYING_CHANNELS, write_table
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from wearline.plans import preparation, preparation_sql, quality, quality_sql
from wearline.schema import CHANNELS, CYCLE, UNIT
from wearline.sources.store import VersionedTable


def test_scales_with_saved_ranges_without_training_data(
    spark, awkward_dir, outputs, tmp_path
):
    preparation.prepare_training_table(spark, awkward_dir, outputs.folder)
    assert set(outputs.read("training_table").columns) & set(CHANNELS) == set(
        VARYING_CHANNELS
    )
    shutil.copy(f"{awkward_dir}/test_readings.parquet", tmp_path)
    scaled_df = preparation.scale_test_readings(
        spark, str(tmp_path), prepared_dir=outputs.folder
    )
    assert_same_rows(
        scaled_df.toArrow(), run_sql(preparation_sql.SCALE_TEST_READINGS, awkward_dir)
    )


def test_reports_unmatched_units_and_ground_truth(spark, awkward_dir, outputs):
    preparation.prepare_test_table(spark, awkward_dir, outputs.folder)
    expected = run_sql(quality_sql.VALIDATE_TRUTH_COVERAGE, awkward_dir)
    assert_same_rows(outputs.read("unpaired_units").toArrow(), expected)
    assert outputs.reported("unpaired_units") == {
        "no_truth": 2,
        "null_truth": 1,
        "no_readings": 1,
    }


def test_reports_rows_with_null_unit(spark, awkward_dir, outputs):
    quality.validate_unit_histories(spark, awkward_dir, outputs.folder)
    assert outputs.reported("rows_without_unit") == {"train": 7, "test": 7}


def test_quarantine_keeps_invalid_rows_from_every_batch_without_duplicates(
    spark, outputs, tmp_path
):
    write_table(
        tmp_path, "train_readings", [{"row_id": 1, UNIT: 1, CYCLE: 1}, {"row_id": 2}]
    )
    for cycle in (2, 3, 2):
        batch = [{"row_id": 1, UNIT: 1, CYCLE: cycle}, {"row_id": 2, CYCLE: cycle}]
        write_table(tmp_path, "train_updates", batch)
        merged_df = preparation.upsert_training_readings(
            spark, str(tmp_path), outputs.folder, compact=cycle == 3
        )
    assert collect_sorted_rows(merged_df, CYCLE, "rul") == [(1, 2), (2, 1), (3, 0)]
    quarantined_rows = collect_sorted_rows(outputs.read("quarantine"), "origin", CYCLE)
    assert quarantined_rows == [("stored", None), ("update", 2), ("update", 3)]


def test_upsert_recovers_from_failure_and_is_idempotent(spark, awkward_dir, outputs):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "merge", lambda *_: 1 / 0)
        preparation.upsert_training_readings(spark, awkward_dir, outputs.folder)
    assert outputs.read("training_readings").select("origin").distinct().collect() == [
        ("stored",)
    ]

    expected = run_sql(preparation_sql.UPSERT_TRAINING_READINGS, awkward_dir)
    for _ in range(2):
        merged_df = preparation.upsert_training_readings(
            spark, awkward_dir, outputs.folder
        )
        assert_same_rows(merged_df.toArrow(), expected)
