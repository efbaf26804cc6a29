"""Tests for text file ingestion. The malformed lines are synthetic test data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from wearline.plans import forecasting, ingestion, ingestion_sql, profiling
from wearline.runtime import settings
from wearline.schema import CYCLE, UNIT
from wearline.sources.files import Folder
from wearline.sources.text import FILE_PREFIXES, read_lines, read_telemetry, read_truth


def write_input_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = [f"line {i}\r" if i % 7 else "" for i in range(1, 2001)]
    folder = write_input_files(
        tmp_path / "in", {"a+b %.txt": "\n".join(texts), "c.txt": "only\n"}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        lines = read_lines(spark, folder)
    expected = [("a+b %.txt", i, text) for i, text in enumerate(texts, start=1)]
    assert collect_sorted_rows(lines) == [*expected, ("c.txt", 1, "only")]


def test_parses_single_telemetry_and_truth_files(spark, tmp_path):
    folder = write_input_files(
        tmp_path / "in", {"t.txt": "1 1 0.5 \n\nnote\n1 2\n", "r.txt": "7\n\n130\n"}
    )
    telemetry = read_telemetry(spark, f"{folder}/t.txt", ["x"])
    assert collect_sorted_rows(telemetry, "line_no", UNIT, CYCLE, "x") == [
        (1, 1, 1, 0.5),
        (4, 1, 2, None),
    ]
    assert collect_sorted_rows(read_truth(spark, f"{folder}/r.txt"), UNIT, "rul") == [
        (1, 7),
        (2, 130),
    ]


def test_file_ingestion_matches_reference_sql(spark, small_dir, tmp_path):
    files = {}
    for kind, prefix in FILE_PREFIXES.items():
        lines = pq.read_table(f"{small_dir}/{kind}_lines.parquet").to_pandas()
        for dataset, group in lines.sort_values("line_no").groupby("dataset"):
            files[f"{prefix}{dataset}.txt"] = "".join(group.line_text + "\n")
    folder = write_input_files(tmp_path / "in", files)
    for job in (ingestion.ingest_telemetry_files, ingestion.ingest_truth_files):
        expected = run_sql(getattr(ingestion_sql, job.__name__.upper()), small_dir)
        assert_same_rows(job(spark, folder).toArrow(), expected)


def test_reingesting_dataset_overwrites_only_its_rows(spark, outputs, tmp_path):
    first = {
        "train_A.txt": "1 1\n1 2\nbad\n",
        "train_B.txt": "5 1\n",
        "test_A.txt": "9 9\n",
    }
    first |= {"train_C.txt": "6 1\n", "RUL_A.txt": "1\n2\n", "RUL_B.txt": "3\n"}
    second = {"train_A.txt": "2 1\n", "train_C.txt": "worse\n", "RUL_A.txt": "8\n"}
    for name, files in {"first": first, "second": second}.items():
        folder = write_input_files(tmp_path / name, files)
        telemetry = ingestion.ingest_telemetry_files(spark, folder, outputs.folder)
        truth = ingestion.ingest_truth_files(spark, folder, outputs.folder)
    assert collect_sorted_rows(telemetry, "split_name", "dataset", UNIT) == [
        ("test", "A", 9),
        ("train", "A", 2),
        ("train", "B", 5),
    ]
    assert collect_sorted_rows(outputs.read("quarantine"), "dataset", "line_text") == [
        ("C", "worse")
    ]
    assert collect_sorted_rows(truth) == [("A", 1, 8), ("B", 1, 3)]


def test_reingesting_empty_file_deletes_its_rows(spark, outputs, tmp_path):
    first = {
        "train_A.txt": "1 1\nbad\n",
        "test_A.txt": "9 9\n",
        "RUL_A.txt": "1",
        "RUL_B.txt": "3",
    }
    second = {"train_A.txt": "", "RUL_A.txt": " \n\n", "RUL_B.txt": ""}
    for name, files in {"first": first, "second": second}.items():
        folder = write_input_files(tmp_path / name, files)
        telemetry = ingestion.ingest_telemetry_files(spark, folder, outputs.folder)
        truth = ingestion.ingest_truth_files(spark, folder, outputs.folder)
    assert collect_sorted_rows(telemetry, "split_name", UNIT) == [("test", 9)]
    assert (
        collect_sorted_rows(outputs.read("quarantine"))
        == collect_sorted_rows(truth)
        == []
    )


def test_downstream_batch_jobs_run_on_ingested_files(spark, outputs, tmp_path):
    train_text = "".join(f"5 {cycle} {40 - cycle}\n" for cycle in range(1, 41))
    files = {
        "train_A.txt": train_text,
        "test_A.txt": "2 1 39\n\n2 2 38\n",
        "RUL_A.txt": "7\n36\n",
    }
    ingestion.fleet_tables_from_files(
        spark, write_input_files(tmp_path / "in", files), outputs.folder
    )
    assert collect_sorted_rows(outputs.read("test_truth")) == [(1, 7), (2, 36)]
    column_stats = profiling.describe_columns(spark, outputs.folder)
    assert column_stats.where("column_name = 'setting_1'").first()[1:3] == (40, 19.5)
    [row] = forecasting.forest_forecast(
        spark, outputs.folder, trees=3, depth=4
    ).collect()
    assert (row[UNIT], row.last_cycle, row.true_rul) == (
        2,
        2,
        36,
    ) and row.prediction > 30


def test_retried_load_has_no_missing_or_duplicate_rows(
    spark, outputs, tmp_path, monkeypatch
):
    folder = write_input_files(tmp_path / "in", {"train_A.txt": "1 1\n1 2\nbad\n"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_in", lambda *_: 1 / 0)
        ingestion.ingest_telemetry_files(spark, folder, outputs.folder)
    telemetry = ingestion.ingest_telemetry_files(spark, folder, outputs.folder)
    assert collect_sorted_rows(telemetry, CYCLE) == [(1,), (2,)]
    assert outputs.read("quarantine").count() == 1


def test_empty_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_telemetry_files(spark, str(tmp_path))
