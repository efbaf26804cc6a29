"""Tests for the command-line interface."""

import pytest

from tests.support import collect_sorted_rows
from wearline.cli import available_jobs, build_parser, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(available_jobs()) <= set(capsys.readouterr().out.split())


def test_option_types_are_inferred_from_job_signature():
    parse = build_parser().parse_args
    assert parse(["cap_sweep", "data", "--caps", "90", "125"]).caps == [90, 125]
    assert parse(["sensor_traces", "data", "--units", "24", "31"]).units == [24, 31]
    assert parse(["upsert_training_readings", "data", "--compact"]).compact is True
    options = parse(
        ["boosted_forecast", "data", "--rate", "0.5", "--output-dir", "out"]
    )
    assert (options.rate, options.rounds, options.output_dir) == (0.5, 100, "out")


def test_job_output_tables_can_be_exported(spark, small_dir, outputs, tmp_path, capsys):
    main(["ingest_truth_files", small_dir, "--output-dir", outputs.folder])
    assert "unit_number" in capsys.readouterr().out
    main(["read", outputs.folder, "truth", "--save-as", str(tmp_path / "plain")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "plain"))
    ) == collect_sorted_rows(outputs.read("truth"))
