"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import shutil
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from tests.fleet import write_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
    run_cases_concurrently,
)
from wearline.cli import available_jobs
from wearline.models.life import LifeModel
from wearline.models.linear import LinearRegressor
from wearline.plans import live, live_sql
from wearline.runtime import settings, create_local_df
from wearline.schema import CYCLE, PREDICTION, UNIT
from wearline.sources.files import Folder
from wearline.sources.streams import read_line_stream, read_message_stream
from wearline.sources.tables import READINGS_SCHEMA
from wearline.streaming import daily, lines, silences, status, trajectories

# The prediction equals the t50 sensor value.
IDENTITY_MODEL = LifeModel(
    "echo", {"t50": (0.0, 1.0)}, LinearRegressor(1, 0.0, np.ones(1))
)


def at(hour):
    return datetime(2026, 1, 1) + timedelta(hours=hour)


def make_message(message_id, hour, unit, cycle, value=50.0):
    timestamps = dict.fromkeys(("received_at", "measured_at"), at(hour))
    return {
        "message_id": message_id,
        **timestamps,
        UNIT: unit,
        CYCLE: cycle,
        "t50": value,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Write messages to one file and restart the job to process them as one micro-batch.

    Each file's modification time is a month before the previous one's, to simulate late arrival.
    """
    batch_ids = count()

    def run_batch(job, *messages):
        batch_dir = tmp_path / "feed" / str(batch_id := next(batch_ids))
        batch_dir.mkdir(parents=True)
        write_table(batch_dir, "live_feed", list(messages))
        os.utime(
            batch_dir / "live_feed.parquet", (at(-720 * batch_id).timestamp(),) * 2
        )
        with settings(spark, {"spark.sql.shuffle.partitions": 2}):
            writer = job(read_message_stream(spark, str(batch_dir.parent)))
            writer.trigger(availableNow=True).start().awaitTermination()

    return run_batch


@pytest.fixture(scope="module")
def first_half_dir(awkward_dir, tmp_path_factory):
    """A copy of the edge-case dataset with only the first half of its messages and test lines."""
    folder = shutil.copytree(awkward_dir, tmp_path_factory.mktemp("half") / "tables")
    sort_keys = {"live_feed": ("received_at", "message_id"), "test_lines": ("line_no",)}
    for name, keys in sort_keys.items():
        table = pq.read_table(folder / f"{name}.parquet").sort_by(
            [(c, "ascending") for c in keys]
        )
        pq.write_table(table[: len(table) // 2], folder / f"{name}.parquet")
    return str(folder)


class TestStoppedInABatchAndResumedOnAGrownTable:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, awkward_dir, first_half_dir, tmp_path_factory):
        root = tmp_path_factory.mktemp("stopped")
        write_text = Folder.write_text
        failing_dirs = set()

        def write_text_with_mid_batch_failure(directory, name, text):
            output_dir = Path(directory.path).parents[1]
            if output_dir not in failing_dirs or name in ("0.json", "1.json"):
                return write_text(directory, name, text)
            if not list(output_dir.glob("*/_versions/[2-9].json")):
                write_text(directory, name, text)
            raise OSError("stopped")

        def fail_and_resume(name):
            job, output_dir = getattr(live, name), root / name
            failing_dirs.add(output_dir)
            with pytest.raises(StreamingQueryException, match="stopped"):
                # Jobs that write nothing in the first half's later batches fail on the full input.
                for data_dir in (first_half_dir, awkward_dir):
                    job(spark, data_dir, str(output_dir))
            failing_dirs.remove(output_dir)
            return job(spark, awkward_dir, str(output_dir)).toArrow()

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "write_text", write_text_with_mid_batch_failure)
            yield from run_cases_concurrently(request, fail_and_resume)

    @pytest.mark.parametrize("name", available_jobs([live]))
    def test_job(self, runs, awkward_dir, name):
        assert_same_rows(
            runs[name].result(), run_sql(getattr(live_sql, name.upper()), awkward_dir)
        )


def test_rerun_ingests_new_rows_exactly_once(
    spark, awkward_dir, first_half_dir, outputs
):
    for data_dir in (first_half_dir, awkward_dir, awkward_dir):
        ledger = live.stream_ingest_lines(spark, data_dir, outputs.folder)
    assert_same_rows(
        ledger.toArrow(), run_sql(live_sql.STREAM_INGEST_LINES, awkward_dir)
    )


# Job name -> (stream writer factory, expected values by (table, column)).
DELAYS = {
    "monitor": (
        lambda feed, outputs: trajectories.monitor(feed, IDENTITY_MODEL, outputs),
        {("trajectories", "message_id"): [1, 2, 3], ("set_aside", "message_id"): [4]},
    ),
    "status": (
        lambda feed, outputs: status.fleet_status(feed, IDENTITY_MODEL, outputs),
        {("status", "n_messages"): [1, 3], ("status", PREDICTION): [5, 60]},
    ),
    "warnings": (
        lambda feed, outputs: daily.daily_warnings(feed, IDENTITY_MODEL, outputs),
        {("daily", "n_messages"): [1, 1, 2], ("daily", "n_warned_units"): [0, 0, 1]},
    ),
    "drift": (
        lambda feed, outputs: daily.track_daily_range_drift(
            feed, {"t50": (10, 99)}, outputs
        ),
        {("daily", "n_values"): [1, 1, 2], ("daily", "n_below"): [0, 0, 1]},
    ),
    "upsert": (
        lambda feed, outputs: status.upsert_readings(
            feed, create_local_df(outputs.spark, [], READINGS_SCHEMA), outputs
        ),
        {("readings", "message_id"): [1, 2, 3]},
    ),
}


@pytest.mark.parametrize("name", DELAYS)
def test_processes_late_message_and_ignores_old_duplicate(deliver, outputs, name):
    build_writer, expected = DELAYS[name]

    def job(feed):
        return build_writer(feed, outputs)

    deliver(job, make_message(1, 0, 1, 1), make_message(2, 500, 1, 2, 60.0))
    deliver(
        job,
        make_message(1, 0, 1, 1),
        make_message(3, 0, 2, 1, 5.0),
        make_message(4, 100, 1, 2),
    )
    for (table, column), values in expected.items():
        assert [
            value for (value,) in collect_sorted_rows(outputs.read(table), column)
        ] == values


def test_rows_scanned_for_corrections_do_not_grow_with_history(spark, outputs):
    corrections = create_local_df(
        spark, [(3, 5), (3, 700), (8, 60)], f"{UNIT} long, {CYCLE} long"
    )
    table = outputs.table("windows", sort_by=[UNIT, CYCLE])
    columns = [
        f"id % 10 AS {UNIT}",
        f"id DIV 10 AS {CYCLE}",
        "id DIV 10 - 4 AS first_cycle",
    ]
    rows_scanned = {}
    for batch in range(1, 11):
        table.append(
            spark.range((batch - 1) * 200_000, batch * 200_000, 1, 1).selectExpr(
                columns
            )
        )
        if batch in (1, 10):
            affected_windows = trajectories.find_affected_windows(
                table.read(), corrections
            )
            rows_scanned[batch] = count_scanned_rows(affected_windows, CYCLE)
            assert affected_windows.count() == 15
    assert 0 < rows_scanned[10] <= rows_scanned[1] < 100_000


def test_bulk_corrections_match_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(trajectories, "MAX_NAMED_CORRECTIONS", 0)
    revised = live.stream_revised_trajectories(spark, awkward_dir)
    assert_same_rows(
        revised.toArrow(), run_sql(live_sql.STREAM_REVISED_TRAJECTORIES, awkward_dir)
    )


def test_monitor_keeps_state_per_unit_and_quarantines_late_messages(deliver, outputs):
    def job(feed):
        return trajectories.monitor(feed, IDENTITY_MODEL, outputs)

    deliver(
        job,
        make_message(1, 0, 1, 2, 50.0),
        make_message(2, 0, 1, 1),
        make_message(3, 0, None, 1),
    )
    deliver(
        job,
        make_message(1, 0, 1, 2, 50.0),
        make_message(4, 1, 1, 2),
        make_message(5, 2, 1, 3, 30.0),
    )
    assert collect_sorted_rows(
        outputs.read("trajectories"), CYCLE, "rolling_std", "warning"
    ) == [
        (2, None, False),
        (3, approx(200**0.5), True),
    ]
    quarantined = collect_sorted_rows(outputs.read("set_aside"), "message_id", "reason")
    assert quarantined == [(2, "late"), (3, "no_unit"), (4, "late")]


def test_correction_updates_affected_windows_and_is_not_reverted_by_redelivery(
    deliver, outputs
):
    def job(feed):
        return trajectories.revise(feed, IDENTITY_MODEL, outputs)

    deliver(job, *(make_message(cycle, 0, 1, cycle) for cycle in range(1, 13)))
    deliver(job, make_message(20, 1, 1, 6, 45.0))
    deliver(job, make_message(6, 0, 1, 6))
    result = outputs.read("trajectories")
    assert collect_sorted_rows(
        result.filter("rolling_std > 0"), CYCLE, "rolling_std"
    ) == [(cycle, approx(5**0.5)) for cycle in range(6, 11)]
    assert result.count() == 12


def test_alerts_are_immutable(deliver, outputs):
    def job(feed):
        return status.first_warnings(feed, IDENTITY_MODEL, outputs)

    deliver(job, make_message(1, 0, 1, 1, 31.0))
    deliver(job, make_message(3, 1, 1, 9, 10.0), make_message(2, 1, 1, 5, 30.0))
    deliver(job, make_message(4, 2, 1, 5, 5.0))
    assert collect_sorted_rows(outputs.read("alerts"), "message_id", PREDICTION) == [
        (2, 30.0)
    ]


def test_inactivity_period_opens_after_timeout_and_closes_on_new_message(
    deliver, outputs
):
    def job(feed):
        return silences.silent_units(feed, outputs)

    deliver(job, make_message(1, 0, 1, 5), make_message(2, 24, None, None))
    assert collect_sorted_rows(outputs.read("silences")) == []
    deliver(job, make_message(3, 25, None, None))
    assert collect_sorted_rows(outputs.read("silences")) == [(1, at(0), None, 5)]
    deliver(job, make_message(1, 0, 1, 5), make_message(4, 30, 1, 6))
    assert collect_sorted_rows(outputs.read("silences")) == [(1, at(0), at(30), 5)]


def test_upsert_replaces_entire_row(spark, deliver, outputs):
    history = create_local_df(
        spark, [(8, 1, 1, *[1.0] * 24), (9, 1, 2, *[1.0] * 24)], READINGS_SCHEMA
    )

    def job(feed):
        return status.upsert_readings(feed, history, outputs)

    deliver(
        job,
        make_message(1, 0, 1, 2, 2.0),
        make_message(2, 0, 1, 2, 3.0),
        make_message(3, 0, 1, None),
    )
    deliver(job, make_message(1, 0, 1, 2, 2.0), make_message(3, 0, 1, None))
    assert collect_sorted_rows(
        outputs.read("readings"), CYCLE, "row_id", "message_id", "t50", "t24"
    ) == [
        (1, 8, None, 1.0, 1.0),
        (2, None, 2, 3.0, None),
    ]
    assert collect_sorted_rows(outputs.read("quarantine"), "message_id", "reason") == [
        (3, "no_cycle")
    ]


def test_text_files_are_ingested_incrementally(spark, outputs, tmp_path):
    # The malformed line is synthetic test data.
    for day, text in enumerate(["1 1 0.5\n\nbad\n", "1 2\r\n2 1\n"]):
        folder = tmp_path / "landing" / str(day)
        folder.mkdir(parents=True)
        (folder / "test_shop b.txt").write_text(text)
        shutil.copy(folder / "test_shop b.txt", folder / "train_shop b.txt")
    stream = read_line_stream(spark, str(tmp_path / "landing"), max_files=1)
    lines.ingest_lines(stream, outputs).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert collect_sorted_rows(outputs.read("ledger")) == [("shop b", 1, 1, 3, 2, 71)]
    assert collect_sorted_rows(outputs.read("telemetry"), UNIT, CYCLE) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(outputs.read("quarantine"), "reason", "line_text") == [
        ("bad_unit", "bad")
    ]
