"""Streaming jobs that replay a recorded feed. Each returns its main table when the replay ends.

Rerunning a job with the same ``output_dir`` resumes it and processes any newly recorded rows.
Scoring jobs load the model at ``model_path`` or, by default, fit a linear model and save it to
``models/in_use``. To process a live feed, pass its streaming DataFrame to the
``wearline.streaming`` function that the job wraps.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.models.life import LifeModel
from wearline.models.training import fit_linear
from wearline.operators.profile import profile_channels
from wearline.schema import CYCLE, PREDICTION, UNIT
from wearline.sources.store import Outputs
from wearline.sources.tables import (
    read_train_readings,
    read_test_readings,
    read_live_feed,
)
from wearline.sources.text import read_dataset_lines
from wearline.sources.versions import VersionLog
from wearline.streaming import daily, lines, silences, status, trajectories
from wearline.streaming.batches import arrival_epoch_seconds
from wearline.streaming.replay import replay

StreamingJob = Callable[..., DataStreamWriter]

_TRAJECTORY = (UNIT, CYCLE, "message_id", PREDICTION, "rolling_std")


def monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Emit each unit's predicted RUL, prediction band and warning flag as its readings arrive.

    Appends to ``trajectories``. Late messages and those missing unit or cycle go to ``set_aside``.
    """
    outputs = Outputs(spark, output_dir)
    _replay_scored(trajectories.monitor, data_dir, outputs, model_path)
    return outputs.read("trajectories").select(
        *_TRAJECTORY, "band_low", "band_high", "warning"
    )


def stream_revised_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Maintain the ``trajectories`` table, updating it for late-arriving and corrected readings."""
    outputs = Outputs(spark, output_dir)
    _replay_scored(trajectories.revise, data_dir, outputs, model_path)
    return outputs.read("trajectories").select(*_TRAJECTORY, "warning")


def stream_fleet_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Maintain one row per reporting unit in ``status``, with its latest prediction and warning."""
    outputs = Outputs(spark, output_dir)
    _replay_scored(status.fleet_status, data_dir, outputs, model_path)
    return outputs.read("status")


def stream_first_warnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Add exactly one row per unit to ``alerts``, when a reading first triggers a warning."""
    outputs = Outputs(spark, output_dir)
    _replay_scored(status.first_warnings, data_dir, outputs, model_path)
    return outputs.read("alerts").select(
        UNIT, "message_id", "received_at", CYCLE, PREDICTION
    )


def stream_daily_warnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Count reporting and flagged units per event-time day, allowing data up to 24 hours late.

    Maintains ``daily``. Later messages and those missing a key or timestamp go to ``set_aside``.
    """
    outputs = Outputs(spark, output_dir)
    _replay_scored(daily.daily_warnings, data_dir, outputs, model_path)
    return outputs.read("daily")


def stream_range_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls and values outside the training range per channel and day, in ``daily``."""
    outputs = Outputs(spark, output_dir)

    def job(stream_df: DataFrame) -> DataStreamWriter:
        train_profile = profile_channels(read_train_readings(spark, data_dir))
        return daily.track_daily_range_drift(stream_df, train_profile.ranges, outputs)

    _replay_feed(job, data_dir, outputs)
    return outputs.read("daily")


def stream_silent_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record monitoring gaps, where a unit sends no messages for over 24 hours, in ``silences``."""
    outputs = Outputs(spark, output_dir)
    _replay_feed(partial(silences.silent_units, outputs=outputs), data_dir, outputs)
    return outputs.read("silences")


def stream_upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new cycles and corrections into the stored histories of in-service units.

    Maintains one row per unit and cycle in ``readings``. Rows missing either go to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    history_df = read_test_readings(spark, data_dir)
    job = partial(status.upsert_readings, history=history_df, outputs=outputs)
    _replay_feed(job, data_dir, outputs)
    return outputs.read("readings")


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw test telemetry incrementally, with running counts per dataset in ``ledger``.

    Appends readings to ``telemetry`` and rejected lines to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    job = partial(lines.ingest_lines, outputs=outputs)
    raw_lines_df = read_dataset_lines(spark, data_dir, "test")
    replay(raw_lines_df, ["dataset", "line_no"], F.col("line_no"), outputs, job)
    return outputs.read("ledger")


def _replay_feed(job: StreamingJob, data_dir: str, outputs: Outputs) -> None:
    replay(
        read_live_feed(outputs.spark, data_dir),
        ["message_id"],
        arrival_epoch_seconds(),
        outputs,
        job,
    )


def _replay_scored(
    job: StreamingJob, data_dir: str, outputs: Outputs, model_path: str | None
) -> None:
    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        model = LifeModel.load(
            outputs.spark, model_path or _ensure_linear_model(data_dir, outputs)
        )
        return job(stream_df, model, outputs)

    _replay_feed(build_writer, data_dir, outputs)


def _ensure_linear_model(data_dir: str, outputs: Outputs) -> str:
    """Return the active model's path. The model is fitted on first run and reused on restart."""
    spark = outputs.spark
    path = outputs.path("models/in_use")
    if VersionLog(spark, path).latest() is None:
        fit_linear(read_train_readings(spark, data_dir)).save(spark, path)
    return path
