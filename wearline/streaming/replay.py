"""Backfill by replaying a recorded table through a streaming job in arrival order."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.runtime import run_concurrently, materialize_as_parquet
from wearline.sources.files import Folder
from wearline.sources.store import Outputs
from wearline.sources.streams import create_file_stream_reader
from wearline.sources.versions import VersionLog

MIN_BATCHES = 3
_BATCH_ROWS_PER_CORE = 500_000


def replay(
    recorded: DataFrame,
    key: Sequence[str],
    clock: Column,
    outputs: Outputs,
    job: Callable[[DataFrame], DataStreamWriter],
    min_batches: int = MIN_BATCHES,
) -> None:
    """Stream all ``recorded`` rows through ``job``, ordered by the numeric ``clock`` column.

    While ``job`` initializes, the rows are staged as range partitions of roughly equal size. Each
    partition in turn is moved into the stream's landing directory and processed as one
    micro-batch. Rerunning with the same outputs resumes after the last completed batch, then
    processes the rows whose ``key`` was not in the table on previous runs.
    """
    spark = outputs.spark
    staging_log = VersionLog(spark, outputs.path("replay/waiting"))
    landing_dir = Folder(spark, outputs.path("replay/landed"))
    landing_dir.create()
    latest = staging_log.latest()
    previous_paths = (
        [staging_log.get(version).folder for version in range(latest.number + 1)]
        if latest
        else []
    )
    if previous_paths:
        reader = spark.read.schema(recorded.select(*key).schema)
        existing_keys = reader.parquet(
            landing_dir.path, *previous_paths, recursiveFileLookup=True
        )
        recorded = materialize_as_parquet(
            recorded.join(existing_keys, list(key), "left_anti").select(
                recorded.columns
            )
        )
    setup_tasks = [
        partial(
            job,
            create_file_stream_reader(spark)
            .schema(recorded.schema)
            .parquet(landing_dir.path),
        ),
        partial(
            staging_log.publish, partial(_write_slices, recorded, clock, min_batches)
        ),
    ]
    writer, _ = run_concurrently(spark, setup_tasks)

    for staging_path in [*previous_paths, staging_log.latest().folder]:
        for partition in Folder(spark, staging_path).glob("slice=*"):
            partition_dir = Folder(spark, f"{staging_path}/{partition}")
            if files := partition_dir.glob("*.parquet"):
                for file in files:
                    landing_dir.move_in(
                        partition_dir / file,
                        f"{partition.removeprefix('slice=')}-{file}",
                    )
                writer.trigger(availableNow=True).start().awaitTermination()


def _write_slices(
    recorded: DataFrame, clock: Column, min_slices: int, folder: str
) -> dict:
    n_rows = recorded.count()
    if n_rows == 0:
        # An empty batch still creates the job's tables or completes an interrupted batch.
        recorded.write.parquet(f"{folder}/slice=0")
        return {"n_rows": 0}
    n_cores = recorded.sparkSession.sparkContext.defaultParallelism
    n_slices = max(min_slices, math.ceil(n_rows / (n_cores * _BATCH_ROWS_PER_CORE)))
    quantiles = [i / n_slices for i in range(1, n_slices + 1)]
    [(upper_bounds,)] = recorded.agg(F.percentile_approx(clock, quantiles)).collect()
    slice_index = F.size(
        F.filter(F.lit(upper_bounds), lambda bound: bound < F.col("_clock"))
    )
    sliced = recorded.withColumn("_clock", clock).withColumn(
        "slice", F.lpad(slice_index, 9, "0")
    )
    if n_slices > min_slices:
        # The input may be unordered, so rebalance to avoid writing one file per task per slice.
        sliced = sliced.hint("rebalance", "slice")
    sliced.drop("_clock").write.parquet(folder, partitionBy="slice")
    return {"n_rows": n_rows}
