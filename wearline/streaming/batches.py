"""Shared streaming helpers for exactly-once processing of micro-batches and messages.

Each micro-batch commits its table writes under a *version*. Versions start at 1, reserving 0 for
data written before the stream starts. All state is kept in versioned tables rather than Spark's
state store, so it never expires and the number of partitions can change across restarts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.operators.readings import nullify_non_finite
from wearline.runtime import cached, run_concurrently
from wearline.schema import MESSAGE_KEYS
from wearline.sources.store import Outputs, VersionedTable

BatchHandler = Callable[[DataFrame, int], None]

# Lets AQE coalesce the partitions of small cached results. Set only in the stream's own session.
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def arrival_epoch_seconds() -> Column:
    """Convert ``received_at`` (UTC) to whole epoch seconds, regardless of the session time zone."""
    return F.expr("bigint(received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def create_batch_writer(
    stream_df: DataFrame, outputs: Outputs, handle: BatchHandler
) -> DataStreamWriter:
    """Create a writer calling ``handle(batch, version)`` on the first and all non-empty batches."""
    return _create_checkpointed_writer(
        stream_df, outputs, partial(_handle_first_or_nonempty_batch, handle)
    )


def create_deduplicating_writer(
    feed: DataFrame, outputs: Outputs, handle: BatchHandler
) -> DataStreamWriter:
    """Like ``create_batch_writer``, but deduplicate messages and nullify non-finite channel values.

    Message keys are logged in ``messages`` by arrival day and hour, and never expire. A duplicate
    has the original's arrival time, so a batch is checked only against the log for its own hours.
    """
    message_log = _get_message_log(outputs)

    def process_and_log(new_df: DataFrame, version: int) -> None:
        actions = [
            partial(handle, new_df, version),
            partial(message_log.append, _build_log_entries(new_df), version),
        ]
        run_concurrently(outputs.spark, actions)

    def deduplicate_and_process(batch: DataFrame, version: int) -> None:
        new_df = batch.dropDuplicates(["message_id"])
        if version > 1 and (
            hours := batch.select(_arrival_hour()).distinct().collect()
        ):
            days = {hour // 24 for (hour,) in hours}
            logged_df = message_log.read(before=version).filter(
                f"arrival_day IN ({', '.join(map(str, days))})"
                f" AND arrival_hour IN ({', '.join(str(hour) for (hour,) in hours)})"
            )
            new_df = new_df.join(logged_df, "message_id", "left_anti")
        _handle_first_or_nonempty_batch(process_and_log, new_df, version)

    return _create_checkpointed_writer(
        nullify_non_finite(feed), outputs, deduplicate_and_process
    )


def read_later_arrival_keys(
    messages_df: DataFrame, outputs: Outputs, version: int
) -> DataFrame:
    """Read keys logged by previous batches, from the earliest arrival hour in ``messages_df`` on.

    The result is a superset of the logged keys that arrived after any of these messages.
    """
    entries_df = _build_log_entries(messages_df)
    [(min_hour,)] = entries_df.agg(F.zeroifnull(F.min("arrival_hour"))).collect()
    logged_df = _get_message_log(outputs).read(before=version, like=entries_df)
    recent_df = logged_df.filter(
        f"arrival_day >= {min_hour // 24} AND arrival_hour >= {min_hour}"
    )
    return recent_df.select(*MESSAGE_KEYS.columns)


def _get_message_log(outputs: Outputs) -> VersionedTable:
    return outputs.table(
        "messages", partition_by=["arrival_day"], sort_by=["arrival_hour"]
    )


def _arrival_hour() -> Column:
    return F.floor(arrival_epoch_seconds() / 3600).alias("arrival_hour")


def _build_log_entries(messages_df: DataFrame) -> DataFrame:
    arrival_day = F.floor(_arrival_hour() / 24).alias("arrival_day")
    return messages_df.select(*MESSAGE_KEYS.columns, _arrival_hour(), arrival_day)


def _handle_first_or_nonempty_batch(
    handle: BatchHandler, batch: DataFrame, version: int
) -> None:
    with cached(batch) as cached_df:
        if cached_df.count() or version == 1:
            handle(cached_df, version)


def _create_checkpointed_writer(
    stream_df: DataFrame, outputs: Outputs, handle: BatchHandler
) -> DataStreamWriter:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set(_COALESCE_CACHED_SETTING, True)
        handle(batch, batch_id + 1)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", outputs.path("checkpoint"))
