"""Detect units that stop reporting, using the feed's latest arrival time, never the wall clock."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.operators.skew import sparse_lookup_join
from wearline.runtime import cached, run_concurrently
from wearline.schema import CYCLE, UNIT
from wearline.sources.store import Outputs
from wearline.streaming.batches import arrival_epoch_seconds, create_batch_writer


def silent_units(
    feed: DataFrame, outputs: Outputs, patience: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Upsert into ``silences`` each unit's reporting gaps that exceed the ``patience`` timeout.

    A gap is recorded as soon as feed time passes the timeout, and its ``resumed_at`` is set when
    the unit reports again. Between batches, ``last_heard`` stores the latest arrival time per unit.
    ``clock`` stores the latest arrival time of the whole feed, including messages without a unit.
    """
    silences = outputs.table("silences", key=[UNIT, "silent_from"])
    last_seen = outputs.table("last_heard", key=[UNIT])
    feed_clock = outputs.table("clock")

    def process_batch(batch: DataFrame, version: int) -> None:
        arrivals = batch.select("received_at")
        previous_time = feed_clock.read(before=version, like=arrivals)
        current_time = arrivals.unionByName(previous_time).agg(
            F.max("received_at").alias("received_at")
        )
        deadline = F.col("silent_from") + patience
        is_open = F.col("resumed_at").isNull()
        exceeds_timeout = deadline < F.coalesce("resumed_at", current_time.scalar())
        is_recorded = (
            is_open & (deadline < _max_received_at(previous_time))
        ).eqNullSafe(True)

        activity = _aggregate_by_time_slot(
            batch.filter(F.col(UNIT).isNotNull()), patience
        )
        previous_state = last_seen.read(before=version, like=activity.drop("first_at"))
        active_units = activity.select(UNIT, F.lit(True).alias("reports")).distinct()
        newly_timed_out = (_max_received_at(previous_time) <= deadline) & (
            deadline < current_time.scalar()
        )
        flagged_state = sparse_lookup_join(previous_state, active_units, [UNIT], "left")
        affected_state = flagged_state.filter(F.col("reports") | newly_timed_out).drop(
            "reports"
        )
        with cached(
            _compute_arrival_gaps(
                activity.unionByName(affected_state, allowMissingColumns=True)
            )
        ) as gaps:
            silence_updates = gaps.filter(exceeds_timeout & ~is_recorded).drop("is_new")
            state_updates = gaps.filter(is_open & F.col("is_new")).select(
                previous_state.columns
            )
            writes = [
                partial(silences.merge, silence_updates, version),
                partial(last_seen.merge, state_updates, version),
                partial(feed_clock.replace, current_time, version),
            ]
            run_concurrently(outputs.spark, writes)

    return create_batch_writer(
        feed.select(UNIT, CYCLE, "received_at"), outputs, process_batch
    )


def _aggregate_by_time_slot(batch: DataFrame, patience: timedelta) -> DataFrame:
    """Aggregate messages to one row per unit and time slot.

    A gap within a slot cannot exceed ``patience``, so only the first and last arrivals are needed.
    """
    slot = F.floor(arrival_epoch_seconds() / (patience // timedelta(seconds=1)))
    return (
        batch.groupBy(UNIT, slot.alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("silent_from"),
            F.max(CYCLE).alias("last_cycle"),
        )
        .drop("slot")
    )


def _compute_arrival_gaps(activity: DataFrame) -> DataFrame:
    """Compute the gap after each activity interval.

    Running maxima prevent redelivered old messages from affecting the result.
    """
    arrival_window = Window.partitionBy(UNIT).orderBy(F.asc_nulls_first("first_at"))
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return activity.select(
        UNIT,
        F.max("silent_from").over(cumulative_window).alias("silent_from"),
        F.lead("first_at").over(arrival_window).alias("resumed_at"),
        F.max("last_cycle").over(cumulative_window).alias("last_cycle"),
        F.col("first_at").isNotNull().alias("is_new"),
    )


def _max_received_at(arrivals: DataFrame) -> Column:
    return arrivals.agg(F.max("received_at")).scalar()
