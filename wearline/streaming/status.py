"""Streaming jobs that maintain fleet state: reading history, latest predictions and first alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.defaults import WARNING_LEVEL
from wearline.models.life import LifeModel
from wearline.operators.readings import (
    earliest_per_key,
    nullify_non_finite,
    latest_per_key,
    filter_valid_keys,
    find_missing_key_rows,
)
from wearline.operators.trajectories import with_warning_flag, is_warning
from wearline.operators.updates import deduplicate_cycles
from wearline.runtime import cached, run_concurrently
from wearline.schema import CHANNELS, CYCLE, MESSAGE_KEYS, UNIT
from wearline.sources.store import Outputs
from wearline.streaming.batches import (
    create_batch_writer,
    create_deduplicating_writer,
    read_later_arrival_keys,
)


def upsert_readings(
    feed: DataFrame, history: DataFrame, outputs: Outputs
) -> DataStreamWriter:
    """Upsert messages into ``readings`` by unit and cycle, seeding the table from ``history``.

    The last message to arrive replaces the whole row. Rows missing a unit or cycle go to
    ``quarantine``. Each row retains its source ``row_id`` or ``message_id``.
    """
    readings = outputs.table("readings", key=MESSAGE_KEYS.unit_cycle)
    quarantine = outputs.table("quarantine")
    history_exprs = [UNIT, CYCLE, "row_id", "bigint(NULL) AS message_id", *CHANNELS]
    feed_exprs = [UNIT, CYCLE, "bigint(NULL) AS row_id", "message_id", *CHANNELS]

    def write_outputs(
        raw: DataFrame, deduplicated: DataFrame, exprs: list[str], version: int
    ) -> None:
        writes = [
            partial(readings.merge, deduplicated.selectExpr(exprs), version),
            partial(
                quarantine.append,
                find_missing_key_rows(raw).selectExpr(*exprs, "reason"),
                version,
            ),
        ]
        run_concurrently(outputs.spark, writes)

    def process_batch(batch: DataFrame, version: int) -> None:
        # A delayed message must not overwrite an already merged row with a later arrival time.
        new_rows = batch.withColumn("_is_new", F.lit(True))
        combined = new_rows.unionByName(
            read_later_arrival_keys(batch, outputs, version), allowMissingColumns=True
        )
        latest = latest_per_key(
            filter_valid_keys(combined), MESSAGE_KEYS.unit_cycle, MESSAGE_KEYS.sequence
        )
        write_outputs(batch, latest.filter("_is_new"), feed_exprs, version)

    if not (readings.exists(0) and quarantine.exists(0)):
        write_outputs(history, deduplicate_cycles(history), history_exprs, version=0)
    return create_deduplicating_writer(feed, outputs, process_batch)


def fleet_status(
    feed: DataFrame, model: LifeModel, outputs: Outputs, level: float = WARNING_LEVEL
) -> DataStreamWriter:
    """Maintain one ``status`` row per reporting unit, scored on its latest non-null feature values.

    Between batches, ``known_values`` stores each of those values with its cycle and arrival time.
    """
    status = outputs.table("status", key=[UNIT])
    known_values = outputs.table("known_values", key=[UNIT])

    def to_sortable_struct(feature: str) -> Column:
        value = F.col(feature)
        return F.when(
            value.isNotNull(), F.struct(*MESSAGE_KEYS.order, value.alias("value"))
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        messages = filter_valid_keys(batch).select(
            UNIT,
            F.lit(1).cast("bigint").alias("n_messages"),
            F.col(CYCLE).alias("last_cycle"),
            F.col("received_at").alias("last_received_at"),
            *(to_sortable_struct(feature).alias(feature) for feature in model.features),
        )
        units = messages.select(UNIT).distinct()
        previous_state = known_values.read(before=version, like=messages).join(
            units, UNIT, "left_semi"
        )
        agg_exprs = [F.sum("n_messages").alias("n_messages")]
        agg_exprs += [F.max(column).alias(column) for column in messages.columns[2:]]
        with cached(
            messages.unionByName(previous_state).groupBy(UNIT).agg(*agg_exprs)
        ) as state_updates:
            latest_features = state_updates.withColumns(
                {c: F.col(c)["value"] for c in model.features}
            )
            current_status = with_warning_flag(
                model.predict(latest_features), level
            ).drop(*model.features)
            writes = [
                partial(known_values.merge, state_updates, version),
                partial(status.merge, current_status, version),
            ]
            run_concurrently(outputs.spark, writes)

    return create_deduplicating_writer(feed, outputs, process_batch)


def first_warnings(
    feed: DataFrame, model: LifeModel, outputs: Outputs, level: float = WARNING_LEVEL
) -> DataStreamWriter:
    """Append to ``alerts`` each unit's first message with a prediction at or below ``level``.

    Units that already have an alert are skipped, so redeliveries need no deduplication state.
    """
    alerts = outputs.table("alerts")

    def process_batch(batch: DataFrame, version: int) -> None:
        earliest_warnings = earliest_per_key(batch, [UNIT], MESSAGE_KEYS.sequence)
        existing_alerts = alerts.read(before=version, like=earliest_warnings)
        alerts.append(
            earliest_warnings.join(existing_alerts, UNIT, "left_anti"), version
        )

    scored = model.score_readings(nullify_non_finite(feed), MESSAGE_KEYS)
    return create_batch_writer(scored.filter(is_warning(level)), outputs, process_batch)
