"""Daily aggregates of the feed. Each day's rows are upserted as its messages arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.defaults import WARNING_LEVEL
from wearline.models.life import LifeModel
from wearline.operators.profile import Ranges
from wearline.operators.trajectories import is_warning
from wearline.operators.validation import range_statistics
from wearline.runtime import cached, run_concurrently
from wearline.schema import CYCLE, PREDICTION, UNIT
from wearline.sources.store import Outputs
from wearline.streaming.batches import create_deduplicating_writer


def daily_warnings(
    feed: DataFrame,
    model: LifeModel,
    outputs: Outputs,
    level: float = WARNING_LEVEL,
    max_delay: timedelta = timedelta(hours=24),
) -> DataStreamWriter:
    """Maintain exact counts of messages, units and warned units per measurement day in ``daily``.

    Lateness is based on each message's event and arrival times, because a watermark would make it
    depend on batch boundaries. Invalid and late messages are quarantined in ``set_aside``. Each
    batch appends its totals per unit and day to ``unit_days``, which is then re-aggregated from the
    batch's earliest measurement day onward.
    """
    unit_days_table = outputs.table("unit_days")
    quarantine_table = outputs.table("set_aside")
    daily_table = outputs.table("daily", key=["measured_day"])
    rejection_reason = (
        F.when(F.col(UNIT).isNull(), "no_unit")
        .when(F.col(CYCLE).isNull(), "no_cycle")
        .when(F.col("measured_at").isNull(), "no_clock")
        .when(F.col("received_at") > F.col("measured_at") + max_delay, "late")
    )

    def update_daily_summary(valid_df: DataFrame, version: int) -> None:
        unit_days_table.append(_aggregate_by_unit_and_day(valid_df), version)
        needs_refresh = (
            F.col("measured_day") >= valid_df.agg(F.min("measured_day")).scalar()
        )
        unit_days_df = _aggregate_by_unit_and_day(
            unit_days_table.read(before=version + 1).filter(needs_refresh)
        )
        summary_df = unit_days_df.groupBy("measured_day").agg(
            F.sum("n_messages").alias("n_messages"),
            F.count("*").alias("n_units"),
            F.count_if(is_warning(level)).alias("n_warned_units"),
            F.min(PREDICTION).alias("min_prediction"),
        )
        daily_table.merge(summary_df, version)

    def process_batch(batch: DataFrame, version: int) -> None:
        scored_df = model.predict(batch)
        rejected_df = scored_df.withColumn("reason", rejection_reason).filter(
            "reason IS NOT NULL"
        )
        valid_df = scored_df.filter(rejection_reason.isNull()).selectExpr(
            "date(measured_at) AS measured_day", UNIT, "1L AS n_messages", PREDICTION
        )
        writes = [
            partial(quarantine_table.append, rejected_df, version),
            partial(update_daily_summary, valid_df, version),
        ]
        run_concurrently(outputs.spark, writes)

    return create_deduplicating_writer(feed, outputs, process_batch)


def _aggregate_by_unit_and_day(df: DataFrame) -> DataFrame:
    return df.groupBy("measured_day", UNIT).agg(
        F.sum("n_messages").alias("n_messages"), F.min(PREDICTION).alias(PREDICTION)
    )


def track_daily_range_drift(
    feed: DataFrame, ranges: Ranges, outputs: Outputs
) -> DataStreamWriter:
    """Maintain missing and out-of-range value counts per channel and arrival day in ``daily``."""
    key = ["received_day", "channel"]
    daily_table = outputs.table("daily", key=key)
    agg_exprs = [
        *(F.sum(c).alias(c) for c in ("n_values", "n_missing", "n_below", "n_above")),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]

    def process_batch(batch: DataFrame, version: int) -> None:
        dated_df = batch.withColumn("received_day", F.col("received_at").cast("date"))
        with cached(
            range_statistics(dated_df, ranges, ["received_day"])
        ) as increments_df:
            existing_df = daily_table.read(before=version, like=increments_df).join(
                increments_df, key, "left_semi"
            )
            daily_table.merge(
                increments_df.unionByName(existing_df).groupBy(key).agg(*agg_exprs),
                version,
            )

    return create_deduplicating_writer(feed, outputs, process_batch)
