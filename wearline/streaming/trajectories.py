"""Streaming predictions with uncertainty bands, either append-only or revised on correction.

Per-unit history is stored in tables because Spark's keyed state would send all messages for a hot
key to a single task. Each micro-batch uses the same segmented windows as the batch jobs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.defaults import BAND_WINDOW, WARNING_LEVEL
from wearline.models.life import LifeModel
from wearline.operators.histories import segment_histories, recent_readings
from wearline.operators.readings import (
    nullify_non_finite,
    latest_per_key,
    union_with_source,
    find_missing_key_rows,
)
from wearline.operators.skew import Segments, lookup_join, sparse_lookup_join
from wearline.operators.trajectories import (
    band_columns,
    with_uncertainty_band,
    with_warning_flag,
)
from wearline.runtime import cached, run_concurrently
from wearline.schema import CYCLE, MESSAGE_KEYS, PREDICTION, UNIT
from wearline.sources.store import Outputs, VersionedTable
from wearline.streaming.batches import create_batch_writer, create_deduplicating_writer

# Maximum corrections to inline in a pushdown filter, which lets Parquet skip unrelated pages.
MAX_NAMED_CORRECTIONS = 100
_CYCLE_BLOCK_BITS = 5


def monitor(
    feed: DataFrame,
    model: LifeModel,
    outputs: Outputs,
    level: float = WARNING_LEVEL,
    window: int = BAND_WINDOW,
) -> DataStreamWriter:
    """Append the prediction, band and warning flag of each in-order message to ``trajectories``.

    Messages that lack a unit or cycle, or do not exceed their unit's highest cycle so far, go to
    ``set_aside``. Between batches, ``recent`` stores each unit's latest accepted messages.
    """
    trajectories = outputs.table("trajectories")
    rejected = outputs.table("set_aside")
    recent = outputs.table("recent", key=[UNIT])

    def write_rejected_rows(batch: DataFrame, flagged: DataFrame, version: int) -> None:
        late_ids = flagged.filter("_is_late").select(
            "message_id", F.lit("late").alias("reason")
        )
        late_rows = lookup_join(batch, late_ids, ["message_id"])
        rejected.append(
            model.predict(find_missing_key_rows(batch).unionByName(late_rows)), version
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        messages = model.score_readings(batch, MESSAGE_KEYS)
        with cached(
            _flag_late_rows(messages, _read_trailing_rows(recent, messages, version))
        ) as flagged:
            accepted = flagged.filter("NOT _is_late").select(
                *messages.columns, "_is_new"
            )
            with_bands = with_warning_flag(
                with_uncertainty_band(accepted, window, MESSAGE_KEYS), level
            )
            trailing_rows = recent_readings(
                accepted.drop("_is_new"), window, MESSAGE_KEYS
            )
            writes = [
                partial(
                    trajectories.append,
                    with_bands.filter("_is_new").drop("_is_new"),
                    version,
                ),
                partial(write_rejected_rows, batch, flagged, version),
                partial(recent.merge, trailing_rows, version),
            ]
            run_concurrently(outputs.spark, writes)

    return create_deduplicating_writer(feed, outputs, process_batch)


def _read_trailing_rows(
    recent: VersionedTable, messages: DataFrame, version: int
) -> DataFrame:
    """Read the trailing rows stored before this batch for the units in ``messages``."""
    units = messages.select(UNIT).distinct()
    return recent.read(before=version, like=messages).join(units, UNIT, "left_semi")


def _flag_late_rows(messages: DataFrame, previous_rows: DataFrame) -> DataFrame:
    """Union new messages with previous rows and add the ``_is_new`` and ``_is_late`` flags."""
    new_rows = messages.withColumn("_is_new", F.lit(True))
    combined = new_rows.unionByName(previous_rows.withColumn("_is_new", F.lit(False)))
    arrival_segments = Segments.of(
        new_rows, [UNIT], ["_is_new", *MESSAGE_KEYS.sequence]
    )
    with_max_cycle = arrival_segments.earlier_max(combined, {"_highest": F.col(CYCLE)})
    return with_max_cycle.withColumn(
        "_is_late", F.expr(f"_is_new AND ({CYCLE} <= _highest) IS TRUE")
    )


def revise(
    feed: DataFrame,
    model: LifeModel,
    outputs: Outputs,
    level: float = WARNING_LEVEL,
    window: int = BAND_WINDOW,
) -> DataStreamWriter:
    """Upsert one row per unit and cycle into ``trajectories``, using the last message to arrive.

    Each batch reads and rewrites only the rows whose window contains one of its messages. Messages
    at the end of a unit's history use the trailing rows in ``recent``. Earlier cycles use
    ``windows``, which logs every row with its preceding rows in sorted files. Stored rows retain
    their arrival time, so a redelivered message cannot overwrite a correction.
    """
    keys = MESSAGE_KEYS
    trajectories = outputs.table("trajectories", key=keys.unit_cycle)
    recent = outputs.table("recent", key=[UNIT])
    windows = outputs.table("windows", sort_by=keys.unit_cycle)

    def read_context_rows(batch: DataFrame, version: int) -> DataFrame:
        trailing_rows = _read_trailing_rows(recent, batch, version)
        if version == 1:
            return trailing_rows
        max_cycles = trailing_rows.groupBy(UNIT).agg(F.max(CYCLE).alias("_end"))
        corrections = lookup_join(batch, max_cycles, [UNIT]).filter(
            F.col(CYCLE) < F.col("_end")
        )
        affected_windows = find_affected_windows(
            windows.read(before=version), corrections
        )
        return trailing_rows.unionByName(
            affected_windows.select(UNIT, F.inline("readings"))
        )

    def build_window_columns(frame: WindowSpec) -> dict[str, Column]:
        # A partial window has no lower bound, since any earlier cycle would fall inside it.
        first_cycle = F.when(
            F.count("*").over(frame) == window, F.min(CYCLE).over(frame)
        )
        return {
            **band_columns(frame),
            "_touched": F.max(F.col("_origin") == "new").over(frame),
            "first_cycle": first_cycle.otherwise(-(2**63)),
            "readings": F.collect_list(F.struct(*keys.order, PREDICTION)).over(frame),
        }

    def process_batch(batch: DataFrame, version: int) -> None:
        combined = union_with_source(
            {"new": batch, "stored": read_context_rows(batch, version)}, "_origin"
        )
        with cached(latest_per_key(combined, keys.unit_cycle, keys.sequence)) as latest:
            with_bands = segment_histories(latest, window, keys).trailing(
                latest, window, build_window_columns
            )
            with cached(
                with_bands.filter("_touched").drop("_touched", "_origin")
            ) as revised:
                flagged = with_warning_flag(
                    revised.drop("first_cycle", "readings"), level
                )
                window_entries = revised.select(
                    *keys.unit_cycle, "first_cycle", "readings"
                )
                trailing_rows = recent_readings(latest.drop("_origin"), window, keys)
                writes = [
                    partial(trajectories.merge, flagged, version),
                    partial(windows.append, window_entries, version),
                    partial(recent.merge, trailing_rows, version),
                ]
                run_concurrently(outputs.spark, writes)

    return create_batch_writer(
        model.score_readings(nullify_non_finite(feed), keys), outputs, process_batch
    )


def find_affected_windows(windows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the logged windows that cover a corrected unit and cycle; may include false positives.

    With few corrections, predicate pushdown reads only a few pages regardless of log size.
    Otherwise, one scan of the log selects the windows within a corrected block of cycles, plus
    those that cross a block boundary and overlap the unit's range of corrected cycles.
    """
    correction_keys = corrections.select(UNIT, CYCLE).distinct()
    collected_keys = correction_keys.limit(MAX_NAMED_CORRECTIONS + 1).collect()
    if len(collected_keys) <= MAX_NAMED_CORRECTIONS:
        predicates = (
            f"{UNIT} = {u}L AND first_cycle <= {c}L AND {CYCLE} >= {c}L"
            for u, c in collected_keys
        )
        return windows.filter(" OR ".join(predicates) or "false")
    block = F.shiftright(CYCLE, _CYCLE_BLOCK_BITS).alias("_block")
    crosses_block = F.shiftright("first_cycle", _CYCLE_BLOCK_BITS) != block
    blocks = correction_keys.select(UNIT, block).distinct()
    within_block = sparse_lookup_join(
        windows.filter(~crosses_block).select("*", block), blocks, blocks.columns
    )
    cycle_ranges = correction_keys.groupBy(UNIT).agg(
        F.min(CYCLE).alias("_low"), F.max(CYCLE).alias("_high")
    )
    across_blocks = sparse_lookup_join(
        windows.filter(crosses_block), cycle_ranges, [UNIT]
    )
    across_blocks = across_blocks.filter(f"first_cycle <= _high AND {CYCLE} >= _low")
    return within_block.select(windows.columns).union(
        across_blocks.select(windows.columns)
    )
