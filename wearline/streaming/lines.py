"""Streaming ingestion of raw telemetry text."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearline.operators.lines import accepted, line_counts, parse_telemetry, rejected
from wearline.runtime import run_concurrently
from wearline.schema import DELIVERY_KEYS
from wearline.sources.store import Outputs
from wearline.streaming.batches import create_batch_writer

LEDGER_COUNT_COLUMNS = ("n_blank", "n_rejected", "n_accepted", "n_units", "n_missing")


def ingest_lines(lines: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Append lines to ``telemetry`` or ``quarantine``, and count them per dataset in ``ledger``.

    ``lines`` must have ``dataset`` and ``line_text`` columns, and its rows may arrive in any order.
    The ``units`` table tracks the units seen so far, which keeps the distinct count exact.
    """
    unit_key = list(DELIVERY_KEYS.unit)
    source_columns = [c for c in lines.columns if c != "line_text"]
    telemetry_table = outputs.table("telemetry")
    quarantine_table = outputs.table("quarantine")
    units_table = outputs.table("units")
    ledger_table = outputs.table("ledger", key=["dataset"])

    def update_ledger(batch: DataFrame, new_units_df: DataFrame, version: int) -> None:
        line_counts_df = batch.groupBy("dataset").agg(*line_counts())
        unit_counts_df = new_units_df.selectExpr("dataset", "1L AS n_units")
        increments_df = line_counts_df.unionByName(
            unit_counts_df, allowMissingColumns=True
        ).fillna(0)
        existing_df = ledger_table.read(before=version, like=increments_df).join(
            line_counts_df, "dataset", "left_semi"
        )
        agg_exprs = [F.sum(c).alias(c) for c in LEDGER_COUNT_COLUMNS]
        ledger_table.merge(
            increments_df.unionByName(existing_df).groupBy("dataset").agg(*agg_exprs),
            version,
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        batch_units_df = accepted(batch).select(unit_key).distinct()
        new_units_df = batch_units_df.join(
            units_table.read(before=version, like=batch_units_df), unit_key, "left_anti"
        )
        writes = [
            partial(telemetry_table.append, accepted(batch), version),
            partial(quarantine_table.append, rejected(batch, source_columns), version),
            partial(units_table.append, new_units_df, version),
            partial(update_ledger, batch, new_units_df, version),
        ]
        run_concurrently(outputs.spark, writes)

    return create_batch_writer(parse_telemetry(lines), outputs, process_batch)
