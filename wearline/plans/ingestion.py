"""Jobs that ingest and validate raw text files.

``data_dir`` contains either ``train_X.txt``, ``test_X.txt`` and ``RUL_X.txt`` for each
dataset X, or the same lines in the ``train_lines``, ``test_lines`` and ``rul_lines`` tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators import deliveries
from wearline.operators.lines import accepted, parse_telemetry, rejected
from wearline.operators.pooling import (
    FILE_KEY,
    SOURCE_UNIT_KEY,
    assign_unit_numbers,
    row_offsets,
)
from wearline.operators.readings import union_with_source
from wearline.operators.skew import lookup_join
from wearline.runtime import run_concurrently
from wearline.schema import READING_COLUMNS, RUL, TRUE_RUL, UNIT
from wearline.sources.store import Outputs
from wearline.sources.text import (
    LINE_SOURCE_COLUMNS,
    SPLITS,
    read_dataset_lines,
    load_telemetry,
    load_truth,
    read_telemetry_lines,
)


def ingest_telemetry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load training and test files into the typed ``telemetry`` table and quarantine invalid lines.

    Reloading a dataset overwrites only that dataset's rows.
    """
    return load_telemetry(data_dir, Outputs(spark, output_dir))


def ingest_truth_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ground truth files into the ``truth`` table, deriving unit numbers from line position.

    The files have no key column. Reloading a dataset overwrites only that dataset's rows.
    """
    return load_truth(data_dir, Outputs(spark, output_dir))


def fleet_tables_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine raw text datasets into the typed fleet tables that the other batch jobs read.

    Loads ``telemetry``, ``truth`` and ``quarantine``, then builds ``train_readings``,
    ``test_readings`` and ``test_truth`` from all datasets loaded so far. Pass ``output_dir`` to
    downstream jobs as their ``data_dir``. ``units`` maps each unit number to its dataset, source
    unit and offset from line number to row ID. Returns the stored readings with lineage columns.
    """
    outputs = Outputs(spark, output_dir)
    load_tasks = [
        partial(load, data_dir, outputs) for load in (load_telemetry, load_truth)
    ]
    loaded_dfs = run_concurrently(spark, load_tasks)
    telemetry_df, truth_df = (
        df.withColumnRenamed(UNIT, "source_unit") for df in loaded_dfs
    )
    truth_df = truth_df.withColumn("split_name", F.lit("test"))
    unit_mapping_df = assign_unit_numbers(
        telemetry_df.unionByName(truth_df, allowMissingColumns=True)
    )
    units_df = outputs.write(
        "units", unit_mapping_df.join(row_offsets(telemetry_df), list(FILE_KEY), "left")
    )

    row_id = (F.col("line_no") + F.col("row_offset")).alias("row_id")
    readings_df = lookup_join(telemetry_df, units_df, SOURCE_UNIT_KEY).select(
        "split_name", row_id, *READING_COLUMNS
    )
    tables = {
        f"{split}_readings": readings_df.filter(F.col("split_name") == split).drop(
            "split_name"
        )
        for split in SPLITS
    }
    tables["test_truth"] = truth_df.join(units_df, list(SOURCE_UNIT_KEY)).select(
        UNIT, RUL
    )
    *split_dfs, truth_df = outputs.write_all(tables)

    join_keys = ["split_name", UNIT]
    lineage_df = units_df.join(
        truth_df.withColumn("split_name", F.lit("test")), join_keys, "left"
    )
    return lookup_join(
        union_with_source(dict(zip(SPLITS, split_dfs)), "split_name"),
        lineage_df,
        join_keys,
    ).select(
        *FILE_KEY,
        (F.col("row_id") - F.col("row_offset")).alias("line_no"),
        "source_unit",
        "row_id",
        *READING_COLUMNS,
        F.col(RUL).alias(TRUE_RUL),
    )


def rejected_telemetry_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid lines and their rejection reasons to ``quarantine`` so they can be fixed."""
    rejected_df = rejected(
        parse_telemetry(read_telemetry_lines(spark, data_dir)), LINE_SOURCE_COLUMNS
    )
    return Outputs(spark, output_dir).write("quarantine", rejected_df)


def delivery_intake_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each dataset's size, missing values, rejected lines and ground truth alignment."""
    parsed_df = parse_telemetry(read_telemetry_lines(spark, data_dir))
    report_df = deliveries.intake_report(
        parsed_df, read_dataset_lines(spark, data_dir, "rul")
    )
    return Outputs(spark, output_dir).write("intake_report", report_df)


def dead_channels_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag channels that are constant within each training file and across all files combined."""
    readings_df = accepted(
        parse_telemetry(read_dataset_lines(spark, data_dir, "train"))
    )
    return deliveries.find_constant_channels(readings_df)
