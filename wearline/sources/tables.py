"""Readers for a fleet's input tables, each a Parquet file or directory called ``<name>.parquet``.

A job's output directory can also be used as input if it contains tables with the same names.
"""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.readings import nullify_non_finite
from wearline.schema import RUL, UNIT, build_reading_ddl
from wearline.sources.files import Folder
from wearline.sources.store import VersionedTable

READINGS_SCHEMA = f"row_id bigint, {build_reading_ddl()}"
TRUTH_SCHEMA = f"{UNIT} bigint, {RUL} bigint"
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, measured_at timestamp_ntz, {build_reading_ddl()}"
LINES_SCHEMA = "dataset string, line_no bigint, line_text string"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``data_dir``."""
    directory = Folder(spark, data_dir)
    return (
        directory.has(f"{name}.parquet")
        or VersionedTable(spark, directory / name).exists()
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table as stored. Passing ``schema`` avoids a schema inference job."""
    directory = Folder(spark, data_dir)
    if (
        not directory.has(f"{name}.parquet")
        and (table := VersionedTable(spark, directory / name)).exists()
    ):
        return table.read()
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(directory / f"{name}.parquet")


def read_train_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``train_readings``: run-to-failure unit histories."""
    return nullify_non_finite(
        read_table(spark, data_dir, "train_readings", READINGS_SCHEMA)
    )


def read_train_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``train_updates``: an incremental load of new units, new cycles and corrections."""
    return nullify_non_finite(
        read_table(spark, data_dir, "train_updates", READINGS_SCHEMA)
    )


def read_test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``test_readings``: unit histories truncated before failure."""
    return nullify_non_finite(
        read_table(spark, data_dir, "test_readings", READINGS_SCHEMA)
    )


def read_test_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``test_truth``: each test unit's ground-truth RUL, in cycles after its last reading."""
    return read_table(spark, data_dir, "test_truth", TRUTH_SCHEMA)


def read_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``live_feed``: raw messages from in-service units."""
    return read_table(spark, data_dir, "live_feed", FEED_SCHEMA)
