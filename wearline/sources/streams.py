"""Streaming file sources that read landing directories for the ``wearline.streaming`` jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wearline.sources.tables import FEED_SCHEMA
from wearline.sources.text import (
    extract_dataset_name,
    extract_file_name,
    get_file_pattern,
)


def read_message_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream feed messages from Parquet, oldest file first and at most ``max_files`` per batch."""
    return (
        create_file_stream_reader(spark, max_files)
        .schema(FEED_SCHEMA)
        .parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession,
    input_dir: str,
    kind: str = "test",
    max_files: int | None = None,
) -> DataFrame:
    """Stream 'train' or 'test' text files as ``dataset``, ``file_path`` and ``line_text``.

    File lookup is recursive, so a dataset can span multiple files with the same name.
    """
    reader = create_file_stream_reader(spark, max_files)
    lines_df = reader.text(
        input_dir, lineSep="\n", pathGlobFilter=get_file_pattern(kind)
    )
    path = F.col("_metadata.file_path")
    return lines_df.select(
        extract_dataset_name(extract_file_name(path), kind).alias("dataset"),
        path.alias("file_path"),
        F.col("value").alias("line_text"),
    )


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the latest.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
