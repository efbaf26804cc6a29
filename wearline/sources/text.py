"""Readers and loaders for headerless telemetry and ground-truth text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.operators.lines import (
    ACCEPTED,
    accepted,
    parse_telemetry,
    parse_truth,
    rejected,
)
from wearline.operators.readings import union_with_source
from wearline.operators.skew import lookup_join
from wearline.runtime import materialize, create_local_df, materialize_as_parquet
from wearline.schema import CHANNELS
from wearline.sources.files import Folder
from wearline.sources.store import Outputs
from wearline.sources.tables import LINES_SCHEMA, has_table, read_table

SPLITS = ("train", "test")
LINE_SOURCE_COLUMNS = ("split_name", "dataset", "line_no")

# Dataset X consists of the files train_X.txt, test_X.txt and RUL_X.txt.
FILE_PREFIXES = {"train": "train_", "test": "test_", "rul": "RUL_"}


def get_file_pattern(kind: str) -> str:
    """Return the glob pattern for the 'train', 'test' or 'rul' files of all datasets."""
    return f"{FILE_PREFIXES[kind]}*.txt"


def extract_file_name(uri: Column) -> Column:
    """Extract the URL-decoded file name from a file URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def extract_dataset_name(file_name: Column, kind: str) -> Column:
    """Extract the dataset name from ``file_name``."""
    return F.regexp_extract(file_name, rf"^{FILE_PREFIXES[kind]}(.*)\.txt$", 1)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``file``, ``line_no`` and ``line_text``.

    Large files are read in parallel input splits. A line's number is its position in its split plus
    the line count of the file's preceding splits. Split boundaries depend on the executors
    currently available, so the files are scanned once and the result is materialized.
    """
    split_key = ["_path", "_split_start"]
    lines_df = materialize_as_parquet(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("_path").orderBy("_split_start")
    )
    offsets_df = (
        lines_df.groupBy(split_key)
        .agg(F.count("*").alias("n_lines"), F.max("_id").alias("last_id"))
        .select(
            *split_key,
            extract_file_name(F.col("_path")).alias("file"),
            (last_line_no - F.col("last_id")).alias("_offset"),
        )
    )
    joined_df = lookup_join(lines_df, materialize(offsets_df), split_key)
    return joined_df.selectExpr("file", "_id + _offset AS line_no", "line_text")


def read_telemetry(
    spark: SparkSession, path: str, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Parse telemetry files into valid readings: ``file``, ``line_no``, unit, cycle, channels."""
    return accepted(parse_telemetry(read_lines(spark, path), channels))


def read_truth(spark: SparkSession, path: str) -> DataFrame:
    """Read each unit's ``rul`` from ground-truth files, keyed by ``file`` and position."""
    return parse_truth(read_lines(spark, path), "file")


def read_dataset_lines(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    """Read the lines of all 'train', 'test' or 'rul' files, tagged with their ``dataset``.

    Uses the ``<kind>_lines`` table if it exists in ``input_dir``, and falls back to the text files.
    """
    directory = Folder(spark, input_dir)
    if has_table(spark, input_dir, f"{kind}_lines"):
        return read_table(spark, input_dir, f"{kind}_lines", LINES_SCHEMA)
    if directory.has_match(get_file_pattern(kind)):
        dataset = extract_dataset_name(F.col("file"), kind).alias("dataset")
        lines_df = read_lines(spark, directory / get_file_pattern(kind))
        return lines_df.select(dataset, "line_no", "line_text")
    if not directory.has_match("{*.txt,*_lines.parquet}"):
        raise FileNotFoundError(
            f"{input_dir} holds neither text files nor tables of lines"
        )
    return create_local_df(spark, [], LINES_SCHEMA)


def read_file_placeholders(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    """Return a blank line 0 per file read by ``read_dataset_lines``, to represent empty files."""
    has_lines_table = has_table(spark, input_dir, f"{kind}_lines")
    file_names = (
        [] if has_lines_table else Folder(spark, input_dir).glob(get_file_pattern(kind))
    )
    placeholders_df = create_local_df(
        spark, [(name, 0, "") for name in file_names], LINES_SCHEMA
    )
    return placeholders_df.withColumn(
        "dataset", extract_dataset_name(F.col("dataset"), kind)
    )


def read_telemetry_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all training and test files, tagged with their ``split_name``."""
    return union_with_source(
        {s: read_dataset_lines(spark, input_dir, s) for s in SPLITS}, "split_name"
    )


def load_telemetry(input_dir: str, outputs: Outputs) -> DataFrame:
    """Upsert the input files into ``telemetry`` and return all accepted readings in the table.

    Lines are parsed once and committed together regardless of ``status``, so a redelivered file,
    even an empty one, atomically replaces its accepted and rejected rows. Readings are partitioned
    by split and dataset. ``quarantine`` is then overwritten with the small set of rejected lines.
    """
    spark = outputs.spark
    file_key = ["split_name", "dataset"]
    placeholders_df = union_with_source(
        {s: read_file_placeholders(spark, input_dir, s) for s in SPLITS}, "split_name"
    )
    lines_df = read_telemetry_lines(spark, input_dir).unionByName(placeholders_df)
    if any(has_table(spark, input_dir, f"{split}_lines") for split in SPLITS):
        # Table rows can be in any order. Rebalance so that tasks don't each write to every dataset.
        lines_df = lines_df.hint("rebalance", *file_key)

    is_accepted = F.col("status") == ACCEPTED
    dataset = F.col("dataset")
    is_safe_name = dataset.rlike(r"\A[A-Za-z0-9][\w.-]{0,99}\z")
    partition_value = F.when(is_safe_name, dataset).otherwise(F.sha2(dataset, 256))
    table = outputs.table(
        "telemetry", key=file_key, partition_by=["split_name", "dataset_folder"]
    )
    table.merge(
        parse_telemetry(lines_df)
        .withColumn("line_text", F.when(~is_accepted, F.col("line_text")))
        .withColumn("dataset_folder", F.when(is_accepted, partition_value))
    )
    stored_df = table.read()
    outputs.write(
        "quarantine",
        rejected(stored_df.filter("dataset_folder IS NULL"), LINE_SOURCE_COLUMNS),
    )
    return accepted(stored_df).drop("dataset_folder")


def load_truth(input_dir: str, outputs: Outputs) -> DataFrame:
    """Upsert the ground-truth files into ``truth`` and return the full table.

    A redelivered file replaces its dataset's rows, or deletes them if it contains no values.
    """
    spark = outputs.spark
    table = outputs.table("truth")
    lines_df = read_dataset_lines(spark, input_dir, "rul")
    datasets_df = lines_df.unionByName(
        read_file_placeholders(spark, input_dir, "rul")
    ).select("dataset")
    updates_df = parse_truth(lines_df)
    unchanged_df = table.read(like=updates_df).join(
        datasets_df.distinct(), "dataset", "left_anti"
    )
    table.replace(updates_df.unionByName(unchanged_df))
    return table.read()
