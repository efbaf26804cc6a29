"""Readers for the tables in a corpus directory, and the train/test split of its labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.sources.tables import read_table

FOLDS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table (doc_id, text, lang, source, n_chars)."""
    return read_table(spark, data_dir, "documents")


def held_out() -> Column:
    """Return whether a document is in the 20% test split. Null ids are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return F.zeroifnull(fold) == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding ``held_out`` documents."""
    return read_table(spark, data_dir, "labels").filter(~held_out())
