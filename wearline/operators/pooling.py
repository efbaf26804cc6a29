"""Renumber units and lines so that datasets, each numbered from 1, can be merged into one fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.skew import Segments
from wearline.runtime import materialize
from wearline.schema import UNIT

FILE_KEY = ("split_name", "dataset")
SOURCE_UNIT_KEY = (*FILE_KEY, "source_unit")


def assign_unit_numbers(sources: DataFrame) -> DataFrame:
    """Assign each distinct ``SOURCE_UNIT_KEY`` a ``unit_number`` that is unique within its split.

    Units are numbered sequentially by dataset and source unit. If there is only one dataset, its
    original numbers are preserved.
    """
    units = materialize(sources.select(*SOURCE_UNIT_KEY).distinct())
    if not units.selectExpr("min(dataset) < max(dataset)").first()[0]:
        return units.withColumn(UNIT, F.col("source_unit"))
    return Segments.of(units, SOURCE_UNIT_KEY[:1], SOURCE_UNIT_KEY[1:]).running_sum(
        units, {UNIT: F.lit(1)}
    )


def row_offsets(lines: DataFrame) -> DataFrame:
    """Compute a ``row_offset`` per ``FILE_KEY`` that shifts ``line_no`` past earlier datasets."""
    first_line = F.min("line_no")
    last_line = F.max("line_no")
    files = materialize(
        lines.groupBy(*FILE_KEY).agg(
            (last_line - first_line + 1).alias("n"), last_line.alias("last")
        )
    )
    end_offsets = Segments.of(files, FILE_KEY[:1], FILE_KEY[1:]).running_sum(
        files, {"end": F.col("n")}
    )
    return end_offsets.select(
        *FILE_KEY, (F.col("end") - F.col("last")).alias("row_offset")
    )
