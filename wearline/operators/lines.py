"""Parse raw text lines into typed readings and ground-truth labels keyed by unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.parsing import is_blank, numeric_fields, parse_integer
from wearline.functions.sqltext import quoted
from wearline.operators.readings import nullify_non_finite, with_columns_computed_once
from wearline.operators.skew import Segments
from wearline.schema import CHANNELS, CYCLE, RUL, UNIT

ACCEPTED = "accepted"
REJECTED = "rejected"
BLANK = "blank"
_DIAGNOSTIC_COLUMNS = ("reason", "n_fields", "line_text")


def parse_telemetry(lines: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Parse the unit, cycle and channels from ``line_text`` by position, and add a ``status``.

    A line is rejected, with a ``reason``, if it has too many fields or its unit or cycle is not an
    integer. Missing or unparseable channels become null without rejecting the line. Also supports
    streaming DataFrames.
    """
    tokenised = with_columns_computed_once(
        lines, _fields=numeric_fields(F.col("line_text"))
    )
    keyed = with_columns_computed_once(
        tokenised,
        n_fields=F.size("_fields"),
        **{
            key: parse_integer(F.get("_fields", i))
            for i, key in enumerate((UNIT, CYCLE))
        },
    )
    typed = keyed.withColumn(
        "_values", F.col("_fields").try_cast("array<double>")
    ).selectExpr(
        "* EXCEPT (_fields, _values)",
        *(f"get(_values, {i}) AS {quoted(c)}" for i, c in enumerate(channels, start=2)),
    )
    reason = (
        F.when(F.col("n_fields") == 0, None)
        .when(F.col("n_fields") > 2 + len(channels), "surplus_fields")
        .when(F.col(UNIT).isNull(), "bad_unit")
        .when(F.col(CYCLE).isNull(), "bad_cycle")
    )
    status = (
        F.when(F.col("n_fields") == 0, BLANK)
        .when(reason.isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return with_columns_computed_once(
        nullify_non_finite(typed, channels), reason=reason, status=status
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed readings, without status or diagnostic columns."""
    return parsed.filter(F.col("status") == ACCEPTED).drop(
        "status", *_DIAGNOSTIC_COLUMNS
    )


def rejected(parsed: DataFrame, lineage_columns: Sequence[str]) -> DataFrame:
    """Return the lines to quarantine, with their lineage, reason, field count and raw text."""
    return parsed.filter(F.col("status") == REJECTED).select(
        *lineage_columns, *_DIAGNOSTIC_COLUMNS
    )


def line_counts(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """Build aggregates that count lines by status and null channel values in accepted lines."""
    status = F.col("status")
    n_nulls = F.expr(" + ".join(f"int({quoted(c)} IS NULL)" for c in channels))
    return [
        *(
            F.count_if(status == name).alias(f"n_{name}")
            for name in (BLANK, REJECTED, ACCEPTED)
        ),
        F.sum(F.when(status == ACCEPTED, n_nulls).otherwise(0)).alias("n_missing"),
    ]


def parse_truth(lines: DataFrame, file_column: str = "dataset") -> DataFrame:
    """Parse ground-truth files, where the i-th non-blank line holds the ``rul`` of unit i.

    An unparseable line gets a null ``rul`` but is still assigned a unit number.
    """
    non_blank = lines.filter(~is_blank(F.col("line_text")))
    labels = non_blank.select(
        file_column, "line_no", parse_integer(F.col("line_text")).alias(RUL)
    )
    numbered = Segments.of(labels, [file_column], ["line_no"]).running_sum(
        labels, {UNIT: F.lit(1)}
    )
    return numbered.select(file_column, UNIT, RUL)
