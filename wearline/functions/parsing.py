"""Column expressions for parsing fields, integers and decimals from telemetry text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s and \d match only ASCII, as the file format requires.
_FIELD_PATTERN = r"\S+"
_INTEGER_PATTERN = r"\A\s*+([+-]?\d++)(?:\.0*+)?\s*+\z"
_NON_NUMERIC_CHAR_PATTERN = r"[^\d\s.eE+-]"

# The inverse character class, enumerated so Java matches it with one table lookup per character.
_NUMERIC_LINE_PATTERN = r"\A[0123456789.eE+\- \t\r]*\z"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return ~line.rlike(_FIELD_PATTERN)


def numeric_fields(line: Column) -> Column:
    """Split a line into fields, replacing characters that are invalid in a decimal with ``?``.

    Spark's cast would accept ``41.2f`` or ``0x1p3``. Masking invalid characters lets a plain cast
    validate each field. Most lines need no masking and use a simple split, which is several times
    faster than regex extraction.
    """
    space = F.lit(" ")
    normalized = F.replace(F.replace(line, F.lit("\t"), space), F.lit("\r"), space)
    split_fields = F.array_remove(F.split(normalized, " "), "")
    masked = F.regexp_replace(line, _NON_NUMERIC_CHAR_PATTERN, "?")
    masked_fields = F.regexp_extract_all(masked, F.lit(_FIELD_PATTERN), 0)
    return F.when(line.rlike(_NUMERIC_LINE_PATTERN), split_fields).otherwise(
        masked_fields
    )


def parse_integer(text: Column) -> Column:
    """Parse text like ``12``, ``+012`` or ``12.00`` as bigint; null if invalid or on overflow."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")
