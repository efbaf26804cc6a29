"""Helpers for building Spark SQL expression strings.

Expressions that repeat for every channel are written as SQL, because one parsed string is much
cheaper to send to the JVM than a tree of ``Column`` calls.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def string_array_literal(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL ``array<string>`` literal."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    literals = ", ".join(f"'{value}'" for value in escaped)
    return f"cast(array({literals}) AS array<string>)"
