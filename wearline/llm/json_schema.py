"""Validate VARIANT values against a common subset of JSON Schema using built-in Spark functions."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "properties",
    "required",
    "additionalProperties",
    "items",
}

# Maps each keyword to the JSON type it applies to and the comparison that detects a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
# Maps each JSON type to a regex matching the prefix of its ``schema_of_variant`` result.
_SPARK_TYPES = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
}


def canonical_json(text: Column) -> Column:
    """Normalize JSON by sorting keys recursively and removing whitespace and trailing zeros.

    Return null if the text is invalid JSON or has duplicate keys.
    """
    return F.to_json(F.try_parse_json(text))


def find_schema_violations(
    value: Column, schema: Mapping, path: Column | None = None
) -> Column:
    """Return an array with a ``path: keyword`` message for each schema violation in the VARIANT.

    Unsupported schema keywords raise ``ValueError`` instead of being silently ignored.
    """
    if (
        unsupported := schema.keys()
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    path = F.lit("$") if path is None else path
    direct_violations = [
        F.when(is_violated, F.concat(path, F.lit(suffix)))
        for suffix, is_violated in _keyword_checks(value, schema)
    ]
    violation_arrays = [
        F.array(*direct_violations).cast("array<string>"),
        *_within(value, schema, path),
    ]
    violations = F.array_compact(F.flatten(F.array_compact(F.array(*violation_arrays))))
    return F.when(value.isNotNull(), violations).otherwise(
        F.array().cast("array<string>")
    )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(_SPARK_TYPES[json_type])


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield (message suffix, violation condition) for each constraint on the value itself."""
    text = value.try_cast("string")
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~reduce(
            operator.or_, (_has_type(value, json_type) for json_type in allowed_types)
        )
    if "enum" in schema:
        choices = [
            canonical_json(F.lit(json.dumps(choice))) for choice in schema["enum"]
        ]
        yield ": enum", ~F.to_json(value).isin(*choices)
    if "pattern" in schema:
        yield ": pattern", _has_type(value, "string") & ~text.rlike(schema["pattern"])
    operands_by_type = {
        "number": value.try_cast("double"),
        "string": F.length(text),
        "array": F.size(_as_array(value)),
    }
    for keyword, (json_type, violates) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield f": {keyword}", _has_type(value, json_type) & violates(
                operands_by_type[json_type], schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f".{name}: required", ~F.map_contains_key(_as_map(value), name)


def _within(value: Column, schema: Mapping, path: Column) -> Iterator[Column]:
    """Yield violation arrays for nested properties and elements; null if the value has none."""
    properties = schema.get("properties", {})
    additional_properties = schema.get("additionalProperties", True)
    for name, subschema in properties.items():
        yield find_schema_violations(
            _as_map(value)[name], subschema, F.concat(path, F.lit(f".{name}"))
        )

    def validate_additional_property(name: Column) -> Column:
        property_path = F.concat(path, F.lit("."), name)
        if additional_properties is False:
            return F.array(F.concat(property_path, F.lit(": additionalProperties")))
        return find_schema_violations(
            _as_map(value)[name], additional_properties, property_path
        )

    def validate_element(element: Column, index: Column) -> Column:
        return find_schema_violations(
            element, schema["items"], F.format_string("%s[%d]", path, index)
        )

    if additional_properties is not True:
        declared_names = F.lit(list(properties)).cast("array<string>")
        yield F.flatten(
            F.transform(
                F.array_except(F.map_keys(_as_map(value)), declared_names),
                validate_additional_property,
            )
        )
    if "items" in schema:
        yield F.flatten(F.transform(_as_array(value), validate_element))
