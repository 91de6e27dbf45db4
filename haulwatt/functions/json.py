"""Strict JSON parsing, lenient type conversion and compact serialization.

Every field is first read as a string and then cast, so a value of the wrong type nulls only
its own column. Nested objects and arrays remain JSON strings and are parsed on demand.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from haulwatt.functions.clock import format_iso_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"
_INTEGER_PATTERN = r"^\s*[-+]?\d+(?=(\.0*)?\s*\z)"

# The pattern that a string must match to be cast to each type.
_TYPE_PATTERNS = {
    "boolean": r"^(true|false)\z",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "date": r"^\d{4}-\d\d-\d\d\z",
    "timestamp": r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[-+]\d\d:?\d\d)?\z",
}


def _parse_single_value(text: Column | str, value_type: str) -> Column:
    """Parse a string that must contain exactly one JSON value.

    ``from_json`` stops after the first value and ignores the rest, so it would accept concatenated
    records. Wrapping the input in an array with a final sentinel makes trailing content a syntax error.
    """
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(",null]")),
        f"array<{value_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(
        F.get(F.filter(F.array(values), lambda parsed: F.size(parsed) == 2), 0), 0
    )


def parse_record(text: Column | str, keys: Sequence[str] = ()) -> Column:
    """Parse untrusted text into string fields, returning null unless it is exactly one JSON object.

    With ``keys``, the result is a struct and all other fields are skipped. Otherwise it is a map,
    which also supports keys that differ only by case or contain dots and spaces.
    """
    fields_ddl = ",".join(f"{key}:string" for key in keys)
    return _parse_single_value(
        text, f"struct<{fields_ddl}>" if keys else "map<string,string>"
    )


def parse_list(text: Column | str) -> Column:
    """Parse untrusted text into an array of strings, returning null unless it is exactly one JSON array."""
    return _parse_single_value(text, "array<string>")


def members(nested_json: Column | str) -> Column:
    """Parse a nested JSON value into a map of strings, returning null unless it is an object."""
    return F.from_json(nested_json, "map<string,string>", _STRICT_JSON_OPTIONS)


def elements(nested_json: Column | str) -> Column:
    """Parse a nested JSON value into an array of strings, returning null unless it is an array."""
    return F.from_json(nested_json, "array<string>", _STRICT_JSON_OPTIONS)


def first_non_empty(*columns: Column) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*(F.when(column != "", column) for column in columns))


def try_parse_as(text: Column, type_name: str) -> Column:
    """Cast a string field to the given type, returning null if it is invalid.

    Quoted numbers are accepted. Timestamps are ISO 8601 and default to UTC without an offset. The
    patterns reject values that a plain cast would accept, such as "NaN", "yes" or a bare year.
    """
    if type_name == "string":
        return text
    if type_name == "array<string>":
        return elements(text)
    validated = F.regexp_extract(text, _TYPE_PATTERNS[type_name.partition("(")[0]], 0)
    if type_name == "timestamp":
        with_seconds = F.regexp_replace(validated, r"^(.{16})(?!:)", "$1:00")
        validated = F.regexp_replace(with_seconds, r"^(.{19}[.\d]*)\z", "$1Z")
    return validated.try_cast(type_name)


def to_serializable_columns(fields: Iterable[StructField]) -> list[Column]:
    """Return a column for each field, with timestamps formatted as ISO 8601 strings in UTC."""
    return [
        (
            format_iso_timestamp(field.name).alias(field.name)
            if isinstance(field.dataType, TimestampType)
            else F.col(field.name)
        )
        for field in fields
    ]


def encode(*columns: Column | str) -> Column:
    """Serialize columns as a compact JSON object with explicit nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def merge_objects(*columns: str) -> Column:
    """Merge compact JSON objects into one. Their keys must be disjoint."""
    contents = (
        F.when(F.col(name) != "{}", F.substring(name, 2, F.length(name) - 2))
        for name in columns
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *contents), F.lit("}"))
