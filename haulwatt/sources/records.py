"""Parse JSON text into typed, validated rows, and serialize rows back to JSON."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions import json
from haulwatt.functions.columns import evaluate_once, true_condition_names
from haulwatt.sources.schemas import Schema
from haulwatt.sources.tables import Table

RECORD_COLUMN = "record"
REASONS_COLUMN = "reasons"

# Output up to this many lines (about 20 MB) stays uncompressed. Gzip is not splittable, so compressed files are capped.
_MAX_UNCOMPRESSED_LINES = 25_000
_LINES_PER_COMPRESSED_FILE = 100_000


def with_record(df: DataFrame, json_column: str, *keys: str) -> DataFrame:
    """Parse ``keys`` (default: all fields) from ``json_column`` into ``record``; null if it is not a JSON object."""
    return df.withColumn(
        RECORD_COLUMN, evaluate_once(json.parse_record(json_column, keys))
    )


def field(key: Column | str) -> Column:
    """Return the string value for ``key`` in ``record``. The key must match exactly and may be a column."""
    return F.col(RECORD_COLUMN)[key]


def cast_record_fields(record: Column, schema: Schema) -> dict[str, Column]:
    """Cast a parsed record's fields to the schema's types, matching by name."""
    return {
        name: _cast_json_value(record[name], data_type)
        for name, data_type in schema.items()
    }


def _cast_json_value(raw_value: Column, data_type: str | Schema) -> Column:
    if isinstance(data_type, str):
        return json.try_parse_as(raw_value, data_type)

    def to_struct(members: Column) -> Column:
        struct_fields = (
            value.alias(name)
            for name, value in cast_record_fields(members, data_type).items()
        )
        return F.when(members.isNotNull(), F.struct(*struct_fields))

    return F.get(F.transform(F.array(json.members(raw_value)), to_struct), 0)


def with_fields(
    parsed_df: DataFrame,
    schema: Schema,
    required: Sequence[str],
    sources: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace ``record`` with the schema's columns and a ``reasons`` array, which is empty for valid rows.

    ``sources`` provides expressions for columns that do not come from the field of the same name.
    """
    columns = {**cast_record_fields(F.col(RECORD_COLUMN), schema), **(sources or {})}
    # Use a generator as an optimizer barrier, so the casts are neither duplicated into filters nor analyzed further.
    typed_df = parsed_df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
    failure_conditions = {}
    for name in required:
        if schema[name] == "string":
            failure_conditions[f"missing_{name}"] = json.first_non_empty(
                F.col(name)
            ).isNull()
        else:
            failure_conditions[f"invalid_{name}"] = F.col(name).isNull()
    reasons = F.when(
        F.col(RECORD_COLUMN).isNull(), F.lit(["not_a_json_object"])
    ).otherwise(true_condition_names(failure_conditions))
    return typed_df.withColumn(REASONS_COLUMN, reasons).drop(RECORD_COLUMN)


def parse_lines(
    lines: DataFrame,
    schema: Schema,
    required: Sequence[str],
    keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse JSON lines, adding the schema's columns and ``reasons``. ``keys`` overrides the JSON key per column."""
    keys = keys or {}
    parsed_df = with_record(
        lines, "line_text", *(keys.get(name, name) for name in schema)
    )
    return with_fields(
        parsed_df,
        schema,
        required,
        {
            name: _cast_json_value(field(key), schema[name])
            for name, key in keys.items()
        },
    )


def with_reasons(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    """Set ``reasons`` to the names of the matching failure conditions. Already rejected rows are unchanged."""
    return df.withColumn(
        REASONS_COLUMN,
        F.when(
            F.size(REASONS_COLUMN) == 0, true_condition_names(failure_conditions)
        ).otherwise(F.col(REASONS_COLUMN)),
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reasons, dropping the ``reasons`` column."""
    return df.filter(F.size(REASONS_COLUMN) == 0).drop(REASONS_COLUMN)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with at least one rejection reason."""
    return df.filter(F.size(REASONS_COLUMN) > 0)


def clear_accepted_line_text(lines: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on accepted lines, since it can be much larger than the extracted fields."""
    return lines.withColumn(
        "line_text", F.when(F.size(REASONS_COLUMN) > 0, F.col("line_text"))
    )


@contextmanager
def screened(lines: DataFrame, quarantine: Table) -> Iterator[DataFrame]:
    """Quarantine rejected lines and yield the accepted ones, caching the input so each line is parsed once."""
    parsed_df = clear_accepted_line_text(lines).persist()
    try:
        quarantine.publish_part(filter_rejected(parsed_df))
        yield filter_accepted(parsed_df).drop("line_text")
    finally:
        parsed_df.unpersist()


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to ``line_text`` as compact JSON with explicit nulls and UTC timestamps."""
    return df.select(
        json.encode(*json.to_serializable_columns(df.schema)).alias("line_text")
    )


def get_line_write_options(
    source_df: DataFrame, compression: str | None = None
) -> dict[str, str | int]:
    """Return writer options for line output. ``compression`` is gzip or none; large outputs default to gzip."""
    if compression not in (None, "gzip", "none"):
        raise ValueError(f"compression must be gzip or none, not {compression!r}")
    if compression == "gzip" or (
        compression is None and source_df.count() > _MAX_UNCOMPRESSED_LINES
    ):
        return {"compression": "gzip", "maxRecordsPerFile": _LINES_PER_COMPRESSED_FILE}
    return {"compression": "none"}


def from_json_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Deserialize lines produced by :func:`to_json_lines` into the schema's columns."""
    return parse_lines(
        lines.select("line_text"), schema, required=list(schema)[:1]
    ).select(*schema)
