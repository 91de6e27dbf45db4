"""Archive files and topic messages: upserting corrections, truncating to a byte budget and encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions import json
from haulwatt.functions.clock import utc_midnight
from haulwatt.functions.columns import total
from haulwatt.operators.feeds import line_bytes
from haulwatt.operators.ledger import SHIPMENT_MESSAGE
from haulwatt.operators.rows import last_per, union_by_name
from haulwatt.operators.series import MergeableAggregate, Series

DEFAULT_BUDGET_BYTES = 23_500_000


def upsert_lines(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert typed lines into a table: the last line for each key replaces the entire existing row.

    Adds ``outcome``: ``inserted``, ``replaced`` or ``kept``.
    """
    is_incoming = F.col("line_id").isNotNull()
    outcome = (
        F.when(F.every(is_incoming), "inserted")
        .when(F.some(is_incoming), "replaced")
        .otherwise("kept")
    )
    versions = union_by_name([existing, incoming.select(*existing.columns, "line_id")])
    return last_per(versions, key, ["line_id"], outcome=outcome).select(
        *existing.columns, "outcome"
    )


def compute_budget_cutoffs(
    lines: DataFrame, budgets: Sequence[int] = (DEFAULT_BUDGET_BYTES,)
) -> DataFrame:
    """For each file and byte budget, count the leading lines that fit and find the ID of the last one.

    Files are ordered by time, so truncation shortens the time range equally for all vehicles. Only line
    sizes are shuffled, not the text.
    """
    sizes = lines.select("file_name", "line_id", line_bytes("line_text").alias("size"))
    with_offsets = Series(["file_name"], ["line_id"]).with_earlier(
        sizes, offset=MergeableAggregate(F.sum, F.col("size"))
    )
    within_budget = F.coalesce("offset", F.lit(0)) + F.col("size") <= F.col(
        "budget_bytes"
    )
    return (
        with_offsets.withColumn(
            "budget_bytes", F.explode(F.lit(sorted(set(budgets))).cast("array<bigint>"))
        )
        .groupBy("file_name", "budget_bytes")
        .agg(
            F.count_if(within_budget).alias("kept_lines"),
            total("size", within_budget).alias("kept_bytes"),
            F.count_if(~within_budget).alias("dropped_lines"),
            F.max(F.when(within_budget, F.col("line_id"))).alias("last_line_id"),
        )
    )


def truncate_to_cutoffs(lines: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the lines up to each cutoff, in order. Each output goes to a single task and is bounded by its budget."""
    output_key = ["file_name", "budget_bytes"]
    retained = lines.join(cutoffs, "file_name").filter(
        F.col("line_id") <= F.col("last_line_id")
    )
    return (
        retained.repartition(*output_key)
        .sortWithinPartitions(*output_key, "line_id")
        .select(*output_key, "line_text")
    )


def _envelope_columns(kind: str) -> list[Column]:
    """Build ``message_key``, ``kind``, ``record_id`` and ``event_at`` from the source table's columns for ``kind``."""
    record_id, event_at = {
        "telemetry": (F.col("event_id"), F.col("ts")),
        "rollup": (F.col("report_date").cast("string"), utc_midnight("report_date")),
        "shipment": (
            F.concat_ws(":", "dispatch_id", "change_seq"),
            F.col("changed_at"),
        ),
    }[kind]
    columns = {
        "message_key": F.col("vehicle_id"),
        "kind": F.lit(kind),
        "record_id": record_id,
        "event_at": event_at,
    }
    return [value.alias(name) for name, value in columns.items()]


def encode_rows(df: DataFrame, kind: str, *extra_columns: Column) -> DataFrame:
    """Encode every row, including duplicates, as a JSON message keyed by vehicle, and append ``extra_columns``."""
    payload = (
        df.withColumn("message_type", F.lit(SHIPMENT_MESSAGE))
        if kind == "shipment"
        else df
    )
    return payload.select(
        *_envelope_columns(kind),
        json.encode(*json.to_serializable_columns(payload.schema)).alias("body"),
        *extra_columns,
    )


def telemetry_messages(telemetry: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Encode each distinct ping as a JSON message keyed by vehicle. ``keep_copies`` defers deduplication to a later step."""
    return encode_rows(telemetry if keep_copies else telemetry.distinct(), "telemetry")


def rollup_messages(vehicle_days: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Encode daily snapshots as JSON messages. See :func:`telemetry_messages`."""
    return encode_rows(
        vehicle_days if keep_copies else vehicle_days.distinct(), "rollup"
    )


def shipment_messages(leg_changes: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Encode leg changes as JSON messages. See :func:`telemetry_messages`."""
    return encode_rows(
        leg_changes if keep_copies else leg_changes.distinct(), "shipment"
    )


def with_sequence_number(messages: DataFrame, keep_copies: bool = True) -> DataFrame:
    """Add a 1-based ``sequence_number`` per message key, in event-time order.

    Duplicates share a sequence number. If ``keep_copies`` is false, messages are deduplicated.
    """
    series = Series(["message_key"], ["event_at", "kind", "record_id"], has_copies=True)
    return (series.ranked if keep_copies else series.numbered)(
        messages, "sequence_number"
    )
