"""Export jobs: archive files for batch consumers and keyed messages for streaming consumers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.functions import json
from haulwatt.functions.clock import utc_midnight
from haulwatt.functions.columns import total
from haulwatt.functions.message import POD, TRUCK
from haulwatt.operators import archive, dialects, feeds, history, ledger
from haulwatt.operators.messages import last_messages, message_schema
from haulwatt.operators.rows import first_per, union_by_name
from haulwatt.plans.reporting import report
from haulwatt.plans.staging import write_drop
from haulwatt.sources import schemas
from haulwatt.sources.paths import Location
from haulwatt.sources.records import (
    filter_accepted,
    field,
    get_line_write_options,
    to_json_lines,
    with_fields,
    with_record,
)
from haulwatt.sources.tables import Table
from haulwatt.sources.topic import Topic
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

_log = logging.getLogger(__name__)

MAX_TEST_BATCH = 25


class _Output(NamedTuple):
    """Archive output definition: its stage, source table, time column to sort by and entity key column."""

    stage: str
    table: str
    time: str
    subject: str = "vehicle_id"


_OUTPUTS = {
    "daily_rollup": _Output("rollup", "vehicle_days", "report_date"),
    "truck_pings": _Output("pings", "telemetry", "ts"),
    "pod_pings": _Output("pings", "telemetry", "ts"),
    "shipments": _Output("pings", "legs", "dispatched_at"),
    "handoff": _Output("pings", "telemetry", "ts"),
    "weather_hourly": _Output("weather", "weather_hours", "observed_at", "region"),
}

# Stages to run for each ``stage`` option. Pings include weather because they are of little use without it.
_STAGES = {
    "all": ("rollup", "pings", "weather"),
    "rollup": ("rollup",),
    "pings": ("pings", "weather"),
    "weather": ("weather",),
}

# Message kinds published for each grain.
_GRAINS = {
    "all": ("telemetry", "shipment", "rollup"),
    "pings": ("telemetry", "shipment"),
    "daily": ("rollup",),
}


def _archive_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Return an output's rows sorted by time. Deduplication, where applied, shares the sort's shuffle."""
    df = warehouse[_OUTPUTS[name].table]
    if name == "handoff":
        df = last_messages(df, *schemas.TELEMETRY_SCHEMA)
    elif name in ("truck_pings", "pod_pings"):
        df = df.filter(
            F.col("vehicle_type") == (TRUCK if name == "truck_pings" else POD)
        )
    sort_columns = _OUTPUTS[name].time, df.columns[0]
    if name not in ("handoff", "shipments"):
        df = df.repartitionByRange(*sort_columns).distinct()
    return df.orderBy(*sort_columns)


def _write_output(
    warehouse: Warehouse, folder: Location, name: str, compression: str | None
) -> DataFrame:
    """Write one output sorted by time, then read it back to compute summary statistics."""
    output = _OUTPUTS[name]
    sorted_df = _archive_rows(warehouse, name)
    options = get_line_write_options(warehouse[output.table], compression)
    lines_df = Table(folder / name).publish(
        to_json_lines(sorted_df), file_format="text", **options
    )
    event_time = F.coalesce(
        json.try_parse_as(field(output.time), "timestamp"),
        utc_midnight(json.try_parse_as(field(output.time), "date")),
    )
    parsed_df = with_record(lines_df, "line_text", output.subject, output.time).select(
        field(output.subject).alias("subject"),
        event_time.alias("at"),
        feeds.line_bytes("line_text").alias("size"),
    )
    return parsed_df.select(
        F.lit(name).alias("output_name"),
        F.lit(output.stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.count_distinct("subject").alias("subject_count"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        total("size").alias("byte_count"),
    )


def rebuild_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str = "all",
    with_drop: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write the archive as time-ordered JSON lines, for one ``stage`` (rollup, pings or weather) or all stages.

    Each vehicle's state is saved to ``state_after_rollup`` after the rollup stage and to ``handoff`` after the
    pings stage. The live feed resumes from ``handoff``. Each stage overwrites only its own outputs.

    Outputs keep the source tables' column names. ``with_drop`` also writes the archive to ``drop`` in the
    source file format read by the load jobs and ``stage_manifest_tables``.

    Outputs of large tables are gzipped by default; ``compression`` (gzip or none) overrides this for all outputs.
    """
    if stage not in _STAGES:
        raise ValueError(f"stage must be one of {list(_STAGES)}, not {stage!r}")
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    rollup_state = Table(folder / "state_after_rollup")
    if stage == "pings" and not rollup_state.exists():
        _log.warning(
            "no rollup state in %s: run the rollup stage for the history to join up",
            folder.path,
        )
    names = [
        name for name, output in _OUTPUTS.items() if output.stage in _STAGES[stage]
    ]
    stats_dfs = run_concurrently(
        spark,
        (
            partial(_write_output, warehouse, folder, name, compression)
            for name in names
        ),
    )
    if "rollup" in _STAGES[stage]:
        value_columns = (
            name
            for name in schemas.VEHICLE_DAY_SCHEMA
            if name not in history.VEHICLE_DAY_KEY
        )
        rollup_state.publish(
            history.latest_snapshots(warehouse["vehicle_days"], *value_columns)
        )
    if with_drop:
        Table(folder / "drop").publish_files(
            partial(write_drop, warehouse, compression=compression)
        )
    return report(folder, f"{stage}_stage_report", union_by_name(stats_dfs)).drop(
        "byte_count"
    )


def export_dialect_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Export telemetry as JSON lines with OEM-specific field names, partitioned by vehicle type, and read it back.

    Large exports are gzipped by default; ``compression`` (gzip or none) overrides this.
    """
    warehouse = Warehouse(spark, data_dir)
    telemetry_df = warehouse["telemetry"]
    aliases_df = warehouse.lookups.dialects()
    options = get_line_write_options(telemetry_df, compression)
    exported_df = Table(
        resolve_output_folder(spark, out_dir) / "dialect_archive"
    ).publish(
        dialects.to_dialect_lines(telemetry_df, aliases_df),
        partition_by=["vehicle_type"],
        file_format="text",
        **options,
    )
    return dialects.describe_dialect_lines(exported_df, aliases_df)


def budget_archive_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budgets: Sequence[int] = (archive.DEFAULT_BUDGET_BYTES, 30_000),
) -> DataFrame:
    """Truncate each archive file to each byte budget, write ``budgeted_files`` and return the cutoff report."""
    folder = resolve_output_folder(spark, out_dir)
    lines_df = Warehouse(spark, data_dir)["archive_lines"]
    cutoffs_df = Table(folder / "budget_report").publish(
        archive.compute_budget_cutoffs(lines_df, budgets)
    )
    Table(folder / "budgeted_files").publish(
        archive.truncate_to_cutoffs(lines_df, cutoffs_df),
        partition_by=["file_name", "budget_bytes"],
        file_format="text",
    )
    return cutoffs_df


def ledger_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ledger to a change feed so that a new consumer can be bootstrapped from history."""
    return ledger.to_change_feed(Warehouse(spark, data_dir)["legs"])


def _build_outgoing_messages(
    warehouse: Warehouse, kind: str, families: Sequence[str]
) -> DataFrame:
    vehicle_type_filter = (
        F.col("vehicle_type").isin(*families) if families else F.lit(True)
    )
    if kind == "telemetry":
        return archive.telemetry_messages(
            warehouse["telemetry"].filter(vehicle_type_filter), keep_copies=True
        )
    if kind == "shipment":
        return archive.shipment_messages(
            warehouse["leg_changes"].filter(vehicle_type_filter), keep_copies=True
        )
    rollup_df = warehouse["vehicle_days"]
    if families:
        rollup_df = rollup_df.join(
            warehouse["vehicles"].filter(vehicle_type_filter), "vehicle_id", "left_semi"
        )
    return archive.rollup_messages(rollup_df, keep_copies=True)


def publish_keyed_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    families: Sequence[str] = (),
    grain: str = "all",
) -> DataFrame:
    """Publish pings, leg changes and daily rollups to the ``topic`` folder, keyed and ordered by vehicle.

    ``families`` filters by vehicle type, and ``grain`` is pings, daily or all. ``publish_report``
    compares the message counts on the topic with the expected counts.
    """
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {list(_GRAINS)}, not {grain!r}")
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    outgoing_dfs = [
        _build_outgoing_messages(warehouse, kind, families) for kind in _GRAINS[grain]
    ]
    topic = Topic(folder / "topic")
    sent_at = topic.send(
        archive.with_sequence_number(union_by_name(outgoing_dfs), keep_copies=False)
    )
    header_schema = {"kind": "string", "record_id": "string", "event_at": "timestamp"}
    published_df = topic.read(sent_at, header_schema)
    expected_df = union_by_name(
        df.select("kind", "message_key", "record_id").distinct() for df in outgoing_dfs
    )
    dfs_by_label = {"sent": published_df, "expected": expected_df}
    tagged_df = union_by_name(
        df.select("kind", F.lit(1).alias(label)) for label, df in dfs_by_label.items()
    )
    report(
        folder,
        "publish_report",
        tagged_df.groupBy("kind").agg(
            *(total(label).alias(label) for label in dfs_by_label)
        ),
    )
    return published_df.select(
        "message_key",
        F.col("sequence_number").alias("key_position"),
        *header_schema,
        "body",
    )


def hub_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vehicle_count: int = 5,
) -> DataFrame:
    """Publish the latest message for each of the first 1 to 25 vehicles and read it back to verify delivery."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    telemetry_df = warehouse["telemetry"]
    batch_size = min(max(vehicle_count, 1), MAX_TEST_BATCH)
    vehicle_ids_df = (
        telemetry_df.select("vehicle_id")
        .distinct()
        .orderBy("vehicle_id")
        .limit(batch_size)
    )
    selected_df = telemetry_df.join(
        F.broadcast(vehicle_ids_df), "vehicle_id", "left_semi"
    )
    sent_df = materialize(
        archive.telemetry_messages(
            last_messages(selected_df, *schemas.TELEMETRY_SCHEMA)
        )
    )

    topic = Topic(folder / "topic", retained=warehouse["hub_messages"])
    sent_at = topic.send(sent_df.withColumn("sequence_number", F.lit(1).cast("long")))
    parsed_df = with_record(
        topic.read(since=sent_at).select("body", "enqueued_at"), "body"
    )
    received_df = filter_accepted(
        with_fields(
            parsed_df,
            message_schema("soc_pct", "cumulative_distance_km"),
            required=["event_id"],
        )
    )

    expected_df = sent_df.select("message_key", F.col("record_id").alias("event_id"))
    report(
        folder,
        "delivery_report",
        feeds.reconcile(expected_df, received_df).groupBy("status").count(),
    )
    deduplicated_df = first_per(
        received_df, ["event_id"], ["enqueued_at"], received_count=F.count("*")
    )
    return (
        expected_df.join(deduplicated_df, "event_id", "left")
        .fillna({"received_count": 0})
        .select(
            "message_key",
            "event_id",
            "ts",
            "soc_pct",
            "cumulative_distance_km",
            "received_count",
        )
    )
