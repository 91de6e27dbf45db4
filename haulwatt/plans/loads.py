"""Jobs that load fact files from a file drop into typed tables.

Jobs that accept ``drop_dir`` read their input from it, defaulting to the files bundled in the
warehouse. Merged tables are published under the warehouse's table names, so setting ``out_dir``
to ``data_dir`` updates the warehouse in place for all downstream jobs. The table is then partitioned by day,
and later merges overwrite only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.functions.clock import utc_date
from haulwatt.operators import archive, dialects, history, ledger, weather
from haulwatt.operators.rows import union_by_name
from haulwatt.operators.staging import FACTS
from haulwatt.sources import schemas
from haulwatt.sources.drop import read_lines
from haulwatt.sources.records import filter_accepted, screened
from haulwatt.sources.tables import DailyTable, Table
from haulwatt.sources.warehouse import (
    PING_FILES,
    PING_SORT_COLUMNS,
    POD_PING_FILE,
    ROLLUP_FILE,
    SHIPMENT_FILE,
    WEATHER_FILE,
    Warehouse,
    open_ping_table,
)
from haulwatt.sources.workspace import materialize, resolve_output_folder


def _merge_into(
    warehouse: Warehouse,
    table: DailyTable,
    table_name: str,
    changed_days: Callable[[], set[date]],
    merge: Callable[[DataFrame], DataFrame],
    **defaults: Column,
) -> DataFrame:
    """Apply ``merge`` to the warehouse table ``table_name``, write the result to ``table`` and return all rows.

    For an in-place update of a table partitioned by day, only the ``changed_days`` are merged and written.
    Rows from the other partitions are returned with the ``defaults`` columns added.
    """
    if table.location != warehouse.location / table_name:
        return table.publish(merge(warehouse[table_name]))
    if not table.is_split():
        table.replace_days(merge(warehouse[table_name]))
        return table.read()
    days = changed_days()
    columns = schemas.TABLE_SCHEMAS[table_name]
    table.replace_days(merge(table.read_days(days).select(*columns)), days)
    return union_by_name(
        [
            table.read_days(days),
            table.read_days(table.days() - days).select(*columns).withColumns(defaults),
        ]
    )


def write_changed_days(
    warehouse: Warehouse, table: DailyTable, table_name: str, df: DataFrame
) -> DataFrame:
    """Overwrite ``table`` with ``df``, skipping unchanged day partitions when updating ``table_name`` in place.

    Use this when the changed days are known only after the merge, e.g. with running totals that span days.
    """
    if table.location != warehouse.location / table_name:
        return table.publish(df)
    df = materialize(df)
    before_df = warehouse[table_name]
    if table.is_split():
        after_df = df.select(*before_df.columns)
        days = table.days_affected_by(
            after_df.subtract(before_df).union(before_df.subtract(after_df))
        )
        table.replace_days(df.filter(table.day.isin(list(days))), days)
    else:
        table.replace_days(df)
    return df


def conform_archive_telemetry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
    ping_files: Sequence[str] = PING_FILES,
) -> DataFrame:
    """Load the truck and pod files, in any OEM dialect or the legacy format, into one typed table.

    Inserts the first line of each new event into ``conformed_pings`` and rejected lines into ``ping_quarantine``.
    Rows from earlier drops are preserved. ``ping_files`` are paths relative to the drop, as listed in a manifest.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    lines_df = read_lines(warehouse, drop_dir, *ping_files)
    parsed_df = dialects.parse_pings(
        lines_df, "line_text", warehouse.lookups.dialects()
    )
    conformed_table = open_ping_table(folder / "conformed_pings")
    with screened(
        dialects.deduplicate_lines(parsed_df), Table(folder / "ping_quarantine")
    ) as valid_df:
        conformed_table.insert_new(valid_df, ["event_id"])
    return conformed_table.read().select(
        "event_id",
        "vehicle_id",
        "vehicle_type",
        "oem",
        "known_oem",
        "ts",
        "trigger_type",
        "ingested_by",
        "soc_pct",
        "speed_kmh",
        "oem_energy_kwh",
        "latitude",
        "longitude",
        "battery_temp_c",
        "ambient_temp_c",
        "cargo_weight_kg",
        "is_charging",
        "charge_power_kw",
        "charge_session_id",
        "cumulative_energy_kwh",
        "cumulative_distance_km",
        "state_of_health_pct",
        "route_id",
        "shipment_id",
        "customer_id",
        "driver_id",
        F.array_join("alerts", ",").alias("alert_codes"),
    )


def flatten_pod_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pods' nested perception, planning and safety records into a typed table."""
    parsed_df = dialects.parse_pod_lines(
        Warehouse(spark, data_dir).lines(POD_PING_FILE)
    )
    return dialects.flatten_pod_records(
        filter_accepted(dialects.deduplicate_lines(parsed_df))
    )


def unify_telemetry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge and deduplicate existing telemetry, the new archive drop and all hub messages into ``telemetry``.

    The first merge into a warehouse writes the whole table. Later merges overwrite only the day partitions
    affected by incoming messages; ``loaded_from`` and ``copy_count`` reflect each partition's latest merge.
    """
    warehouse = Warehouse(spark, data_dir)
    table = open_ping_table(resolve_output_folder(spark, out_dir) / "telemetry")
    incoming_df = dialects.parse_incoming_pings(
        warehouse.lines(*PING_FILES), warehouse.bodies(), warehouse.lookups.dialects()
    )
    incoming_df = materialize(incoming_df)
    if table.location == warehouse.location / "telemetry" and table.exists():
        days = table.days_affected_by(incoming_df, movable_key=["event_id"])
        table.replace_days(
            dialects.merge_telemetry(table.read_days(days), incoming_df),
            days,
            PING_SORT_COLUMNS,
        )
    else:
        table.replace_days(
            dialects.merge_telemetry(warehouse["telemetry"], incoming_df),
            local_order=PING_SORT_COLUMNS,
        )
    return table.read().select(
        "event_id",
        "vehicle_id",
        "vehicle_type",
        "ts",
        "ingested_by",
        "soc_pct",
        "cumulative_energy_kwh",
        "cumulative_distance_km",
        "loaded_from",
        "copy_count",
    )


def load_shipment_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Upsert the shipment file into the ledger and write ``legs`` in dispatch order."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    parsed_df = FACTS["legs"].parse(read_lines(warehouse, drop_dir, SHIPMENT_FILE))
    loaded_from = F.when(F.col("outcome") == "kept", "stored").otherwise("file")
    with screened(parsed_df, Table(folder / "shipment_quarantine")) as valid_df:
        merged_df = archive.upsert_lines(warehouse["legs"], valid_df, ["dispatch_id"])
        legs_df = materialize(
            merged_df.select(*schemas.LEG_SCHEMA, loaded_from.alias("loaded_from"))
        )
    return Table(folder / "legs").publish(
        ledger.with_ledger_position(legs_df).orderBy("ledger_position")
    )


def merge_leg_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a batch of leg changes, possibly out of order or duplicated, into the ledger and write ``legs``."""
    warehouse = Warehouse(spark, data_dir)
    table = DailyTable(
        resolve_output_folder(spark, out_dir) / "legs", utc_date("dispatched_at")
    )
    changes_df = warehouse["leg_changes"]
    return _merge_into(
        warehouse,
        table,
        "legs",
        changed_days=lambda: table.days_affected_by(
            changes_df, movable_key=["dispatch_id"]
        ),
        merge=lambda existing_df: ledger.merge_changes(existing_df, changes_df),
        outcome=F.lit("untouched"),
    )


def load_rollup_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Upsert late-arriving and corrected rows from the daily rollup file into the ``vehicle_days`` history."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    parsed_df = FACTS["vehicle_days"].parse(
        read_lines(warehouse, drop_dir, ROLLUP_FILE)
    )
    table = DailyTable(folder / "vehicle_days", F.col("report_date"))
    with screened(parsed_df, Table(folder / "rollup_quarantine")) as valid_df:
        return _merge_into(
            warehouse,
            table,
            "vehicle_days",
            changed_days=lambda: table.days_affected_by(valid_df),
            merge=lambda existing_df: archive.upsert_lines(
                existing_df, valid_df, history.VEHICLE_DAY_KEY
            ),
            outcome=F.lit("kept"),
        ).drop("ingested_by")


def build_daily_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate pings to one snapshot per vehicle and day and merge them into the ``vehicle_days`` history."""
    warehouse = Warehouse(spark, data_dir)
    table = DailyTable(
        resolve_output_folder(spark, out_dir) / "vehicle_days", F.col("report_date")
    )
    merged_df = history.merge_rollup(
        warehouse["vehicle_days"], history.roll_up(warehouse["telemetry"])
    )
    rollup_df = history.with_full_cycles(merged_df, warehouse["vehicles"])
    return write_changed_days(warehouse, table, "vehicle_days", rollup_df).select(
        *history.VEHICLE_DAY_KEY,
        *history.END_OF_DAY_COLUMNS,
        "full_cycle_equivalents",
        "charge_sessions_total",
        "fast_charge_sessions_total",
        "loaded_from",
    )


def load_weather_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Upsert the weather feed into ``weather_hours``, adding road condition, resistance and temperature anomaly."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    parsed_df = FACTS["weather_hours"].parse(
        read_lines(warehouse, drop_dir, WEATHER_FILE)
    )
    with screened(parsed_df, Table(folder / "weather_quarantine")) as valid_df:
        merged_df = archive.upsert_lines(
            warehouse["weather_hours"], valid_df, FACTS["weather_hours"].key
        ).drop("outcome")
        enriched_df = weather.enrich_hours(
            merged_df, warehouse.lookups.keyed("weather_conditions")
        )
        published_df = Table(folder / "weather_hours").publish(enriched_df)
    return published_df.drop(
        "hour_of_day", "wind_speed_ms", "precipitation_mm", "ingested_by"
    )
