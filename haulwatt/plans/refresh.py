"""Scheduled job that refreshes the warehouse tables and dashboards."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from haulwatt.functions.clock import utc_date
from haulwatt.functions.columns import total
from haulwatt.functions.message import timeliness_flags
from haulwatt.operators import archive, dialects, history, ledger, vehicles
from haulwatt.operators.rows import union_by_name
from haulwatt.operators.staging import FACTS
from haulwatt.plans import dashboards
from haulwatt.plans.loads import write_changed_days
from haulwatt.plans.reporting import report
from haulwatt.sources import schemas
from haulwatt.sources.drop import packed_lines, read_lines
from haulwatt.sources.paths import Location
from haulwatt.sources.records import screened, with_reasons
from haulwatt.sources.tables import DailyTable, Table, TableGroup
from haulwatt.sources.warehouse import (
    PING_FILES,
    PING_SORT_COLUMNS,
    ROLLUP_FILE,
    SHIPMENT_FILE,
    Warehouse,
    open_ping_table,
)
from haulwatt.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

# Maps each dashboard to its gold table name and builder function.
_DASHBOARDS: dict[str, tuple[str, Callable[[Warehouse], DataFrame]]] = {
    "asset_health_dashboard": ("asset_health", dashboards.asset_health),
    "ops_dashboard": ("operations", dashboards.operations),
    "sustainability_dashboard": ("sustainability", dashboards.sustainability),
}


def gold_tables(folder: Location) -> TableGroup:
    """Return the asset health, operations and sustainability tables. Group reads always see a single refresh."""
    return TableGroup(
        folder / "gold_tables",
        *(Table(folder / table_name) for table_name, _ in _DASHBOARDS.values()),
    )


def _load_lines(given: Warehouse, drop_dir: str | None, *file_names: str) -> DataFrame:
    return (
        read_lines(given, drop_dir, *file_names)
        if drop_dir
        else packed_lines(given, *file_names)
    )


def _validate_required_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Add a rejection reason to rows with a null in any column that downstream jobs require."""
    return with_reasons(
        df,
        {
            f"null_{name}": F.col(name).isNull()
            for name in schemas.NON_NULL_COLUMNS[table_name]
        },
    )


def _refresh_vehicles(given: Warehouse, folder: Location) -> DataFrame:
    merged_df = vehicles.insert_new_vehicles(
        given["vehicles"], vehicles.parse_delivered_vehicles(given.lookups)
    )
    return Table(folder / "vehicles").publish(merged_df.select(*schemas.VEHICLE_SCHEMA))


def _refresh_telemetry(
    given: Warehouse, folder: Location, dropped: DataFrame
) -> DataFrame:
    """Merge file and hub pings into ``telemetry``. File pings use event time as arrival time for idempotency."""
    aliases_df = given.lookups.dialects()
    table = open_ping_table(folder / "telemetry")
    file_df = _validate_required_columns(
        dialects.parse_pings(dropped, "line_text", aliases_df), "telemetry"
    )
    hub_df = _validate_required_columns(
        dialects.parse_ping_bodies(given.bodies(), aliases_df), "telemetry"
    )
    future_timestamp_check = {"future": timeliness_flags("enqueued_at")["future"]}
    hub_df = with_reasons(hub_df, future_timestamp_check).withColumnRenamed(
        "body", "line_text"
    )
    with (
        screened(file_df, Table(folder / "ping_quarantine")) as valid_file_df,
        screened(hub_df, Table(folder / "hub_quarantine")) as valid_hub_df,
    ):
        incoming_df = dialects.union_ping_sources(
            valid_file_df, valid_hub_df, filed_at=F.col("ts")
        )
        is_incremental = (
            table.location == given.location / "telemetry" and table.is_split()
        )
        days = (
            table.days_affected_by(incoming_df, movable_key=["event_id"])
            if is_incremental
            else None
        )
        existing_df = table.read_days(days) if is_incremental else given["telemetry"]
        table.replace_days(
            dialects.merge_telemetry(existing_df, incoming_df).select(
                *schemas.TELEMETRY_SCHEMA
            ),
            days,
            PING_SORT_COLUMNS,
        )
    return table.read()


def _refresh_legs(given: Warehouse, folder: Location, dropped: DataFrame) -> DataFrame:
    parsed_df = _validate_required_columns(FACTS["legs"].parse(dropped), "legs")
    with screened(parsed_df, Table(folder / "shipment_quarantine")) as valid_df:
        merged_df = ledger.merge_changes(
            archive.upsert_lines(given["legs"], valid_df, ["dispatch_id"]),
            given["leg_changes"],
        )
        table = DailyTable(folder / "legs", utc_date("dispatched_at"))
        return write_changed_days(
            given, table, "legs", merged_df.select(*schemas.LEG_SCHEMA)
        )


def _refresh_history(
    given: Warehouse, folder: Location, dropped: DataFrame, telemetry_df: DataFrame
) -> DataFrame:
    parsed_df = _validate_required_columns(
        FACTS["vehicle_days"].parse(dropped), "vehicle_days"
    )
    with screened(parsed_df, Table(folder / "rollup_quarantine")) as valid_df:
        corrected_df = archive.upsert_lines(
            given["vehicle_days"], valid_df, history.VEHICLE_DAY_KEY
        ).drop("outcome")
        merged_df = history.merge_rollup(corrected_df, history.roll_up(telemetry_df))
        table = DailyTable(folder / "vehicle_days", F.col("report_date"))
        return write_changed_days(
            given, table, "vehicle_days", merged_df.select(*schemas.VEHICLE_DAY_SCHEMA)
        )


def _column_totals(dashboard: str, df: DataFrame, phase: str) -> DataFrame:
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    totals_df = df.agg(
        F.count("*").alias(f"rows_{phase}"),
        *(total(F.col(c).cast("double")).alias(c) for c in numeric_columns),
    )
    unpivoted_df = totals_df.unpivot(
        f"rows_{phase}", numeric_columns, "column_name", f"total_{phase}"
    )
    return unpivoted_df.withColumn("dashboard", F.lit(dashboard))


def refresh_lakehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Merge new vehicles, pings, legs and rollups into the existing tables, rebuild dashboards and report changes.

    Writes ``vehicles``, ``telemetry``, ``legs`` and ``vehicle_days``, with a quarantine table for each source. In
    addition to the rows that the individual load jobs reject, it quarantines rows with nulls in required columns and
    future-dated hub pings. The three gold tables are replaced only after all of them have been computed. The result,
    also saved as ``refresh_report``, has each dashboard's row count and column totals before and after the refresh.

    The ping, shipment and rollup files are read from ``drop_dir``, defaulting to the files bundled in the warehouse.
    Lookups, new vehicles and hub messages always come from the warehouse.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    # Read the tables up front to pin their versions, even if this run updates the warehouse in place.
    pinned_tables = {
        name: warehouse[name]
        for name in ("vehicles", "telemetry", "legs", "vehicle_days")
    }
    snapshot = Warehouse(spark, data_dir, **pinned_tables)
    loaders = {
        "vehicles": _refresh_vehicles,
        "telemetry": partial(
            _refresh_telemetry, dropped=_load_lines(snapshot, drop_dir, *PING_FILES)
        ),
        "legs": partial(
            _refresh_legs, dropped=_load_lines(snapshot, drop_dir, SHIPMENT_FILE)
        ),
    }
    tables = dict(
        zip(
            loaders,
            run_concurrently(
                spark,
                (partial(loader, snapshot, folder) for loader in loaders.values()),
            ),
        )
    )
    tables["vehicle_days"] = _refresh_history(
        snapshot,
        folder,
        _load_lines(snapshot, drop_dir, ROLLUP_FILE),
        tables["telemetry"],
    )
    refreshed_warehouse = Warehouse(spark, data_dir, **tables)

    def build_dashboard(dashboard: str, phase: str) -> DataFrame:
        return materialize(
            _DASHBOARDS[dashboard][1](
                snapshot if phase == "before" else refreshed_warehouse
            )
        )

    tasks = [
        (dashboard, phase) for dashboard in _DASHBOARDS for phase in ("before", "after")
    ]
    dashboard_dfs = dict(
        zip(
            tasks,
            run_concurrently(
                spark, (partial(build_dashboard, *task) for task in tasks)
            ),
        )
    )
    with gold_tables(folder).change():
        for dashboard, (table_name, _) in _DASHBOARDS.items():
            Table(folder / table_name).publish(dashboard_dfs[dashboard, "after"])
    totals_df = union_by_name(
        _column_totals(dashboard, df, phase)
        for (dashboard, phase), df in dashboard_dfs.items()
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("rows_before", "rows_after", "total_before", "total_after")
    )
    return report(
        folder,
        "refresh_report",
        totals_df.groupBy("dashboard", "column_name").agg(*agg_exprs),
    )
