"""Vehicle history: one cumulative snapshot per vehicle and day.

After deduplication a vehicle has at most one row per day, so windows partitioned by vehicle are safe from skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulwatt.functions.clock import utc_date
from haulwatt.functions.columns import as_column, is_true
from haulwatt.functions.energy import effective_capacity_kwh, is_fast, payload_kg
from haulwatt.functions.message import ROLLUP_FEED
from haulwatt.operators.messages import (
    MESSAGE_ORDER,
    RAW_BY_VEHICLE,
    select_message_columns,
)
from haulwatt.operators.rows import last_per, union_by_name
from haulwatt.operators.vehicles import with_battery_specs
from haulwatt.sources.schemas import VEHICLE_DAY_SCHEMA

VEHICLE_DAY_KEY = ["vehicle_id", "report_date"]

# Snapshot columns taken from the last message of each day.
END_OF_DAY_COLUMNS = (
    "end_of_day_soc_pct",
    "state_of_health_pct",
    "cumulative_energy_kwh",
    "cumulative_distance_km",
)

# Maps each daily metric to the cumulative counter it is derived from.
_COUNTERS = {
    "distance_km": "cumulative_distance_km",
    "energy_kwh": "cumulative_energy_kwh",
    "charge_sessions": "charge_sessions_total",
    "fast_charge_sessions": "fast_charge_sessions_total",
}


def vehicle_date_window() -> WindowSpec:
    """Return a window partitioned by vehicle and ordered by report date."""
    return Window.partitionBy("vehicle_id").orderBy("report_date")


def daily_delta(value: Column | str) -> Column:
    """Return the change in a value since the vehicle's previous snapshot, or null for its first snapshot."""
    return as_column(value) - F.lag(value).over(vehicle_date_window())


def distinct_snapshots(vehicle_days: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per vehicle and day, keeping the given columns. Assumes duplicates are exact copies."""
    return vehicle_days.select(*VEHICLE_DAY_KEY, *columns).distinct()


def latest_snapshots(vehicle_days: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot for each vehicle, with the given columns."""
    return last_per(
        vehicle_days.select(*VEHICLE_DAY_KEY, *columns), ["vehicle_id"], ["report_date"]
    )


def rollup_candidates(telemetry: DataFrame) -> DataFrame:
    """Select messages for the daily rollup, using history column names. Excludes legacy messages, which lack an odometer."""
    with_odometer = telemetry.filter(F.col("cumulative_distance_km").isNotNull())
    return with_odometer.withColumnRenamed("soc_pct", "end_of_day_soc_pct").withColumn(
        "report_date", utc_date("ts")
    )


def roll_up(telemetry: DataFrame) -> DataFrame:
    """Aggregate end-of-day readings and the number of ``sessions`` and ``fast_sessions`` started per vehicle and day."""
    columns = (
        "report_date",
        *END_OF_DAY_COLUMNS,
        "charge_session_id",
        "charge_power_kw",
    )
    paired = RAW_BY_VEHICLE.with_previous(
        select_message_columns(rollup_candidates(telemetry), *columns),
        "charge_session_id",
    )
    session_id = F.col("charge_session_id")
    is_session_start = session_id.isNotNull() & ~session_id.eqNullSafe(
        F.col("previous.charge_session_id")
    )
    session_counts = {
        "sessions": F.count_if(is_session_start),
        "fast_sessions": F.count_if(is_session_start & is_fast("charge_power_kw")),
    }
    return last_per(paired, VEHICLE_DAY_KEY, MESSAGE_ORDER, **session_counts).select(
        *VEHICLE_DAY_KEY, *END_OF_DAY_COLUMNS, *session_counts
    )


def merge_rollup(vehicle_days: DataFrame, rollup: DataFrame) -> DataFrame:
    """Upsert daily snapshots from :func:`roll_up` into the history, adding ``loaded_from``.

    Session totals continue from the last stored snapshot before the vehicle's first derived one, so
    the merge is idempotent.
    """
    derived = rollup.withColumns(
        {"ingested_by": F.lit(ROLLUP_FEED), "loaded_from": F.lit("pings")}
    )
    snapshots = union_by_name(
        [vehicle_days.distinct().withColumn("loaded_from", F.lit("stored")), derived]
    )
    is_derived = F.col("loaded_from") == "pings"

    def cumulative_sessions(counter: str, daily_count: str) -> Column:
        baseline = F.last(
            F.when(F.col("_is_before_pings"), F.col(counter)), ignorenulls=True
        ).over(vehicle_date_window())
        running_total = F.coalesce(baseline, F.lit(0)) + F.sum(daily_count).over(
            vehicle_date_window()
        )
        return F.when(is_derived, running_total).otherwise(F.col(counter))

    with_totals = snapshots.withColumn(
        "_is_before_pings", ~F.max(is_derived).over(vehicle_date_window())
    ).withColumns(
        {
            "charge_sessions_total": cumulative_sessions(
                "charge_sessions_total", "sessions"
            ),
            "fast_charge_sessions_total": cumulative_sessions(
                "fast_charge_sessions_total", "fast_sessions"
            ),
        }
    )
    return last_per(
        with_totals.select(*VEHICLE_DAY_SCHEMA, "loaded_from"),
        VEHICLE_DAY_KEY,
        [is_derived],
    )


def full_cycles() -> Column:
    """Return equivalent full cycles: lifetime energy divided by the battery's nameplate capacity."""
    return F.try_divide("cumulative_energy_kwh", "battery_capacity_kwh")


def with_full_cycles(snapshots: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``full_cycle_equivalents``, which is null if the vehicle is missing from ``vehicles``."""
    with_capacity = snapshots.join(
        vehicles.select("vehicle_id", "battery_capacity_kwh"), "vehicle_id", "left"
    )
    return with_capacity.select(
        *snapshots.columns, full_cycles().alias("full_cycle_equivalents")
    )


def increments(vehicle_days: DataFrame) -> DataFrame:
    """Compute deltas between consecutive snapshots. A counter that decreased yields null instead of a negative delta."""
    deltas = distinct_snapshots(
        vehicle_days, "state_of_health_pct", *_COUNTERS.values()
    ).select(
        *VEHICLE_DAY_KEY,
        daily_delta(F.unix_date("report_date")).alias("days_covered"),
        *(daily_delta(counter).alias(name) for name, counter in _COUNTERS.items()),
        daily_delta(-F.col("state_of_health_pct")).alias("soh_loss"),
    )
    return deltas.withColumns(
        {
            **{name: F.when(F.col(name) >= 0, F.col(name)) for name in _COUNTERS},
            "counter_fell": is_true(F.least(*_COUNTERS) < 0),
            "is_rest_day": is_true(F.col("distance_km") == 0),
        }
    )


def enrich_snapshots(
    vehicle_days: DataFrame, vehicles: DataFrame, depots: DataFrame, specs: DataFrame
) -> DataFrame:
    """Enrich snapshots with vehicle, home region and battery attributes. Left joins preserve unmatched snapshots."""
    home_depots = depots.select(
        F.col("depot_id").alias("home_depot_id"), F.col("region").alias("home_region")
    )
    snapshots = distinct_snapshots(vehicle_days, "state_of_health_pct").join(
        vehicles, "vehicle_id", "left"
    )
    return with_battery_specs(
        snapshots.join(home_depots, "home_depot_id", "left"), specs
    ).select(
        *VEHICLE_DAY_KEY,
        "oem",
        "vehicle_type",
        "battery_capacity_kwh",
        "home_depot_id",
        "home_region",
        payload_kg().alias("payload_capacity_kg"),
        "spec_chemistry",
        "cycle_life",
        "degradation_rate",
        "max_charge_rate_c",
        effective_capacity_kwh().alias("effective_capacity_kwh"),
    )
