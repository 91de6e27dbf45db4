"""Incremental processing of intervals, trips and charging sessions from saved state instead of full history.

A vehicle's state is its last message plus its open trip and session. That message is prepended to the new batch,
and the regular operators run over both. A trip or session that starts at that message continues the saved open one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.energy import CHARGE_EFFICIENCY
from haulwatt.functions.message import DRIVING_COLUMNS, STATE_COLUMNS
from haulwatt.operators.charging import find_sessions
from haulwatt.operators.messages import COUNTER_COLUMNS, MESSAGE_ORDER, RAW_BY_VEHICLE
from haulwatt.operators.rows import union_by_name
from haulwatt.operators.timeline import describe_intervals, find_trips
from haulwatt.sources.workspace import run_concurrently, materialize

# Message columns required by the interval, trip and session operators, in addition to vehicle_id.
_MESSAGE_COLUMNS = (
    *(*MESSAGE_ORDER, *COUNTER_COLUMNS, *STATE_COLUMNS),
    *(
        "soc_pct",
        "cargo_weight_kg",
        "charge_power_kw",
        "charge_session_id",
        "driver_id",
        "shipment_id",
    ),
)

# Columns required from the next message. A single sort pairs the messages for all three operators.
_LEAD_COLUMNS = (*COUNTER_COLUMNS, *DRIVING_COLUMNS, "charge_session_id", "soc_pct")


class IncrementalResult(NamedTuple):
    """The intervals ending in a batch, the trips and sessions it closes or leaves open, and the updated state."""

    intervals: DataFrame
    trips: DataFrame
    sessions: DataFrame
    state: DataFrame


def _added(name: str) -> Column:
    return F.col(f"saved.{name}") + F.col(name)


def _continued_trip() -> dict[str, Column]:
    """Return the merge expressions for an open trip. Both parts count the saved last message, so subtract one."""
    start_columns = {
        name: F.col(f"saved.{name}")
        for name in ("start_event_id", "driver_id", "shipment_id", "started_at")
    }
    totals = {name: _added(name) for name in ("distance_km", "energy_kwh")}
    return {**start_columns, **totals, "message_count": _added("message_count") - 1}


def _continued_session() -> dict[str, Column]:
    start_columns = (
        "start_event_id",
        "started_at",
        "start_soc_pct",
        "charge_power_kw",
        "is_fast",
    )
    energy_totals = {
        "grid_kwh": _added("grid_kwh"),
        "pack_kwh": CHARGE_EFFICIENCY * _added("grid_kwh"),
    }
    return {**{name: F.col(f"saved.{name}") for name in start_columns}, **energy_totals}


def _merge_with_saved_state(
    segments: DataFrame,
    state: DataFrame,
    state_column: str,
    merge_exprs: Mapping[str, Column],
) -> DataFrame:
    saved = state.selectExpr(
        "last.event_id AS start_event_id", f"{state_column} AS saved"
    ).filter("saved IS NOT NULL")
    columns = {
        name: F.when(F.col("saved").isNull(), F.col(name)).otherwise(value)
        for name, value in merge_exprs.items()
    }
    return (
        segments.join(saved, "start_event_id", "left")
        .withColumns(columns)
        .select(*segments.columns)
    )


def extend(telemetry: DataFrame, state: DataFrame | None = None) -> IncrementalResult:
    """Process a batch of messages, all of which must be newer than ``state``. Vehicles without state start fresh.

    The state has ``vehicle_id``, ``last``, ``open_trip`` and ``open_session``. Vehicles with no new messages keep
    their state, and their open trips and sessions are returned again unchanged.
    """
    saved_messages = [] if state is None else [state.select("vehicle_id", "last.*")]
    raw = union_by_name(
        [telemetry.select("vehicle_id", *_MESSAGE_COLUMNS), *saved_messages]
    )
    paired = RAW_BY_VEHICLE.paired(raw, *_LEAD_COLUMNS)
    messages = materialize(
        paired.withColumn("next", F.col("next").dropFields("event_id"))
    )

    def build_segments(
        detect: Callable[[DataFrame], DataFrame],
        state_column: str,
        merge_exprs: Mapping[str, Column],
    ) -> DataFrame:
        return materialize(
            detect(messages)
            if state is None
            else _merge_with_saved_state(
                detect(messages), state, state_column, merge_exprs
            )
        )

    segment_specs = (find_trips, "open_trip", _continued_trip()), (
        find_sessions,
        "open_session",
        _continued_session(),
    )
    trips, sessions = run_concurrently(
        telemetry.sparkSession,
        (partial(build_segments, *spec) for spec in segment_specs),
    )
    new_state = messages.filter(F.col("next").isNull()).select(
        "vehicle_id", F.struct(*_MESSAGE_COLUMNS).alias("last")
    )
    for name, segments in {"open_trip": trips, "open_session": sessions}.items():
        new_state = new_state.join(
            segments.filter("is_open").select("vehicle_id", F.struct("*").alias(name)),
            "vehicle_id",
            "left",
        )
    return IncrementalResult(describe_intervals(messages), trips, sessions, new_state)
