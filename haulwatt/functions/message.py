"""Vehicle state and data quality expressions for a single message. They read telemetry columns by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, MINUTE, add_seconds
from haulwatt.functions.columns import is_true

TRUCK = "human_driven"
POD = "autonomous_pod"

ROLLUP_FEED = "daily_rollup"
ARCHIVE_FEED = "batch_archive"
LIVE_FEED = "event_hub_stream"

# Timer ping interval in seconds for each vehicle family.
PING_SECONDS = {TRUCK: 60, POD: 5}

# Maximum clock skew of a vehicle ahead of the hub, and maximum message delivery delay.
MAX_AHEAD_SECONDS = 5 * MINUTE
MAX_DELAY_SECONDS = HOUR

# Columns required by is_driving and operating_state.
DRIVING_COLUMNS = ("route_id", "is_charging")
STATE_COLUMNS = (*DRIVING_COLUMNS, "trigger_type")


def is_timer() -> Column:
    """Check whether the message was triggered by a timer rather than an event. Null for legacy messages."""
    return F.col("trigger_type") == "TIMER"


def is_driving() -> Column:
    """Check whether the vehicle is en route. Speed is unreliable because parked vehicles repeat their last value."""
    return F.col("route_id").isNotNull() & ~F.col("is_charging")


def operating_state() -> Column:
    """Return ``charging``, ``en_route`` or ``idle``, or ``unknown`` for legacy messages, which have no route id."""
    return (
        F.when(F.col("is_charging"), "charging")
        .when(F.col("route_id").isNotNull(), "en_route")
        .when(F.col("trigger_type").isNull(), "unknown")
        .otherwise("idle")
    )


def is_null_island(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Check whether a position is (0, 0), which a GPS receiver reports when it has no fix."""
    return is_true((F.col(lat_col) == 0) & (F.col(lon_col) == 0))


def sensor_defects() -> dict[str, Column]:
    """Return non-null flags for the three known sensor defects, keyed by name."""
    return {
        "soc_pegged": is_true(F.col("soc_pct").isin(0.0, 100.0)),
        "cargo_missing": F.col("cargo_weight_kg").isNull(),
        "position_zero": is_null_island(),
    }


def timeliness_flags(received_at_col: str) -> dict[str, Column]:
    """Flag a message as ``future`` or ``late`` by comparing its event time only with its own arrival time."""
    return {
        "future": F.col("ts") > add_seconds(received_at_col, MAX_AHEAD_SECONDS),
        "late": F.col("ts") < add_seconds(received_at_col, -MAX_DELAY_SECONDS),
    }
