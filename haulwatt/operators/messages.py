"""Per-vehicle message series and the intervals between consecutive messages.

Two properties of the feed affect every metric. A message reports the state *after* its event, so each
interval is attributed to the message that starts it. Energy and distance are cumulative lifetime
counters, so they must be differenced, never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, seconds_between
from haulwatt.functions.columns import is_true
from haulwatt.operators.rows import last_per
from haulwatt.operators.series import Series, is_paired
from haulwatt.sources.schemas import TELEMETRY_SCHEMA, Schema

IDENTITY_COLUMNS = ("event_id", "vehicle_id", "ts")
COUNTER_COLUMNS = ("ingested_by", "cumulative_distance_km", "cumulative_energy_kwh")

# Several messages can fall in the same second, so event_id is the tiebreaker.
MESSAGE_ORDER = ("ts", "event_id")
BY_VEHICLE = Series(["vehicle_id"], MESSAGE_ORDER)
RAW_BY_VEHICLE = Series(["vehicle_id"], MESSAGE_ORDER, has_copies=True)


def message_schema(*columns: str) -> Schema:
    """Return the schema for the identity columns and the given telemetry columns."""
    return {name: TELEMETRY_SCHEMA[name] for name in (*IDENTITY_COLUMNS, *columns)}


def select_message_columns(telemetry: DataFrame, *columns: str) -> DataFrame:
    """Select the identity columns and the given columns, ignoring duplicate names."""
    return telemetry.select(*dict.fromkeys([*IDENTITY_COLUMNS, *columns]))


def distinct_messages(telemetry: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages, keeping the identity columns and the given columns.

    Rows with the same ``event_id`` are exact duplicates, so only the selected columns need to be shuffled.
    """
    return select_message_columns(telemetry, *columns).distinct()


def prepare_for_pairing(telemetry: DataFrame, *columns: str) -> DataFrame:
    """Project raw telemetry to the columns ``RAW_BY_VEHICLE`` needs. Already paired messages are returned unchanged."""
    return (
        telemetry
        if is_paired(telemetry)
        else select_message_columns(telemetry, *columns)
    )


def last_messages(telemetry: DataFrame, *columns: str) -> DataFrame:
    """Return the latest message for each vehicle, with the identity columns and the given columns."""
    return last_per(
        select_message_columns(telemetry, *columns), ["vehicle_id"], MESSAGE_ORDER
    )


def interval_metrics(
    start_prefix: str = "", end_prefix: str = "next."
) -> dict[str, Column]:
    """Compute ``seconds``, ``hours``, ``km``, ``kwh`` and ``is_valid`` between two messages identified by column prefix.

    Counters can reset or jump between feeds and dip on sensor faults. An interval is valid only if both
    messages come from the same feed and both counters are non-null and non-decreasing.
    """

    def counter_delta(counter: str) -> Column:
        return F.col(end_prefix + counter) - F.col(start_prefix + counter)

    seconds = seconds_between(start_prefix + "ts", end_prefix + "ts")
    km = counter_delta("cumulative_distance_km")
    kwh = counter_delta("cumulative_energy_kwh")
    same_feed = F.col(start_prefix + "ingested_by") == F.col(end_prefix + "ingested_by")
    is_valid = is_true(same_feed & (km >= 0) & (kwh >= 0))
    return {
        "seconds": seconds,
        "hours": seconds / HOUR,
        "km": km,
        "kwh": kwh,
        "is_valid": is_valid,
    }


def with_intervals(messages: DataFrame, ahead: Sequence[str] = ()) -> DataFrame:
    """Deduplicate messages and add metrics for the interval to each vehicle's next message.

    The next message's ``ahead`` columns are included in the ``next`` struct. Each vehicle's last message
    is kept, with a null ``next`` and an invalid interval.
    """
    return RAW_BY_VEHICLE.with_next(messages, *COUNTER_COLUMNS, *ahead).withColumns(
        interval_metrics()
    )


def intervals(
    telemetry: DataFrame, *columns: str, ahead: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_intervals` to raw telemetry, returning one row per distinct message and keeping ``columns``."""
    return with_intervals(
        prepare_for_pairing(telemetry, *COUNTER_COLUMNS, *columns, *ahead), ahead
    )


def valid_intervals(
    telemetry: DataFrame, *columns: str, ahead: Sequence[str] = ()
) -> DataFrame:
    """Return only the intervals with valid distance and energy deltas."""
    return intervals(telemetry, *columns, ahead=ahead).filter("is_valid")
