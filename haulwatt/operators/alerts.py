"""Alert classification, fault episodes and throttling.

An active fault is reported repeatedly, and several messages in the same second carry the same alert
list. Alerts are therefore deduplicated by vehicle, timestamp and code, and faults are counted once per episode.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatt.functions.clock import (
    MICROS_PER_SECOND,
    period_index,
    add_seconds,
    seconds_between,
)
from haulwatt.functions.columns import is_true, map_lookup
from haulwatt.functions.message import is_driving
from haulwatt.operators.messages import BY_VEHICLE, IDENTITY_COLUMNS, distinct_messages
from haulwatt.operators.rows import union_by_name
from haulwatt.operators.series import MergeableAggregate, Series

# Alert codes by class.
ALERT_CLASSES = {
    "behaviour": ("harsh_braking", "harsh_acceleration", "over_speed"),
    "fault": (
        "brake_fault",
        "tyre_pressure_low",
        "coolant_temp_high",
        "charging_system_fault",
        "lamp_failure",
    ),
    "low_charge": ("low_state_of_charge",),
    "legacy": ("WARN_LOW_SOC", "WARN_BATTERY_COLD"),
}
LATCHING_CODES = (*ALERT_CLASSES["fault"], *ALERT_CLASSES["low_charge"])

# Threshold rules as (code, severity, column, limit). A reading below the limit raises the warning.
THRESHOLDS = (
    ("WARN_LOW_SOC", "medium", "soc_pct", 20),
    ("WARN_BATTERY_COLD", "low", "battery_temp_c", 5),
)

# An active fault repeats every 15 minutes; the episode gap adds a minute to allow for the next timer ping.
REPEAT_SECONDS = 900
EPISODE_GAP_SECONDS = 960

# Hysteresis thresholds: the low-charge light turns on below the first value and off above the second.
LIGHT_ON_BELOW_PCT = 15
LIGHT_OFF_ABOVE_PCT = 20

FAULT_KEY = ["vehicle_id", "code"]


def explode_alert_codes(
    telemetry: DataFrame, *columns: str, codes: Sequence[str] = LATCHING_CODES
) -> DataFrame:
    """Return ``vehicle_id``, ``code``, ``ts`` and ``columns`` for each occurrence of ``codes``, including duplicates."""
    exploded = telemetry.select(
        "vehicle_id", F.explode("alerts").alias("code"), "ts", *columns
    )
    return exploded.where(F.col("code").isin(*codes))


def classify_alerts(telemetry: DataFrame, parsed_alerts: DataFrame) -> DataFrame:
    """Classify stored telemetry alerts and newly parsed alerts, returning one row per vehicle, timestamp and code."""
    all_alerts = union_by_name(
        [
            telemetry.select("vehicle_id", "ts", F.explode("alerts").alias("code")),
            parsed_alerts,
        ]
    )
    class_by_code = {
        code: name for name, codes in ALERT_CLASSES.items() for code in codes
    }
    return (
        all_alerts.where(F.col("code").isNotNull())
        .groupBy(
            "vehicle_id",
            "ts",
            "code",
            F.coalesce(map_lookup("code", class_by_code), F.lit("other")).alias(
                "alert_class"
            ),
        )
        .agg(F.max("severity").alias("severity"))
    )


def raise_threshold_alerts(telemetry: DataFrame) -> DataFrame:
    """Return one row per message and breached threshold."""
    checks = F.array(
        *(
            F.struct(
                F.lit(code).alias("code"),
                F.lit(severity).alias("severity"),
                F.col(reading).alias("reading"),
                (F.col(reading) < limit).alias("is_raised"),
            )
            for code, severity, reading, limit in THRESHOLDS
        )
    )
    already_reported = is_true(F.array_contains("alerts", F.col("code"))).alias(
        "already_reported"
    )
    return (
        telemetry.select(*IDENTITY_COLUMNS, "alerts", F.inline(checks))
        .where("is_raised")
        .select(
            "event_id",
            "code",
            "severity",
            "vehicle_id",
            "ts",
            "reading",
            already_reported,
        )
        .distinct()
    )


def find_episodes(
    fault_reports: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionise reports into episodes per vehicle and code, splitting on gaps longer than ``gap_seconds``.

    There is no fault-cleared message, so ``lit_seconds`` is a lower bound.
    """
    episodes = Series(FAULT_KEY, ["ts"]).runs(
        fault_reports.select(*FAULT_KEY, "ts").distinct(),
        ahead=[],
        member=F.lit(True),
        continues=F.col("next.ts") <= add_seconds("ts", gap_seconds),
        started_at=MergeableAggregate(F.min, F.col("ts")),
        last_seen_at=MergeableAggregate(F.max, F.col("ts")),
        report_count=MergeableAggregate(F.sum, F.lit(1)),
    )
    lit_seconds = seconds_between("started_at", "last_seen_at").alias("lit_seconds")
    return episodes.select(
        *FAULT_KEY, "started_at", "last_seen_at", lit_seconds, "report_count"
    )


def number_episodes(episodes: DataFrame) -> DataFrame:
    """Add the episode number and time since the previous episode. The episode gap limits a fault to 90 episodes a day."""
    window = Window.partitionBy(*FAULT_KEY).orderBy("started_at")
    return episodes.select(
        *FAULT_KEY,
        F.row_number().over(window).cast("long").alias("episode_number"),
        "started_at",
        "last_seen_at",
        "lit_seconds",
        "report_count",
        seconds_between(F.lag("last_seen_at").over(window), "started_at").alias(
            "quiet_seconds"
        ),
    )


def summarise_episodes(episodes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate episode counts, raw report counts and active duration per OEM and code."""
    return (
        episodes.join(vehicles.select("vehicle_id", "oem"), "vehicle_id", "left")
        .fillna({"oem": "unknown"})
        .groupBy("oem", "code")
        .agg(
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.count("*").alias("episode_count"),
            F.sum("report_count").alias("report_count"),
            F.avg("report_count").alias("reports_per_episode"),
            F.sum("lit_seconds").alias("lit_seconds"),
            F.max("lit_seconds").alias("longest_seconds"),
        )
    )


def throttle(
    fault_reports: DataFrame, interval_seconds: int = REPEAT_SECONDS
) -> DataFrame:
    """Emit each fault's first report, then each report at least ``interval_seconds`` after the last one emitted.

    ``suppressed_after`` counts the reports suppressed until the next emitted one. Each decision depends on the
    previous one, which a window function cannot express. However, a report after a gap of at least one interval is
    always emitted, so reports are split at those gaps into bursts that are processed independently. Each burst is
    processed in periods of one interval: a period emits at most one report, found by binary search.
    """
    interval_micros = interval_seconds * MICROS_PER_SECOND

    def throttle_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        emitted = []
        for batch in batches:
            for vehicle_id, code, times in batch.itertuples(index=False, name=None):
                suppressed_count = 0
                if emitted and emitted[-1][:2] == [vehicle_id, code]:
                    suppressed_count = int(
                        times.searchsorted(emitted[-1][2] + interval_micros)
                    )
                    emitted[-1][3] += suppressed_count
                if suppressed_count < len(times):
                    emitted.append(
                        [
                            vehicle_id,
                            code,
                            int(times[suppressed_count]),
                            len(times) - suppressed_count - 1,
                        ]
                    )
            if len(emitted) > 1:
                yield pd.DataFrame(emitted[:-1])
                emitted = emitted[-1:]
        if emitted:
            yield pd.DataFrame(emitted)

    periods = fault_reports.groupBy(
        *FAULT_KEY, period_index("ts", interval_seconds).alias("period")
    ).agg(F.sort_array(F.collect_set(F.unix_micros("ts"))).alias("times"))
    # This window sees only each period's first and last timestamp, so the time range bounds its partition size.
    window = Window.partitionBy(*FAULT_KEY).orderBy("period")
    bounds = periods.select(
        *FAULT_KEY,
        "period",
        F.array_min("times").alias("first"),
        F.array_max("times").alias("last"),
    )
    with_gap_flag = bounds.withColumn(
        "follows_pause", F.col("first") - F.lag("last").over(window) >= interval_micros
    )
    bursts = with_gap_flag.select(
        *FAULT_KEY, "period", F.count_if("follows_pause").over(window).alias("burst")
    )
    return (
        periods.join(bursts, [*FAULT_KEY, "period"])
        .repartition(*FAULT_KEY, "burst")
        .sortWithinPartitions(*FAULT_KEY, "period")
        .select(*FAULT_KEY, "times")
        .mapInPandas(
            throttle_partition,
            "vehicle_id string, code string, at bigint, suppressed_after bigint",
        )
        .select(*FAULT_KEY, F.timestamp_micros("at").alias("ts"), "suppressed_after")
    )


def low_charge_signal() -> Column:
    """Return the low-charge light state set by a message: true for on, false for off, null for unchanged."""
    soc = F.when(is_driving(), F.col("soc_pct"))
    return F.when(soc < LIGHT_ON_BELOW_PCT, True).when(soc > LIGHT_OFF_ABOVE_PCT, False)


def find_low_charge_transitions(telemetry: DataFrame) -> DataFrame:
    """Return the messages where a vehicle's low-charge light changes state. The initial state is off."""
    signals = telemetry.withColumn("light_on", low_charge_signal()).where(
        F.col("light_on").isNotNull()
    )
    with_previous = BY_VEHICLE.with_previous(
        distinct_messages(signals, "soc_pct", "light_on"), "light_on"
    )
    return with_previous.where(
        F.col("light_on") != is_true(F.col("previous.light_on"))
    ).drop("previous")
