"""Repair each vehicle's odometer and energy counters so they are monotonically non-decreasing.

Reported counters dip on sensor faults, restart on meter resets, and jump between feeds. Dips are clamped to the
running maximum. A reset or feed change starts a new *meter run*, offset to continue from the end of the previous run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.columns import is_finite
from haulwatt.operators.messages import (
    BY_VEHICLE,
    COUNTER_COLUMNS,
    IDENTITY_COLUMNS,
    MESSAGE_ORDER,
    distinct_messages,
)
from haulwatt.operators.rows import broadcast_if_small
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.sources.workspace import materialize

# A decrease larger than this threshold is treated as a counter reset.
RESET_DROP = 10.0

_COUNTERS = {"km": "cumulative_distance_km", "kwh": "cumulative_energy_kwh"}
_RUN_KEY = ["vehicle_id", "meter_run"]


def _with_runs(messages: DataFrame, reset_threshold: float) -> DataFrame:
    reset_conditions = (
        F.col(f"previous.{counter}") - F.col(counter) > reset_threshold
        for counter in _COUNTERS.values()
    )
    is_new_run = F.greatest(
        F.col("ingested_by") != F.col("previous.ingested_by"), *reset_conditions
    )
    flagged = BY_VEHICLE.with_previous(messages, *COUNTER_COLUMNS).withColumn(
        "starts", F.coalesce(is_new_run, F.lit(True))
    )
    start_flag = F.col("starts").cast("int")
    with_run_counts = BY_VEHICLE.with_earlier(
        materialize(flagged.drop("previous")),
        meter_run=MergeableAggregate(F.sum, start_flag),
    )
    return materialize(
        with_run_counts.withColumn(
            "meter_run", (F.coalesce("meter_run", F.lit(0)) + start_flag).cast("int")
        )
    )


def _increase_within_run(unit: str, max_reading: Column) -> Column:
    """Return the increase since the run started. The first run counts from zero so valid readings stay unchanged."""
    return F.when(F.col("meter_run") == 1, max_reading).otherwise(
        max_reading - F.col(f"first_{unit}")
    )


def _run_baselines(messages: DataFrame) -> DataFrame:
    """Compute each run's ``first`` reading, ``base`` offset and ``floor`` (the maximum repaired value of earlier runs).

    ``base`` and ``floor`` differ only by rounding, because offsets for high-volume vehicles are summed in segments.
    """
    aggregates = {
        f"first_{unit}": F.max(F.when(F.col("starts"), F.col(counter)))
        for unit, counter in _COUNTERS.items()
    }
    aggregates |= {unit: F.max(counter) for unit, counter in _COUNTERS.items()}
    runs = materialize(
        messages.groupBy(*_RUN_KEY).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
    )
    run_series = Series(["vehicle_id"], ["meter_run"])
    increases = {unit: _increase_within_run(unit, F.col(unit)) for unit in _COUNTERS}
    with_offsets = run_series.with_earlier(
        runs,
        **{
            f"base_{unit}": MergeableAggregate(F.sum, increase)
            for unit, increase in increases.items()
        },
    )
    floors = {
        f"floor_{unit}": MergeableAggregate(F.max, F.col(f"base_{unit}") + increase)
        for unit, increase in increases.items()
    }
    return materialize(
        run_series.with_earlier(materialize(with_offsets.fillna(0.0)), **floors).drop(
            *_COUNTERS
        )
    )


def repair_counters(
    telemetry: DataFrame, reset_threshold: float = RESET_DROP
) -> DataFrame:
    """Return distinct messages where both counters are finite, adding ``meter_run``, ``is_dip`` and repaired counters."""
    finite_readings = telemetry.filter(
        is_finite(_COUNTERS["km"]) & is_finite(_COUNTERS["kwh"])
    )
    messages = _with_runs(
        distinct_messages(finite_readings, *COUNTER_COLUMNS), reset_threshold
    )
    previous_max = {
        unit: MergeableAggregate(F.max, F.col(counter))
        for unit, counter in _COUNTERS.items()
    }
    running_max = {
        unit: F.greatest(unit, counter) for unit, counter in _COUNTERS.items()
    }
    is_dip = F.greatest(
        *(F.col(counter) < running_max[unit] for unit, counter in _COUNTERS.items())
    )

    def repair_counter(unit: str) -> Column:
        value = F.col(f"base_{unit}") + _increase_within_run(unit, running_max[unit])
        return F.greatest(value, f"floor_{unit}").alias(f"repaired_{unit}")

    return (
        Series(_RUN_KEY, MESSAGE_ORDER)
        .with_earlier(messages, **previous_max)
        .join(broadcast_if_small(_run_baselines(messages)), _RUN_KEY)
        .select(
            *IDENTITY_COLUMNS,
            "meter_run",
            is_dip.alias("is_dip"),
            *map(repair_counter, _COUNTERS),
            *COUNTER_COLUMNS,
        )
    )
