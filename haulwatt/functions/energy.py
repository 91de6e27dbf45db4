"""Energy consumption and charging model for the fleet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwatt.functions.columns import is_true

# Consumption: an empty vehicle's rate, the relative increase at full load, and the default
# payload capacity when none is recorded.
EMPTY_KWH_PER_KM = 1.05
FULL_LOAD_PENALTY = 0.45
DEFAULT_PAYLOAD_KG = 26_000

# Consumption rate for dispatch planning: the empty rate x 1.27 for a typical load x 1.05 reserve.
PLANNING_KWH_PER_KM = 1.400175

# Charging: power tapers on a nearly full battery, and part of the grid energy is lost as heat.
TAPER_ABOVE_SOC_PCT = 80
TAPER_FACTOR = 0.35
CHARGE_EFFICIENCY = 0.94
FAST_CHARGE_KW = 100

# A parked vehicle starts charging below the state of charge (SOC) floor and stops at the target.
CHARGE_FLOOR_SOC_PCT = 22
CHARGE_TARGET_SOC_PCT = 90


def charge_taper_factor(soc_col: str = "soc_pct") -> Column:
    """Return the fraction of nominal power that the battery accepts. A null SOC is treated as untapered."""
    return F.when(F.col(soc_col) > TAPER_ABOVE_SOC_PCT, TAPER_FACTOR).otherwise(1.0)


def grid_kwh(hours: Column) -> Column:
    """Compute grid energy by integrating power, since the energy counter does not advance while charging."""
    return F.col("charge_power_kw") * hours * charge_taper_factor()


def is_fast(power_col: str) -> Column:
    """Check whether the power meets the fast-charging threshold; false if it is null."""
    return is_true(F.col(power_col) >= FAST_CHARGE_KW)


def effective_capacity_kwh(health_col: str = "state_of_health_pct") -> Column:
    """Return the battery capacity adjusted for state of health."""
    return F.col("battery_capacity_kwh") * F.col(health_col) / 100


def usable_kwh() -> Column:
    """Return the energy available at the current state of charge."""
    return effective_capacity_kwh() * F.col("soc_pct") / 100


def payload_kg() -> Column:
    """Return the vehicle's payload capacity, falling back to the fleet default."""
    return F.coalesce("payload_capacity_kg", F.lit(DEFAULT_PAYLOAD_KG))
