"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap a costly expression in a one-row generator so Catalyst cannot inline it into later filters and join keys."""
    return F.explode(F.array(expr))


def clamp_min(value: Column, min_value: float) -> Column:
    """Clamp a value to at least ``min_value``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < min_value, min_value).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: Column | str) -> Column:
    """Check whether a number is neither infinite nor NaN, preserving nulls."""
    return F.abs(value) < float("inf")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a value over the rows matching ``where``, returning 0 if there is nothing to sum."""
    return F.coalesce(
        F.sum(value if where is None else F.when(where, as_column(value))), F.lit(0)
    )


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small literal mapping, returning null if it is missing."""
    key = as_column(key)
    return F.coalesce(
        *(F.when(key == name, F.lit(value)) for name, value in mapping.items()),
        F.lit(None),
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
