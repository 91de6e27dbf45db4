"""Per-key row selection and other DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import period_index, add_seconds
from haulwatt.sources.workspace import materialize

SHUFFLE_KEY = "_home"

# Maximum row count for broadcasting a DataFrame with a few narrow columns.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of keys in a pushdown filter. Spark pushes an IN list down to Parquet as
# per-key page filters only if it has at most ten values.
_MAX_PUSHDOWN_KEYS = 200
_KEYS_PER_IN_LIST = 10


def _select_one_per_key(
    selector: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    aggregates: dict,
) -> DataFrame:
    """Select one row per key. Unlike a ranking window, aggregation shuffles one row per key per task, even for hot keys."""
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    selected_row = selector(F.struct(*value_columns), F.struct(*order)).alias("_chosen")
    agg_exprs = (value.alias(name) for name, value in aggregates.items())
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_chosen.*", *aggregates)
    )


def first_per(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order``, nulls included, with ``aggregates`` computed over the whole group."""
    return _select_one_per_key(F.min_by, rows, keys, order, aggregates)


def last_per(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, nulls included, with ``aggregates`` computed over the whole group."""
    return _select_one_per_key(F.max_by, rows, keys, order, aggregates)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another DataFrame."""
    return rows.agg(aggregate).scalar()


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Spark has no size statistics for checkpointed data. Above the limit, the join falls back to a shuffle
    and adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def repartition_by_day(
    rows: DataFrame, keys: Sequence[str], day: Column, entity_column: str
) -> DataFrame:
    """Range-partition rows so each key is co-located and each partition spans few days. Scans the input more than once.

    Grouping by ``SHUFFLE_KEY`` and ``keys``, or writing daily partitions, then needs no further shuffle. The shuffle
    key combines the day with a hash of ``entity_column``. A pass over only the required columns finds keys that
    span multiple shuffle keys and assigns each its smallest one.
    """
    shuffle_key = F.shiftleft(F.zeroifnull(F.unix_date(day)).cast("long"), 32) + F.hash(
        entity_column
    )
    key_hash = F.xxhash64(*keys)
    key_ranges = rows.groupBy(key_hash.alias("_key_hash")).agg(
        F.min(shuffle_key).alias("_first"), F.max(shuffle_key).alias("_last")
    )
    conflicting_keys = broadcast_if_small(
        materialize(key_ranges.filter("_first != _last").drop("_last"))
    )
    joined = rows.join(conflicting_keys, key_hash == F.col("_key_hash"), "left")
    return joined.select(
        *rows.columns, F.coalesce("_first", shuffle_key).alias(SHUFFLE_KEY)
    ).repartitionByRange(SHUFFLE_KEY, *keys)


def key_pushdown_filter(materialized: DataFrame, key: str) -> Column:
    """Build a pushdown predicate to apply before a join on a string ``key``, so Parquet can skip non-matching pages.

    It matches every row whose key is in ``materialized``. If there are too many keys, or any is null or
    invalid UTF-8, it matches all rows.
    """
    keys = [
        row[0]
        for row in materialized.select(F.try_validate_utf8(key))
        .distinct()
        .take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(keys) > _MAX_PUSHDOWN_KEYS or None in keys:
        return F.lit(True)
    predicates = (
        F.col(key).isin(keys[offset : offset + _KEYS_PER_IN_LIST])
        for offset in range(0, len(keys), _KEYS_PER_IN_LIST)
    )
    return reduce(lambda left, right: left | right, predicates, F.lit(False))


def split_by_period(
    intervals: DataFrame, start: str, end: str, period_length: int
) -> DataFrame:
    """Split each interval into one row per epoch-aligned period it overlaps. Intervals must last at least one second.

    Adds ``period_start`` and ``period_seconds``, the duration of the overlap.
    """
    periods = F.sequence(
        period_index(start, period_length),
        period_index(add_seconds(end, -1), period_length),
    )
    period_start = F.col("_period") * period_length
    overlap = F.least(F.unix_seconds(end), period_start + period_length) - F.greatest(
        F.unix_seconds(start), period_start
    )
    return (
        intervals.withColumn("_period", F.explode(periods))
        .withColumns(
            {
                "period_start": F.timestamp_seconds(period_start),
                "period_seconds": overlap,
            }
        )
        .drop("_period")
    )
