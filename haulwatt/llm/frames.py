"""Shared DataFrame helpers for corpus operators: materialization, skewed aggregations and lookup joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwatt.sources.paths import Location
from haulwatt.sources.workspace import new_scratch_folder

# Broadcast join size limit, and the estimated fixed cost per row, excluding variable-length values.
BROADCAST_BYTES = 32 << 20
_BROADCAST_ROW_BYTES = 128


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_to_parquet(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table, by default in the shared folder, and read it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed and supports column pruning.
    """
    folder = folder or new_scratch_folder(df.sparkSession)
    df.write.parquet(folder.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.literal)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct_expr)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key() -> Column:
    """Return a non-null document join key for narrow tables that distinguishes texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_group_extreme(
    df: DataFrame,
    key: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
    name: str,
    spread: Column,
) -> DataFrame:
    """Add column ``name`` with the ``F.min`` or ``F.max`` of ``value`` over all rows with the same non-null key.

    Groups are salted by ``spread`` into as many buckets as there are shuffle partitions. Only one row per bucket
    reaches the final per-key aggregation, so groups can be arbitrarily skewed. ``df`` is read twice and should be
    materialized.
    """
    salt_col = unique_column_name(df, "share")
    salted_df = df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(spread), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    partial_agg_df = salted_df.groupBy(key, salt_col).agg(agg_fn(value).alias(name))
    group_agg_df = partial_agg_df.withColumn(
        name, agg_fn(F.col(name)).over(Window.partitionBy(key))
    )
    return salted_df.join(group_agg_df, [key, salt_col]).drop(salt_col)


def attach(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    name: str,
    fact_bytes: Column | None = None,
) -> DataFrame:
    """Left join a materialized lookup table on ``key``, adding its ``fact`` column as ``name`` (null if unmatched).

    The lookup table is broadcast if its estimated size is at most ``BROADCAST_BYTES``, to avoid shuffling the wide
    rows of ``df``. Otherwise both sides are shuffled, and adaptive query execution handles skewed keys.
    """
    row_bytes = F.lit(_BROADCAST_ROW_BYTES) + (
        F.lit(0) if fact_bytes is None else fact_bytes.cast("long")
    )
    can_broadcast = (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
    join_key = unique_column_name(df, f"{name}_key")
    right_df = lookup_df.select(F.col("key").alias(join_key), F.col("fact").alias(name))
    return df.join(
        F.broadcast(right_df) if can_broadcast else right_df,
        key == F.col(join_key),
        "left",
    ).drop(join_key)
