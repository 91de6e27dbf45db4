"""Shuffle a corpus into training shards with equal row counts, without a global sort.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. The concatenated buckets are a uniform permutation of the corpus (Rao, 1961;
Sandelius, 1962), and each shard is a contiguous range of it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from haulwatt.llm.frames import get_shuffle_partitions, materialize_to_parquet
from haulwatt.llm.tasks import prepare_tasks
from haulwatt.operators.rows import broadcast_if_small
from haulwatt.sources.workspace import resolve_output_folder

# One offset per bucket is broadcast to every executor. At the default bucket size this allows for 256 TiB.
MAX_BUCKETS = 1 << 23

_MIN_BUCKETS = 256
_MIN_TASK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128


def fisher_yates(count: int, random: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    for i, j in enumerate(random.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _estimate_row_bytes(docs: DataFrame) -> Column:
    """Estimate a row's size in memory. Non-numeric columns are measured as strings."""
    non_numeric = (
        field.name.replace("`", "``")
        for field in docs.schema
        if not isinstance(field.dataType, NumericType)
    )
    sizes = (
        F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
        for name in non_numeric
    )
    return sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("long"))


def _salt_duplicate_keys(
    records: DataFrame, weights: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate keys whose rows together exceed ``limit`` bytes, since those rows would all share a bucket.

    Returns the records, and the ``rows`` count per key. Salted keys are materialized so both passes see the same ones.
    """
    hot_keys = weights.filter((F.col("rows") > 1) & (F.col("bytes") > limit)).select(
        "key"
    )
    if hot_keys.isEmpty():
        return records, weights
    hot_keys = broadcast_if_small(hot_keys)
    salted_key = F.xxhash64("key", F.monotonically_increasing_id())
    salted = materialize_to_parquet(
        records.join(hot_keys, "key", "left_semi").withColumn("key", salted_key)
    )
    counts = (
        weights.join(hot_keys, "key", "left_anti")
        .select("key", "rows")
        .union(salted.select("key", F.lit(1)))
    )
    return records.join(hot_keys, "key", "left_anti").unionByName(salted), counts


def _bucket_offsets(counts: DataFrame, n_buckets: int) -> np.ndarray:
    """Return the starting row offset of each bucket, followed by the total row count."""
    totals = (
        counts.groupBy(F.pmod("key", F.lit(n_buckets)).alias("bucket"))
        .agg(F.sum("rows").alias("rows"))
        .toArrow()
    )
    sizes = np.zeros(n_buckets + 1, np.int64)
    sizes[totals["bucket"].to_numpy() + 1] = totals["rows"].to_numpy()
    return np.cumsum(sizes)


def write_shards(
    docs: DataFrame,
    out_dir: str | None = None,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the rows in random order to ``out_dir/shard=N``, and read them back with ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots are consecutive from 0. A shard consists of several Parquet files,
    each sorted by slot, so that no task handles a whole shard. ``out_dir`` must not exist, and defaults to a new folder
    under the shared folder. Every row is written unchanged, including nulls and duplicates. The order depends on ids,
    texts, ``seed`` and the number of buckets, not on partitioning, unless an id and text pair is duplicated so often
    that it needs salting.
    """
    if min(shards, bucket_bytes) < 1 or seed < 0:
        raise ValueError(
            "shards and bucket_bytes must be positive, and seed not negative"
        )
    spark = docs.sparkSession
    prepare_tasks(spark)
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text").alias("key")
    key_stats = materialize_to_parquet(
        docs.groupBy(key).agg(
            F.count("*").alias("rows"), F.sum(_estimate_row_bytes(docs)).alias("bytes")
        )
    )
    total_bytes = key_stats.agg(F.sum("bytes")).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(total_bytes / bucket_bytes))
    if n_buckets > MAX_BUCKETS:
        raise ValueError(
            f"the corpus needs {n_buckets} buckets, and {MAX_BUCKETS} is the most; raise bucket_bytes"
        )

    records = docs.drop("shard", "slot").select(key, F.struct("*").alias("record"))
    records, counts = _salt_duplicate_keys(records, key_stats, bucket_bytes // 4)
    bucket_offsets = _bucket_offsets(counts, n_buckets)
    shard_offsets = np.array(
        [-(-shard * int(bucket_offsets[-1]) // shards) for shard in range(shards)]
    )
    broadcast_offsets = spark.sparkContext.broadcast(bucket_offsets)

    def shuffle_bucket(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bucket = group_key[0].as_py()
        order = pc.sort_indices(rows["key"]).take(
            fisher_yates(len(rows), np.random.default_rng([seed, bucket]))
        )
        positions = broadcast_offsets.value[bucket] + np.arange(len(rows))
        shard = (np.searchsorted(shard_offsets, positions, "right") - 1).astype(
            np.int32
        )
        return pa.table(
            {
                "record": rows["record"].take(order),
                "shard": shard,
                "slot": positions - shard_offsets[shard],
            }
        )

    schema = (
        StructType([records.schema["record"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    # Assign each task a contiguous range of buckets, so that tasks are balanced and each writes to few shards.
    n_tasks = min(
        get_shuffle_partitions(spark), n_buckets, total_bytes // _MIN_TASK_BYTES + 1
    )
    bucketed = records.withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    with_task = bucketed.withColumn(
        "task", F.floor(F.col("bucket") * n_tasks / n_buckets).cast("int")
    )
    buckets = with_task.repartitionById(n_tasks, "task").groupBy("bucket", "task")
    sharded = buckets.applyInArrow(shuffle_bucket, schema).select(
        "record.*", "slot", "shard"
    )
    folder = resolve_output_folder(spark, out_dir)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        folder.path, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(sharded.schema).parquet(folder.literal)
