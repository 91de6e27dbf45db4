import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from haulwatt.llm import jobs, sharding
from tests.llm.corpus import (
    document,
    make_df,
    count_row_values,
    make_edge_case_documents,
)
from tests.support import records


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(sharding.fisher_yates(4, rng)) for _ in range(24_000))
    assert counts == dict.fromkeys(
        permutations(range(4)), pytest.approx(1_000, abs=130)
    )
    assert sharding.fisher_yates(0, rng) == []


@pytest.mark.parametrize("count", [5, 203])
def test_writes_each_row_once_to_balanced_shards(spark, corpus, out_dir, count):
    rows = [
        *make_edge_case_documents(),
        *(document(i, f"text {i}") for i in range(200)),
    ][:count]
    result = records(jobs.shuffled_shards(spark, corpus(documents=rows), out_dir))
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert (
        count_row_values(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(result, 16)
    assert len(list(Path(out_dir).glob("shard=*"))) == min(count, 16)
    assert count_row_values(
        spark.read.parquet(out_dir), "doc_id", "text", "lang"
    ) == count_row_values(rows, "doc_id", "text", "lang")


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.lit("copy").alias("text")
    )

    def get_shuffled_ids(df, seed):
        return [
            row["doc_id"]
            for row in records(
                sharding.write_shards(df, shards=3, seed=seed), "shard", "slot"
            )
        ]

    baseline = get_shuffled_ids(docs_df, seed=1)
    assert (
        baseline
        == get_shuffled_ids(docs_df.repartition(5), seed=1)
        != get_shuffled_ids(docs_df, seed=2)
    )
    assert abs(np.corrcoef(baseline, range(3_000))[0, 1]) < 0.06


def test_heavily_duplicated_row_is_spread_across_buckets(spark):
    rows = [
        *[document(0, "flood")] * 1_000,
        *(document(i, "other") for i in range(1, 2_001)),
    ]
    result = records(
        sharding.write_shards(make_df(spark, rows), shards=4, bucket_bytes=8_000)
    )
    assert count_row_values(result, "doc_id") == count_row_values(rows, "doc_id")
    assert_balanced_and_contiguous(result, 4)
    duplicates_per_shard = Counter(row["shard"] for row in result if row["doc_id"] == 0)
    assert duplicates_per_shard == dict.fromkeys(range(4), pytest.approx(250, abs=60))


def test_bucket_sizing_includes_wide_extra_columns(spark, monkeypatch):
    bucket_counts = []
    get_offsets = sharding._bucket_offsets
    monkeypatch.setattr(
        sharding,
        "_bucket_offsets",
        lambda df, n: bucket_counts.append(n) or get_offsets(df, n),
    )
    docs_df = spark.range(50).selectExpr(
        "id AS doc_id", "'' AS text", "array(repeat('x', 10000)) AS wide"
    )
    assert sharding.write_shards(docs_df, shards=1, bucket_bytes=1_000).count() == 50
    assert bucket_counts[0] >= 500


def test_shards_match_in_memory_bucket_shuffle(spark, corpus):
    rows = [
        *make_edge_case_documents(),
        *(document(i, f"text {i % 9}") for i in range(1_500)),
    ]
    buckets = {}
    for row in rows:
        key = xxhash.xxh64_intdigest((7).to_bytes(4, "little"), 42)
        if row["doc_id"] is not None:
            key = xxhash.xxh64_intdigest(
                row["doc_id"].to_bytes(8, "little", signed=True), key
            )
        if row["text"] is not None:
            key = xxhash.xxh64_intdigest(row["text"].encode(), key)
        signed_key = key - (key >> 63 << 64)
        checksum = zlib.crc32((row["text"] or "").encode())
        buckets.setdefault(key % 256, []).append((signed_key, row["doc_id"], checksum))
    shuffled = []
    for bucket_id, bucket in sorted(buckets.items()):
        bucket.sort(key=lambda entry: entry[0])
        shuffled += [
            bucket[i]
            for i in sharding.fisher_yates(
                len(bucket), np.random.default_rng([7, bucket_id])
            )
        ]
    expected, shard_sizes = Counter(), Counter()
    for position, (_, doc_id, checksum) in enumerate(shuffled):
        shard = position * 16 // len(rows)
        expected[doc_id, checksum, shard, shard_sizes[shard]] += 1
        shard_sizes[shard] += 1
    result = jobs.shuffled_shards(spark, corpus(documents=rows), seed=7)
    assert count_row_values(result, "doc_id", "text_crc32", "shard", "slot") == expected
