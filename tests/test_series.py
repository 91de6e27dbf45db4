"""Test segmented windows against plain Python results and check partition balance under skew."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from haulwatt.operators.messages import intervals
from haulwatt.operators.series import MergeableAggregate, Series
from tests.support import records

# Sampling every row puts segment boundaries on adjacent rows and at series ends; one in a million yields no boundaries.
PARAMETRIZE_SAMPLING = pytest.mark.parametrize("sample_one_in", [1, 7, 1_000_000])


@pytest.fixture(scope="module")
def groups():
    """Return ordered rows per key, covering a hot key, a null key, and ties and nulls in the first sort column."""
    rng = random.Random(3)
    sizes = {"hot": 150, None: 40, "": 2, "lone": 1}
    return [
        [
            {
                "key": key,
                "at": n // 3 or None,
                "id": n,
                "value": rng.choice([None, -2, 5]),
                "label": label,
            }
            for n, label in enumerate(rng.choices([None, "a", "b"], [1, 12, 1], k=size))
        ]
        for key, size in sizes.items()
    ]


@pytest.fixture(scope="module")
def rows(spark, groups):
    shuffled = random.Random(4).sample(sum(groups, []), sum(map(len, groups)))
    return spark.createDataFrame(
        shuffled, "key string, at int, id int, value int, label string"
    )


def index_by_row(df, column):
    collected_rows = records(df)
    indexed = {(row["key"], row["id"]): row[column] for row in collected_rows}
    assert len(indexed) == len(collected_rows)
    return indexed


@PARAMETRIZE_SAMPLING
@pytest.mark.parametrize(("side", "step"), [("next", 1), ("previous", -1)])
def test_lead_and_lag_cross_segment_boundaries(rows, groups, sample_one_in, side, step):
    series = Series(["key"], ["at", "id"], sample_one_in)
    expected = {}
    for group in groups:
        for index, row in enumerate(group):
            neighbour = group[index + step] if 0 <= index + step < len(group) else None
            expected[row["key"], row["id"]] = neighbour and {
                name: neighbour[name] for name in ("at", "id", "value")
            }
    assert (
        index_by_row(getattr(series, f"with_{side}")(rows, "value"), side) == expected
    )


@PARAMETRIZE_SAMPLING
def test_combined_lead_and_as_of_lookup_cross_segment_boundaries(
    rows, groups, sample_one_in
):
    markers_df = rows.filter("value IS NULL").selectExpr(
        "key", "at", "id", "id AS mark"
    )
    series = Series(["key"], ["at", "id"], sample_one_in)
    result = series.with_next_and_latest(
        rows.filter("value IS NOT NULL"), markers_df, "mark"
    )
    expected = {
        (row["key"], row["id"]): [
            min(
                (
                    other["id"]
                    for other in group
                    if other["value"] and other["id"] > row["id"]
                ),
                default=None,
            ),
            max(
                (
                    other["id"]
                    for other in group
                    if not other["value"] and other["id"] < row["id"]
                ),
                default=None,
            ),
        ]
        for group in groups
        for row in group
        if row["value"]
    }
    assert (
        index_by_row(result.withColumn("both", F.array("next.id", "mark")), "both")
        == expected
    )


@PARAMETRIZE_SAMPLING
def test_running_aggregates_cross_segment_boundaries(rows, groups, sample_one_in):
    value = F.col("value")
    result = Series(["key"], ["at", "id"], sample_one_in).with_earlier(
        rows,
        total=MergeableAggregate(F.sum, value),
        low=MergeableAggregate(F.min, value),
        high=MergeableAggregate(F.max, value * F.col("id")),
    )
    expected = {}
    for group in groups:
        for index, row in enumerate(group):
            preceding = [other for other in group[:index] if other["value"] is not None]
            amounts = [other["value"] for other in preceding]
            weighted = [other["value"] * other["id"] for other in preceding]
            expected[row["key"], row["id"]] = (
                [sum(amounts), min(amounts), max(weighted)] if preceding else [None] * 3
            )
    assert (
        index_by_row(result.withColumn("all", F.array("total", "low", "high")), "all")
        == expected
    )


@PARAMETRIZE_SAMPLING
def test_row_numbers_have_no_gaps(rows, groups, sample_one_in):
    numbered_df = Series(["key"], ["at", "id"], sample_one_in).numbered(rows, "number")
    assert index_by_row(numbered_df, "number") == {
        (row["key"], row["id"]): row["id"] + 1 for row in sum(groups, [])
    }


@PARAMETRIZE_SAMPLING
def test_runs_are_merged_across_segment_boundaries(rows, groups, sample_one_in):
    result = Series(["key"], ["at", "id"], sample_one_in).runs(
        rows,
        ahead=["label"],
        member=F.col("label").isNotNull(),
        continues=F.col("next.label") == F.col("label"),
        first=MergeableAggregate(F.min, F.col("id")),
        length=MergeableAggregate(F.sum, F.lit(1)),
    )
    runs = [
        list(run)
        for group in groups
        for label, run in itertools.groupby(group, lambda row: row["label"])
        if label
    ]
    expected = [
        {"key": run[0]["key"], "first": run[0]["id"], "length": len(run)}
        for run in runs
    ]
    assert sorted(records(result), key=str) == sorted(expected, key=str)


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE disabled so that coalescing does not hide shuffle partition sizes."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("flood", ["one vehicle", "one second", "one message"])
def test_skewed_input_is_balanced_across_partitions(uncoalesced, flood):
    row_id = F.col("id")
    is_hot_key = F.col("id") % 2 == 0
    event_key = (
        F.when(is_hot_key, 0).otherwise(row_id) if flood == "one message" else row_id
    )
    telemetry_df = uncoalesced.range(200_000).select(
        F.md5(event_key.cast("string")).alias("event_id"),
        F.when(is_hot_key, "hot")
        .otherwise((row_id % 999).cast("string"))
        .alias("vehicle_id"),
        F.timestamp_seconds(
            F.when(is_hot_key & (flood != "one vehicle"), 0).otherwise(row_id)
        ).alias("ts"),
        F.lit("batch_archive").alias("ingested_by"),
        F.lit(1.0).alias("cumulative_distance_km"),
        F.lit(1.0).alias("cumulative_energy_kwh"),
    )
    intervals_df = intervals(telemetry_df).filter("is_valid")
    partition_sizes = [
        row["count"]
        for row in intervals_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == telemetry_df.distinct().count() - 1_000
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


@PARAMETRIZE_SAMPLING
def test_tied_rows_share_rank_or_are_deduplicated_by_tiebreaker(
    rows, groups, sample_one_in
):
    series = Series(["key"], ["at", "id"], sample_one_in)
    duplicated_df = rows.withColumn("copy", F.explode(F.lit([2, 1, 1])))
    expected_ranks = {
        (row["key"], row["id"]): row["id"] + 1 for group in groups for row in group
    }
    assert (
        index_by_row(
            series.ranked(duplicated_df, "rank").drop("copy").distinct(), "rank"
        )
        == expected_ranks
    )
    deduplicated_df = series.firsts_with_earlier(
        duplicated_df, "copy", before=MergeableAggregate(F.sum, F.col("copy"))
    )
    actual = index_by_row(deduplicated_df, "before")
    assert actual == {
        row_key: rank - 1 or None for row_key, rank in expected_ranks.items()
    }
    assert list(actual) == sorted(
        actual, key=lambda row_key: (row_key[0] is not None, row_key)
    )


@PARAMETRIZE_SAMPLING
@pytest.mark.parametrize("side", ["next", "previous"])
def test_lead_and_lag_deduplicate_even_at_segment_boundaries(rows, sample_one_in, side):
    baseline_series, dedup_series = (
        Series(["key"], ["at", "id"], sample_one_in, has_duplicates)
        for has_duplicates in (False, True)
    )
    result = getattr(dedup_series, f"with_{side}")(
        rows.union(rows).union(rows.filter("id % 2 = 0")), "value"
    )
    assert index_by_row(result, side) == index_by_row(
        getattr(baseline_series, f"with_{side}")(rows, "value"), side
    )


@PARAMETRIZE_SAMPLING
def test_duplicates_are_numbered_once_across_segment_boundaries(
    rows, groups, sample_one_in
):
    numbered_df = Series(
        ["key"], ["at", "id"], sample_one_in, has_copies=True
    ).numbered(rows.union(rows), "number")
    assert index_by_row(numbered_df, "number") == {
        (row["key"], row["id"]): row["id"] + 1 for group in groups for row in group
    }
