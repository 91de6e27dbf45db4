"""Hash-bucketed tables: correctness against a reference dict, and data skipping on lookups."""

import random

import pytest
from pyspark.sql import functions as F

from haulwatt.sources.keyed import KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import Table
from haulwatt.streaming import hub, legs
from haulwatt.streaming.sinks import run_available_now
from tests.support import (
    FileStreamSource,
    make_df,
    leg_change,
    collect_with_scan_metrics,
    corrupt_files,
    values,
)


@pytest.fixture(scope="module")
def session(spark):
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", "false")
    non_adaptive_session.conf.set("spark.sql.shuffle.partitions", "2")
    return non_adaptive_session


def ids(session, start, end, column_name="event_id"):
    return session.range(start, end, numPartitions=2).select(
        F.md5(F.col("id").cast("string")).alias(column_name)
    )


def test_upserts_deletes_and_compaction_match_reference_dict(session, out_dir):
    table, rng, expected = (
        KeyedTable(Location(session, out_dir), ["name", "part"], 40),
        random.Random(0),
        {},
    )

    def to_df(entries):
        changes = [
            leg_change(name, part, cargo_weight_kg=value)
            for (name, part), value in entries.items()
        ]
        df = make_df(session, "leg_changes", changes).select(
            "dispatch_id", "change_seq", "cargo_weight_kg"
        )
        return df.toDF("name", "part", "value").coalesce(1)

    def sample_keys(count):
        return [
            (f"it's ${{k}} {rng.randrange(150)}", rng.randrange(2))
            for _ in range(count)
        ]

    table.replace(to_df({}))
    for step in range(14):
        upserts, deletes = dict.fromkeys(
            sample_keys(rng.choice([0, 20, 20, 90])), step
        ), dict.fromkeys(sample_keys(step % 3 * 9))
        table.put(to_df(upserts), to_df(deletes))
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        lookup_keys = dict.fromkeys(sample_keys([0, 3, 200][step % 3]))
        names = {name for name, _ in lookup_keys}
        matches = values(table.lookup(to_df(lookup_keys)), "name", "part", "value")
        assert matches == sorted(
            (*key, value) for key, value in expected.items() if key[0] in names
        )
    assert values(table.read(), "name", "part", "value") == sorted(
        (*key, value) for key, value in expected.items()
    )
    assert len(table.folders()) <= 6
    with pytest.raises(TypeError, match="KeyedTable"):
        Table(table.location).read()


def test_ping_batch_lookup_scans_small_fraction_of_stored_ids(session, out_dir):
    index = KeyedTable(
        Location(session, out_dir) / "silver_ids", ["event_id"], rows_per_bucket=4_000
    )
    index.replace(ids(session, 0, 200_000))
    index.put(ids(session, 200_000, 203_000))
    existing_id_df = ids(session, 7, 8)

    def measure_lookup(new_id_count):
        batch_df = ids(session, 500_000, 500_000 + new_id_count).union(existing_id_df)
        matches, files_read, rows_read = collect_with_scan_metrics(
            hub.silver_ids(Location(session, out_dir)).lookup(batch_df)
        )
        assert matches == [existing_id_df.first().asDict()]
        return files_read, rows_read / 203_000

    # New ids hash to nearly all 64 buckets, so the data skipping comes from Bloom filters, not bucket pruning.
    files_read, fraction_read = measure_lookup(300)
    assert files_read > 60 and fraction_read < 0.04
    files_read, fraction_read = measure_lookup(100_000)
    assert files_read < 6 and fraction_read < 0.1


def test_change_batch_reads_only_matching_bucket_files(session, tmp_path, out_dir):
    location = Location(session, out_dir)
    source = FileStreamSource(session, tmp_path / "inbox", "leg_changes")
    writer = legs.leg_table_writer(source.stream, location)
    table = legs.current_legs(location)
    seed_df = table.read().unionByName(
        ids(session, 0, 160_000, "dispatch_id"), allowMissingColumns=True
    )
    KeyedTable(table.location, table.key, rows_per_bucket=5_000).replace(
        seed_df.fillna({"change_seq": 1})
    )
    (dispatch_id,) = values(ids(session, 5, 6, "dispatch_id"), "dispatch_id")
    keys_df = make_df(session, "leg_changes", [leg_change(dispatch_id)])
    matches, files_read, rows_read = collect_with_scan_metrics(table.lookup(keys_df))
    assert (len(matches), files_read) == (1, 1) and rows_read < 160_000 / 25

    (matching_file,) = table.lookup(keys_df).inputFiles()
    for bucket in (
        bucket for bucket in range(32) if f"/bucket={bucket}/" not in matching_file
    ):
        corrupt_files(out_dir, f"**/bucket={bucket}/*.parquet")
    source.deliver(leg_change(dispatch_id, 3))
    source.deliver(leg_change(dispatch_id, 2))
    run_available_now(writer)
    assert (
        values(table.lookup(keys_df), "change_seq") == [3] and len(table.folders()) == 2
    )
