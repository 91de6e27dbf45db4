"""Stream logs: compaction preserves rows and bounds the part count, and recomputation skips unrelated data."""

import pytest
from pyspark.sql import functions as F

from haulwatt.functions.clock import utc_date
from haulwatt.operators.rows import key_pushdown_filter
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import MergedLog, Table
from tests.support import (
    at,
    day,
    make_df,
    ping,
    collect_with_scan_metrics,
    corrupt_files,
    values,
)

SCHEMA = {"vehicle_id": "string", "ts": "timestamp"}


def open_log(spark, out_dir, fan_in):
    return MergedLog(
        Location(spark, out_dir), utc_date("ts"), SCHEMA, ["vehicle_id"], fan_in
    )


def sent_at(spark, *seconds):
    return make_df(spark, "telemetry", [ping(second) for second in seconds]).select(
        *SCHEMA
    )


def test_compaction_preserves_rows_and_bounds_part_count_across_restarts(
    small_spark, out_dir
):
    batches = [[1, 1], [2], [86_400, 3], [], [-5, 4], [5], [1], [86_401], [6]]
    part_counts = []
    for seconds in batches:
        log = open_log(small_spark, out_dir, fan_in=3)
        log.append(sent_at(small_spark, *seconds))
        part_counts.append(len(Table(log.location).parts()))
    assert part_counts == [1, 2, 2, 2, 4, 4, 5, 6, 3]
    assert values(log.read_days(), "ts") == sorted(
        at(second) for seconds in batches for second in seconds
    )
    assert log.days() == [day(-1), day(0), day(1)]
    assert values(log.read_days([day(1)]), "ts") == [at(86_400), at(86_401)]


def test_compacted_partition_is_not_reread_and_failed_compaction_changes_nothing(
    small_spark, out_dir, monkeypatch
):
    def fail_commit(table, version):
        raise ConnectionError("the application died")

    log = open_log(small_spark, out_dir, fan_in=2)
    for second in (0, 1, 86_400):
        log.append(sent_at(small_spark, second))
    assert corrupt_files(out_dir, f"**/utc_day={day(0)}/*.parquet")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_commit", fail_commit)
        log.append(sent_at(small_spark, 86_401))
    before_retry_df = log.read_days([day(1)])
    log.append(sent_at(small_spark, 86_401))
    assert values(before_retry_df, "ts") == [at(86_400)]
    assert values(log.read_days([day(1)]), "ts") == [at(86_400), at(86_401)]


def test_key_pushdown_skips_parquet_pages_of_other_vehicles(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    log = open_log(session, out_dir, fan_in=2)
    vehicle_id = F.format_string("V%04d", F.col("id") % 5_000).alias("vehicle_id")
    for start in (0, 500_000):
        log.append(
            session.range(start, start + 500_000).select(
                vehicle_id, F.timestamp_millis("id").alias("ts")
            )
        )
    keys_df = session.range(4_994, 5_006).select(vehicle_id)
    matches, files_read, rows_read = collect_with_scan_metrics(
        log.read_since(0).filter(key_pushdown_filter(keys_df, "vehicle_id"))
    )
    assert (len(matches), files_read) == (12 * 200, 2)
    assert rows_read <= 100_000


def test_key_pushdown_keeps_all_rows_when_keys_cannot_be_inlined(small_spark):
    df = small_spark.range(300).select(F.col("id").cast("string").alias("key"))
    # This key is deliberately not valid UTF-8.
    malformed_df = small_spark.sql("SELECT CAST(X'FF' AS string) AS key")
    key_sets = (df.limit(0), df.filter("key < '2'"), df.limit(250), malformed_df)
    assert [
        df.filter(key_pushdown_filter(keys_df, "key")).count() for keys_df in key_sets
    ] == [0, 112, 300, 300]
