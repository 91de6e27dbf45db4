"""Tests for streaming restarts, retries and late data. Uninterrupted runs are covered by the SQL definitions."""

import random
import uuid
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haulwatt.operators.archive import with_sequence_number, shipment_messages
from haulwatt.plans import exports
from haulwatt.sources import schemas, topic
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import DailyLog, Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.streaming import (
    backfill,
    board,
    faults,
    hub,
    late_loads,
    legs,
    ordering,
    silence,
    usage,
    vehicles,
)
from haulwatt.streaming.sinks import run_available_now
from tests.awkward_fleet import (
    OEM_FIELD_MAPPINGS,
    to_raw_payload,
    generate_edge_case_tables,
)
from tests.support import (
    FileStreamSource,
    assert_matches_definition,
    at,
    day,
    make_df,
    hub_messages,
    leg,
    leg_change,
    make_mapping_file_rows,
    ping,
    open_output_table,
    records,
    corrupt_files,
    to_json,
    values,
    write_warehouse,
)


def metered_ping(seconds, km, **overrides):
    return ping(
        seconds,
        cumulative_distance_km=float(km),
        cumulative_energy_kwh=float(km),
        **overrides,
    )


@pytest.mark.parametrize(
    "job",
    [
        hub.stream_route_messages,
        hub.stream_live_ingest,
        legs.stream_apply_leg_changes,
        legs.stream_customer_otif,
        vehicles.stream_daily_rollup,
        vehicles.stream_vehicle_state,
        faults.stream_fault_episodes,
        faults.stream_throttle_alerts,
        silence.stream_signal_loss,
        ordering.stream_restore_key_order,
        backfill.stream_backfill,
    ],
)
def test_stopped_stream_resumes_without_data_loss_or_duplicates(
    spark, side_by_side, awkward_dir, out_dir, job
):
    def stop_and_resume(job):
        job_dir = f"{out_dir}/{job.__name__}"
        return records(job(spark, awkward_dir, job_dir, max_batches=1)), job(
            spark, awkward_dir, job_dir
        )

    partial_rows, resumed_df = side_by_side(stop_and_resume)
    assert partial_rows and sorted(partial_rows, key=str) != sorted(
        records(resumed_df), key=str
    )
    assert_matches_definition(resumed_df, job.__name__, awkward_dir)


@pytest.fixture(scope="module")
def half_dir(tmp_path_factory):
    """Edge-case warehouse with every second row of each feed, so the remaining rows arrive both early and late."""
    tables = generate_edge_case_tables(seed=1)
    sampled_feeds = {
        name: tables[name][::2] for name in ("telemetry", "hub_messages", "leg_changes")
    }
    return write_warehouse(tmp_path_factory.mktemp("half"), **tables | sampled_feeds)


@pytest.mark.parametrize(
    "job",
    [
        hub.stream_route_messages,
        hub.stream_live_ingest,
        legs.stream_apply_leg_changes,
        vehicles.stream_daily_rollup,
        vehicles.stream_resume_from_archive,
        faults.stream_fault_episodes,
        board.stream_live_fleet_board,
        vehicles.stream_vehicle_state,
        faults.stream_throttle_alerts,
        legs.stream_customer_otif,
        silence.stream_signal_loss,
        late_loads.stream_late_load_warnings,
        backfill.stream_backfill,
    ],
)
def test_rerun_with_new_source_rows_matches_fresh_run(
    spark, side_by_side, half_dir, awkward_dir, out_dir, job
):
    def run_twice(job):
        options = {"out_dir": f"{out_dir}/{job.__name__}", "rows_per_batch": 10_000}
        job(spark, half_dir, **options)
        return job(spark, awkward_dir, **options)

    assert_matches_definition(side_by_side(run_twice), job.__name__, awkward_dir)


@pytest.fixture(scope="module")
def failing_dir(tmp_path_factory):
    """Yield a factory for output directories in which a table's second batch fails before or after its commit."""
    original_commit = Table._commit
    commit_before_failure = {}
    call_counts = Counter()
    root = tmp_path_factory.mktemp("failing")

    def fail_on_second_batch(table, version):
        path = Path(table.location.path)
        call_counts[path] += 1
        should_fail = path in commit_before_failure and call_counts[path] == 3
        if not should_fail or commit_before_failure[path]:
            original_commit(table, version)
        if should_fail:
            raise ConnectionError("the application died")

    def make_failing_dir(table, is_committed):
        output_path = root / uuid.uuid4().hex
        commit_before_failure[output_path / table] = is_committed
        return str(output_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", fail_on_second_batch)
        yield make_failing_dir


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (legs.stream_customer_otif, "current_legs"),
        (faults.stream_throttle_alerts, "passed_alerts"),
        (vehicles.stream_vehicle_state, "vehicle_state"),
        (late_loads.stream_late_load_warnings, "load_estimates"),
        (silence.stream_signal_loss, "ended_contacts"),
        (backfill.stream_backfill, "hourly_feed_counts"),
    ],
)
@pytest.mark.parametrize("is_committed", [False, True])
def test_partially_failed_batch_is_retried(
    small_spark, side_by_side, awkward_dir, failing_dir, job, table, is_committed
):
    def fail_and_retry(job, table, is_committed):
        out_dir = failing_dir(table, is_committed)
        with pytest.raises(StreamingQueryException, match="the application died"):
            job(small_spark, awkward_dir, out_dir)
        return job(small_spark, awkward_dir, out_dir)

    assert_matches_definition(side_by_side(fail_and_retry), job.__name__, awkward_dir)


@pytest.fixture(scope="module")
def mostly_ordered_dir(tmp_path_factory):
    """Edge-case warehouse with telemetry in order except for a few late rows, so most batches are append-only."""
    tables = generate_edge_case_tables(seed=3)
    for row in tables["telemetry"]:
        is_late = random.Random(row["event_id"]).random() < 0.01
        row["received_at"] = row["ts"] + timedelta(hours=30 * is_late)
    return write_warehouse(tmp_path_factory.mktemp("ordered"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        vehicles.stream_vehicle_state,
        vehicles.stream_resume_from_archive,
        faults.stream_fault_episodes,
        faults.stream_throttle_alerts,
        silence.stream_signal_loss,
    ],
)
def test_small_batches_produce_same_result(
    spark, side_by_side, mostly_ordered_dir, job
):
    result_df = side_by_side(
        lambda job: job(spark, mostly_ordered_dir, rows_per_batch=300)
    )
    assert_matches_definition(result_df, job.__name__, mostly_ordered_dir)


def test_late_message_rewrites_only_affected_partitions(spark, out_dir):
    daily_usage = usage.DailyUsage(Location(spark, out_dir))
    other_pings = [metered_ping(86_400 * n, n, vehicle_id="V2") for n in range(30)]
    daily_usage.absorb(
        make_df(
            spark,
            "telemetry",
            [metered_ping(0, 0), metered_ping(86_400 * 20, 100), *other_pings],
        )
    )
    old_paths = set(daily_usage.table.folders())
    daily_usage.absorb(make_df(spark, "telemetry", [metered_ping(86_400 * 3, 30)]))
    rewritten_partitions = sorted(
        Path(path).name for path in set(daily_usage.table.folders()) - old_paths
    )
    assert rewritten_partitions == [f"utc_day={day(offset)}" for offset in (0, 3, 20)]
    v1_usage_df = daily_usage.read().filter("vehicle_id = 'V1'")
    assert values(v1_usage_df, "report_date", "distance_km") == [
        (day(0), 30),
        (day(3), 70),
        (day(20), 0),
    ]


def test_in_order_batch_does_not_read_old_partitions(spark, out_dir):
    daily_usage = usage.DailyUsage(Location(spark, out_dir))
    daily_usage.absorb(
        make_df(spark, "telemetry", [metered_ping(0, 0), metered_ping(86_400, 1)])
    )
    corrupt_files(min(daily_usage.table.folders()))
    daily_usage.absorb(make_df(spark, "telemetry", [metered_ping(2 * 86_400, 2)]))
    assert (daily_usage.table.days(), daily_usage.summary().count()) == (
        {day(0), day(1), day(2)},
        1,
    )


def test_late_pings_add_and_retract_signal_loss_alerts(small_spark, tmp_path, out_dir):
    source = FileStreamSource(small_spark, tmp_path / "inbox")
    location = Location(small_spark, out_dir)

    def process_batch(*pings):
        source.deliver(*pings)
        run_available_now(silence.signal_loss_writer(source.stream, location))
        return values(silence.signal_losses(location), "vehicle_id", "last_heard_at")

    assert process_batch(
        ping(0, route_id="R1"), ping(1_200), ping(9_000, vehicle_id="V3")
    ) == [("V1", at())]
    assert process_batch(
        ping(600, route_id="R1"), ping(60, vehicle_id="V2", is_charging=True)
    ) == [("V2", at(60))]


def test_overdue_legs_are_aggregated_into_one_subtotal_until_arrival(
    small_spark, tmp_path, out_dir
):
    source = FileStreamSource(small_spark, tmp_path / "inbox", "leg_changes")

    def make_change(n, change_seq=1, **overrides):
        return leg_change(
            f"L{n}",
            change_seq,
            **{"customer_id": "C1", "promised_arrival_at": at(n)} | overrides,
        )

    source.deliver(*map(make_change, range(1, 10)))
    source.deliver(
        make_change(
            1, 2, changed_at=at(9), actual_arrival_at=at(9), delivered_on_time=False
        )
    )
    source.deliver(
        make_change(2, 2, actual_arrival_at=at(2), delivered_on_time=True),
        make_change(3, 2, customer_id="C2"),
        make_change(1),
    )
    run_available_now(
        legs.customer_standing_writer(source.stream, Location(small_spark, out_dir))
    )
    otif_df = open_output_table(small_spark, out_dir, "customer_otif").read()
    assert values(otif_df, *otif_df.columns) == [
        ("C1", 8, 6, 5, 2, 1, 0.5),
        ("C2", 1, 1, 1, 0, 0, None),
    ]
    assert (
        open_output_table(small_spark, out_dir, "customer_counts").read().count() == 4
    )


def test_stream_resumes_from_persisted_handoff(spark, warehouse, out_dir):
    archived = [metered_ping(0, 100), metered_ping(60, 110)]
    exports.rebuild_history(
        spark, warehouse(telemetry=archived), out_dir, stage="pings"
    )
    live = [
        metered_ping(seconds, km, ingested_by="event_hub_stream")
        for seconds, km in [(30, 0), (90, 115), (120, 118)]
    ]
    resumed_df = vehicles.stream_resume_from_archive(
        spark,
        warehouse(telemetry=live),
        out_dir,
        rows_per_batch=2,
        handoff_dir=f"{out_dir}/handoff",
    )
    assert values(
        resumed_df, "has_handoff", "live_count", "handoff_step_km", "live_km"
    ) == [(True, 2, 5, 3)]


def test_board_closes_archived_legs_and_retracts_superseded_ping(
    spark, warehouse, out_dir, caplog
):
    mappings = make_mapping_file_rows(
        {
            "oem_config.json": {
                "Alpha": {"telemetry_fields": OEM_FIELD_MAPPINGS["Alpha"]}
            }
        }
    )
    archived_legs = [leg("open"), leg("closed", -9, actual_arrival_at=at())]
    data_dir = warehouse(
        telemetry=[ping(5, soc_pct=40.0)], legs=archived_legs, mapping_files=mappings
    )
    location = Location(spark, out_dir)
    dialects = Warehouse(spark, data_dir).lookups.dialects()
    assert (
        board.FleetBoard(location / "fresh", location, dialects).table.read().isEmpty()
        and "no handoff" in caplog.text
    )

    exports.rebuild_history(spark, data_dir, out_dir, stage="pings")
    change = {"message_type": "shipment", "change_seq": 2}
    duplicates = [to_raw_payload(ping(seconds, event_id="twice")) for seconds in (1, 9)]
    messages = hub_messages(
        [
            *duplicates,
            leg("open", actual_arrival_at=at(7), **change),
            leg("closed", 99, **change),
        ]
    )
    fleet_board = board.FleetBoard(location, location, dialects)
    columns = (
        "state_from",
        "soc_pct",
        "dispatch_id",
        "actual_arrival_at",
        "closed_since_handoff",
    )
    fleet_board.apply(make_df(spark, "hub_messages", messages[1:]))
    assert values(fleet_board.table.read(), *columns) == [
        ("live", 50, "open", at(7), 1)
    ]
    fleet_board.apply(make_df(spark, "hub_messages", messages[:1]))
    assert values(fleet_board.table.read(), *columns) == [
        ("handoff", 40, "open", at(7), 1)
    ]


def test_board_loads_newer_archive_and_preserves_streamed_updates(
    spark, warehouse, out_dir
):
    arrival = leg(
        "second", 60, actual_arrival_at=at(90), message_type="shipment", change_seq=2
    )
    live_dir = warehouse(hub_messages=hub_messages([arrival]))
    archive_dir = f"{out_dir}/archive"

    def refresh_board(**archive_tables):
        if archive_tables:
            exports.rebuild_history(
                spark, warehouse(**archive_tables), archive_dir, stage="pings"
            )
        board_df = board.stream_live_fleet_board(spark, live_dir, out_dir, archive_dir)
        return values(
            board_df,
            "soc_pct",
            "dispatch_id",
            "actual_arrival_at",
            "closed_since_handoff",
        )

    assert refresh_board(
        telemetry=[ping(soc_pct=40.0)], legs=[leg("withdrawn", 99)]
    ) == [(40, "withdrawn", None, 0)]
    assert refresh_board(
        telemetry=[ping(70, soc_pct=35.0)], legs=[leg("second", 60)]
    ) == [(35, "second", at(90), 1)]
    version = open_output_table(spark, out_dir, "board_legs").version()
    assert refresh_board() == [(35, "second", at(90), 1)]
    assert open_output_table(spark, out_dir, "board_legs").version() == version


def test_buffered_messages_are_reported_and_released_once_with_bodies(spark, out_dir):
    def process_batch(*positions):
        rows = [
            ("V1", n, "telemetry", f"r{n}", at(), at(n), f"body {n}") for n in positions
        ]
        columns = [
            "message_key",
            "key_position",
            "kind",
            "record_id",
            "event_at",
            "arrived_at",
            "body",
        ]
        resequencer = ordering.Resequencer(Location(spark, out_dir))
        resequencer.apply(spark.createDataFrame(rows, columns))
        released_df = resequencer.released.read()
        waiting_df = resequencer.waiting.read()
        return values(released_df, "body"), values(
            waiting_df, "missing_position", "held_count"
        )

    assert process_batch(1, 3, 3, 5) == (["body 1"], [(2, 2)])
    assert (
        process_batch(2, 1, 3)
        == process_batch(2, 1, 3)
        == (["body 1", "body 2", "body 3"], [(4, 1)])
    )


def test_released_message_parts_are_compacted(small_spark, out_dir, monkeypatch):
    monkeypatch.setattr(ordering, "_PARTS_PER_MERGE", 2)
    resequencer = ordering.Resequencer(Location(small_spark, out_dir))
    columns = [
        "message_key",
        "key_position",
        "kind",
        "record_id",
        "event_at",
        "arrived_at",
        "body",
    ]
    for n in range(1, 5):
        resequencer.apply(
            small_spark.createDataFrame(
                [("V1", n, "rollup", f"r{n}", at(), at(), "")], columns
            )
        )
    assert len(resequencer.released.parts()) == 2
    assert values(resequencer.released.read(), "key_position") == [1, 2, 3, 4]


@pytest.mark.parametrize("rows_appended", [0, 1])
def test_silver_contains_each_ping_once_after_failed_append(
    small_spark, warehouse, out_dir, monkeypatch, rows_appended
):
    mappings = make_mapping_file_rows(
        {
            "oem_config.json": {
                "Alpha": {"telemetry_fields": OEM_FIELD_MAPPINGS["Alpha"]}
            }
        }
    )
    messages = hub_messages(
        to_raw_payload(ping(event_id=event_id)) for event_id in "aba"
    )
    data_dir = warehouse(hub_messages=messages, mapping_files=mappings)
    original_append = DailyLog.append

    def append_then_fail(log, df):
        original_append(log, df.limit(rows_appended))
        raise ConnectionError("the application died")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the application died"
    ):
        patch.setattr(DailyLog, "append", append_then_fail)
        hub.stream_live_ingest(small_spark, data_dir, out_dir, rows_per_batch=3)
    assert values(
        hub.stream_live_ingest(small_spark, data_dir, out_dir), "event_id"
    ) == ["a", "b"]


def test_live_ingest_drops_late_duplicates_without_state_store(
    spark, warehouse, out_dir
):
    mappings = make_mapping_file_rows(
        {
            "oem_config.json": {
                "Alpha": {"telemetry_fields": OEM_FIELD_MAPPINGS["Alpha"]}
            }
        }
    )
    events = [("a", 86_399), ("a", 86_401), ("b", 10 * 86_400), ("a", 30 * 86_400)]
    messages = [
        {
            "sequence_number": n,
            "enqueued_at": at(seconds),
            "body": to_json(to_raw_payload(ping(seconds, event_id=event_id))),
        }
        for n, (event_id, seconds) in enumerate(events)
    ]
    for count in (1, 4):
        data_dir = warehouse(hub_messages=messages[:count], mapping_files=mappings)
        result_df = hub.stream_live_ingest(spark, data_dir, out_dir, rows_per_batch=4)
    assert values(result_df, "event_id", "ts") == [
        ("a", at(86_399)),
        ("b", at(days=10)),
    ]
    assert values(
        hub.open_silver_table(Location(spark, out_dir)).read_days(), "event_id"
    ) == ["a", "b"]
    assert not list(Path(out_dir).glob("checkpoints/*/state"))


def test_sequence_header_takes_precedence_over_kafka_offset(spark):
    rows = [("V1", f"body {n}", n) for n in (1, 2, 3)]
    messages_df = spark.createDataFrame(
        rows, ["message_key", "body", "sequence_number"]
    )
    kafka_df = topic.to_kafka(messages_df).selectExpr(
        "*", "100L - int(right(value, 1)) AS offset", "now() AS timestamp"
    )
    assert values(topic.from_kafka(kafka_df), "sequence_number", "body") == [
        (n, f"body {n}") for n in (1, 2, 3)
    ]
    assert values(topic.from_kafka(kafka_df.drop("headers")), "sequence_number") == [
        97,
        98,
        99,
    ]


def test_writer_accepts_any_streaming_source(spark, tmp_path, out_dir):
    input_dir = str(tmp_path / "inbox")

    def process_batch(*pings):
        make_df(spark, "telemetry", pings).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(
            schemas.to_ddl(schemas.TELEMETRY_SCHEMA)
        ).parquet(input_dir)
        writer = vehicles.vehicle_state_writer(stream_df, Location(spark, out_dir))
        writer.trigger(availableNow=True).start().awaitTermination()
        return values(
            open_output_table(spark, out_dir, "vehicle_state").read(),
            "distance_km",
            "milestone_count",
        )

    assert process_batch(metered_ping(0, 100), metered_ping(60, 140)) == [(40, 0)]
    assert process_batch(metered_ping(120, 150)) == [(50, 1)]
    # An earlier initial odometer reading shifts every milestone: 140 and 150 now each cross a 50 km boundary.
    assert process_batch(
        metered_ping(-86_400, 0), metered_ping(120, 150, event_id="twin")
    ) == [(150, 2)]


def test_leg_changes_round_trip_through_kafka_schema(
    spark, awkward_dir, tmp_path, out_dir
):
    outgoing_df = topic.to_kafka(
        with_sequence_number(
            shipment_messages(Warehouse(spark, awkward_dir)["leg_changes"])
        )
    )
    kafka_df = outgoing_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "0L AS offset",
        "now() timestamp",
    )
    kafka_df.write.parquet(str(tmp_path / "broker"))
    incoming_df = topic.from_kafka(
        spark.readStream.schema(kafka_df.schema).parquet(str(tmp_path / "broker"))
    )
    writer = legs.leg_table_writer(
        hub.decode_leg_changes(incoming_df), Location(spark, out_dir)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    current_legs_df = (
        legs.current_legs(Location(spark, out_dir)).read().drop("last_heard_at")
    )
    assert_matches_definition(current_legs_df, "stream_apply_leg_changes", awkward_dir)


def test_increments_are_recorded_and_loaded_once(spark, awkward_dir, out_dir):
    usage.incremental_daily_usage(spark, awkward_dir, out_dir, max_increments=1)
    assert len((Location(spark, out_dir) / "loaded").names()) == 1
    result_df = usage.incremental_daily_usage(spark, awkward_dir, out_dir)
    assert_matches_definition(result_df, "incremental_daily_usage", awkward_dir)
    partition_paths = open_output_table(spark, out_dir, "daily_usage").folders()
    usage.incremental_daily_usage(spark, awkward_dir, out_dir)
    assert open_output_table(spark, out_dir, "daily_usage").folders() == partition_paths


def test_increment_with_new_rows_is_reloaded(spark, warehouse, out_dir):
    initial_pings = [metered_ping(0, 0), metered_ping(60, 5)]
    usage.incremental_daily_usage(spark, warehouse(telemetry=initial_pings), out_dir)
    result_df = usage.incremental_daily_usage(
        spark, warehouse(telemetry=[*initial_pings, metered_ping(9_000, 12)]), out_dir
    )
    assert values(result_df, "interval_count", "distance_km") == [(2, 12)]


def test_live_ingest_records_rejected_pings_with_reasons(spark, warehouse, out_dir):
    # The malformed body is synthetic test data.
    bodies = [
        to_raw_payload(ping(10 * 365 * 86_400)),
        to_raw_payload(ping(event_id="good")),
        to_raw_payload(ping(-4_000)),
        to_raw_payload(ping(soc_pct=0.0)),
        "<timeout>",
        leg("L1") | {"message_type": "shipment"},
        to_raw_payload(ping(event_id="good")),
        to_raw_payload(ping(event_id="after the future stamp")),
    ]
    messages = hub_messages(bodies)
    mappings = make_mapping_file_rows(
        {
            "oem_config.json": {
                "Alpha": {"telemetry_fields": OEM_FIELD_MAPPINGS["Alpha"]}
            }
        }
    )
    silver_df = hub.stream_live_ingest(
        spark, warehouse(hub_messages=messages, mapping_files=mappings), out_dir
    )
    assert values(silver_df, "event_id") == ["after the future stamp", "good"]
    assert values(spark.read.parquet(f"{out_dir}/bronze"), "body") == sorted(
        message["body"] for message in messages
    )
    rejected_df = spark.read.parquet(f"{out_dir}/screened").filter(
        "shelf <> 'clean' AND body IS NOT NULL"
    )
    assert values(rejected_df, "sequence_number", "shelf", "reasons") == [
        (0, "quarantine", ["future"]),
        (2, "late", ["late"]),
        (3, "quarantine", ["soc_pegged"]),
        (4, "quarantine", ["not_a_json_object"]),
    ]


def test_routing_starts_at_given_timestamp_and_preserves_bodies(
    spark, awkward_dir, out_dir
):
    hub.stream_route_messages(spark, awkward_dir, out_dir, since=at())
    expected_df = Warehouse(spark, awkward_dir)["hub_messages"].filter(
        F.col("enqueued_at") >= at()
    )
    routed_df = spark.read.parquet(f"{out_dir}/routed")
    assert values(routed_df, "sequence_number", "body") == values(
        expected_df, "sequence_number", "body"
    )
    partitions = {path.name for path in Path(out_dir, "routed").glob("kind=*")}
    assert partitions == {
        "kind=telemetry",
        "kind=shipment",
        "kind=rollup",
        "kind=dead_letter",
    }
