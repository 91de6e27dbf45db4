"""Decode exported files and messages without Spark and compare them with the source data."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from haulwatt.plans import exports
from haulwatt.sources.paths import Location
from haulwatt.sources.topic import Topic
from tests.awkward_fleet import OEM_FIELD_MAPPINGS
from tests.support import (
    assert_same_table,
    at,
    make_mapping_file_rows,
    ping,
    open_output_table,
    records,
    run_sql,
    to_json,
    values,
)

OUTPUTS = (
    "daily_rollup",
    "truck_pings",
    "pod_pings",
    "shipments",
    "handoff",
    "weather_hourly",
)


def decode(text):
    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs), text
        return dict(pairs)

    return json.loads(text, object_pairs_hook=reject_duplicate_keys)


def as_json_values(row):
    def convert(value):
        if isinstance(value, datetime):
            return value.isoformat().replace("+00:00", "Z")
        return value.isoformat() if isinstance(value, date) else value

    return {name: convert(value) for name, value in row.items()}


def read_source_rows(data_dir, table):
    return [
        as_json_values(row)
        for row in run_sql(data_dir, f"SELECT DISTINCT * FROM {table}").to_pylist()
    ]


def read_output_lines(spark, out_dir, table_name, partition=""):
    (table_dir,) = open_output_table(spark, out_dir, table_name).folders()
    text = "".join(
        path.read_bytes().decode()
        for path in sorted(Path(table_dir, partition).glob("part-*"))
    )
    return text.split("\n")[:-1]


def test_dialect_export_preserves_values_under_oem_field_names(
    spark, awkward_dir, out_dir
):
    for _ in range(2):
        exported = records(exports.export_dialect_archive(spark, awkward_dir, out_dir))
    exported_by_id = {row["event_id"]: row for row in exported}
    sources = read_source_rows(awkward_dir, "telemetry")
    assert len(exported) == len(sources)
    for source in sources:
        row = exported_by_id[source["event_id"]]
        keys = OEM_FIELD_MAPPINGS.get(
            source["oem"],
            {"soc": "soc_pct", "speed": "speed_kmh", "energy": "cumulative_energy_kwh"},
        )
        readings = {"soc": source.pop("soc_pct"), "speed": source.pop("speed_kmh")}
        readings["energy"] = source["cumulative_energy_kwh"]
        id_key = "pod_id" if source["vehicle_type"] == "autonomous_pod" else "truck_id"
        source |= {id_key: source.pop("vehicle_id"), "timestamp": source.pop("ts")}
        del source["received_at"]
        assert decode(row["line_text"]) == source | {
            keys[name]: value for name, value in readings.items()
        }
        assert (row["id_key"], row["timestamp_text"]) == (id_key, source["timestamp"])
        assert all(
            (row[f"{name}_key"], row[f"{name}_value"]) == (keys[name], readings[name])
            for name in keys
        )
    pods = [
        row["line_text"]
        for row in exported_by_id.values()
        if row["vehicle_type"] == "autonomous_pod"
    ]
    assert sorted(
        read_output_lines(
            spark, out_dir, "dialect_archive", "vehicle_type=autonomous_pod"
        )
    ) == sorted(pods)


def test_exported_timestamps_are_truncated_to_seconds(spark, warehouse):
    exported = exports.export_dialect_archive(spark, warehouse(telemetry=[ping(1.9)]))
    assert values(exported, "timestamp_text") == ["2025-02-03T00:00:01Z"]


def test_alias_collision_preserves_both_values(spark, warehouse):
    aliases = make_mapping_file_rows(
        {"oem_config.json": {"Alpha": {"telemetry_fields": {"soc": "latitude"}}}}
    )
    data_dir = warehouse(telemetry=[ping()], mapping_files=aliases)
    (line,) = values(exports.export_dialect_archive(spark, data_dir), "line_text")
    assert (decode(line)["latitude"], decode(line)["soc_pct"]) == (60, 50)


def test_truncating_to_byte_budget_preserves_leading_lines(spark, awkward_dir, out_dir):
    report = records(
        exports.budget_archive_files(
            spark, awkward_dir, out_dir, budgets=[9_000, 40_000]
        )
    )
    assert any(row["dropped_lines"] for row in report)
    lines = run_sql(awkward_dir, "FROM archive_lines ORDER BY line_id").to_pylist()
    for row in report:
        original = [
            line["line_text"] for line in lines if line["file_name"] == row["file_name"]
        ]
        partition = f"file_name={row['file_name']}/budget_bytes={row['budget_bytes']}"
        assert (
            read_output_lines(spark, out_dir, "budgeted_files", partition)
            == original[: row["kept_lines"]]
        )


def test_archive_is_complete_and_sorted_by_time(spark, awkward_dir, out_dir):
    exports.rebuild_history(spark, awkward_dir, out_dir)
    sources = {
        "daily_rollup": ("vehicle_days", "report_date"),
        "pod_pings": ("telemetry WHERE vehicle_type = 'autonomous_pod'", "ts"),
        "shipments": ("legs", "dispatched_at"),
        "weather_hourly": ("weather_hours", "observed_at"),
    }
    sizes = dict(
        values(
            open_output_table(spark, out_dir, "all_stage_report").read(),
            "output_name",
            "byte_count",
        )
    )
    for name, (table, time_col) in sources.items():
        lines = read_output_lines(spark, out_dir, name)
        rows = [decode(line) for line in lines]
        assert sorted(rows, key=str) == sorted(
            read_source_rows(awkward_dir, table), key=str
        )
        assert [row[time_col] for row in rows] == sorted(row[time_col] for row in rows)
        assert sizes[name] == sum(len(line.encode()) + 1 for line in lines)
    assert open_output_table(spark, out_dir, "state_after_rollup").read().count() == 6


def test_running_stages_separately_matches_full_rebuild(
    spark, awkward_dir, out_dir, caplog
):
    pings = exports.rebuild_history(spark, awkward_dir, out_dir, stage="pings")
    assert "no rollup state" in caplog.text
    rollup = exports.rebuild_history(spark, awkward_dir, out_dir, stage="rollup")
    assert_same_table(
        pings.union(rollup).toArrow(),
        exports.rebuild_history(spark, awkward_dir).toArrow(),
    )

    before = {
        name: open_output_table(spark, out_dir, name).folders() for name in OUTPUTS
    }
    exports.rebuild_history(spark, awkward_dir, out_dir, stage="weather")
    assert [
        name
        for name in OUTPUTS
        if open_output_table(spark, out_dir, name).folders() != before[name]
    ] == ["weather_hourly"]
    with pytest.raises(ValueError, match="stage must be"):
        exports.rebuild_history(spark, awkward_dir, out_dir, stage="everything")


def test_published_messages_decode_to_source_rows_in_order(spark, awkward_dir, out_dir):
    expected = defaultdict(list)
    for row in read_source_rows(awkward_dir, "telemetry"):
        expected[row["vehicle_id"]].append(
            (row["ts"], "telemetry", row["event_id"], row)
        )
    for row in read_source_rows(awkward_dir, "vehicle_days"):
        expected[row["vehicle_id"]].append(
            (f"{row['report_date']}T00:00:00Z", "rollup", row["report_date"], row)
        )
    for row in read_source_rows(awkward_dir, "leg_changes"):
        record_id = f"{row['dispatch_id']}:{row['change_seq']}"
        body = row | {"message_type": "shipment"}
        expected[row["vehicle_id"]].append(
            (row["changed_at"], "shipment", record_id, body)
        )
    ordered = [
        (key, n, *message)
        for key in sorted(expected)
        for n, message in enumerate(sorted(expected[key]), 1)
    ]

    result = records(
        exports.publish_keyed_messages(spark, awkward_dir, out_dir),
        "message_key",
        "key_position",
    )
    get_columns = itemgetter(
        "message_key", "key_position", "event_at", "kind", "record_id", "body"
    )
    assert [
        get_columns(as_json_values(row | {"body": decode(row["body"])}))
        for row in result
    ] == ordered
    consumed = records(Topic(Location(spark, out_dir) / "topic").read_in_order())
    assert [decode(message["body"]) for message in consumed] == [
        message[-1] for message in ordered
    ]
    report = records(open_output_table(spark, out_dir, "publish_report").read())
    assert (
        sum(row["sent"] for row in report)
        == sum(row["expected"] for row in report)
        == len(ordered)
    )


def test_publish_filters_by_family_and_grain(spark, awkward_dir):
    result = exports.publish_keyed_messages(
        spark, awkward_dir, families=["autonomous_pod"], grain="daily"
    )
    assert set(values(result, "message_key", "kind")) == {("V3", "rollup")}


@pytest.mark.parametrize(("asked", "sent"), [(0, 1), (99, 25)])
def test_round_trip_clamps_batch_size_and_ignores_existing_duplicates(
    spark, warehouse, out_dir, asked, sent
):
    pings = [ping(0.5, vehicle_id=f"V{number:02d}") for number in range(30)]
    future_ts = at() + timedelta(days=36_500)
    existing = [
        {"sequence_number": n, "enqueued_at": future_ts, "body": to_json(row)}
        for n, row in enumerate(pings)
    ]
    result = exports.hub_round_trip(
        spark,
        warehouse(telemetry=pings, hub_messages=existing),
        out_dir,
        vehicle_count=asked,
    )
    assert values(result, "event_id", "ts", "received_count") == [
        (row["event_id"], at(0.5), 1) for row in pings[:sent]
    ]
    assert values(
        open_output_table(spark, out_dir, "delivery_report").read(), "status", "count"
    ) == [("delivered", sent)]
