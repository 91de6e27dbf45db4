"""Test manifest-based staging, archive round trips and the scheduled refresh."""

from pathlib import Path

import pytest

from haulwatt.plans import dashboards, exports, loads, refresh
from haulwatt.sources.paths import Location
from tests.awkward_fleet import OEM_FIELD_MAPPINGS, to_raw_payload
from tests.support import (
    at,
    day,
    hub_messages,
    leg,
    leg_change,
    make_mapping_file_rows,
    make_archive_line_rows,
    ping,
    open_output_table,
    records,
    values,
    vehicle,
    vehicle_day,
    write_files,
)

OEM_CONFIG_FILES = {
    "oem_config.json": {
        name: {"telemetry_fields": keys} for name, keys in OEM_FIELD_MAPPINGS.items()
    }
}


def with_manifest(files, *missing_files):
    entries = [
        {"folder": "", "file": name, "format": name.rpartition(".")[2]}
        for name in [*files, *missing_files]
    ]
    return {**files, "manifest.json": entries}


def test_exported_history_reloads_as_file_drop(spark, warehouse, out_dir):
    mapping_tables = {"mapping_files": make_mapping_file_rows(OEM_CONFIG_FILES)}
    data_dir = warehouse(
        telemetry=[ping(event_id="a")], vehicle_days=[vehicle_day(3)], **mapping_tables
    )
    exports.rebuild_history(spark, data_dir, out_dir, stage="rollup", with_drop=True)
    (drop_dir,) = open_output_table(spark, out_dir, "drop").folders()
    assert (Path(drop_dir) / "manifest.json").is_file()
    pings_df = loads.conform_archive_telemetry(
        spark, warehouse(**mapping_tables), drop_dir=drop_dir
    )
    assert values(pings_df, "event_id", "vehicle_id", "ts", "soc_pct") == [
        ("a", "V1", at(), 50)
    ]
    assert values(
        loads.load_rollup_history(spark, warehouse(), drop_dir=drop_dir), "report_date"
    ) == [day(3)]


def test_refresh_merges_all_sources_and_preserves_gold_tables_on_failure(
    spark, warehouse, out_dir, monkeypatch
):
    def make_metered_ping(seconds, kwh, **overrides):
        return ping(
            seconds,
            cumulative_distance_km=kwh / 2,
            cumulative_energy_kwh=float(kwh),
            **overrides
        )

    files = {
        "truck_pings.ndjson": [
            to_raw_payload(make_metered_ping(60, 150)),
            to_raw_payload(make_metered_ping(61, 900, latitude=None)),
        ],
        "shipments.ndjson": [leg("filed", 500), leg("incomplete", route_id=None)],
        "daily_rollup.ndjson": [
            vehicle_day(0, vehicle_id="V2", date=day(-1), cumulative_energy_kwh=50.0)
        ],
    }
    data_dir = warehouse(
        telemetry=[make_metered_ping(0, 0)],
        legs=[leg("stored")],
        leg_changes=[
            leg_change("filed", dispatched_at=at(500), planned_distance_km=22)
        ],
        vehicles=[vehicle()],
        archive_lines=make_archive_line_rows(files),
        hub_messages=hub_messages(
            [
                to_raw_payload(make_metered_ping(300, 300)),
                to_raw_payload(make_metered_ping(302, 999)),
                {"message_type": "shipment"},
            ]
        ),
        mapping_files=make_mapping_file_rows(
            {
                **OEM_CONFIG_FILES,
                "trucks.json": [{"truck_id": "V2", "battery_capacity_kwh": 100}],
            }
        ),
    )
    summary_rows = records(refresh.refresh_lakehouse(spark, data_dir, out_dir))
    metrics = {
        (row.pop("dashboard").split("_")[0], row.pop("column_name")): tuple(
            row.values()
        )
        for row in summary_rows
    }
    assert len(metrics) == 21
    assert metrics["asset", "cycle_count"] == (1, 2, 0, 1.5)
    assert metrics["ops", "total_km"] == (1, 1, 78, 100)
    assert metrics["sustainability", "energy_kwh"] == (0, 1, 0, 300)
    quarantine_tables = ("ping_quarantine", "hub_quarantine", "shipment_quarantine")
    expected_reasons = [[["null_latitude"]], [["future"]], [["null_route_id"]]]
    assert [
        values(open_output_table(spark, out_dir, name).read(), "reasons")
        for name in quarantine_tables
    ] == expected_reasons

    def snapshot_tables():
        table_names = (
            "vehicles",
            "telemetry",
            "legs",
            "vehicle_days",
            *quarantine_tables,
        )
        return [
            sorted(map(str, records(open_output_table(spark, out_dir, name).read())))
            for name in table_names
        ]

    def raise_connection_error(*_):
        raise ConnectionError("the application died")

    snapshot_before = snapshot_tables()
    monkeypatch.setattr(
        dashboards.attribution, "customer_emissions", raise_connection_error
    )
    with pytest.raises(ConnectionError):
        refresh.refresh_lakehouse(spark, data_dir, out_dir)
    assert snapshot_tables() == snapshot_before
    gold_tables = ("asset_health", "operations", "sustainability")
    assert {
        open_output_table(spark, out_dir, name).version() for name in gold_tables
    } == {1}
    assert [
        df.count() for df in refresh.gold_tables(Location(spark, out_dir)).read()
    ] == [2, 1, 1]


def test_refresh_reads_files_from_given_drop_folder(
    spark, warehouse, tmp_path, out_dir
):
    files = {
        "truck_pings.ndjson": [to_raw_payload(ping(event_id="filed"))],
        "shipments.ndjson": [
            leg("filed", planned_distance_km=1),
            leg("filed", planned_distance_km=2),
        ],
        "daily_rollup.ndjson": [vehicle_day(0, vehicle_id="V2", date=day(-1))],
    }
    archive_rows = make_archive_line_rows({"shipments.ndjson": [leg("packed")]})
    data_dir = warehouse(
        archive_lines=archive_rows,
        mapping_files=make_mapping_file_rows(OEM_CONFIG_FILES),
    )
    refresh.refresh_lakehouse(
        spark, data_dir, out_dir, write_files(tmp_path / "drop", files)
    )
    assert values(
        open_output_table(spark, out_dir, "telemetry").read(), "event_id"
    ) == ["filed"]
    assert values(
        open_output_table(spark, out_dir, "legs").read(),
        "dispatch_id",
        "planned_distance_km",
    ) == [("filed", 2)]
    assert values(
        open_output_table(spark, out_dir, "vehicle_days").read(), "vehicle_id"
    ) == ["V1", "V2"]
