"""Read and write behavior of the load jobs, beyond their return values."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from haulwatt.operators import vehicles
from haulwatt.plans import dashboards, dimensions, loads, quality, telemetry
from haulwatt.sources.warehouse import Warehouse
from haulwatt.streaming import usage
from tests.awkward_fleet import (
    OEM_FIELD_MAPPINGS,
    to_raw_payload,
    generate_edge_case_tables,
)
from tests.support import (
    at,
    day,
    make_df,
    leg,
    leg_change,
    make_mapping_file_rows,
    make_archive_line_rows,
    ping,
    open_output_table,
    records,
    to_json,
    values,
    vehicle,
    vehicle_day,
    write_files,
    write_warehouse,
)

OEM_CONFIG_FILES = {
    "oem_config.json": {
        name: {"telemetry_fields": keys} for name, keys in OEM_FIELD_MAPPINGS.items()
    }
}


@pytest.fixture
def ping_drop(tmp_path):
    # The malformed lines are synthetic test data.
    first = ping(0, event_id="a")
    second = ping(90_000, event_id="b", cumulative_distance_km=10.0)
    lines = [
        to_raw_payload(first),
        to_raw_payload(first | {"soc_pct": 1.0}),
        to_raw_payload(
            ping(
                5,
                event_id="pegged",
                soc_pct=100.0,
                cargo_weight_kg=None,
                cumulative_distance_km=99.0,
            )
        ),
        to_raw_payload(second | {"cumulative_energy_kwh": 6.0}),
        to_raw_payload(second) | {"event_id": "", "timestamp": "n/a"},
        '{"event_id":"cut',
    ]
    return write_files(tmp_path / "drop", {"truck_pings.ndjson": lines})


def test_pings_are_typed_partitioned_and_quarantined(
    spark, warehouse, ping_drop, out_dir
):
    data_dir = warehouse(mapping_files=make_mapping_file_rows(OEM_CONFIG_FILES))
    for _ in range(2):
        result = loads.conform_archive_telemetry(spark, data_dir, out_dir, ping_drop)
    assert values(result, "event_id", "soc_pct") == [
        ("a", 50),
        ("b", 50),
        ("pegged", 100),
    ]
    quarantine = records(
        open_output_table(spark, out_dir, "ping_quarantine").read(), "line_id"
    )
    assert [row["reasons"] for row in quarantine] == [
        ["missing_event_id", "invalid_ts"],
        ["not_a_json_object"],
    ]
    assert quarantine[1]["line_text"] == '{"event_id":"cut'
    partition_dirs = [
        Path(folder)
        for folder in open_output_table(spark, out_dir, "conformed_pings").folders()
    ]
    assert [folder.name for folder in partition_dirs] == [
        "utc_day=2025-02-03",
        "utc_day=2025-02-04",
    ]
    assert all((folder / "family=human_driven").is_dir() for folder in partition_dirs)


def test_incremental_merge_rewrites_only_affected_partitions(spark, warehouse):
    existing_pings = [
        ping(86_400 * n, event_id=f"day {n}", ingested_by="event_hub_stream")
        for n in range(3)
    ]
    data_dir = warehouse(telemetry=existing_pings)
    loads.unify_telemetry(spark, data_dir, data_dir)
    partitions_before = open_output_table(spark, data_dir, "telemetry").folders()
    redated_payload = to_raw_payload(ping(86_400 * 2, event_id="day 1"))
    write_warehouse(
        data_dir,
        archive_lines=make_archive_line_rows({"truck_pings.ndjson": [redated_payload]}),
    )
    merged_df = loads.unify_telemetry(spark, data_dir, data_dir)
    assert values(merged_df, "event_id", "ts") == [
        ("day 0", at()),
        ("day 1", at(days=2)),
        ("day 2", at(days=2)),
    ]
    assert set(partitions_before) & set(
        open_output_table(spark, data_dir, "telemetry").folders()
    ) == {partitions_before[0]}


def test_deduplication_keeps_lowest_line_id_across_interleaved_files(spark, warehouse):
    def make_line(line_id, file_prefix, **ping_fields):
        text = to_json(to_raw_payload(ping(**ping_fields)))
        return {
            "line_id": line_id,
            "file_name": f"{file_prefix}_pings.ndjson",
            "line_text": text,
        }

    second = {"seconds": 60, "event_id": "b", "cumulative_distance_km": 10.0}
    duplicate = second | {"cumulative_distance_km": 90.0}
    lines = [
        make_line(1, "truck", event_id="a"),
        make_line(9, "truck", **duplicate),
        make_line(2, "pod", **second),
    ]
    data_dir = warehouse(
        archive_lines=lines, mapping_files=make_mapping_file_rows(OEM_CONFIG_FILES)
    )
    assert values(
        loads.conform_archive_telemetry(spark, data_dir), "cumulative_distance_km"
    ) == [0, 10]
    assert values(
        dashboards.raw_to_maker_efficiency(spark, data_dir), "distance_km"
    ) == [10]


def test_second_file_drop_preserves_existing_rows_regardless_of_file_names(
    spark, warehouse, ping_drop, tmp_path, out_dir
):
    data_dir = warehouse(mapping_files=make_mapping_file_rows(OEM_CONFIG_FILES))
    new_ping = ping(
        200_000, event_id="c", cumulative_distance_km=30.0, cumulative_energy_kwh=20.0
    )
    files = {
        "feeds/tuesday.ndjson": [
            to_raw_payload(new_ping),
            to_raw_payload(ping(200_001, event_id="a", soc_pct=9.0)),
            "[]",
        ]
    }
    for job in (loads.conform_archive_telemetry, dashboards.raw_to_maker_efficiency):
        job(spark, data_dir, out_dir, ping_drop)
        gold_df = job(
            spark,
            data_dir,
            out_dir,
            write_files(tmp_path / "tuesday", files),
            ping_files=list(files),
        )
    conformed_df = open_output_table(spark, out_dir, "conformed_pings").read()
    assert values(conformed_df, "event_id", "soc_pct") == [
        ("a", 50),
        ("b", 50),
        ("c", 50),
        ("pegged", 100),
    ]
    assert [
        open_output_table(spark, out_dir, name).read().count()
        for name in ("ping_quarantine", "bronze_pings")
    ] == [3, 9]
    assert values(gold_df, "distance_km") == [30]


@pytest.mark.parametrize(
    ("job", "table", "news", "column", "expected"),
    [
        (
            loads.merge_leg_changes,
            "legs",
            {"leg_changes": [leg_change("1", dispatched_at=at(days=1))]},
            "outcome",
            ["untouched", "untouched", "updated"],
        ),
        (
            loads.load_rollup_history,
            "vehicle_days",
            {
                "archive_lines": make_archive_line_rows(
                    {"daily_rollup.ndjson": [{"vehicle_id": "V1", "date": day(1)}]}
                )
            },
            "outcome",
            ["kept", "kept", "replaced"],
        ),
        (
            loads.build_daily_rollup,
            "vehicle_days",
            {"telemetry": [ping(), ping(86_400, soc_pct=7.0)]},
            "end_of_day_soc_pct",
            [7, 50, 50],
        ),
    ],
)
def test_warehouse_upsert_rewrites_only_affected_partitions(
    spark, warehouse, job, table, news, column, expected
):
    legs = [leg(str(n), 86_400 * n) for n in range(3)]
    data_dir = warehouse(legs=legs, vehicle_days=[vehicle_day(n) for n in range(3)])
    job(spark, data_dir, data_dir)
    partitions_before = set(open_output_table(spark, data_dir, table).folders())
    write_warehouse(data_dir, **news)
    assert values(job(spark, data_dir, data_dir), column) == expected
    rewritten = (
        set(open_output_table(spark, data_dir, table).folders()) - partitions_before
    )
    assert [Path(folder).name for folder in rewritten] == [f"utc_day={day(1)}"]


def test_merged_telemetry_extract_prunes_day_and_family_partitions(
    spark, warehouse, capsys
):
    latest_ping = ping(4 * 86_400 + 10, vehicle_type="autonomous_pod")
    data_dir = warehouse(
        telemetry=[*(ping(86_400 * n + 11) for n in range(4)), latest_ping]
    )
    loads.unify_telemetry(spark, data_dir, data_dir)
    write_warehouse(
        data_dir,
        archive_lines=make_archive_line_rows(
            {"truck_pings.ndjson": [to_raw_payload(ping(4 * 86_400))]}
        ),
    )
    loads.unify_telemetry(spark, data_dir, data_dir)
    extract_df = telemetry.select_fleet(spark, data_dir)
    assert values(extract_df, "ts") == [at(11, days=3), at(days=4)]
    assert {Path(file).parts[-3] for file in extract_df.inputFiles()} == {
        f"utc_day={day(n)}" for n in (3, 4)
    }
    extract_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*family#\d+ = human_driven", capsys.readouterr().out
    )


def test_incremental_usage_includes_newly_merged_rows(spark, warehouse, out_dir):
    archive_payload = to_raw_payload(ping(60, cumulative_distance_km=7.0))
    data_dir = warehouse(
        telemetry=[ping()],
        archive_lines=make_archive_line_rows({"truck_pings.ndjson": [archive_payload]}),
    )
    assert usage.incremental_daily_usage(spark, data_dir, out_dir).isEmpty()
    loads.unify_telemetry(spark, data_dir, data_dir)
    assert values(
        usage.incremental_daily_usage(spark, data_dir, out_dir), "distance_km"
    ) == [7]


def test_missing_drop_dir_raises_without_writing_output(
    spark, empty_dir, tmp_path, out_dir
):
    with pytest.raises(FileNotFoundError):
        loads.conform_archive_telemetry(
            spark, empty_dir, out_dir, str(tmp_path / "no such drop")
        )
    assert not open_output_table(spark, out_dir, "conformed_pings").exists()


def test_medallion_job_accounts_for_every_line(spark, warehouse, ping_drop, out_dir):
    data_dir = warehouse(mapping_files=make_mapping_file_rows(OEM_CONFIG_FILES))
    for _ in range(2):
        dashboards.raw_to_maker_efficiency(spark, data_dir, out_dir, ping_drop)
    bronze_df, silver_df, quarantine_df, gold_df = (
        open_output_table(spark, out_dir, name).read()
        for name in (
            "bronze_pings",
            "silver_pings",
            "silver_quarantine",
            "maker_efficiency",
        )
    )
    assert bronze_df.count() == 6
    assert values(silver_df, "event_id") == ["a", "b"]
    assert quarantine_df.count() == 3 and ["soc_pegged", "cargo_missing"] in values(
        quarantine_df, "reasons"
    )
    assert values(gold_df, "oem", "kwh_per_km") == [("Alpha", 1.2)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.unify_telemetry, "telemetry"),
        (loads.load_shipment_ledger, "legs"),
        (loads.merge_leg_changes, "legs"),
        (loads.load_rollup_history, "vehicle_days"),
        (loads.build_daily_rollup, "vehicle_days"),
        (loads.load_weather_feed, "weather_hours"),
        (dimensions.unify_vehicles, "vehicles"),
        (dimensions.topup_vehicles, "vehicles"),
    ],
)
def test_warehouse_load_is_idempotent(spark, side_by_side, tmp_path, job, table):
    def load_twice(job, table):
        (tmp_path / job.__name__).mkdir()
        data_dir = write_warehouse(
            tmp_path / job.__name__, **generate_edge_case_tables(seed=2)
        )
        versions = [Warehouse(spark, data_dir)[table]]
        for _ in range(2):
            job(spark, data_dir, out_dir=data_dir)
            versions.append(Warehouse(spark, data_dir)[table])
        return [Counter(map(str, records(version))) for version in versions]

    original, after_first_load, after_second_load = side_by_side(load_twice)
    assert after_first_load != original
    assert after_second_load == after_first_load


def test_ledger_is_written_in_dispatch_order(spark, warehouse, tmp_path, out_dir):
    data_dir = warehouse(legs=[leg("late", 200_000), leg("early", 5), leg("moved", 9)])
    lines = [leg("moved", 1), leg("new", 7), leg("undated", dispatched_at="")]
    drop_dir = write_files(tmp_path, {"shipments.ndjson": lines})
    loads.load_shipment_ledger(spark, data_dir, out_dir, drop_dir)
    ledger_df = spark.read.parquet(*open_output_table(spark, out_dir, "legs").folders())
    rows_in_file_order = records(
        ledger_df, "_metadata.file_name", "_metadata.row_index"
    )
    assert [row["dispatch_id"] for row in rows_in_file_order] == [
        "moved",
        "early",
        "new",
        "late",
    ]
    assert values(
        open_output_table(spark, out_dir, "shipment_quarantine").read(), "reasons"
    ) == [["invalid_dispatched_at"]]


def test_every_message_is_either_clean_or_quarantined(spark, awkward_dir, out_dir):
    quality.flag_defects(spark, awkward_dir, out_dir)
    clean_df, quarantine_df = (
        open_output_table(spark, out_dir, name).read()
        for name in ("clean_telemetry", "defect_quarantine")
    )
    all_event_ids = sorted(
        set(values(Warehouse(spark, awkward_dir)["telemetry"], "event_id"))
    )
    assert (
        sorted(values(clean_df, "event_id") + values(quarantine_df, "event_id"))
        == all_event_ids
    )
    assert ["soc_pegged", "cargo_missing", "position_zero"] in values(
        quarantine_df, "reasons"
    )


def test_keyed_lookups_load_as_typed_tables(spark, empty_dir, tmp_path, out_dir):
    files = {
        "battery_specs.json": '{\n "battery_chemistries": {\n  "Sodium": {"cycle_life": 4000}\n }\n}',
        "sla_tiers.json": '{"sla_tiers": {"cut short": ',
    }
    dimensions.load_keyed_lookups(
        spark, empty_dir, out_dir, write_files(tmp_path, files)
    )
    assert records(open_output_table(spark, out_dir, "battery_specs").read()) == [
        {
            "battery_chemistry": "Sodium",
            "degradation_rate": None,
            "cycle_life": 4000,
            "max_charge_rate_c": None,
        }
    ]
    assert open_output_table(spark, out_dir, "sla_tiers").read().isEmpty()


def test_current_and_legacy_oem_configs_give_same_field_mappings(
    spark, empty_dir, tmp_path
):
    oem_config = OEM_CONFIG_FILES["oem_config.json"]
    drop_dir = write_files(
        tmp_path,
        {
            "oem_config.json": oem_config,
            "oem_config_legacy.json": [oem_config, {"Ignored": {}}],
        },
    )
    mapping_counts = Counter(
        values(
            dimensions.load_dialects(spark, empty_dir, drop_dir=drop_dir),
            "oem",
            "speed_key",
        )
    )
    assert mapping_counts == {
        (name, keys["speed"]): 2 for name, keys in OEM_FIELD_MAPPINGS.items()
    }


def test_vehicle_backfill_fills_only_missing_values(spark, warehouse):
    fleet = [
        vehicle(
            "kept",
            oem="Ombrel",
            battery_chemistry="lto",
            payload_capacity_kg=1,
            vin="Z1",
        ),
        vehicle("large", oem="Ombrel", battery_capacity_kwh=900),
        vehicle("tied", oem="ombrel", battery_capacity_kwh=425),
    ]
    data_dir = warehouse(vehicles=fleet)
    backfilled_df = dimensions.topup_vehicles(spark, data_dir, data_dir)
    assert values(
        backfilled_df,
        "vehicle_id",
        "battery_chemistry",
        "payload_capacity_kg",
        "payload_added",
    ) == [
        ("kept", "lto", 1, False),
        ("large", "LFP", 22_500, True),
        ("tied", "NMC", 26_000, True),
    ]
    report = open_output_table(spark, data_dir, "topup_report")
    assert records(report.read()) == [{"chemistry_added": 2, "payload_added": 2}]
    dimensions.topup_vehicles(spark, data_dir, data_dir)
    assert records(report.read()) == [{"chemistry_added": 0, "payload_added": 0}]
    assert values(Warehouse(spark, data_dir)["vehicles"], "vin") == [None, None, "Z1"]


def test_imputed_chemistries_follow_oem_distribution_regardless_of_row_order(spark):
    fleet_df = make_df(
        spark, "vehicles", [vehicle(f"V{n}", oem="Haldrix") for n in range(3_000)]
    )
    imputed = values(vehicles.backfill(fleet_df), "vehicle_id", "battery_chemistry")
    chemistry_counts = Counter(chemistry for _, chemistry in imputed)
    assert chemistry_counts == {
        "NCA": pytest.approx(2_000, abs=100),
        "NMC": pytest.approx(1_000, abs=100),
    }
    assert (
        values(
            vehicles.backfill(fleet_df.orderBy(F.rand(1))),
            "vehicle_id",
            "battery_chemistry",
        )
        == imputed
    )
