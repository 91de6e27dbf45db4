import pytest

from haulwatt import cli
from haulwatt.catalog import discover_jobs
from tests.support import at, ping, values


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    assert [
        parser.parse_args([name, "tables"]).command for name in discover_jobs()
    ] == list(discover_jobs())


def test_option_types_are_inferred_from_job_signature():
    argv = [
        "latest_vehicle_state",
        "tables",
        "--as-of",
        "2025-02-03T01:00:00",
        "--hours-back",
        "0",
        "6",
    ]
    args = cli.build_parser().parse_args(argv)
    assert (args.as_of, args.hours_back) == (at(hours=1), [0, 6])
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["trips", "tables", "--days", "3"])


def test_save_option_writes_result_to_parquet(spark, warehouse, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = warehouse(
        telemetry=[
            ping(event_id="pod", vehicle_type="autonomous_pod"),
            ping(event_id="truck"),
        ]
    )
    cli.main(
        ["select_fleet", data_dir, "--families", "autonomous_pod", "--save", out_dir]
    )
    assert values(spark.read.parquet(out_dir), "event_id") == ["pod"]
