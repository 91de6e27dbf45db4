"""Physical plan properties that determine whether a job scales to large inputs."""

import inspect
import re
import time

import pytest

from haulwatt.catalog import discover_jobs
from haulwatt.operators.attribution import measure_leg_consumption
from haulwatt.operators.messages import COUNTER_COLUMNS, IDENTITY_COLUMNS
from haulwatt.plans import dashboards
from haulwatt.sources.warehouse import Warehouse

JOBS = discover_jobs()
QUERY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]

# These jobs window over days, feeds or episodes, so the rows per vehicle are bounded by the time span.
BOUNDED_WINDOW_JOBS = {
    "daily_increments",
    "battery_wear",
    "feed_continuity",
    "fault_episodes",
}

# The cross join is intentional: the result contains every vehicle-depot pair.
CROSS_JOIN_JOBS = {"select_charger"}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(name):
        JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_plans_avoid_cross_joins_python_udfs_and_unsegmented_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|EvalPython|InPandas", plan)
    assert ("BroadcastNestedLoopJoin" in plan) == (name in CROSS_JOIN_JOBS)
    if name not in BOUNDED_WINDOW_JOBS:
        windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindow", plan)
        assert all("_series_segment" in window for window in windows)


@pytest.mark.parametrize(
    "name", ["trips", "leg_energy", "distance_milestones", "eligible_drivers"]
)
def test_planning_is_fast_with_many_shuffle_partitions(spark, sample_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    start_time = time.monotonic()
    JOBS[name](session, sample_dir).explain()
    assert time.monotonic() - start_time < 60


def test_scans_prune_unused_columns(plan_of):
    schemas = " ".join(re.findall("ReadSchema: (.*)", plan_of("energy_efficiency")))
    assert set(re.findall(r"(\w+):", schemas)) == {
        *IDENTITY_COLUMNS,
        *COUNTER_COLUMNS,
        "oem",
    }


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("select_fleet", "EqualTo(vehicle_type,human_driven)"),
        ("derive_triggers", "EqualTo(trigger_type,TIMER)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "build",
    [
        dashboards.sustainability,
        lambda tables: measure_leg_consumption(tables["telemetry"], tables["legs"]),
    ],
)
def test_metering_scans_telemetry_once_for_boundaries_and_once_in_full(
    spark, sample_dir, monkeypatch, capsys, build
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    build(Warehouse(spark, sample_dir)).explain("formatted")
    assert (
        len(re.findall(r"Location: .*telemetry\.parquet", capsys.readouterr().out)) == 2
    )
