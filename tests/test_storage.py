"""Test output tables, file drops and the shared working folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haulwatt.operators.rows import last_per
from haulwatt.sources.drop import DropFolder
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import DailyTable, Table, TableGroup
from haulwatt.sources.workspace import resolve_output_folder, get_shared_folder
from tests.support import day, records, values


@pytest.fixture
def location(spark, out_dir):
    return Location(spark, out_dir)


def test_table_can_be_overwritten_from_its_own_rows(spark, location):
    table = Table(location)
    first_version_df = table.publish(spark.range(3))
    table.publish(table.read().select((F.col("id") + 10).alias("id")))
    assert values(table.read(), "id") == [10, 11, 12]
    assert values(first_version_df, "id") == [0, 1, 2]
    assert values(spark.read.parquet(*table.folders()), "id") == [10, 11, 12]
    assert values(spark.read.parquet(*table.unused_folders()), "id") == [0, 1, 2]


def test_read_returns_latest_version(spark, location):
    for i in range(10):
        Table(location).publish(spark.range(i, i + 1, numPartitions=1))
        assert values(Table(location).read(), "id") == [i]


def test_failed_write_preserves_previous_version(spark, location):
    table = Table(location)
    table.publish(spark.range(3))
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(PySparkException):
        table.publish(spark.range(100).select(failing_expr.alias("id")))
    assert values(table.read(), "id") == [0, 1, 2]


def test_table_group_commits_atomically(spark, location):
    table_a = Table(location / "one")
    table_b = Table(location / "other")
    group = TableGroup(location / "group", table_a, table_b)
    with group.change():
        table_a.publish(spark.range(1))
        table_b.publish(spark.range(1))
    with pytest.raises(ConnectionError), group.change():
        table_a.publish(spark.range(2))
        raise ConnectionError("the application died")
    assert [df.count() for df in group.read()] == [1, 1]
    with group.change():
        table_b.publish(table_a.read().union(spark.range(2)))
    assert [df.count() for df in group.read()] == [1, 3]


def test_upsert_rewrites_only_affected_partitions(spark, location):
    table = DailyTable(location, F.col("on"))

    def upsert(*rows):
        updates_df = spark.createDataFrame(rows, "key string, version int, on date")
        table.upsert(
            updates_df,
            lambda combined_df: last_per(combined_df, ["key"], ["version"]),
            movable_key=["key"],
        )

    upsert(("a", 1, day(0)), ("b", 1, day(1)), ("c", 5, day(2)))
    folders_before = set(table.folders())
    upsert(("b", 2, day(3)), ("c", 4, day(2)))
    assert values(table.read(), "key", "version", "on") == [
        ("a", 1, day(0)),
        ("b", 2, day(3)),
        ("c", 5, day(2)),
    ]
    assert [Path(folder).name for folder in folders_before & set(table.folders())] == [
        f"utc_day={day(0)}"
    ]


def test_rejects_rows_outside_replaced_partitions(spark, location):
    table = DailyTable(location, F.col("on"))
    with pytest.raises(ValueError, match="not among the days"):
        table.replace_days(spark.createDataFrame([(day(1),)], "on date"), [day(0)])
    assert not table.exists()


def test_preserves_line_order_across_part_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"line {number} å" if number % 7 else "" for number in range(300)]
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "1").write_text(
        "\n".join(lines[:20]) + "\n", encoding="utf-8"
    )
    (tmp_path / "parts" / "2").write_text(
        "\n".join(lines[20:200]) + "\n", encoding="utf-8"
    )
    (tmp_path / "a [plain] file").write_text("\n".join(lines[200:]), encoding="utf-8")
    lines_df = DropFolder(Location(session, str(tmp_path))).lines(
        "parts", "absent", "a [plain] file"
    )
    assert [row["line_text"] for row in records(lines_df, "line_id")] == lines


def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    first_path, second_path = (
        Path(resolve_output_folder(session, None).path) for _ in range(2)
    )
    assert first_path.parent == tmp_path and first_path != second_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
