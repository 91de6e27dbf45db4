"""Test helpers for building small tables and comparing results."""

import itertools
import json
import math
import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from haulwatt import definitions
from haulwatt.sources import schemas
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import Table

DEFINITIONS = definitions.load_all()

# A Monday.
START = datetime(2025, 2, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

_id_counter = itertools.count()


def at(seconds=0, **offset):
    return START + timedelta(seconds=seconds, **offset)


def day(number):
    return START.date() + timedelta(days=number)


def ping(seconds=0, **overrides):
    """Build a timer-triggered telemetry row for an idle truck. Event IDs increase in creation order."""
    return {
        "event_id": f"e{next(_id_counter):07d}",
        "vehicle_id": "V1",
        "vehicle_type": "human_driven",
        "oem": "Alpha",
        "ts": at(seconds),
        "received_at": at(seconds),
        "trigger_type": "TIMER",
        "ingested_by": "batch_archive",
        "latitude": 60.0,
        "longitude": 15.0,
        "soc_pct": 50.0,
        "state_of_health_pct": 100.0,
        "battery_temp_c": 12.0,
        "cargo_weight_kg": 0,
        "is_charging": False,
        "cumulative_energy_kwh": 0.0,
        "cumulative_distance_km": 0.0,
        "alerts": [],
    } | overrides


def leg(dispatch_id, seconds=0, **overrides):
    return {
        "dispatch_id": dispatch_id,
        "vehicle_id": "V1",
        "vehicle_type": "human_driven",
        "route_id": "R1",
        "origin_depot_id": "A",
        "dest_depot_id": "B",
        "planned_distance_km": 78,
        "cargo_weight_kg": 13_000,
        "dispatched_at": at(seconds),
        "is_deadhead": False,
    } | overrides


def leg_change(dispatch_id, change_seq=1, **overrides):
    change = {
        "change_seq": change_seq,
        "change_type": "DISPATCHED",
        "changed_at": at(),
        "received_at": at(),
    }
    return leg(dispatch_id, **change) | overrides


def vehicle(vehicle_id="V1", **overrides):
    return {
        "vehicle_id": vehicle_id,
        "vehicle_type": "human_driven",
        "oem": "Alpha",
        "battery_capacity_kwh": 300,
        "home_depot_id": "A",
        "initial_state_of_health_pct": 100.0,
    } | overrides


def vehicle_day(number, **overrides):
    return {
        "vehicle_id": "V1",
        "report_date": day(number),
        "ingested_by": "daily_rollup",
        "end_of_day_soc_pct": 50.0,
        "state_of_health_pct": 100.0,
        "cumulative_energy_kwh": 0.0,
        "cumulative_distance_km": 0.0,
        "charge_sessions_total": 0,
        "fast_charge_sessions_total": 0,
    } | overrides


def depot(depot_id="A", **overrides):
    return {
        "depot_id": depot_id,
        "depot_name": depot_id,
        "latitude": 60.0,
        "longitude": 15.0,
        "region": "Z1",
        "charger_count": 1,
        "max_charger_power_kw": 200,
    } | overrides


def route(route_id, origin, dest, distance_km):
    endpoints = {"origin": origin, "dest": dest}
    return {
        "route_id": route_id,
        "route_name": route_id,
        **endpoints,
        "distance_km": distance_km,
        "elevation_gain_m": 0,
    }


def to_json(value):
    """Serialize a value to JSON using the source feeds' date and time formats. Strings and None pass through."""

    def format_datetime(dt):
        return (
            dt.strftime("%Y-%m-%dT%H:%M:%SZ")
            if isinstance(dt, datetime)
            else date.isoformat(dt)
        )

    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, default=format_datetime, ensure_ascii=False)
    )


def make_archive_line_rows(files):
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": n, "file_name": name, "line_text": to_json(line)}
        for n, (name, line) in enumerate(lines)
    ]


def make_mapping_file_rows(files):
    return [
        {"file_name": name, "file_text": to_json(content)}
        for name, content in files.items()
    ]


def hub_messages(bodies):
    """Build hub message rows enqueued one second apart."""
    return [
        {"sequence_number": n, "enqueued_at": at(n), "body": to_json(body)}
        for n, body in enumerate(bodies)
    ]


def write_files(folder, files):
    """Write .ndjson files as JSON Lines and every other file as a single document."""
    for name, content in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        is_ndjson = name.endswith(".ndjson")
        path.write_text(
            (
                "".join(f"{to_json(line)}\n" for line in content)
                if is_ndjson
                else to_json(content)
            ),
            "utf-8",
        )
    return str(folder)


def _arrow_fields(schema):
    return [
        (
            name,
            (
                _ARROW_TYPES[dtype]
                if isinstance(dtype, str)
                else pa.struct(_arrow_fields(dtype))
            ),
        )
        for name, dtype in schema.items()
    ]


def _arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), pa.schema(_arrow_fields(schemas.TABLE_SCHEMAS[name]))
    )


def make_df(spark, name, rows):
    """Create a DataFrame from rows using the named warehouse table's schema."""
    return spark.createDataFrame(_arrow_table(name, rows))


def write_warehouse(folder, **tables):
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


class FileStreamSource:
    """A file-based streaming source for a warehouse table that reads one Parquet file per micro-batch."""

    def __init__(self, spark, folder, name="telemetry"):
        self._folder = Path(folder)
        self._name = name
        self._numbers = itertools.count()
        self._folder.mkdir(parents=True)
        reader = spark.readStream.schema(
            schemas.to_ddl(schemas.TABLE_SCHEMAS[name])
        ).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(folder))

    def deliver(self, *rows):
        file_index = next(self._numbers)
        temp_path = self._folder / ".draft"
        pq.write_table(_arrow_table(self._name, rows), temp_path)
        os.utime(temp_path, (START.timestamp() + file_index,) * 2)
        temp_path.rename(self._folder / f"{file_index}.parquet")


def corrupt_files(folder, pattern="**/*.parquet"):
    """Overwrite matching files with invalid content so that reads fail, and return the file count."""
    files = list(Path(folder).glob(pattern))
    for file in files:
        file.write_text("deliberately unreadable")
    return len(files)


def collect_with_scan_metrics(df):
    """Return the rows as dicts, plus the number of files and rows scanned. Adaptive query execution must be off."""
    rows = [row.asDict() for row in df.collect()]
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i).metrics() for i in range(leaves.size())]
    scans = [scan for scan in scans if scan.contains("numFiles")]
    return rows, *(
        sum(scan.apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )


def open_output_table(spark, out_dir, name):
    return Table(Location(spark, out_dir) / name)


def run_sql(data_dir, query):
    """Run a DuckDB query against the warehouse tables and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def records(df, *order):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order) if order else df).toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = [tuple(row.values()) for row in records(df.select(*columns), *columns)]
    return rows if len(columns) > 1 else [row[0] for row in rows]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual, expected):
    """Assert two Arrow tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    order = [
        (column.name, "ascending")
        for column in sorted(actual.schema, key=lambda c: pa.types.is_floating(c.type))
    ]
    for row, expected_row in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not diffs, row


def assert_matches_definition(df, name, data_dir):
    assert_same_table(df.toArrow(), run_sql(data_dir, DEFINITIONS[name]))
