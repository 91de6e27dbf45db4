"""Read access to the fleet's input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.functions.clock import utc_date
from haulwatt.sources import schemas
from haulwatt.sources.lookups import Lookups
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import DailyTable, Table

# The newline-delimited JSON files in an archive drop.
TRUCK_PING_FILE = "truck_pings.ndjson"
POD_PING_FILE = "pod_pings.ndjson"
PING_FILES = (TRUCK_PING_FILE, POD_PING_FILE)
SHIPMENT_FILE = "shipments.ndjson"
ROLLUP_FILE = "daily_rollup.ndjson"
WEATHER_FILE = "weather_hourly.ndjson"

# The sort order that gives stored pings the best compression.
PING_SORT_COLUMNS = ("vehicle_id", "ts")


def open_ping_table(location: Location) -> DailyTable:
    """Open a ping table partitioned by UTC day and ``vehicle_type``."""
    return DailyTable(location, utc_date("ts"), family=F.col("vehicle_type"))


class Warehouse:
    """A directory containing the tables in :data:`haulwatt.sources.schemas.TABLE_SCHEMAS`.

    ``warehouse["legs"]`` reads ``legs.parquet``, which may be a file or a directory. Once a load job has
    published a table named ``legs`` to the same directory, that table takes precedence.
    ``overrides`` maps table names to DataFrames to use in place of the stored tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.location = Location(spark, str(data_dir))
        self._replacements = overrides

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.TABLE_SCHEMAS[name]
        if name in self._replacements:
            return self._replacements[name].select(*schema)
        published_table = Table(self.location / name)
        if published_table.exists():
            return published_table.read().select(*schema)
        reader = self.location.spark.read.schema(schemas.to_ddl(schema))
        return reader.parquet((self.location / f"{name}.parquet").literal)

    def recent_telemetry(
        self, lookback_days: int, vehicle_types: Sequence[str] | None = None
    ) -> DataFrame:
        """Read telemetry covering ``vehicle_types`` for the ``lookback_days`` x 24 hours before the latest message.

        This only prunes day and vehicle type partitions, where they exist, so the result may contain extra rows.
        """
        ping_table = open_ping_table(self.location / "telemetry")
        if "telemetry" in self._replacements or not ping_table.is_split():
            return self["telemetry"]
        stored_days = sorted(ping_table.days())
        recent_days = {
            day
            for day in stored_days
            if stored_days[-1] - day <= timedelta(max(lookback_days, 0))
        }
        return ping_table.read_days(
            recent_days, **({"family": vehicle_types} if vehicle_types else {})
        ).select(*schemas.TELEMETRY_SCHEMA)

    def telemetry_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read telemetry with ``start <= ts < end``, pruning other days if the table is partitioned."""
        ping_table = open_ping_table(self.location / "telemetry")
        if "telemetry" in self._replacements or not ping_table.is_split():
            df = self["telemetry"]
        else:
            first_day, last_day = (
                bound.astimezone(UTC).date() for bound in (start, end)
            )
            df = ping_table.read_days(
                {day for day in ping_table.days() if first_day <= day <= last_day}
            )
        return df.select(*schemas.TELEMETRY_SCHEMA).filter(
            (F.col("ts") >= start) & (F.col("ts") < end)
        )

    def lines(self, *file_names: str) -> DataFrame:
        """Read lines from the named files (default: all) in the latest archive drop, repartitioned for parsing."""
        lines_df = self["archive_lines"]
        return _repartition_for_parsing(
            (
                lines_df.filter(F.col("file_name").isin(*file_names))
                if file_names
                else lines_df
            ),
            "line_id",
        )

    def bodies(self) -> DataFrame:
        """Read the hub messages, repartitioned for parsing."""
        return _repartition_for_parsing(self["hub_messages"], "sequence_number")

    @cached_property
    def lookups(self) -> Lookups:
        """The JSON lookup files, as typed tables."""
        return Lookups(self["mapping_files"])


def _repartition_for_parsing(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition across all cores if at least half would otherwise be idle.

    JSON compresses so well that a scan can produce too few splits to parallelize parsing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
