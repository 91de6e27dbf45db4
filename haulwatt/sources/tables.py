"""Versioned output tables that support atomic overwrites on a plain file system.

Each write goes to a new directory under ``data/`` and is committed by a numbered manifest under
``_versions/``. Readers use the highest version. A job can therefore read the table it is about to
overwrite, a failed run leaves the previous version current, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import Schema, to_ddl

# Zstandard compresses JSON text to half the size Snappy does. Small row groups let a file be split across tasks.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

_DAY_COLUMN = "utc_day"
_WRITE_ID_COLUMN = "write_id"


class TableVersion(NamedTuple):
    """The manifest of one table version. ``folders`` maps each part to its directory under ``data/``."""

    number: int = 0
    schema: str = ""
    folders: Mapping[str, str] = {}
    file_format: str = "parquet"
    has_partition_columns: bool = False
    key: Sequence[str] = ()


class Table:
    """A versioned table that is overwritten as a whole."""

    def __init__(self, location: Location):
        self.location = location

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version_file(1).exists()

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(TableVersion(1, schema.json()))

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, which stays readable after the table is overwritten."""
        return self._scan(self._current())

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str | int,
    ) -> DataFrame:
        """Overwrite the table and return the rows read back from it. ``options`` are passed to Spark's writer."""
        version = TableVersion(self._current().number + 1, df.schema.json())
        folder = self._write(df, partition_by, file_format, **options)
        # An empty partitioned write creates no directories from which to discover the partition columns.
        if not partition_by or any(
            "=" in name for name in (self.location / folder).names()
        ):
            version = TableVersion(
                version.number,
                version.schema,
                {"all": folder},
                file_format,
                bool(partition_by),
            )
        self._commit(version)
        return self._scan(version)

    def publish_part(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Add or overwrite a named part and return the rows read back from it.

        ``name`` defaults to a checksum of the rows, which makes publishing the same rows idempotent.
        """
        version = self._current()
        folder = self._write(df, ())
        part_version = TableVersion(
            version.number + 1, df.schema.json(), {"added": folder}
        )
        written_df = self._scan(part_version)
        name = name or str(
            written_df.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
        )
        self._commit(part_version._replace(folders={**version.folders, name: folder}))
        return written_df

    def parts(self) -> list[str]:
        """Return the sorted names of the parts added by :meth:`publish_part`."""
        return sorted(self._current().folders)

    def read_part(self, name: str) -> DataFrame:
        """Read a single part by name."""
        version = self._current()
        return self._scan(version._replace(folders={name: version.folders[name]}))

    def merge_parts(self, names: Sequence[str], order: Sequence[str]) -> None:
        """Compact several parts into one, sorted by ``order`` and named after the first."""
        version = self._current()
        merged_df = self._scan(
            version._replace(folders={name: version.folders[name] for name in names})
        )
        folders = {
            name: folder
            for name, folder in version.folders.items()
            if name not in names
        }
        folders[names[0]] = self._write(merged_df.orderBy(*order), ())
        self._commit(
            version._replace(
                number=version.number + 1, folders=dict(sorted(folders.items()))
            )
        )

    def drop_parts(self, names: Collection[str]) -> None:
        """Remove the named parts from the table, ignoring any that do not exist."""
        version = self._current()
        remaining_folders = {
            name: folder
            for name, folder in version.folders.items()
            if name not in names
        }
        if remaining_folders != version.folders:
            self._commit(
                version._replace(number=version.number + 1, folders=remaining_folders)
            )

    def publish_files(self, write_fn: Callable[[Location], object]) -> Location:
        """Overwrite the table with a new directory populated by ``write_fn``, and return that directory."""
        version_number = self._current().number + 1
        folder = _new_write_folder_name()
        write_fn(self.location / folder)
        self._commit(
            TableVersion(
                version_number,
                StructType().add("line_text", "string").json(),
                {"all": folder},
                "text",
            )
        )
        return self.location / folder

    def folders(self) -> list[str]:
        """Return the current version's data directories, for external readers."""
        return [
            (self.location / folder).path for folder in self._current().folders.values()
        ]

    def unused_folders(self) -> list[str]:
        """Return directories the current version does not reference: superseded, orphaned or still being written."""
        referenced_folders = {
            folder.split("/")[1] for folder in self._current().folders.values()
        }
        data_dir = self.location / "data"
        return [
            (data_dir / name).path
            for name in data_dir.names()
            if name not in referenced_folders
        ]

    def _version_file(self, version_number: int) -> Location:
        return self.location / "_versions" / f"{version_number:010d}.json"

    def _current(self) -> TableVersion:
        """Find the latest version by binary search rather than listing, since streams add one per micro-batch."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        latest_number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._version_file(number).exists(),
        )
        return self._numbered(latest_number)

    def _numbered(self, version_number: int) -> TableVersion:
        return (
            TableVersion(**json.loads(self._version_file(version_number).read_text()))
            if version_number
            else TableVersion()
        )

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        file_format: str = "parquet",
        **options,
    ) -> str:
        folder = _new_write_folder_name()
        options = (PARQUET_OPTIONS if file_format == "parquet" else {}) | options
        df.write.format(file_format).partitionBy(*partition_by).save(
            (self.location / folder).path, **options
        )
        return folder

    def _commit(self, version: TableVersion) -> None:
        """Write the version's manifest. Fails if a concurrent writer has already committed that version number."""
        self._version_file(version.number).create_text(json.dumps(version._asdict()))

    def _scan(self, version: TableVersion) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(
                f"no table has been written at {self.location.path}"
            )
        if version.key:
            raise TypeError(
                f"{self.location.path} must be read as a KeyedTable with the key {version.key}"
            )
        schema = StructType.fromJson(json.loads(version.schema))
        paths = [
            (self.location / folder).literal for folder in version.folders.values()
        ]
        options = {
            "lineSep": "\n",
            "recursiveFileLookup": not version.has_partition_columns,
        }
        return self.location.spark.read.load(
            paths, version.file_format, schema, **options
        ).select(*schema.names)


class DailyTable(Table):
    """A table partitioned by UTC day, where updates rewrite only the affected partitions."""

    def __init__(self, location: Location, day: Column, **subpartitions: Column):
        """``day`` computes a row's partition date and must not be null. ``subpartitions`` subdivide each day."""
        super().__init__(location)
        self.day = day
        self._split = {_DAY_COLUMN: day, **subpartitions}

    def is_split(self) -> bool:
        """Return whether the table exists and its current version is partitioned by day, not published whole."""
        return self.exists() and "all" not in self._current().folders

    def days(self) -> set[date]:
        """Return the days that contain data."""
        return set(map(date.fromisoformat, self._current().folders))

    def read_days(
        self, days: Collection[date], **partition_filters: Collection[str]
    ) -> DataFrame:
        """Read the given days, optionally filtered by subpartition values. Other days are pruned before listing."""
        version = self._current()
        selected_folders = {
            day: folder
            for day, folder in version.folders.items()
            if date.fromisoformat(day) in days
        }
        if not (partition_filters and selected_folders):
            return self._scan(version._replace(folders=selected_folders))
        schema = StructType.fromJson(json.loads(version.schema))
        read_schema = StructType(
            [
                *schema,
                *(
                    StructField(name, StringType())
                    for name in (_WRITE_ID_COLUMN, *self._split)
                ),
            ]
        )
        paths = [
            (self.location / folder).literal for folder in selected_folders.values()
        ]
        df = self.location.spark.read.load(
            paths, "parquet", read_schema, basePath=(self.location / "data").path
        )
        for name, values in partition_filters.items():
            df = df.filter(F.col(name).isin(list(values)))
        return df.select(*schema.names)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        local_order: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the given days (default: all) with ``df``.

        If ``df`` is already partitioned by day, pass ``local_order`` to sort within partitions and avoid a shuffle.
        """
        version = self._current()
        existing_folders = {} if days is None else version.folders
        folders = {
            day: folder
            for day, folder in existing_folders.items()
            if date.fromisoformat(day) not in days
        }
        output_df = df.withColumns(self._split)
        partition_columns = list(self._split)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        output_df = (
            output_df.sortWithinPartitions(*partition_columns, *local_order)
            if local_order
            else output_df.hint("rebalance", *partition_columns)
        )
        write_folder = self._write(output_df, partition_columns)
        for day, name in _list_day_partitions(self.location / write_folder).items():
            if days is not None and day not in days:
                raise ValueError(
                    f"rows fall on {day}, which is not among the days to replace"
                )
            folders[day.isoformat()] = f"{write_folder}/{name}"
        self._commit(TableVersion(version.number + 1, df.schema.json(), folders))

    def upsert(
        self,
        incoming_df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        movable_key: Sequence[str] = (),
    ) -> None:
        """Upsert rows into the table. ``deduplicate`` reduces existing and incoming rows to one per key."""
        self.create_if_missing(incoming_df.schema)
        if days := self.days_affected_by(incoming_df, movable_key):
            self.replace_days(
                deduplicate(self.read_days(days).unionByName(incoming_df)), days
            )

    def insert_new(self, incoming_df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows whose key is not already in the table. Keys must be unique within ``incoming_df``."""
        if not self.exists():
            self.replace_days(incoming_df)
            return
        new_df = incoming_df.join(self.read(), list(key), "left_anti").select(
            *incoming_df.columns
        )
        if days := self.days_affected_by(new_df):
            self.replace_days(self.read_days(days).unionByName(new_df), days)

    def days_affected_by(
        self, incoming_df: DataFrame, movable_key: Sequence[str] = ()
    ) -> set[date]:
        """Return the days that merging ``incoming_df`` could change.

        If an update can move a row to another day, pass its key columns as ``movable_key``. Those
        columns are then scanned across all days to find the row's existing partition.
        """
        days_df = incoming_df.select(self.day)
        if movable_key:
            days_df = days_df.union(
                self.read()
                .join(incoming_df, list(movable_key), "left_semi")
                .select(self.day)
            )
        return collect_distinct_days(days_df)


class TableGroup:
    """Tables updated in one atomic transaction. A pointer records their prior versions until it commits."""

    def __init__(self, location: Location, *tables: Table):
        self._pointer = Table(location)
        self._tables = tables

    def _finished_versions(self) -> list[int]:
        pinned_versions = self._pointer._current().folders
        return [int(number) for number in pinned_versions.values()] or [
            table.version() for table in self._tables
        ]

    def _point_to(self, version_numbers: Sequence[int]) -> None:
        versions_by_path = {
            table.location.path: str(number)
            for table, number in zip(self._tables, version_numbers)
        }
        self._pointer._commit(
            TableVersion(self._pointer.version() + 1, folders=versions_by_path)
        )

    def read(self) -> list[DataFrame]:
        """Read a consistent snapshot of the tables as of the last committed transaction."""
        while True:
            pointer_version, version_numbers = (
                self._pointer.version(),
                self._finished_versions(),
            )
            if self._pointer.version() == pointer_version:
                return [
                    table._scan(table._numbered(number))
                    for table, number in zip(self._tables, version_numbers)
                ]

    @contextmanager
    def change(self) -> Iterator[None]:
        """Wrap writes to the tables in a transaction, first rolling back any incomplete earlier one."""
        for table, number in zip(self._tables, self._finished_versions()):
            if 0 < number < table.version():
                table._commit(
                    table._numbered(number)._replace(number=table.version() + 1)
                )
        self._point_to([table.version() for table in self._tables])
        yield
        self._point_to([])


class DailyLog:
    """An append-only log stored as a plain Parquet table partitioned by UTC day.

    Retried appends create duplicates, so readers must deduplicate or the writer must check for existing rows.
    """

    def __init__(self, location: Location, day: Column, schema: Schema):
        self.location = location
        self.day = day
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        """Append rows to their day partitions."""
        df.withColumn(_DAY_COLUMN, self.day).write.mode("append").partitionBy(
            _DAY_COLUMN
        ).parquet(self.location.path)

    def days(self) -> list[date]:
        """Return the days that contain data, in ascending order."""
        return sorted({day for day, _ in self._parts()})

    def read_since(self, unix_micros: int) -> DataFrame:
        """Read rows with ``ts`` at or after the timestamp.

        Assumes the partition day is derived from ``ts``. The filter lets Parquet skip files.
        """
        df = self.read_days(
            {day for day in self.days() if day >= _micros_to_date(unix_micros)}
        )
        return df.filter(F.col("ts") >= F.timestamp_micros(F.lit(unix_micros)))

    def read_before(self, unix_micros: int) -> DataFrame:
        """Read the timestamp's day and the previous day with data, which include the latest rows before it."""
        earlier_days = [
            day for day in self.days() if day < _micros_to_date(unix_micros)
        ]
        return self.read_days([*earlier_days[-1:], _micros_to_date(unix_micros)])

    def read_days(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (default: all). Other days are pruned before their files are listed."""
        return self._scan(
            [folder for day, folder in self._parts() if days is None or day in days]
        )

    def _parts(self) -> list[tuple[date, str]]:
        return list(_list_day_partitions(self.location).items())

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.location.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(
            *((self.location / folder).literal for folder in folders),
            recursiveFileLookup=True,
        )


class MergedLog(DailyLog):
    """A log that uses tiered compaction to keep reads fast as micro-batches accumulate.

    Each append atomically adds one part per affected day. Every ``fan_in``-th append compacts each day's parts from
    the last ``fan_in`` appends, every ``fan_in ** 2``-th those from the last ``fan_in ** 2``, and so on. Parts per day
    and write amplification therefore grow logarithmically with the number of appends. Files are sorted by ``key``
    and ``ts``, so selective key filters skip most Parquet pages.
    """

    def __init__(
        self,
        location: Location,
        day: Column,
        schema: Schema,
        key: Sequence[str] = (),
        fan_in: int = 32,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(location, day, schema)
        self._table = Table(location)
        self._order = [_DAY_COLUMN, *key, "ts"]
        self._fan_in = fan_in

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. A failed append leaves the log unchanged."""
        version = self._table._current()
        version_number, compaction_span = version.number + 1, 1
        parts = {
            **version.folders,
            **self._written(df.withColumn(_DAY_COLUMN, self.day), version_number),
        }
        while version_number % (compaction_span * self._fan_in) == 0:
            compaction_span *= self._fan_in
        recent_parts = [
            name
            for name in parts
            if int(name.split()[1]) > version_number - compaction_span
        ]
        parts_per_day = Counter(map(_parse_part_date, recent_parts))
        if folders_to_compact := [
            parts.pop(name)
            for name in recent_parts
            if parts_per_day[_parse_part_date(name)] > 1
        ]:
            # Salt with a row hash so that a skewed key and timestamp can be split across range partitions.
            range_keys = *self._order, F.hash(*self.schema)
            parts |= self._written(
                self._scan(folders_to_compact)
                .withColumn(_DAY_COLUMN, self.day)
                .repartitionByRange(*range_keys),
                version_number,
            )
        self._table._commit(TableVersion(version_number, df.schema.json(), parts))

    def _parts(self) -> list[tuple[date, str]]:
        return [
            (_parse_part_date(name), folder)
            for name, folder in self._table._current().folders.items()
        ]

    def _written(self, df: DataFrame, version_number: int) -> dict[str, str]:
        folder = self._table._write(
            df.sortWithinPartitions(*self._order), [_DAY_COLUMN]
        )
        return {
            f"{day} {version_number}": f"{folder}/{name}"
            for day, name in _list_day_partitions(self.location / folder).items()
        }


def collect_distinct_days(days: DataFrame) -> set[date]:
    """Collect the distinct dates of a single-column DataFrame. The date range, not the row count, bounds the result."""
    return {row[0] for row in days.distinct().collect()}


def _micros_to_date(unix_micros: int) -> date:
    return date(1970, 1, 1) + timedelta(microseconds=unix_micros)


def _parse_part_date(name: str) -> date:
    return date.fromisoformat(name.split()[0])


def _new_write_folder_name() -> str:
    """Return a unique Hive-style directory name, so partition discovery works across multiple writes."""
    return f"data/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"


def _list_day_partitions(location: Location) -> dict[date, str]:
    prefix = f"{_DAY_COLUMN}="
    return {
        date.fromisoformat(name.removeprefix(prefix)): name
        for name in location.names()
        if name.startswith(prefix)
    }
