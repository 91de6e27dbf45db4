"""An LSM-style table whose key lookups and upserts scale with batch size rather than table size.

IDs such as ``event_id`` and ``dispatch_id`` are not time-ordered, so a date-partitioned table would need a full scan.
Instead, each write adds a *run* of sorted Parquet files, one per hash bucket of the key, each with a Bloom filter. A
lookup reads only the buckets that its keys hash to and whose filters report a possible match. Runs of similar size
are compacted to keep their number low, and larger runs get more buckets.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwatt.operators.rows import broadcast_if_small, last_per, union_by_name
from haulwatt.sources import key_filters
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import Table, TableVersion
from haulwatt.sources.workspace import materialize

ROWS_PER_BUCKET = 1 << 20

# Maximum number of keys pushed down as a Parquet predicate. Larger sets are joined to the runs' Bloom filter tables.
PROBED_KEYS = 8192

# Predicate pushdown is only worthwhile if the table is this many times larger than the set of lookup keys.
_PROBE_ADVANTAGE = 8

# Group keys by this many leading bucket bits so that each Bloom filter is probed with few keys, limiting false hits.
_PROBE_GROUP_BITS = 4
_FALSE_POSITIVE_RATE = 1e-5

_RUNS_PER_MERGE = 4
_HASH_BITS = 24
_BUCKET = "bucket"
_WRITTEN_IN = "_written_in"
_IS_LIVE = "_is_live"


class _Run(NamedTuple):
    number: int
    row_count: int
    bits: int
    folder: str

    @property
    def keys_per_bucket(self) -> float:
        return self.row_count / 2**self.bits

    @property
    def filters(self) -> str:
        return f"{self.folder}/_filters/all"


class Changes(NamedTuple):
    """Before and after images of the rows changed by an upsert."""

    before: DataFrame
    after: DataFrame


def _runs(version: TableVersion) -> list[_Run]:
    return sorted(
        _Run(*map(int, name.split()), folder)
        for name, folder in version.folders.items()
    )


def _schema(version: TableVersion) -> StructType:
    return StructType.fromJson(json.loads(version.schema))


class KeyedTable(Table):
    """A table with a unique, non-null ``key``. The first key column, a string, is used for bucketing and lookups."""

    def __init__(
        self,
        location: Location,
        key: Sequence[str],
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(location)
        self.key = list(key)
        self._rows_per_bucket = rows_per_bucket

    def lookup(
        self, lookup_keys: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on the first key column.

        ``predicate`` is pushed down to the scan. If it matches one version of a row, it must match all later versions.
        """
        version = self._current()
        if not (runs := _runs(version)):
            return self._scan(version)
        keys = lookup_keys.select(self.key[0]).dropna().distinct()
        if (
            key_hashes := self._probes(keys, sum(run.row_count for run in runs))
        ) is not None:
            matches = self._probed(version, key_hashes)
        else:
            matches = self._joined(version, keys)
        return self._resolved(
            version, matches if predicate is None else matches.filter(predicate)
        )

    def put(self, df: DataFrame, removed: DataFrame | None = None) -> int:
        """Delete the ``removed`` rows, upsert ``df``, and return the number of rows written, including tombstones.

        Both inputs are evaluated twice, so they should be materialized.
        """
        version = self._current()
        incoming = df.select(*_schema(version).names, F.lit(True).alias(_IS_LIVE))
        if removed is not None:
            combined = union_by_name(
                [incoming, removed.withColumn(_IS_LIVE, F.lit(False))]
            ).select(*incoming.columns)
            incoming = last_per(combined, self.key, [_IS_LIVE])
        if row_count := incoming.count():
            self._add_run(version, incoming, row_count)
        return row_count

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        empty_version = TableVersion(self.version(), df.schema.json())
        if row_count := df.count():
            self._add_run(
                empty_version, df.withColumn(_IS_LIVE, F.lit(True)), row_count
            )
        else:
            self._commit(empty_version._replace(number=empty_version.number + 1))

    def upsert(
        self, incoming: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> Changes:
        """Upsert rows, writing only those that changed. ``resolve`` reduces existing and new rows to one per key."""
        existing = self.lookup(incoming)
        row = F.struct(*existing.columns)
        previous = existing.select(*self.key, row.alias("_was"))
        joined = resolve(existing.unionByName(incoming)).join(
            previous, self.key, "left"
        )
        changed = materialize(joined.filter(~row.eqNullSafe(F.col("_was"))))
        self.put(changed)
        return Changes(
            changed.filter(F.col("_was").isNotNull()).select("_was.*"),
            changed.select(*existing.columns),
        )

    def _bucket(self, bits: int) -> Column:
        """Bucket by the key hash's leading bits, so each bucket of a small run covers whole buckets of a larger one."""
        return F.shiftright(
            F.shiftrightunsigned(F.xxhash64(self.key[0]), 64 - _HASH_BITS),
            _HASH_BITS - bits,
        )

    def _bucket_folders(self, run: _Run, buckets: Iterable[int]) -> list[str]:
        folders = (f"{run.folder}/{_BUCKET}={bucket}" for bucket in buckets)
        return [folder for folder in folders if (self.location / folder).exists()]

    def _hashed(self, df: DataFrame, run: _Run) -> DataFrame:
        return df.select(
            self._bucket(run.bits).alias(_BUCKET), F.xxhash64(self.key[0]).alias("hash")
        )

    def _joined(self, version: TableVersion, keys: DataFrame) -> DataFrame:
        """Look up any number of keys with a semi join. The driver collects at most one ID per bucket."""
        runs = _runs(version)
        folders = [run.folder for run in runs if not run.bits]
        if len(folders) < len(runs):
            keys = broadcast_if_small(materialize(keys))
        for run in (run for run in runs if run.bits):
            filters = self.location.spark.read.schema(key_filters.SCHEMA).parquet(
                (self.location / run.filters).literal
            )
            candidates = key_filters.find_candidate_buckets(
                filters, self._hashed(keys, run), run.keys_per_bucket
            )
            folders += [
                f"{run.folder}/{_BUCKET}={row.bucket}" for row in candidates.collect()
            ]
        return self._stored(version, folders).join(keys, self.key[0], "left_semi")

    def _probes(self, keys: DataFrame, row_count: int) -> dict[str, int] | None:
        """Collect keys and their hashes if there are few and the table is large enough to benefit from skipping."""
        if row_count * _PROBE_ADVANTAGE < self._rows_per_bucket:
            return None
        limit = min(PROBED_KEYS, row_count // _PROBE_ADVANTAGE)
        key_hashes = dict(
            keys.select(
                F.try_validate_utf8(self.key[0]), self._bucket(_HASH_BITS)
            ).take(limit + 1)
        )
        return (
            key_hashes if len(key_hashes) <= limit and None not in key_hashes else None
        )

    def _probed(self, version: TableVersion, key_hashes: dict[str, int]) -> DataFrame:
        folders_by_keys = defaultdict(list)
        for run in _runs(version):
            groups = defaultdict(list)
            for key, key_hash in key_hashes.items():
                groups[
                    key_hash >> _HASH_BITS - min(run.bits, _PROBE_GROUP_BITS)
                ].append(key)
            for keys in groups.values():
                buckets = {key_hashes[key] >> _HASH_BITS - run.bits for key in keys}
                folders_by_keys[tuple(keys)] += self._bucket_folders(run, buckets)
        scans = [
            self._stored(version, folders).filter(F.col(self.key[0]).isin(*keys))
            for keys, folders in folders_by_keys.items()
        ]
        return union_by_name(scans or [self._stored(version, [])])

    def _stored(self, version: TableVersion, folders: Iterable[str]) -> DataFrame:
        schema = _schema(version).add(_WRITTEN_IN, "integer").add(_IS_LIVE, "boolean")
        paths = [(self.location / folder).literal for folder in folders]
        return self.location.spark.read.load(
            paths, "parquet", schema, recursiveFileLookup=True
        )

    def _resolved(self, version: TableVersion, df: DataFrame) -> DataFrame:
        latest = (
            last_per(df, self.key, [_WRITTEN_IN]) if len(version.folders) > 1 else df
        )
        return latest.filter(_IS_LIVE).select(*_schema(version).names)

    def _scan(self, version: TableVersion) -> DataFrame:
        if not version.number:
            return super()._scan(version)
        return self._resolved(version, self._stored(version, version.folders.values()))

    def _add_run(self, version: TableVersion, df: DataFrame, row_count: int) -> None:
        """Write a new run, compacting from the oldest run that is small enough relative to all newer data."""
        to_compact = _runs(version)
        retained = []
        version = version._replace(number=version.number + 1, key=self.key)
        df = df.withColumn(_WRITTEN_IN, F.lit(version.number))
        row_count += sum(run.row_count for run in to_compact)
        while to_compact and to_compact[0].row_count * _RUNS_PER_MERGE > row_count:
            retained.append(to_compact.pop(0))
            row_count -= retained[-1].row_count
        if to_compact:
            existing = self._stored(version, (run.folder for run in to_compact))
            df = last_per(union_by_name([existing, df]), self.key, [_WRITTEN_IN])
        new_run = self._write_run(
            version,
            df if retained else df.filter(_IS_LIVE),
            row_count,
            is_counted=not to_compact,
        )
        folders = {
            f"{run.number} {run.row_count} {run.bits}": run.folder
            for run in (*retained, new_run)
        }
        self._commit(version._replace(folders=folders))

    def _write_run(
        self, version: TableVersion, df: DataFrame, max_rows: int, is_counted: bool
    ) -> _Run:
        bits = min(
            _HASH_BITS, (math.ceil(max_rows / self._rows_per_bucket) - 1).bit_length()
        )
        bucketed = df.withColumn(
            _BUCKET, self._bucket(bits).cast("int")
        ).repartitionById(1 << bits, _BUCKET)
        bloom_filter = {
            "enabled": True,
            "expected.ndv": (max_rows >> bits) + 1,
            "fpp": _FALSE_POSITIVE_RATE,
        }
        options = {
            f"parquet.bloom.filter.{name}#{self.key[0]}": value
            for name, value in bloom_filter.items()
        }
        options["parquet.bloom.filter.max.bytes"] = 4 * ROWS_PER_BUCKET
        folder = self._write(
            bucketed.sortWithinPartitions(_BUCKET, *self.key), [_BUCKET], **options
        )
        written = self._stored(version, [folder])
        run = _Run(
            version.number, max_rows if is_counted else written.count(), bits, folder
        )
        if bits:
            filters = key_filters.build(self._hashed(written, run), run.keys_per_bucket)
            filters.write.parquet((self.location / run.filters).path)
        return run
