"""Build a globally sorted index of archived captures with an external merge sort.

Captures are sorted into bounded runs within their input partitions. Spark range-partitions all runs on the same
boundaries, and one task merges each range's run segments with a loser tree (Knuth, The Art of Computer Programming,
5.4.1). Boundaries use the full sort key, so a heavily captured URL is spread over as many tasks as it needs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwatt.llm.frames import (
    get_shuffle_partitions,
    materialize_to_parquet,
    with_group_extreme,
)
from haulwatt.llm.tasks import prepare_tasks
from haulwatt.operators.rows import broadcast_if_small
from haulwatt.sources.workspace import resolve_output_folder

T = TypeVar("T")

ENTRY_COLUMNS = (
    *("page_id", "url", "captured_at", "record_id", "record_type", "refers_to"),
    *("payload_bytes", "payload_digest", "path", "offset", "length"),
)

_SORT_COLUMNS = ("url_key", "time_key", "record_id", "path", "offset")
_MIN_PART_ROWS = 2048
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?::(?P<port>[0-9]*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.DOTALL,
)


def url_key(url: str) -> str:
    """Return the canonical sort key for a URL, with the host reversed so that a site's pages sort together.

    ``https://www.Example.org:443/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``. Input without a host is only
    lowercased.
    """
    if not (parts := _URL_PATTERN.fullmatch(url.lower())):
        return url.lower()
    host = ",".join(reversed(parts["host"].strip(".").removeprefix("www.").split(".")))
    port = (
        f":{parts['port']}"
        if parts["port"] and parts["port"] != _DEFAULT_PORTS.get(parts["scheme"])
        else ""
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){(parts['path'] or '').rstrip('/') or '/'}{query}"


def loser_tree_merge(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Each internal node stores the run that lost the comparison at that node. When the winning run advances, only
    the comparisons on its path to the root are repeated.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def precedes(run: int, other: int) -> bool:
        return heads[other] is sentinel or (
            heads[run] is not sentinel and heads[run] < heads[other]
        )

    n_runs = len(iterators)
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = winner + n_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each Arrow batch into its own run, so the session's batch size bounds the size of each sort."""
    for run_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        url_keys = pa.array(
            [url_key(url or "") for url in batch["url"].to_pylist()], batch["url"].type
        )
        sorted_batch = batch.append_column("url_key", url_keys).sort_by(
            [(name, "ascending") for name in _SORT_COLUMNS]
        )
        run_batch = sorted_batch.append_column(
            "run", pa.array(np.full(len(batch), run_id))
        )
        yield run_batch.append_column("rank", pa.array(np.arange(len(batch))))


def _merge_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the run segments in one range partition. The input must be sorted by run and rank."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    sort_keys = list(
        zip(
            *(table[name].to_numpy().tolist() for name in _SORT_COLUMNS),
            range(len(table)),
        )
    )
    run_starts = np.flatnonzero(np.diff(table["run"].to_numpy(), prepend=-1)).tolist()
    merged_keys = loser_tree_merge(
        [sort_keys[start:end] for start, end in pairwise([*run_starts, len(table)])]
    )
    sorted_table = table.drop_columns(["run", "rank"]).take(
        [key[-1] for key in merged_keys]
    )
    sorted_table = sorted_table.append_column(
        "part", pa.array(np.full(len(table), TaskContext.get().partitionId()))
    )
    yield from sorted_table.append_column(
        "rank", pa.array(np.arange(len(table)))
    ).to_batches()


def build_index(
    captures_df: DataFrame, out_dir: str | None = None, part_rows: int = 100_000
) -> DataFrame:
    """Write the captures from ``read_archives`` to a sorted Parquet table and return it.

    Adds ``url_key``, ``part`` and ``rank``. Ordering by part and rank matches the file and row order, and sorts
    entries by URL key, capture time, record id, path and offset. Each task merges at most about ``part_rows``
    entries. ``out_dir`` must not exist, and defaults to a new subfolder of the shared folder.
    """
    spark = captures_df.sparkSession
    prepare_tasks(spark)
    entries_df = materialize_to_parquet(
        captures_df.select(
            *ENTRY_COLUMNS, F.unix_micros("captured_at").alias("time_key")
        )
    )
    n_entries = entries_df.count()
    n_parts = max(
        math.ceil(n_entries / part_rows),
        min(get_shuffle_partitions(spark), n_entries // _MIN_PART_ROWS),
        1,
    )

    def build_output_schema(id_col: str) -> StructType:
        return (
            StructType(list(entries_df.schema))
            .add("url_key", "string")
            .add(id_col, "long")
            .add("rank", "long")
        )

    runs_df = entries_df.mapInArrow(_build_sorted_runs, build_output_schema("run"))
    segments_df = runs_df.repartitionByRange(
        n_parts, *_SORT_COLUMNS, "run", "rank"
    ).sortWithinPartitions("run", "rank")
    return materialize_to_parquet(
        segments_df.mapInArrow(_merge_part, build_output_schema("part")).drop(
            "time_key"
        ),
        resolve_output_folder(spark, out_dir),
    )


def with_capture_positions(index_df: DataFrame) -> DataFrame:
    """Add each entry's ``position`` in the index and its ``capture_number`` within its URL key, both zero-based."""
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_offset = F.coalesce(F.sum("count").over(preceding_parts), F.lit(0)).alias(
        "before"
    )
    offsets_df = materialize_to_parquet(
        index_df.groupBy("part").count().select("part", part_offset)
    )
    positioned_df = index_df.join(broadcast_if_small(offsets_df), "part").withColumn(
        "position", F.col("before") + F.col("rank")
    )
    with_first_df = with_group_extreme(
        positioned_df,
        "url_key",
        F.min,
        F.col("position"),
        "first",
        spread=F.col("position"),
    )
    return with_first_df.select(
        *index_df.columns,
        "position",
        (F.col("position") - F.col("first")).alias("capture_number"),
    )
