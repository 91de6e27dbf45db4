"""Helpers for shared cluster storage, checkpointing and running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from haulwatt.sources.paths import Location
from haulwatt.sources.tables import Table

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="haulwatt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique scratch location under the shared folder."""
    return Location(spark, get_shared_folder(spark)) / f"haulwatt-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output location: ``out_dir`` if given, otherwise a new scratch folder."""
    return Location(spark, str(out_dir)) if out_dir else new_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, which is far smaller for wide rows and allows column pruning."""
    return Table(new_scratch_folder(rows.sparkSession)).publish(rows)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_module_with_tasks(module: ModuleType) -> None:
    """Pickle a module by value, so executors do not need haulwatt. It must not use other haulwatt modules."""
    cloudpickle.register_pickle_by_value(module)
