"""Tests for behavior and helpers shared by all corpus jobs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulwatt import cli
from haulwatt.catalog import get_module_jobs
from haulwatt.llm import frames, jobs, tasks
from tests.llm.corpus import write_corpus
from tests.support import values

JOBS = get_module_jobs(jobs)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), parts=1)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, side_by_side, empty_corpus, name):
    result = side_by_side(lambda name: JOBS[name](spark, empty_corpus).toArrow())
    assert result.num_rows == 0 and result.column_names[0] in (
        "doc_id",
        "page_id",
        "vec_id",
    )


def test_cli_exposes_jobs_with_typed_options():
    args = cli.build_parser(JOBS).parse_args(
        ["shuffled_shards", "tables", "--seed", "7"]
    )
    assert len(JOBS) == 13 and (args.command, args.seed) == ("shuffled_shards", 7)


def test_prepare_tasks_preserves_custom_arrow_batch_limit(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(conf_key, "1000")
    for session in (default_session, custom_session):
        tasks.prepare_tasks(session)
    assert (default_session.conf.get(conf_key), custom_session.conf.get(conf_key)) == (
        str(8 << 20),
        "1000",
    )


def test_slice_by_bytes_limits_size_without_splitting_texts():
    texts = pa.array([b"x" * length for length in (4, 4, 4, 30, 0, 0, 9, 9)])
    assert [(chunk.start, chunk.stop) for chunk in tasks.slice_by_bytes(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]
    assert list(tasks.slice_by_bytes(texts[:0])) == []


def test_take_lists_gathers_items_and_rebuilds_offsets():
    items, offsets = tasks.take_lists(
        np.arange(6), np.array([0, 2, 2, 6]), np.array([2, 1, 0, 0])
    )
    assert (items.tolist(), offsets.tolist()) == (
        [2, 3, 4, 5, 0, 1, 0, 1],
        [0, 4, 4, 6, 8],
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    sql_conf = {
        "shuffle.partitions": "32",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
    }
    for name, value in sql_conf.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(1, 30_001).withColumn(
        "group", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    result_df = frames.with_group_extreme(
        skewed_df, "group", F.min, F.col("id"), "lowest", spread=F.col("id")
    )
    has_expected_min = F.col("lowest") == F.when(F.col("group") == 0, 3).otherwise(
        F.col("id")
    )
    partition_counts = values(
        result_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(has_expected_min).alias("rows")
        ),
        "rows",
    )
    assert sum(partition_counts) == 30_000 and max(partition_counts) < 3_000
