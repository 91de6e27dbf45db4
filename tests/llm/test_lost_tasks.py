"""Test that operators that write files or hold task state give the same result when failed tasks are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from haulwatt.llm import (
    line_dedup,
    lm_scoring,
    packing,
    sentence_pieces,
    sharding,
    simhash,
    token_alignment,
    warc,
)
from tests.llm.corpus import document, make_df, generate_prose
from tests.support import assert_same_table


def archived(docs):
    pages = docs.select(
        F.col("doc_id").alias("page_id"),
        F.col("source").alias("url"),
        F.col("text").alias("html"),
    )
    return warc.read_archives(warc.write_archives(pages)).drop("path", "offset")


OPERATORS = {
    "archives": archived,
    "groups": simhash.near_duplicate_groups,
    "ids": lambda docs: sentence_pieces.encode_texts(
        docs, block_bytes=9_000
    ).selectExpr("doc_id", "string(ids)"),
    "lines": line_dedup.dedup_lines,
    "links": lambda docs: token_alignment.count_links(
        token_alignment.align_tokens(docs)
    ),
    "pieces": packing.pack_documents,
    "scores": lambda docs: lm_scoring.score_documents(docs).drop("score"),
    "shards": lambda docs: sharding.write_shards(docs, shards=3),
}


def fail_first_task_attempts(df, marker_dir):
    """Pass rows through unchanged, but make each task's first attempt write a marker file and fail after yielding them."""

    def inject_failure(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (marker_dir / str(task.taskAttemptId())).touch()
            raise OSError("a failure that is made up for the test")

    marker_dir.mkdir()
    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, side_by_side, tmp_path, name
):
    def compare(name):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
        docs = make_df(
            session,
            [
                document(doc_id, generate_prose(doc_id % 40, 150))
                for doc_id in range(60)
            ],
        ).coalesce(2)
        retried = OPERATORS[name](
            fail_first_task_attempts(docs, tmp_path / name)
        ).toArrow()
        assert any((tmp_path / name).iterdir())
        assert_same_table(retried, OPERATORS[name](docs).toArrow())

    side_by_side(compare)
