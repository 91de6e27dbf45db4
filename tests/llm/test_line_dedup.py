import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwatt.llm import bloom, frames, jobs, line_dedup
from haulwatt.llm.definitions import REPEATED_LINES
from tests.llm.corpus import (
    document,
    make_df,
    lower_ascii,
    count_row_values,
    make_edge_case_documents,
    run_sql,
)
from tests.support import assert_same_table, values

DOCUMENTS = [
    document(
        7, "Subscribe now\nonly mine, twice\nonly mine, twice\n123456789\néééééééééé"
    ),
    document(3, " subscribe NOW\r\n123456789\nSubscribe now"),
    document(8, "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n\nééééé\n"),
    document(9, "subscribe now"),
    document(9, "ééééé\nshared by one id"),
    document(9, "shared by one id"),
    document(None, "subscribe now\nwithout any id"),
    document(10, None),
]
EXPECTED = [
    (None, "without any id", 2, 1),
    (3, " subscribe NOW\r\n123456789\nSubscribe now", 3, 0),
    (7, "only mine, twice\nonly mine, twice\n123456789\néééééééééé", 5, 1),
    (8, "ÉÉÉÉÉÉÉÉÉÉ\n\nééééé\n", 5, 1),
    (9, "", 1, 1),
    (9, "shared by one id", 1, 0),
    (9, "ééééé\nshared by one id", 2, 0),
    (10, None, 1, 0),
]


def test_keeps_duplicate_line_only_for_lowest_doc_id(spark):
    result = line_dedup.dedup_lines(make_df(spark, DOCUMENTS, clashing=True))
    assert values(result, "doc_id", "text", "n_lines", "n_dropped") == EXPECTED


def test_result_is_unchanged_with_saturated_bloom_filter_and_shuffle_join(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    noise = [document(100 + i, f"line number {i // 2}") for i in range(200)]
    result = line_dedup.dedup_lines(
        make_df(session, DOCUMENTS + noise), max_filter_bytes=8
    )
    assert (
        values(
            result.filter("coalesce(doc_id, 0) < 100"),
            "doc_id",
            "text",
            "n_lines",
            "n_dropped",
        )
        == EXPECTED
    )


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_reference_sql(spark, corpus, sample_dir, tables):
    long_docs = [
        document(20 + i, "\n".join(f"line number {n}" for n in range(50_000)))
        for i in range(2)
    ]
    data_dir = (
        corpus(documents=DOCUMENTS + make_edge_case_documents() + long_docs)
        if tables == "odd"
        else sample_dir
    )
    assert_same_table(
        jobs.repeated_lines(spark, data_dir).toArrow(),
        run_sql(data_dir, REPEATED_LINES),
    )


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 300_000, np.uint64)
    cross_partition_df = spark.range(0, 3_000, numPartitions=2)
    within_partition_df = spark.range(6_000, 6_200).selectExpr("id div 2")
    df = (
        spark.range(3_100, 300_000, numPartitions=3)
        .union(cross_partition_df)
        .union(cross_partition_df)
        .union(within_partition_df)
    )
    duplicate_filter = bloom.build_duplicate_filter(
        df, lambda batch: hashes[batch["id"].to_numpy()], 303_100, max_bytes=1 << 20
    )
    assert duplicate_filter.nbytes <= 1 << 20
    assert bloom.may_contain(duplicate_filter, hashes[:3_100]).all()
    assert bloom.may_contain(duplicate_filter, hashes[3_100:]).mean() < 0.005


def test_shuffles_only_candidate_duplicates(spark):
    text = F.format_string(
        "a line of document %d\na line of document %d\nthe common footer", "id", "id"
    )
    candidates_df = line_dedup.find_candidate_duplicates(
        spark.range(5_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert 5_000 <= candidates_df.count() < 5_100


def test_job_matches_brute_force_on_edge_cases(spark, corpus):
    rows = [
        *DOCUMENTS,
        *make_edge_case_documents(),
        document(9_999, "Padded line of text"),
    ]
    first_doc_ids = {}
    expected = Counter()
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        doc_id, lines = row["doc_id"], (row["text"] or "").split("\n")
        keys = [lower_ascii(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        deduped_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        expected[
            doc_id,
            len(lines),
            len(lines) - len(deduped_lines),
            hashlib.sha256("\n".join(deduped_lines).encode()).hexdigest(),
        ] += 1
    result = jobs.repeated_lines(spark, corpus(documents=rows))
    assert count_row_values(result, *result.columns) == expected
