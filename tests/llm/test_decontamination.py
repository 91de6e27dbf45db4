import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatt.llm import decontamination, jobs
from haulwatt.llm.definitions import BENCHMARK_CONTAMINATION
from haulwatt.llm.words import WordBuffer
from haulwatt.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    document,
    make_df,
    lower_ascii,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
    run_sql,
)
from tests.support import assert_same_table, records, values

# The benchmark items are synthetic.
WORDS = [f"w{i}" for i in range(20)]
ITEMS = [
    {"item_id": 9, "text": " ".join(WORDS)},
    {"item_id": 10, "text": " ".join(WORDS[5:18])},
    {"item_id": 10, "text": " ".join(WORDS[5:18])},
    {"item_id": 3, "text": "Écrit Short ITEM"},
    {"item_id": None, "text": "nameless question"},
    {"item_id": 4, "text": "again " * 30},
    {"item_id": 5, "text": "?!"},
    {"item_id": 6, "text": None},
]
DOCUMENTS = [
    document(1, "filler " * 4 + ", ".join(WORDS[2:19]).upper() + " filler"),
    document(2, " ".join(WORDS[:12])),
    document(3, " ".join(WORDS[:13]) + " filler" * 247),
    document(4, " ".join(WORDS[:13]) + " filler" * 248),
    document(5, "Écrit-short_item! écrit short item. A nameless question."),
    document(6, "x" + " ".join(WORDS[:13])),
]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab ", max_size=1500), max_size=3),
    st.lists(st.tuples(st.integers(0, 400), st.integers(1, 150))),
)
def test_pattern_search_matches_brute_force(texts, ranges):
    pattern_buffer = WordBuffer([b"a b ab " * 80])
    text_buffer = WordBuffer([*(text.encode() for text in texts), b"b ab a " * 200])
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    expected = [
        (pattern_id, offset, offset + length)
        for pattern_id, (start, length) in enumerate(ranges)
        for offset in range(text_buffer.size)
        if text_buffer.data.startswith(
            pattern_buffer.data[start : start + length], offset
        )
    ]
    matches = PatternSet(pattern_buffer, starts, starts + lengths).occurrences(
        text_buffer
    )
    assert (
        sorted(
            (pattern_id, start, end)
            for pattern_ids, start, end in matches
            for pattern_id in pattern_ids
        )
        == expected
    )


def test_duplicate_patterns_are_grouped_per_occurrence():
    pattern_buffer = WordBuffer([b"choose one answer"] * 1_000)
    text_buffer = WordBuffer([b"choose one answer now " * 50])
    matches = PatternSet(
        pattern_buffer, pattern_buffer.bounds[:-1], pattern_buffer.bounds[1:]
    ).occurrences(text_buffer)
    assert [len(pattern_ids) for pattern_ids, _, _ in matches] == [1_000] * 50


def test_index_distinguishes_items_with_shared_template():
    template = " ".join(WORDS[:12])
    index = decontamination.BenchmarkIndex(
        [(str(n), f"q{n} {template} end".encode()) for n in range(5_000)], 13
    )
    texts = [
        f"other {template} " * 2_000,
        f"q4321 {template}",
        f"{template} end " * 2_000,
    ]
    near_miss, single_item_match, all_items_match = index.search(
        pa.array(texts, pa.binary())
    ).to_pylist()
    assert (near_miss["spans"], near_miss["item_ids"]) == ([], [])
    assert (single_item_match["spans"], single_item_match["item_ids"]) == (
        [{"start": 0, "end": 13}],
        ["4321"],
    )
    assert (all_items_match["spans"], len(all_items_match["item_ids"])) == (
        [{"start": 0, "end": 26_000}],
        5_000,
    )


def test_counts_whole_word_hits_with_five_percent_threshold(spark, corpus):
    result_df = jobs.benchmark_contamination(
        spark, corpus(documents=DOCUMENTS, benchmark=ITEMS)
    )
    rows = records(result_df, "doc_id")
    assert [
        (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"])
        for row in rows
    ] == [
        (22, 17, 2, True),
        (12, 0, 0, False),
        (260, 13, 1, True),
        (261, 13, 1, False),
        (9, 5, 1, True),
        (13, 0, 0, False),
    ]
    assert rows[0]["items_sha256"] == hashlib.sha256(b"10,9").hexdigest()


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_reference_sql(spark, corpus, sample_dir, tables):
    suffix_item = {"item_id": 77, "text": generate_prose("long", 40_000)[-150:]}
    edge_case_tables = {
        "documents": DOCUMENTS + make_edge_case_documents(),
        "benchmark": [*ITEMS, suffix_item],
    }
    data_dir = corpus(**edge_case_tables) if tables == "odd" else sample_dir
    expected = run_sql(data_dir, BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(jobs.benchmark_contamination(spark, data_dir).toArrow(), expected)


def test_sharded_benchmark_index_matches_single_index(spark):
    docs_df = make_df(
        spark,
        [*DOCUMENTS, DOCUMENTS[0], document(None, DOCUMENTS[0]["text"])],
        clashing=True,
    )
    benchmark_df = make_df(spark, ITEMS[:4], "benchmark")
    single_index_df, sharded_index_df = (
        decontamination.find_contamination(docs_df, benchmark_df, index_bytes=size)
        for size in (10_000, 1)
    )
    assert (
        values(single_index_df.filter("doc_id = 1"), "hit_spans")
        == [[{"start": 4, "end": 21}]] * 2
    )
    columns = "doc_id", "n_hit", "item_ids", "contaminated", "hits"
    assert values(sharded_index_df, *columns) == values(single_index_df, *columns)


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs_df = make_df(spark, DOCUMENTS, clashing=True)
    clean_df = decontamination.drop_contaminated(
        docs_df, make_df(spark, ITEMS, "benchmark")
    )
    assert clean_df.columns == docs_df.columns
    assert set(count_row_values(clean_df, "doc_id", "contaminated")) == {
        (2, "mine"),
        (4, "mine"),
        (6, "mine"),
    }
    assert decontamination.drop_contaminated(
        docs_df, make_df(spark, [], "benchmark")
    ).count() == len(DOCUMENTS)


def brute_force_contamination(row, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    words = tokenize(row["text"])
    hit_positions = set()
    item_ids = set()
    for item in benchmark:
        item_words = tokenize(item["text"])
        ngram_size = min(13, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(str(item["item_id"]))
    digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
    return (
        row["doc_id"],
        len(words),
        len(hit_positions),
        len(item_ids),
        digest,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_job_matches_brute_force_on_edge_cases(spark, corpus):
    texts = [
        None,
        "",
        "two words",
        "again " * 20,
        generate_prose("repeated", 30),
        generate_prose("long", 20),
        "ΣΟΦΟΣ",
    ]
    benchmark = [{"item_id": 7 + n, "text": text} for n, text in enumerate(texts)]
    rows = make_edge_case_documents()
    result_df = jobs.benchmark_contamination(
        spark, corpus(documents=rows, benchmark=benchmark)
    )
    assert count_row_values(result_df, *result_df.columns) == Counter(
        brute_force_contamination(row, benchmark) for row in rows
    )
