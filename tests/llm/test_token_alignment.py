import base64
import hashlib
import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulwatt.llm import diagonals, jobs, token_alignment
from haulwatt.llm.piece_model import read_model
from haulwatt.llm.subwords import read_tokenizer
from tests.llm.corpus import (
    document,
    make_df,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import records, values

A = Tokenizer.from_str(read_tokenizer())
B = SentencePieceProcessor(model_proto=read_model())
A.encode_special_tokens = True
RANKS = (
    (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")
    .read_bytes()
    .splitlines()
)
A_TOKEN_BYTES = {
    int(rank): base64.b64decode(token) for token, rank in map(bytes.split, RANKS)
}


def get_b_token_bytes(token_id):
    piece = B.id_to_piece(token_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if B.is_byte(token_id)
        else piece.replace("▁", " ").encode()
    )


def align_byte_by_byte(text):
    """Return both token counts, the alignment groups and the links, computed by mapping each byte to its token."""
    ids = A.encode(f" {text}", add_special_tokens=False).ids, B.encode(text)
    token_bytes = [A_TOKEN_BYTES[token_id] for token_id in ids[0]], [
        get_b_token_bytes(token_id) for token_id in ids[1]
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return 0, 0, [], []
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in token_bytes
    )
    links = [(ids[0][a], ids[1][b]) for a, b in dict.fromkeys(zip(*byte_to_token))]
    offset_maps = [
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    ]
    shared_boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    groups = [
        "|".join(
            ",".join(map(str, tokens[index[start] : index[end]]))
            for tokens, index in zip(ids, offset_maps)
        )
        for start, end in zip(shared_boundaries, shared_boundaries[1:])
    ]
    return len(ids[0]), len(ids[1]), groups, links


def brute_force_alignment(rows):
    aligned = [(row["doc_id"], *align_byte_by_byte(row["text"] or "")) for row in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    expected = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    for doc_id, n_a, n_b, groups, links in aligned:
        n_best = sum(counts[a, b] == max_counts[b] for a, b in links)
        count_sum = sum(counts[link] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected[
            doc_id, n_a, n_b, len(groups), len(links), n_best, count_sum, digest
        ] += 1
    return expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "ab", ""]), st.integers(1, 9)), max_size=14
    ),
    st.integers(1, 80),
)
def test_find_links_returns_all_overlapping_token_pairs(runs, lane_tokens):
    boundaries = [sides for sides, length in runs for _ in range(length)] + [
        "ab"
    ] * bool(runs)
    a, b = (
        [0, *(end for end, sides in enumerate(boundaries, 1) if side in sides)]
        for side in "ab"
    )
    expected = [
        (i, j, a[i + 1] == b[j + 1])
        for i in range(len(a) - 1)
        for j in range(len(b) - 1)
        if max(a[i], b[j]) < min(a[i + 1], b[j + 1])
    ]
    assert (
        list(
            zip(
                *diagonals.find_links(
                    np.array(a[1:], int), np.array(b[1:], int), lane_tokens
                )
            )
        )
        == expected
    )


def test_matching_run_stops_at_first_mismatch_despite_later_matches():
    ends_a = np.arange(2, 2_002, 2)
    ends_b = np.append(1, ends_a)
    ends_b[701] -= 1
    a = np.array([0, 0, 701, 0])
    b = np.array([0, 1, 702, 1])
    assert diagonals.matching_run_lengths(
        ends_a, ends_b, a, b, np.array([999, 999, 299, 5])
    ).tolist() == [0, 700, 299, 5]


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_brute_force(spark, corpus, sample_dir, tables):
    edge_case_texts = [
        " ",
        "  two  spaces  ",
        "a▁b",
        "one<|endoftext|> <s>two <0x41>",
        "漢字 かな 🦜",
        "it's 2025\r\n",
    ]
    edge_case_docs = make_edge_case_documents() + [
        document(n, text) for n, text in enumerate(edge_case_texts)
    ]
    data_dir = corpus(documents=edge_case_docs) if tables == "odd" else sample_dir
    result = jobs.tokenizer_alignment(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]
    rows = records(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    assert count_row_values(result, *result.columns) == brute_force_alignment(rows)


@pytest.mark.parametrize("broadcast_pairs", [0, 40])
def test_pairs_over_broadcast_limit_fall_back_to_join(spark, broadcast_pairs):
    rows = [document(n % 8 or None, generate_prose(n % 5, 60)) for n in range(12)] + [
        document(9, None)
    ]
    aligned_df = token_alignment.align_tokens(
        make_df(spark, rows, clashing=True).coalesce(2)
    )
    aligned_df = aligned_df.withColumns(
        dict.fromkeys(["row", "pair", "near", "far", "n_best"], F.lit("mine"))
    )
    scored_df = token_alignment.score_links(
        aligned_df, token_alignment.count_links(aligned_df), broadcast_pairs
    )
    expected = Counter(
        (row[0], *row[5:7], "mine", "mine")
        for row in brute_force_alignment(rows).elements()
    )
    assert (
        count_row_values(scored_df, "doc_id", "n_best", "count_sum", "row", "pair")
        == expected
    )


def test_groups_and_links_are_parseable_and_empty_for_malformed_text(spark):
    # The second text is deliberately malformed UTF-8.
    docs_df = spark.createDataFrame(
        [(1, b"in 2025"), (2, b"a\xffb")], "doc_id int, text binary"
    ).coalesce(1)
    (groups, links), malformed_result = values(
        token_alignment.align_tokens(docs_df), "groups", "links"
    )[::-1]
    *_, expected_groups, expected_links = align_byte_by_byte("in 2025")
    assert (
        groups.split(";") == expected_groups
        and len(expected_groups) == 2
        and malformed_result == ("", b"")
    )
    assert np.frombuffer(links, "<u4").reshape(-1, 2).tolist() == [
        list(link) for link in expected_links
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    assert jobs.tokenizer_alignment(spark, corpus()).count() == 0
