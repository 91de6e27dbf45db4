import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulwatt.llm import jobs, packing, subwords
from tests.llm.corpus import (
    document,
    make_df,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.support import records

# Characters and strings that exercise the tokenizer's split pattern.
UNUSUAL_SPACES = map(chr, (0x0B, 0x1C, 0x85, 0xA0, 0x2003, 0x2028, 0x3000, 0xFEFF))
FRAGMENTS = [
    *" \n\t\r,.;!?'|aZ1éß漢😀。",
    *UNUSUAL_SPACES,
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(subwords.read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return subwords.SubwordEncoder(subwords.read_tokenizer())


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def piece(length, doc_id=0):
    return packing.Piece(doc_id, 0, length, bytes(4 * length))


def lengths(windows):
    return [[piece.length for piece in window] for window in windows]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        ),
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encode_to_lists(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_tokenizer_after_cache_overflow(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(subwords, "_REMEMBERED_PIECES", 50)
    for text in (generate_prose(seed, 200) for seed in range(5)):
        assert encode_to_lists(encoder, [text]) == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = subwords.read_tokenizer(
        Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    text = "It's a  Word-level test, isn't it?"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert encode_to_lists(subwords.SubwordEncoder(tokenizer_json), [text, ""]) == [
        expected,
        [],
    ]


def test_packer_selects_best_fit_window_and_evicts_fullest():
    packer = packing.BestFitPacker(capacity=10, limit=2, max_padding=10)
    assert lengths(packer.pack(map(piece, [5, 7, 2, 10, 6, 5]))) == [
        [10],
        [7, 2],
        [5, 5],
    ]
    assert lengths(window.pieces for window in packer.open) == [[6]]


def test_packer_splits_piece_when_evicted_window_would_exceed_max_padding():
    packer = packing.BestFitPacker(capacity=10, limit=2, max_padding=1)
    (emitted,) = packer.pack(piece(6, doc_id) for doc_id in range(3))
    assert [(p.doc_id, p.start, p.length) for p in emitted] == [(0, 0, 6), (2, 0, 4)]
    assert [(p.doc_id, p.start, p.length) for p in packer.open[0].pieces] == [
        (1, 0, 6),
        (2, 4, 2),
    ]


@given(st.lists(st.integers(1, 19), max_size=60), st.integers(0, 3))
def test_repacking_leaves_at_most_one_underfilled_window(sizes, max_padding):
    window_sizes = list(
        map(
            sum,
            lengths(
                packing.repack_remaining_pieces(
                    list(map(piece, sizes)), 20, max_padding
                )
            ),
        )
    )
    assert sum(window_sizes) == sum(sizes)
    assert all(20 - max_padding <= n_tokens <= 20 for n_tokens in window_sizes[:-1])


def test_packs_each_token_exactly_once_into_nearly_full_sequences(
    spark, corpus, tokenizer
):
    rng = random.Random(0)
    edge_cases = list(
        {row["doc_id"]: row for row in make_edge_case_documents()}.values()
    )
    rows = [
        *edge_cases,
        *(
            document(doc_id, generate_prose(doc_id, rng.randrange(600)))
            for doc_id in range(300)
        ),
    ]
    pieces = records(jobs.packed_sequences(spark, corpus(documents=rows)), "start")
    remaining_ids = {
        row["doc_id"]: [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        for row in rows
    }
    for row in pieces:
        ids = remaining_ids[row["doc_id"]]
        assert row["length"] > 0 and row["start"] + len(ids) == row["doc_tokens"]
        assert row["ids_crc32"] == zlib.crc32(
            np.array(ids[: row["length"]], "<u4").tobytes()
        )
        del ids[: row["length"]]
    assert not any(remaining_ids.values())

    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)


def test_preserves_duplicate_rows_and_pads_sequences_unless_length_is_power_of_two(
    spark,
):
    rows = [*[document(1, "a b c d")] * 30, document(None, None)]
    docs = make_df(spark, rows).repartition(4)
    pieces = packing.pack_documents(
        docs, capacity=12, open_windows=2, max_padding=2, merged_partitions=2
    )
    assert count_row_values(pieces.filter("start = 0"), "doc_id", "doc_tokens") == {
        (1, 5): 30,
        (None, 1): 1,
    }
    token_counts = Counter()
    for row in records(packing.assemble_sequences(pieces, capacity=12, pad_id=99_999)):
        sequence = np.frombuffer(row["ids"], "<u4").tolist()
        padding = 0 if row["n_tokens"] in (1, 2, 4, 8) else 12 - row["n_tokens"]
        assert sequence[row["n_tokens"] :] == [99_999] * padding
        token_counts.update(sequence[: row["n_tokens"]])
    assert token_counts == {64: 30, 275: 30, 269: 30, 288: 30, 0: 31}


def reference_best_fit(pieces, max_open_windows, max_padding):
    """Pack pieces by brute-force best fit and return the closed and open windows as lists of tokens."""
    closed, windows = [], []
    for tokens in pieces:
        if (
            len(tokens) < 1024
            and len(windows) == max_open_windows
            and all(len(w) + len(tokens) > 1024 for w in windows)
        ):
            windows.remove(fullest := max(windows, key=len))
            split_index = (
                1024 - len(fullest) if 1024 - len(fullest) > max_padding else 0
            )
            closed.append(fullest + tokens[:split_index])
            tokens = tokens[split_index:]
        if best := max(
            (w for w in windows if len(w) + len(tokens) <= 1024), key=len, default=[]
        ):
            windows.remove(best)
        (closed if len(best) + len(tokens) == 1024 else windows).append(best + tokens)
    return closed, sorted(windows, key=len, reverse=True)


def test_sequences_match_reference_best_fit(spark, tmp_path, tokenizer):
    def split_into_pieces(windows):
        return [
            list(group)
            for window in windows
            for _, group in groupby(window, lambda token: (token[0], token[1] // 1024))
        ]

    rng = random.Random(1)
    texts = [row["text"] for row in make_edge_case_documents()] + [
        generate_prose(n, rng.randrange(400)) for n in range(500)
    ]
    sizes = [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        for text in texts
    ]
    tokens = [
        [(doc_id, position) for position in range(size)]
        for doc_id, size in enumerate(sizes)
    ]
    closed, open_windows = reference_best_fit(split_into_pieces(tokens), 128, 8)
    merged, remaining = reference_best_fit(
        sorted(split_into_pieces(open_windows), key=len, reverse=True), None, 8
    )
    compacted, last = reference_best_fit(
        split_into_pieces(window for window in remaining if len(window) < 1016), 1, 0
    )
    expected = [
        *closed,
        *merged,
        *(window for window in remaining if len(window) >= 1016),
        *compacted,
        *last,
    ]

    data_dir = write_corpus(
        tmp_path, parts=1, documents=starmap(document, enumerate(texts))
    )
    actual = defaultdict(list)
    for row in records(jobs.packed_sequences(spark, data_dir), "offset"):
        actual[row["sequence_id"]] += [
            (row["doc_id"], row["start"] + position)
            for position in range(row["length"])
        ]
    assert sorted(actual.values()) == sorted(expected)
