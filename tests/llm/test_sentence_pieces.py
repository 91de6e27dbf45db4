import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from haulwatt.llm import jobs, piece_model, sentence_pieces
from tests.llm.corpus import (
    document,
    make_df,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import records, values

SERIALIZED_MODEL = piece_model.read_model()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=SERIALIZED_MODEL)
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces  ",
    " " * 50 + "deep",
    "a▁b ▁",
    "<s> <unk> <0x41>",
    "x;\r\n }\r",
    "�",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_the_library(row):
    ids = REFERENCE_PROCESSOR.encode(row["text"] or "")
    return (
        row["doc_id"],
        len(ids),
        digest(",".join(map(str, ids))),
        digest(REFERENCE_PROCESSOR.decode(ids)),
    )


@settings(deadline=None)
@given(
    st.lists(st.text(" ▁\n\rthe;漢😀") | st.text() | st.binary(max_size=12), max_size=6)
)
def test_chunked_encoding_matches_whole_text_encoding(texts):
    encoded = piece_model.shared_model(SERIALIZED_MODEL).encode(
        pa.array(texts, pa.binary())
    )
    assert encoded.to_pylist() == [REFERENCE_PROCESSOR.encode(text) for text in texts]


def test_model_with_multiword_piece_encodes_without_chunking():
    piece = "▁of▁the".encode()
    extended_model = (
        SERIALIZED_MODEL + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    )
    [ids] = (
        piece_model.PieceModel(extended_model)
        .encode(pa.array([b"one of the two"]))
        .to_pylist()
    )
    assert 32_000 in ids and ids == SentencePieceProcessor(
        model_proto=extended_model
    ).encode("one of the two")


def test_whitespace_trimming_is_applied_once_per_text():
    trimming_model = SERIALIZED_MODEL + bytes.fromhex("1a02 2001")
    encoded = piece_model.PieceModel(trimming_model).encode(
        pa.array([b"  a   b ", b"  "])
    )
    assert encoded.to_pylist() == [REFERENCE_PROCESSOR.encode("a b"), []]


def test_word_shared_across_blocks_is_segmented_once(monkeypatch):
    model = piece_model.PieceModel(SERIALIZED_MODEL)
    segment_counts = Counter()
    segment = model.segment
    monkeypatch.setattr(
        model,
        "segment",
        lambda chunks: segment_counts.update(chunks.to_pylist()) or segment(chunks),
    )
    texts = [generate_prose(seed, 500).encode() for seed in range(3)]
    blocks = (
        pa.record_batch({"doc_id": [1, 2], "text": [text, text]}) for text in texts
    )
    requests = pa.concat_batches(
        [
            sentence_pieces._build_encode_requests(model, docs, n, range(-4, 0))
            for n, docs in enumerate(blocks)
        ]
    )
    for bucket in range(-4, 0):
        sentence_pieces._encode_requested_chunks(
            model,
            [
                request
                for request in requests.to_pylist()
                if request["address"] == bucket
            ],
        )
    assert segment_counts == Counter(
        {b" " + word for text in texts for word in text.split(b" ")}
    )


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_sentencepiece_reference(spark, corpus, sample_dir, tables):
    edge_case_docs = make_edge_case_documents() + [
        document(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = corpus(documents=edge_case_docs) if tables == "odd" else sample_dir
    result = jobs.piece_round_trip(spark, data_dir)
    assert result.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    rows = records(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    assert count_row_values(result, *result.columns) == Counter(
        map(by_the_library, rows)
    )


def test_small_blocks_round_trip_with_single_input_scan(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [document(n, generate_prose(n % 30, 80) if n > 9 else "") for n in range(90)]
    encoded_df = sentence_pieces.encode_texts(
        make_df(session, rows).repartition(2), block_bytes=1
    )
    decoded_df = sentence_pieces.decode_ids(encoded_df)
    assert count_row_values(records(decoded_df), "doc_id", "text") == count_row_values(
        rows, "doc_id", "text"
    )
    decoded_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_decodes_null_and_out_of_vocabulary_ids(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, [264, None, -1, 32_000])],
        "doc_id int, ids array<long>",
    )
    assert values(sentence_pieces.decode_ids(df), "text") == [
        "",
        "",
        REFERENCE_PROCESSOR.decode([264, 0, 0, 0]),
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    assert jobs.piece_round_trip(spark, corpus()).count() == 0
