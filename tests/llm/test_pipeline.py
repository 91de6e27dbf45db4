from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    SCHEMAS,
    document,
    make_df,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import records, values

PASSAGE = generate_prose("passage", 60).replace("\n", " ")
QUESTION = generate_prose("question", 30)


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, corpus, out_dir
):
    clean_rows = [
        document(n, generate_prose(n, 200, lang), lang)
        for n, lang in enumerate(["en", "de", "fr", "es"] * 10)
    ]
    dirty_rows = [
        document(100, "12345 67890"),
        document(101, f"{generate_prose(101, 200)}\n{PASSAGE}"),
        document(102, f"{PASSAGE}\n{generate_prose(102, 200)}"),
        document(103, clean_rows[0]["text"].replace("\n", " ").upper()),
        document(104, f"{generate_prose(104, 100)} {QUESTION}"),
        document(105, clean_rows[1]["text"], "de"),
        document(106, clean_rows[4]["text"].replace(" ", " edited ", 1)),
    ]
    data_dir = corpus(
        documents=clean_rows + dirty_rows + make_edge_case_documents(),
        benchmark=[{"item_id": 1, "text": QUESTION}],
    )
    pieces = corpus_pipeline.run(spark, data_dir, out_dir)
    stage_outputs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        docs.columns == [*SCHEMAS["documents"].names, *CLASHING_COLUMNS]
        for docs in stage_outputs
    )
    identified, trimmed, deduplicated, decontaminated = (
        {row["doc_id"]: row for row in records(docs.filter("doc_id BETWEEN 0 AND 999"))}
        for docs in stage_outputs
    )

    assert identified.keys() == {*range(40), 101, 102, 103, 104, 105, 106}
    assert trimmed[101]["text"] == dirty_rows[1]["text"]
    assert (trimmed[102]["text"], trimmed[102]["n_chars"]) == (
        generate_prose(102, 200),
        len(generate_prose(102, 200)),
    )
    assert identified.keys() - trimmed.keys() == {105, 106}
    assert trimmed.keys() - deduplicated.keys() == {103}
    assert deduplicated.keys() - decontaminated.keys() == {104}
    assert all(
        decontaminated[row["doc_id"]] == row | dict.fromkeys(CLASHING_COLUMNS, "mine")
        for row in clean_rows
    )
    assert values(pieces.filter("start = 0"), "doc_id") == values(
        stage_outputs[-1], "doc_id"
    )
    assert all(values(stage_outputs[-1], "text"))


def test_each_stage_handles_edge_cases_as_documented(spark, corpus):
    labelled = [document(n, generate_prose(n, 40)) for n in range(5)]
    data_dir = corpus(benchmark=[{"item_id": None, "text": None}])
    rows = labelled + make_edge_case_documents()

    def count_dropped_ids(stage):
        output_df = stage(
            spark, make_df(spark, rows, clashing=True).coalesce(2), data_dir
        )
        output_df = (
            output_df.filter("start = 0")
            if stage is corpus_pipeline.pack
            else output_df
        )
        return Counter(
            doc_id
            for (doc_id,) in (
                count_row_values(rows, "doc_id") - count_row_values(output_df, "doc_id")
            ).elements()
        )

    ids_without_letters = [9_000, 9_001, 9_002, 9_005, None]
    wordless_duplicate_ids = [9_001, 9_002, None]
    expected = [ids_without_letters, [], [*wordless_duplicate_ids, -5], [], []]
    assert [count_dropped_ids(stage) for _, stage in corpus_pipeline.STAGES] == [
        Counter(ids) for ids in expected
    ]


def test_empty_corpus_produces_no_pieces(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).isEmpty()
