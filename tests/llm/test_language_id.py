import random
import string
import zlib
from itertools import permutations
from unittest.mock import ANY

import numpy as np
import pytest

from haulwatt.llm import jobs, language_id
from tests.llm.corpus import (
    SYLLABLES,
    document,
    make_df,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import records, values

LABELLED_DOCUMENTS = [
    document(n, generate_prose(n, 60, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 25)
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit_language_model(make_df(spark, LABELLED_DOCUMENTS))


def test_trains_pairwise_classifiers_between_and_within_families(model):
    assert model.families == [["de", "en", "nl"], ["es", "fr"], ["ru"]]
    assert [weights.shape[1] for weights in (model.between, *model.within)] == [
        3,
        3,
        1,
        0,
    ]


@pytest.mark.parametrize("lang", SYLLABLES)
def test_identifies_short_unseen_texts(model, lang):
    predictions = [
        model.predict(generate_prose(f"unseen {n}", n, lang).encode())
        for n in range(5, 45)
    ]
    assert {predicted_lang for predicted_lang, _ in predictions} == {lang}
    assert min(score for _, score in predictions) > 0.5


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            (
                generate_prose(0, 30_000, "en") + generate_prose(0, 120_000, "es")
            ).encode()
        )[0]
        == "es"
    )


def test_prediction_ignores_labels_and_ids_and_filter_drops_unidentified_texts(
    spark, model
):
    rows = [
        document(1, generate_prose(1, 30, "fr"), "de"),
        document(2, "12 + 3"),
        document(3, None),
        document(4, "漢字 かな"),
    ]
    docs = make_df(spark, rows, clashing=True)
    assert values(
        language_id.identify_languages(docs, model).filter("doc_id < 4"),
        "doc_id",
        "lang_pred",
    ) == [
        (1, "fr"),
        (2, "und"),
        (3, "und"),
    ]
    filtered_df = language_id.filter_by_language(docs, model, min_score=0.8)
    assert filtered_df.columns == docs.columns and values(
        filtered_df, "doc_id", "score"
    ) == [(1, "mine")]
    assert language_id.filter_by_language(
        docs, model, min_score=0.8, languages=["es"]
    ).isEmpty()


def test_training_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    rows = [row for row in LABELLED_DOCUMENTS if row["lang"] in ("en", "fr")]
    duplicated_df = make_df(spark, [*rows, *[rows[0]] * 500][::-1]).repartition(5)
    expected, actual = (
        language_id.fit_language_model(docs, sample_texts=5)
        for docs in (make_df(spark, rows), duplicated_df)
    )
    assert np.array_equal(expected.between, actual.between)
    assert not np.array_equal(
        expected.between, language_id.fit_language_model(make_df(spark, rows)).between
    )


def test_handles_one_or_zero_training_languages(spark):
    assert language_id.fit_language_model(
        make_df(spark, LABELLED_DOCUMENTS[:1])
    ).predict(b"anything") == ("en", 1)
    assert language_id.fit_language_model(
        make_df(spark, [document(1, "text", None)])
    ).predict(b"anything") == ("und", 0)


def test_job_does_not_leak_held_out_labels_and_handles_edge_cases(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0

    rows = [
        row | {"lang": "leak"} if is_held_out(row["doc_id"]) else row
        for row in LABELLED_DOCUMENTS + make_edge_case_documents()
    ]
    result = records(jobs.document_languages(spark, corpus(documents=rows)))
    assert count_row_values(result, "doc_id") == count_row_values(rows, "doc_id")
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in result
    )
    assert {row["lang_pred"] for row in result} == {*SYLLABLES, "und"}
    assert {row["doc_id"] for row in result if row["lang_pred"] == "und"} == {
        9_000,
        9_001,
        9_002,
        9_005,
        None,
    }


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = records(
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        sum(row["lang_pred"] == row["lang"] for row in held_out)
        >= 0.98 * len(held_out)
        > 100
    )


def test_learns_families_for_150_unlisted_languages(spark):
    def generate_text(lang_index, seed):
        """Generate text in a synthetic language. Each group of five languages shares a set of syllables."""
        *syllable_rngs, word_rng = map(
            random.Random, (f"family {lang_index // 5}", f"language {lang_index}", seed)
        )
        syllables = [
            "".join(rng.choices(string.ascii_lowercase, k=3))
            for rng in syllable_rngs
            for _ in range(6)
        ]
        return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(40))

    rows = [
        document(seed, generate_text(lang_index, seed), f"x-{lang_index:03d}")
        for lang_index in range(150)
        for seed in range(3)
    ]
    model = language_id.fit_language_model(make_df(spark, rows))
    assert len(model.families) == 29 and all(
        len(family) % 5 == 0 for family in model.families
    )
    assert (
        sum(
            model.predict(generate_text(lang_index, 9).encode())[0]
            == f"x-{lang_index:03d}"
            for lang_index in range(150)
        )
        >= 147
    )


def test_reduces_feature_count_to_fit_max_weights(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_WEIGHTS", 4_000)
    model = language_id.fit_language_model(
        make_df(spark, LABELLED_DOCUMENTS), families={}
    )
    assert sum(weights.size for weights in (model.between, *model.within)) <= 4_000
    assert any({"de", "nl"} <= set(family) for family in model.families)
    assert [
        model.predict(generate_prose("unseen", 30, lang).encode())[0]
        for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_exact_tie_resolves_to_first_label():
    zero_weights = np.zeros((16, 1), np.float32)
    assert language_id.LanguageModel(
        [["a", "b"], ["c", "d"]], zero_weights, [zero_weights] * 2
    ).predict(b"x") == ("a", 0.25)


def test_predictions_match_one_vs_one_svms_fitted_by_newtons_method(spark, corpus):
    def vectorize(text):
        indices, weights = language_id.features(text)
        return np.bincount(indices, weights, 1 << 13)

    def fit_svm(positive_langs, negative_langs):
        labelled = [
            (x, 1 if lang in positive_langs else -1)
            for lang, x in examples
            if lang in positive_langs + negative_langs
        ]
        signed_features = np.array([sign * x for x, sign in labelled])
        support = signed_features
        for _ in range(20):
            weights = (
                np.linalg.solve(
                    support @ support.T + np.eye(len(support)) / 4,
                    np.ones(len(support)),
                )
                @ support
            )
            support = signed_features[signed_features @ weights < 1]
        return weights

    def predict_by_vote(candidates, x):
        margins = {
            label: [svms[label, other] @ x for other in candidates if other != label]
            or [np.inf]
            for label in candidates
        }
        winner = max(
            candidates,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return winner, 1 / (1 + np.exp(-4 * min(margins[winner])))

    mixed = [
        document(
            500 + n,
            generate_prose(n, 20, "de") + " " + generate_prose(n, 3 * n, "nl"),
            None,
        )
        for n in range(12)
    ]
    rows, examples = [*LABELLED_DOCUMENTS[:90], *mixed], []
    for row in rows:
        if row["lang"] and zlib.crc32(str(row["doc_id"]).encode()) % 5:
            full_text = row["text"].encode()
            examples += [
                (row["lang"], vectorize(text))
                for text in (full_text, b" ".join(full_text.lower().split()[30:34]))
            ]
    families = [("de", "en", "nl"), ("es", "fr"), ("ru",)]
    candidate_groups = [
        families,
        *([(lang,) for lang in family] for family in families),
    ]
    svms = {
        pair: fit_svm(*pair)
        for candidates in candidate_groups
        for pair in permutations(candidates, 2)
    }
    expected = []
    for row in rows:
        family, family_score = predict_by_vote(
            families, x := vectorize(row["text"].encode())
        )
        (lang,), lang_score = predict_by_vote([(lang,) for lang in family], x)
        # Coordinate descent stops within a tolerance, so a text on the decision boundary may get either label.
        lang = ANY if lang_score == pytest.approx(0.5, abs=0.005) else lang
        expected.append(
            (row["doc_id"], lang, pytest.approx(family_score * lang_score, abs=0.02))
        )
    assert (
        values(
            jobs.document_languages(spark, corpus(documents=rows)),
            "doc_id",
            "lang_pred",
            "score",
        )
        == expected
    )
