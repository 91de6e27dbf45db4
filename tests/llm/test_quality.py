import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulwatt.llm import jobs, quality
from tests.llm.corpus import (
    document,
    make_df,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import records, values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, failed = sum(c in "#*$%&|<>" for c in text), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_implementation(spark, corpus):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "a ", "a\n", "A\t", "<é> "], k=n))
        for n in range(0, 120, 2)
    ]
    repeated_phrase = "a b c d e f g h i "
    boundary_texts = [
        repeated_phrase * 2 + " ".join(map(str, range(n_unique_words)))
        for n_unique_words in (41, 42)
    ]
    rows = [
        *make_edge_case_documents(),
        *(document(n, text) for n, text in enumerate([*boundary_texts, *random_texts])),
    ]
    result = records(jobs.document_quality(spark, corpus(documents=rows)))
    assert count_row_values(result, "doc_id", *COUNT_COLUMNS) == Counter(
        (r["doc_id"], *reference_counts(r["text"] or "")) for r in rows
    )
    assert [reference_counts(text)[-2:] for text in boundary_texts] == [
        (18, True),
        (18, False),
    ]
    assert not any(row["kept"] for row in result if row["base_failed"])


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)

    def simulate_votes(label):
        return [
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]

    true_labels = [1 if rng.random() < 0.6 else -1 for _ in range(8_000)]
    votes_df = spark.createDataFrame(
        [(label, simulate_votes(label)) for label in true_labels],
        "truth int, votes array<int>",
    )
    model = quality.fit_label_model(votes_df, len(accuracies), prior_weight=0.005)
    assert model.good_share == pytest.approx(0.6, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.06)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.08)
    predictions = model.probability(F.col("votes")) >= 0.5, F.array_min("votes") >= 0
    posterior_accuracy, all_pass_accuracy = votes_df.agg(
        *(F.avg((pred == (F.col("truth") > 0)).cast("int")) for pred in predictions)
    ).first()
    assert posterior_accuracy > 0.93 > 0.7 > all_pass_accuracy

    # The default prior heavily overweights these rules' negative votes, costing about five points of accuracy here.
    default_model = quality.fit_label_model(votes_df, len(accuracies))
    assert sorted(default_model.accuracy_on_bad, reverse=True) == list(
        default_model.accuracy_on_bad
    )
    is_correct = (default_model.probability(F.col("votes")) >= 0.5) == (
        F.col("truth") > 0
    )
    assert votes_df.where(is_correct).count() > 0.87 * len(true_labels)


def test_rejects_low_quality_text_and_keeps_clean_prose(spark):
    # Word-level corruptions that generate synthetic low-quality text.
    corruptions = (
        lambda word: word.upper() + "!!",
        lambda word: word + "###",
        lambda word: word + " |",
    )
    clean_rows = [
        document(n, generate_prose(n, 150, lang))
        for n, lang in enumerate(["en", "de", "fr", "ru"] * 20)
    ]
    corrupted_rows = [
        document(
            100 + n, " ".join(map(corruptions[n % 3], generate_prose(n, 150).split()))
        )
        for n in range(12)
    ]
    scored_df = quality.score_quality(make_df(spark, clean_rows + corrupted_rows))
    assert values(scored_df.where("kept"), "doc_id") == list(range(80))
    assert "symbols" in values(scored_df.where("doc_id = 101"), "objections")[0]
    assert quality.score_quality(make_df(spark, clean_rows)).where("NOT kept").isEmpty()
    assert quality.score_quality(make_df(spark, corrupted_rows)).where("kept").isEmpty()
    scored_with_duplicates_df = quality.score_quality(
        make_df(spark, clean_rows + corrupted_rows + corrupted_rows[:1] * 46)
    )
    assert values(scored_with_duplicates_df.where("kept"), "doc_id") == list(range(80))


def test_predictions_agree_with_sample_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled = jobs.document_quality(spark, sample_dir).join(labels, "doc_id")
    counts = count_row_values(labelled.where("n_words >= 20"), "quality", "kept")
    assert counts[1, False] <= 0.02 * counts[1, True]
    assert counts[0, True] <= 0.05 * counts[0, False]


def test_text_stats_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    quality.compute_text_stats(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
