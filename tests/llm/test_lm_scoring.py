import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwatt.llm import jobs, lm_scoring
from haulwatt.llm.attention import (
    Architecture,
    Layers,
    Network,
    Vocabulary,
    assign_embedding_rows,
    rows_before,
)
from haulwatt.llm.exchange import learn_classes
from haulwatt.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    document,
    make_df,
    lower_ascii,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import records, values

SMALL_ARCHITECTURE = Architecture(window=6, stride=4, width=8, classes=8, embeddings=16)


def make_small_vocabulary(counts):
    rows = assign_embedding_rows(counts, np.arange(len(counts)), SMALL_ARCHITECTURE)
    return Vocabulary(
        counts,
        rows,
        (np.arange(SMALL_ARCHITECTURE.embeddings) - 1)
        % (SMALL_ARCHITECTURE.classes - 1),
        SMALL_ARCHITECTURE,
    )


def make_small_network(weight_scale=4):
    vocabulary = make_small_vocabulary(np.arange(21)[::-1] ** 2)
    return vocabulary, Network(
        vocabulary, weight_scale * vocabulary.initial_weights(seed=1)
    )


def make_windows(vocabulary, *texts):
    return vocabulary.windows(
        np.array([i for text in texts for i in text], np.int64),
        np.cumsum([0, *map(len, texts)]),
    )


def score_tokens(vocabulary, network, *texts):
    windows = make_windows(vocabulary, *texts)
    return network.log_probabilities(windows)[windows.wanted >= 0]


def test_overlapping_windows_target_each_token_once_with_previous_token_as_input():
    vocabulary, _ = make_small_network()
    texts = [list(range(length)) for length in range(14)]
    inputs, targets, _ = make_windows(vocabulary, *texts)
    assert targets[targets >= 0].tolist() == [
        token for text in texts for token in (*text, vocabulary.end)
    ]
    assert inputs[:, 2:][targets >= 0].tolist() == [
        row for text in texts for row in (0, *vocabulary.row[text])
    ]
    assert (inputs[1:, :2] == inputs[:-1, -2:]).all()


def test_score_depends_only_on_preceding_tokens_in_same_text():
    vocabulary, network = make_small_network()
    text = [3, 1, 4, 1, 5, 9, 2, 6, 5]
    original_scores = score_tokens(vocabulary, network, text)
    assert score_tokens(vocabulary, network, [7] * 5, text)[6:] == pytest.approx(
        original_scores, abs=1e-5
    )
    edited_scores = score_tokens(vocabulary, network, [*text[:5], 0, *text[6:]])
    assert edited_scores[:5] == pytest.approx(original_scores[:5], abs=1e-5)
    assert edited_scores[8] != pytest.approx(original_scores[8], abs=1e-5)


def test_batched_windows_match_per_token_forward_pass():
    vocabulary, network = make_small_network()
    layers = Layers.of(network.weights, SMALL_ARCHITECTURE)
    text = [3, 1, 4, 1, 5, 19, 2, 6, 5]
    overlap = SMALL_ARCHITECTURE.window - SMALL_ARCHITECTURE.stride
    rows = [0] * (overlap + 1) + vocabulary.row[text].tolist()
    expected = []
    for position, token in enumerate([*text, vocabulary.end]):
        context = rows[
            position - position % SMALL_ARCHITECTURE.stride : position + overlap + 1
        ]
        inputs = layers.embedding[context] + layers.position[: len(context)]
        attention = np.exp(
            inputs
            @ layers.key
            @ (inputs[-1] @ layers.query)
            / math.sqrt(SMALL_ARCHITECTURE.width)
        )
        hidden = np.tanh(
            attention @ inputs / attention.sum() @ layers.value + inputs[-1]
        )
        exp_logits = np.exp(hidden @ layers.output + layers.bias) * (
            vocabulary.class_counts > 0
        )
        expected.append(
            math.log(exp_logits[vocabulary.class_of[token]] / exp_logits.sum())
            + vocabulary.log_share[token]
        )
    assert score_tokens(vocabulary, network, text) == pytest.approx(expected, abs=1e-4)


def test_scores_do_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_SHARD_SUBWORDS", 5_000)
    docs = make_df(spark, [document(n, generate_prose(n, 100)) for n in range(200)])
    single_partition, multi_partition = (
        values(lm_scoring.score_documents(docs.repartition(n)), "doc_id", "score")
        for n in (1, 6)
    )
    assert [score for _, score in single_partition] == pytest.approx(
        [score for _, score in multi_partition], rel=1e-5
    )


def test_next_token_probabilities_sum_to_one():
    vocabulary, network = make_small_network()
    token_log_probs = [
        score_tokens(vocabulary, network, [3, 1, 4, token])[3]
        for token in range(vocabulary.end)
    ]
    eos_log_prob = score_tokens(vocabulary, network, [3, 1, 4])[3]
    assert np.exp([*token_log_probs, eos_log_prob]).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("layer", Layers._fields)
def test_gradients_agree_with_finite_differences(layer):
    vocabulary, network = make_small_network()
    windows = make_windows(vocabulary, [3, 1, 4, 1, 5, 19, 2, 6, 5], [], [8, 8])
    gradient = network.gradient(windows.shown, windows.wanted)
    direction = np.zeros_like(gradient)
    layer_view = getattr(Layers.of(direction, SMALL_ARCHITECTURE), layer)
    layer_view[:] = np.random.default_rng(0).normal(0, 0.003, layer_view.shape)
    perturbed_networks = (
        Network(vocabulary, network.weights + step) for step in (direction, -direction)
    )
    log_prob_plus, log_prob_minus = (
        perturbed.log_probabilities(windows).sum() for perturbed in perturbed_networks
    )
    assert gradient @ direction == pytest.approx(
        (log_prob_minus - log_prob_plus) / 2, rel=0.02
    )


def test_attention_learns_dependencies_beyond_previous_token():
    vocabulary = make_small_vocabulary(np.ones(8))
    network = Network(vocabulary, vocabulary.initial_weights(seed=0))
    rng = random.Random(0)
    for _ in range(400):
        windows = make_windows(
            vocabulary, *([token, 5, 6, token] for token in rng.choices(range(4), k=16))
        )
        network.learn(windows.shown, windows.wanted, rate=0.02)
    assert all(
        score_tokens(vocabulary, network, [token, 5, 6, token])[3] > math.log(0.9)
        for token in range(4)
    )


def test_rare_subwords_share_embedding_rows_with_lexicographic_neighbours():
    counts = np.array([9] * 13 + [1] * 4)
    lexicographic_order = np.array([16, 13, *range(13), 14, 15])
    assert assign_embedding_rows(
        counts, lexicographic_order, SMALL_ARCHITECTURE
    ).tolist() == [*range(1, 14), 14, 15, 15, 14]


def test_bigrams_do_not_cross_text_boundaries():
    assert rows_before(
        np.array([5, 6, 7, 8, 9]), np.array([0, 2, 2, 5, 5])
    ).tolist() == [0, 5, 0, 7, 8]


def test_subwords_with_same_contexts_share_a_class():
    rng = np.random.default_rng(0)
    true_classes = rng.integers(4, size=60)
    context_probs = rng.dirichlet(np.full(30, 0.2), 4)
    classes = learn_classes(
        np.array(
            [rng.multinomial(300, context_probs[class_id]) for class_id in true_classes]
        ),
        4,
    )
    assert len(set(zip(true_classes, classes))) == len(set(classes)) == 4


@pytest.mark.parametrize("seed", range(5))
def test_no_single_class_reassignment_improves_bigram_likelihood(seed):
    def log_likelihood(classes):
        total = 0.0
        for row, context in zip(*bigram_counts.nonzero()):
            member_counts = bigram_counts[classes == classes[row]]
            probability = (
                member_counts[:, context].sum()
                / bigram_counts[:, context].sum()
                * bigram_counts[row].sum()
                / member_counts.sum()
            )
            total += bigram_counts[row, context] * math.log(probability)
        return total

    bigram_counts = np.random.default_rng(seed).geometric(0.3, (12, 6)) - 1
    learned_classes = learn_classes(bigram_counts, 3, sweeps=20)
    reassignments = (
        np.where(np.arange(12) == row, class_id, learned_classes)
        for row in range(12)
        for class_id in range(3)
    )
    assert max(map(log_likelihood, reassignments)) == pytest.approx(
        log_likelihood(learned_classes)
    )


def reference_baseline(rows, is_held_out):
    tokens = [
        [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(row["text"])), None]
        for row in rows
    ]
    counts = Counter(
        token
        for row, doc_tokens in zip(rows, tokens)
        if not is_held_out(row["doc_id"])
        for token in doc_tokens
    )
    total = counts.total()
    return [
        (
            (
                row["doc_id"],
                is_held_out(row["doc_id"]),
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for row, doc_tokens in zip(rows, tokens)
    ]


def assert_matches_baseline(result, expected):
    columns = "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    actual = [
        (tuple(row[name] for name in columns), row["base_score"]) for row in result
    ]
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[1]))
        for rows in (actual, expected)
    )
    assert actual == [
        (counts, pytest.approx(score, rel=1e-9)) for counts, score in expected
    ]
    assert all(-math.inf < row["score"] < 0 for row in result)


def test_baseline_matches_reference_on_edge_cases(spark, corpus):
    rows = [
        *make_edge_case_documents(),
        *(document(n, generate_prose(n, 40, "de")) for n in range(60)),
    ]
    expected = reference_baseline(
        rows,
        lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    assert_matches_baseline(
        records(jobs.language_model_scores(spark, corpus(documents=rows))), expected
    )


def test_broadcasts_long_word_only_if_frequent_relative_to_size(spark):
    url = "https://example.org/" + "path/" * 20
    blob = "x" * 5_000
    rows = [document(n, f"{url} word{n} {blob if n < 50 else ''}") for n in range(300)]
    unigrams = UnigramModel.count(make_df(spark, rows), max_frequent=10)
    assert unigrams.frequent.to_pylist() == [{"word": url.encode(), "count": 300}]
    assert values(unigrams.rare, "count") == [1] * 300 + [50]


def test_held_out_text_outscores_scrambled_copy_and_is_excluded_from_training(spark):
    rows = [
        document(
            n, "the quick brown fox jumps over my lazy dog " * 30 + generate_prose(n, 9)
        )
        for n in range(600)
    ]
    fluent = "the quick brown fox jumps over my lazy dog " * 5
    # The last two texts are deliberate negative examples: one scrambled, one out of distribution.
    scrambled = " ".join(random.Random(0).sample(fluent.split(), 45))
    rows += [
        document(1_000, fluent),
        document(1_001, scrambled),
        document(1_002, "zebra " * 45),
    ]
    scores = lm_scoring.score_documents(
        make_df(spark, rows).coalesce(2),
        F.col("doc_id") >= 1_000,
        max_frequent_words=20,
    )
    result = records(scores, "doc_id")
    assert_matches_baseline(
        result, reference_baseline(rows, lambda doc_id: doc_id >= 1_000)
    )
    fluent_score, scrambled_score, unseen_score = (row["score"] for row in result[-3:])
    assert fluent_score > result[-3]["base_score"] / 2
    assert max(scrambled_score, unseen_score) < 3 * fluent_score


def test_scores_every_document_with_empty_training_set(spark):
    rows = [document(1, "Some text"), document(2, None)]
    result = records(
        lm_scoring.score_documents(make_df(spark, rows), held_out=F.lit(True))
    )
    assert_matches_baseline(result, reference_baseline(rows, lambda doc_id: True))
