"""Document quality scoring by weak supervision, using only Spark's built-in functions.

Simple labeling rules vote for or against a document, or abstain. Expectation-maximisation (Dawid and Skene, 1979)
estimates each rule's accuracy on good and on bad documents from their agreement, without labels. A document is then
scored by its posterior probability of being good, so one unreliable rule cannot reject it alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.llm.frames import let, materialize_to_parquet

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# The model is fitted on the counts of vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# Spark's regular expressions only recognise ASCII whitespace.
_WORD_PATTERN = r"\S+"

# Priors for the share of good documents and for the rule accuracies.
PRIOR_WEIGHT = 0.1
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


class Rule(NamedTuple):
    """A labeling rule: two SQL conditions on the :func:`compute_text_stats` columns. It abstains if neither holds."""

    name: str
    against: str
    in_favour: str


RULES = (
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    Rule("capitals", "n_capitals > 0.25 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations > 0.2 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "wordless_tokens", "n_wordless > 0.2 * n_words", "n_wordless < 0.05 * n_words"
    ),
    Rule(
        "duplicate_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < least(n_words / 2, 3 * sqrt(n_words))",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
    Rule(
        "finished_lines",
        "n_finished_lines < 0.3 * n_lines",
        "n_finished_lines > 0.7 * n_lines",
    ),
)


def _ngram_hashes(words: Column, width: int) -> Column:
    """Hash the n-gram of ``width`` words starting at each word, by combining the hashes of two shorter n-grams."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))

    def combine_hashes(hashes: Column) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, width // 2 + 1, F.size(hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    return let(_ngram_hashes(words, width - width // 2), combine_hashes)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    A hash check rules out most texts. Only if two hashes match are the n-gram strings built, and sorted so that
    duplicates are adjacent.
    """
    width = REPEAT_WINDOW_WORDS

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(F.lit(width), start - F.get(starts, i - 1))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def build_ngram(i: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, i, width)).alias("window"), i.alias("start")
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), build_ngram)
    )
    all_unique = (F.size(words) <= width) | (
        F.size(F.array_distinct(_ngram_hashes(words, width))) == F.size(words)
    )
    return F.when(all_unique, 0).otherwise(
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts that the rules vote on. All counts are zero for a null text.

    Words are split on ASCII whitespace and compared without normalisation. Lines are split on ``\\n``, and blank
    lines are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_wordless": F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": count_matches("!"),
            "n_lines": F.size(lines),
            "n_finished_lines": count_matches(r"""(?dm)[.!?。"”][\x20\x09\x0D]*+$"""),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    stats = let(
        all_words, lambda words: let(all_lines, lambda lines: build_stats(words, lines))
    )
    return docs.select("doc_id", F.inline(F.array(stats)))


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and the accuracy of each rule's votes on good and on bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a document without votes is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> list[dict[int, float]]:
        """Return each vote's log-odds weight, per rule. A rule that does no better than chance gets zero weight."""
        return [
            {
                1: max(math.log(good / (1 - bad)), 0.0),
                0: 0.0,
                -1: min(math.log((1 - good) / bad), 0.0),
            }
            for good, bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds)
        for i, weights in enumerate(self.vote_weights()):
            log_odds += (
                F.when(votes[i] > 0, weights[1])
                .when(votes[i] < 0, weights[-1])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def _em_step(
    model: LabelModel, patterns: list[tuple[list[int], float]], prior_weight: float
) -> LabelModel:
    """Run one expectation-maximisation step over vote patterns and their shares of the corpus."""
    weights = model.vote_weights()
    good_votes, bad_votes = (
        [{1: 0.0, 0: 0.0, -1: 0.0} for _ in weights] for _ in range(2)
    )
    good_share = 0.0
    for votes, share in patterns:
        log_odds = model.prior_log_odds + sum(
            weight[vote] for weight, vote in zip(weights, votes)
        )
        expected_good = share / (1 + math.exp(-log_odds))
        good_share += expected_good
        for i, vote in enumerate(votes):
            good_votes[i][vote] += expected_good
            bad_votes[i][vote] += share - expected_good

    def estimate_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + prior_weight * prior) / (
            successes + failures + prior_weight
        )

    return LabelModel(
        estimate_rate(
            good_share,
            sum(share for _, share in patterns) - good_share,
            _PRIOR_GOOD_SHARE,
        ),
        tuple(
            estimate_rate(votes[1], votes[-1], _PRIOR_ACCURACY_ON_GOOD)
            for votes in good_votes
        ),
        tuple(
            estimate_rate(votes[-1], votes[1], _PRIOR_ACCURACY_ON_BAD)
            for votes in bad_votes
        ),
    )


def fit_label_model(
    votes_df: DataFrame, n_rules: int, prior_weight: float = PRIOR_WEIGHT
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column: arrays of 1 (good), -1 (bad) and 0 (abstain).

    Spark counts the rows per vote pattern, which is all that the estimate depends on. The prior that rules rarely
    vote against good documents is weighted as a fraction ``prior_weight`` of the corpus. Without it, one dominant
    kind of low-quality text would come to define "bad", and every other kind would pass.
    """
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    counts = sorted(votes_df.groupBy("votes").count().collect())
    total = sum(count for _, count in counts)
    patterns = [(votes, count / total) for votes, count in counts]
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (_PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    for _ in range(_MAX_ITERATIONS):
        previous, model = model, _em_step(model, patterns, prior_weight)
        old_params, new_params = (
            (m.good_share, *m.accuracy_on_good, *m.accuracy_on_bad)
            for m in (previous, model)
        )
        if math.dist(old_params, new_params) < _TOLERANCE:
            break
    return model


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Score the quality of each document.

    Returns the :func:`compute_text_stats` columns plus ``base_failed``, ``kept``, ``quality_probability`` and
    ``objections``. ``base_failed`` flags texts too short or too repetitive to use, including null and empty ones.
    The others are kept if their probability is at least ``min_probability``. ``objections`` lists the rules that
    voted against. ``prior_weight`` is passed to :func:`fit_label_model`. Texts are read once and never shuffled.
    """
    votes = F.array(
        *(
            F.when(F.expr(rule.against), -1)
            .when(F.expr(rule.in_favour), 1)
            .otherwise(0)
            for rule in rules
        )
    )
    votes_df = materialize_to_parquet(compute_text_stats(docs)).withColumn(
        "votes", votes
    )
    probability = fit_label_model(votes_df, len(rules), prior_weight).probability(
        F.col("votes")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    score_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= min_probability),
        "quality_probability": probability,
        "objections": F.filter(
            F.lit([rule.name for rule in rules]), lambda _, i: F.col("votes")[i] < 0
        ),
    }
    return votes_df.withColumns(score_columns).drop("votes")
