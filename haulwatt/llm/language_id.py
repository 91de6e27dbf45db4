"""Identify a text's language in two stages: first its family, then the language within that family.

Each stage is a vote among one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM that only
has to separate two closely related languages can focus its weights on the features that distinguish them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatt.llm.frames import materialize_to_parquet, unique_column_name, with_fields
from haulwatt.llm.tasks import map_texts, prepare_tasks, text_as_bytes
from haulwatt.llm.words import HASH_MULTIPLIER, WordBuffer, split_words

UNDETERMINED = "und"

# Related languages by ISO 639-1 code. The families of all other labels are learned from their texts.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# Cap on the number of weights, since the model is broadcast. Beyond 2,048 SVMs, each gets fewer features.
MAX_WEIGHTS = 1 << 24

# More distinct labels than this suggests that the wrong column was used as the language label.
MAX_LANGUAGES = 4096

_FEATURE_BITS = 13
_PROFILE_BITS = 11
_GRAM_BYTES = (1, 2, 3, 4)
_GRAMS_PER_STEP = 1 << 18
_EXCERPT_WORDS = 4
_PENALTY = 2.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# Sigmoid slope that maps a margin to a confidence: 0.5 on the decision boundary and 0.98 at a margin of 1.
_CONFIDENCE_SLOPE = 4.0

_Features = tuple[np.ndarray, np.ndarray]
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def features(text: bytes, bits: int = _FEATURE_BITS) -> _Features:
    """Return a sparse unit vector of hashed byte n-gram indices and the square roots of their relative frequencies."""
    buffer = WordBuffer([text])
    counts = np.zeros(1 << bits, np.int64)
    for offset in range(0, buffer.size, _GRAMS_PER_STEP):
        starts = slice(offset, min(offset + _GRAMS_PER_STEP, buffer.size))
        ngrams = np.concatenate([buffer.blocks(starts, width) for width in _GRAM_BYTES])
        counts += np.bincount(
            (ngrams * HASH_MULTIPLIER >> 64 - bits).view(np.int64),
            minlength=len(counts),
        )
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / (buffer.size * len(_GRAM_BYTES))).astype(
        np.float32
    )


def fit_svm(
    examples: Sequence[_Features], labels: Sequence[int], bits: int
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << bits, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights[indices] @ values) - 1 + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _fit_pairwise_svm(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Fit one SVM on each full text and an excerpt from its middle, so that short texts also get reliable margins."""
    examples = []
    labels = []
    bits = rows["bits"][0].as_py()
    for row in (
        rows.sort_by([("draw", "ascending"), ("sign", "ascending")])
        .select(["text", "sign"])
        .to_pylist()
    ):
        words = split_words(row["text"])
        excerpt = b" ".join(words[len(words) // 2 :][:_EXCERPT_WORDS])
        examples += [features(row["text"], bits), features(excerpt, bits)]
        labels += [row["sign"]] * 2
    weights = fit_svm(examples, labels, bits)
    return pa.table(
        {
            "machine": pa.array([key[0].as_py()], pa.int32()),
            "weights": [weights.tobytes()],
        }
    )


def _vote_one_vs_one(margins: list[float], n_classes: int) -> tuple[int, float]:
    """Return the class with the most pairwise votes and the confidence of its minimum margin.

    Ties are broken by the largest minimum margin, then by the lowest class index.
    """
    votes = [0] * n_classes
    min_margins = [math.inf] * n_classes
    for (i, j), margin in zip(combinations(range(n_classes), 2), margins):
        votes[i if margin >= 0 else j] += 1
        min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
            min_margins[j], -margin
        )
    best_class = max(
        range(n_classes),
        key=lambda class_idx: (votes[class_idx], min_margins[class_idx]),
    )
    return (
        best_class,
        (1 + math.tanh(_CONFIDENCE_SLOPE * min_margins[best_class] / 2)) / 2,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with between-family and within-family SVM weights (one column per class pair)."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and the product of the confidences of both stages."""
        if not text or not self.families:
            return UNDETERMINED, 0.0
        indices, values = features(text, len(self.between).bit_length() - 1)
        family, family_score = _vote_one_vs_one(
            (values @ self.between[indices]).tolist(), len(self.families)
        )
        member, member_score = _vote_one_vs_one(
            (values @ self.within[family][indices]).tolist(), len(self.families[family])
        )
        return self.families[family][member], family_score * member_score


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _limit_sample_per_group(
    rows: DataFrame, group_cols: Sequence[str], max_texts: int, max_bytes: int
) -> DataFrame:
    """Keep each group's texts in ``draw`` order until either limit is reached. Groups are assumed to be small."""
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy("draw", "lang")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = F.coalesce(
        F.sum(F.octet_length("text")).over(preceding_rows), F.lit(0)
    )
    within_limits = (F.count("*").over(preceding_rows) < max_texts) & (
        preceding_bytes < max_bytes
    )
    return rows.withColumn("fits", within_limits).filter("fits")


def _compute_language_profile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Return a language's L2-normalized mean feature vector."""
    total = np.zeros(1 << _PROFILE_BITS, np.float32)
    for text in rows.sort_by("draw")["text"].to_pylist():
        indices, values = features(text, _PROFILE_BITS)
        total[indices] += values
    return pa.table(
        {
            "lang": [key[0].as_py()],
            "profile": [(total / np.linalg.norm(total)).tobytes()],
        }
    )


def cluster_profiles(profiles: np.ndarray) -> list[list[int]]:
    """Group row indices into families by repeatedly merging the two most similar clusters until n^(2/3) remain.

    With that many families, and none over twice the mean size, the two stages need a near-minimal number of SVMs.
    """
    members = [[row] for row in range(len(profiles))]
    sizes = np.ones(len(profiles), int)
    n_families = math.ceil(len(members) ** (2 / 3))
    similarity = profiles @ profiles.T
    np.fill_diagonal(similarity, -np.inf)
    for _ in range(len(members) - n_families):
        pair = sorted(divmod(int(similarity.argmax()), len(members)))
        target, source = pair
        merged_similarity = np.average(similarity[pair], axis=0, weights=sizes[pair])
        members[target], members[source], sizes[target] = (
            members[target] + members[source],
            [],
            sizes[pair].sum(),
        )
        merged_similarity[sizes + sizes[target] > 2 * len(members) / n_families] = (
            -np.inf
        )
        similarity[target] = similarity[:, target] = merged_similarity
        similarity[source] = similarity[:, source] = -np.inf
    return [sorted(family) for family in members if family]


def _learn_families(sample: DataFrame) -> list[list[str]]:
    rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(_compute_language_profile, "lang string, profile binary")
        .collect()
    )
    profiles = np.frombuffer(b"".join(row.profile for row in rows), np.float32).reshape(
        -1, 1 << _PROFILE_BITS
    )
    return [[rows[i].lang for i in family] for family in cluster_profiles(profiles)]


def _draw_sample(
    valid_df: DataFrame, text_counts: Mapping[str, int], sample_texts: int
) -> DataFrame:
    """Sample about ``sample_texts`` distinct texts per language by hash.

    ``draw`` is a text's expected rank within its language, so languages in the same SVM class are equally represented.
    """
    n_texts = F.create_map(
        *(F.lit(value) for pair in text_counts.items() for value in pair)
    )[F.col("lang")]
    expected_rank = (F.col("hash") / 2.0**64 + 0.5) * n_texts
    return materialize_to_parquet(
        valid_df.select("lang", "text", expected_rank.alias("draw"))
        .filter(F.col("draw") <= sample_texts)
        .distinct()
    )


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_texts: int = 1000,
    sample_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no letters, no label, or the label ``und``.

    Each SVM is fitted in its own task on at most ``sample_texts`` distinct full texts per class, and no more texts are
    added once a class reaches ``sample_bytes``. Texts are sampled by hash, so duplicates count once and the model does
    not depend on partitioning.

    Labels not listed in ``families`` are clustered into families by their n-gram profiles. Up to ``MAX_LANGUAGES``
    labels are supported. Above roughly 300, each SVM gets fewer features so that the model stays within 64 MiB.
    """
    spark = labelled_df.sparkSession
    prepare_tasks(spark)
    valid_df = labelled_df.filter(_has_letter()).select(
        F.col("lang").cast("string"), text_as_bytes().alias("text")
    )
    valid_df = valid_df.filter(F.col("lang") != UNDETERMINED).withColumn(
        "hash", F.xxhash64("text")
    )
    text_counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} labels")

    sample_df = (
        _draw_sample(valid_df, text_counts, sample_texts)
        if len(text_counts) > 1
        else None
    )
    family_by_lang = {
        lang: (family,) for family, members in families.items() for lang in members
    }
    if len(text_counts.keys() - family_by_lang.keys()) > 1:
        unlisted_df = _limit_sample_per_group(
            sample_df.filter(~F.col("lang").isin(*family_by_lang)),
            ["lang"],
            sample_texts,
            sample_bytes,
        )
        family_by_lang |= {
            lang: (None, members[0])
            for members in _learn_families(unlisted_df)
            for lang in members
        }
    langs_by_family: dict[tuple, list[str]] = {}
    for lang in sorted(text_counts):
        langs_by_family.setdefault(family_by_lang.get(lang, (None, lang)), []).append(
            lang
        )
    groups = list(langs_by_family.values())
    class_sets = [groups, *([[lang] for lang in group] for group in groups)]
    svm_counts = [math.comb(len(classes), 2) for classes in class_sets]
    bits = min(_FEATURE_BITS, (MAX_WEIGHTS // max(sum(svm_counts), 1)).bit_length() - 1)

    weights = np.zeros((1 << bits, sum(svm_counts)), np.float32)
    if class_pairs := [
        pair for classes in class_sets for pair in combinations(classes, 2)
    ]:
        labels = [
            (lang, i, sign)
            for i, pair in enumerate(class_pairs)
            for sign, langs in zip((1, -1), pair)
            for lang in langs
        ]
        labels_df = spark.createDataFrame(
            pa.table(list(zip(*labels)), names=["lang", "machine", "sign"])
        )
        assigned_df = sample_df.join(F.broadcast(labels_df), "lang").withColumn(
            "machine", F.col("machine").cast("int")
        )
        training_df = assigned_df.withColumn("bits", F.lit(bits)).repartitionById(
            len(class_pairs), "machine"
        )
        svm_groups = _limit_sample_per_group(
            training_df, ["machine", "sign"], sample_texts, sample_bytes
        ).groupBy("machine")
        for svm_id, svm_weights in svm_groups.applyInArrow(
            _fit_pairwise_svm, "machine int, weights binary"
        ).collect():
            weights[:, svm_id] = np.frombuffer(svm_weights, np.float32)
    between, *within = map(
        np.ascontiguousarray, np.split(weights, np.cumsum(svm_counts)[:-1], axis=1)
    )
    return LanguageModel(groups, between, within)


def _predict_language(docs_df: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.predict(text) for text in texts.to_pylist()],
            _PREDICTION_TYPE,
        )

    texts = F.when(_has_letter(), text_as_bytes()).otherwise(F.lit(b""))
    return map_texts(
        docs_df.sparkSession,
        predict_batch,
        "struct<lang_pred string, score double>",
        texts,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` from 0 to 1, both based only on the full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    A single-language model predicts that language with score 1. Exact ties go to the alphabetically first label.
    """
    return with_fields(docs_df, _predict_language(docs_df, model))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows whose language scores at least ``min_score`` and is in ``languages`` if given."""
    pred_col = unique_column_name(docs_df, "prediction")
    lang = F.col(pred_col)["lang_pred"]
    score = F.col(pred_col)["score"]
    is_allowed = lang != UNDETERMINED if languages is None else lang.isin(*languages)
    return (
        docs_df.withColumn(pred_col, _predict_language(docs_df, model))
        .filter(is_allowed & (score >= min_score))
        .drop(pred_col)
    )
