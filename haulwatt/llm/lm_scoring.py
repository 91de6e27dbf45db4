"""Score documents by their likelihood under a language model trained on the corpus.

Spark first counts subword bigrams, which are used to cluster the subwords into the network's classes.
Training runs for one epoch using local gradient descent with parameter averaging: in each of a few phases, every
shard trains the shared weights on its own texts, and Spark averages the results. A document's hash determines
its phase, shard and position within the shard, so the model does not depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulwatt.llm.attention import (
    Architecture,
    Network,
    Vocabulary,
    Windows,
    assign_embedding_rows,
    rows_before,
)
from haulwatt.llm.exchange import learn_classes
from haulwatt.llm.frames import materialize_to_parquet
from haulwatt.llm.subwords import ENCODE_SLICE_BYTES, read_tokenizer, shared_encoder
from haulwatt.llm.tasks import (
    binary_array,
    flatten_bytes,
    map_texts,
    slice_by_bytes,
    struct_array,
    take_lists,
)
from haulwatt.llm.unigrams import (
    WORD_STATS_DDL,
    UnigramModel,
    split_lowercase_words,
    tally,
)

# Learning rate per phase. The first phase uses a single shard, because shards trained from random weights diverge
# too much to be averaged. The first two phases each use at most _EARLY_SHARE of the texts.
_LEARNING_RATES = (0.02, 0.008, 0.002)
_EARLY_SHARE = 0.3

# Target number of subwords per shard. Shards are larger if a phase would otherwise exceed _MAX_SHARDS.
_SHARD_SUBWORDS = 4_000_000
_MAX_SHARDS = 1 << 16

# Size limit of the bigram count matrix used to learn classes, independent of corpus size.
_PAIR_CELLS = 1 << 21

_WINDOWS_PER_STEP = 160
_AVERAGED_BLOCKS = 16


def _id_dtype(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def _unpack_ids(encoded: pa.Array, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(encoded)
    ids = data.view(_id_dtype(vocab_size))
    return ids, bounds // ids.itemsize


def _build_windows(vocabulary: Vocabulary, encoded: pa.Array) -> Windows:
    return vocabulary.windows(*_unpack_ids(encoded, vocabulary.end))


def _compute_histogram(
    train_docs: DataFrame,
    vocab_size: int,
    size: int,
    bin_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute a histogram with ``size`` bins over all texts. ``bin_fn`` maps token ids and bounds to bin indices."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part in slice_by_bytes(batch["ids"]):
                counts += np.bincount(
                    bin_fn(*_unpack_ids(batch["ids"][part], vocab_size)), minlength=size
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts).astype(np.int32),
                "count": counts[counts > 0],
            }
        )

    partial_counts = train_docs.select("ids").mapInArrow(
        count_partition, "cell int, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_subwords(train_docs: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the frequency of each token id, followed by the number of texts."""
    return _compute_histogram(
        train_docs,
        vocab_size,
        vocab_size + 1,
        lambda ids, bounds: np.append(ids, np.full(len(bounds) - 1, vocab_size)),
    )


def _count_pairs(
    train_docs: DataFrame, embedding_rows: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count how often each embedding row follows each context. Contexts are bucketed to fit ``_PAIR_CELLS``."""
    n_contexts = min(n_rows, _PAIR_CELLS // n_rows)

    def assign_pair_bins(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        token_rows = embedding_rows.take(ids).astype(np.int64)
        return token_rows * n_contexts + rows_before(token_rows, bounds) % n_contexts

    return _compute_histogram(
        train_docs, len(embedding_rows) - 1, n_rows * n_contexts, assign_pair_bins
    ).reshape(n_rows, n_contexts)


def _average_block(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total_windows, weighted_sum = 0, 0.0
    for batch in batches:
        window_counts = batch["windows"].to_numpy()
        weighted_sum += window_counts @ flatten_bytes(batch["weights"])[0].view(
            np.float32
        ).reshape(len(batch), -1)
        total_windows += window_counts.sum()
    yield pa.record_batch(
        {
            "block": [key[0].as_py()],
            "weights": [(weighted_sum / total_windows).astype(np.float32).tobytes()],
        }
    )


def _train_phase(
    phase_docs: DataFrame,
    vocabulary_bc: Broadcast,
    weights: np.ndarray,
    rate: float,
    seed: int,
) -> np.ndarray:
    """Train each shard independently and average the parameters, weighted by each shard's window count."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(vocabulary_bc.value, weights)
        n_windows = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for part in slice_by_bytes(batch["ids"]):
                inputs, targets, _ = _build_windows(
                    vocabulary_bc.value, batch["ids"][part]
                )
                for minibatch in np.array_split(
                    rng.permutation(len(targets)), -(-len(targets) // _WINDOWS_PER_STEP)
                ):
                    network.learn(inputs[minibatch], targets[minibatch], rate)
                n_windows += len(targets)
        if n_windows:
            blocks = [
                block.tobytes()
                for block in np.array_split(network.weights, _AVERAGED_BLOCKS)
            ]
            yield pa.record_batch(
                {
                    "block": range(len(blocks)),
                    "windows": [n_windows] * len(blocks),
                    "weights": blocks,
                }
            )

    shard_weights = phase_docs.select("ids").mapInArrow(
        train_shard, "block long, windows long, weights binary"
    )
    averaged_blocks = sorted(
        shard_weights.groupBy("block")
        .applyInArrow(_average_block, "block long, weights binary")
        .collect()
    )
    return (
        np.frombuffer(b"".join(block for _, block in averaged_blocks), np.float32)
        if averaged_blocks
        else weights
    )


def _train(
    train_docs: DataFrame, vocabulary_bc: Broadcast, n_subwords: int, seed: int
) -> np.ndarray:
    weights = vocabulary_bc.value.initial_weights(seed)
    warmup_share = min(_EARLY_SHARE, _SHARD_SUBWORDS / max(n_subwords, 1))
    for (low, high), learning_rate in zip(
        pairwise([0, warmup_share, warmup_share + _EARLY_SHARE, 1]), _LEARNING_RATES
    ):
        n_shards = int(
            np.clip(
                math.ceil((high - low) * n_subwords / _SHARD_SUBWORDS),
                1,
                _MAX_SHARDS if low else 1,
            )
        )
        shard_id = ((F.col("lot") - low) / (high - low) * n_shards).cast("int")
        phase_docs = train_docs.filter(
            (F.col("lot") >= low) & (F.col("lot") < high)
        ).repartitionById(n_shards, shard_id)
        weights = _train_phase(
            phase_docs.sortWithinPartitions("lot"),
            vocabulary_bc,
            weights,
            learning_rate,
            seed,
        )
    return weights


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    tokenizer_path: str | None = None,
    architecture: Architecture = Architecture(),
    seed: int = 0,
    max_frequent_words: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, a word unigram baseline, ``score`` and ``n_subwords`` for each row.

    Both models train on all rows where ``held_out`` is not true, including duplicates. Each text is split into
    words on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. A null or empty text
    consists of just the end token.

    ``score`` is the attention model's log10 probability of the text's ``n_subwords`` subwords, including the end
    token. Unlike the baseline, it includes the cost of spelling out unknown words. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the ``n_tokens`` tokens (the words and the end token), where c is a token's count,
    N (``train_tokens``) is the total number of training tokens and V is the number of distinct ones. ``n_known`` counts
    the text's tokens with c > 0. With no training data, the baseline is 0 and subword probabilities are roughly
    uniform. At most ``max_frequent_words`` word counts are broadcast.
    """
    spark = docs.sparkSession
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select("doc_id", "text", is_held_out.alias("held_out"))
    unigrams = UnigramModel.count(texts.filter("NOT held_out"), max_frequent_words)

    tokenizer_json = read_tokenizer(tokenizer_path)
    ids_sorted_by_token = [
        token_id
        for _, token_id in sorted(
            Tokenizer.from_str(tokenizer_json).get_vocab().items()
        )
    ]
    vocab_size = len(ids_sorted_by_token)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    frequent_words_bc = spark.sparkContext.broadcast(unigrams.frequent)

    def encode_batch(batch: pa.Array) -> pa.Array:
        words = split_lowercase_words(batch)
        dict_encoded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        distinct_encodings = shared_encoder(tokenizer_bc.value).encode(
            pc.binary_join_element_wise(b"", dict_encoded.dictionary, b" ")
        )
        ids, word_bounds = take_lists(
            *distinct_encodings, dict_encoded.indices.to_numpy()
        )
        bounds = word_bounds[offsets]
        packed_ids = binary_array(ids.astype(_id_dtype(vocab_size)), bounds)
        return struct_array(
            ids=packed_ids,
            n_subwords=np.diff(bounds) + 1,
            **tally(dict_encoded, offsets, frequent_words_bc.value),
        )

    return_type = f"struct<ids binary, n_subwords long, {WORD_STATS_DDL}>"
    fields = map_texts(
        spark, encode_batch, return_type, slice_bytes=ENCODE_SLICE_BYTES
    ).alias("fields")
    row_id = F.monotonically_increasing_id().alias("row")
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "fields.ids"), 11)
        / 2**53
    ).alias("lot")
    encoded = materialize_to_parquet(
        texts.select("doc_id", "held_out", fields).select(
            row_id, hash_fraction, "doc_id", "held_out", "fields.*"
        )
    )

    train_docs = encoded.filter("NOT held_out")
    counts = _count_subwords(train_docs, vocab_size)
    embedding_rows = assign_embedding_rows(
        counts, np.array([vocab_size, *ids_sorted_by_token]), architecture
    )
    classes = learn_classes(
        _count_pairs(train_docs, embedding_rows, architecture.embeddings),
        architecture.classes - 1,
    )
    vocabulary_bc = spark.sparkContext.broadcast(
        Vocabulary(counts, embedding_rows, classes, architecture)
    )
    weights = _train(train_docs, vocabulary_bc, int(counts.sum()), seed)

    def score_batch(batch: pa.Array) -> pa.Array:
        windows = _build_windows(vocabulary_bc.value, batch)
        window_log_probs = (
            Network(vocabulary_bc.value, weights).log_probabilities(windows).sum(axis=1)
        )
        return pa.array(
            np.add.reduceat(window_log_probs, windows.first_of_text) / np.log(10)
        )

    scores = encoded.select(
        "row", map_texts(spark, score_batch, "double", F.col("ids")).alias("score")
    )
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return unigrams.score(encoded).join(scores, "row").select(*columns)
