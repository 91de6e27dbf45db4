"""A small causal self-attention network over subwords, with backpropagation, in numpy.

It is sized so that a CPU can train on every token of a corpus and then score every token. The output is
factored by class (Goodman, 2001): the network predicts the learned class of the next subword, and corpus counts give
each subword's probability within its class. Probabilities over the whole vocabulary still sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Weights and attention scores are clipped using these bounds so that exponentials cannot overflow.
_MAX_LOGIT = 80.0
_MAX_ATTENTION_SCORE = 40.0

_START_ROW = 0
_SMOOTHING = 0.1
_SCORING_BATCH_WINDOWS = 160

# Chunk size in tokens that keeps the output layer, which is the widest, in the CPU cache.
_OUTPUT_TOKENS = 640

_ADAM_DECAYS = (0.9, 0.99)
_ADAM_EPSILON = 1e-8


@dataclass(frozen=True)
class Architecture:
    """Model sizes. Of ``window`` input positions, the last ``stride`` predict; the rest overlap the previous window."""

    window: int = 16
    stride: int = 12
    width: int = 16
    classes: int = 64
    embeddings: int = 2048

    def __post_init__(self):
        are_positive = min(self.stride, self.width, self.classes - 1) > 0
        if not (
            are_positive
            and self.width % 2 == 0
            and self.stride <= self.window
            and 8 <= self.embeddings < 1 << 16
        ):
            raise ValueError(
                "sizes must be positive, width even, stride at most window, and embeddings 8 to 65,535"
            )

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the :class:`Layers`."""
        square = (self.width, self.width)
        embedding_shapes = [(self.embeddings, self.width), (self.window, self.width)]
        return [
            *embedding_shapes,
            square,
            square,
            square,
            (self.width, self.classes),
            (self.classes,),
        ]


class Layers(NamedTuple):
    """Per-layer views into a flat vector of weights or gradients."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray, architecture: Architecture) -> Layers:
        """Split a flat vector into per-layer views."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in architecture.shapes])[:-1]
        )
        return cls(
            *(part.reshape(shape) for part, shape in zip(parts, architecture.shapes))
        )


class Windows(NamedTuple):
    """Input embedding rows (``shown``) and target subwords (``wanted``, padded with -1) for each window."""

    shown: np.ndarray
    wanted: np.ndarray
    first_of_text: np.ndarray


def assign_embedding_rows(
    counts: np.ndarray, spelling_order: np.ndarray, architecture: Architecture
) -> np.ndarray:
    """Map subwords to embedding rows. Frequent ones get their own; the rest share the last eighth by spelling."""
    n_shared = architecture.embeddings // 8
    n_dedicated = architecture.embeddings - n_shared
    rows = np.argsort(np.argsort(-counts, kind="stable")) + 1
    rare_ids = spelling_order[rows[spelling_order] >= n_dedicated]
    weights = counts[rare_ids] + _SMOOTHING
    rows[rare_ids] = (
        n_dedicated + (np.cumsum(weights) - weights / 2) / weights.sum() * n_shared
    )
    return rows.astype(np.uint16)


def rows_before(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shift the embedding rows of concatenated texts right by one, beginning each text with the start row."""
    shifted = np.append(_START_ROW, rows)
    shifted[offsets] = _START_ROW
    return shifted[:-1]


class Vocabulary:
    """Maps subwords to input embedding rows and output classes. The last id is the end-of-text token."""

    def __init__(
        self,
        counts: np.ndarray,
        rows: np.ndarray,
        row_classes: np.ndarray,
        architecture: Architecture,
    ):
        """``row_classes`` leaves one class for end-of-text, so that token's probability depends only on context."""
        self.architecture = architecture
        self.row = rows
        self.end = len(counts) - 1
        self.class_of = np.append(1 + row_classes[rows[:-1]], 0).astype(np.int32)
        smoothed = counts + _SMOOTHING
        self.class_counts = np.bincount(self.class_of, smoothed, architecture.classes)
        self.log_share = np.log(smoothed / self.class_counts[self.class_of])

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Build windows in which each subword and end-of-text token is a target once. Context never crosses texts."""
        window = self.architecture.window
        stride = self.architecture.stride
        overlap = window - stride
        first_windows = np.cumsum([0, *-(-(np.diff(offsets) + 1 + overlap) // stride)])
        targets = np.full(first_windows[-1] * stride, -1, np.int32)
        inputs = np.full(len(targets) + overlap, _START_ROW, np.uint16)
        rows = self.row[ids]
        for pos, start, end in zip(
            (first_windows * stride).tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            targets[pos : pos + end - start] = ids[start:end]
            targets[pos + end - start] = self.end
            inputs[pos + overlap + 1 :][: end - start] = rows[start:end]
        return Windows(
            sliding_window_view(inputs, window)[::stride],
            targets.reshape(-1, stride),
            first_windows[:-1],
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights, with the bias set so that initial predictions approximate the class frequencies."""
        size = sum(math.prod(shape) for shape in self.architecture.shapes)
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        is_nonempty = self.class_counts > 0
        frequencies = self.class_counts[is_nonempty] / self.class_counts.mean()
        Layers.of(weights, self.architecture).bias[is_nonempty] = np.log(frequencies)
        return weights


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Return a transposed copy, since small matmuls are several times faster with a contiguous right operand."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


class _Activations(NamedTuple):
    inputs: np.ndarray
    keys: np.ndarray
    latest: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class Network:
    """Single-head attention with a residual connection, a tanh and a softmax over classes. Copies the given weights."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self._vocabulary = vocabulary
        self._shape = arch = vocabulary.architecture
        self.weights = weights.astype(np.float32)
        self._gradient, self._momentum, self._variance = np.zeros(
            (3, len(weights)), np.float32
        )
        self._layers, self._slopes = Layers.of(self.weights, arch), Layers.of(
            self._gradient, arch
        )
        self._steps = 0
        self._is_visible = np.tri(
            arch.stride, arch.window, arch.window - arch.stride, np.float32
        )
        self._is_class = (vocabulary.class_counts > 0).astype(np.float32)
        self._ones = np.ones((arch.window, arch.window), np.float32)
        self._row_starts = np.arange(_OUTPUT_TOKENS) * arch.classes
        self._pair_numbers = np.arange(arch.embeddings * arch.width // 2).reshape(
            arch.embeddings, -1
        )

    def _affinity(self) -> np.ndarray:
        """Fuse the query and key projections into one matrix to avoid projecting the keys. Scores are in base 2."""
        return (
            self._layers.query
            @ self._layers.key.T
            / (math.sqrt(self._shape.width) * math.log(2))
        )

    def _row_sums(self, scores: np.ndarray) -> np.ndarray:
        """Return row sums broadcast to the input shape. A matmul is faster than a numpy reduction on short rows."""
        return (scores.reshape(-1, self._shape.window) @ self._ones).reshape(
            scores.shape
        )

    def _attend(self, input_rows: np.ndarray, qk_matrix: np.ndarray) -> _Activations:
        layers = self._layers
        stride = self._shape.stride
        width = self._shape.width
        inputs = layers.embedding.take(input_rows, axis=0)
        inputs += layers.position
        query_inputs = inputs[:, -stride:].reshape(-1, width)
        queries = (query_inputs @ qk_matrix).reshape(-1, stride, width)

        keys = _contiguous_transpose(inputs)
        attention = queries @ keys
        attention.clip(-_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE, out=attention)
        np.exp2(attention, out=attention)
        attention *= self._is_visible
        attention /= self._row_sums(attention)
        context = (attention @ inputs).reshape(-1, width)

        hidden = context @ layers.value
        hidden += query_inputs
        return _Activations(
            inputs,
            keys,
            query_inputs,
            queries,
            attention,
            context,
            np.tanh(hidden, out=hidden),
        )

    def _class_odds(self) -> np.ndarray:
        return np.exp(self._layers.bias) * self._is_class

    def _context_odds(
        self, hidden: np.ndarray, classes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each token chunk's slice, class odds multipliers and flat indices of the target classes."""
        output = self._layers.output / math.log(2)
        for start in range(0, len(hidden), _OUTPUT_TOKENS):
            chunk = slice(start, start + _OUTPUT_TOKENS)
            odds = hidden[chunk] @ output
            yield chunk, np.exp2(odds, out=odds), self._row_starts[
                : len(odds)
            ] + classes[chunk]

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target subword, and zero at padding positions."""
        classes = self._vocabulary.class_of
        qk_matrix = self._affinity()
        class_odds = self._class_odds()
        result = (self._vocabulary.log_share + self._layers.bias.take(classes)).take(
            windows.wanted
        )
        for start in range(0, len(result), _SCORING_BATCH_WINDOWS):
            batch = slice(start, start + _SCORING_BATCH_WINDOWS)
            hidden = self._attend(windows.shown[batch], qk_matrix).hidden
            log_probs = result[batch].ravel()
            for chunk, odds, target_idx in self._context_odds(
                hidden, classes.take(windows.wanted[batch].ravel())
            ):
                log_probs[chunk] += np.log(odds.take(target_idx)) - np.log(
                    odds @ class_odds
                )
        result[windows.wanted < 0] = 0
        return result

    def _output_slopes(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Accumulate the output layer's gradients and return the gradient with respect to its input."""
        grads = self._slopes
        class_odds = self._class_odds()
        backward_weights = _contiguous_transpose(class_odds * self._layers.output)
        d_hidden = np.empty_like(hidden)
        loss_mask = (targets >= 0).astype(np.float32)
        # A logit's gradient is class_odds * errors * scale. The outer factors are applied to smaller matrices.
        for chunk, errors, target_idx in self._context_odds(
            hidden, self._vocabulary.class_of.take(targets)
        ):
            normalizers = errors @ class_odds
            errors.ravel()[target_idx] -= normalizers / class_odds.take(
                target_idx - self._row_starts[: len(target_idx)]
            )
            scale = loss_mask[chunk] / normalizers
            scales = scale.repeat(self._shape.width).reshape(len(scale), -1)
            grads.bias[:] += scale @ errors
            grads.output[:] += (hidden[chunk] * scales).T @ errors
            np.multiply(errors @ backward_weights, scales, out=d_hidden[chunk])
        grads.bias[:] *= class_odds
        grads.output[:] *= class_odds
        return d_hidden

    def gradient(self, input_rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the windows' total negative log-likelihood. The next call overwrites the buffer."""
        layers = self._layers
        grads = self._slopes
        stride = self._shape.stride
        width = self._shape.width
        self._gradient.fill(0)
        qk_matrix = self._affinity()
        cache = self._attend(input_rows, qk_matrix)
        d_hidden = self._output_slopes(cache.hidden, targets.ravel())
        d_hidden *= np.subtract(
            1, np.square(cache.hidden, out=cache.hidden), out=cache.hidden
        )

        grads.value[:] = cache.mixed.T @ d_hidden
        d_context = np.matmul(
            d_hidden, _contiguous_transpose(layers.value), out=cache.mixed
        ).reshape(-1, stride, width)
        d_scores = d_context @ cache.keys
        d_scores -= self._row_sums(d_scores * cache.attention)
        d_scores *= cache.attention
        d_scores *= math.log(2)
        d_queries = (d_scores @ cache.inputs).reshape(-1, width)
        d_qk_matrix = cache.latest.T @ d_queries / (math.sqrt(width) * math.log(2))
        grads.query[:], grads.key[:] = (
            d_qk_matrix @ layers.key,
            d_qk_matrix.T @ layers.query,
        )

        d_hidden += np.matmul(
            d_queries, _contiguous_transpose(qk_matrix), out=cache.hidden
        )
        d_inputs = np.matmul(
            cache.attention.transpose(0, 2, 1), d_context, out=cache.inputs
        )
        d_inputs += np.matmul(
            d_scores.transpose(0, 2, 1),
            cache.queries,
            out=cache.keys.reshape(d_inputs.shape),
        )
        d_inputs[:, -stride:] += d_hidden.reshape(-1, stride, width)
        grads.position[:] = d_inputs.sum(axis=0)
        # View the values as complex numbers to scatter-add two at a time.
        pair_idx = self._pair_numbers.take(input_rows, axis=0).ravel()
        np.add.at(
            grads.embedding.view(np.complex64).ravel(),
            pair_idx,
            d_inputs.view(np.complex64).ravel(),
        )
        return self._gradient

    def learn(self, input_rows: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """Take one Adam step on a batch of windows. The moments are stored as decayed sums and updated in place."""
        step = self.gradient(input_rows, targets)
        beta1, beta2 = _ADAM_DECAYS
        self._steps += 1
        # The epsilon also keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        step += _ADAM_EPSILON
        self._momentum *= beta1
        self._momentum += step
        self._variance *= beta2
        self._variance += np.square(step, out=step)
        np.sqrt(np.add(self._variance, _ADAM_EPSILON / (1 - beta2), out=step), out=step)
        np.divide(self._momentum, step, out=step)
        step *= (
            rate
            * (1 - beta1)
            / (1 - beta1**self._steps)
            * math.sqrt((1 - beta2**self._steps) / (1 - beta2))
        )
        self.weights -= step
        # Without weight decay the softmax can saturate on one position, where its gradient vanishes.
        self._layers.query[:] *= 1 - rate
        self._layers.key[:] *= 1 - rate
        limit = _MAX_LOGIT / (self._shape.width + 4)
        self._layers.output.clip(-limit, limit, out=self._layers.output)
        self._layers.bias.clip(-2 * limit, 2 * limit, out=self._layers.bias)
