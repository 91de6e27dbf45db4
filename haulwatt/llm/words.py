"""Normalize texts to words and concatenate them into one buffer for batched search."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cached_property

import numpy as np

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Fibonacci hashing multiplier (2^64 divided by the golden ratio), which mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def join_padded(words: Iterable[bytes]) -> bytes:
    """Join words with single spaces and pad both ends, so substring searches match only whole words."""
    return b" ".join([b"", *words, b""])


class WordBuffer:
    """A buffer of normalized, space-padded texts. Two spaces separate texts, so phrase matches cannot span them."""

    def __init__(self, texts: Iterable[bytes]):
        padded_texts = [join_padded(split_words(text)) for text in texts]
        self.word_counts = np.array(
            [text.count(b" ") - 1 for text in padded_texts], np.int64
        )
        self.bounds = np.cumsum([0, *map(len, padded_texts)])
        self.size = int(self.bounds[-1])
        self.data = b"".join([*padded_texts, bytes(8)])

    def blocks(self, starts: np.ndarray | slice, width: int) -> np.ndarray:
        """Read ``width`` bytes (at most eight) at each start offset as a little-endian uint64."""
        sliding_windows = np.ndarray(self.size + 1, "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & np.uint64((1 << 8 * width) - 1)

    def words(self, text_index: int) -> list[bytes]:
        """Return the words of the text at ``text_index``."""
        return self.data[self.bounds[text_index] : self.bounds[text_index + 1]].split()

    @cached_property
    def _spaces(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" "))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte position to its text index and word index within that text. A space maps to the next word."""
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        n_spaces_before = np.searchsorted(
            self._spaces, self.bounds[text_indices], "right"
        )
        return (
            text_indices,
            np.searchsorted(self._spaces, positions, "right") - n_spaces_before,
        )
