"""Detect license notices in documents, including reworded, reflowed or truncated ones.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the same fingerprints from any passage that a document
shares with a template. An inverted index of template fingerprints maps them to candidates, each a template and
its implied start offset. A banded word-level local alignment around that offset then scores the match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from haulwatt.llm.license_templates import TEMPLATES, Template
from haulwatt.llm.tasks import map_texts, slice_by_bytes
from haulwatt.llm.words import (
    HASH_MULTIPLIER,
    WORD,
    WordBuffer,
    join_padded,
    split_words,
)

# Any shared passage of GRAM_BYTES + WINNOW_WINDOW - 1 bytes, including the spaces around words, yields a candidate.
GRAM_BYTES = 12
WINNOW_WINDOW = 8

# Limits the size of the broadcast index. The entire SPDX license list is well below this limit.
MAX_TEMPLATE_BYTES = 16 << 20

_MATCH_SCORE = 2
_EDIT_COST = 1
_PRESENCE_BITS = 22
_WINNOW_SLICE_BYTES = 1 << 17
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("coverage", pa.float64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Compute the minimum or maximum of each winnowing window by repeatedly doubling the window width."""
    width = 1
    while width < WINNOW_WINDOW:
        step = min(width, WINNOW_WINDOW - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def winnow(buffer: WordBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and 32-bit hashes of the n-grams that have the minimum hash in at least one window."""
    n_grams = buffer.size - GRAM_BYTES + 1
    if n_grams < WINNOW_WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    head = buffer.blocks(slice(n_grams), 8)
    tail = buffer.blocks(slice(8, 8 + n_grams), GRAM_BYTES - 8)
    hashes = ((head * HASH_MULTIPLIER + tail) * HASH_MULTIPLIER >> 32).astype(np.uint32)
    window_minima = np.pad(_sliding_extreme(np.minimum, hashes), WINNOW_WINDOW - 1)
    positions = np.flatnonzero(_sliding_extreme(np.maximum, window_minima) == hashes)
    return positions, hashes[positions]


def align(
    template: Sequence[bytes], words: Sequence[bytes], diagonal: int, band: int
) -> tuple[int, dict[int, int]]:
    """Find the best local alignment (Smith-Waterman) with template word ``i`` within ``band`` of ``diagonal + i``.

    Return the score and a mapping from each matched template word's index to its index in ``words``.
    """
    if diagonal >= 0 and words[diagonal : diagonal + len(template)] == template:
        return _MATCH_SCORE * len(template), {
            i: diagonal + i for i in range(len(template))
        }
    empty_cell = best = (0, None)
    prev_row = {}
    for i, template_word in enumerate(template):
        row = {}
        for j in range(
            max(diagonal + i - band, 0), min(diagonal + i + band + 1, len(words))
        ):
            score, path = prev_row.get(j - 1, empty_cell)
            if words[j] == template_word:
                row[j] = (score + _MATCH_SCORE, (i, j, path))
                best = row[j] if row[j][0] > best[0] else best
                continue
            for adjacent_cell in (prev_row.get(j), row.get(j - 1)):
                if adjacent_cell and adjacent_cell[0] > score:
                    score, path = adjacent_cell
            if score > _EDIT_COST:
                row[j] = (score - _EDIT_COST, path)
        prev_row = row
    (score, path), alignment = best, {}
    while path:
        i, j, path = path
        alignment[i] = j
    return score, alignment


_Candidates = dict[tuple[int, int], list[int]]


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first_word: int
    last_word: int


def _find_required_phrases(template: Template) -> list[range]:
    """Return the word index range of each phrase enclosed in braces."""
    bounds = accumulate(
        (len(split_words(part.encode())) for part in re.split("[{}]", template.text)),
        initial=0,
    )
    return [
        range(*phrase)
        for phrase in list(pairwise(bounds))[1::2]
        if phrase[0] < phrase[1]
    ]


def _resolve_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Return non-overlapping matches in text order, resolving overlaps by score, then coverage, then license name."""
    covered_positions, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.license, m.first_word)
    ):
        positions = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


class LicenseIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        self._min_coverage = min_coverage
        self._band = band
        self._licenses = [template.license for template in templates]
        self._phrases = [_find_required_phrases(template) for template in templates]
        self._words = []
        self._postings = defaultdict(set)
        for template_idx, template in enumerate(templates):
            buffer = WordBuffer([template.text.encode()])
            positions, hashes = winnow(buffer)
            if not len(positions):
                raise ValueError(
                    f"the template {template.text!r} is too short to have a fingerprint"
                )
            self._words.append(buffer.words(0))
            for fingerprint, word_idx in zip(
                hashes.tolist(), buffer.locate(positions)[1].tolist()
            ):
                self._postings[fingerprint].add((template_idx, word_idx))
        self._phrase_texts = [
            [join_padded(words[phrase.start : phrase.stop]) for phrase in phrases]
            for words, phrases in zip(self._words, self._phrases)
        ]
        self._is_present = np.zeros(1 << _PRESENCE_BITS, bool)
        self._is_present[
            np.array(list(self._postings), np.int64) % len(self._is_present)
        ] = True

    def _candidates(self, buffer: WordBuffer) -> dict[int, _Candidates]:
        """For each text, map each candidate (template, start offset) to the word positions of shared fingerprints."""
        positions, hashes = winnow(buffer)
        filter_hits = np.flatnonzero(
            self._is_present[hashes & (len(self._is_present) - 1)]
        )
        text_indices, word_indices = buffer.locate(positions[filter_hits])
        candidates = defaultdict(lambda: defaultdict(list))
        for fingerprint, text_idx, word_idx in zip(
            hashes[filter_hits].tolist(), text_indices.tolist(), word_indices.tolist()
        ):
            for template_idx, template_word_idx in self._postings.get(fingerprint, ()):
                candidates[text_idx][template_idx, word_idx - template_word_idx].append(
                    word_idx
                )
        return candidates

    def _matches(self, words: list[bytes], candidates: _Candidates) -> Iterator[_Match]:
        """Align candidates, most fingerprint hits first, skipping those already covered by matches of their template."""
        covered_positions = defaultdict(set)
        for (template_idx, diagonal), hit_positions in sorted(
            candidates.items(), key=lambda item: (-len(item[1]), item[0])
        ):
            if covered_positions[template_idx].issuperset(hit_positions):
                continue
            template = self._words[template_idx]
            # A wider band could align the next occurrence of a short notice instead of this one.
            band = min(self._band, len(template) // 2)
            if self._could_match(
                template_idx,
                words[max(diagonal - band, 0) : diagonal + len(template) + band],
            ):
                if match := self._judged(
                    template_idx, *align(template, words, diagonal, band)
                ):
                    covered_positions[template_idx].update(
                        range(match.first_word, match.last_word + 1)
                    )
                    yield match

    def _could_match(self, template_idx: int, band_words: list[bytes]) -> bool:
        text = join_padded(band_words)
        template = self._words[template_idx]
        if not all(phrase in text for phrase in self._phrase_texts[template_idx]):
            return False
        return (
            sum(map(set(band_words).__contains__, template)) / len(template)
            >= self._min_coverage
        )

    def _judged(
        self, template_idx: int, score: int, alignment: dict[int, int]
    ) -> _Match | None:
        coverage = len(alignment) / len(self._words[template_idx])
        has_required_phrases = all(
            all(i in alignment for i in phrase)
            and alignment[phrase[-1]] - alignment[phrase[0]] == len(phrase) - 1
            for phrase in self._phrases[template_idx]
        )
        if coverage < self._min_coverage or not has_required_phrases:
            return None
        return _Match(
            score,
            coverage,
            self._licenses[template_idx],
            min(alignment.values()),
            max(alignment.values()),
        )

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, float, int, int]]]:
        """Return each text's matches as (license, coverage, start, end), with offsets in code points."""
        buffer = WordBuffer(texts)
        results = [[] for _ in texts]
        for text_idx, candidates in self._candidates(buffer).items():
            if matches := _resolve_overlapping_matches(
                list(self._matches(buffer.words(text_idx), candidates))
            ):
                words = islice(
                    WORD.finditer(texts[text_idx].decode(errors="replace")),
                    matches[-1].last_word + 1,
                )
                spans = [word.span() for word in words]
                results[text_idx] = [
                    (
                        m.license,
                        m.coverage,
                        spans[m.first_word][0],
                        spans[m.last_word][1],
                    )
                    for m in matches
                ]
        return results


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    band: int = 12,
) -> DataFrame:
    """Add ``license_matches``, listing each notice's ``license``, ``coverage``, ``start`` and ``end`` in text order.

    Coverage is the fraction of a template's words matched by the alignment, ignoring ASCII case and punctuation.
    ``text[start:end]``, in code points, spans the first matched word to the last. A notice may gain or lose up to
    ``band`` words relative to its template, capped at half the template length. When matches overlap, the best
    aligned one is reported, with ties broken by license name. Null texts and texts without notices get an empty
    list. No shuffle is required.
    """
    if not 0 < min_coverage <= 1 or band < 0:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and band not negative"
        )
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in several calls"
        )
    index_bc = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_coverage, band)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        parts = (
            index_bc.value.scan(texts[part].to_pylist())
            for part in slice_by_bytes(texts, _WINNOW_SLICE_BYTES)
        )
        return pa.array([matches for part in parts for matches in part], _MATCHES_TYPE)

    return_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    return docs.withColumn(
        "license_matches", map_texts(docs.sparkSession, scan_batch, return_type)
    )
