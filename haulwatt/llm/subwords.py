"""Subword encoding that matches the tokenizer's output on whole texts, but caches the ids of previously seen words."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from haulwatt.llm.tasks import binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Every encode call scans the whole cache, so it should be given about this much text.
ENCODE_SLICE_BYTES = 1 << 22

_REMEMBERED_PIECES = 1 << 20
_MAX_CACHED_PIECE_BYTES = 32
_PIECES_PER_RUN = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Non-ASCII characters that a regular expression may treat as whitespace, with their UTF-8 bytes packed into integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(character.encode())
    for character in chain(
        filter(str.isspace, map(chr, range(0x80, 0x3001))),
        map(chr, (0x180E, 0x200B, 0xFEFF)),
    )
]


def _byte_lookup_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_lookup_table(b",.;:!?")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Defaults to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the bytes before which the byte-level split pattern always ends a token, regardless of context.

    These are a space or newline after non-whitespace, and a punctuation mark after a letter.
    """
    raw = data.tobytes()
    is_letter, is_punctuation = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION)
    )
    is_space = (data == ord(" ")) | (data == ord("\n"))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (is_space[1:] & (data[:-1] > ord(" "))) | (
        is_punctuation[1:] & is_letter[:-1]
    )

    after_multibyte = np.flatnonzero(mask[1:] & (data >= 0x80)) + 1
    prev1, prev2, prev3 = (
        data[np.maximum(after_multibyte - lag, 0)].astype(np.int32) for lag in (1, 2, 3)
    )
    two_bytes = prev2 << 8 | prev1
    mask[
        after_multibyte[
            np.isin(two_bytes, _MULTIBYTE_SPACES)
            | np.isin(prev3 << 16 | two_bytes, _MULTIBYTE_SPACES)
        ]
    ] = False
    return mask


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Decode binary texts to strings, replacing any malformed UTF-8."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


class SubwordEncoder:
    """Splits texts where the tokenizer would, and tokenizes only the pieces missing from a bounded cache.

    Safe split points are only known for plain byte-level tokenizers. Any other kind receives each text unsplit.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = self._is_plain_byte_level(json.loads(definition))
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    @staticmethod
    def _is_plain_byte_level(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens_safe = all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        return (
            is_byte_level
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and added_tokens_safe
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary UTF-8 texts, returning the concatenated ids and the offsets that delimit each text's ids."""
        data, text_offsets = flatten_bytes(_replace_invalid_utf8(texts))
        split_mask = (
            _safe_split_mask(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), id_offsets.astype(np.int64)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        take_indices = np.full(len(pieces), -1)
        take_indices[input_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(take_indices < 0)
        take_indices[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))

        new_pieces = pieces.take(cache_misses)
        new_ids = self._tokenize(new_pieces)
        ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids]).take(take_indices)
        self._remember(new_pieces, new_ids)
        return ids

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces in runs concatenated at safe split points, then split the ids per piece by token length."""
        data, piece_offsets = flatten_bytes(pieces)
        starts_run = (
            ~_safe_split_mask(data)[piece_offsets]
            if self._can_cut
            else np.ones(len(piece_offsets), bool)
        )
        starts_run[::_PIECES_PER_RUN] = True
        runs = (
            binary_array(data, piece_offsets[starts_run]).view(pa.string()).to_pylist()
        )
        ids_per_run = [
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
            for run in runs
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_run), np.uint32)
        if self._can_cut:
            id_offsets = np.searchsorted(
                np.cumsum(self._token_bytes[ids]), piece_offsets, "right"
            )
        else:
            id_offsets = np.cumsum([0, *map(len, ids_per_run)])
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache the ids of short pieces. A full cache keeps its older half, since frequent pieces are seen early."""
        n_retained = (
            _REMEMBERED_PIECES // 2
            if len(self._pieces) > _REMEMBERED_PIECES
            else len(self._pieces)
        )
        is_short = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_BYTES)
        self._pieces = pa.concat_arrays(
            [self._pieces[:n_retained], pieces.filter(is_short)]
        )
        self._ids = pa.concat_arrays([self._ids[:n_retained], ids.filter(is_short)])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> SubwordEncoder:
    """Return the worker process's shared encoder, so that later tasks reuse its cache."""
    return SubwordEncoder(definition)
