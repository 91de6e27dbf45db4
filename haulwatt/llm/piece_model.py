"""Executor-side SentencePiece helpers for splitting texts into chunks, tokenizing chunks and decoding token ids."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from haulwatt.llm.tasks import binary_array, flatten_bytes, slice_by_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# Marker that represents a space within a piece.
SPACE_MARKER = "▁"

ID_LIST_TYPE = pa.list_(pa.int32())

# Appending this protobuf field to a serialized model disables its character map, dummy prefix and whitespace
# trimming. Chunks come from normalized text, so all three have already been applied.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")

# Limits how much text is held in Python objects and intermediate arrays at once.
_SLICE_BYTES = 1 << 18


def read_model(path: str | None = None) -> bytes:
    """Read a serialized model, defaulting to the BPE model in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the offsets that delimit each list."""
    bounds = id_lists.offsets.to_numpy().astype(np.int64)
    return id_lists.flatten().fill_null(-1).to_numpy(), bounds - bounds[0]


def gather_chunk_ids(
    ids_by_chunk: pa.Array,
    chunk_indices: np.ndarray | pa.Array,
    text_bounds: np.ndarray,
) -> pa.Array:
    """Assemble each text's token ids by looking up ``chunk_indices`` in the token ids of the distinct chunks."""
    ids, bounds = flatten_ids(ids_by_chunk.take(chunk_indices))
    return pa.ListArray.from_arrays(bounds[text_bounds].astype(np.int32), ids)


class PieceModel:
    """SentencePiece wrapper that tokenizes text in chunks.

    A chunk is a run of space markers, stored as plain spaces, and the word that follows. If no piece has a marker
    after a non-marker character, pieces cannot span chunks, so a chunk's token ids are independent of its context.
    For any other model, each text is treated as a single chunk.
    """

    def __init__(self, serialized: bytes):
        self._processor = SentencePieceProcessor(model_proto=serialized)
        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZATION
        )
        self.pieces: list[str] = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        self.can_cut = not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
            for piece in self.pieces
        )

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split binary texts into a flat, dictionary-encoded array of chunks and the offsets that delimit each text."""
        parts = [
            self._chunks(texts[part]) for part in slice_by_bytes(texts, _SLICE_BYTES)
        ] or [self._chunks(texts)]
        chunks, counts = zip(*parts)
        return pa.concat_arrays(chunks).dictionary_encode(), np.append(
            0, np.cumsum(np.concatenate(counts))
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        marker = SPACE_MARKER.encode()
        normalized = [
            self._processor.normalize(text).replace(marker, b" ")
            for text in texts.to_pylist()
        ]
        data, bounds = flatten_bytes(pa.array(normalized, pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.can_cut:
            is_marker = data == ord(" ")
            np.greater(is_marker[1:], is_marker[:-1], out=is_boundary[1:-1])
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        return binary_array(data, chunk_bounds), np.diff(
            np.searchsorted(chunk_bounds, bounds)
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk."""
        parts = (
            chunks[part].to_pylist() for part in slice_by_bytes(chunks, _SLICE_BYTES)
        )
        segmented = (
            pa.array(self._segmenter.encode(part, num_threads=1), ID_LIST_TYPE)
            for part in parts
        )
        return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *segmented])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, tokenizing each distinct chunk in the batch only once."""
        chunks, text_bounds = self.cut(texts)
        return gather_chunk_ids(
            self.segment(chunks.dictionary), chunks.indices, text_bounds
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and out-of-vocabulary ids are treated as the unknown piece."""
        ids, bounds = flatten_ids(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.pieces)),
            ids,
            np.int32(self._processor.unk_id()),
        )
        texts = (
            self._processor.decode(ids[start:end]) if start < end else ""
            for start, end in pairwise(bounds)
        )
        return pa.array(texts, pa.string())

    def spellings(self) -> list[bytes]:
        """Return the bytes that each token id represents."""
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(self.pieces)
        ]


@lru_cache(maxsize=1)
def shared_model(serialized: bytes) -> PieceModel:
    """Load the model, caching one instance per worker process."""
    return PieceModel(serialized)
