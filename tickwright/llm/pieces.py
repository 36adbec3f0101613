"""Cached tokenisation of pre-tokenised text, so that each distinct piece is encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tickwright.llm import arrays

_CACHED_PIECES, _SLOT_BITS = 800_000, 22
# Reset a full cache after this many misses, in case the input distribution has shifted.
_MISSES_UNTIL_STALE = 20 * _CACHED_PIECES
# Lookup batch size, small enough for the keys to stay in the CPU cache.
_LOOKUP_PIECES = 4096

# A piece's key is its leading bytes, padded with 0xFF, which never occurs in UTF-8.
_KEY_BYTES = 32
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 64, size=_KEY_BYTES // 8, dtype=np.uint64)
    | 1
)
_ALL_EQUAL = np.ones(_KEY_BYTES // 8, bool).view(np.uint32)

# Byte-level vocabularies map most bytes to themselves, and these to code points from U+0100.
_HIDDEN_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_LETTERS = [
    chr(256 + _HIDDEN_BYTES.index(b) if b in _HIDDEN_BYTES else b) for b in range(256)
]


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file. Executors receive what they need by broadcast.
    """
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename).read_text(
        encoding="utf-8"
    )


class PieceCache:
    """Bounded cache of token ids for the first short pieces seen, which tend to be frequent.

    The hash table is array-backed, so batch lookups do not create a Python object per piece.
    Keys are compared in full, and a piece is not cached if both of its slots are occupied.
    """

    def __init__(self) -> None:
        self._clear()

    def __reduce__(self) -> tuple:
        return PieceCache, ()

    def _clear(self) -> None:
        # Entry 0 is the empty piece, and all free slots point to it.
        self._entry_at = np.zeros((1 << _SLOT_BITS) + 1, np.int32)
        self._keys = np.empty((_CACHED_PIECES, _PADDING.shape[1]), np.uint64)
        self._keys[0] = _PADDING[0]
        self._bounds, self._ids = np.zeros(2, np.int32), np.zeros(0, np.int32)
        self._size, self._misses = 1, 0

    def encode(
        self, texts: pa.ListArray, encode_fn: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of texts given as lists of pieces. Tokens cannot span pieces."""
        if self._misses > _MISSES_UNTIL_STALE:
            self._clear()
        pieces = texts.flatten()
        entries = self._find(pieces, choice=0)
        miss_idx = np.flatnonzero(entries < 0)
        missed_pieces = pieces.take(miss_idx).dictionary_encode()
        miss_entries = self._find(missed_pieces.dictionary, choice=1)
        new_idx = np.flatnonzero(miss_entries < 0)
        miss_entries[new_idx] = self._add(
            missed_pieces.dictionary.take(new_idx), encode_fn
        )
        entries[miss_idx] = miss_entries[missed_pieces.indices.to_numpy()]

        starts = self._bounds.take(entries)
        lengths = self._bounds[1:].take(entries) - starts
        ids = self._ids.take(arrays.concat_ranges(starts, lengths))
        return arrays.to_list_array(
            ids, arrays.sums_by_list(lengths, arrays.list_lengths(texts))
        )

    def _find(self, pieces: pa.StringArray, choice: int) -> np.ndarray:
        """Probe slot ``choice`` (0 or 1) for each piece and return its entry, or -1 on a miss."""
        result = np.empty(len(pieces), np.intp)
        read_keys = _make_key_reader(pieces)
        for start in range(0, len(pieces), _LOOKUP_PIECES):
            chunk = slice(start, start + _LOOKUP_PIECES)
            keys = read_keys(chunk)
            entries = self._entry_at[choice:].take(_slots(keys))
            is_hit = (self._keys.take(entries, axis=0) == keys).view(
                np.uint32
            ) == _ALL_EQUAL
            result[chunk] = np.where(is_hit.ravel(), entries, -1)
        return result

    def _add(
        self,
        pieces: pa.StringArray,
        encode_fn: Callable[[pa.StringArray], pa.ListArray],
    ) -> np.ndarray:
        """Encode and insert distinct new pieces, returning their entries.

        Entries that are not assigned a slot are only valid until the next call.
        """
        keys = _make_key_reader(pieces)(slice(None))
        slots, (_, lengths) = _slots(keys), arrays.string_bytes(pieces)
        slots += self._entry_at[slots] != 0
        cacheable = np.flatnonzero(
            (lengths < _KEY_BYTES) & (self._entry_at[slots] == 0)
        )
        _, first_for_slot = np.unique(slots[cacheable], return_index=True)
        is_cached = np.zeros(len(pieces), bool)
        is_cached[cacheable[first_for_slot[: _CACHED_PIECES - self._size]]] = True
        cached = np.flatnonzero(is_cached)
        insert_order = np.argsort(~is_cached, kind="stable")

        ids = encode_fn(pieces.take(insert_order))
        end = self._bounds[self._size]
        offsets = end + arrays.lengths_to_offsets(arrays.list_lengths(ids))
        self._ids = _write_to_buffer(self._ids, end, ids.flatten().to_numpy())
        self._bounds = _write_to_buffer(self._bounds, self._size, offsets)

        entries = np.empty(len(pieces), np.intp)
        entries[insert_order] = self._size + np.arange(len(pieces))
        self._entry_at[slots[cached]], self._keys[entries[cached]] = (
            entries[cached],
            keys[cached],
        )
        self._size, self._misses = self._size + len(cached), self._misses + len(pieces)
        return entries


def _make_key_reader(pieces: pa.StringArray) -> Callable[[slice], np.ndarray]:
    """Return a function that reads the keys of a slice of ``pieces`` as rows of 64-bit words."""
    data, lengths = arrays.string_bytes(pieces)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    padded = np.pad(data, (0, _KEY_BYTES))
    windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))

    def read_keys(chunk: slice) -> np.ndarray:
        padding = _PADDING.take(lengths[chunk], axis=0, mode="clip")
        return windows[starts[chunk]].view(np.uint64).reshape(padding.shape) | padding

    return read_keys


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys @ _MULTIPLIERS >> 64 - _SLOT_BITS).view(np.int64)


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the buffer.

    If the values do not fit, the buffer is reallocated at twice the required size.
    """
    if (end := int(offset) + len(values)) > len(buffer):
        buffer, old_buffer = np.empty(2 * end, buffer.dtype), buffer
        buffer[:offset] = old_buffer[:offset]
    buffer[offset:end] = values
    return buffer
