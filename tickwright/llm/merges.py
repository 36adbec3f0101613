"""Exact byte-pair encoding (BPE): merge the lowest-rank pair first, and the leftmost on ties."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwright.llm import arrays
from tickwright.llm.pieces import BYTE_LETTERS

# Vectorized merging is quadratic in word length, so longer words use a heap.
_MAX_VECTORIZED_LENGTH = 96
_NO_MERGE = np.iinfo(np.int32).max


class MergeRules(NamedTuple):
    """BPE tables: token ids of word-internal and word-final bytes, and merges sorted by pair."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_by_rank: np.ndarray

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, lengths = arrays.string_bytes(words)
        symbols = self.inner_ids[data]
        last_pos = np.cumsum(lengths) - 1
        symbols[last_pos] = self.final_ids[data[last_pos]]
        unmerged = arrays.to_list_array(symbols, lengths)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        short_ids = self._merge_in_step(unmerged.filter(~is_long))
        pair_ranks = (
            dict(zip(self.pairs.tolist(), self.ranks.tolist())) if is_long.any() else {}
        )
        long_ids = [
            self._merge_by_heap(w.values.to_numpy(), pair_ranks)
            for w in unmerged.filter(is_long)
        ]
        return arrays.interleave(is_long, pa.array(long_ids, short_ids.type), short_ids)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)

    def _merge_in_step(self, words: pa.ListArray) -> pa.ListArray:
        """Apply one merge to every unfinished word per pass, marking removed symbols with -1."""
        result = words.flatten().to_numpy().copy()
        lengths = arrays.list_lengths(words)
        indices = np.arange(len(result))
        active_lengths = lengths
        ranks = self._rank(result, np.roll(result, -1))
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(active_lengths):
            offsets = arrays.lengths_to_offsets(active_lengths)
            sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            rank, pos = np.divmod(np.minimum.reduceat(sort_keys, offsets[:-1]), 1 << 32)
            can_merge = rank < _NO_MERGE
            pos = pos[can_merge]
            start = offsets[:-1][can_merge]
            end = offsets[1:][can_merge]
            result[indices[pos]], result[indices[pos + 1]] = (
                self.merged_by_rank[rank[can_merge]],
                -1,
            )

            with_prev = pos[pos > start]
            with_next = pos[pos + 2 < end]
            ranks[pos] = _NO_MERGE
            ranks[with_prev - 1] = self._rank(
                result[indices[with_prev - 1]], result[indices[with_prev]]
            )
            ranks[with_next] = self._rank(
                result[indices[with_next]], result[indices[with_next + 2]]
            )
            is_active = np.repeat(can_merge, active_lengths)
            is_active[pos + 1] = False
            indices = indices[is_active]
            ranks = ranks[is_active]
            active_lengths = active_lengths[can_merge] - 1
        return arrays.to_list_array(
            result[result >= 0], arrays.sums_by_list(result >= 0, lengths)
        )

    def _merge_by_heap(self, word: np.ndarray, pair_ranks: dict[int, int]) -> list[int]:
        symbols, size = word.tolist(), len(word)
        ranks = [*self._rank(word[:-1], word[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank < _NO_MERGE
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self.merged_by_rank[rank]), -1
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = pair_ranks.get(
                        symbols[left] << 32 | symbols[next_pos[left]], _NO_MERGE
                    )
                    if ranks[left] < _NO_MERGE:
                        heapq.heappush(heap, ranks[left] * size + left)
        return [symbol for symbol in symbols if symbol >= 0]


def parse_merge_rules(model: dict) -> MergeRules:
    """Parse merge rules from the ``model`` section of a byte-level BPE ``tokenizers`` file."""
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    # Append a maximal sentinel pair so that binary searches always stay in bounds.
    pair_ranks = {
        vocab[left] << 32 | vocab[right]: rank
        for rank, (left, right) in enumerate(merges)
    }
    pairs, ranks = zip(*sorted(pair_ranks.items()), (np.iinfo(np.int64).max, _NO_MERGE))
    return MergeRules(
        np.array([vocab[char] for char in BYTE_LETTERS], np.int32),
        np.array([vocab[char + suffix] for char in BYTE_LETTERS], np.int32),
        np.array(pairs, np.int64),
        np.array(ranks, np.int32),
        np.array([vocab[left + right] for left, right in merges], np.int32),
    )
