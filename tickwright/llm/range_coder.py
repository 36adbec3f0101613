"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of up to ``LANE_IDS`` ids. Each lane has its own range coder and all
advance in lockstep, so every step is a few vectorized operations. The lanes share one model, which
starts empty in each block and is refitted on all ids coded so far whenever their count has grown
fourfold. The decoder does the same, so no model is stored. All arithmetic is exact: doubles are
used for speed, and no product or dividend needs more than 52 bits.

The model mixes three predictions. Order 0 is the frequency of each id. Orders 1 and 2 assign
probability mass to the frequent successors of the previous one or two ids according to their
counts, and distribute the remainder by the next lower order. Mixing is done on cumulative
frequencies, so each id has a single interval whose width is its mixed probability.

Block layout (little-endian): the magic bytes ``TWR2``; the id count, the vocabulary size and the
CRC-32 of the ids, 32 bits each; the 16-bit digits of all lanes, interleaved in the order the
decoder reads them; and the CRC-32 of all preceding bytes. ``TWR1`` blocks can also be decoded. They
store the digit count of every lane, followed by each lane's digits contiguously.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np

from tickwright.llm import arrays

LANE_IDS = 512
_ID_BITS = 21
MAX_VOCABULARY = 1 << _ID_BITS

_MAGIC, _HEADER, _TRAILER = b"TWR2", "<4sIII", "<I"
_BY_LANE_MAGIC = b"TWR1"

# Probabilities are fixed-point fractions of 2^26, and a coder's range stays between 2^32 and 2^48.
_PRECISION = 26
_WHOLE = 1 << _PRECISION
_DIGIT_BITS, _RANGE_DIGITS = 16, 3
_BASE = float(1 << _DIGIT_BITS)
_FULL_RANGE, _LEAST_RANGE = _BASE**_RANGE_DIGITS, _BASE ** (_RANGE_DIGITS - 1)
# Each order leaves at least a quarter of its mass to the next lower one, so this minimum interval
# width never rounds down to zero.
_LEAST_WIDTH = 16
_OWN_SHARE = 3 * _WHOLE // 4
# Slots per context: a sentinel, followed by its most frequent successors.
_FIRST_ORDER_SLOTS, _SECOND_ORDER_SLOTS = 64, 8
_SECOND_ORDER_CONTEXTS = 1 << 19
_GROWTH = 4

# Lookups are dominated by memory latency. These sizes keep the working set in the CPU cache and do
# not affect the encoded bytes.
_CACHE_LINE, _STRIP_IDS, _TRANSPOSED_ROWS = 64, 8192, 16
# Points that differ only in this many low bits share an initial guess for their slot or id.
_SLOT_GUESS_SHIFT, _ID_GUESS_SHIFT = 19, 10
_SLOTS_PER_GUESS = 4
# Number of low id bits used for the direct-mapped lookup of a row's successors.
_DIRECT_BITS = 8


class CorruptBlockError(ValueError):
    """Raised when an encoded block fails an integrity check."""


class _SlotTable:
    """Rows of slots flattened into ``cells``. Each slot is a key followed by one or three values.

    Keys ascend within a row, starting at -1. Rows that fit in a cache line use binary search. In
    longer rows the search starts from a guess, with a full row scan only if the slot is not nearby.
    """

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self._keys = keys
        self._slots = keys.shape[1]
        self._width = 1 + len(values)
        self._row_bits = (self._slots * self._width - 1).bit_length()
        self.cells = _aligned_zeros(self._width * (keys.size + 1))
        np.stack(
            [keys, *values],
            axis=2,
            out=self.cells[: -self._width].reshape(*keys.shape, -1),
        )
        self.cells[-self._width] = -1
        self._guesses = self._guess() if keys[0].nbytes > _CACHE_LINE else None
        search_span = self._slots if self._guesses is None else _SLOTS_PER_GUESS
        steps = (
            self._width << bit for bit in reversed(range(search_span.bit_length() - 1))
        )
        self._steps = [(self.cells[step:], np.array(step, np.uint8)) for step in steps]

    def _guess(self) -> np.ndarray:
        """Compute the cell offset at which to start searching, per row and bucket of points."""
        buckets_per_slot = np.diff(
            self._keys - 1 >> _SLOT_GUESS_SHIFT, append=_WHOLE - 1 >> _SLOT_GUESS_SHIFT
        )
        offsets = self._width * np.minimum(
            np.arange(self._slots), self._slots - _SLOTS_PER_GUESS
        )
        return np.tile(_downcast(offsets), len(buckets_per_slot)).repeat(
            buckets_per_slot.ravel()
        )

    def search(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the cell index of each row's last key that is less than or equal to the point."""
        found = rows << self._row_bits
        if self._guesses is None:
            return self._bisect(found, points)
        buckets = rows << _PRECISION - _SLOT_GUESS_SHIFT
        buckets += (points >> _SLOT_GUESS_SHIFT).astype(np.intp)
        found += _at(self._guesses, buckets).astype(np.intp)
        next_keys = _at(self.cells[self._width :], self._bisect(found, points))
        # Viewed as unsigned, the next row's sentinel key (-1) is greater than every point.
        (misses,) = (next_keys.view(np.uint32) <= points.view(np.uint32)).nonzero()
        if len(misses):
            rows = rows[misses]
            insertion_indices = (_at(self._keys, rows) <= points[misses, None]).sum(
                axis=1
            )
            found[misses] = (rows << self._row_bits) + self._width * (
                insertion_indices - 1
            )
        return found

    def last_values(self, rows: np.ndarray) -> np.ndarray:
        """Return the value in the last cell of each row."""
        return _at(self.cells[(1 << self._row_bits) - 1 :], rows << self._row_bits)

    def _bisect(self, found: np.ndarray, points: np.ndarray) -> np.ndarray:
        for probe_keys, step in self._steps:
            found += ((_at(probe_keys, found) <= points).view(np.uint8) * step).astype(
                np.intp
            )
        return found


class _ContextTable:
    """The successors observed more than once in each context, in rows of slots sorted by id.

    Each pair is encoded as ``context * len(seen) + rank``, where ``rank`` is the successor's index
    in ``seen``. The ``pairs`` array is overwritten in place.
    """

    def __init__(
        self, pairs: np.ndarray, seen: np.ndarray, n_contexts: int, n_slots: int
    ):
        pairs.sort()
        is_duplicate = np.zeros(len(pairs) + 1, bool)
        np.equal(pairs[1:], pairs[:-1], out=is_duplicate[1:-1])
        (run_bounds,) = (is_duplicate[1:] != is_duplicate[:-1]).nonzero()
        repeated_pairs = _at(pairs, run_bounds[::2])
        counts = run_bounds[1::2] - run_bounds[::2]
        contexts = (repeated_pairs // len(seen)).astype(np.int64)
        offsets, lengths = arrays.find_runs(contexts)
        over_capacity = lengths >= n_slots
        selected = np.ones(len(counts), bool)
        candidates = arrays.concat_ranges(
            offsets[over_capacity], lengths[over_capacity]
        )
        by_count = np.argsort(
            contexts[candidates] * len(pairs) - counts[candidates], kind="stable"
        )
        selected[candidates[by_count]] = (
            candidates - offsets[over_capacity].repeat(lengths[over_capacity])
            < n_slots - 1
        )
        selected = np.flatnonzero(selected)
        lengths = np.minimum(lengths, n_slots - 1)
        self.contexts = contexts[selected]
        self.ids = seen[repeated_pairs[selected] - self.contexts * len(seen)]

        # Row 0 stays empty and is shared by all contexts with no repeated successors.
        self.slots = n_slots
        self.n_rows = len(lengths) + 1
        rows = np.arange(1, self.n_rows)
        self.row_of = np.zeros(n_contexts, np.min_scalar_type(self.n_rows))
        self.row_of[contexts[offsets]] = rows
        self._rows = rows.repeat(lengths)
        self._filled = arrays.concat_ranges(rows * n_slots + 1, lengths)

        pairs //= len(seen)
        starts, totals = arrays.find_runs(pairs)
        totals = totals[_at(self.row_of, pairs[starts]) > 0]
        masses = counts[selected] * _OWN_SHARE // totals.repeat(lengths)
        self._own_ends = self._table(masses, 0, 0).cumsum(axis=1, dtype=np.int32)
        self._weights = 1 - self._own_ends[:, -1] / _WHOLE

    def _table(self, values: np.ndarray, sentinel: int, padding: int) -> np.ndarray:
        table = np.full(self.n_rows * self.slots, padding, np.int32)
        table[:: self.slots], table[self._filled] = sentinel, values
        return table.reshape(self.n_rows, self.slots)

    def place_successors(self, start: np.ndarray, end: np.ndarray) -> None:
        """Store each successor's interval in this mixture, given its lower-order interval."""
        weights = self._weights[self._rows]
        cdf_ends = self._own_ends.ravel()
        self._lower_starts = start
        self._starts = _scale_points(start, weights) + cdf_ends[self._filled - 1]
        self._ends = _scale_points(end, weights) + cdf_ends[self._filled]

    @cached_property
    def _own_end_by_lower_start(self) -> _SlotTable:
        return _SlotTable(self._table(self._lower_starts, -1, _WHOLE), self._own_ends)

    @cached_property
    def _own_end_by_start(self) -> _SlotTable:
        return _SlotTable(self._table(self._starts, -1, _WHOLE), self._own_ends)

    @cached_property
    def _successor_by_start(self) -> _SlotTable:
        starts = self._table(self._starts, -1, _WHOLE)
        ends = self._table(self._ends, 0, 0)
        return _SlotTable(starts, ends, self._table(self.ids, 0, 0), self._own_ends)

    @cached_property
    def _successors(self) -> tuple:
        """A direct-mapped index keyed by row and low id bits, and its (id, start, end) entries."""
        buckets = self._rows << _DIRECT_BITS | self.ids & (1 << _DIRECT_BITS) - 1
        by_width = np.argsort(
            (self._ends - self._starts >> 11).astype(np.uint16), kind="stable"
        )
        entry_index = np.zeros(
            self.n_rows << _DIRECT_BITS, np.min_scalar_type(len(buckets))
        )
        entry_index[buckets[by_width]] = by_width + 1
        entries = np.full((len(buckets) + 1, 4), -1, np.int32)
        entries[1:, 0], entries[1:, 1], entries[1:, 2] = (
            self.ids,
            self._starts,
            self._ends,
        )
        return entry_index, entries

    def look_up(self, rows: np.ndarray, ids: np.ndarray) -> tuple:
        """Return intervals from the direct-mapped index, and a mask of the ids that missed.

        This resolves most stored successors without a search.
        """
        entry_index, entries = self._successors
        buckets = rows.astype(np.int32) << _DIRECT_BITS | ids & (1 << _DIRECT_BITS) - 1
        stored_ids, start, end, _ = _at(entries, _at(entry_index, buckets)).T
        return start, end, stored_ids != ids

    def mix(self, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple:
        """Map id intervals from the lower-order mixture into this one."""
        rows = rows.astype(np.intp)
        slot_table = self._own_end_by_lower_start
        found = slot_table.search(rows, start)
        weight = _at(self._weights, rows)
        mixed_end = _at(slot_table.cells[1:], found)
        mixed_start, (hits,) = (
            mixed_end.copy(),
            (_at(slot_table.cells, found) == start).nonzero(),
        )
        mixed_start[hits] = _at(slot_table.cells, _at(found, hits) - 1)
        mixed_start += _scale_points(start, weight)
        mixed_end += _scale_points(end, weight)
        return mixed_start, mixed_end

    def locate(self, rows: np.ndarray, points: np.ndarray, below: Callable) -> tuple:
        """Return the id and interval at each point. ``below`` is the lower-order lookup."""
        rows = rows.astype(np.intp)
        slot_table = self._own_end_by_start
        found = slot_table.search(rows, points)
        successor_start = _at(slot_table.cells, found)
        cdf_end = _at(slot_table.cells[1:], found)
        found -= 1
        cdf_start = _at(slot_table.cells, found)
        # Convert to the successor's start in the weighted lower-order mixture; negative for a sentinel.
        successor_start -= cdf_start
        weight = (_WHOLE - slot_table.last_values(rows)).astype(np.float64)
        weight *= 1 / _WHOLE

        ids, start, end = below(
            _unscale_points(np.maximum(points - cdf_end, successor_start), weight)
        )
        start = _scale_points(start, weight)
        end = _scale_points(end, weight)
        cdf_start -= cdf_end
        cdf_start *= (start == successor_start).astype(np.int32)
        start += cdf_start
        start += cdf_end
        end += cdf_end
        return ids, start, end

    def locate_listed_first(
        self, rows: np.ndarray, points: np.ndarray, below: Callable
    ) -> tuple:
        """Like ``locate``, but fall back to the lower order only for ids not stored in their row."""
        rows = rows.astype(np.intp)
        slot_table = self._successor_by_start
        found = slot_table.search(rows, points)
        start, end, ids = (_at(slot_table.cells[field:], found) for field in range(3))

        (misses,) = (points >= end).nonzero()
        cdf_end = _at(slot_table.cells[3:], found[misses])
        weight = _at(self._weights, rows[misses])
        ids[misses], *lower_order_bounds = below(
            _unscale_points(points[misses] - cdf_end, weight)
        )
        start[misses], end[misses] = (
            _scale_points(bound, weight) + cdf_end for bound in lower_order_bounds
        )
        return ids, start, end


class _MixtureModel:
    """A mixture of orders 0 to 2, fitted on ``history``: two rows of zeros, then a row per step."""

    def __init__(self, history: np.ndarray, vocab_size: int):
        ids, prev_ids, prev2_ids = _ids_with_context(history)
        # Smoothing: reserve one pseudocount per distinct id seen, and spread it over the vocabulary.
        counts = np.bincount(ids, minlength=vocab_size)
        seen = np.flatnonzero(counts > 0)
        available_mass = _WHOLE - _LEAST_WIDTH * vocab_size
        widths = np.zeros(vocab_size, np.int64)
        widths[seen] = counts[seen] * available_mass // (len(ids) + len(seen) + 1)
        widths += (_WHOLE - widths.sum()) // vocab_size
        self._bounds = arrays.lengths_to_offsets(widths).astype(np.int32)
        rank_by_id = np.zeros(vocab_size, np.uint32)
        rank_by_id[seen] = np.arange(len(seen))
        ranks = [_at(rank_by_id, ids[chunk]) for chunk in _chunk_slices(len(ids))]

        def build_context_table(
            get_contexts: Callable, n_contexts: int, n_slots: int
        ) -> _ContextTable:
            # Pairs that fit in 32 bits sort twice as fast.
            pairs = np.empty(
                len(ids), np.uint32 if n_contexts * len(seen) < 1 << 32 else np.int64
            )
            for chunk, chunk_ranks in zip(_chunk_slices(len(ids)), ranks):
                pairs[chunk] = (
                    get_contexts(chunk).astype(pairs.dtype) * len(seen) + chunk_ranks
                )
            return _ContextTable(pairs, seen, n_contexts, n_slots)

        def get_second_order_contexts(chunk: slice) -> np.ndarray:
            return self._contexts(prev_ids[chunk], prev2_ids[chunk])[1]

        first_order = self._first = build_context_table(
            prev_ids.__getitem__, vocab_size, _FIRST_ORDER_SLOTS
        )
        first_order.place_successors(*self._plain_intervals(first_order.ids))
        class_bits = self._class_bits = (
            _SECOND_ORDER_CONTEXTS // first_order.n_rows
        ).bit_length()
        second_order = self._second = build_context_table(
            get_second_order_contexts,
            first_order.n_rows << class_bits,
            _SECOND_ORDER_SLOTS,
        )
        second_order.place_successors(
            *self._first_order_intervals(
                second_order.contexts >> class_bits, second_order.ids
            )
        )

    def _contexts(self, prev_ids: np.ndarray, prev2_ids: np.ndarray) -> tuple:
        """Return the first-order rows and the second-order contexts.

        A second-order context packs the first-order row with the low bits of the id two steps back.
        """
        rows = _at(self._first.row_of, prev_ids)
        contexts = rows.astype(np.int32)
        contexts <<= self._class_bits
        contexts |= prev2_ids & (1 << self._class_bits) - 1
        return rows, contexts

    def _plain_intervals(self, ids: np.ndarray) -> tuple:
        ids = ids.astype(np.intp, copy=False)
        return _at(self._bounds, ids), _at(self._bounds[1:], ids)

    def _first_order_intervals(self, rows: np.ndarray, ids: np.ndarray) -> tuple:
        return self._first.mix(rows, *self._plain_intervals(ids))

    def intervals(
        self, ids: np.ndarray, prev_ids: np.ndarray, prev2_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the start and end of each id's interval, one model order at a time."""
        start, end = intervals = np.empty((2, len(ids)), np.int32)
        contexts = np.empty(len(ids), np.int32)
        is_miss = np.empty(len(ids), bool)
        for chunk in _chunk_slices(len(ids)):
            rows, contexts[chunk] = self._contexts(prev_ids[chunk], prev2_ids[chunk])
            start[chunk], end[chunk], is_miss[chunk] = self._first.look_up(
                rows, ids[chunk]
            )
        (misses,) = is_miss.nonzero()
        for chunk in map(misses.__getitem__, _chunk_slices(len(misses))):
            rows = _at(contexts, chunk) >> self._class_bits
            start[chunk], end[chunk] = self._first_order_intervals(
                rows, _at(ids, chunk)
            )
        rows = [
            _at(self._second.row_of, contexts[chunk])
            for chunk in _chunk_slices(len(ids))
        ]
        for chunk, chunk_rows in zip(_chunk_slices(len(ids)), rows):
            start[chunk], end[chunk] = self._second.mix(
                chunk_rows, start[chunk], end[chunk]
            )
        return intervals

    @cached_property
    def _id_guesses(self) -> np.ndarray:
        """For each bucket of points, the id whose order-0 interval contains its last point."""
        ids = _downcast(np.arange(len(self._bounds) - 1))
        return ids.repeat(
            np.diff(np.append(self._bounds[:-1], _WHOLE) >> _ID_GUESS_SHIFT)
        )

    def _locate_plain(self, points: np.ndarray) -> tuple:
        ids = _at(self._id_guesses, points >> _ID_GUESS_SHIFT).astype(np.intp)
        (misses,) = (points < _at(self._bounds, ids)).nonzero()
        ids[misses] = self._bounds[1:-1].searchsorted(points[misses], "right")
        return ids, *self._plain_intervals(ids)

    def locate(
        self, points: np.ndarray, prev_ids: np.ndarray, prev2_ids: np.ndarray
    ) -> tuple:
        """Return the id whose interval contains each point, and that interval's start and end."""
        rows, contexts = self._contexts(prev_ids, prev2_ids)
        locate_first_order = partial(
            self._first.locate_listed_first, rows, below=self._locate_plain
        )
        return self._second.locate(
            _at(self._second.row_of, contexts), points, locate_first_order
        )


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range ``[0, vocab_size)`` into a block."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"the vocabulary must have from 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError("an id lies outside the vocabulary")
    n_lanes, n_steps = _block_shape(len(ids))
    grid = np.zeros((2 + n_steps, n_lanes), np.int32)
    _transpose(
        np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps),
        grid[2:],
    )

    # A lane's code is the sum of its interval starts, each added at that step's digit position.
    low = np.zeros(n_lanes)
    range_size = np.full(n_lanes, _FULL_RANGE)
    shifts = []
    for model, segment in _iter_model_segments(grid, vocab_size):
        intervals = model.intervals(
            *_ids_with_context(grid[segment.start - 2 : segment.stop])
        )
        for start, end in zip(*intervals.reshape(2, -1, n_lanes)):
            unit = np.floor(range_size * (1 / _WHOLE))
            low += unit * start
            np.multiply(unit, end - start, out=range_size)
            for shifted_lanes in _renormalize(range_size):
                shifts.append((shifted_lanes, _at(low, shifted_lanes).astype(np.int64)))
                low[shifted_lanes] = 0

    header = struct.pack(_HEADER, _MAGIC, len(ids), vocab_size, _checksum(ids))
    block = header + _propagate_carries(shifts, low).tobytes()
    return block + struct.pack(_TRAILER, zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids.

    Raises ``CorruptBlockError`` if the block's bytes or the decoded ids fail their checksum.
    """
    body = block[: -struct.calcsize(_TRAILER)]
    trailer = block[-struct.calcsize(_TRAILER) :]
    is_intact = struct.pack(_TRAILER, zlib.crc32(body)) == trailer
    if not (is_intact and body.startswith((_MAGIC, _BY_LANE_MAGIC))):
        raise CorruptBlockError("a block's bytes do not match their checksum")
    _, n_ids, vocab_size, checksum = struct.unpack_from(_HEADER, body)
    n_lanes, n_steps = _block_shape(n_ids)
    read_digits = _make_digit_reader(body, n_lanes)
    code = np.zeros(n_lanes)
    for _ in range(_RANGE_DIGITS):
        code = code * _BASE + read_digits(np.arange(n_lanes))

    grid = np.zeros((2 + n_steps, n_lanes), np.int32)
    range_size = np.full(n_lanes, _FULL_RANGE)
    for model, segment in _iter_model_segments(grid, vocab_size):
        for row in segment:
            unit = np.floor(range_size * (1 / _WHOLE))
            point = (code / unit).astype(np.int32)
            grid[row], start, end = model.locate(point, grid[row - 1], grid[row - 2])
            code -= unit * start
            np.multiply(unit, end - start, out=range_size)
            for shifted_lanes in _renormalize(range_size):
                code[shifted_lanes] = _at(code, shifted_lanes) * _BASE + read_digits(
                    shifted_lanes
                )

    ids = _transpose(grid[2:], np.empty((n_lanes, n_steps), np.int32)).ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return ids


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes in a block and the number of steps per lane."""
    n_lanes = max(1, -(-n_ids // LANE_IDS))
    return n_lanes, -(-n_ids // n_lanes)


def _iter_model_segments(
    grid: np.ndarray, vocab_size: int
) -> Iterator[tuple[_MixtureModel, range]]:
    """Yield ``(model, row range)`` per grid segment, with the model fitted on all earlier rows."""
    start = 0
    while start < len(grid) - 2:
        stop = min(_GROWTH * max(start, 1), len(grid) - 2)
        yield _MixtureModel(grid[: 2 + start], vocab_size), range(2 + start, 2 + stop)
        start = stop


def _ids_with_context(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids from the grid's third row on, and the ids one and two steps before each."""
    return grid[2:].ravel(), grid[1:-1].ravel(), grid[:-2].ravel()


def _chunk_slices(n_ids: int) -> Iterator[slice]:
    return (slice(start, start + _STRIP_IDS) for start in range(0, n_ids, _STRIP_IDS))


def _transpose(matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    for row in range(0, len(matrix), _TRANSPOSED_ROWS):
        out[:, row : row + _TRANSPOSED_ROWS] = matrix[row : row + _TRANSPOSED_ROWS].T
    return out


def _renormalize(range_size: np.ndarray) -> Iterator[np.ndarray]:
    """Left-shift undersized ranges in place, one digit at a time, yielding the lanes shifted."""
    (underflow_lanes,) = (range_size < _LEAST_RANGE).nonzero()
    while len(underflow_lanes):
        range_size[underflow_lanes] = shifted_size = (
            _at(range_size, underflow_lanes) * _BASE
        )
        yield underflow_lanes
        underflow_lanes = underflow_lanes[(shifted_size < _LEAST_RANGE).nonzero()]


def _propagate_carries(
    shifts: list[tuple[np.ndarray, np.ndarray]], final_sums: np.ndarray
) -> np.ndarray:
    """Return the output digits, propagating carries back through the partial sum at each shift."""
    carry, digits = final_sums.astype(np.int64), []
    for lanes, partial_sums in reversed(
        [(np.arange(len(carry)), 0)] * _RANGE_DIGITS + shifts
    ):
        lane_carry = _at(carry, lanes)
        digits.append(lane_carry.astype("<u2"))
        carry[lanes] = (lane_carry >> _DIGIT_BITS) + partial_sums
    return np.concatenate(digits[::-1], dtype="<u2")


def _make_digit_reader(body: bytes, n_lanes: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that reads the next digit for each of the given lanes."""
    words, position = np.frombuffer(body, "<u2", offset=struct.calcsize(_HEADER)), 0

    def read_interleaved(lanes: np.ndarray) -> np.ndarray:
        nonlocal position
        position += len(lanes)
        if position > len(words):
            raise CorruptBlockError("a block's digits end before its ids do")
        return words[position - len(lanes) : position]

    if body.startswith(_MAGIC):
        return read_interleaved
    cursor = n_lanes + arrays.lengths_to_offsets(words[:n_lanes].astype(np.int64))

    def read_by_lane(lanes: np.ndarray) -> np.ndarray:
        cursor[lanes] += 1
        return _at(words, cursor[lanes] - 1)

    return read_by_lane


def _at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds, at half the cost of a checked lookup."""
    return table.take(places, 0, None, "wrap")


def _scale_points(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scale lower-order points by their mixture weights, truncating to integers."""
    scaled = points.astype(np.float64)
    scaled *= weights
    return scaled.astype(np.int32)


def _unscale_points(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the largest lower-order points that ``_scale_points`` maps to the given points."""
    scaled = points.astype(np.float64)
    scaled += 1 - 1 / _WHOLE
    scaled /= weights
    return scaled.astype(np.int32)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _aligned_zeros(n_cells: int) -> np.ndarray:
    """Allocate a zeroed int32 array aligned to a cache line."""
    cells = np.zeros(n_cells + _CACHE_LINE, np.int32)
    return cells[-cells.ctypes.data % _CACHE_LINE // cells.itemsize :][:n_cells]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))
