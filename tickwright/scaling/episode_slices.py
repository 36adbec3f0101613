"""Vectorised routines that ``episodes`` uses to segment each slice and combine the results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class EpisodeRule:
    """Start and stop conditions for episodes.

    ``stops(low, high, value)`` is a vectorised predicate for whether the next ``value`` stops an
    episode whose values so far range from ``low`` to ``high``. It may test for a rise above the
    low, a fall below the high, or both. If ``keeps_stop`` is true, the stop row is the episode's
    last row; otherwise it can start the next episode. Episodes start at the first unassigned row
    or, if ``starts`` names a boolean column, at the first unassigned row where it is true.
    """

    value: str
    stops: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    keeps_stop: bool = True
    starts: str | None = None


class EpisodeStates(NamedTuple):
    """Number of episodes started and the value range of the open episode (NaN if none is open)."""

    started: np.ndarray
    low: np.ndarray
    high: np.ndarray


INITIAL_STATE = EpisodeStates(
    np.zeros(1, np.int64), np.full(1, np.nan), np.full(1, np.nan)
)


class SliceOutcomes(NamedTuple):
    """State transition table for a contiguous range of rows.

    The first entry is the final state when there is no incoming episode; the rest correspond to
    the rows where one could stop. An incoming episode stops at a row that sets a new minimum or
    maximum within the range, or is forced to stop where an episode started at the first row would.
    The running extremes ``seen_low`` and ``seen_high`` identify each candidate stop.
    """

    seen_low: np.ndarray
    seen_high: np.ndarray
    is_forced: np.ndarray
    started: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def advance(self, states: EpisodeStates, rule: EpisodeRule) -> EpisodeStates:
        """Map each incoming state to the state after this row range."""
        outcome_idx = np.where(
            np.isnan(states.low), 0, self._first_stop(states.low, states.high, rule)
        )
        stays_open = outcome_idx == len(self.low)
        idx = np.minimum(outcome_idx, len(self.low) - 1)
        return EpisodeStates(
            states.started + np.where(stays_open, 0, self.started[idx]),
            np.where(
                stays_open, np.minimum(states.low, self.seen_low[-1]), self.low[idx]
            ),
            np.where(
                stays_open, np.maximum(states.high, self.seen_high[-1]), self.high[idx]
            ),
        )

    def then(self, following: SliceOutcomes, rule: EpisodeRule) -> SliceOutcomes:
        """Compose the outcomes of this row range with those of the following range."""
        head = SliceOutcomes(
            *self[:3], *following.advance(EpisodeStates(*self[3:]), rule)
        )
        if self.is_forced[-1]:
            return head.merged()
        low = self.seen_low[-1:]
        high = self.seen_high[-1:]
        (forced_stop,) = following._first_stop(low, high, rule)
        tail = following._replace(
            seen_low=np.minimum(following.seen_low, low),
            seen_high=np.maximum(following.seen_high, high),
            is_forced=np.arange(len(following.low)) == forced_stop,
        )
        return SliceOutcomes(
            *(np.append(a, b[1 : forced_stop + 1]) for a, b in zip(head, tail))
        ).merged()

    def merged(self) -> SliceOutcomes:
        """Deduplicate consecutive stops with the same final state, keeping the last."""
        keep_mask = np.zeros(len(self.low), bool)
        for state_col in self[3:]:
            keep_mask[:-1] |= ~np.isclose(
                state_col[:-1], state_col[1:], rtol=0, atol=0, equal_nan=True
            )
        keep_mask[[0, -1]] = True
        return SliceOutcomes(*(column[keep_mask] for column in self))

    def _first_stop(
        self, low: np.ndarray, high: np.ndarray, rule: EpisodeRule
    ) -> np.ndarray:
        """Return the index of the first outcome that stops each episode, or one past the last.

        Binary search is valid because the running extremes are monotonic.
        """
        last_open = np.zeros(len(low), np.int64)
        last = len(self.low) - 1
        for bit in reversed(range(last.bit_length())):
            idx = np.minimum(last_open + (1 << bit), last)
            stops_on_low, stops_on_high = (
                rule.stops(low, high, extreme[idx]) for extreme in self[:2]
            )
            last_open = np.where(
                self.is_forced[idx] | stops_on_low | stops_on_high, last_open, idx
            )
        return last_open + 1


class Slice:
    """The ordered values of one slice. Row index ``size`` is the past-the-end sentinel."""

    def __init__(
        self, values: np.ndarray, may_start: np.ndarray | bool, rule: EpisodeRule
    ) -> None:
        self.values = values
        self.size = len(values)
        self.rule = rule
        self.stop_of = self._stopping_rows()
        candidates = np.append(
            np.where(may_start, np.arange(self.size), self.size), self.size
        )
        self.start_from = _reverse_accumulate(np.minimum, candidates)
        self.next_start = self.start_from[self._first_free(self.stop_of)]

    def _stopping_rows(self) -> np.ndarray:
        """Return, for each row, the index of the row that would stop an episode started there.

        For each row, first find how far back an episode could start without that row stopping it.
        The search ascends a min/max segment tree of aligned blocks, then descends it.
        """
        levels = [(self.values, self.values)]
        while num_pairs := len(levels[-1][0]) // 2:
            lows, highs = (
                extreme[: 2 * num_pairs].reshape(num_pairs, 2).T
                for extreme in levels[-1]
            )
            levels.append((np.minimum(*lows), np.maximum(*highs)))
        left_bounds = np.arange(self.size)

        def extend_left(rows: np.ndarray, level: int) -> np.ndarray:
            block, (lows, highs) = (left_bounds[rows] >> level) - 1, levels[level]
            blocked = self.rule.stops(lows[block], highs[block], self.values[rows])
            left_bounds[rows[~blocked]] -= 1 << level
            return blocked

        ascending = np.arange(self.size)
        blocked_by_level = []
        for level in range(len(levels)):
            is_blocked = (left_bounds[ascending] >> level & 1).astype(bool)
            is_blocked[is_blocked] = extend_left(ascending[is_blocked], level)
            blocked_by_level.append(ascending[is_blocked])
            ascending = ascending[~is_blocked]
        descending = blocked_by_level.pop()
        while blocked_by_level:
            extend_left(descending, len(blocked_by_level) - 1)
            descending = np.append(descending, blocked_by_level.pop())

        first_stop_rows = np.full(self.size + 2, self.size)
        np.minimum.at(first_stop_rows, left_bounds, np.arange(self.size))
        return _reverse_accumulate(np.minimum, first_stop_rows[1:])

    def _first_free(self, stop_rows: np.ndarray) -> np.ndarray:
        return np.minimum(stop_rows + self.rule.keeps_stop, self.size)

    def _endings(self, resume_rows: np.ndarray) -> EpisodeStates:
        """Compute the slice's final state when resuming at each given row, by pointer doubling."""
        rows = np.arange(self.size + 1)
        last = np.where(self.next_start < self.size, self.next_start, rows)
        hops = (last != rows).astype(np.int64)
        while (extra_hops := hops[last]).any():
            hops, last = hops + extra_hops, last[last]
        first = self.start_from[resume_rows]
        open_starts = np.where(
            self.stop_of[last[first]] == self.size, last[first], self.size
        )
        extremes = (
            _reverse_accumulate(ufunc, self.values)
            for ufunc in (np.minimum, np.maximum)
        )
        ranges = (np.append(extreme, np.nan)[open_starts] for extreme in extremes)
        return EpisodeStates(hops[first] + (first < self.size), *ranges)

    def outcomes(self) -> SliceOutcomes:
        """Build the table of possible final states for this slice."""
        forced_stop = self.stop_of[0]
        prefix = self.values[: forced_stop + 1]
        lows = np.minimum.accumulate(prefix)
        highs = np.maximum.accumulate(prefix)
        is_new_extreme = np.append(
            True, (lows[1:] < lows[:-1]) | (highs[1:] > highs[:-1])
        )
        rows = np.flatnonzero(is_new_extreme | (np.arange(len(prefix)) == forced_stop))
        running_extremes = (
            np.append(np.nan, extreme[rows]) for extreme in (lows, highs)
        )
        final_states = self._endings(np.append(0, self._first_free(rows)))
        return SliceOutcomes(
            *running_extremes, np.append(False, rows == forced_stop), *final_states
        ).merged()

    def pieces(self, initial_state: EpisodeStates) -> tuple[np.ndarray, ...]:
        """Summarise the segment of each episode that falls within this slice.

        Returns arrays of the first row, last row, episode number, minimum, maximum, row count and
        whether the episode stops in this slice.
        """
        stop_row = resume_row = 0
        if not np.isnan(initial_state.low[0]):
            stops_early = self.rule.stops(
                initial_state.low, initial_state.high, self.values[: self.stop_of[0]]
            )
            stop_row = np.append(stops_early, True).argmax()
            resume_row = self._first_free(stop_row)
        starts, start = [], self.start_from[resume_row]
        while start < self.size:
            starts.append(start)
            start = self.next_start[start]

        num_carried = int(resume_row > 0)
        stops = np.append([stop_row][:num_carried], self.stop_of[starts]).astype(int)
        first_rows = np.array([0][:num_carried] + starts, int)
        end_rows = self._first_free(stops)
        bounds = np.column_stack([first_rows, end_rows]).ravel()
        padded = np.append(self.values, np.nan)
        ranges = (
            ufunc.reduceat(padded, bounds)[::2] for ufunc in (np.minimum, np.maximum)
        )
        episode_numbers = (
            initial_state.started + 1 - num_carried + np.arange(len(first_rows))
        )
        return (
            first_rows,
            end_rows - 1,
            episode_numbers,
            *ranges,
            end_rows - first_rows,
            stops < self.size,
        )


def _reverse_accumulate(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    return ufunc.accumulate(values[::-1])[::-1]
