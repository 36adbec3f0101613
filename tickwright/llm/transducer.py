"""A minimal acyclic finite-state transducer from byte strings to id lists, stored in flat arrays.

Words share states for common prefixes and suffixes. Output ids are pushed as close to the root as
possible, which makes many path suffixes equivalent (Mihov and Maurel, "Direct Construction of
Minimal Acyclic Subsequential Transducers", 2000).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwright.llm import arrays

# Every word ends with this label, on an arc to the single final state.
_END, _LABEL_BITS = 256, 9


class Transducer(NamedTuple):
    """Arcs sorted by ``keys``, packed as ``state << _LABEL_BITS | label``. The root is last."""

    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their ids, using one vectorized traversal."""
        data, lengths = arrays.string_bytes(words)
        labels = np.insert(data.astype(np.int16), np.cumsum(lengths), _END)
        offsets = arrays.lengths_to_offsets(lengths + 1)
        path_arcs = np.full(len(labels), -1)
        positions = offsets[: len(words) if len(self.keys) else 0]
        states = np.repeat(self.keys[-1:] >> _LABEL_BITS, len(positions))
        while len(positions):
            search_keys = states << _LABEL_BITS | labels[positions]
            arcs = self.keys[:-1].searchsorted(search_keys)
            has_arc = self.keys[arcs] == search_keys
            path_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]].astype(np.int64)

        accepted = path_arcs[offsets[1:] - 1] >= 0
        outputs = pa.ListArray.from_arrays(self.output_offsets, self.outputs)
        path_outputs = outputs.take(path_arcs[np.repeat(accepted, lengths + 1)])
        return accepted, arrays.concat_lists(path_outputs, lengths[accepted] + 1)


def compile_words(entries: Iterable[tuple[bytes, Sequence[int]]]) -> Transducer:
    """Build the minimal transducer that maps exactly these distinct words to their ids."""
    states: dict[tuple, int] = {(): 0}
    # Arcs collected so far for each state on the most recent word's path.
    pending_arcs: list[list[tuple]] = [[]]

    def minimize_suffix(word: bytes, prefix_length: int) -> None:
        while len(pending_arcs) > prefix_length + 1:
            arcs = pending_arcs.pop()
            common_output = tuple(commonprefix([output for _, _, output in arcs]))
            signature = tuple(
                sorted(
                    (label, target, output[len(common_output) :])
                    for label, target, output in arcs
                )
            )
            state = states.setdefault(signature, len(states))
            pending_arcs[-1].append((word[len(pending_arcs) - 1], state, common_output))

    previous_word = b""
    for word, ids in sorted(entries):
        minimize_suffix(previous_word, len(commonprefix([previous_word, word])))
        pending_arcs.extend([] for _ in range(len(pending_arcs), len(word) + 1))
        pending_arcs[-1].append((_END, 0, tuple(ids)))
        previous_word = word
    minimize_suffix(previous_word, 0)

    arcs = [
        (state, *arc)
        for state, state_arcs in enumerate([*states, sorted(pending_arcs[0])])
        for arc in state_arcs
    ]
    return Transducer(
        np.array(
            [state << _LABEL_BITS | label for state, label, _, _ in arcs], np.int64
        ),
        np.array([target for _, _, target, _ in arcs], np.int32),
        arrays.lengths_to_offsets(np.array([len(arc[3]) for arc in arcs], int)).astype(
            np.int32
        ),
        np.array([output_id for arc in arcs for output_id in arc[3]], np.int32),
    )
