"""Bucket keys such that any two 64-bit fingerprints within Hamming distance 3 share a bucket.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords, and within four bits of at most five more. If two words differ in one bit, each
therefore has the other's nearest codeword among its nearby codewords, so a codeword index is a
12-bit hash that tolerates a single-bit error.

A fingerprint is split into two 23-bit segments and two 9-bit tails. For any three bit errors, one
of the layouts below has at most one error in each decoded segment and none in the copied pieces.
Every layout yields at least 30 bits, so unrelated fingerprints rarely collide.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) code.
_GENERATOR = 0xC75
_WORD_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
_NEARBY = 6

# The bit offset and width of each piece of a fingerprint.
_PIECES = {"A": (0, 23), "B": (23, 23), "c": (46, 9), "d": (55, 9)}
# Each layout is (segments to decode, pieces to copy verbatim).
_LAYOUTS = (
    ("AB", "c"),
    ("AB", "d"),
    ("A", "B"),
    ("B", "A"),
    ("A", "cd"),
    ("B", "cd"),
    ("", "Ac"),
    ("", "Ad"),
    ("", "Bc"),
    ("", "Bd"),
)
_LAYOUT_SHIFT = 40


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (_GENERATOR << shift)
    return words


def _error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, by weight and padded with -1."""
    by_weight = (combinations(range(_WORD_BITS), weight) for weight in range(5))
    errors = np.array(
        [sum(1 << bit for bit in bits) for group in by_weight for bits in group]
    )
    table = np.full((1 << _CHECK_BITS, _NEARBY), -1, np.int32)
    counts = [0] * (1 << _CHECK_BITS)
    for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist()):
        table[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return table


_ERRORS = _error_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return indices of codewords within four bits of each word, nearest first, padded with -1."""
    errors = _ERRORS[_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> _CHECK_BITS, -1)


def compute_bucket_keys(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of bucket keys, fingerprints and home-bucket flags.

    A fingerprint's home bucket in a layout is built from its nearest codewords. Two close
    fingerprints each have the other's home bucket among their keys, so only keys greater than or
    equal to the home key are needed.
    """
    pieces = {
        n: (fingerprints >> offset) & ((1 << width) - 1)
        for n, (offset, width) in _PIECES.items()
    }
    codewords = {name: nearby_codewords(pieces[name]) for name in "AB"}
    results = []
    for layout_id, (decoded, copied) in enumerate(_LAYOUTS):
        keys = np.zeros((len(fingerprints), 1), np.int64)
        for name in copied:
            keys = keys << _PIECES[name][1] | pieces[name][:, None]
        for name in decoded:
            # A missing codeword makes the key negative, so the home key comparison filters it out.
            candidates = keys[:, :, None] << _INDEX_BITS | codewords[name][:, None, :]
            keys = candidates.reshape(len(keys), keys.shape[1] * _NEARBY)
        row, col = np.nonzero(keys >= keys[:, :1])
        results.append(
            (keys[row, col] | layout_id << _LAYOUT_SHIFT, fingerprints[row], col == 0)
        )
    return tuple(np.concatenate(column) for column in zip(*results))
