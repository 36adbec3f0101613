"""Text encoding that matches the ``tokenizers`` library but encodes each distinct piece once."""

from __future__ import annotations

import codecs
import json
import string
from collections.abc import Iterable
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickwright.llm import arrays
from tickwright.llm.pieces import BYTE_LETTERS, PieceCache

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LATIN_WORD_PATTERN = r"^ ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\x{24F}]+$"
_MULTIBYTE_LATIN_CODE_POINTS = range(0xC0, 0x250)
_LINE_FEED = ord("\n")
_SPACE = ord(" ")
_LAST_MARK = ord("/")
# This byte never occurs in UTF-8, so it can delimit words batched into one model call.
_SEPARATOR, _WORDS_PER_CALL = 0xFF, 8
_WHOLE_WORD_SETTINGS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class TextEncoder:
    """Encodes texts to token ids without special tokens, truncation or padding.

    The plain byte-level pre-tokenizer always starts a token at the space before a word, at
    punctuation after a letter, and on both sides of a line feed before a word, so texts are split
    at those boundaries. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cache = PieceCache()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1

        config = json.loads(tokenizer_json)
        self._can_cut = _is_plain_byte_level(config) and _supports_separator(
            config["model"]
        )
        added_token_bytes = {
            byte
            for token in config["added_tokens"]
            for byte in token["content"].encode()
        }
        non_space_bytes = set(range(_SPACE + 1, 256)) - set(_MULTIBYTE_SPACE_LEAD_BYTES)
        added_token_lead_bytes = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        self._begins_word = _byte_mask(non_space_bytes - added_token_lead_bytes)
        self._is_mark = _byte_mask(
            set(range(_SPACE + 1, _LAST_MARK + 1)) - added_token_bytes
        )
        self._ends_letter = _latin_letter_endings()

        vocab = config["model"]["vocab"] if self._can_cut else {}
        space = BYTE_LETTERS[_SPACE]
        chars_before_space = {
            part[-1:] for token in vocab for part in token.split(space)[:-1]
        }
        self._merges_with_space = np.array(
            [char in chars_before_space for char in BYTE_LETTERS]
        )
        self._has_leading_space = np.zeros(self.vocabulary, bool)
        self._has_leading_space[
            [vocab[token] for token in vocab if token.startswith(space)]
        ] = True

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._can_cut:
            return self._encode_whole(texts)
        data, lengths = arrays.string_bytes(texts)
        positions = np.flatnonzero(data[1:-1] <= _LAST_MARK)
        byte = data[1:].take(positions)
        next_byte = data[2:].take(positions)
        before_word = (
            (byte == _SPACE) | (byte == _LINE_FEED)
        ) & self._begins_word.take(next_byte)
        after_word = self._is_mark.take(byte)
        punct_indices = np.flatnonzero(after_word)
        after_word[punct_indices] = self._ends_letter[
            data.take(positions[punct_indices] - 1), data.take(positions[punct_indices])
        ]

        text_offsets = arrays.lengths_to_offsets(lengths)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:][positions] = before_word | after_word
        is_boundary[2:][positions[before_word & (byte == _LINE_FEED)]] = True
        # A text's trailing space does not belong to the first word of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(piece_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        pieces = pa.Array.from_buffers(pa.string(), len(piece_offsets) - 1, buffers)
        pieces_by_text = arrays.to_list_array(
            pieces, np.diff(piece_offsets.searchsorted(text_offsets))
        )
        return self._cache.encode(pieces_by_text, self._encode_pieces)

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces, skipping pre-tokenization for single words, which do not need it."""
        is_word = pc.match_substring_regex(pieces, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_words = self._encode_words(pieces.filter(is_word))
        return arrays.interleave(
            is_word, encoded_words, self._encode_whole(pieces.filter(~is_word))
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in batches, adding a separator unless a leading space prevents merging."""
        data, lengths = arrays.string_bytes(words)
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        may_merge = (data[starts] != _SPACE) | self._merges_with_space[data[starts - 1]]
        separated = np.insert(data, starts[may_merge], _SEPARATOR)
        chars, _ = codecs.charmap_decode(separated, "strict", "".join(BYTE_LETTERS))
        starts = arrays.lengths_to_offsets(lengths + may_merge)[:-1]
        batch_offsets = [*starts[::_WORDS_PER_CALL].tolist(), len(chars)]
        model = self._tokenizer.model
        token_batches = (
            model.tokenize(chars[start:stop])
            for start, stop in zip(batch_offsets, batch_offsets[1:])
        )
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(token_batches)), np.int32
        )
        is_separator = ids == model.token_to_id(BYTE_LETTERS[_SEPARATOR])
        is_word_start = self._has_leading_space.take(ids)
        is_word_start[1:] |= is_separator[:-1]
        ids = ids[~is_separator]
        word_starts = np.flatnonzero(is_word_start[~is_separator])
        return arrays.to_list_array(ids, np.diff(word_starts, append=len(ids)))

    def _encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _latin_letter_endings() -> np.ndarray:
    """Build a 256x256 mask of the UTF-8 byte pairs that end a Latin letter."""
    endings = np.tile(_byte_mask(string.ascii_letters.encode()), (256, 1))
    for letter in filter(str.isalpha, map(chr, _MULTIBYTE_LATIN_CODE_POINTS)):
        endings[tuple(letter.encode())] = True
    return endings


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_standalone_token, config["added_tokens"]))
    )


def _supports_separator(model: dict) -> bool:
    """Check for BPE with a space token, a non-merging separator and no whole-word settings."""
    return (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, _WHOLE_WORD_SETTINGS))
        and BYTE_LETTERS[_SPACE] in model["vocab"]
        and [token for token in model["vocab"] if BYTE_LETTERS[_SEPARATOR] in token]
        == [BYTE_LETTERS[_SEPARATOR]]
    )


def _is_standalone_token(token: dict) -> bool:
    """Return whether an added token matches regardless of context and never inside a word."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        is_context_sensitive or " " in token["content"] or token["content"].isalpha()
    )
