"""Cutting text into the lower-case words that a word-level BPE vocabulary merges within."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tickwright.llm import arrays

# The pipeline that a supported tokenizer file must declare. Its words never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin characters are already normalized and are stable across Unicode versions.
_PLAIN_LATIN_PATTERN = r"^[\x21-\x7E\xA1-\x{12F}\x{131}-\x{24F}]+$"


class WordSplitter:
    """Pre-tokenizer that splits text the same way as the ``tokenizers`` library.

    Latin text is split in Arrow. All other text falls back to the library, since other Unicode
    tables differ from the library's own on rare characters.
    """

    def __init__(self, tokenizer_config: dict):
        added_tokens = tokenizer_config["added_tokens"]
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            (tokenizer_config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (tokenizer_config["pre_tokenizer"] or {}).get("pretokenizers")
            != _PRE_TOKENIZERS
            or any(
                token[option]
                for token in added_tokens
                for option in unsupported_options
            )
            or any(
                regex.search(rf"\s|^(?:{_WORD_PATTERN})$", token["content"])
                for token in added_tokens
            )
        ):
            raise ValueError(
                "this tokenizer does not split text into plain lower-case words"
            )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._normalizing = Tokenizer.from_str(
            json.dumps(tokenizer_config | empty_model)
        )

    def split(self, segments: pa.StringArray) -> pa.ListArray:
        """Split segments, which must have no ASCII whitespace, into words and special tokens."""
        return self._split(segments, self._split_any)

    def split_latin(self, segments: pa.StringArray) -> pa.ListArray:
        """Run only the Latin fast path, leaving other segments intact for a later ``split``."""
        return self._split(
            segments, lambda rest: arrays.to_list_array(rest, np.ones(len(rest), int))
        )

    def _split(
        self,
        segments: pa.StringArray,
        fallback: Callable[[pa.StringArray], pa.ListArray],
    ) -> pa.ListArray:
        is_plain = pc.match_substring_regex(segments, _PLAIN_LATIN_PATTERN)
        for token in self.special_ids:
            is_plain = pc.and_not(is_plain, pc.match_substring(segments, token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        return arrays.interleave(
            is_plain,
            _split_plain_latin(segments.filter(is_plain)),
            fallback(segments.filter(~is_plain)),
        )

    def _split_any(self, segments: pa.StringArray) -> pa.ListArray:
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)
        normalize = self._normalizing.normalizer.normalize_str

        def pre_tokenize(part: str) -> list[str]:
            if part in self.special_ids:
                return [part]
            return [word for word, _ in splitter.pre_tokenize_str(normalize(part))]

        segment_parts = map(self._special.split, segments.to_pylist())
        words = [
            list(chain.from_iterable(map(pre_tokenize, parts)))
            for parts in segment_parts
        ]
        return pa.array(words, pa.list_(pa.string()))


def _split_plain_latin(segments: pa.StringArray) -> pa.ListArray:
    """Split Latin segments into words. Most are a single alphabetic word and skip the regex."""
    lowercased = pc.utf8_lower(segments)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    delimited = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), _WORD_PATTERN, r" \0"
    )
    return arrays.split_words(
        pc.replace_with_mask(lowercased, has_non_alpha, pc.ascii_ltrim(delimited, " "))
    )
