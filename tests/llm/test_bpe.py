"""Test the transducer lexicon and exact BPE merging against the ``tokenizers`` library."""

import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows, count_shuffled_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tickwright.llm import arrays, bpe, pieces
from tickwright.llm.bpe import compile_lexicon
from tickwright.llm.merges import parse_merge_rules
from tickwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tickwright.llm.transducer import compile_words
from tickwright.llm.word_splitter import WordSplitter

WORDS = st.text("abc", max_size=5).map(str.encode)


@pytest.fixture(scope="module")
def definition() -> str:
    return pieces.read_tokenizer(WORD_TOKENIZER)


@pytest.fixture
def word_counts(monkeypatch, definition):
    """Return a function that captures the word counts ``compile_lexicon`` selects words from."""

    def capture_word_counts(docs_df):
        captured = []
        monkeypatch.setattr(bpe, "cut_lineage", lambda df: captured.append(df) or df)
        compile_lexicon(docs_df, definition)
        return captured[-1]

    return capture_word_counts


@settings(database=None, deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_maps_only_compiled_words(entries, others):
    words = [*entries, *others]
    accepted, ids = compile_words(entries.items()).lookup(pa.array(words, pa.binary()))
    assert accepted.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_common_suffixes():
    prefixes = (b"t", b"w", b"b")
    suffixes = (b"alk", b"alks", b"alked")
    entries = [
        (p + s, [i, 10 + j])
        for i, p in enumerate(prefixes)
        for j, s in enumerate(suffixes)
    ]
    # Transitions: three first letters; a, l, k; end-of-word, s or e; d; a final end-of-word.
    assert len(compile_words(entries).keys) == 3 + 3 + 3 + 1 + 1


def test_merges_match_reference_for_short_and_long_words(definition):
    rng = random.Random(5)
    model = Tokenizer.from_str(definition).model
    words = ["".join(rng.choices("aaeenst!", k=length)) for length in range(1, 300)]
    ids = parse_merge_rules(json.loads(definition)["model"]).encode(pa.array(words))
    assert ids.to_pylist() == [
        [token.id for token in model.tokenize(word)] for word in words
    ]


@pytest.mark.parametrize("max_words", [0, 40, 100_000])
def test_token_ids_and_decoded_text_match_reference(spark, definition, max_words):
    rng = random.Random(6)
    chars = [
        chr(code) for code in (*range(0x700), *range(0x1E00, 0x2200), 0x1F600, 0x10400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 50) for _ in range(30)),
        " ".join(f"a{char}B {char}1 .{char}" for char in chars),
        "".join(rng.choices(chars[:0x250] + list(" 's'll") * 40, k=20_000)),
        random_text(rng, 400_000 if max_words == 40 else 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    lexicon = compile_lexicon(docs_df, definition, max_words)
    tokenizer = Tokenizer.from_str(definition)
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    expected = [
        (i, np.array(i, "<u4").tobytes(), tokenizer.decode(i, False)) for i in ids
    ]
    assert (
        collect_rows(
            docs_df.select(lexicon.round_trip().alias("both")).select("both.*")
        )
        == expected
    )


def test_encode_and_decode_work_separately(spark, definition):
    lexicon = compile_lexicon(documents(spark, []), definition)
    encoded_df = documents(spark, [(1, "Hello, World")]).select(
        lexicon.encode().alias("token_ids")
    )
    edge_case_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 320, 10**6],)], encoded_df.schema
    )
    decoded_df = encoded_df.union(edge_case_df).select(lexicon.decode())
    assert collect_rows(decoded_df) == [
        ("hello</w> ,</w> world</w>",),
        ("",),
        ("",),
        ("a</w>",),
    ]
    assert collect_rows(documents(spark, []).select(lexicon.round_trip())) == []


def test_word_variants_are_aggregated_before_shuffle(spark, word_counts):
    words = set(random_text(random.Random(8), 100).split())
    punctuation = ("", ".", ",", "!")
    text = " ".join(
        w + mark for word in words for w in (word, word.title()) for mark in punctuation
    )
    # Each of the two shuffles writes one row per distinct word or punctuation mark.
    assert count_shuffled_rows(word_counts(documents(spark, [(1, text)]))) <= 2 * (
        len(words) + 3
    )


def test_word_counts_match_splitting_each_piece_independently(
    spark, definition, word_counts
):
    chars = map(chr, range(0x500))
    mixed_text = " ".join(f"a{c}B {c}1 .{c}. '{c} “ab” AB" for c in chars)
    texts = [*EDGE_CASE_TEXTS, mixed_text] * 2
    splitter = WordSplitter(json.loads(definition))
    all_pieces = arrays.split_words(pa.array([text or "" for text in texts])).flatten()
    expected = Counter(splitter.split(all_pieces).flatten().to_pylist())
    counts_df = word_counts(documents(spark, [(1, text) for text in texts]))
    assert sorted(collect_rows(counts_df)) == sorted(expected.items())
    assert (
        collect_rows(word_counts(documents(spark, [(None, None), (1, ""), (1, " ")])))
        == []
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="lower-case words"):
        compile_lexicon(documents(spark, []), pieces.read_tokenizer(BYTE_TOKENIZER))


def test_full_or_stale_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pieces, "_CACHED_PIECES", 10)
    monkeypatch.setattr(pieces, "_MISSES_UNTIL_STALE", 100)
    rng, cache = random.Random(7), pieces.PieceCache()

    def encode_utf8(misses: pa.Array) -> pa.Array:
        return pa.array(
            [list(piece.encode()) for piece in misses.to_pylist()], pa.list_(pa.int32())
        )

    for _ in range(30):
        words = [*random_text(rng, 12).split(), "long" * 20]
        assert cache.encode(pa.array([words]), encode_utf8).to_pylist() == [
            list("".join(words).encode())
        ]


@pytest.mark.parametrize("slot_bits", [1, 22])
def test_cache_distinguishes_pieces_with_same_slot_or_prefix(monkeypatch, slot_bits):
    monkeypatch.setattr(pieces, "_SLOT_BITS", slot_bits)
    cache, miss_counts = pieces.PieceCache(), []

    def encode_utf8(misses: pa.Array) -> pa.Array:
        miss_counts.append(len(misses))
        return pa.array(
            [list(piece.encode()) for piece in misses.to_pylist()], pa.list_(pa.int32())
        )

    words = [
        char * n + suffix for char in "a\0ÿ" for n in range(35) for suffix in ("", "b")
    ]
    texts = pa.array([[], *([word] for word in words)], pa.list_(pa.string()))
    for _ in range(2):
        assert cache.encode(texts, encode_utf8).to_pylist() == [
            [],
            *(list(w.encode()) for w in words),
        ]
    assert miss_counts[1] < miss_counts[0]
    assert cache.encode(texts[:1], encode_utf8).to_pylist() == [[]]


def test_cache_stores_piece_after_hash_collision(monkeypatch):
    monkeypatch.setattr(pieces, "_slots", lambda keys: np.zeros(len(keys), np.int64))
    cache, miss_counts = pieces.PieceCache(), []

    def encode_utf8(misses: pa.Array) -> pa.Array:
        miss_counts.append(len(misses))
        return pa.array(
            [list(piece.encode()) for piece in misses.to_pylist()], pa.list_(pa.int32())
        )

    for _ in range(3):
        assert cache.encode(pa.array([["a", "b"]]), encode_utf8).to_pylist() == [
            list(b"ab")
        ]
    assert miss_counts[-1] == 0
