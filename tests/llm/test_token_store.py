"""Round-trip tests for the range coder and the token store."""

import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tickwright.llm import range_coder
from tickwright.llm.pieces import read_tokenizer
from tickwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tickwright.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tickwright.llm.text_encoder import TextEncoder
from tickwright.llm.token_store import read_tokens, write_tokens
from tickwright.session import session_settings


def bits_per_id(ids: np.ndarray, vocab_size: int) -> float:
    block = encode_block(ids, vocab_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / max(len(ids), 1)


@settings(database=None, deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 1, 2, 999]), max_size=80), st.integers(1, 20))
def test_arbitrary_ids_round_trip(pattern, repeats):
    bits_per_id(np.array(pattern * repeats, np.int32), 1000)


def test_compression_with_extreme_vocab_sizes_and_rare_ids():
    rng = np.random.default_rng(13)
    assert bits_per_id(np.zeros(5000, int), 1) < 0.3
    assert bits_per_id(rng.integers(MAX_VOCABULARY, size=3000), MAX_VOCABULARY) < 22
    skewed_ids = np.where(
        rng.random(50_000) < 0.01, rng.integers(50_000, size=50_000), 7
    )
    assert bits_per_id(skewed_ids, 50_000) < 0.7


def test_compression_uses_every_context_order():
    rng = np.random.default_rng(14)
    assert bits_per_id(rng.integers(16, size=100_000), 50_000) < 4.4
    assert bits_per_id(np.tile(rng.permutation(1001), 100), 50_000) < 3.5
    # Order-2 context: each ID is predictable from the previous two, but not from either alone.
    ids = [1, 1]
    for noise in rng.random(100_000) < 0.05:
        ids.append((ids[-1] + ids[-2] + noise) % 16)
    assert bits_per_id(np.array(ids), 50_000) < 1.5


def test_encoding_stays_within_lookup_and_size_limits(monkeypatch):
    ids = np.random.default_rng(17).zipf(1.3, 200_000) % 50_000
    lookup_counts = []
    original_lookup = range_coder._at

    def lookup_spy(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
        lookup_counts.append(len(indices))
        return original_lookup(table, indices)

    monkeypatch.setattr(range_coder, "_at", lookup_spy)
    block = encode_block(ids, 50_000)
    assert sum(lookup_counts) < 20 * len(ids)
    assert len(block) <= 184_258
    assert np.array_equal(decode_block(block), ids)


@pytest.mark.parametrize("vocabulary", [256, 50_257, 65_536, 65_537])
def test_highest_ids_round_trip(vocabulary):
    offsets_from_end = np.random.default_rng(18).zipf(1.3, 20_000) % vocabulary
    bits_per_id(-offsets_from_end % vocabulary, vocabulary)


def test_decodes_block_with_lane_major_layout():
    block = bytes.fromhex(
        "54575231580200000c0000009ac06fc10c000c007d025106724253d1fb4658f69d71e3f7261a705011d664bb"
        "60c9a8bf26bb950f04cd512752e137a69c922247542770923b7e1a21"
    )
    assert np.array_equal(decode_block(block), np.arange(600) ** 2 % 11)


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(600) % 7, 10)
    # Deliberate corruption: a bit flip, truncation, and a bad ID checksum with a valid block CRC.
    flipped = block[:40] + bytes([block[40] ^ 1]) + block[41:]
    tampered = block[:12] + bytes(4) + block[16:-4]
    for corrupt_block in (
        flipped,
        block[:-9],
        b"",
        tampered + zlib.crc32(tampered).to_bytes(4, "little"),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="outside"):
        encode_block(np.array([10]), 10)


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_pre_tokenization_preserves_token_ids(file):
    rng = random.Random(15)
    definition = read_tokenizer(file)
    parts = [*"   \n\t.,'!-/sa1é×\u00a0\u2003\u0085数<", "ll", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [f"a{chr(code)}b {chr(code)}" for code in range(0x260)]
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert TextEncoder(definition).encode(pa.array(texts)).to_pylist() == [
        e.ids for e in expected
    ]


def test_trailing_spaces_merge_regardless_of_next_text():
    definition = json.loads(read_tokenizer(BYTE_TOKENIZER))
    definition["model"]["vocab"]["ĠĠ"] = 60_000
    definition["model"]["merges"].append(["Ġ", "Ġ"])
    ids = TextEncoder(json.dumps(definition)).encode(pa.array(["a  ", "b"]))
    assert ids.to_pylist() == [[64, 60_000], [65]]


def test_separator_byte_merge_rule_does_not_change_ids():
    definition = json.loads(read_tokenizer(BYTE_TOKENIZER))
    definition["model"]["vocab"]["aÿ"] = 60_000
    definition["model"]["merges"].append(["a", "ÿ"])
    ids = TextEncoder(json.dumps(definition)).encode(pa.array(["a", "b"]))
    assert ids.to_pylist() == [[64], [65]]


def test_letter_space_merge_rule_does_not_change_ids():
    definition = json.loads(read_tokenizer(BYTE_TOKENIZER))
    definition["model"]["vocab"]["aĠ"] = 60_000
    definition["model"]["merges"].insert(0, ["a", "Ġ"])
    ids = TextEncoder(json.dumps(definition)).encode(pa.array(["a b"]))
    assert ids.to_pylist() == [[64, 275]]


def test_splits_punctuation_after_accented_letter(monkeypatch):
    encoder = TextEncoder(read_tokenizer(BYTE_TOKENIZER))
    recorded_pieces = []
    encode_pieces = encoder._encode_pieces

    def encode_pieces_spy(pieces: pa.Array) -> pa.Array:
        recorded_pieces.extend(pieces.to_pylist())
        return encode_pieces(pieces)

    monkeypatch.setattr(encoder, "_encode_pieces", encode_pieces_spy)
    encoder.encode(pa.array([" café, café. café ×, café"]))
    assert sorted(recorded_pieces) == [" café", " ×,", ",", "."]


def test_documents_round_trip_in_order_across_shards_and_blocks(spark, tmp_path):
    rng = random.Random(16)
    definition = read_tokenizer(BYTE_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 20) for _ in range(60)),
        random_text(rng, 30_000),
    ]
    rows = [*enumerate(texts, -5), (900, "twice"), (900, "twice"), (None, "last")]
    docs = with_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(docs, str(tmp_path / "store"), definition, end_id=3, block_ids=200)

    tokenizer = Tokenizer.from_str(definition)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 3]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids)
    ]
    stored_rows = collect_rows(read_tokens(spark, str(tmp_path / "store")))
    assert sorted(stored_rows, key=lambda row: row[1]) == expected
    assert (
        spark.read.parquet(str(tmp_path / "store"))
        .filter("shard > 0 AND offset > 0")
        .count()
        > 4
    )


@pytest.mark.parametrize("sizes", [[3], [10, 14], [10, 10, 5]])
def test_small_remainder_is_merged_into_last_block(spark, tmp_path, sizes):
    docs = documents(spark, [(1, "")] * sum(sizes))
    store_path = str(tmp_path / "store")
    write_tokens(docs, store_path, read_tokenizer(BYTE_TOKENIZER), block_ids=10)
    assert [
        row.n_ids for row in spark.read.parquet(store_path).orderBy("offset").collect()
    ] == sizes
    assert sorted(row.start for row in read_tokens(spark, store_path).collect()) == [
        *range(sum(sizes))
    ]


def test_empty_store_returns_no_rows(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path / "store"), read_tokenizer(BYTE_TOKENIZER)
    )
    assert collect_rows(read_tokens(spark, str(tmp_path / "store"), packed=True)) == []
