"""Test PPM (prediction by partial matching) and unigram scoring against reference models."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_words,
    random_text,
    with_conflicting_columns,
)
from tickwright.llm.ppm import BOUNDARY, fit_ppm
from tickwright.llm.scoring import fit_unigram, score_documents
from tickwright.session import BROADCAST_ROWS, session_settings


def context_byte_pairs(text: str | None, order: int):
    data = (
        bytes([BOUNDARY] * order)
        + " ".join(lowercase_words(text)).encode()
        + bytes([BOUNDARY])
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_ppm(train_texts: list, order: int):
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for text in train_texts for pair in context_byte_pairs(text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair)) for pair in context_byte_pairs(text, order)
    )


@pytest.mark.parametrize(
    ("order", "broadcast_rows"), [(0, 5), (2, 100_000), (4, 50), (6, 1)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_rows
):
    rng = random.Random(order)
    train_texts = [random_text(rng, 40) for _ in range(20)] + EDGE_CASE_TEXTS[:6]
    rows = list(enumerate([*EDGE_CASE_TEXTS, train_texts[0], random_text(rng, 300)]))
    rows += [(None, "ka"), (3, "lo q"), (3, "lo q")]
    train_df = with_conflicting_columns(documents(spark, enumerate(train_texts)))
    with session_settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        models = {"bytes": fit_ppm(train_df, order), "words": fit_unigram(train_df)}
        scored = score_documents(
            with_conflicting_columns(documents(spark, rows)), models
        )

    score_ppm = reference_ppm(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )

    def score_unigram(text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        log10 = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), log10

    expected = [
        (doc_id, score_ppm(text), *score_unigram(text)) for doc_id, text in rows
    ]
    assert_same_rows(scored.select("doc_id", "bytes.log10", "words.*"), expected)


def test_byte_probabilities_sum_to_one(spark):
    model = fit_ppm(documents(spark, [(1, "abracadabra"), (2, "cadabra bra")]), order=2)
    contexts = map(int.from_bytes, (b"ab", b"ra", b"xa", b"xy"))
    ngrams = [(context << 8 | byte,) for context in contexts for byte in range(256)]
    scored = model.with_prices(spark.createDataFrame(ngrams, "item long"))
    by_context = scored.selectExpr(
        "item div 256 AS context", "pow(10, log10) AS p"
    ).groupBy("context")
    assert_same_rows(by_context.sum("p").drop("context"), [(1.0,)] * 4)


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    models = {"bytes": fit_ppm(empty_df), "words": fit_unigram(empty_df)}
    scored = score_documents(documents(spark, [(1, "x" * 2_200_000)]), models)
    expected = (2_200_001, 0, -2_200_001 * math.log10(256), 2, 0, 0.0)
    assert_same_rows(scored.select("bytes.*", "words.*"), [expected])
    assert collect_rows(score_documents(empty_df, models)) == []
