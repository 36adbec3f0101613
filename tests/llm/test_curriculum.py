"""Test the curriculum's per-source targets, document repetition and training positions."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_words,
    random_text,
    with_conflicting_columns,
)
from tickwright.llm.curriculum import MixBudget, plan_mix, training_order
from tickwright.llm.queries import build_ramp_schedules
from tickwright.session import session_settings


def make_schedules(spark, weights_by_source: dict):
    rows = [
        (source, list(map(float, weights)))
        for source, weights in weights_by_source.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def test_redistributes_budget_exceeding_source_capacity(spark):
    sources = (
        ["tiny"] + ["small"] * 11 + ["large"] * 68 + [None] * 10 + ["unlisted"] * 10
    )
    docs_df = documents(
        spark, [(n, "w " * 10, source) for n, source in enumerate(sources)]
    )
    weights = {"tiny": [3, 3], "small": [0, 6], "large": [1, 1], None: [0, 2, 0]}
    plan_df = plan_mix(docs_df, make_schedules(spark, weights))
    assert_same_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken"),
        [
            ("tiny", 10, 30.0, 30),
            ("small", 110, 330.0, 330),
            (None, 100, 300.0, 300),
            ("large", 680, 340.0, 340),
            ("unlisted", 100, 0.0, 0),
        ],
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs_df = documents(spark, [(n, "w", source) for n, source in enumerate("aabb")])
    plan_df = plan_mix(docs_df, make_schedules(spark, {"a": [0, 2], "b": [3, 0, 0, 3]}))
    expected_a = [0.25**0.5, 0.75**0.5]
    expected_b = [(1 - 0.5**0.5) / 3, (2 + 0.5**0.5) / 3]
    assert_same_rows(
        plan_df.selectExpr("source", "explode(positions)"),
        zip("aabb", expected_a + expected_b),
    )


def test_mix_follows_schedules_regardless_of_partitioning(spark, tiny_sizes):
    rng = random.Random(10)
    rows = [
        (n, random_text(rng, rng.randint(1, 9)), "ab"[n % 4 == 0]) for n in range(2000)
    ]
    schedules_df = make_schedules(spark, {"a": [1, 0], "b": [0, 1]})
    mixed_rows = collect_rows(training_order(documents(spark, rows), schedules_df))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_rows(training_order(documents(spark, rows[::-1]), schedules_df))
            == mixed_rows
        )

    sizes = np.array([len(text.split()) for _, text, *_ in mixed_rows])
    cumulative_b_share = (
        np.cumsum(sizes * [source == "b" for *_, source, _ in mixed_rows]) / sizes.sum()
    )
    assert (
        np.abs(cumulative_b_share - (np.cumsum(sizes) / sizes.sum()) ** 2 / 2).max()
        < 0.002
    )
    assert max(Counter(doc_id for doc_id, *_ in mixed_rows).values()) <= 3


def test_sources_are_weighted_in_code_point_order_not_file_order(spark, tmp_path):
    rows = [(1, "", source) for source in (None, "é", "b", "B", "", "b")]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    expected = [
        ("", [1, 1]),
        ("B", [1, 3]),
        ("b", [1, 5]),
        ("é", [1, 1]),
        (None, [1, 3]),
    ]
    assert_same_rows(build_ramp_schedules(docs_df), expected)


def test_plan_includes_all_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same row", "same row", "w " * 1_200_000]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text, None) for text in texts])
    )
    plan_df = plan_mix(docs_df, build_ramp_schedules(docs_df), MixBudget(share=2))
    sizes = [len(lowercase_words(text)) for text in texts]
    assert_same_rows(
        plan_df.select("size", "taken", "row"), [(n, 2 * n, "extra") for n in sizes]
    )
    assert (
        training_order(docs_df, build_ramp_schedules(docs_df)).columns
        == docs_df.columns
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, build_ramp_schedules(docs_df))
    assert collect_rows(plan_df.select("target", "taken")) == [(0.0, 0)] * len(rows)


@pytest.mark.parametrize("weights", [[1], [1, -1], [1, "nan"]])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(documents(spark, []), make_schedules(spark, {"web": weights}))
