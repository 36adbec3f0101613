"""Check sliced episode detection against a sequential scan of each full series."""

import random

import pytest

from tests.compare import assert_same_rows
from tickwright.scaling import episodes
from tickwright.scaling.episodes import EpisodeRule, find_episodes
from tickwright.scaling.slices import SeriesSpec, with_fixed_slices
from tickwright.session import SLICE_ROWS, session_settings

RULES = {
    "range": EpisodeRule(
        "value", lambda low, high, x: (x - low >= 4) | (high - x >= 4)
    ),
    "band": EpisodeRule(
        "value", lambda low, high, x: (x - low > 2) | (high - x > 2), False
    ),
    "trailing stop": EpisodeRule(
        "value", lambda _, high, x: high - x >= 3, starts="signal"
    ),
    "signalled pause": EpisodeRule(
        "value", lambda low, _, x: x - low >= 2, False, "signal"
    ),
}


def random_walks() -> dict[int, list[tuple]]:
    """Generate (position, value, signal) series of 1 to 88 rows, from constant to volatile."""
    rng, walks = random.Random(8), {}
    for key in range(30):
        value, max_step, walks[key] = 0.0, key % 5, []
        for position in range(1 + 3 * key):
            value += rng.randint(-max_step, max_step)
            walks[key].append((position, value, rng.random() < 0.2))
    return walks


def reference_episodes(rows: list[tuple], rule: EpisodeRule) -> list[tuple]:
    all_episodes, current = [], None
    for position, value, signal in rows:
        if current and rule.stops(min(current.values()), max(current.values()), value):
            finished, current = current, None
            if rule.keeps_stop:
                finished[position] = value
                continue
        if current is None and (signal or not rule.starts):
            all_episodes.append(current := {})
        if current is not None:
            current[position] = value
    return [
        (
            number,
            min(episode),
            max(episode),
            len(episode),
            min(episode.values()),
            max(episode.values()),
        )
        for number, episode in enumerate(all_episodes, 1)
    ]


def assert_matches_reference(
    spark, walks: dict[int, list[tuple]], rule: EpisodeRule, width: int
) -> None:
    rows = [(key, *row) for key, series in walks.items() for row in series]
    points = spark.createDataFrame(
        rows, "key long, position long, value double, signal boolean"
    )
    sliced = with_fixed_slices(points, "position", width)
    actual = find_episodes(sliced, SeriesSpec(("key",), ("position",)), rule).select(
        "key", "episode", "first_position", "last_position", "row_count", "low", "high"
    )
    assert_same_rows(
        actual,
        [(key, *row) for key in walks for row in reference_episodes(walks[key], rule)],
    )


@pytest.mark.parametrize(
    ("width", "task_rows"), [(1, 10**6), (6, 10**6), (1000, 10**6), (2, 1)]
)
@pytest.mark.parametrize("rule", RULES.values(), ids=RULES)
def test_episodes_are_independent_of_slice_size(spark, rule, width, task_rows):
    with session_settings(spark, {SLICE_ROWS.key: task_rows}):
        assert_matches_reference(spark, random_walks(), rule, width)


def test_outcomes_per_task_are_bounded_for_long_monotonic_series(spark, monkeypatch):
    original_by_slice = episodes._by_slice

    def by_slice_with_limit(rows):
        if len(rows) > 300:
            raise OverflowError(f"a task got {len(rows)} outcomes")
        return original_by_slice(rows)

    monkeypatch.setattr(episodes, "_by_slice", by_slice_with_limit)
    rising_series = [
        (position, position / 16, False) for position in range(-3200, 3200)
    ]
    with session_settings(spark, {SLICE_ROWS.key: 100}):
        assert_matches_reference(spark, {0: rising_series}, RULES["range"], width=100)
