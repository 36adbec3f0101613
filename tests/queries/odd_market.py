"""A small synthetic market with deliberately skewed and dirty data.

One product has over a third of the ticks, one timestamp has a burst of trades and one trade has
hundreds of duplicates. The data includes null, NaN, infinite, zero and negative numbers, misspelt
symbols, malformed JSON, and timestamps on window and replay batch boundaries.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.builders import BAR_SECONDS, bar, record
from tickwright.operators.feed import TICKER_FIELDS
from tickwright.schemas import TICK_NUMERIC_FIELDS

MIDNIGHT = datetime(2026, 1, 1, tzinfo=timezone.utc)
ASSET_VALUES = {
    "ORV": 1,
    "AAA": 100,
    "BBB": 20,
    "ÇÇÇ": 4,
    "DDD": 0.5,
    "EEE": 7,
    "FFF": 3,
    "XXX": 2,
    "YYY": 9,
}
PAIRS = (
    *("AAA-ORV", "BBB-ORV", "AAA-BBB", "BBB-AAA", "ÇÇÇ-BBB", "ÇÇÇ-AAA"),
    *("DDD-ÇÇÇ", "DDD-EEE", "FFF-EEE", "XXX-YYY", "ORV-ORV"),
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
MALFORMED_JSON = (
    None,
    "",
    "null",
    "[1]",
    "not json",
    '{"type": "ticker", "price": 1',
    '{"type": "ticker"} x',
)


def _time(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def _fair_price(pair: str) -> float:
    base, quote = pair.split("-")
    return ASSET_VALUES[base] / ASSET_VALUES[quote]


def _generate_ticks(rng: random.Random) -> list[dict]:
    def make_trade(pair: str, second: float) -> dict:
        price_steps = rng.choice((0, 0, 0, 1, -1, 2, -2, 3, 24, -40))
        price = _fair_price(pair) * (1 + price_steps / 1024)
        half_spread = price * rng.choice(
            (0, 2**-11, 2**-11, 2**-11, 2**-9, 2**-6, 0.04, 0.08)
        )
        mid_offset = rng.choice((0, 0, half_spread, -half_spread))
        delay = rng.choice((0.25, 0.5, 1, 2, 2, 4.9, 9, 29, 30, -3, -30, 60, 400, 700))
        stats_24h = {
            "open_24h": _fair_price(pair),
            "high_24h": price * 2,
            "low_24h": price / 2,
        }
        return stats_24h | {
            "product_id": pair,
            "price": price,
            "bid": price - half_spread + mid_offset,
            "ask": price + half_spread + mid_offset,
            "volume_24h": second % 86_400 + rng.randrange(400),
            "event_time": _time(second),
            "ingestion_time": _time(second + delay),
        }

    seconds = [rng.randrange(-1800, 1800) / 2 for _ in range(1400)]
    seconds += [
        day * 86_400 + rng.uniform(-400, 400) for day in (-1, 1) for _ in range(60)
    ]
    ticks = [
        make_trade(rng.choice((*PAIRS, *PAIRS[:1] * 5)), second) for second in seconds
    ]
    ticks += [make_trade("AAA-ORV", 300) | {"price": 100 + n / 300} for n in range(200)]
    ticks += [
        make_trade("AAA-BBB", cutoff - 1) | {"ingestion_time": _time(cutoff)}
        for cutoff in (-150, 150, 450)
    ]
    ticks += [ticks[-1]] * 300
    for original in rng.sample(ticks, 150):
        redelivered_at = original["ingestion_time"] + timedelta(
            seconds=rng.choice((0, 1, 20))
        )
        ticks.append(
            original
            | {
                "ingestion_time": redelivered_at,
                "ask": original["bid"] * rng.choice((1, 1.2)),
            }
        )
    for index in rng.sample(range(len(ticks)), 260):
        pair = ticks[index]["product_id"]
        dirty_symbols = (
            None,
            "",
            "  ",
            pair.lower(),
            f" {pair} ",
            f"{pair}\t",
            f"{pair}-X",
            "-ORV",
        )
        defects = [{rng.choice(TICK_NUMERIC_FIELDS): rng.choice(EDGE_CASE_NUMBERS)}] * 4
        defects += [{"product_id": rng.choice(dirty_symbols)}] * 2 + [
            {"event_time": None}
        ]
        ticks[index] = ticks[index] | rng.choice(defects)
    rng.shuffle(ticks)
    return ticks


def _generate_log_records(rng: random.Random, ticks: list[dict]) -> list[dict]:
    records, offset = [], 0
    for tick in ticks:
        offset += rng.choice((1,) * 30 + (2, 500))
        records.append(record(tick, log_partition=offset // 20_000, log_offset=offset))
    malformed_values = [
        b"\xff\xfe",
        *(text if text is None else text.encode() for text in MALFORMED_JSON),
    ]
    for corrupt_record in rng.sample(records, 60):
        corrupt_record["record_value"] = rng.choice(malformed_values)
    return records


def _generate_feed_messages(rng: random.Random, ticks: list[dict]) -> list[dict]:
    def make_payload(tick: dict) -> str | None:
        fields = {feed_field: tick[name] for feed_field, name in TICKER_FIELDS.items()}
        numeric_strings = {
            name: json.dumps(value)
            for name, value in fields.items()
            if isinstance(value, float)
        }
        edge_cases = (
            {"price": " 1e2 "},
            {"price": "1,5"},
            {"time": ""},
            {"time": "soon"},
            {"new": [1]},
        )
        standard_json = json.dumps(
            {"type": "ticker"} | fields | numeric_strings, default=datetime.isoformat
        )
        edge_case_json = json.dumps(
            {"type": "ticker"} | fields | rng.choice(edge_cases),
            default=datetime.isoformat,
        )
        message_type = rng.choice(
            ("subscriptions", "error", "heartbeat", "Ticker", None)
        )
        control_json = json.dumps(
            {
                "type": message_type,
                "message": rng.choice(('too "slow"', None)),
                "reason": "→",
            }
        )
        return rng.choices(
            (standard_json, edge_case_json, control_json, rng.choice(MALFORMED_JSON)),
            (30, 6, 2, 1),
        )[0]

    return [
        {
            "connection_id": min(n % 7, 2),
            "received_at": tick["ingestion_time"],
            "payload": make_payload(tick),
        }
        for n, tick in enumerate(ticks)
    ]


def _generate_bars(
    rng: random.Random, minutes: list[int], edge_case_numbers: tuple
) -> list[dict]:
    """Generate bars from asset prices with momentum and alternating volatility regimes."""
    bars = []
    log_level = dict.fromkeys(ASSET_VALUES, 0.0)
    drift = dict.fromkeys(ASSET_VALUES, 0.0)
    for minute in minutes:
        for asset in ASSET_VALUES:
            drift[asset] = 0.4 * drift[asset] + rng.gauss(
                0, 0.004 if minute // 20 % 2 else 0.001
            )
            log_level[asset] += drift[asset]
        for pair_index, pair in enumerate(PAIRS):
            base, quote = pair.split("-")
            price = _fair_price(pair) * math.exp(log_level[base] - log_level[quote])
            for resolution, seconds in BAR_SECONDS.items():
                if minute * 60 % seconds or rng.random() < 0.015 * pair_index:
                    continue
                measures = {
                    "min_price": price * (1 - rng.random() / 500),
                    "max_price": price * (1 + rng.random() / 500),
                    "tick_count": rng.randint(2, 4 + 60 // (1 + pair_index)),
                }
                if rng.random() < 0.05:
                    name = rng.choice(
                        ("avg_price", "min_price", "max_price", "total_volume")
                    )
                    measures[name] = rng.choice(edge_case_numbers)
                bars.append(
                    bar(_time(minute * 60), price, resolution, pair, **measures)
                )
    return bars


def _generate_history(rng: random.Random) -> list[dict]:
    versions = []
    minutes = [*range(-10, 40), *range(590, 730), *range(1435, 1445)]
    for final_bar in _generate_bars(rng, minutes, EDGE_CASE_NUMBERS[1:]):
        for remaining_ticks in rng.choice(((0,), (1, 0), (1, 0), (0, 0), (0, 1))):
            final_bar["emitted_at"] += timedelta(seconds=rng.choice((15, 25, 70)))
            version = final_bar | {
                "batch_id": int(final_bar["emitted_at"].timestamp()),
                "tick_count": final_bar["tick_count"] - remaining_ticks,
                "avg_price": final_bar["avg_price"] * (1 + remaining_ticks / 1000),
            }
            versions += [version] * rng.choice((1, 1, 1, 2))
    return versions


def _generate_serving_bars(rng: random.Random, history: list[dict]) -> list[dict]:
    older_bars = _generate_bars(
        rng, [*range(-1470, -1410), *range(-200, 5)], EDGE_CASE_NUMBERS
    )
    for corrupt_bar in rng.sample(older_bars, 60):
        corrupt_bar["tick_count"] = rng.choice((None, 0))
    upserts = [
        row for row in history if row["emitted_at"] < _time(1380) and rng.random() < 0.8
    ]
    return list(
        {
            (row["resolution"], row["doc_id"]): row for row in older_bars + upserts
        }.values()
    )


def _generate_requests(rng: random.Random) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "viewer_id": min(request_id % 9, 3),
            "requested_at": _time(
                rng.choice((0, 7200, 36_000, 50_400)) + rng.randrange(-40, 80) * 15
            ),
            "symbol": rng.choice((*PAIRS, *PAIRS[:1] * 8, "aaa-orv", None)),
            "resolution": rng.choice(("1m", "1m", "1m", "5m", "15m", "1h", None)),
        }
        for request_id in range(600)
    ]
    return requests + rng.sample(requests, 30)


def odd_market(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    history = _generate_history(rng)
    return {
        "ticks": ticks,
        "tick_log": _generate_log_records(rng, ticks),
        "feed_messages": _generate_feed_messages(rng, ticks),
        "subscribed_products": [
            {"product_id": pair, "channel_name": "ticker"} for pair in PAIRS[:6]
        ],
        "serving_bars": _generate_serving_bars(rng, history),
        "bar_history": history,
        "chart_requests": _generate_requests(rng),
    }
