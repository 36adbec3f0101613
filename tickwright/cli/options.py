"""Shared CLI options. Each option is a function that adds arguments to a parser."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone

from tickwright.config import (
    MIN_SCORE,
    QUALITY_TIERS,
    RESOLUTIONS,
    SUSPICIOUS_SPREAD_PCT,
    QualityRules,
    QualityTier,
    Resolution,
)

Option = Callable[[ArgumentParser], object]


def option(name: str, **kwargs: object) -> Option:
    """Create an option that forwards its arguments to ``add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def tier(text: str) -> QualityTier:
    """Parse ``SCORE:LATENCY:SPREAD_PCT``."""
    score, latency, spread = text.split(":")
    return QualityTier(int(score), int(latency), float(spread))


def resolution(text: str) -> Resolution:
    """Parse a standard resolution label or ``LABEL:SECONDS:LATENESS:TRIGGER``."""
    for standard in RESOLUTIONS:
        if text == standard.label:
            return standard
    label, seconds, lateness, trigger = text.split(":")
    return Resolution(label, int(seconds), int(lateness), int(trigger))


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def frames(parser: ArgumentParser) -> None:
    """Add options for the raw frame source and the products to ingest."""
    parser.add_argument(
        "--frames", required=True, help="the folder in which recorded frames land"
    )
    parser.add_argument("--frames-format", default="parquet")
    product_group = parser.add_mutually_exclusive_group(required=True)
    product_group.add_argument("--products", nargs="+")
    product_group.add_argument("--subscriptions", help="the products as Parquet")


def log(parser: ArgumentParser) -> None:
    """Add options for the tick log and its connector."""
    parser.add_argument(
        "--log", required=True, help="a folder, or kafka://servers/topic"
    )
    parser.add_argument(
        "--log-option",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="such as maxOffsetsPerTrigger=1000000; may be repeated",
    )


def stores(parser: ArgumentParser) -> None:
    """Add options for the serving and history stores' root directory and the history format."""
    parser.add_argument("--stores", required=True, help="the folder of both stores")
    parser.add_argument(
        "--history-format", default="parquet", help="such as orc or delta"
    )


def search(parser: ArgumentParser) -> None:
    """Add options for using a search index instead of the file-based serving store."""
    parser.add_argument("--search-nodes", help="serve from these Elasticsearch nodes")
    parser.add_argument(
        "--index-prefix", default="bars_", help="the index name before 1m or 5m"
    )
    parser.add_argument(
        "--search-option",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="such as es.nodes.wan.only=true; may be repeated",
    )


def gate(parser: ArgumentParser) -> None:
    """Add options for the quality gate thresholds, read by ``rules_from_args``."""
    parser.add_argument(
        "--tiers",
        nargs="+",
        type=tier,
        default=QUALITY_TIERS,
        metavar="SCORE:LATENCY:SPREAD_PCT",
    )
    parser.add_argument("--min-score", type=int, default=MIN_SCORE)
    parser.add_argument(
        "--suspicious-spread-pct", type=float, default=SUSPICIOUS_SPREAD_PCT
    )


def rules_from_args(args: Namespace) -> QualityRules:
    """Build quality rules from the parsed ``gate`` options."""
    return QualityRules(tuple(args.tiers), args.min_score, args.suspicious_spread_pct)


def as_of(parser: ArgumentParser) -> None:
    """Add the ``--as-of`` reference time option, which defaults to now."""
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO 8601, in UTC unless it has an offset; default now",
    )


state = option(
    "--state", required=True, help="the job's folder for checkpoints and side outputs"
)
ticks = option("--ticks", required=True, help="raw ticks as Parquet")
target = option("--target", required=True, help="the folder to write the bars to")
every = option(
    "--every", type=float, metavar="SECONDS", help="keep running, a batch this often"
)
output = option(
    "--output", help="a new folder for the result; otherwise its start is printed"
)
resolutions = option(
    "--resolutions",
    nargs="+",
    type=resolution,
    default=RESOLUTIONS,
    help="1m, 5m, 15m or LABEL:SECONDS:LATENESS:TRIGGER",
)
