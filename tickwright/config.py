"""Business settings: bar resolutions and quality gate rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Resolution:
    """A bar duration with its allowed lateness and streaming trigger interval."""

    label: str
    seconds: int
    lateness_seconds: int = 60
    trigger_seconds: int = 10

    def __post_init__(self) -> None:
        if self.seconds <= 0:
            raise ValueError(f"resolution {self.label!r} must have a positive length")


ONE_MINUTE = Resolution("1m", 60, lateness_seconds=60, trigger_seconds=2)
FIVE_MINUTES = Resolution("5m", 300, lateness_seconds=360, trigger_seconds=5)
FIFTEEN_MINUTES = Resolution("15m", 900, lateness_seconds=660, trigger_seconds=10)
RESOLUTIONS = (ONE_MINUTE, FIVE_MINUTES, FIFTEEN_MINUTES)

# Long bars are derived from stored one-minute bars, never from a stream.
LONG_RESOLUTIONS = (
    Resolution("1h", 3_600),
    Resolution("4h", 14_400),
    Resolution("1d", 86_400),
)


@dataclass(frozen=True)
class QualityTier:
    """The score assigned to a tick whose latency and spread are both strictly below the limits."""

    score: int
    latency_limit_seconds: int
    spread_limit_pct: float


# Ordered best first. A tick that matches no tier scores 0.
QUALITY_TIERS = (
    QualityTier(score=100, latency_limit_seconds=5, spread_limit_pct=1),
    QualityTier(score=80, latency_limit_seconds=10, spread_limit_pct=5),
    QualityTier(score=50, latency_limit_seconds=30, spread_limit_pct=10),
)
MIN_SCORE = 50
SUSPICIOUS_SPREAD_PCT = 10.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that determine whether a valid tick is included in a bar."""

    tiers: tuple[QualityTier, ...] = QUALITY_TIERS
    min_score: int = MIN_SCORE
    suspicious_spread_pct: float = SUSPICIOUS_SPREAD_PCT

    @property
    def latency_limit_seconds(self) -> float:
        """The latency at or above which a tick fails the quality gate, regardless of spread."""
        if self.min_score <= 0:
            return float("inf")
        limits = [
            t.latency_limit_seconds for t in self.tiers if t.score >= self.min_score
        ]
        return max(limits, default=float("-inf"))


DEFAULT_RULES = QualityRules()

# The asset in which all others are valued.
CASH_ASSET = "ORV"
