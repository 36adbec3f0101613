"""Validation rules and deduplication for ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from tickwright.functions.numbers import all_of, is_finite
from tickwright.functions.symbols import canonical_symbol
from tickwright.scaling.groups import first_by
from tickwright.schemas import STORED_ARRIVAL_ORDER, TRADE_KEY

# Fields that must be non-null. The order determines which violation is reported.
REQUIRED_FIELDS = ("product_id", "price", "bid", "ask", "event_time")


def _range_rules() -> dict[str, Column]:
    positive_rules = {name: col(name) > 0 for name in ("price", "bid", "ask")}
    return positive_rules | {"volume_24h": col("volume_24h") >= 0}


def _is_uncrossed() -> Column:
    return col("bid") <= col("ask")


def require_fields(
    ticks: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop ticks with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN values."""
    return ticks.filter(all_of(isnotnull(name) for name in columns))


def require_valid_ranges(ticks: DataFrame, finite_only: bool = False) -> DataFrame:
    """Keep ticks with a positive price, bid and ask and a non-negative volume.

    NaN and positive infinity compare greater than zero, so they pass unless ``finite_only`` is set.
    """
    rules = _range_rules()
    in_range_ticks = ticks.filter(all_of(rules.values()))
    return (
        in_range_ticks.filter(all_of(map(is_finite, rules)))
        if finite_only
        else in_range_ticks
    )


def drop_crossed_quotes(ticks: DataFrame) -> DataFrame:
    """Drop ticks whose bid exceeds their ask. Locked quotes (bid equals ask) are kept."""
    return ticks.filter(_is_uncrossed())


def normalize_symbol(ticks: DataFrame) -> DataFrame:
    """Normalize ``product_id`` to the canonical form used in bar keys."""
    return ticks.withColumn("product_id", canonical_symbol())


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid ticks and normalize symbols, without deduplicating."""
    return normalize_symbol(
        drop_crossed_quotes(require_valid_ranges(require_fields(ticks)))
    )


def _rule_violation(condition: Column, reason: str, field: str | None) -> Column:
    """Return a struct describing the violation if ``condition`` is false or null, otherwise null."""
    failed_field = lit(field).cast("string").alias("failed_field")
    return when(
        ~condition.eqNullSafe(True), struct(lit(reason).alias("reason"), failed_field)
    )


def with_rejection(ticks: DataFrame) -> DataFrame:
    """Add ``reason`` and ``failed_field`` to explain why ``clean_ticks`` would drop a tick.

    Both are null for valid ticks, and only the first violation is reported. Ticks parsed from a
    log can also be rejected as ``malformed``.
    """
    rules = (
        [(~col("is_malformed"), "malformed", None)]
        if "is_malformed" in ticks.columns
        else []
    )
    rules += [(isnotnull(name), "missing_field", name) for name in REQUIRED_FIELDS]
    rules += [
        (condition, "out_of_range", name) for name, condition in _range_rules().items()
    ]
    rules += [(_is_uncrossed(), "crossed_quote", None)]
    violations = [_rule_violation(*rule) for rule in rules]
    return ticks.withColumn("defect", coalesce(*violations)).select(
        *ticks.columns, "defect.*"
    )


def dedupe_ticks(
    ticks: DataFrame,
    keys: Sequence[str] = TRADE_KEY,
    order_by: Sequence[str] = STORED_ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate ticks, keeping each trade's first record and its record count as ``copy_count``.

    Pass an empty ``order_by`` for ticks that have no arrival order.
    """
    return first_by(ticks, keys, order_by, count("*").alias("copy_count"))
