"""Product symbols. A pair is written ``BASE-QUOTE`` and priced in QUOTE units per BASE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, upper

from tickwright.functions import ColumnOrName, as_column


def canonical_symbol(symbol: ColumnOrName = "product_id") -> Column:
    """Uppercase a symbol and trim spaces. Tabs and non-breaking spaces are preserved."""
    return upper(trim(symbol))


def base_asset(symbol: ColumnOrName = "product_id") -> Column:
    """Extract the base (traded) asset from a pair."""
    return substring_index(symbol, "-", 1)


def quote_asset(symbol: ColumnOrName = "product_id") -> Column:
    """Extract the quote (pricing) asset from a pair."""
    return substring_index(symbol, "-", -1)


def is_pair(symbol: ColumnOrName = "product_id") -> Column:
    """Check that a symbol is two different, non-empty assets separated by a single hyphen."""
    return as_column(symbol).rlike(r"^[^-]+-[^-]+\z") & (
        base_asset(symbol) != quote_asset(symbol)
    )
