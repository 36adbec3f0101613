"""Numeric checks and conversions. In Spark, NaN equals itself and exceeds every other number."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, isnan, lit, pmod, try_divide, when

from tickwright.functions import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts Java literals such as "1d" and "0x1p3".
DECIMAL_PATTERN = (
    r"(?i)^\s*[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|nan|inf|infinity)\s*$"
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(column) < math.inf


def is_finite_positive(*columns: ColumnOrName) -> Column:
    """Check that all columns are finite and positive, in a form that allows Parquet pushdown."""
    return all_of(
        (column > 0) & (column < math.inf) for column in map(as_column, columns)
    )


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), as_column(column))


def is_nonzero_number(column: ColumnOrName) -> Column:
    """Check that a value is neither zero nor NaN. Null input returns null."""
    return (as_column(column) != 0) & ~isnan(column)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    Accepts surrounding whitespace, exponents, NaN and Infinity.
    """
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def floor_to(column: ColumnOrName, step: int | Column) -> Column:
    """Round an integer down to a multiple of ``step``."""
    column = as_column(column)
    return column - pmod(column, lit(step))


def floor_div(column: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full range of a long."""
    return call_function("div", floor_to(column, divisor), lit(divisor))


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    return (try_divide(value, base) - 1) * 100
