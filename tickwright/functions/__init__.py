"""Column expressions for numbers, UTC times, product symbols and JSON text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def literal_map(entries: Mapping[object, object]) -> Column:
    """Build a literal map column from a Python mapping."""
    return create_map(*(lit(part) for entry in entries.items() for part in entry))
