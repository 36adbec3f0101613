"""Skew-tolerant deduplication and joins, for data where a single key may have very many rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tickwright.session import BROADCAST_BYTES, BROADCAST_ROWS, SLICE_ROWS, cut_lineage


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_or_max: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    payload_cols = [name for name in df.columns if name not in keys]
    row_struct = struct(*dict.fromkeys((*order_by, *payload_cols)))
    aggregated_df = df.groupBy(*keys).agg(
        min_or_max(row_struct).alias("_row"), *aggregates
    )
    agg_cols = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select(
        *(c if c in keys else f"_row.{c}" for c in df.columns), *agg_cols
    )


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus any ``aggregates`` over all its rows.

    Uses an aggregation rather than a window, so rows are combined map-side before the shuffle.
    All columns of ``df`` are retained; select only the ones you need beforehand.
    """
    return _select_row_per_key(df, keys, order_by, F.min, aggregates)


def last_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``. See ``first_by`` for details."""
    return _select_row_per_key(df, keys, order_by, F.max, aggregates)


def _can_broadcast(df: DataFrame) -> bool:
    """Check that the row count and variable-length column bytes are within broadcast limits."""
    fixed_types = (BooleanType, DateType, NumericType, TimestampType)
    varlen_cols = (
        field.name for field in df.schema if not isinstance(field.dataType, fixed_types)
    )
    size_exprs = (F.sum(octet_length(col(name).cast("string"))) for name in varlen_cols)
    row_count, *column_bytes = df.agg(count("*"), *size_exprs).first()
    spark = df.sparkSession
    total_bytes = sum(filter(None, column_bytes))
    return row_count <= BROADCAST_ROWS.get(
        spark
    ) and total_bytes <= BROADCAST_BYTES.get(spark)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    The lookup table is measured first and broadcast if small enough, which avoids shuffling
    ``df``. Otherwise, hot keys with more rows than fit in a slice are salted in proportion to
    their size, and only the lookup rows for those keys are replicated.
    """
    spark, keys = df.sparkSession, list(keys)
    lookup_df = cut_lineage(lookup_df)
    broadcast_rows = BROADCAST_ROWS.get(spark)
    if _can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)

    # Fewer than ``broadcast_rows`` keys can exceed the threshold, so they are safe to broadcast.
    key_counts = cut_lineage(df.groupBy(*keys).agg(count("*").alias("_rows")))
    skew_threshold = key_counts.agg(F.sum("_rows") / broadcast_rows).scalar()
    num_salts = ceil(
        col("_rows") / greatest(skew_threshold, lit(SLICE_ROWS.get(spark)))
    )
    hot_keys = broadcast(
        key_counts.select(*keys, num_salts.alias("_salts")).filter("_salts > 1")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.join(hot_keys, keys, "left").fillna(1, "_salts")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    salted_df = add_salt(df, pmod(xxhash64(*df.columns), "_salts"))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), col("_salts") - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
