"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickwright.functions import ColumnOrName
from tickwright.llm.arrays import list_lengths, iter_text_chunks
from tickwright.scaling.groups import lookup
from tickwright.session import cut_lineage

# Longer words are rare, and excluding them bounds the byte size of a frequent-word list.
_LONGEST_FREQUENT_ITEM = 64
_BANDS_PER_DOUBLING = 8
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    text: ColumnOrName = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF to bounded-size chunks, returning one result per text."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, chunk in iter_text_chunks(texts):
                yield func(chunk)

    return arrow_udf(map_chunks, result_type)(sanitize_text(text))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value and its class definitions once to each Python worker."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def document_key() -> Column:
    """Build a null-safe join key that distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def nest_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return df.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in extra_columns.items())
    )


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``nest_columns``, adding or replacing those in ``results``."""
    names = df.schema["row"].dataType.names
    columns = {
        n.lower() if n.lower() in results else n: col("row")[n] for n in names
    } | results
    return df.select(*(column.alias(name) for name, column in columns.items()))


def count_items(
    docs: DataFrame,
    extract_items: Callable[[pa.StringArray], pa.ListArray],
    item_type: str,
    split_items: Callable[[pa.Array], pa.ListArray] | None = None,
) -> DataFrame:
    """Return each distinct ``item`` in the texts and its ``count``, using map-side aggregation.

    If ``split_items`` is given, the parts it returns are counted instead. It receives each
    distinct item once per text chunk.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                items, counts = pc.value_counts(
                    extract_items(texts).flatten()
                ).flatten()
                if split_items is not None:
                    items, counts = _count_parts(split_items(items), counts)
                yield pa.record_batch([items, counts], ["item", "count"])

    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(count_batches, f"item {item_type}, count long")
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def _count_parts(parts: pa.ListArray, counts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct parts and their frequencies, weighting each list by its count."""
    encoded = parts.flatten().dictionary_encode()
    totals = np.bincount(
        encoded.indices, np.repeat(counts.to_numpy(), list_lengths(parts))
    )
    return encoded.dictionary, pa.array(totals, pa.int64())


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short items, a result small enough to broadcast.

    The cutoff comes from a histogram of a few hundred bands, so no task has to sort the candidates.
    """
    short_items = counts.filter(
        octet_length(col("item").cast("string")) <= _LONGEST_FREQUENT_ITEM
    )
    band = floor(log2("count") * _BANDS_PER_DOUBLING)
    for band_id, n_items in sorted(
        short_items.groupBy(band).agg(count("*")).collect(), reverse=True
    ):
        limit -= n_items
        if limit < 0:
            return short_items.filter(band > band_id)
    return short_items


def with_partition_offset(df: DataFrame, partition_col: str, size: Column) -> DataFrame:
    """Add ``part_start``, the sum of the aggregate ``size`` over all preceding partitions.

    ``partition_col`` identifies a file or a Spark partition. Only the aggregated sizes are
    shuffled to a single task.
    """
    preceding = Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)
    offset = coalesce(F.sum("size").over(preceding), lit(0)).alias("part_start")
    sizes = df.groupBy(partition_col).agg(size.alias("size"))
    return lookup(df, sizes.select(partition_col, offset), [partition_col], "left")


def with_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and add a zero-based ``position`` in the current row order."""
    index = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    return _assign_positions(
        cut_lineage(df.select(*columns, spark_partition_id(), index)), columns
    )


def with_file_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and add a zero-based ``position`` in Parquet write order.

    Spark reads files in arbitrary order, so rows are ordered by file path and row index.
    Falls back to the current row order if the DataFrame has no file metadata.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(*columns, metadata["file_path"], metadata["row_index"])
    except AnalysisException:
        return with_position(df, columns)
    return _assign_positions(indexed_df, columns)


def _assign_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    offset_df = with_partition_offset(
        df.toDF(*columns, "part", "index"), "part", F.max("index") + 1
    )
    return offset_df.select(
        (col("part_start") + col("index")).alias("position"), *columns
    )


def with_tiles(
    entries: DataFrame, bucket_sizes: DataFrame, member_col: str, tile_rows: int
) -> DataFrame:
    """Add a ``tile`` so that every pair of entries in a ``bucket`` shares a bounded-size tile.

    ``bucket_sizes`` holds the exact or estimated ``count`` of each large bucket. Buckets larger
    than ``tile_rows`` are hash-partitioned into parts, and each pair of parts forms a tile.
    Each entry also gets its ``part`` and a ``pairs_within`` flag, which is true in exactly one of
    its tiles: the one responsible for generating the pairs within that part.
    """
    n_parts = ceil(2 * col("count") / tile_rows)
    skewed_buckets = bucket_sizes.filter(col("count") > tile_rows).select(
        "bucket", n_parts.alias("parts")
    )
    joined_df = lookup(entries, skewed_buckets, ["bucket"], "left").fillna(1, "parts")
    n_parts = col("parts")
    part = col("part")
    step = col("step")
    other_part = pmod(part + step, n_parts)
    return (
        joined_df.withColumn("part", pmod(xxhash64(member_col, "bucket"), n_parts))
        .withColumn("step", explode(sequence(lit(1), greatest(n_parts - 1, lit(1)))))
        .withColumn(
            "tile", least(part, other_part) * n_parts + greatest(part, other_part)
        )
        .withColumn("pairs_within", step == 1)
        .drop("parts", "step")
    )
