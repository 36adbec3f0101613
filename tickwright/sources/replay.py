"""Replay stored rows into a streaming job in a given order, in batches of bounded size.

A replay is a sequence of streams. Run the job to completion on each, reusing one checkpoint.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickwright.functions.times import as_utc
from tickwright.schemas import INT, STORED_ARRIVAL_ORDER, STORED_TICK, build_schema
from tickwright.session import REPLAY_BYTES_PER_CORE, SLICE_ROWS, scratch_dir
from tickwright.sources import files
from tickwright.sources.datasets import read_dataset
from tickwright.sources.table import Table

# Spark's output file names contain the writer task's index and a per-task file counter.
_DATA_FILE = re.compile(r"part-(\d+)-.*-c(\d+)\..*")


def replay_at_cutoffs(
    ticks: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split ticks at ingestion-time cutoffs and yield one stream per delivery.

    The ``delivery`` column is numbered from 1. A tick exactly on a cutoff goes to the later one.
    """
    spark = ticks.sparkSession
    cutoff_flags = [
        (col("ingestion_time") >= lit(as_utc(cutoff))).cast("int") for cutoff in cutoffs
    ]
    numbered = ticks.withColumn("delivery", sum(cutoff_flags, lit(1)))
    schema = build_schema(numbered.schema, part=INT)
    staging_table = Table(spark, scratch_dir(spark, "replay"), schema, ("part",))
    staging_table.append(numbered.withColumn("part", col("delivery")))
    for part in range(1, len(cutoffs) + 2):
        partition_glob = files.build_glob(staging_table.path, f"part={part}")
        yield spark.readStream.schema(build_schema(numbered.schema)).parquet(
            partition_glob
        )


def replay_ticks(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Replay the ``ticks`` dataset in arrival order."""
    staging_dir = scratch_dir(spark, "replay")
    write_in_order(
        read_dataset(spark, data_dir, "ticks"), STORED_ARRIVAL_ORDER, staging_dir
    )
    return stream_in_order(spark, staging_dir, STORED_TICK)


def write_in_order(df: DataFrame, order: Sequence[str], path: str) -> None:
    """Overwrite ``path`` with ``df``, globally sorted by ``order``, in files of bounded size."""
    writer = df.orderBy(*order).write.mode("overwrite")
    writer.option("maxRecordsPerFile", SLICE_ROWS.get(df.sparkSession)).parquet(path)


def stream_in_order(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[DataFrame]:
    """Stream the output of ``write_in_order`` in micro-batches sized for the cluster.

    Jobs evict state between batches, so state scales with batch size rather than input size.
    Spark reads files by modification time, so setting increasing times lets one stream read them
    all in order. If the file system cannot set these times, each batch is a separate stream.
    """
    matches = filter(None, map(_DATA_FILE.fullmatch, files.list_directory(spark, path)))
    names = [
        match[0]
        for match in sorted(matches, key=lambda match: tuple(map(int, match.groups())))
    ]
    cores = spark.sparkContext.defaultParallelism
    base_mtime = time.time_ns() // 10**6 - len(names)
    if all(
        files.set_time(spark, f"{path}/{name}", mtime)
        for mtime, name in enumerate(names, base_mtime)
    ):
        max_bytes = REPLAY_BYTES_PER_CORE.get(spark) * cores
        reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
        yield reader.parquet(files.build_glob(path, "part-*"))
    else:
        for start in range(0, len(names), cores):
            batch_glob = files.build_glob(path, *names[start : start + cores])
            yield spark.readStream.schema(schema).parquet(batch_glob)
