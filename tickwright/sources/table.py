"""A partitioned, file-based table with write operations that jobs can safely retry."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickwright.schemas import LONG, build_schema
from tickwright.session import cached
from tickwright.sources.files import exists, require_non_glob_path

Partition = Mapping[str, object]
Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Formats whose partitions are plain directories. Others, such as Delta, track their files in
# metadata at the table root, so they are always read and written through the root path.
PLAIN_FORMATS = {"parquet", "orc", "avro", "json", "csv"}


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, stored under ``path`` with one directory per partition.

    Partition values must be labels, dates or numbers, never null or free text. A partition
    column is either in the schema or ``derived`` from it and hidden from readers.
    Files are sorted by ``sort_by`` to enable data skipping for filters on those columns.
    ``rebalance`` adds a shuffle so that a small partition is written as one file, while a large
    one is still split across tasks. Writes to a single named partition are never shuffled.

    Existing rows are removed only when Spark's writer overwrites a partition. Old files remain
    until all tasks have succeeded, so executor loss is safe. Overwrites are not atomic for
    readers, and a partition must have only one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    file_format: str = "parquet"
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, Column] = field(default_factory=dict, compare=False)
    rebalance: bool = True

    def __post_init__(self) -> None:
        if not self.partition_by:
            raise ValueError("a table needs at least one partition column")
        require_non_glob_path(self.path)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been written yet."""
        return self._load([self.path] if exists(self.spark, self.path) else [])

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions in ``df``. Their count grows only with the time range."""
        values = df.withColumns(dict(self.derived)).select(*self.partition_by)
        return [row.asDict() for row in values.distinct().collect()]

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing any others."""
        if self.file_format not in PLAIN_FORMATS:
            return self._load(
                [self.path] if exists(self.spark, self.path) else [], partitions
            )
        paths = map(self._folder, partitions)
        return self._load([path for path in paths if exists(self.spark, path)])

    def append(self, df: DataFrame, **partition_prefix: object) -> None:
        """Append rows. Writers with different ``partition_prefix`` values may run concurrently."""
        if self.file_format not in PLAIN_FORMATS:
            partition_prefix = {}
        self._writer(df, partition_prefix).mode("append").save(
            self._folder(partition_prefix)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving others unchanged."""
        writer = self._writer(df, {}).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)

    def replace_partition(self, df: DataFrame, **partition: object) -> None:
        """Overwrite one fully specified partition with ``df``, even if ``df`` is empty."""
        if set(partition) != set(self.partition_by):
            raise ValueError(f"a partition is named by all of {self.partition_by}")
        if self.file_format in PLAIN_FORMATS:
            self._writer(df, partition).mode("overwrite").save(self._folder(partition))
        elif self.file_format == "delta":
            writer = self._writer(df, {}).option(
                "replaceWhere", _partition_predicate(partition)
            )
            writer.mode("overwrite").save(self.path)
        else:
            raise ValueError(
                f"a single partition of a {self.file_format} table cannot be replaced"
            )

    def write_once(self, df: DataFrame, **partition: object) -> None:
        """Write a partition unless already committed, so retries expose no duplicate files.

        ``df`` is evaluated either way. This updates a streaming query's state, which Spark
        requires before it can continue.
        """
        if exists(self.spark, f"{self._folder(partition)}/_SUCCESS"):
            df.write.format("noop").mode("append").save()
        else:
            self.replace_partition(df, **partition)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to a ``batch_table`` exactly once, as a ``foreachBatch`` sink."""
        self.write_once(df, batch_id=batch_id)

    def merge(self, changes: DataFrame, combine: Combine) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing, changes)``."""
        if not exists(self.spark, self.path):
            self.replace_partitions(combine(self._load([]), changes))
            return
        with cached(changes):
            if affected_partitions := self.partitions_of(changes):
                self.replace_partitions(
                    combine(self.read_partitions(affected_partitions), changes)
                )

    def _folder(self, partition_prefix: Partition) -> str:
        for value in partition_prefix.values():
            if not re.fullmatch(r"[\w.-]+", str(value), re.ASCII):
                raise ValueError(f"{value!r} cannot name the folder of a partition")
        columns = self.partition_by[: len(partition_prefix)]
        return "/".join(
            [self.path, *(f"{name}={partition_prefix[name]}" for name in columns)]
        )

    def _load(
        self, paths: list[str], partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.format(self.file_format)
        if self.file_format in PLAIN_FORMATS:
            reader = reader.schema(self.schema).option("basePath", self.path)
        df = reader.load(paths)
        if partitions is not None:
            df = df.filter(
                " OR ".join(map(_partition_predicate, partitions)) or "false"
            )
        return df.select(*self.schema.names)

    def _writer(self, df: DataFrame, partition_prefix: Partition) -> DataFrameWriter:
        """Build a writer that omits the ``partition_prefix`` columns already in the output path."""
        dynamic_columns = [
            name for name in self.partition_by if name not in partition_prefix
        ]
        columns = [
            name
            for name in (*self.schema.names, *self.derived)
            if name not in partition_prefix
        ]
        output_df = df.withColumns(dict(self.derived)).select(*columns)
        if not dynamic_columns:
            return output_df.write.format(self.file_format)
        # The rebalance hint requires AQE, which Spark disables in the sinks of stateful queries.
        if (
            self.rebalance
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            output_df = output_df.hint("rebalance", *dynamic_columns)
        sorted_df = output_df.sortWithinPartitions(*dynamic_columns, *self.sort_by)
        return sorted_df.write.format(self.file_format).partitionBy(*dynamic_columns)


def _partition_predicate(partition: Partition) -> str:
    return " AND ".join(f"{name} = '{value}'" for name, value in partition.items())


def batch_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Return a table with one partition per micro-batch, to be written with ``write_batch``."""
    return Table(spark, path, build_schema(schema, batch_id=LONG), ("batch_id",))
