"""A merge-on-read table with one current row per key, where upserts write only changed rows."""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickwright.scaling.groups import last_by
from tickwright.sources.table import Partition, Table

REVISION = "revision"
_COMPACTED_REVISION = 0


@dataclass(frozen=True)
class KeyedTable:
    """A table that appends changed rows to ``revisions`` and reads the latest revision per key.

    Upserts are idempotent, read no existing data and delete no files, so they cannot break
    concurrent readers. ``revisions`` must have a ``REVISION`` column of type long, which is
    populated from the writer's clock. Filters on ``key`` columns are pushed down to the file scan,
    so the key should include any partition columns derived from it.
    """

    revisions: Table
    key: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._newest(self.revisions.read())

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions that the rows of ``df`` belong to."""
        return self.revisions.partitions_of(df)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the latest row for each key in the given partitions."""
        return self._newest(self.revisions.read_partitions(partitions))

    def upsert(self, df: DataFrame, **partition_prefix: object) -> None:
        """Update rows with matching keys and insert the rest. Keys must be unique within ``df``.

        Writers with different ``partition_prefix`` values may run concurrently.
        """
        self.revisions.append(
            df.withColumn(REVISION, lit(time.time_ns())), **partition_prefix
        )

    def compact(self, is_closed: Column) -> None:
        """Rewrite closed partitions that have uncompacted upserts, keeping the latest row per key.

        ``is_closed`` must select whole partitions, and only those that no job is writing to.
        This is the only operation that deletes files, so concurrent reads of them can fail.
        """
        closed_df = self.revisions.read().filter(is_closed)
        if dirty_partitions := self.partitions_of(
            closed_df.filter(col(REVISION) != _COMPACTED_REVISION)
        ):
            compacted_revision = lit(_COMPACTED_REVISION).cast("long")
            compacted_df = self.read_partitions(dirty_partitions).withColumn(
                REVISION, compacted_revision
            )
            self.revisions.replace_partitions(compacted_df)

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return last_by(revisions, self.key, [REVISION]).drop(REVISION)
