"""Table-backed state that persists from one micro-batch to the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwright.schemas import INT, build_schema
from tickwright.sources.table import Table


@dataclass(frozen=True)
class BatchStateStore:
    """State store for ``foreachBatch`` jobs, distributed across tasks like any other table.

    State is double-buffered: even and odd batches write to separate partitions. A failed batch
    leaves the previous batch's state intact, so its retry starts from the same state.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def _slots(self) -> Table:
        return Table(
            self.spark, self.path, build_schema(self.schema, slot=INT), ("slot",)
        )

    def into(self, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch. Empty for the first batch."""
        partitions = [{"slot": (batch_id - 1) % 2}] if batch_id > 0 else []
        return self._slots.read_partitions(partitions).drop("slot")

    def leave(self, state: DataFrame, batch_id: int) -> None:
        """Save the complete state for the next batch. Every batch must call this."""
        self._slots.replace_partition(state, slot=batch_id % 2)
