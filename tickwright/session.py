"""Spark session setup, the shared working directory and tuning parameters."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this, AQE cannot coalesce the partitions of a cached shuffle, however small they are.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_CACHE_LOCK = threading.Lock()
_PARALLEL_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@dataclass(frozen=True)
class TuningParameter:
    """A size set through Spark conf that affects how work is divided, never the results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value <= 0:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


SLICE_ROWS = TuningParameter("spark.tickwright.sliceRows", 1_000_000)
SLICE_MINUTES = TuningParameter("spark.tickwright.sliceMinutes", 7 * 24 * 60)
BLOCK_ROWS = TuningParameter("spark.tickwright.blockRows", 200_000)
TILE_PRODUCTS = TuningParameter("spark.tickwright.tileProducts", 256)
BROADCAST_ROWS = TuningParameter("spark.tickwright.broadcastRows", 200_000)
BROADCAST_BYTES = TuningParameter("spark.tickwright.broadcastBytes", 32 * 1024 * 1024)
REPLAY_BYTES_PER_CORE = TuningParameter(
    "spark.tickwright.replayBytesPerCore", 32 * 1024 * 1024
)


def build_session(
    app_name: str = "tickwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Settings not specified here are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a Python call site for every expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Three concurrent streams generate more classes than the default cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.conf.get(_PARALLEL_LISTING_THRESHOLD, None):
        # In local mode, parallel file listing only competes with data processing for cores.
        spark.conf.set(_PARALLEL_LISTING_THRESHOLD, "100000")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. Clusters must configure one, because a
    node-local directory would be inaccessible to other nodes and lost if that node failed.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return shared_dir.rstrip("/")


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_local_dataframe(spark: SparkSession, pandas_df: pd.DataFrame) -> DataFrame:
    """Embed a small dataset in the plan as a local relation, so reads start no Python tasks."""
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, where it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back; use instead of ``cut_lineage`` in self-join loops.

    A checkpoint retains its plan's size estimate, which each self-join squares. After twenty
    iterations, multiplying the estimates alone stalls the planner. Parquet reports its actual size.
    """
    path = scratch_dir(frame.sparkSession, "pass")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse across actions. Blocks lost with an executor are recomputed."""
    if frame.is_cached:
        yield frame
        return
    with _CACHE_LOCK, session_settings(frame.sparkSession, _ADAPTIVE_CACHE_CONF):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
