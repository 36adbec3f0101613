"""Input datasets, each stored under a data directory as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas
from tickwright.sources.files import build_glob

DATASETS = {
    "feed_messages": schemas.FEED_MESSAGE,
    "subscribed_products": schemas.SUBSCRIPTION,
    "tick_log": schemas.LOG_RECORD,
    "ticks": schemas.STORED_TICK,
    "serving_bars": schemas.BAR,
    "bar_history": schemas.BAR_VERSION,
    "chart_requests": schemas.CHART_REQUEST,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream. Existing data forms one micro-batch, so none of it is late."""
    path_glob = build_glob(str(data_dir), f"{name}.parquet")
    return spark.readStream.schema(DATASETS[name]).parquet(path_glob)
