"""Micro-batch sinks: fan-out to multiple sinks and writes through Spark connectors."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tickwright.session import cached

BatchSink = Callable[[DataFrame, int], None]

SEARCH_SOURCE = "org.elasticsearch.spark.sql"


def fan_out(*sinks: BatchSink) -> BatchSink:
    """Return a sink that caches each micro-batch and writes it to every sink in order.

    Writes are not atomic across sinks. After a failure, the batch is retried for all of them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for sink in sinks:
                sink(batch, batch_id)

    return write


@dataclass(frozen=True)
class ConnectorSink:
    """Appends each micro-batch to ``target`` through any Spark data source."""

    source: str
    target: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.format(self.source).options(**self.options).mode("append").save(
            self.target
        )


def search_index_sink(
    nodes: str, index: str, options: Mapping[str, str] | None = None
) -> ConnectorSink:
    """Return a sink that upserts bars into Elasticsearch by ``doc_id``.

    Requires the Elasticsearch Spark connector. ``options``, such as ``es.port`` or
    ``es.nodes.wan.only``, are passed through to it.
    """
    es_options = {"es.nodes": nodes, "es.mapping.id": "doc_id", **(options or {})}
    return ConnectorSink(SEARCH_SOURCE, index, es_options)
