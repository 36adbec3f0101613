"""Connected components by star contraction, using only joins and aggregations.

Large-star and small-star steps alternate until every component is a star around its minimum node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Neither step adds edges,
and each iteration halves the length of a chain. Edges of high-degree nodes are pre-aggregated
before shuffles and salted in joins, so no neighbourhood has to fit in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tickwright.scaling.groups import lookup
from tickwright.session import SLICE_ROWS, materialize_as_table, cut_lineage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the minimum node of its ``component``.

    ``pairs`` has ``source`` and ``target`` columns of any orderable type, and is read once.
    Self-loops and pairs with a null endpoint are ignored.
    """
    spark = pairs.sparkSession
    endpoints = ("source", "target")
    oriented = pairs.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = cut_lineage(oriented.filter("high != low").distinct())
    min_partitions = math.ceil(edges.count() / SLICE_ROWS.get(spark))
    num_partitions = max(spark.sparkContext.defaultParallelism, min_partitions)
    edges = edges.coalesce(num_partitions)
    while not _is_star_forest(edges):
        edges = cut_lineage(_large_star(edges).distinct().coalesce(num_partitions))
        edges = materialize_as_table(
            _small_star(edges).distinct().coalesce(num_partitions)
        )
    centres = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").union(centres)


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND edges > 1").isEmpty()
