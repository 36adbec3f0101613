"""Shortest paths in graphs of any size and depth, using only joins and aggregations.

Each iteration extends only the paths found or improved by the previous one, so an edge is relaxed
only when the path to its source changes. Edges of high-degree nodes are salted for the join, and
candidate paths to each node are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, nullif, struct

from tickwright.scaling.groups import first_by, lookup
from tickwright.session import cut_lineage

# Paths to a node are ranked by these fields in ascending order. The hop count prevents cycles of
# edges whose cost is small enough to be lost to rounding. If two paths tie and share their last
# edge, the newer one is preferred because its prefix has changed.
_ROUTE_ORDER = ("cost", "hops", "via", "is_old")


def find_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the lowest-cost path to every node reachable from any of the ``origins``.

    ``edges`` are directed, with a ``source``, a ``target``, a positive ``step_cost`` and a
    ``factor``; ``origins`` has distinct values of ``node``. For each reachable ``node``, return the
    minimum total ``cost``, its predecessor ``via`` (null at an origin), and the product of the
    factors as ``value``. Ties are broken by fewest hops, then by smallest predecessor.

    The edges are read once per iteration, so derive them from a checkpointed DataFrame.
    """
    initial_exprs = (
        "0D AS cost",
        "0 AS hops",
        "node AS via",
        "1D AS value",
        "false AS is_old",
    )
    paths = cut_lineage(origins.selectExpr("node", *initial_exprs))
    while not (frontier := paths.filter("NOT is_old")).isEmpty():
        frontier_edges = lookup(
            edges, frontier.withColumnRenamed("node", "source"), ["source"]
        )
        candidate_paths = frontier_edges.selectExpr(
            "target",
            "cost + step_cost",
            "hops + 1",
            "source",
            "value * factor",
            "false",
        )
        known_paths = paths.withColumn("is_old", lit(True))
        paths = cut_lineage(
            first_by(known_paths.union(candidate_paths), ["node"], _ROUTE_ORDER)
        )
    return paths.select("node", "cost", nullif("via", "node").alias("via"), "value")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, which has the same cost and the reciprocal factor."""
    forward = struct("source", "target", "step_cost", "factor")
    reverse = struct(
        col("target").alias("source"),
        col("source").alias("target"),
        "step_cost",
        (1 / col("factor")).alias("factor"),
    )
    return edges.select(inline(array(forward, reverse)))
