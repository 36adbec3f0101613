"""Tests for shortest paths, with and without broadcast joins, and for connected components."""

import random

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tickwright.scaling import components
from tickwright.scaling.paths import find_shortest_paths
from tickwright.session import BROADCAST_ROWS, session_settings

EDGE_SCHEMA = "source string, target string, step_cost double, factor double"


@pytest.mark.parametrize("broadcast_rows", [2, 10_000])
def test_shortest_path_costs_match_brute_force(spark, broadcast_rows):
    rng = random.Random(6)
    costs = {
        tuple(map(str, rng.sample(range(40), 2))): rng.uniform(0.1, 1)
        for _ in range(120)
    }
    edges = spark.createDataFrame(
        [(*edge, cost, 1.0) for edge, cost in costs.items()], EDGE_SCHEMA
    )
    with session_settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        paths = find_shortest_paths(edges, spark.sql("SELECT '0' AS node"))
    assert_same_rows(
        paths.select("node", "cost"),
        brute_force.shortest_path_costs(costs, "0").items(),
    )


def test_cheaper_path_found_later_propagates_to_downstream_nodes(spark):
    direct_edge = ("0", "c", 9.0, 2.0)
    downstream_edge = ("c", "d", 1.0, 10.0)
    cheaper_path = [("0", "a", 1.0, 3.0), ("a", "b", 1.0, 1.0), ("b", "c", 1.0, 1.0)]
    near_zero_cycle = [("d", "1", 1e-30, 1.0), ("1", "d", 1e-30, 1.0)]
    edges = spark.createDataFrame(
        [direct_edge, downstream_edge, *cheaper_path, *near_zero_cycle], EDGE_SCHEMA
    )
    paths = find_shortest_paths(edges, spark.sql("SELECT '0' AS node")).where(
        "node IN ('0', 'd')"
    )
    assert_same_rows(paths, [("0", 0.0, None, 1.0), ("d", 4.0, "c", 30.0)])


@pytest.mark.parametrize("order", [sorted, list])
def test_long_chain_converges_to_one_component_in_logarithmic_iterations(
    spark, monkeypatch, order
):
    calls, large_star = [], components._large_star
    monkeypatch.setattr(
        components, "_large_star", lambda e: calls.append(1) or large_star(e)
    )
    nodes = [f"{n:04}" for n in order(random.Random(7).sample(range(2000), 2000))]
    edge_rows = [
        *zip(nodes, nodes[1:]),
        ("y", "x"),
        ("x", "y"),
        ("z", "z"),
        (None, "y"),
    ]
    edges = spark.createDataFrame(edge_rows, "source string, target string")
    sizes = components.connected_components(edges).groupBy("component").count()
    assert_same_rows(sizes, [("0000", 2000), ("x", 2)])
    assert len(calls) <= 11
