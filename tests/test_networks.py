"""Tests for employee-terminal graph algorithms against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

from tests import brute
from tests.support import assert_same_rows, read_records, run_sql
from tillwatch.distributed.components import connected_components
from tillwatch.plans.catalogue import load_sql
from tillwatch.plans.patterns import queries
from tillwatch.sources.schemas import LABELS, SALE_LINES


def link_of(line):
    if line["employee_id"] is None or line["pos_terminal_id"] is None:
        return None
    return ("employee", line["employee_id"]), ("terminal", line["pos_terminal_id"])


def test_shared_terminal_groups(spark, folder):
    matches_by_edge = brute.group_by(
        run_sql(folder, load_sql("pattern_matches")).to_pylist(), link_of
    )
    root_by_node = brute.find_component_roots(
        edge
        for edge, lines in matches_by_edge.items()
        if edge and len({line["transaction_id"] for line in lines}) >= 3
    )
    node_counts = Counter(
        (root, node_type) for (node_type, _), root in root_by_node.items()
    )
    expected = [
        (node_id, root[1], node_counts[root, "employee"], node_counts[root, "terminal"])
        for (node_type, node_id), root in root_by_node.items()
        if node_type == "employee"
    ]
    assert_same_rows(queries.shared_terminal_groups(spark, folder), expected)


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1150), 150)
    edges = [(n, n + 1) for n in range(150)] + list(zip(shuffled_ids, shuffled_ids[1:]))
    edges += [(9999, n) for n in range(2000, 2300)] + [(-5, -7), (-7, -5), (3, 3)]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = [
        pair for pair in brute.find_component_roots(edges).items() if pair[0] != pair[1]
    ]
    assert_same_rows(result, expected)


def test_risk_propagation(spark, folder):
    weights = Counter(filter(None, map(link_of, read_records(folder, SALE_LINES))))
    cases = read_records(folder, LABELS)
    seed_nodes = {
        ("employee", case["employee_id"]) for case in cases if case["ground_truth"] == 1
    }

    def average_neighbours(side, exposure):
        return {
            node: sum(weights[edge] * exposure[edge[1 - side]] for edge in edges)
            / sum(weights[edge] for edge in edges)
            for node, edges in brute.group_by(weights, lambda edge: edge[side]).items()
        }

    employee_exposure = {
        employee: float(employee in seed_nodes) for employee, _ in weights
    }
    for _ in range(10):
        terminal_exposure = average_neighbours(1, employee_exposure)
        employee_exposure = {
            e: ((e in seed_nodes) + mean) / 2
            for e, mean in average_neighbours(0, terminal_exposure).items()
        }
    expected = [
        (*node, exposure)
        for node, exposure in (employee_exposure | terminal_exposure).items()
    ]
    assert_same_rows(queries.risk_propagation(spark, folder), expected, tolerance=1e-12)
