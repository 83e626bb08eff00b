"""Tables that are loaded together are written apart, so that no task works on all of them at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.plans import static_graph
from millrace.plans.static_graph import STATIC_EDGE_TYPES, StaticInputs, build_graph


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_every_edge_type_is_written_by_its_own_tasks(spark, folder, tmp_path):
    build_graph(spark, folder, str(tmp_path / "built"))
    for kind in ("edges", "pending"):
        found = {name for name in os.listdir(tmp_path / "built" / "graph" / kind) if name.startswith("edgeKey=")}
        assert found == {f"edgeKey={key}" for key in STATIC_EDGE_TYPES}


def test_kanban_edge_types_are_tables_of_their_own(spark, folder):
    edges = static_graph.load_kanban_edges(spark, folder)
    assert len({os.path.dirname(path) for path in edges.inputFiles()}) == 4


def test_node_keys_are_written_per_label(spark, folder):
    graph = StaticInputs(spark, folder).store_keys("Part", "WorkCenter", "Process")
    assert {os.path.basename(os.path.dirname(path)) for path in graph.keys("Part").inputFiles()} >= {"label=Part"}
    assert graph.keys("Part").count() == static_graph.load_part_nodes(spark, folder).count()


def test_stored_offered_and_waiting_edges_are_told_apart_in_one_pass(spark):
    """Made-up kanbans K1 to K4: K1 is offered twice, K3 has no node, K4 was stored before."""
    pairs = "srcId string, dstId string"
    offered = spark.createDataFrame([("K1", "W1"), ("K1", "W1"), ("K2", "W2"), ("K3", "W1")], pairs)
    stored = spark.createDataFrame([("K4", "W9")], pairs)
    kanbans = spark.createDataFrame([("K1",), ("K2",)], "nodeId string")
    orders = spark.createDataFrame([("W1",)], "nodeId string")
    spec = static_graph.EDGE_SPECS["BELONGS_TO_WORK_ORDER"]
    found = static_graph.checked_edges(stored, offered, spec, F.broadcast(kanbans), F.broadcast(orders))
    assert {tuple(r) for r in found.collect()} == {("K1", "W1", True), ("K2", "W2", False), ("K3", "W1", False), ("K4", "W9", True)}
    assert found.count() == 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
