"""BOM loads, reports and audits of a small made-up plant, with the rows each must give worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from millrace.operators.graph import shortest_paths
from millrace.plans import bom, events, extracts, quality, reports, static_graph
from tests.helpers import write_plant

AT, DUE = dt.datetime(2025, 9, 1, 8, 30), dt.date(2025, 10, 1)

ROWS = {
    "material": (
        ["PartNo", "PartName", "PartType", "PartSpec", "ProduceUnit"],
        [
            (" PA ", "Frame", "m", None, ""),
            ("PB", "Bolt", "P", "spec", "KG"),
            ("PB", "Bolt ", " P", "spec", "KG"),
            ("PC", "", "X", " ", None),
            ("PD", "Door", "make", None, "EA"),
            (None, "Lost", "P", None, None),
        ],
    ),
    # PA needs PB and PC, PB needs PA, PD needs PC by two lines
    "bom": (
        ["UUID", "ParentUUID", "PartNo", "Seq", "Quantity", "Unit", "groupCode", "Type", "Spec", "ExpireDatetime", "ValidDatetime"],
        [
            ("b1", None, "PA", None, 1.0, None, None, None, None, None, None),
            ("c1", "b1", "PB", "10A", 2.5, "KG", "g", "", None, AT, None),
            ("c2", "b1", " PC ", "A1", None, "", None, None, "s", None, AT),
            ("c3", "gone", "PB", None, 1.0, None, None, None, None, None, None),
            ("c4", "b1", "PX", "20", 3.0, None, None, None, None, None, None),
            ("c5", "b1", None, "30", 1.0, None, None, None, None, None, None),
            ("b2", None, "PB", None, 1.0, None, None, None, None, None, None),
            ("d1", "b2", "PA", "1", 1.0, None, None, None, None, None, None),
            ("b3", None, "PD", None, 1.0, None, None, None, None, None, None),
            ("e1", "b3", "PC", "1", 2.0, None, None, None, None, None, None),
            ("e2", "b3", "PC", "2", 3.0, None, None, None, None, None, None),
        ],
    ),
    "salesorder": (
        ["oid", "orderNo", "seqNo", "productNo", "orderQty", "orderDueDate", "createDatetime"],
        [("i1", "S1", 1, "PA", 5.0, DUE, AT), ("i2", "S1", 2, "PB", 1.0, DUE, AT)],
    ),
    "kanban_produceinstruction": (
        ["WorkOrderNo", "OrderOid", "RequestQuantity", "ScheduleType", "IsMarkAsDelete"],
        [("W1", "i1", 5.0, 2, "N"), ("W1", "i2", 5.0, 2, "N"), ("W2", "i1", 5.0, 2, "N")],
    ),
    "workcenter": (["workCenterId"], [("1",), ("2",)]),
    "routing_segment": (["productSegmentId", "sequence", "productionRoutingId", "ingest_seq"], [("s1", "10", "r1", 1)]),
    "production_kanban": (
        ["productionKanbanId", "workOrderId", "workCenterId", "productSegmentId", "quantityPlanned", "quantityCompleted", "ingest_seq"],
        [
            ("k1", "W1", "1", "s1", "10", "4", 1),
            ("k1", "W1", "1", "s1", "4", "", 2),
            ("k2", "W1", "2", "s1", "n/a", "2", 3),
            ("k3", "W9", "1", None, "5", None, 4),
        ],
    ),
    "production_report": (
        ["productionReportId", "productionKanbanId", "actualEndTime", "quantityCompleted", "ingest_seq"],
        [
            ("p1", "k1", "2026-02-27T08:00:00Z", "5", 1),
            ("p2", "k1", None, "", 2),
            ("p3", "k2", "2026-01-01T08:00:00Z", "2", 3),
            ("p4", "k3", "never", "n/a", 4),
        ],
    ),
    "event_log": (
        ["eventId", "eventType", "occurredAt", "threadId", "workOrderId", "productSegmentId", "sourceSystem", "load_batch", "ingest_seq"],
        [
            ("E1", "CheckIn", "2025-10-01T08:00:00Z", "W1#s1", "W1", "s1", "MES", 1, 1),
            ("E2", "CheckIn", "2025-10-01T09:00:00Z", "W1#s1", "W7", "s7", "MES", 1, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def plant(spark, data_root, tmp_path_factory) -> str:
    return write_plant(spark, f"{data_root}/odd", str(tmp_path_factory.mktemp("plant")), ROWS)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_parts_are_decoded_and_distinct(spark, plant):
    assert found(extracts.extract_parts(spark, plant)) == [
        ("PA", "Frame", "Make", None, "EA"),
        ("PB", "Bolt", "Buy", "spec", "KG"),
        ("PC", None, "Virtual", None, "EA"),
        ("PD", "Door", "make", None, "EA"),
    ]


def test_bom_extracts(spark, plant):
    assert found(extracts.extract_bom_components(spark, plant))[:4] == [
        ("c1", "b1", "PB", 10, Decimal("2.500000"), "KG", None, "g", None, "", AT, ""),
        ("c2", "b1", "PC", 0, None, "EA", None, None, None, "", AT, "s"),
        ("c3", "gone", "PB", None, Decimal("1.000000"), "EA", None, None, None, "", None, ""),
        ("c4", "b1", "PX", 20, Decimal("3.000000"), "EA", None, None, None, "", None, ""),
    ]
    assert found(extracts.extract_part_bom_edges(spark, plant)) == [("PA", "b1"), ("PB", "b2"), ("PD", "b3")]
    pairs = [("b1", "c1"), ("b1", "c2"), ("b1", "c4"), ("b1", "c5"), ("b2", "d1"), ("b3", "e1"), ("b3", "e2"), ("gone", "c3")]
    assert found(extracts.extract_bom_component_edges(spark, plant)) == pairs


def test_bom_nodes_and_edges(spark, plant):
    assert found(static_graph.load_bom_nodes(spark, plant)) == [(b, None, None, None) for b in ("b1", "b2", "b3")]
    assert found(static_graph.load_bom_component_nodes(spark, plant))[:3] == [
        ("c1", 2.5, "KG", None, "2025-09-01 08:30:00", 10),
        ("c2", None, "EA", None, "2025-09-01 08:30:00", 0),
        ("c3", 1.0, "EA", None, None, None),
    ]
    assert found(static_graph.load_bom_structure_edges(spark, plant)) == [
        *[("CONSUMES_CHILD_PART", c, p) for c, p in (("c1", "PB"), ("c2", "PC"), ("c3", "PB"), ("d1", "PA"), ("e1", "PC"), ("e2", "PC"))],
        *[("HAS_BOM", p, b) for p, b in (("PA", "b1"), ("PB", "b2"), ("PD", "b3"))],
        *[("INCLUDES_COMPONENT", b, c) for b, c in (("b1", "c1"), ("b1", "c2"), ("b1", "c4"), ("b2", "d1"), ("b3", "e1"), ("b3", "e2"))],
    ]
    assert found(quality.incomplete_components(spark, plant)) == [("c3", True, False), ("c4", False, True)]


def test_bom_cycles_and_explosion(spark, plant):
    assert found(bom.bom_cycles(spark, plant)) == [("PA", "PA", 2, ["c1"]), ("PB", "PA", 2, ["d1"])]
    assert found(bom.bom_dependency_levels(spark, plant)) == [("PA", None), ("PB", None), ("PC", 0), ("PD", 1)]
    assert found(bom.bom_explosion_quantities(spark, plant)) == [
        ("PA", "PB", None, None, 1, False),
        ("PA", "PC", None, None, 1, False),
        ("PB", "PA", None, None, 1, False),
        ("PB", "PC", None, None, 2, False),
        ("PD", "PC", 5.0, 5.0, 1, True),
    ]


def test_explosion_searches_shortest_paths_of_endless_assemblies_only(spark, monkeypatch):
    """Made-up parts: A and B need each other, Z leads to them; C, D, E and F lie below and have no cycle."""
    pairs = [("Z", "A"), ("A", "B"), ("B", "A"), ("B", "C"), ("C", "D"), ("D", "E"), ("C", "E"), ("E", "F"), ("Z", "E")]
    lines = spark.createDataFrame([(s, d, 2.0, 3.0, True) for s, d in pairs], "src string, dst string, least double, most double, known boolean")
    parts = spark.createDataFrame([(p,) for p in "ABCDEFZ"], "partId string")
    searched = []

    def search(edges):
        searched.extend(r.src for r in edges.collect())
        return shortest_paths(edges)

    monkeypatch.setattr(bom, "bom_lines", lambda graph: lines)
    monkeypatch.setattr(bom, "shortest_paths", search)
    result = bom.explosion(SimpleNamespace(spark=spark, nodes=lambda label: parts, edges=None)).collect()
    assert set(searched) == {"A", "B", "Z"}
    steps = {(r.root, r.node, r.depth) for r in shortest_paths(lines).collect() if r.root != r.node}
    assert sorted((r.assemblyPartId, r.partId, r.minDepth) for r in result) == sorted(steps)
    amounts = {(r.assemblyPartId, r.partId): (r.leastQuantity, r.mostQuantity, r.complete) for r in result}
    assert amounts["C", "F"] == (12.0, 36.0, True)
    assert all(amounts[pair] == (None, None, False) for pair in amounts if pair[0] in "ABZ")


def test_production_reports(spark, plant):
    assert found(reports.reported_quantity(spark, plant)) == [("S1", "W1", 14.0)]
    assert [tuple(r) for r in reports.unreported_steps(spark, plant).collect()] == [("k2", "W1", 10), ("k3", None, None)]
    assert [tuple(r) for r in reports.work_center_output(spark, plant).collect()] == [("1", 5.0), ("2", 2.0)]
    assert found(reports.kanban_quantity_variance(spark, plant)) == [
        ("k1", "W1", 4.0, 4.0, 5.0, 2, True),
        ("k2", "W1", None, 2.0, 2.0, 1, None),
        ("k3", "W9", 5.0, None, 0.0, 1, False),
    ]


def test_work_orders_trace_to_orders_and_events(spark, plant):
    first, last = dt.datetime(2025, 10, 1, 8), dt.datetime(2025, 10, 1, 9)
    assert found(reports.work_order_genealogy(spark, plant)) == [
        ("W1", "W1", 1, 2, "S1", 2, 3, 7.0, 1, first, first),
        ("W2", "W2", 1, 1, "S1", 0, 0, 0.0, 0, None, None),
        ("W7", None, 0, 0, None, 0, 0, 0.0, 1, last, last),
    ]


def test_dropped_edges_are_counted_per_type(spark, plant):
    counts = {r.edgeType: (r.offered, r.kept, r.dropped) for r in quality.dangling_edge_audit(spark, plant).collect()}
    assert len(counts) == 16
    assert counts["HAS_BOM"] == (3, 3, 0)
    assert counts["INCLUDES_COMPONENT"] == (8, 6, 2)
    assert counts["CONSUMES_CHILD_PART"] == (10, 6, 4)
    assert counts["BELONGS_TO_WORK_ORDER"] == (3, 2, 1)
    assert counts["RELATES_TO"] == (4, 4, 0)
    assert counts["PERFORMED_BY"] == (0, 0, 0)


def test_event_job_writes_its_stub_nodes(spark, plant):
    rows = {(r.kind, r.name): r.rows for r in events.event_trace_load(spark, plant).collect()}
    assert len(rows) == 17
    assert rows["node", "WorkOrder"] == rows["node", "ProductSegment"] == rows["node", "Event"] == 2
    assert rows["node", "System"] == rows["edge", "NEXT"] == 1
