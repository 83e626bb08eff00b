"""Feed nodes, data-box edges and the delivery report on small made-up rows and on the sample tables."""

from __future__ import annotations

from millrace.plans.events import load_events
from millrace.plans.master_feeds import (
    box_edges,
    delivery_report,
    event_delivery_report,
    feed_nodes,
    load_agent_and_data_box_nodes,
    load_data_box_edges,
)

EVENT = "eventId string, eventType string, occurredAt string, threadId string, load_batch int, ingest_seq bigint"
OTHERS = ("salesOrderId", "workOrderId", "productSegmentId", "agentId", "agentRole", "sourceSystem", "docId", "attrs")


def test_deliveries_are_judged_row_by_row(spark):
    rows = [
        ("E1", "Start", "2025-07-02T00:00:00Z", "T", 1, 1),
        (" E1", "Start", "2025-07-02T08:00:00+08:00", "T ", 2, 2),
        ("E1", "Stop", "2025-07-02T00:00:00Z", "T", 2, 3),
        ("E2", "Start", "2025-07-01T23:59:59Z", "T", 1, 4),
        ("E3", "Start", "never", "T", 2, 5),
        (None, "Start", "2025-07-02T00:00:00Z", "T", 3, 6),
    ]
    log = spark.createDataFrame([(*r, *[None] * 8) for r in rows], EVENT + "".join(f", {c} string" for c in OTHERS))
    found = sorted(tuple(r) for r in delivery_report(log).collect())
    assert found == [(1, 2, 0, 2, 0, 0, 1), (2, 3, 1, 0, 1, 1, 0), (3, 1, 1, 0, 0, 0, 0)]


def test_feed_ids_are_stripped_and_edges_need_their_start(spark):
    rows = [(" b1", "s1", 1), ("b1", " s1", 2), ("b1", "s2", 3), ("b2", "gone", 4), ("b3", None, 5), (" ", "s1", 6)]
    feed = spark.createDataFrame(rows, "actualDataBoxId string, productSegmentId string, ingest_seq bigint")
    assert sorted(r.nodeId for r in feed_nodes(feed, "ActualDataBox").collect()) == ["b1", "b2", "b3"]
    keys = spark.createDataFrame([("s1",), ("s2",)], "srcId string")
    found = sorted((r.srcId, r.dstId) for r in box_edges(feed, "HAS_ACTUAL_DATA_BOX", keys).collect())
    assert found == [("s1", "b1"), ("s2", "b1")]


def test_sample_tables(spark, data_root):
    folder = f"{data_root}/odd"
    report = event_delivery_report(spark, folder)
    sums = report.groupBy().sum("received", "rejected", "added", "repeated", "conflicting").first()
    assert sums[0] == sum(sums[1:]) and sums[2] == load_events(spark, folder).count()
    nodes, edges = load_agent_and_data_box_nodes(spark, folder), load_data_box_edges(spark, folder)
    assert nodes.columns == ["label", "nodeId"] and nodes.select("label").distinct().count() == 4
    assert edges.columns == ["edgeType", "srcId", "dstId"] and edges.count() == edges.distinct().count() > 0
    assert edges.join(nodes, edges.dstId == nodes.nodeId, "left_anti").count() == 0
