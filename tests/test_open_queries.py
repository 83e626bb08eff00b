"""Queries whose result is approximate or partly open, checked against exact computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from millrace.plans import analytics, static_graph
from millrace.plans.events import EventInputs
from millrace.plans.extracts import parts, sales_order_items
from millrace.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_duration_quantiles_are_within_rank_tolerance(spark, folder):
    events = EventInputs(spark, folder)
    seconds = (F.unix_micros("toOccurredAt") - F.unix_micros("fromOccurredAt")) / F.lit(1_000_000.0)
    exact = {}
    for r in events.classified.select("fromType", "toType", seconds.alias("s")).collect():
        exact.setdefault((r.fromType, r.toType), []).append(r.s)
    got = analytics.transition_duration_quantiles(spark, folder).collect()
    assert {(r.fromType, r.toType) for r in got} == set(exact)
    for r in got:
        values = sorted(exact[(r.fromType, r.toType)])
        n = len(values)
        assert r.edges == n
        assert min(values) >= 0
        for q, estimate in ((0.5, r.p50Seconds), (0.9, r.p90Seconds)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            allowed = set(values[max(0, target - 1 - slack): target + slack])
            assert estimate in allowed, (r.fromType, r.toType, q)


def test_active_threads_per_day_within_tolerance(spark, folder):
    events = EventInputs(spark, folder)
    days = events.members.select(F.to_date("occurredAt").alias("day"), "eventId", "threadId")
    exact_threads = {r.day: r.n for r in days.groupBy("day").agg(F.count_distinct("threadId").alias("n")).collect()}
    exact_events = {r.day: r.n for r in days.groupBy("day").agg(F.count_distinct("eventId").alias("n")).collect()}
    got = analytics.active_threads_per_day(spark, folder).collect()
    assert {r.day for r in got} == set(exact_events)
    for r in got:
        assert r.events == exact_events[r.day]
        true = exact_threads[r.day]
        if true < 100:
            assert r.activeThreads == true
        else:
            assert abs(r.activeThreads - true) <= 0.05 * true


def test_unordered_node_values_come_from_the_key_rows(spark, folder):
    nodes = static_graph.load_part_nodes(spark, folder)
    assert nodes.groupBy("partId").count().where("count > 1").isEmpty()
    offered = parts(Sources(spark, folder).material).select(
        F.trim("partId").alias("partId"), F.col("partName").alias("name"), "uom"
    )
    by_key = {}
    for r in offered.collect():
        by_key.setdefault(r.partId.strip(), {"name": set(), "uom": set()})
        if r.name is not None:
            by_key[r.partId.strip()]["name"].add(r.name)
        by_key[r.partId.strip()]["uom"].add(r.uom)
    for r in nodes.collect():
        names = by_key[r.partId]["name"]
        assert (r.name in names) if names else r.name is None
        assert r.uom in by_key[r.partId]["uom"]


def test_sales_order_item_nodes_take_a_supplied_value(spark, folder):
    nodes = static_graph.load_sales_order_item_nodes(spark, folder)
    assert nodes.groupBy("salesOrderItemId").count().where("count > 1").isEmpty()
    items = sales_order_items(Sources(spark, folder).salesorder).collect()
    quantities = {}
    for r in items:
        key = r.salesOrderItemId.strip()
        quantities.setdefault(key, set())
        if r.requiredQuantity is not None:
            quantities[key].add(r.requiredQuantity)
    for r in nodes.collect():
        supplied = quantities[r.salesOrderItemId]
        assert (r.qtyOrdered in supplied) if supplied else r.qtyOrdered is None


def test_segment_wait_quantiles_match_a_brute_force_walk(spark, folder):
    from millrace.plans import reports
    from millrace.plans.events import segment_links, work_order_links

    graph, events = static_graph.StaticInputs(spark, folder), EventInputs(spark, folder)
    design = {}
    for r in graph.edges("HAS_ORDERED_SEGMENT").where("sequence IS NOT NULL").collect():
        design.setdefault(r.srcId, {}).setdefault(r.sequence, set()).add(r.dstId)
    pairs = set()
    for routing, by_seq in design.items():
        seqs = sorted(by_seq)
        for a, b in zip(seqs, seqs[1:]):
            pairs |= {(routing, f, t) for f in by_seq[a] for t in by_seq[b]}
    kind = {r.eventId: (r.eventType, r.occurredAt) for r in events.events.collect()}
    orders = {}
    for r in work_order_links(events.accepted).collect():
        orders.setdefault(r.eventId, set()).add(r.workOrderId)
    outs, ins = {}, {}
    for r in segment_links(events.accepted).collect():
        etype, at = kind[r.eventId]
        for wo in orders.get(r.eventId, ()):
            if etype == reports.CHECK_OUT:
                key = (wo, r.segmentId)
                outs[key] = min(outs.get(key, at), at)
            elif etype == reports.CHECK_IN:
                ins.setdefault((wo, r.segmentId), []).append(at)
    exact = {}
    for (wo, seg), out_at in outs.items():
        for routing, f, t in pairs:
            if f != seg:
                continue
            later = [a for a in ins.get((wo, t), []) if a >= out_at]
            if later:
                exact.setdefault((routing, f, t), []).append((min(later) - out_at).total_seconds() / 3600)
    got = reports.segment_wait_times(spark, folder).collect()
    assert {(r.productionRoutingId, r.fromSegmentId, r.toSegmentId) for r in got} == set(exact)
    for r in got:
        values = sorted(exact[(r.productionRoutingId, r.fromSegmentId, r.toSegmentId)])
        n = len(values)
        assert r.workOrders == n
        assert math.isclose(r.minWaitHours, values[0]) and math.isclose(r.maxWaitHours, values[-1])
        for q, estimate in ((0.5, r.p50WaitHours), (0.9, r.p90WaitHours)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            allowed = values[max(0, target - 1 - slack): target + slack]
            assert any(math.isclose(estimate, v) for v in allowed), (r.productionRoutingId, q)
