"""Properties of the loads and plans on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from millrace.plans import analytics, bom, events, extracts, quality, reports, static_graph
from millrace.plans.events import EventInputs, event_graph_tables, write_event_graph
from millrace.plans.model import NODE_SPECS
from millrace.plans.static_graph import build_graph, load_nodes, read_graph
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_loading_twice_equals_loading_once(spark, odd):
    rows = spark.read.parquet(f"{odd}/routing_segment.parquet")
    spec = NODE_SPECS["ProductSegment"]
    once = load_nodes(None, rows, spec, "ingest_seq")
    twice = load_nodes(once, rows, spec, "ingest_seq")
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_split_node_load_equals_load_together(spark, odd):
    rows = spark.read.parquet(f"{odd}/production_report.parquet")
    cut = rows.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    spec = NODE_SPECS["ProductionReport"]
    together = load_nodes(None, rows, spec, "ingest_seq")
    first = load_nodes(None, rows.where(F.col("ingest_seq") <= cut), spec, "ingest_seq")
    then = load_nodes(first, rows.where(F.col("ingest_seq") > cut), spec, "ingest_seq")
    assert rows_of_spark(together) == rows_of_spark(then)


def test_split_event_load_equals_load_together(spark, odd):
    log = spark.read.parquet(f"{odd}/event_log.parquet")
    cut = log.agg(F.percentile_approx("load_batch", 0.5)).first()[0]
    acc = events.accepted_event_rows(log)
    together = events.event_nodes(None, acc)
    first = events.event_nodes(None, acc.where(F.col("load_batch") <= cut))
    then = events.event_nodes(first, acc.where(F.col("load_batch") > cut))
    assert rows_of_spark(together) == rows_of_spark(then)
    attrs_first = events.event_attributes(None, acc.where(F.col("load_batch") <= cut))
    attrs_then = events.event_attributes(attrs_first, acc.where(F.col("load_batch") > cut))
    assert rows_of_spark(events.event_attributes(None, acc)) == rows_of_spark(attrs_then)


def test_event_job_rerun_changes_nothing(spark, odd):
    root = tempfile.mkdtemp(prefix="event-rerun-")
    first = write_event_graph(spark, odd, os.path.join(root, "one"))
    second = write_event_graph(spark, odd, os.path.join(root, "two"), existing_dir=os.path.join(root, "one"))
    assert rows_of_spark(first) == rows_of_spark(second)
    for name in ("Event", "NEXT", "IN_THREAD", "EventType", "TRIGGERS"):
        kind = "edges" if name in ("NEXT", "IN_THREAD", "TRIGGERS") else "nodes"
        a = spark.read.parquet(os.path.join(root, "one", kind, name))
        b = spark.read.parquet(os.path.join(root, "two", kind, name))
        assert rows_of_spark(a) == rows_of_spark(b), name


def test_static_graph_rerun_changes_nothing(spark, odd):
    root = tempfile.mkdtemp(prefix="graph-rerun-")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    first = build_graph(spark, odd, os.path.join(root, "one"))
    spark.conf.set("spark.sql.shuffle.partitions", "5")  # a rerun may split the work otherwise
    try:
        second = build_graph(spark, odd, os.path.join(root, "two"), existing_dir=os.path.join(root, "one", "graph"))
        build_graph(spark, odd, os.path.join(root, "three"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert rows_of_spark(first) == rows_of_spark(second)
    one, two, three = (read_graph(spark, os.path.join(root, n, "graph")) for n in ("one", "two", "three"))
    for key in one:
        rows = rows_of_spark(one[key])
        assert rows == rows_of_spark(two[key]) == rows_of_spark(three[key]), key


def test_no_edge_dangles(spark, odd):
    inputs = static_graph.StaticInputs(spark, odd)
    for key in ("HAS_BOM", "BELONGS_TO_WORK_ORDER", "ProductionReport-RELATES_TO-ProductionKanban"):
        spec = static_graph.EDGE_SPECS[key]
        src = inputs.nodes(spec.src_label).select(F.col(NODE_SPECS[spec.src_label].key).alias("srcId"))
        dst = inputs.nodes(spec.dst_label).select(F.col(NODE_SPECS[spec.dst_label].key).alias("dstId"))
        edges = inputs.edges(key)
        assert edges.join(src, "srcId", "left_anti").isEmpty()
        assert edges.join(dst, "dstId", "left_anti").isEmpty()


def test_results_survive_repartitioning(spark, odd):
    base = EventInputs(spark, odd)
    shuffled = EventInputs(spark, odd, accepted=base.accepted.repartition(7, "ingest_seq"))
    assert rows_of_spark(base.classified) == rows_of_spark(shuffled.classified)
    assert rows_of_spark(base.chain.select("threadId", "eventId", "position")) == rows_of_spark(
        shuffled.chain.select("threadId", "eventId", "position")
    )


def test_thread_of_n_members_has_n_minus_one_edges(spark, odd):
    ev = EventInputs(spark, odd)
    members = ev.threads.groupBy("threadId").count().agg(F.sum(F.col("count") - 1)).first()[0]
    chain_edges = ev.chain.where(F.col("next_item").isNotNull()).count()
    assert members == chain_edges


PLANNED = {
    "classify_next_edges": events.classify_next_edges,
    "thread_timeline": reports.thread_timeline,
    "process_variants": analytics.process_variants,
    "reported_quantity": reports.reported_quantity,
    "dangling_edge_audit": quality.dangling_edge_audit,
    "invalid_event_rows": quality.invalid_event_rows,
    "extract_work_orders": extracts.extract_work_orders,
    "bom_where_used": bom.bom_where_used,
}


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plans_have_no_cartesian_product_or_python_udf(spark, odd, name):
    plan = PLANNED[name](spark, odd)._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, f"{name} uses {banned}"


def test_filters_and_projections_reach_the_scan(spark, odd):
    df = extracts.extract_sales_orders(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(orderDueDate), GreaterThanOrEqual(orderDueDate" in plan
    assert "ReadSchema: struct<orderNo:string,orderDueDate:date,createDatetime:timestamp_ntz,customer:string>" in plan


def test_event_graph_tables_cover_the_job(spark, odd):
    tables = event_graph_tables(EventInputs(spark, odd))
    assert {name for _, name in tables} == {
        "EventType", "Event", "Thread", "WorkOrder", "ProductSegment", "Agent", "System", "OutsourcedGoodsReceipt",
        "TRIGGERS", "IN_THREAD", "RELATES_TO", "AT_SEGMENT", "PERFORMED_BY", "RECORDED_IN", "PRODUCES", "USES", "NEXT",
    }


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    def run():
        return (
            rows_of_spark(analytics.active_threads_per_day(spark, odd)),
            rows_of_spark(events.load_events(spark, odd)),
            rows_of_spark(reports.unreported_steps(spark, odd)),
        )

    baseline = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert baseline[0] == shifted[0]
    assert baseline[2] == shifted[2]
    assert len(baseline[1]) == len(shifted[1])
