"""Each query against its DuckDB reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from millrace.plans import analytics, events, extracts, quality, reports, static_graph
from millrace.plans.sql import reference_sql
from tests.helpers import diff, duckdb_rows, rows_of_spark

QUERIES = {
    "union_key_sets": extracts.union_key_sets_of_lines_and_instructions,
    "load_product_segment_nodes": static_graph.load_product_segment_nodes,
    "load_production_routing_nodes": static_graph.load_production_routing_nodes,
    "load_process_nodes": static_graph.load_process_nodes,
    "load_work_center_nodes": static_graph.load_work_center_nodes,
    "load_production_report_nodes": static_graph.load_production_report_nodes,
    "load_key_only_nodes": static_graph.load_key_only_nodes,
    "load_routing_segment_edges": static_graph.load_routing_segment_edges,
    "load_segment_process_edges": static_graph.load_segment_process_edges,
    "load_part_routing_edges": static_graph.load_part_routing_edges,
    "load_report_edges": static_graph.load_report_edges,
    "load_event_types": events.load_event_types,
    "load_triggers": events.load_triggers,
    "load_events": events.load_events,
    "event_load_row_count": events.event_load_row_count,
    "link_event_threads": events.link_event_threads,
    "link_event_work_orders": events.link_event_work_orders,
    "link_event_segments": events.link_event_segments,
    "link_event_agents": events.link_event_agents,
    "link_event_systems": events.link_event_systems,
    "link_outsourced_receipts": events.link_outsourced_receipts,
    "merge_event_attrs": events.merge_event_attrs,
    "build_next_edges": events.build_next_edges,
    "classify_next_edges": events.classify_next_edges,
    "transition_conformance_counts": events.transition_conformance_counts,
    "thread_timeline": reports.thread_timeline,
    "expected_next": reports.expected_next,
    "work_order_cycle_times": reports.work_order_cycle_times,
    "outsourced_receipt_lead_times": reports.outsourced_receipt_lead_times,
    "unlinked_events": quality.unlinked_events,
    "missing_successors": quality.missing_successors,
    "guard_violations": quality.guard_violations,
    "time_regressions": quality.time_regressions,
    "invalid_event_rows": quality.invalid_event_rows,
    "event_context": reports.event_context,
    "process_variants": analytics.process_variants,
    "rework_loops": reports.rework_loops,
}

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = QUERIES[name](spark, path)
    cols, expected = duckdb_rows(path, SQL[name])
    assert df.columns == cols
    actual = rows_of_spark(df)
    assert actual == expected, diff(actual, expected)
