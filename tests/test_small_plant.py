"""Extracts and edge loads of a small made-up plant, with the rows each must give worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from millrace.plans import extracts, quality, static_graph
from tests.helpers import write_plant

OCT, NOV, DEC = dt.date(2025, 10, 1), dt.date(2025, 11, 30), dt.date(2025, 12, 1)
AT = dt.datetime(2025, 9, 1, 8, 30)
NO_TIME = "0000-00-00 00:00:00"
STARTED, ENDED = "2025-10-02 08:00:00", "2025-10-03 08:00:00"

# Columns in the order of the rows below; every other column of a table is null.
ROWS = {
    "salesorder": (
        ["oid", "orderNo", "seqNo", "productNo", "orderQty", "orderDueDate", "createDatetime", "customer"],
        [
            ("i1", "S1", 1, "P1", 5.0, OCT, AT, "C2"),
            ("i1", "S1", 1, "P1", 5.0, OCT, AT, "C2"),
            ("i1", "S1", 1, "P1", 7.0, OCT, AT, "C1"),
            ("i2", "S1", 2, " P2", 1.0, NOV, AT, None),
            ("i3", "S2", 1, "P1", 1.0, DEC, AT, "C3"),
            ("i4", "S3", 1, "P1", 1.0, None, AT, "C3"),
        ],
    ),
    "kanban_produceinstruction": (
        ["WorkOrderNo", "OrderOid", "RequestQuantity", "ActualStartTime", "ActualEndTime", "ScheduleType", "IsMarkAsDelete"],
        [
            ("W1", "i1", 5.0, STARTED, ENDED, 2, "N"),
            ("W1", "i1", 5.0, STARTED, ENDED, 2, "N"),
            ("W2", "i1", 3.0, STARTED, NO_TIME, 2, "N"),
            ("W2", "i2", 3.0, NO_TIME, NO_TIME, 2, "N"),
            ("W3", "i2", 1.0, None, ENDED, 2, "n"),
            ("W4", "i2", 1.0, None, None, 3, "N"),
            ("W5", "i3", 1.0, None, None, 2, "N"),
            ("W6", None, 1.0, None, None, 2, "N"),
        ],
    ),
    "processes": (["processId", "processName", "CreateDatetime"], [(" A", "Cut", AT), ("B", None, AT)]),
    "workcenter": (["workCenterId", "workCenterName", "region"], [("1", "One", "N"), ("2", None, None)]),
    "material": (["PartNo", "PartName", "PartType"], [("P1", "Frame", "m"), ("P2 ", "Bolt", "P"), ("P2 ", "Bolt", "P")]),
    "bom": (
        ["UUID", "ParentUUID", "PartNo"],
        [("u1", None, " P1 "), ("u2", "u1", "P2"), ("u3", "u1", "\tP2"), ("u4", "gone", None)],
    ),
    "production_kanban": (
        ["productionKanbanId", "workOrderId", "workCenterId", "isMarkAsDelete", "quantityPlanned", "ingest_seq"],
        [
            ("k1", "W1", "1", "N", "5", 1),
            ("k1", "W1", "1", "N", "5", 2),
            ("k1", "W2", "1", "N", "5", 3),
            ("k1 ", "W2", "2", "N", "6.50", 4),
            ("k2", "W1 ", "3", "N", "5", 5),
            ("k3", "W1", "1", "Y", "5", 6),
            ("k4", "W5", "1", "N", "5", 7),
        ],
    ),
}


@pytest.fixture(scope="module")
def plant(spark, data_root, tmp_path_factory) -> str:
    return write_plant(spark, f"{data_root}/odd", str(tmp_path_factory.mktemp("plant")), ROWS)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_item_rows_are_distinct_records_due_in_the_window(spark, plant):
    assert found(extracts.extract_sales_order_items(spark, plant)) == [
        ("i1", 1, "P1", 5.0, OCT),
        ("i1", 1, "P1", 7.0, OCT),
        ("i2", 2, " P2", 1.0, NOV),
    ]
    assert found(extracts.item_key_set(spark, plant)) == [("i1",), ("i2",)]


def test_work_order_rows_keep_repeats_and_tell_the_status(spark, plant):
    assert found(extracts.extract_work_order_rows(spark, plant)) == [
        ("W1", "W1", "completed", 5.0),
        ("W1", "W1", "completed", 5.0),
        ("W2", "W2", "in_progress", 3.0),
        ("W2", "W2", "released", 3.0),
    ]
    one_each = [tuple(r) for r in extracts.extract_work_orders(spark, plant).collect()]
    assert one_each == [("W1", "W1", "completed", 5.0), ("W2", "W2", "in_progress", 3.0)]


def test_master_extracts_pass_values_unchanged(spark, plant):
    assert found(extracts.extract_processes(spark, plant)) == [(" A", "Cut", "N", AT, None), ("B", None, "N", AT, None)]
    assert found(extracts.extract_work_centers(spark, plant)) == [("1", "One", "N", None, ""), ("2", None, None, None, "")]
    assert found(extracts.extract_component_part_edges(spark, plant)) == [("u1", "P1"), ("u2", "P2"), ("u3", "\tP2")]


def test_configured_run_counts_its_rows(spark, plant):
    counts = dict(found(extracts.configured_extraction_run(spark, plant)))
    assert counts == {"n_SalesOrder": 2, "n_SalesOrderItem": 3, "n_WorkOrder": 4, "n_Process": 2, "n_WorkCenter": 2}
    assert extracts.empty_output_check(spark, plant).isEmpty()


def test_sql_extract_of_kanbans_with_column_options(spark, plant):
    rows = extracts.extract_production_kanbans(spark, plant)
    assert rows.columns == list(extracts.KANBAN_COLUMNS)
    picked = rows.select("productionKanbanId", "isMarkAsDelete", "quantityPlanned")
    # k1 stays twice: its rows differed in the work order, which is dropped after repeats are
    assert found(picked) == [("k1 ", "N", "6.50"), ("k1", "N", "5"), ("k1", "N", "5")]


def test_column_options_ignore_unknown_names(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    assert found(extracts.shaped(rows, distinct=True, drop=("x",), select=("b", "y", "a"))) == [(3, 2), (None, 1)]
    assert extracts.shaped(rows).count() == 3


def test_order_nodes_and_edges(spark, plant):
    assert found(static_graph.load_sales_order_nodes(spark, plant)) == [
        ("S1", AT.date(), "C1", "S1"),
        ("S2", AT.date(), "C3", "S2"),
    ]
    assert found(static_graph.load_order_item_edges(spark, plant)) == [("S1", "i1"), ("S1", "i2")]
    assert found(static_graph.load_item_part_edges(spark, plant)) == [("i1", "P1"), ("i2", "P2")]
    assert found(static_graph.load_item_work_order_edges(spark, plant)) == [("i1", "W1"), ("i1", "W2"), ("i2", "W2")]


def test_kanban_edges_need_both_ends(spark, plant):
    assert found(static_graph.load_kanban_edges(spark, plant)) == [
        ("BELONGS_TO_WORK_ORDER", "k1", "W1"),
        ("BELONGS_TO_WORK_ORDER", "k1", "W2"),
        ("BELONGS_TO_WORK_ORDER", "k2", "W1"),
        ("BELONGS_TO_WORK_ORDER", "k3", "W1"),
        ("SCHEDULED_AT_WORK_CENTER", "k1", "1"),
        ("SCHEDULED_AT_WORK_CENTER", "k1", "2"),
        ("SCHEDULED_AT_WORK_CENTER", "k3", "1"),
        ("SCHEDULED_AT_WORK_CENTER", "k4", "1"),
    ]


def test_repeated_keys_are_counted_per_label(spark, plant):
    assert found(quality.duplicate_key_audit(spark, plant)) == [
        ("ProductionKanban", "k1", 4),
        ("SalesOrderItem", "i1", 2),
        ("WorkOrder", "W1", 2),
        ("WorkOrder", "W2", 2),
    ]
