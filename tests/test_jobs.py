"""Job-level behaviour on small source folders made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from millrace.plans import extracts
from millrace.sources import EmptyKeySetError, read_interchange


def write_folder(spark, due_date):
    folder = tempfile.mkdtemp(prefix="sources-")
    spark.createDataFrame(
        [("i1", "O1", 1, "P1", 2.0, due_date, dt.datetime(2025, 9, 1), "C1")],
        "oid string, orderNo string, seqNo int, productNo string, orderQty double, orderDueDate date, "
        "createDatetime timestamp_ntz, customer string",
    ).write.parquet(os.path.join(folder, "salesorder.parquet"))
    spark.createDataFrame(
        [("WO1", "i1", 2.0, "2025-10-02 08:00:00", None, 2, "N")],
        "WorkOrderNo string, OrderOid string, RequestQuantity double, ActualStartTime string, "
        "ActualEndTime string, ScheduleType int, IsMarkAsDelete string",
    ).write.parquet(os.path.join(folder, "kanban_produceinstruction.parquet"))
    spark.createDataFrame(
        [("PR1", "Wash", dt.datetime(2024, 1, 1), None)],
        "processId string, processName string, CreateDatetime timestamp_ntz, UpdateDatetime timestamp_ntz",
    ).write.parquet(os.path.join(folder, "processes.parquet"))
    spark.createDataFrame(
        [("1", "1", "A", "B")], "workCenterId string, workCenterName string, region string, calendarId string"
    ).write.parquet(os.path.join(folder, "workcenter.parquet"))
    return folder


def test_work_order_job_fails_without_item_keys(spark):
    folder = write_folder(spark, dt.date(2027, 1, 1))
    with pytest.raises(EmptyKeySetError):
        extracts.extract_work_orders(spark, folder)


def test_configured_run_writes_csv_and_can_fail_on_empty(spark):
    folder = write_folder(spark, dt.date(2025, 10, 15))
    out = tempfile.mkdtemp(prefix="run-")
    counts = {r.job: r.rows for r in extracts.run_configured_extracts(spark, folder, os.path.join(out, "a")).collect()}
    assert counts == {"n_SalesOrder": 1, "n_SalesOrderItem": 1, "n_WorkOrder": 1, "n_Process": 1, "n_WorkCenter": 1}
    work_orders = read_interchange(spark, os.path.join(out, "a", "n_WorkOrder"), with_order=False).collect()
    assert [tuple(r) for r in work_orders] == [("WO1", "WO1", "in_progress", "2.0")]

    late = write_folder(spark, dt.date(2026, 6, 1))
    with pytest.raises(extracts.EmptyExtractError):
        extracts.run_configured_extracts(spark, late, os.path.join(out, "b"), fail_on_empty=True)
    empty = read_interchange(spark, os.path.join(out, "b", "n_SalesOrderItem"), with_order=False)
    assert empty.columns == ["salesOrderItemId", "seqNo", "partId", "requiredQuantity", "itemRequestedDueDate"]
    assert empty.count() == 0
