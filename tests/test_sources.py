"""Interchange CSV round trips and parameterised SQL extracts, on rows made up for the test."""

from __future__ import annotations

import tempfile

import pytest

from millrace.sources import key_set, read_interchange, sql_extract, write_interchange
from millrace.sources.keys import EmptyKeySetError, MissingColumnError, find_column, require_non_empty


def test_csv_round_trip_keeps_json_cjk_and_spaces(spark):
    rows = [
        ("E1", '{"note":"換線後首件","qty":3}', "  padded  ", ""),
        ("E2", 'say "hi"', "多行\n文字", None),
    ]
    df = spark.createDataFrame(rows, "id string, attrs string, text string, blank string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    assert write_interchange(df, path) == 2
    back = read_interchange(spark, path)
    assert back.columns == ["id", "attrs", "text", "blank", "_ord"]
    got = {r["id"]: (r["attrs"], r["text"], r["blank"]) for r in back.collect()}
    assert got == {
        "E1": ('{"note":"換線後首件","qty":3}', "  padded  ", None),
        "E2": ('say "hi"', "多行\n文字", None),
    }


def test_empty_extract_keeps_its_header(spark):
    df = spark.createDataFrame([], "workOrderId string, workOrderNo string")
    path = tempfile.mkdtemp(prefix="csv-") + "/empty"
    assert write_interchange(df, path) == 0
    back = read_interchange(spark, path, with_order=False)
    assert back.columns == ["workOrderId", "workOrderNo"]
    assert back.count() == 0


def test_row_order_is_captured(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "n int, v string").coalesce(1)
    path = tempfile.mkdtemp(prefix="csv-") + "/ordered"
    write_interchange(df, path)
    ordered = [r["n"] for r in read_interchange(spark, path).orderBy("_ord").collect()]
    assert ordered == [str(i) for i in range(50)]


def test_sql_extract_with_parameters_and_key_set(spark):
    instructions = spark.createDataFrame(
        [("W1", "i1", 2), ("W2", "i2", 2), ("W3", "i1", 1)], "WorkOrderNo string, OrderOid string, ScheduleType int"
    )
    items = spark.createDataFrame([(" i1 ",), ("i1",), ("",)], "salesOrderItemId string")
    out = sql_extract(
        spark,
        "SELECT WorkOrderNo FROM instructions JOIN ids_cte ON OrderOid = ids_cte.salesOrderItemId "
        "WHERE ScheduleType = :schedule",
        params={"schedule": 2},
        tables={"instructions": instructions},
        key_sets={"ids_cte": key_set(items, "salesOrderItemId")},
    )
    assert [r[0] for r in out.collect()] == ["W1"]


def test_key_column_lookup_and_empty_key_set(spark):
    df = spark.createDataFrame([("x",)], "SalesOrderItemID string")
    assert find_column(df, "salesOrderItemId") == "SalesOrderItemID"
    with pytest.raises(MissingColumnError):
        find_column(df, "other")
    with pytest.raises(EmptyKeySetError):
        require_non_empty(key_set(spark.createDataFrame([("",)], "k string"), "k"))
