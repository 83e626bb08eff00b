"""Hand-built edge cases for the scalar functions, operators and jobs.

Every input here is made up for the test: a few rows per case, in arrival
order, with the odd values the feeds are known to carry.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from millrace.functions import decode, lifecycle_status, strip_ws, to_float, to_instant, to_integer, to_unsigned
from millrace.functions.codes import PART_TYPE_NAMES
from millrace.operators import Supplied, insert_if_absent, merge_maps, upsert_columns
from millrace.plans import events as ev
from millrace.plans import extracts as X
from millrace.plans import quality
from millrace.sources import key_set, union_key_sets

UTC = dt.timezone.utc


def values(df, col=None):
    rows = df.collect()
    return [r[col] if col else tuple(r) for r in rows]


def test_strip_removes_unicode_white_space_but_trim_keeps_tabs(spark):
    df = spark.createDataFrame([(" 　a b\t ",), ("\tx",), (None,)], "s string")
    out = values(df.select(strip_ws("s").alias("s"), F.trim("s").alias("t")))
    assert out == [("a b", "　a b\t"), ("x", "\tx"), (None, None)]


def test_instant_parsing_accepts_iso_forms_only(spark):
    texts = [
        "2025-07-16T04:34:59Z",
        "2025-07-16 04:34:59",
        "2025-12-22T22:40:48+08:00",
        "2025-08-06T01:17:00.380Z",
        "20251120T120628Z",
        "2025-13-45T25:61:00Z",
        "2025-02-30T01:00:00Z",
        "N/A",
        "",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = values(df.select(to_instant("s").alias("t")), "t")
    assert got[0] == dt.datetime(2025, 7, 16, 4, 34, 59)
    assert got[1] == dt.datetime(2025, 7, 16, 4, 34, 59)
    assert got[2] == dt.datetime(2025, 12, 22, 14, 40, 48)
    assert got[3] == dt.datetime(2025, 8, 6, 1, 17, 0, 380000)
    assert got[4:] == [None] * 5


def test_numbers_are_strict(spark):
    texts = ["1", " 20.0 ", "-3.7", "1e3", "x", "n/a", "1O", "12,5", "1.5d", "0x1p3", "Infinity", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = values(df.select(to_float("s").alias("f"), to_integer("s").alias("i")))
    assert out[:4] == [(1.0, 1), (20.0, 20), (-3.7, -3), (1000.0, 1000)]
    assert out[4:] == [(None, None)] * 8


def test_unsigned_line_numbers(spark):
    df = spark.createDataFrame([(s,) for s in ["10", "10A", " 20", "0x1", "A1", "", None]], "s string")
    assert values(df.select(to_unsigned("s").alias("n")), "n") == [10, 10, 20, 0, 0, 0, None]


def test_part_type_decoding(spark):
    df = spark.createDataFrame([(s,) for s in [" p ", "", "q", "make", "Other", None, " m "]], "s string")
    assert values(df.select(decode("s", PART_TYPE_NAMES).alias("t")), "t") == ["Buy", None, "q", "make", "Other", None, "Make"]


def test_lifecycle_status(spark):
    zero = "0000-00-00 00:00:00"
    rows = [(zero, "2025-01-01 00:00:00"), ("2025-01-01 00:00:00", None), ("2025-01-01 00:00:00", "2025-01-02 00:00:00"), (None, "x")]
    df = spark.createDataFrame(rows, "s string, e string")
    assert values(df.select(lifecycle_status("s", "e").alias("st")), "st") == ["released", "in_progress", "completed", "released"]


def test_key_set_strips_deduplicates_and_keeps_text(spark):
    df = spark.createDataFrame([(" 001",), ("001",), ("",), (None,), ("NA",), ("na",)], "salesOrderItemId string")
    assert sorted(values(key_set(df, "SALESORDERITEMID", "k"), "k")) == ["001", "NA", "na"]


def test_union_key_sets_is_named_after_first_input(spark):
    a = spark.createDataFrame([("x",), (" y",)], "oid string")
    b = spark.createDataFrame([("y",), ("z",), ("",)], "OrderOid string")
    out = union_key_sets([(a, "oid"), (b, "OrderOid")])
    assert out.columns == ["oid"]
    assert sorted(values(out, "oid")) == ["x", "y", "z"]


def test_sales_order_window_is_half_open(spark):
    rows = [
        ("a", "O1", 1, "P", 1.0, dt.date(2025, 10, 1), dt.datetime(2025, 9, 1), "C2"),
        ("b", "O1", 2, "P", 1.0, dt.date(2026, 12, 1), dt.datetime(2025, 8, 1), "C1"),
    ]
    so = spark.createDataFrame(rows, "oid string, orderNo string, seqNo int, productNo string, orderQty double, orderDueDate date, createDatetime timestamp, customer string")
    out = X.sales_orders(so).collect()
    assert len(out) == 1
    assert out[0]["orderDate"] == dt.datetime(2025, 9, 1) and out[0]["customerId"] == "C2"


def test_work_order_under_two_items(spark):
    so = spark.createDataFrame(
        [("i1", dt.date(2025, 10, 5)), ("i2", dt.date(2025, 10, 6))], "oid string, orderDueDate date"
    ).selectExpr("oid", "'O' as orderNo", "1 as seqNo", "'P' as productNo", "1.0 as orderQty", "orderDueDate", "timestamp'2025-01-01' as createDatetime", "'C' as customer")
    ins = spark.createDataFrame(
        [("W1", "i1", 5.0, None, None, 2, "N"), ("W1", "i2", 5.0, None, None, 2, "N"), ("W2", "i1", 1.0, None, None, 2, "n")],
        "WorkOrderNo string, OrderOid string, RequestQuantity double, ActualStartTime string, ActualEndTime string, ScheduleType int, IsMarkAsDelete string",
    )
    keys = X.item_keys(X.sales_order_items(so))
    assert X.work_order_rows(ins, keys).count() == 2
    assert values(X.work_orders(ins, keys), "workOrderNo") == ["W1"]


def test_boms_with_missing_parents_collapse_to_one_null_row(spark):
    bom = spark.createDataFrame(
        [("U1", None, " P1 "), ("U2", "U1", "P2"), ("U3", "GONE", "P3"), ("U4", "GONE2", "P4")],
        "UUID string, ParentUUID string, PartNo string",
    )
    assert sorted(values(X.boms(bom)), key=str) == sorted([("U1", "P1"), (None, None)], key=str)


def test_upsert_last_supplied_value_per_column(spark):
    rows = spark.createDataFrame(
        [("k", "a", "1", 1), ("k", None, "", 2), ("j", "a", "1", 1), ("j", "", "x", 2)],
        "key string, s string, n string, ord long",
    )
    values_ = {
        "s": Supplied(F.col("s"), F.col("s").isNotNull()),
        "n": Supplied(to_float("n"), F.col("n").isNotNull() & (F.col("n") != "")),
    }
    out = {r["key"]: (r["s"], r["n"]) for r in upsert_columns(None, rows, "key", values_, "ord").collect()}
    assert out == {"k": ("a", 1.0), "j": ("", None)}


def test_upsert_merges_into_existing_without_clearing(spark):
    existing = spark.createDataFrame([("k", "old", 5.0), ("m", "keep", 1.0)], "key string, s string, n double")
    rows = spark.createDataFrame([("k", None, "7", 1)], "key string, s string, n string, ord long")
    values_ = {
        "s": Supplied(F.col("s"), F.col("s").isNotNull()),
        "n": Supplied(to_float("n"), F.col("n").isNotNull() & (F.col("n") != "")),
    }
    out = {r["key"]: (r["s"], r["n"]) for r in upsert_columns(existing, rows, "key", values_, "ord").collect()}
    assert out == {"k": ("old", 7.0), "m": ("keep", 1.0)}


def test_first_row_wins_even_with_null(spark):
    rows = spark.createDataFrame([("r", "s", None, 1), ("r", "s", "5", 2)], "a string, b string, seq string, ord long")
    out = values(insert_if_absent(None, rows, ["a", "b"], ["seq"], "ord"))
    assert out == [("r", "s", None)]


def test_map_merge_last_value_per_key_and_null_removes(spark):
    rows = spark.createDataFrame(
        [("e", {"a": "1", "b": "2"}, 1), ("e", {"a": "3", "b": None}, 2)], "id string, m map<string,string>, ord long"
    )
    assert values(merge_maps(None, rows, "id", "m", "ord"), "m") == [{"a": "3"}]


EVENT_COLUMNS = (
    "eventId string, eventType string, occurredAt string, threadId string, salesOrderId string, workOrderId string, "
    "productSegmentId string, agentId string, agentRole string, sourceSystem string, docId string, attrs string, "
    "load_batch int, ingest_seq long"
)


def event_log(spark, rows):
    """Made-up event rows: (eventId, type, time, thread, workOrder, segment, agent, role, system, docId, attrs)."""
    full = [
        (e, t, at, th, None, wo, seg, ag, role, sysname, doc, attrs, 0, i)
        for i, (e, t, at, th, wo, seg, ag, role, sysname, doc, attrs) in enumerate(rows)
    ]
    return spark.createDataFrame(full, EVENT_COLUMNS)


def test_repeated_event_id_keeps_first_type_and_joins_both_threads(spark):
    log = event_log(
        spark,
        [
            ("E1", "OperationCheckIn", "2025-01-01T00:00:00Z", "T1", None, None, None, None, None, None, None),
            ("E1", "OperationCheckOut", "2025-01-01T01:00:00Z", "T2", None, None, None, None, None, None, None),
        ],
    )
    acc = ev.accepted_event_rows(log)
    events = values(ev.event_nodes(None, acc))
    assert events == [("E1", "OperationCheckIn", dt.datetime(2025, 1, 1), "T1")]
    assert sorted(values(ev.thread_links(acc), "threadId")) == ["T1", "T2"]


def test_ties_order_by_event_id_as_text_across_offsets(spark):
    log = event_log(
        spark,
        [
            ("E2", "A", "2025-01-01T08:00:00+08:00", "T", None, None, None, None, None, None, None),
            ("E10", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, None),
            ("E5", "A", "2025-01-02T00:00:00Z", "S", None, None, None, None, None, None, None),
        ],
    )
    acc = ev.accepted_event_rows(log)
    edges = values(ev.next_edges_with_types(ev.event_nodes(None, acc), ev.thread_links(acc)).select("fromEventId", "toEventId"))
    assert edges == [("E10", "E2")]


def test_late_event_replaces_an_edge_with_two(spark):
    base = [
        ("E1", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, None),
        ("E3", "A", "2025-01-01T02:00:00Z", "T", None, None, None, None, None, None, None),
    ]
    late = [("E2", "A", "2025-01-01T01:00:00Z", "T", None, None, None, None, None, None, None)]

    def edges(rows):
        acc = ev.accepted_event_rows(event_log(spark, rows))
        return sorted(values(ev.next_edges_with_types(ev.event_nodes(None, acc), ev.thread_links(acc)).select("fromEventId", "toEventId")))

    assert edges(base) == [("E1", "E3")]
    assert edges(base + late) == [("E1", "E2"), ("E2", "E3")]


def test_thread_of_n_members_gives_n_minus_one_edges_across_buckets(spark):
    rows = [
        (f"E{i}", "A", (dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=37 * i)).isoformat().replace("+00:00", "Z"), "T", None, None, None, None, None, None, None)
        for i in range(50)
    ]
    acc = ev.accepted_event_rows(event_log(spark, rows))
    chain = ev.thread_chain(ev.event_nodes(None, acc), ev.thread_links(acc))
    assert chain.where("next_item is not null").count() == 49
    assert sorted(values(chain, "position")) == list(range(1, 51))
    pairs = {(r["eventId"], r["next_item"]) for r in chain.collect() if r["next_item"]}
    assert pairs == {(f"E{i}", f"E{i + 1}") for i in range(49)}


def test_receipts_use_the_rows_own_type(spark):
    log = event_log(
        spark,
        [
            ("E1", "OperationCheckIn", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, "D1", None),
            ("E2", "GenerateOutsourcedGoodsReceipt", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, "D2", None),
            ("E3", "receiveoutsourcedtowarehouse", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, "D3", None),
        ],
    )
    assert values(ev.receipt_links(ev.accepted_event_rows(log))) == [("E2", "PRODUCES", "D2")]


def test_attributes_merge_and_skip_malformed(spark):
    log = event_log(
        spark,
        [
            ("E1", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, '{"a":1,"b":2}'),
            ("E1", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, '{"a":3,"b":null}'),
            ("E1", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, "{lotId: L1}"),
            ("E1", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, "[1,2]"),
            ("E1", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, '{"c":9,}'),
            ("E2", "A", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, '{"a":1} junk'),
        ],
    )
    assert values(ev.event_attributes(None, ev.accepted_event_rows(log))) == [("E1", {"a": "3"})]


def test_agents_keep_first_role(spark):
    log = event_log(
        spark,
        [
            ("E1", "A", "2025-01-01T00:00:00Z", "T", None, None, "U1", "", None, None, None),
            ("E2", "A", "2025-01-01T00:00:00Z", "T", None, None, " U1", "Operator", None, None, None),
        ],
    )
    assert sorted(values(ev.agent_links(ev.accepted_event_rows(log)))) == [("E1", "U1", ""), ("E2", "U1", "")]


def test_guard_violation_and_trigger_cause(spark):
    log = event_log(
        spark,
        [
            ("E1", "OperationCheckOut", "2025-01-01T00:00:00Z", "T", None, None, None, None, None, None, '{"isFinalSegment":false}'),
            ("E2", "ReceiveProductionToWarehouse", "2025-01-01T01:00:00Z", "T", None, None, None, None, None, None, None),
            ("E3", "OperationCheckOut", "2025-01-01T02:00:00Z", "T", None, None, None, None, None, None, '{"isFinalSegment":true}'),
            ("E4", "ReceiveProductionToWarehouse", "2025-01-01T03:00:00Z", "T", None, None, None, None, None, None, None),
            ("E5", "OperationCheckOut", "2025-01-01T04:00:00Z", "T", None, None, None, None, None, None, '{"other":1}'),
            ("E6", "ReceiveProductionToWarehouse", "2025-01-01T05:00:00Z", "T", None, None, None, None, None, None, None),
        ],
    )
    types = spark.createDataFrame(
        [("OperationCheckOut", None, None, 0), ("ReceiveProductionToWarehouse", None, None, 1)],
        "eventType string, eventType_zh_tw string, description string, ingest_seq long",
    )
    triggers_rows = spark.createDataFrame(
        [("OperationCheckOut", "ReceiveProductionToWarehouse", " isFinalSegment = true", None, None, 0)],
        "fromType string, toType string, guard string, guard_zh string, notes string, ingest_seq long",
    )
    acc = ev.accepted_event_rows(log)
    t = ev.event_type_nodes(None, types)
    g = ev.trigger_edges(None, triggers_rows, t)
    classified = ev.classify(ev.next_edges_with_types(ev.event_nodes(None, acc), ev.thread_links(acc)), g)
    assert sorted(values(classified.select("cause"), "cause")) == ["triggers"] * 3 + ["unspecified"] * 2
    breaches = quality.guard_breaches(SimpleNamespace(triggers=g, classified=classified, attributes=ev.event_attributes(None, acc)))
    assert sorted(values(breaches), key=str) == [("E1", "E2", " isFinalSegment = true", "false"), ("E5", "E6", " isFinalSegment = true", None)]


def test_trigger_last_row_overwrites_guard_with_empty(spark):
    types = spark.createDataFrame([("A", None, None, 0), ("B", None, None, 1)], "eventType string, eventType_zh_tw string, description string, ingest_seq long")
    rows = spark.createDataFrame(
        [("A", "B", "k=v", "zh", "n", 0), ("A", "B", None, None, None, 1), ("A", "Z", None, None, None, 2)],
        "fromType string, toType string, guard string, guard_zh string, notes string, ingest_seq long",
    )
    out = values(ev.trigger_edges(None, rows, ev.event_type_nodes(None, types)))
    assert out == [("A", "B", "", "", "")]
