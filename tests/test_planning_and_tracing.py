"""Planning and tracing reports: made-up rows worked out by hand, and sample tables walked in plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from millrace.plans import bom, planning, tracing
from millrace.plans.static_graph import StaticInputs
from millrace.sources.tables import Sources

DAY1, DAY2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
LINE = "oid string, orderNo string, productNo string, orderQty double, orderDueDate date, createDatetime timestamp, customer string"
WORK = "WorkOrderNo string, OrderOid string, ScheduleType int, IsMarkAsDelete string"


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_daily_load_splits_nights_and_finds_the_peak(spark):
    rows = [
        ("a", "2026-01-01 22:00:00", "2026-01-02 02:00:00", None, 1),
        ("b", "2026-01-01 20:00:00", "2026-01-01 22:00:00", "N", 2),
        (" c", " 2026-01-01 21:00:00", "2026-01-01 23:00:00", "N", 3),
        ("d", "2026-01-01 21:00:00", "2026-01-01 23:00:00", "N", 4),
        ("d", None, None, "Y", 5),
        ("e", "2026-01-01 21:00:00", "2026-01-01 21:00:00", "N", 6),
        ("f", "2026-02-30 21:00:00", "2026-03-01 21:00:00", "N", 7),
        ("g", "2026-01-01T21:00:00", "2026-03-01 21:00:00", "N", 8),
    ]
    feed = spark.createDataFrame(
        rows, "productionKanbanId string, expectStartDatetime string, expectEndDatetime string, isMarkAsDelete string, ingest_seq long"
    )
    pairs = [(k, "1") for k in "abcdefg"] + [("b", "2")]
    scheduled = spark.createDataFrame(pairs, "productionKanbanId string, workCenterId string")
    assert found(planning.daily_load(feed, scheduled)) == [("1", DAY1, 3, 6.0, 2), ("1", DAY2, 1, 2.0, 1), ("2", DAY1, 1, 2.0, 1)]


def test_daily_hours_add_up_to_the_kanbans_lengths(spark, data_root):
    folder = f"{data_root}/odd"
    load = planning.work_center_daily_load(spark, folder)
    graph = StaticInputs(spark, folder)
    last = {}
    for r in sorted(graph.src.production_kanban.collect(), key=lambda r: r.ingest_seq):
        kept = last.setdefault(r.productionKanbanId.strip(), {})
        names = ("expectStartDatetime", "expectEndDatetime", "isMarkAsDelete")
        kept.update({c: r[c] for c in names if r[c] is not None})
    expected = {}
    for edge in graph.edges("SCHEDULED_AT_WORK_CENTER").collect():
        kanban = last[edge.srcId]
        try:
            start, end = (
                dt.datetime.strptime(kanban[c].strip(), "%Y-%m-%d %H:%M:%S") for c in ("expectStartDatetime", "expectEndDatetime")
            )
        except (KeyError, ValueError):
            continue
        if start < end and kanban.get("isMarkAsDelete") != "Y":
            expected[edge.dstId] = expected.get(edge.dstId, 0) + (end - start).total_seconds() / 3600
    sums = {r[0]: r[1] for r in load.groupBy("workCenterId").sum("plannedHours").collect()}
    assert sums == pytest.approx(expected) and load.where("peak < 1 OR peak > kanbans").isEmpty()


def test_yield_counts_a_report_once_per_process(spark):
    rows = [
        ("r1", "8", "2", "2026-01-31T23:30:00Z", 1),
        ("r1", "", None, "junk", 2),
        ("r2", "n/a", "0", None, 3),
        ("r3", "1", "1", "2026-02-01T01:00:00+08:00", 4),
    ]
    feed = spark.createDataFrame(
        rows, "productionReportId string, quantityCompleted string, quantityScrapped string, actualEndTime string, ingest_seq long"
    )
    segments = spark.createDataFrame([("r1", "s1"), ("r1", "s2"), ("r2", "s1"), ("r3", "s3")], "productionReportId string, segmentId string")
    realizes = spark.createDataFrame([("s1", "A"), ("s2", "A"), ("s3", "A"), ("s3", "B")], "segmentId string, processId string")
    assert found(planning.yield_by_process(feed, segments, realizes)) == [
        ("A", None, 1, 0.0, 0.0, None),
        ("A", DAY1, 2, 9.0, 3.0, 0.75),
        ("B", DAY1, 1, 1.0, 1.0, 0.5),
    ]


def test_value_stream_adds_up_the_segments_means(spark):
    ordered = spark.createDataFrame([("R", "s1"), ("R", "s2"), ("Q", "s3")], "productionRoutingId string, segmentId string")
    realizes = spark.createDataFrame([("s1", "A"), ("s2", "A"), ("s1", "B")], "segmentId string, processId string")
    designed = spark.createDataFrame(
        [("A", "x", 10.0, 1.0, None), ("B", "x", 10.0, 1.0, None), ("B", "y", 20.0, None, None)],
        "processId string, processDataBoxId string, cycleTime double, WaitingTime double, changeOverTime double",
    )
    measured = spark.createDataFrame(
        [("s1", "m", 4.0), ("s1", "n", 6.0), ("s2", "o", None)], "segmentId string, actualDataBoxId string, cycleTime double"
    )
    assert found(planning.value_streams(ordered, realizes, designed, measured)) == [
        ("Q", 1, 0, None, None, None, None),
        ("R", 2, 1, 25.0, 2.0, None, 5.0),
    ]


def test_value_stream_map_joins_written_steps(spark, data_root):
    read = planning.value_stream_map(spark, f"{data_root}/odd").inputFiles()
    assert read and not [path for path in read if "event_log" in path or "data_box" in path]


def test_requirements_explode_open_lines_by_week(spark):
    at, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    thursday, sunday = dt.date(2026, 3, 5), dt.date(2026, 3, 8)
    lines = [
        ("1", "S", " A", 9.0, thursday, at, None),
        ("1", "S", "A", 2.0, thursday, later, None),
        ("2", "S", "B", 1.0, sunday, at, None),
        ("3", "S", "A", 5.0, dt.date(2026, 2, 28), at, None),
        ("4", "S", "B", None, None, at, None),
        (" 5", "S", "A", 7.0, thursday, at, None),
        ("6", "S", "B", 4.0, dt.date(2026, 2, 28), at, None),
        # two lines without an id are two lines
        (None, "S", "D", 1.0, thursday, at, None),
        (None, "S", "D", 2.0, thursday, later, None),
    ]
    # Line 5 is complete before it is due; of line 3's two work orders one is, of line 6's only one it is not.
    work = [("W1", "5", 2, "N"), ("W1", "3", 2, "N"), ("W2", "3", 2, "N"), ("W2", "6", 2, "N")]
    completions = spark.createDataFrame([("W1", at), ("W2", None)], "workOrderId string, completedAt timestamp")
    progress = tracing.line_progress(spark.createDataFrame(work, WORK), completions)
    needs = spark.createDataFrame(
        [("A", "B", 3.0, 4.0, True), ("A", "C", None, None, False)],
        "assemblyPartId string, partId string, leastQuantity double, mostQuantity double, complete boolean",
    )
    overdue, week = dt.date(2026, 2, 23), dt.date(2026, 3, 2)
    assert found(planning.requirements(spark.createDataFrame(lines, LINE), needs, progress)) == [
        ("A", overdue, 5.0, 5.0, 5.0, True),
        ("A", week, 2.0, 2.0, 2.0, True),
        ("B", None, 0.0, 0.0, 0.0, False),
        ("B", overdue, 4.0, 19.0, 24.0, True),
        ("B", week, 1.0, 7.0, 9.0, True),
        ("C", overdue, 0.0, None, None, False),
        ("C", week, 0.0, None, None, False),
        ("D", week, 3.0, 3.0, 3.0, True),
    ]


def test_lines_are_on_time_late_open_or_unplanned(spark):
    at = dt.datetime(2026, 1, 1)
    lines = [(o, "S", "P", 1.0, DAY1, at, "C") for o in ("1", " 2", "3", "4")] + [("5", "S", "P", 1.0, None, at, "C")]
    work = [("W1", "1", 2, "N"), ("W1", "2", 2, "N"), ("W2", "2 ", 2, "N"), ("W3", "3", 2, "N"), ("W1", "3", 2, "N"), ("W1", "4", 2, "Y")]
    done = [("W1", dt.datetime(2026, 1, 1, 23, 59)), ("W2", dt.datetime(2026, 1, 2)), ("W3", None)]
    completions = spark.createDataFrame(done, "workOrderId string, completedAt timestamp")
    result = tracing.deliveries_on_time(spark.createDataFrame(lines, LINE), spark.createDataFrame(work, WORK), completions)
    assert found(result) == [("C", DAY1, 4, 1, 1, 1, 1)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recall_impact_equals_a_plain_walk(spark, data_root, name):
    folder = f"{data_root}/{name}"
    src, hit_by = Sources(spark, folder), {}
    for r in bom.bom_where_used(spark, folder).collect():
        hit_by.setdefault(r.partId, set()).add(r.assemblyPartId)
    orders, lines = {}, {}
    for r in src.kanban_produceinstruction.where("ScheduleType = 2 AND IsMarkAsDelete = 'N'").collect():
        orders.setdefault((r.OrderOid or "").strip(), set()).add(r.WorkOrderNo.strip())
    for r in src.salesorder.collect():
        lines.setdefault((r.productNo or "").strip(), []).append(r)
    lines.pop("", None)
    expected = []
    for part in {r.partId for r in StaticInputs(spark, folder).nodes("Part").select("partId").collect()}:
        above = hit_by.get(part, set()) - {part}
        hit = [r for product in above | {part} for r in lines.get(product, [])]
        if hit:
            ids = [{(r[c] or "").strip() for r in hit} - {""} for c in ("oid", "orderNo", "customer")]
            work = set().union(*(orders.get(oid, set()) for oid in ids[0])) - {""}
            expected.append((part, len(above), *map(len, ids), len(work)))
    assert found(tracing.part_recall_impact(spark, folder)) == sorted(expected, key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lots_lead_to_their_orders(spark, data_root, name):
    from millrace.plans import events

    folder = f"{data_root}/{name}"
    src, served, numbers, customers = Sources(spark, folder), {}, {}, {}
    for r in src.salesorder.collect():
        numbers.setdefault(r.oid.strip(), set()).add(r.orderNo.strip())
        customers.setdefault(r.orderNo.strip(), set()).add(r.customer)
    for r in src.kanban_produceinstruction.where("ScheduleType = 2 AND IsMarkAsDelete = 'N'").collect():
        served.setdefault(r.WorkOrderNo.strip(), set()).update(numbers.get((r.OrderOid or "").strip(), set()) - {""})
    times = {r.eventId: r.occurredAt for r in events.load_events(spark, folder).collect()}
    work = {}
    for r in events.link_event_work_orders(spark, folder).collect():
        work.setdefault(r.eventId, set()).add(r.workOrderId)
    seen = {}
    for r in events.merge_event_attrs(spark, folder).collect():
        lot = r.attrs.get("lotId")
        if lot is None or not lot.strip():
            continue
        for order in work.get(r.eventId, {None}):
            for number in served.get(order) or {None}:
                key = (lot, order, number)
                seen[key] = min(seen.get(key, times[r.eventId]), times[r.eventId])
    expected = [(*k, min((c for c in customers.get(k[2], ()) if c is not None), default=None), at) for k, at in seen.items()]
    assert found(tracing.lot_trace(spark, folder)) == sorted(expected, key=str)
