"""Traceability and production reports over the loaded graph.

Path queries that sum over every path (order -> item -> work order -> kanban
-> report) are pre-aggregated hop by hop: reports are summed per kanban,
kanbans per work order and item paths counted per (order, work order) before
the hops meet. The totals equal the per-path sum, while no intermediate ever
holds one row per full path, so a work order with thousands of kanbans and
reports cannot multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parse import look_back, to_float, to_instant, utc_date
from millrace.functions.text import strip_ws
from millrace.operators.as_of import as_of_join
from millrace.operators.relational import expand_optional, top_n
from millrace.operators.upsert import upsert_columns
from millrace.plans.events import (
    PRODUCES_RECEIPT,
    USES_RECEIPT,
    EventInputs,
    receipt_links,
    segment_links,
    thread_chain,
    work_order_links,
)
from millrace.plans.static_graph import StaticInputs, typed_value
from millrace.sources.storage import materialize

# Look-back of the unreported-steps check.
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DEFAULT_LOOK_BACK_DAYS = 7
DEFAULT_STEP_LIMIT = 50

# Accuracy of the approximate wait quantiles (relative rank error about 1/accuracy).
WAIT_QUANTILE_ACCURACY = 10_000

# Event types that open and close a work order's cycle, and close one step.
CHECK_IN = "OperationCheckIn"
CHECK_OUT = "OperationCheckOut"
COMPLETED = "CompleteWorkOrder"


def _edge(graph: StaticInputs, key: str, src: str, dst: str) -> DataFrame:
    return graph.edges(key).select(F.col("srcId").alias(src), F.col("dstId").alias(dst))


def kanban_reports(graph: StaticInputs) -> DataFrame:
    """``reportId, kanbanId, reportTime, qty``: every report of a kanban."""
    relates = _edge(graph, "ProductionReport-RELATES_TO-ProductionKanban", "reportId", "kanbanId")
    made = graph.nodes("ProductionReport").select(F.col("productionReportId").alias("reportId"), "reportTime", "qty")
    return relates.join(made, "reportId", "left").select("reportId", "kanbanId", "reportTime", "qty")


def report_quantity_per_kanban(graph: StaticInputs) -> DataFrame:
    """``kanbanId, qty, reports``: reported quantity and report count per kanban."""
    relates = _edge(graph, "ProductionReport-RELATES_TO-ProductionKanban", "reportId", "kanbanId")
    qty = graph.nodes("ProductionReport").select(F.col("productionReportId").alias("reportId"), "qty")
    return relates.join(qty, "reportId", "left").groupBy("kanbanId").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("reports")
    )


def reported_quantity_by_order(graph: StaticInputs, order_no: str | None = None) -> DataFrame:
    """Reported quantity per (orderNo, workOrderNo) over all paths; 0 without reports."""
    has_item = _edge(graph, "HAS_ITEM", "salesOrderId", "itemId")
    creates = _edge(graph, "CREATES_WORK_ORDER", "itemId", "workOrderId")
    belongs = _edge(graph, "BELONGS_TO_WORK_ORDER", "kanbanId", "workOrderId")
    orders = graph.nodes("SalesOrder").select("salesOrderId", "orderNo")
    if order_no is not None:
        orders = orders.where(F.col("orderNo") == order_no)
        has_item = has_item.join(orders.select("salesOrderId"), "salesOrderId", "left_semi")
    per_wo = (
        belongs.join(report_quantity_per_kanban(graph), "kanbanId", "left")
        .groupBy("workOrderId")
        .agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("woQty"))
    )
    paths = has_item.join(creates, "itemId").groupBy("salesOrderId", "workOrderId").agg(F.count(F.lit(1)).alias("paths"))
    wo_no = graph.nodes("WorkOrder").select("workOrderId", "workOrderNo")
    return (
        paths.join(per_wo, "workOrderId")
        .join(orders, "salesOrderId")
        .join(wo_no, "workOrderId", "left")
        .groupBy("orderNo", "workOrderNo")
        .agg(F.sum(F.col("paths") * F.col("woQty")).alias("reportedQty"))
    )


def unreported_kanban_steps(
    graph: StaticInputs,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOK_BACK_DAYS,
    limit: int = DEFAULT_STEP_LIMIT,
) -> DataFrame:
    """Kanban steps without a report at or after ``as_of - days``, first ``limit`` by step.

    Every step gives at least one row and rows sort by step first, so only the first
    ``limit`` steps are joined to their work orders and segments.
    """
    since = look_back(F.lit(as_of).cast("timestamp"), days)
    steps = graph.nodes("ProductionKanban").select(F.col("productionKanbanId").alias("stepId"))
    relates = _edge(graph, "ProductionReport-RELATES_TO-ProductionKanban", "reportId", "stepId")
    recent = graph.nodes("ProductionReport").where(F.col("reportTime") >= since).select(
        F.col("productionReportId").alias("reportId")
    )
    reported = relates.join(recent, "reportId", "left_semi").select("stepId")
    unreported = top_n(steps.join(reported, "stepId", "left_anti"), limit, ["stepId"])
    rows = expand_optional(unreported, graph.edges("BELONGS_TO_WORK_ORDER"), "stepId", "workOrderId").join(
        graph.nodes("WorkOrder").select("workOrderId", "workOrderNo"), "workOrderId", "left"
    )
    rows = expand_optional(rows, graph.edges("EXECUTES_PRODUCT_SEGMENT"), "stepId", "segmentId").join(
        graph.nodes("ProductSegment").select("segmentId", F.col("sequence").alias("seq")), "segmentId", "left"
    )
    return top_n(rows.select("stepId", "workOrderNo", "seq"), limit, ["stepId", "workOrderNo", "seq"])


def work_center_quantities(graph: StaticInputs) -> DataFrame:
    """Reported quantity per work center over all time, largest first."""
    scheduled = _edge(graph, "SCHEDULED_AT_WORK_CENTER", "kanbanId", "workCenterId")
    per_kanban = report_quantity_per_kanban(graph)
    return (
        scheduled.join(per_kanban, "kanbanId")
        .groupBy("workCenterId")
        .agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty7d"))
        .orderBy(F.col("qty7d").desc())
    )


def rolling_center_output(scheduled: DataFrame, reports: DataFrame, days: int = 7) -> DataFrame:
    """Reported quantity per work center and UTC day, with the sum of the last ``days`` days.

    ``scheduled`` holds ``kanbanId, workCenterId`` and ``reports`` ``kanbanId, reportTime, qty``, one row a report
    and kanban. A day's sum is added to the days that look back on it, so each day with output in
    its window has a row. Reports without a time are left out.
    """
    daily = reports.where(F.col("reportTime").isNotNull()).groupBy("kanbanId", utc_date("reportTime").alias("day"))
    daily = daily.agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty")).join(scheduled, "kanbanId")
    daily = materialize(daily.groupBy("workCenterId", "day").agg(F.sum("qty").alias("qty")), job="daily-output")
    last = daily.agg(F.max("day")).first()[0]
    seen = daily.select("workCenterId", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"), "day", "qty")
    seen = seen.select("workCenterId", F.date_add("day", F.col("later")).alias("day"), "later", "qty")
    return seen.where(F.col("day") <= F.lit(last)).groupBy("workCenterId", "day").agg(
        F.sum(F.when(F.col("later") == 0, F.col("qty")).otherwise(0.0)).alias("qty"), F.sum("qty").alias(f"qty{days}d")
    )


def planned_quantities(production_kanban: DataFrame) -> DataFrame:
    """The plans of each kanban, ``kanbanId, plannedSince, plannedQuantity``, with their order in the feed.

    A feed row makes two plans: the planned quantity from the expected start on, the completed one from the expected end on.
    """
    plans = F.array(
        *[
            F.struct(to_instant(strip_ws(since)).alias("plannedSince"), to_float(quantity).alias("plannedQuantity"), F.lit(i).alias("second"))
            for i, (since, quantity) in enumerate((("expectStartDatetime", "quantityPlanned"), ("expectEndDatetime", "quantityCompleted")))
        ]
    )
    rows = production_kanban.select(strip_ws("productionKanbanId").alias("kanbanId"), "ingest_seq", F.inline(plans))
    return rows.where(F.col("plannedSince").isNotNull() & F.col("plannedQuantity").isNotNull())


def reports_with_plans(reports: DataFrame, plans: DataFrame) -> DataFrame:
    """Each report and kanban with the plan that held for the kanban when the report was made."""
    plans = plans.withColumn("at", F.col("plannedSince"))
    found = as_of_join(reports.withColumn("at", F.col("reportTime")), plans, "kanbanId", "at", ["ingest_seq", "second"])
    return found.select(
        F.col("reportId").alias("productionReportId"),
        F.col("kanbanId").alias("productionKanbanId"),
        "reportTime",
        "qty",
        "plannedQuantity",
        "plannedSince",
    )


def timeline(events: EventInputs, thread_id: str | None = None) -> DataFrame:
    """Each thread's members in time order with 1-based positions."""
    if thread_id is None:
        chain = events.chain
    else:
        members = events.members.where(F.col("threadId") == thread_id)
        chain = thread_chain(events.events, events.threads, members)
    return chain.select("threadId", "eventId", "eventType", "occurredAt", "position")


def context_of_events(events: EventInputs, event_id: str | None = None) -> DataFrame:
    """Per event, every combination of its agent, system, work order, segment and receipts.

    One aggregate collects an event's distinct links; an event has only its resends, so they are few.
    """
    accepted = events.accepted
    if event_id is not None:
        accepted = accepted.where(F.col("eventId") == event_id)
    links = {
        "agentId": F.col("agentId"),
        "systemName": F.col("sourceSystem"),
        "workOrderId": F.col("workOrderId"),
        "segmentId": F.col("productSegmentId"),
        "producedReceiptId": F.when(F.col("eventType") == PRODUCES_RECEIPT, F.col("docId")),
        "usedReceiptId": F.when(F.col("eventType") == USES_RECEIPT, F.col("docId")),
    }
    found = accepted.groupBy("eventId").agg(
        *[F.collect_set(F.nullif(value, F.lit(""))).alias(name) for name, value in links.items()]
    )
    for name in links:
        found = found.withColumn(name, F.explode_outer(name))
    return found


def next_expected(events: EventInputs, thread_id: str | None = None) -> DataFrame:
    """Per thread: the latest event's type, the types it may trigger, and what followed it."""
    members = events.members
    if thread_id is not None:
        members = members.where(F.col("threadId") == thread_id)
    last = members.groupBy("threadId").agg(
        F.max_by(F.struct("eventId", "eventType"), F.struct("occurredAt", "eventId")).alias("_last")
    ).select("threadId", F.col("_last.eventId").alias("lastEventId"), F.col("_last.eventType").alias("current"))
    expected = events.triggers.groupBy(F.col("fromType").alias("current")).agg(
        F.array_sort(F.collect_set("toType")).alias("expectedNext")
    )
    followers = events.next_typed.select(F.col("fromEventId").alias("lastEventId"), F.col("toType").alias("actualNext"))
    return (
        last.join(F.broadcast(expected), "current")
        .join(followers, "lastEventId", "left")
        .select("threadId", "lastEventId", "current", "expectedNext", "actualNext")
        .distinct()
    )


def cycle_times(events: EventInputs) -> DataFrame:
    """Per linked work order: events, first check-in, completion and hours between."""
    linked = work_order_links(events.accepted).join(events.events.select("eventId", "eventType", "occurredAt"), "eventId")
    agg = linked.groupBy("workOrderId").agg(
        F.count_distinct("eventId").alias("events"),
        F.min(F.when(F.col("eventType") == CHECK_IN, F.col("occurredAt"))).alias("firstCheckIn"),
        F.min(F.when(F.col("eventType") == COMPLETED, F.col("occurredAt"))).alias("completedAt"),
    )
    hours = (F.unix_micros("completedAt") - F.unix_micros("firstCheckIn")) / F.lit(3_600_000_000.0)
    return agg.withColumn("cycleHours", hours)


def receipt_lead_times(events: EventInputs) -> DataFrame:
    """Per receipt document: producing and using events, earliest times and hours between."""
    links = receipt_links(events.accepted).join(events.events.select("eventId", "occurredAt"), "eventId")
    produces = F.col("relation") == "PRODUCES"
    uses = F.col("relation") == "USES"
    agg = links.groupBy("docId").agg(
        F.count_distinct(F.when(produces, F.col("eventId"))).alias("producers"),
        F.count_distinct(F.when(uses, F.col("eventId"))).alias("users"),
        F.min(F.when(produces, F.col("occurredAt"))).alias("producedAt"),
        F.min(F.when(uses, F.col("occurredAt"))).alias("usedAt"),
    )
    hours = (F.unix_micros("usedAt") - F.unix_micros("producedAt")) / F.lit(3_600_000_000.0)
    return agg.withColumn("leadHours", hours)


def kanban_variance(graph: StaticInputs) -> DataFrame:
    """Per kanban: latest planned and completed quantity against the reported quantity.

    The kanban feed resends kanbans with new quantities; the last supplied
    value wins per column (blank keeps, junk clears), as for every upsert.
    Reports reach a kanban through RELATES_TO. ``overReported`` flags steps
    whose reports add up to more than the plan.
    """
    feed = graph.src.production_kanban.withColumn("productionKanbanId", strip_ws("productionKanbanId")).where(
        F.col("productionKanbanId") != ""
    )
    values = {
        "workOrderId": typed_value(strip_ws("workOrderId"), "string"),
        "quantityPlanned": typed_value(F.col("quantityPlanned"), "double"),
        "quantityCompleted": typed_value(F.col("quantityCompleted"), "double"),
    }
    latest = upsert_columns(None, feed, "productionKanbanId", values, "ingest_seq").withColumnRenamed(
        "productionKanbanId", "kanbanId"
    )
    reported = report_quantity_per_kanban(graph)
    return latest.join(reported, "kanbanId", "left").select(
        "kanbanId",
        "workOrderId",
        "quantityPlanned",
        "quantityCompleted",
        F.coalesce(F.col("qty"), F.lit(0.0)).alias("reportedQty"),
        F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports"),
        (F.coalesce(F.col("qty"), F.lit(0.0)) > F.col("quantityPlanned")).alias("overReported"),
    )


def genealogy(graph: StaticInputs, events: EventInputs, work_order_id: str | None = None) -> DataFrame:
    """Per work order: its orders and items, kanban steps, reports and events, as counts and bounds.

    Everything is an aggregate per work order, so the rework order that holds
    a large share of all events is counted, never gathered into a list.
    """
    orders = graph.nodes("WorkOrder").select("workOrderId", "workOrderNo")
    if work_order_id is not None:
        orders = orders.where(F.col("workOrderId") == work_order_id)
    creates = _edge(graph, "CREATES_WORK_ORDER", "itemId", "workOrderId")
    has_item = _edge(graph, "HAS_ITEM", "salesOrderId", "itemId")
    items = creates.join(has_item, "itemId", "left").groupBy("workOrderId").agg(
        F.count_distinct("itemId").alias("items"),
        F.count_distinct("salesOrderId").alias("salesOrders"),
        F.min("salesOrderId").alias("firstSalesOrderId"),
    )
    belongs = _edge(graph, "BELONGS_TO_WORK_ORDER", "kanbanId", "workOrderId")
    steps = belongs.join(report_quantity_per_kanban(graph), "kanbanId", "left").groupBy("workOrderId").agg(
        F.count(F.lit(1)).alias("kanbans"),
        F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("reportedQty"),
    )
    linked = work_order_links(events.accepted).join(events.events.select("eventId", "occurredAt"), "eventId")
    traced = linked.groupBy("workOrderId").agg(
        F.count_distinct("eventId").alias("events"),
        F.min("occurredAt").alias("firstEventAt"),
        F.max("occurredAt").alias("lastEventAt"),
    )
    return (
        orders.join(items, "workOrderId", "left")
        .join(steps, "workOrderId", "left")
        .join(traced, "workOrderId", "left")
        .select(
            "workOrderId",
            "workOrderNo",
            F.coalesce("salesOrders", F.lit(0)).cast("bigint").alias("salesOrders"),
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            "firstSalesOrderId",
            F.coalesce("kanbans", F.lit(0)).cast("bigint").alias("kanbans"),
            F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
            F.coalesce("reportedQty", F.lit(0.0)).alias("reportedQty"),
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            "firstEventAt",
            "lastEventAt",
        )
    )


def rework(events: EventInputs) -> DataFrame:
    """Work-order segments checked in again after they were first checked out.

    Per (work order, segment) linked to the same events: the first check-out
    time, and how many check-in events come after it; each is a rework loop.
    Only aggregates, so the rework order that holds a large share of all
    events is reduced in many tasks.
    """
    typed = events.events.select("eventId", "eventType", "occurredAt")
    steps = (
        work_order_links(events.accepted)
        .join(segment_links(events.accepted), "eventId")
        .join(typed, "eventId")
    )
    first_out = steps.where(F.col("eventType") == CHECK_OUT).groupBy("workOrderId", "segmentId").agg(
        F.min("occurredAt").alias("firstCheckOut")
    )
    return (
        steps.where(F.col("eventType") == CHECK_IN)
        .join(first_out, ["workOrderId", "segmentId"])
        .where(F.col("occurredAt") > F.col("firstCheckOut"))
        .groupBy("workOrderId", "segmentId", "firstCheckOut")
        .agg(F.count_distinct("eventId").alias("loops"), F.max("occurredAt").alias("lastCheckIn"))
    )


def next_segments(graph: StaticInputs) -> DataFrame:
    """Per routing: each ordered segment and the segments at the routing's next sequence.

    Segments sharing a sequence number are all successors of the previous
    sequence. The window runs over one routing's design rows, which are master
    data, so no partition grows with the event volume.
    """
    ordered = _ordered_segments(graph).where(F.col("sequence").isNotNull())
    steps = ordered.select("productionRoutingId", "sequence").distinct()
    following = steps.withColumn(
        "nextSequence", F.lead("sequence").over(Window.partitionBy("productionRoutingId").orderBy("sequence"))
    ).where(F.col("nextSequence").isNotNull())
    to = ordered.select(
        "productionRoutingId", F.col("sequence").alias("nextSequence"), F.col("segmentId").alias("toSegmentId")
    )
    return (
        ordered.join(following, ["productionRoutingId", "sequence"])
        .join(to, ["productionRoutingId", "nextSequence"])
        .select("productionRoutingId", F.col("segmentId").alias("fromSegmentId"), "toSegmentId")
        .distinct()
    )


def segment_waits(graph: StaticInputs, events: EventInputs, accuracy: int = WAIT_QUANTILE_ACCURACY) -> DataFrame:
    """Per routing step pair: hours from a segment's check-out to the next segment's check-in.

    For each work order, the wait runs from its first check-out at a segment
    to its first check-in at the routing's next segment that is not earlier.
    Check-outs and check-ins are reduced to one row per (work order, segment,
    time) before they meet, and the first check-out is one row per (work
    order, segment), so the rework order that holds a large share of all
    events never multiplies rows. Quantiles are ``percentile_approx``, which
    merges partial sketches instead of sorting a group in one task.
    """
    typed = events.events.select("eventId", "eventType", "occurredAt")
    steps = (
        work_order_links(events.accepted)
        .join(segment_links(events.accepted), "eventId")
        .join(typed, "eventId")
        .where(F.col("eventType").isin(CHECK_IN, CHECK_OUT))
    )
    first_out = steps.where(F.col("eventType") == CHECK_OUT).groupBy("workOrderId", "segmentId").agg(
        F.min("occurredAt").alias("checkOutAt")
    )
    check_ins = (
        steps.where(F.col("eventType") == CHECK_IN)
        .select("workOrderId", F.col("segmentId").alias("toSegmentId"), F.col("occurredAt").alias("checkInAt"))
        .distinct()
    )
    pairs = next_segments(graph)
    left = first_out.withColumnRenamed("segmentId", "fromSegmentId").join(pairs, "fromSegmentId")
    waits = (
        left.join(check_ins, ["workOrderId", "toSegmentId"])
        .where(F.col("checkInAt") >= F.col("checkOutAt"))
        .groupBy("productionRoutingId", "fromSegmentId", "toSegmentId", "workOrderId", "checkOutAt")
        .agg(F.min("checkInAt").alias("checkInAt"))
    )
    hours = (F.unix_micros("checkInAt") - F.unix_micros("checkOutAt")) / F.lit(3_600_000_000.0)
    return (
        waits.withColumn("waitHours", hours)
        .groupBy("productionRoutingId", "fromSegmentId", "toSegmentId")
        .agg(
            F.count(F.lit(1)).alias("workOrders"),
            F.min("waitHours").alias("minWaitHours"),
            F.percentile_approx("waitHours", 0.5, accuracy).alias("p50WaitHours"),
            F.percentile_approx("waitHours", 0.9, accuracy).alias("p90WaitHours"),
            F.max("waitHours").alias("maxWaitHours"),
        )
    )


def _ordered_segments(graph: StaticInputs) -> DataFrame:
    """Routing-to-segment design edges with their sequence numbers."""
    edges = graph.edges("HAS_ORDERED_SEGMENT")
    return edges.select(F.col("srcId").alias("productionRoutingId"), F.col("dstId").alias("segmentId"), "sequence")


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def reported_quantity(spark: SparkSession, folder: str, order_no: str | None = None) -> DataFrame:
    return reported_quantity_by_order(StaticInputs(spark, folder), order_no)


def unreported_steps(spark: SparkSession, folder: str) -> DataFrame:
    return unreported_kanban_steps(StaticInputs(spark, folder))


def work_center_output(spark: SparkSession, folder: str) -> DataFrame:
    return work_center_quantities(StaticInputs(spark, folder))


def thread_timeline(spark: SparkSession, folder: str, thread_id: str | None = None) -> DataFrame:
    return timeline(EventInputs(spark, folder), thread_id)


def event_context(spark: SparkSession, folder: str, event_id: str | None = None) -> DataFrame:
    return context_of_events(EventInputs(spark, folder), event_id)


def expected_next(spark: SparkSession, folder: str, thread_id: str | None = None) -> DataFrame:
    return next_expected(EventInputs(spark, folder), thread_id)


def work_order_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    return cycle_times(EventInputs(spark, folder))


def outsourced_receipt_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return receipt_lead_times(EventInputs(spark, folder))


def kanban_quantity_variance(spark: SparkSession, folder: str) -> DataFrame:
    return kanban_variance(StaticInputs(spark, folder))


def work_order_genealogy(spark: SparkSession, folder: str, work_order_id: str | None = None) -> DataFrame:
    graph = StaticInputs(spark, folder)
    return genealogy(graph, graph.events, work_order_id)


def rework_loops(spark: SparkSession, folder: str) -> DataFrame:
    return rework(EventInputs(spark, folder))


def segment_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    return segment_waits(StaticInputs(spark, folder), EventInputs(spark, folder))


def work_center_rolling_output(spark: SparkSession, folder: str) -> DataFrame:
    graph = StaticInputs(spark, folder)
    return rolling_center_output(_edge(graph, "SCHEDULED_AT_WORK_CENTER", "kanbanId", "workCenterId"), kanban_reports(graph))


def report_plan_in_force(spark: SparkSession, folder: str) -> DataFrame:
    graph = StaticInputs(spark, folder)
    return reports_with_plans(kanban_reports(graph), planned_quantities(graph.src.production_kanban))
