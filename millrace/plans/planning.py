"""Capacity, yield, value streams and material needs, for production planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parse import to_instant, utc_date
from millrace.functions.text import non_empty, strip_ws
from millrace.operators.upsert import Supplied, upsert_columns
from millrace.plans.bom import explosion
from millrace.plans.events import EventInputs
from millrace.plans.master_feeds import box_edges
from millrace.plans.reports import cycle_times
from millrace.plans.static_graph import StaticInputs, typed_value
from millrace.plans.tracing import line_progress
from millrace.sources.storage import materialize
from millrace.sources.tables import read_source

DAY = 86_400


def _last_values(feed: DataFrame, key: str, values: dict[str, Supplied]) -> DataFrame:
    """One row per stripped, non-empty key of a feed, with the last supplied value of each column."""
    keyed = feed.withColumn(key, strip_ws(key)).where(non_empty(key))
    return upsert_columns(None, keyed, key, values, "ingest_seq")


def _numbers(names: tuple[str, ...]) -> dict[str, Supplied]:
    return {name: typed_value(F.col(name), "double") for name in names}


def _edge(graph: StaticInputs, key: str, src: str, dst: str) -> DataFrame:
    return graph.edges(key).select(F.col("srcId").alias(src), F.col("dstId").alias(dst))


def _local_seconds(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as seconds on a clock without time zones; NULL for any other text."""
    plain = strip_ws(text)
    return F.when(plain.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.unix_seconds(to_instant(plain)))


def daily_load(feed: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Per work center and day: planned kanbans, their hours, and the most that run at once.

    ``feed`` holds kanban rows, ``scheduled`` the pairs ``productionKanbanId, workCenterId``.
    Starts and ends are first added up per second, so the window that finds the peak sees at
    most one row for each second of a day, however many kanbans a center has.
    """
    columns = ("expectStartDatetime", "expectEndDatetime", "isMarkAsDelete")
    latest = _last_values(feed, "productionKanbanId", {c: Supplied(F.col(c), F.col(c).isNotNull()) for c in columns})
    spans = latest.where(F.coalesce(F.col("isMarkAsDelete") != "Y", F.lit(True))).select(
        "productionKanbanId",
        _local_seconds(F.col("expectStartDatetime")).alias("start"),
        _local_seconds(F.col("expectEndDatetime")).alias("end"),
    )
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    per_day = spans.where("start < end").join(scheduled, "productionKanbanId").withColumn("n", F.explode(days))
    begin, stop = F.greatest("start", F.col("n") * DAY), F.least("end", (F.col("n") + 1) * DAY)
    changes = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change"), (stop - begin).alias("seconds")),
        F.struct(stop.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("seconds")),
    )
    moments = (
        per_day.select("workCenterId", "n", F.inline(changes))
        .groupBy("workCenterId", "n", "at")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"), F.sum("seconds").alias("seconds"))
    )
    running = F.sum("change").over(Window.partitionBy("workCenterId", "n").orderBy("at"))
    return (
        moments.withColumn("running", running)
        .groupBy("workCenterId", F.date_from_unix_date(F.col("n").cast("int")).alias("day"))
        .agg(
            F.sum("begun").alias("kanbans"),
            (F.sum("seconds") / F.lit(3600.0)).alias("plannedHours"),
            F.max("running").alias("peak"),
        )
    )


def yield_by_process(feed: DataFrame, for_segment: DataFrame, realizes: DataFrame) -> DataFrame:
    """Completed and scrapped quantity per process and month, and the share completed.

    ``for_segment`` holds ``productionReportId, segmentId`` and ``realizes`` ``segmentId, processId``.
    A report counts once for a process, however many of its segments lead there.
    """
    values = _numbers(("quantityCompleted", "quantityScrapped"))
    values["actualEndTime"] = typed_value(F.col("actualEndTime"), "instant")
    reports = _last_values(feed, "productionReportId", values)
    belongs = for_segment.join(realizes, "segmentId").select("productionReportId", "processId").distinct()
    month = F.trunc(utc_date("actualEndTime"), "month").alias("month")
    sums = belongs.join(reports, "productionReportId").groupBy("processId", month).agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("quantityCompleted"), F.lit(0.0)).alias("completed"),
        F.coalesce(F.sum("quantityScrapped"), F.lit(0.0)).alias("scrapped"),
    )
    return sums.withColumn("yieldRate", F.try_divide("completed", F.col("completed") + F.col("scrapped")))


def value_streams(
    ordered: DataFrame, realizes: DataFrame, process_boxes: DataFrame, segment_boxes: DataFrame
) -> DataFrame:
    """Per routing, its segments' designed times beside their measured cycle time, in minutes.

    ``ordered`` holds ``productionRoutingId, segmentId`` and ``realizes`` ``segmentId, processId``.
    The boxes are one row per owner and data box: ``processId, processDataBoxId`` with
    ``cycleTime, WaitingTime, changeOverTime``, and ``segmentId, actualDataBoxId, cycleTime``.
    A segment's times are means over its boxes; a routing adds up those of its segments.
    """
    designed = realizes.join(process_boxes, "processId").drop("processId").distinct()
    planned = designed.groupBy("segmentId").agg(
        F.avg("cycleTime").alias("plannedCycle"),
        F.avg("WaitingTime").alias("plannedWaiting"),
        F.avg("changeOverTime").alias("plannedChangeOver"),
    )
    actual = segment_boxes.groupBy("segmentId").agg(F.avg("cycleTime").alias("actualCycle"))
    times = ("plannedCycle", "plannedWaiting", "plannedChangeOver", "actualCycle")
    return (
        ordered.join(planned, "segmentId", "left")
        .join(actual, "segmentId", "left")
        .groupBy("productionRoutingId")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.count("actualCycle").alias("measured"),
            *[F.sum(c).alias(c) for c in times],
        )
    )


def requirements(salesorder: DataFrame, needs: DataFrame, progress: DataFrame) -> DataFrame:
    """Quantity of every part that the open order lines need, per week in which they are due.

    A line is open until all its work orders are complete, overdue or not, and so is one without
    work orders; ``progress`` holds ``oid, done`` of those that have some. An open line counts
    with its whole quantity. Lines without a due date make up the NULL week. A repeated line
    counts as last created; lines without an id can't repeat one another and all count. ``needs`` holds the least and greatest quantity of each part in one
    unit of an assembly, as :func:`explosion` gives them. ``ordered`` is the
    quantity sold as such; the two requirements include it. ``complete`` is false where an ordered
    or a BOM quantity is unknown and so not in the sums; a sum of unknown quantities alone is NULL.
    """
    newest = F.max_by(
        F.struct(strip_ws("productNo").alias("partId"), "orderQty", "orderDueDate"),
        F.struct("createDatetime", "orderDueDate", "orderQty", "productNo"),
    )
    single = F.when(non_empty(strip_ws("oid")), F.lit(0)).otherwise(F.monotonically_increasing_id())
    lines = salesorder.select("*", single.alias("single")).withColumn("oid", strip_ws("oid"))
    lines = lines.groupBy("oid", "single").agg(newest.alias("line"))
    still_open = lines.join(progress.where("done"), "oid", "left_anti").select("line.*").where(non_empty("partId"))
    demand = (
        still_open.groupBy("partId", F.trunc("orderDueDate", "week").alias("dueWeek"))
        .agg(
            F.coalesce(F.sum("orderQty"), F.lit(0.0)).alias("ordered"),
            F.min(F.col("orderQty").isNotNull()).alias("known"),
        )
    )
    direct = demand.select(
        "partId", "dueWeek", "ordered", F.col("ordered").alias("least"), F.col("ordered").alias("most"), "known"
    )
    below = demand.withColumnRenamed("partId", "assemblyPartId").join(needs, "assemblyPartId").select(
        "partId",
        "dueWeek",
        F.lit(0.0).alias("ordered"),
        (F.col("ordered") * F.col("leastQuantity")).alias("least"),
        (F.col("ordered") * F.col("mostQuantity")).alias("most"),
        (F.col("known") & F.col("complete")).alias("known"),
    )
    return direct.unionByName(below).groupBy("partId", "dueWeek").agg(
        F.sum("ordered").alias("ordered"),
        F.sum("least").alias("leastRequired"),
        F.sum("most").alias("mostRequired"),
        F.min("known").alias("complete"),
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def work_center_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    graph = StaticInputs(spark, folder)
    scheduled = _edge(graph, "SCHEDULED_AT_WORK_CENTER", "productionKanbanId", "workCenterId")
    return daily_load(graph.src.production_kanban, scheduled)


def process_yield(spark: SparkSession, folder: str) -> DataFrame:
    graph = StaticInputs(spark, folder)
    for_segment = _edge(graph, "FOR_PRODUCT_SEGMENT", "productionReportId", "segmentId")
    return yield_by_process(graph.src.production_report, for_segment, _edge(graph, "REALIZES", "segmentId", "processId"))


def value_stream_map(spark: SparkSession, folder: str) -> DataFrame:
    # Node keys and boxes are written first: in one plan with the rest, single tasks would hold the memory of all steps.
    graph = StaticInputs(spark, folder).store_keys("ProductSegment", "Process", "ProductionRouting")

    def boxes(table: str, edge_type: str, owner: str, label: str, box: str, times: tuple[str, ...]) -> DataFrame:
        feed = read_source(spark, folder, table)
        owners = graph.keys(label).withColumnRenamed("nodeId", "srcId")
        edges = box_edges(feed, edge_type, owners).select(F.col("srcId").alias(owner), F.col("dstId").alias(box))
        values = materialize(_last_values(feed, box, _numbers(times)), spark, "box-values")
        return materialize(edges.join(values, box), spark, "boxes")

    process_boxes = boxes(
        "process_data_box", "HAS_PROCESS_DATA_BOX", "processId", "Process", "processDataBoxId",
        ("cycleTime", "WaitingTime", "changeOverTime"),
    )
    segment_boxes = boxes(
        "actual_data_box", "HAS_ACTUAL_DATA_BOX", "segmentId", "ProductSegment", "actualDataBoxId",
        ("cycleTime",),
    )
    ordered = _edge(graph, "HAS_ORDERED_SEGMENT", "productionRoutingId", "segmentId")
    return value_streams(ordered, _edge(graph, "REALIZES", "segmentId", "processId"), process_boxes, segment_boxes)


def material_requirements(spark: SparkSession, folder: str) -> DataFrame:
    graph = StaticInputs(spark, folder)
    completions = cycle_times(EventInputs(spark, folder)).select("workOrderId", "completedAt")
    progress = line_progress(graph.src.kanban_produceinstruction, completions)
    return requirements(graph.src.salesorder, materialize(explosion(graph), spark, "bom-needs"), progress)
