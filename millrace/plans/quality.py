"""Data-quality checks: each returns its violating rows as a DataFrame.

The checks audit the incoming rows and the loaded graph: keys that break a
uniqueness constraint, components and events missing links, traces that
leave the designed process or break a guard, times running backwards in
arrival order, malformed raw event rows, and edges dropped for a missing
endpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import is_instant_text, json_object_to_map
from millrace.functions.text import is_padded, non_empty, strip_ws
from millrace.operators.chains import ordered_chain
from millrace.operators.relational import union_all
from millrace.operators.similar import close_pairs
from millrace.plans import extracts as X
from millrace.plans.events import EventInputs
from millrace.plans.model import EDGE_SPECS, STATIC_EDGE_TYPES
from millrace.plans.static_graph import StaticInputs
from millrace.sources.tables import Sources

# Rows of the arrival-order chain per bucket; bounds the rows one task sorts for a hot thread.
ARRIVAL_BUCKET_ROWS = 1_000_000


def duplicate_keys(keyed: dict[str, DataFrame]) -> DataFrame:
    """``label, keyValue, occurrences`` for stripped keys found in more than one row.

    ``keyed`` maps a label to a one-column DataFrame of its incoming key values.
    """
    parts = [
        df.select(F.lit(label).alias("label"), strip_ws(F.col(df.columns[0])).alias("keyValue"))
        for label, df in keyed.items()
    ]
    return (
        union_all(parts)
        .where(non_empty("keyValue"))
        .groupBy("label", "keyValue")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def incoming_keys(src: Sources) -> dict[str, DataFrame]:
    """The key values each constrained label receives, repeats included."""
    items = X.sales_order_items(src.salesorder)
    return {
        "Part": X.parts(src.material).select("partId"),
        "SalesOrderItem": items.select("salesOrderItemId"),
        "WorkOrder": X.work_order_rows(src.kanban_produceinstruction, X.item_keys(items)).select("workOrderNo"),
        "BOMComponent": src.bom.select("UUID"),
        "ProductSegment": src.routing_segment.select("productSegmentId"),
        "ProductionKanban": src.production_kanban.select("productionKanbanId"),
        "ProductionReport": src.production_report.select("productionReportId"),
        "Event": src.event_log.select("eventId"),
        "Process": src.processes.select("processId"),
        "WorkCenter": src.workcenter.select("workCenterId"),
    }


def components_missing_links(graph: StaticInputs) -> DataFrame:
    """Components without an incoming BOM edge or an outgoing part edge."""
    comps = graph.nodes("BOMComponent").select("bomComponentId")
    with_bom = graph.edges("INCLUDES_COMPONENT").select(F.col("dstId").alias("bomComponentId")).distinct()
    with_part = graph.edges("CONSUMES_CHILD_PART").select(F.col("srcId").alias("bomComponentId")).distinct()
    flagged = (
        comps.join(with_bom.withColumn("_b", F.lit(True)), "bomComponentId", "left")
        .join(with_part.withColumn("_p", F.lit(True)), "bomComponentId", "left")
        .select(
            "bomComponentId",
            F.col("_b").isNull().alias("missingBom"),
            F.col("_p").isNull().alias("missingPart"),
        )
    )
    return flagged.where(F.col("missingBom") | F.col("missingPart"))


def events_missing_links(events: EventInputs) -> DataFrame:
    """``eventId, missing`` for each required link an event lacks in all its rows."""
    required = {"thread": "threadId", "workOrder": "workOrderId", "segment": "productSegmentId"}
    linked = events.accepted.groupBy("eventId").agg(
        *[F.bool_or(non_empty(column)).alias(name) for name, column in required.items()]
    )
    missing = F.array_compact(F.array(*[F.when(~F.col(name), F.lit(name)) for name in required]))
    return linked.select("eventId", F.explode(missing).alias("missing"))


def events_missing_successors(events: EventInputs) -> DataFrame:
    """Events whose type triggers a next step that never came or came as another type."""
    allowed = events.triggers.groupBy(F.col("fromType").alias("eventType")).agg(F.collect_set("toType").alias("_allowed"))
    actual = events.next_typed.groupBy(F.col("fromEventId").alias("eventId")).agg(
        F.array_sort(F.collect_set("toType")).alias("_actual")
    )
    return (
        events.events.select("eventId", "eventType")
        .join(allowed, "eventType")
        .join(actual, "eventId", "left")
        .withColumn("actualNextTypes", F.coalesce("_actual", F.array().cast("array<string>")))
        .where(~F.arrays_overlap("actualNextTypes", "_allowed"))
        .select("eventId", "eventType", "actualNextTypes")
    )


def guard_breaches(events: EventInputs) -> DataFrame:
    """NEXT edges along a guarded transition whose earlier event fails the guard."""
    guarded = events.triggers.where(F.col("guard") != "").select(
        "fromType",
        "toType",
        "guard",
        strip_ws(F.substring_index(F.col("guard"), "=", 1)).alias("_key"),
        strip_ws(F.expr("substring(guard, instr(guard, '=') + 1)")).alias("_value"),
    )
    edges = events.classified.join(F.broadcast(guarded), ["fromType", "toType"])
    attrs = events.attributes.select(F.col("eventId").alias("fromEventId"), "attrs")
    checked = edges.join(attrs, "fromEventId", "left").withColumn(
        "actual", F.when(F.col("attrs").isNotNull(), F.try_element_at(F.col("attrs"), F.col("_key")))
    )
    return checked.where(F.col("actual").isNull() | (F.col("actual") != F.col("_value"))).select(
        "fromEventId", "toEventId", "guard", "actual"
    )


def arrival_regressions(accepted: DataFrame, bucket_rows: int = ARRIVAL_BUCKET_ROWS) -> DataFrame:
    """Accepted rows whose instant is earlier than the previous row of their thread by arrival."""
    rows = accepted.select(
        "threadId", "ingest_seq", F.col("ingest_seq").alias("_arrival"), "eventId", F.col("instant").alias("at")
    ).distinct()
    chain = ordered_chain(
        rows,
        "threadId",
        "ingest_seq",
        "_arrival",
        carry=["eventId", "at"],
        bucket=F.floor(F.col("_arrival") / F.lit(bucket_rows)),
    )
    return chain.where(F.col("next_item").isNotNull() & (F.col("next_at") < F.col("at"))).select(
        F.col("next_item").alias("ingest_seq"),
        F.col("next_eventId").alias("eventId"),
        F.col("threadId"),
        F.col("next_at").alias("occurredAt"),
        F.col("eventId").alias("previousEventId"),
        F.col("at").alias("previousOccurredAt"),
    )


def event_row_problems(event_log: DataFrame, types: DataFrame) -> DataFrame:
    """Every problem of every raw event row: ``ingest_seq, eventId, reason``."""
    raw = event_log.select(
        "ingest_seq", "eventId", "eventType", "occurredAt", "threadId", "workOrderId", "productSegmentId", "agentId", "docId", "attrs"
    ).distinct()
    known = types.select(F.col("name").alias("_type"), F.lit(True).alias("_known"))
    stripped_type = strip_ws("eventType")
    raw = raw.join(F.broadcast(known), stripped_type == F.col("_type"), "left")
    reasons = [
        *[F.when(~non_empty(strip_ws(c)), F.lit(f"missing_{c}")) for c in ("eventId", "eventType", "occurredAt", "threadId")],
        F.when(non_empty(strip_ws("occurredAt")) & ~is_instant_text(strip_ws("occurredAt")), F.lit("bad_time")),
        F.when(non_empty(stripped_type) & F.col("_known").isNull(), F.lit("unknown_type")),
        F.when(
            reduce(lambda a, b: a | b, [is_padded(c) for c in ("eventId", "threadId", "workOrderId", "productSegmentId", "agentId", "docId")]),
            F.lit("padded_key"),
        ),
        F.when(non_empty("attrs") & json_object_to_map(F.col("attrs")).isNull(), F.lit("bad_attrs")),
    ]
    return (
        raw.select("ingest_seq", "eventId", F.explode(F.array_compact(F.array(*reasons))).alias("reason"))
        .distinct()
    )


def dropped_edges(graph: StaticInputs, keys: tuple[str, ...] = STATIC_EDGE_TYPES) -> DataFrame:
    """Per edge type: distinct offered pairs, pairs kept and pairs dropped for a missing node."""
    types = graph.spark.createDataFrame([(key, EDGE_SPECS[key].type) for key in keys], "edgeKey string, edgeType string")
    counts = graph.checked_offers(keys).groupBy("edgeKey").agg(
        F.count(F.lit(1)).alias("offered"), F.count_if("loadable").alias("kept")
    )
    sums = types.join(counts, "edgeKey", "left").groupBy("edgeType").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("offered", "kept")]
    )
    return sums.withColumn("dropped", F.col("offered") - F.col("kept"))


def near_equal_names(parts: DataFrame) -> DataFrame:
    """Part names one or two characters apart, with the number of parts that bear each.

    ``parts`` holds ``partId, partName``, as the part extract gives them.
    """
    named = parts.where(F.col("partName").isNotNull()).groupBy("partName").agg(F.count_distinct("partId").alias("parts"))
    pairs = close_pairs(named, "partName").withColumnsRenamed({"a": "nameA", "b": "nameB"})
    for side in ("A", "B"):
        pairs = pairs.join(named.withColumnsRenamed({"partName": f"name{side}", "parts": f"parts{side}"}), f"name{side}")
    return pairs.select("nameA", "nameB", "distance", "partsA", "partsB")


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(incoming_keys(Sources(spark, folder)))


def incomplete_components(spark: SparkSession, folder: str) -> DataFrame:
    return components_missing_links(StaticInputs(spark, folder))


def unlinked_events(spark: SparkSession, folder: str) -> DataFrame:
    return events_missing_links(EventInputs(spark, folder))


def missing_successors(spark: SparkSession, folder: str) -> DataFrame:
    return events_missing_successors(EventInputs(spark, folder))


def guard_violations(spark: SparkSession, folder: str) -> DataFrame:
    return guard_breaches(EventInputs(spark, folder))


def time_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_regressions(EventInputs(spark, folder).accepted)


def invalid_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    events = EventInputs(spark, folder)
    return event_row_problems(events.src.event_log, events.types)


def dangling_edge_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dropped_edges(StaticInputs(spark, folder))


def near_equal_part_names(spark: SparkSession, folder: str) -> DataFrame:
    """Part names that look like the same name entered twice."""
    return near_equal_names(X.parts(Sources(spark, folder).material))
