"""Event traces: from the raw shop-floor event log to classified NEXT edges.

The job cleans the log, keeps one event per id (its first accepted row fixes
type, time and thread), links events to threads, work orders, segments,
agents, systems and receipt documents, merges their JSON attributes, chains
each thread's events in time order into NEXT edges and marks every edge as
following the designed process or not.

All steps read the same accepted rows, so a job that runs several of them
materialises those rows once. The designed process (event types and allowed
transitions) is a handful of rows fixed by process design, not by data
volume, which is why it is the one side joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parse import json_object_to_map, to_instant
from millrace.functions.text import non_empty, strip_ws
from millrace.operators.chains import ordered_chain
from millrace.operators.relational import first_per_key, require_keys, resolve_aliases
from millrace.operators.upsert import Supplied, insert_if_absent, last_row_wins, merge_maps, upsert_columns
from millrace.sources.tables import Sources

# Fields every event row must carry, and the optional link fields.
REQUIRED_FIELDS = ("eventId", "eventType", "occurredAt", "threadId")
LINK_FIELDS = ("workOrderId", "productSegmentId", "agentId", "agentRole", "sourceSystem", "docId")

# Event types whose docId names the outsourced goods receipt they produce or use.
PRODUCES_RECEIPT = "GenerateOutsourcedGoodsReceipt"
USES_RECEIPT = "ReceiveOutsourcedToWarehouse"


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------


def clean_event_rows(event_log: DataFrame) -> DataFrame:
    """Every raw row with stripped fields, its parsed instant and an ``accepted`` flag.

    Accepted rows have a non-empty id, type, time and thread after stripping,
    and a time that is a valid ISO 8601 instant.
    """
    stripped = {c: strip_ws(F.col(c)) for c in (*REQUIRED_FIELDS, *LINK_FIELDS)}
    rows = event_log.select(
        F.col("ingest_seq"),
        F.col("load_batch"),
        *[v.alias(k) for k, v in stripped.items()],
        F.col("attrs"),
    ).withColumn("instant", to_instant(F.col("occurredAt")))
    # one comparison a field: a filter on the flag works each stripped field out anew wherever it stands
    accepted = F.col("instant").isNotNull()
    for c in REQUIRED_FIELDS:
        if c != "occurredAt":
            accepted = accepted & (F.col(c) != "")
    return rows.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def accepted_event_rows(event_log: DataFrame) -> DataFrame:
    """The accepted rows of the log, stripped, with ``instant`` (timestamp)."""
    return clean_event_rows(event_log).where("accepted").drop("accepted")


# ---------------------------------------------------------------------------
# Intent: event types and allowed transitions
# ---------------------------------------------------------------------------


def event_type_nodes(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """EventType nodes keyed by stripped name; labels and descriptions last-non-null-wins.

    Reads either spelling of the columns: ``name``/``eventType`` and
    ``label_zh_tw``/``eventType_zh_tw``.
    """
    resolved = resolve_aliases(
        rows,
        {"name": ["name", "eventType"], "label_zh_tw": ["label_zh_tw", "eventType_zh_tw"], "description": ["description"]},
    )
    keyed = require_keys(resolved.where(F.col("name").isNotNull() & (F.col("name") != "")), ["name"])
    values = {c: Supplied(F.col(c), F.col(c).isNotNull()) for c in ("label_zh_tw", "description")}
    return upsert_columns(existing, keyed, "name", values, order="ingest_seq")


def trigger_edges(existing: DataFrame | None, rows: DataFrame, types: DataFrame) -> DataFrame:
    """TRIGGERS edges between known types; the pair's last row sets guard and notes.

    NULL guard, guard_zh and notes become ''. Pairs naming an unknown type
    (compared case-sensitively after stripping) are dropped.
    """
    keyed = require_keys(rows.where(F.col("fromType").isNotNull() & F.col("toType").isNotNull()), ["fromType", "toType"])
    known = types.select(F.col("name"))
    keyed = keyed.join(known.withColumnRenamed("name", "fromType"), "fromType", "left_semi")
    keyed = keyed.join(known.withColumnRenamed("name", "toType"), "toType", "left_semi")
    keyed = keyed.select(
        "fromType",
        "toType",
        "ingest_seq",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("guard", "guard_zh", "notes")],
    )
    return last_row_wins(existing, keyed, ["fromType", "toType"], ["guard", "guard_zh", "notes"], "ingest_seq")


# ---------------------------------------------------------------------------
# Events and their links
# ---------------------------------------------------------------------------


def event_nodes(existing: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """One Event per id: type, instant and thread of its first accepted row.

    Stored events keep their values; later rows never change them.
    """
    picked = accepted.select(
        "eventId", "ingest_seq", "eventType", F.col("instant").alias("occurredAt"), "threadId"
    )
    cols = ["eventType", "occurredAt", "threadId"]
    return insert_if_absent(existing, picked, "eventId", cols, "ingest_seq")


def thread_links(accepted: DataFrame) -> DataFrame:
    """IN_THREAD: every accepted row links its event to its thread."""
    return accepted.select("eventId", "threadId").distinct()


def event_memberships(rows: DataFrame) -> DataFrame:
    """Each (eventId, threadId) link with its event's first-row type, instant and thread.

    One shuffle by eventId serves both outputs: the distinct links are
    aggregated within that partitioning, and the event's first accepted row is
    a window aggregate over the same partitions. An id has only its resends,
    so no partition is hot. ``rows`` may be the cleaned rows with their
    ``accepted`` flag: rejected rows then order as NULL, which ``min_by``
    ignores, and links without an accepted row are dropped after the shuffle.
    Filtering there instead of before the shuffle keeps the strip and parse
    expressions from being evaluated twice. Columns: ``eventId, threadId,
    eventType, occurredAt, firstThreadId``.
    """
    ordering = F.when(F.col("accepted"), F.col("ingest_seq")) if "accepted" in rows.columns else F.col("ingest_seq")
    per_link = (
        rows.where("eventId <> ''")  # else all rows without an id would meet in one task
        .repartition("eventId")
        .groupBy("eventId", "threadId")
        .agg(F.min_by(F.struct("ingest_seq", "eventType", "instant"), ordering).alias("_f"))
        .where(F.col("_f").isNotNull())
    )
    first = F.min_by(
        F.struct(
            F.col("_f.eventType").alias("eventType"),
            F.col("_f.instant").alias("occurredAt"),
            F.col("threadId").alias("firstThreadId"),
        ),
        F.col("_f.ingest_seq"),
    ).over(Window.partitionBy("eventId"))
    return per_link.select("eventId", "threadId", first.alias("_e")).select(
        "eventId", "threadId", "_e.eventType", "_e.occurredAt", "_e.firstThreadId"
    )


def work_order_links(accepted: DataFrame) -> DataFrame:
    """RELATES_TO an event's work orders; blank ids are skipped."""
    return work_order_rows(accepted).distinct()


def work_order_rows(accepted: DataFrame) -> DataFrame:
    """The work-order link each row names, repeated when rows repeat it."""
    return accepted.where(non_empty("workOrderId")).select("eventId", "workOrderId")


def segment_links(accepted: DataFrame) -> DataFrame:
    """AT_SEGMENT an event's product segments; blank ids are skipped."""
    return segment_rows(accepted).distinct()


def segment_rows(accepted: DataFrame) -> DataFrame:
    """The segment link each row names, repeated when rows repeat it."""
    return accepted.where(non_empty("productSegmentId")).select("eventId", F.col("productSegmentId").alias("segmentId"))


def agent_nodes(accepted: DataFrame) -> DataFrame:
    """Agent nodes: each agent keeps the role of the first accepted row naming it."""
    named = accepted.where(non_empty("agentId")).select("agentId", "agentRole", "ingest_seq")
    return first_per_key(named, "agentId", ["ingest_seq"]).select("agentId", "agentRole")


def agent_links(accepted: DataFrame) -> DataFrame:
    """PERFORMED_BY edges with each agent's first role."""
    edges = accepted.where(non_empty("agentId")).select("eventId", "agentId").distinct()
    return edges.join(agent_nodes(accepted), "agentId").select("eventId", "agentId", "agentRole")


def system_links(accepted: DataFrame) -> DataFrame:
    """RECORDED_IN the source system named on each row (exact, case-sensitive)."""
    return system_rows(accepted).distinct()


def system_rows(accepted: DataFrame) -> DataFrame:
    """The system link each row names, repeated when rows repeat it."""
    return accepted.where(non_empty("sourceSystem")).select("eventId", F.col("sourceSystem").alias("systemName"))


def receipt_links(accepted: DataFrame) -> DataFrame:
    """PRODUCES / USES edges to receipt documents, by the row's own event type."""
    return receipt_rows(accepted).distinct()


def receipt_rows(accepted: DataFrame) -> DataFrame:
    """The receipt link each row names, repeated when rows repeat it."""
    relation = (
        F.when(F.col("eventType") == PRODUCES_RECEIPT, F.lit("PRODUCES"))
        .when(F.col("eventType") == USES_RECEIPT, F.lit("USES"))
    )
    return (
        accepted.where(non_empty("docId"))
        .select("eventId", relation.alias("relation"), "docId")
        .where(F.col("relation").isNotNull())
    )


def event_attributes(existing: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Merged JSON attributes per event: last value wins per key, JSON null removes it.

    NULL, empty and malformed ``attrs`` (including arrays and scalars) are skipped.
    """
    parsed = accepted.where(non_empty("attrs")).select(
        "eventId", "ingest_seq", json_object_to_map(F.col("attrs")).alias("attrs")
    ).where(F.col("attrs").isNotNull())
    return merge_maps(existing, parsed, "eventId", "attrs", "ingest_seq")


# ---------------------------------------------------------------------------
# NEXT edges
# ---------------------------------------------------------------------------


def thread_members(events: DataFrame, threads: DataFrame) -> DataFrame:
    """Thread members with their event's first-row instant and type."""
    return threads.join(events.select("eventId", "occurredAt", "eventType"), "eventId")


def thread_chain(events: DataFrame, threads: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Each thread ordered by instant then id: position and successor per member.

    ``members`` (from :func:`event_memberships`) replaces the join of
    ``threads`` with ``events`` when given.
    """
    rows = members if members is not None else thread_members(events, threads)
    return ordered_chain(rows, "threadId", "eventId", "occurredAt", carry=["eventType"])


def next_edges_with_types(events: DataFrame, threads: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """NEXT edges with both events' types and instants, one row per distinct pair."""
    chain = thread_chain(events, threads, members)
    return (
        chain.where(F.col("next_item").isNotNull())
        .select(
            F.col("eventId").alias("fromEventId"),
            F.col("next_item").alias("toEventId"),
            F.col("eventType").alias("fromType"),
            F.col("next_eventType").alias("toType"),
            F.col("occurredAt").alias("fromOccurredAt"),
            F.col("next_instant").alias("toOccurredAt"),
        )
        .dropDuplicates(["fromEventId", "toEventId"])
    )


def classify(next_edges: DataFrame, triggers: DataFrame) -> DataFrame:
    """Add ``cause``: 'triggers' when the type pair is an allowed transition, else 'unspecified'.

    Guards are ignored here (see the guard check). The transition table is
    bounded by the designed process, so it is broadcast.
    """
    allowed = triggers.select("fromType", "toType").distinct().withColumn("_allowed", F.lit(True))
    return next_edges.join(F.broadcast(allowed), ["fromType", "toType"], "left").withColumn(
        "cause", F.when(F.col("_allowed"), F.lit("triggers")).otherwise(F.lit("unspecified"))
    ).drop("_allowed")


# ---------------------------------------------------------------------------
# Inputs of one folder
# ---------------------------------------------------------------------------


class EventInputs:
    """The derived event tables of one source folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, folder: str, accepted: DataFrame | None = None):
        self.src = Sources(spark, folder)
        self._accepted = accepted
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def accepted(self) -> DataFrame:
        if self._accepted is None:
            self._accepted = accepted_event_rows(self.src.event_log)
        return self._accepted

    @property
    def types(self) -> DataFrame:
        return self._get("types", lambda: event_type_nodes(None, self.src.event_type))

    @property
    def triggers(self) -> DataFrame:
        return self._get("triggers", lambda: trigger_edges(None, self.src.event_trigger, self.types))

    @property
    def members(self) -> DataFrame:
        rows = self._accepted if self._accepted is not None else clean_event_rows(self.src.event_log)
        return self._get("members", lambda: event_memberships(rows))

    @property
    def events(self) -> DataFrame:
        return self._get(
            "events",
            lambda: self.members.where(F.col("threadId") == F.col("firstThreadId")).select(
                "eventId", "eventType", "occurredAt", "threadId"
            ),
        )

    @property
    def threads(self) -> DataFrame:
        return self._get("threads", lambda: self.members.select("eventId", "threadId"))

    @property
    def chain(self) -> DataFrame:
        return self._get("chain", lambda: thread_chain(self.events, self.threads, self.members))

    @property
    def next_typed(self) -> DataFrame:
        return self._get("next_typed", lambda: next_edges_with_types(self.events, self.threads, self.members))

    @property
    def classified(self) -> DataFrame:
        return self._get("classified", lambda: classify(self.next_typed, self.triggers))

    @property
    def attributes(self) -> DataFrame:
        return self._get("attributes", lambda: event_attributes(None, self.accepted))


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def load_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """EventType nodes of the designed process."""
    return EventInputs(spark, folder).types


def load_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """TRIGGERS edges of the designed process."""
    return EventInputs(spark, folder).triggers


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event nodes: one per id, first accepted row fixing type, time and thread."""
    return EventInputs(spark, folder).events


def event_load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The event load's reported count: accepted rows, repeated ids included."""
    return EventInputs(spark, folder).accepted.agg(F.count(F.lit(1)).alias("acceptedRows"))


def link_event_threads(spark: SparkSession, folder: str) -> DataFrame:
    return thread_links(EventInputs(spark, folder).accepted)


def link_event_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_links(EventInputs(spark, folder).accepted)


def link_event_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segment_links(EventInputs(spark, folder).accepted)


def link_event_agents(spark: SparkSession, folder: str) -> DataFrame:
    return agent_links(EventInputs(spark, folder).accepted)


def link_event_systems(spark: SparkSession, folder: str) -> DataFrame:
    return system_links(EventInputs(spark, folder).accepted)


def link_outsourced_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return receipt_links(EventInputs(spark, folder).accepted)


def merge_event_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return EventInputs(spark, folder).attributes


def build_next_edges(spark: SparkSession, folder: str) -> DataFrame:
    """NEXT edges rebuilt from all events: n thread members give n-1 edges."""
    return EventInputs(spark, folder).next_typed.select("fromEventId", "toEventId")


def classify_next_edges(spark: SparkSession, folder: str) -> DataFrame:
    """NEXT edges with both types and whether they follow the designed process."""
    return EventInputs(spark, folder).classified.select("fromEventId", "toEventId", "fromType", "toType", "cause")


def transition_conformance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of NEXT edges per (fromType, toType, cause)."""
    return (
        EventInputs(spark, folder)
        .classified.groupBy("fromType", "toType", "cause")
        .agg(F.count(F.lit(1)).alias("edges"))
    )


# ---------------------------------------------------------------------------
# The whole event job, written as graph tables
# ---------------------------------------------------------------------------

EVENT_NODE_TABLES = (
    "EventType", "Event", "Thread", "WorkOrder", "ProductSegment", "Agent", "System", "OutsourcedGoodsReceipt",
)
EVENT_EDGE_TABLES = ("TRIGGERS", "IN_THREAD", "RELATES_TO", "AT_SEGMENT", "PERFORMED_BY", "RECORDED_IN", "PRODUCES", "USES", "NEXT")


def event_graph_tables(inputs: EventInputs, existing: dict[str, DataFrame] | None = None) -> dict[tuple[str, str], DataFrame]:
    """All node and edge tables of the event job, merged over ``existing`` tables.

    Links and stub nodes (work orders, segments, systems and receipts that events name) only ever grow; events keep their first row; types,
    triggers and attributes follow their merge rules; NEXT is rebuilt from the
    merged events and threads, never appended.
    """
    old = dict(existing or {})
    acc = inputs.accepted

    def grow(name: str, fresh: DataFrame) -> DataFrame:
        return fresh if name not in old else old[name].unionByName(fresh).distinct()

    types = event_type_nodes(old.get("EventType"), inputs.src.event_type)
    triggers = trigger_edges(old.get("TRIGGERS"), inputs.src.event_trigger, types)
    core = event_nodes(
        old["Event"].select("eventId", "eventType", "occurredAt", "threadId") if "Event" in old else None, acc
    )
    attrs = event_attributes(old["Event"].where(F.col("attrs").isNotNull()).select("eventId", "attrs") if "Event" in old else None, acc)
    threads = grow("IN_THREAD", thread_links(acc))
    agents = agent_nodes(acc)
    if "Agent" in old:
        agents = old["Agent"].unionByName(agents.join(old["Agent"].select("agentId"), "agentId", "left_anti"))
    receipts = receipt_links(acc)
    typed_next = classify(next_edges_with_types(core, threads), triggers)
    orders = grow("RELATES_TO", work_order_links(acc))
    segments = grow("AT_SEGMENT", segment_links(acc))
    performed = grow("PERFORMED_BY", acc.where(non_empty("agentId")).select("eventId", "agentId").distinct())
    recorded = grow("RECORDED_IN", system_links(acc))
    produces = grow("PRODUCES", receipts.where(F.col("relation") == "PRODUCES").select("eventId", "docId"))
    uses = grow("USES", receipts.where(F.col("relation") == "USES").select("eventId", "docId"))
    return {
        ("node", "EventType"): types,
        ("node", "Event"): core.join(attrs, "eventId", "left"),
        ("node", "Thread"): threads.select("threadId").distinct(),
        ("node", "WorkOrder"): orders.select("workOrderId").distinct(),
        ("node", "ProductSegment"): segments.select("segmentId").distinct(),
        ("node", "Agent"): agents,
        ("node", "System"): recorded.select(F.col("systemName").alias("name")).distinct(),
        ("node", "OutsourcedGoodsReceipt"): produces.unionByName(uses).select(F.col("docId").alias("ogrId")).distinct(),
        ("edge", "TRIGGERS"): triggers,
        ("edge", "IN_THREAD"): threads,
        ("edge", "RELATES_TO"): orders,
        ("edge", "AT_SEGMENT"): segments,
        ("edge", "PERFORMED_BY"): performed,
        ("edge", "RECORDED_IN"): recorded,
        ("edge", "PRODUCES"): produces,
        ("edge", "USES"): uses,
        ("edge", "NEXT"): typed_next.select("fromEventId", "toEventId", "fromType", "toType", "cause"),
    }


def write_event_graph(
    spark: SparkSession, folder: str, out_dir: str, existing_dir: str | None = None
) -> DataFrame:
    """Run the event job into ``out_dir`` (merged over ``existing_dir``); returns ``kind, name, rows``.

    Intent loads before events. The accepted rows are written once and every
    later step reads them back, so the raw log is parsed a single time and a
    lost executor never forces a re-parse.
    """
    from millrace.sources.storage import path_exists, write_table

    raw = EventInputs(spark, folder)
    accepted_path = f"{out_dir}/accepted_rows"
    accepted_rows = write_table(raw.accepted, accepted_path)
    inputs = EventInputs(spark, folder, accepted=spark.read.parquet(accepted_path))
    existing: dict[str, DataFrame] = {}
    if existing_dir:
        for kind, names in (("node", EVENT_NODE_TABLES), ("edge", EVENT_EDGE_TABLES)):
            for name in names:
                path = f"{existing_dir}/{kind}s/{name}"
                if path_exists(spark, path):
                    existing[name] = spark.read.parquet(path)
    report = [("count", "acceptedRows", accepted_rows)]
    for (kind, name), df in event_graph_tables(inputs, existing).items():
        report.append((kind, name, write_table(df, f"{out_dir}/{kind}s/{name}")))
    return spark.createDataFrame(report, "kind string, name string, rows bigint")


def event_trace_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole event job onto an empty graph, in a fresh shared folder."""
    from millrace.sources.storage import new_run_dir

    report = write_event_graph(spark, folder, new_run_dir(spark, "event-graph"))
    return report.where(F.col("kind") != "count")
