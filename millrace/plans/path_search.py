"""Search the whole graph, static and events, for the nodes that paths of a pattern connect."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.paths import PatternError, match_paths
from millrace.plans.events import EventInputs, agent_nodes, receipt_links, segment_links, system_links, work_order_links
from millrace.plans.model import EDGE_SPECS, NODE_SPECS, STATIC_EDGE_TYPES
from millrace.plans.static_graph import STATIC_NODE_LABELS, StaticInputs

# The processes that a sales order needs: those of the parts ordered and of all parts below them.
PROCESSES_OF_ORDERS = (
    "HAS_ITEM REQUIRED_PART (HAS_BOM INCLUDES_COMPONENT CONSUMES_CHILD_PART)* "
    "HAS_PRODUCTION_ROUTING HAS_ORDERED_SEGMENT REALIZES"
)

# Edge types of events: the label at either end.
EVENT_EDGES = {
    "TRIGGERS": ("EventType", "EventType"),
    "IN_THREAD": ("Event", "Thread"),
    "RELATES_TO": ("Event", "WorkOrder"),
    "AT_SEGMENT": ("Event", "ProductSegment"),
    "PERFORMED_BY": ("Event", "Agent"),
    "RECORDED_IN": ("Event", "System"),
    "PRODUCES": ("Event", "OutsourcedGoodsReceipt"),
    "USES": ("Event", "OutsourcedGoodsReceipt"),
    "NEXT": ("Event", "Event"),
}


def _node(label: str, key: str) -> Column:
    return F.struct(F.lit(label).alias("label"), F.col(key).alias("id"))


def event_edges(events: EventInputs, name: str) -> DataFrame:
    """The edges of one event edge type; the first two columns are its ends."""
    if name == "TRIGGERS":
        return events.triggers
    if name == "NEXT":
        return events.next_typed
    if name == "IN_THREAD":
        return events.threads
    if name in ("PRODUCES", "USES"):
        return receipt_links(events.accepted).where(F.col("relation") == name).select("eventId", "docId")
    if name == "PERFORMED_BY":
        return events.accepted.where("agentId <> ''").select("eventId", "agentId").distinct()
    return {"RELATES_TO": work_order_links, "AT_SEGMENT": segment_links, "RECORDED_IN": system_links}[name](events.accepted)


def edges_of_type(graph: StaticInputs, name: str) -> DataFrame:
    """All edges of a name as pairs of nodes, whatever labels they join."""
    found = [
        graph.edges(key).select(_node(EDGE_SPECS[key].src_label, "srcId").alias("root"), _node(EDGE_SPECS[key].dst_label, "dstId").alias("node"))
        for key in STATIC_EDGE_TYPES
        if EDGE_SPECS[key].type == name
    ]
    if name in EVENT_EDGES:
        edges = event_edges(graph.events, name)
        first, last = EVENT_EDGES[name]
        found.append(edges.select(_node(first, edges.columns[0]).alias("root"), _node(last, edges.columns[1]).alias("node")))
    if not found:
        raise PatternError(f"the graph has no edge type {name}")
    return reduce(DataFrame.unionByName, found)


def all_nodes(graph: StaticInputs) -> DataFrame:
    """Every node of the graph as ``node``."""
    events = graph.events
    found = [graph.nodes(label).select(_node(label, NODE_SPECS[label].key).alias("node")) for label in STATIC_NODE_LABELS]
    found += [
        events.types.select(_node("EventType", "name").alias("node")),
        events.events.select(_node("Event", "eventId").alias("node")),
        agent_nodes(events.accepted).select(_node("Agent", "agentId").alias("node")),
    ]
    for name in ("IN_THREAD", "RECORDED_IN", "PRODUCES", "USES"):
        found.append(edges_of_type(graph, name).select("node"))
    return reduce(DataFrame.unionByName, found).distinct()


def connected_nodes(graph: StaticInputs, pattern: str) -> DataFrame:
    """``startLabel, startId, endLabel, endId``: the nodes that at least one path of the whole pattern connects."""
    found = match_paths(pattern, lambda name: edges_of_type(graph, name))
    pairs = found.pairs
    if found.empty:
        selves = all_nodes(graph).select(F.col("node").alias("root"), "node")
        pairs = selves if pairs is None else pairs.unionByName(selves).distinct()
    return pairs.select(
        F.col("root.label").alias("startLabel"),
        F.col("root.id").alias("startId"),
        F.col("node.label").alias("endLabel"),
        F.col("node.id").alias("endId"),
    )


def graph_path_search(spark: SparkSession, folder: str, pattern: str = PROCESSES_OF_ORDERS) -> DataFrame:
    return connected_nodes(StaticInputs(spark, folder), pattern)
