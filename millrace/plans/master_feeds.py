"""Nodes and edges of the agent and data-box feeds, and a report on event deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parse import utc_date
from millrace.functions.text import non_empty, strip_ws
from millrace.plans.events import clean_event_rows
from millrace.plans.model import NODE_SPECS
from millrace.plans.static_graph import StaticInputs
from millrace.sources.storage import new_run_dir, write_table
from millrace.sources.tables import read_source

# The feed that names each label's nodes.
NODE_FEEDS = {
    "WarehouseClerk": "warehouse_clerk",
    "Subcontractor": "subcontractor",
    "ActualDataBox": "actual_data_box",
    "ProcessDataBox": "process_data_box",
}
# Edge type: the label it starts from, that label's column in the feed, and the label it leads to.
BOX_EDGES = {
    "HAS_ACTUAL_DATA_BOX": ("ProductSegment", "productSegmentId", "ActualDataBox"),
    "HAS_PROCESS_DATA_BOX": ("Process", "processId", "ProcessDataBox"),
}
# Delivery files are numbered in days from this date.
FIRST_DELIVERY = "2025-07-01"


def feed_nodes(feed: DataFrame, label: str) -> DataFrame:
    """The distinct stripped ids of a feed as ``label, nodeId``."""
    ids = feed.select(F.lit(label).alias("label"), strip_ws(F.col(NODE_SPECS[label].key)).alias("nodeId"))
    return ids.where(non_empty("nodeId")).distinct()


def box_edges(feed: DataFrame, edge_type: str, sources: DataFrame) -> DataFrame:
    """Distinct edges of a data-box feed whose start is among the keys ``srcId`` of ``sources``."""
    _, start, label = BOX_EDGES[edge_type]
    pairs = feed.select(
        F.lit(edge_type).alias("edgeType"),
        strip_ws(F.col(start)).alias("srcId"),
        strip_ws(F.col(NODE_SPECS[label].key)).alias("dstId"),
    )
    pairs = pairs.where(non_empty("srcId") & non_empty("dstId")).distinct()
    return pairs.join(sources, "srcId", "left_semi").select("edgeType", "srcId", "dstId")


def delivery_report(event_log: DataFrame) -> DataFrame:
    """Per delivery: rows received, rejected, added, repeated and conflicting, and those added that came late.

    The first accepted row of an event adds it. Later ones repeat it or, with another type, time or thread,
    conflict with it. An added event is late when its day lies before its delivery's.
    """
    rows = clean_event_rows(event_log)
    event = Window.partitionBy("eventId").orderBy("ingest_seq")
    value = F.struct("eventType", "instant", "threadId")
    judged = rows.where("accepted").select(
        "load_batch",
        (F.row_number().over(event) == 1).alias("new"),
        (value == F.first(value).over(event)).alias("same"),
        (F.date_diff(utc_date("instant"), F.lit(FIRST_DELIVERY).cast("date")) < F.col("load_batch")).alias("before"),
    )
    accepted = judged.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if("new").alias("added"),
        F.count_if(~F.col("new") & F.col("same")).alias("repeated"),
        F.count_if(~F.col("same")).alias("conflicting"),
        F.count_if(F.col("new") & F.col("before")).alias("late"),
    )
    received = event_log.groupBy("load_batch").agg(F.count(F.lit(1)).alias("received"))
    found = received.join(accepted, "load_batch", "left").na.fill(0)
    return found.select(
        "load_batch",
        "received",
        (F.col("received") - F.col("accepted")).alias("rejected"),
        "added",
        "repeated",
        "conflicting",
        "late",
    )


def _stored(parts: list[DataFrame], job: str, kind: str) -> DataFrame:
    """Write one table per value of ``kind`` and read them back together."""
    whole = reduce(DataFrame.unionByName, parts)
    path = new_run_dir(whole.sparkSession, job)
    write_table(whole, path, [kind])
    return whole.sparkSession.read.schema(whole.schema).parquet(path).select(whole.columns)


def load_agent_and_data_box_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse clerks, subcontractors and data boxes as key-only nodes, one table per label."""
    parts = [feed_nodes(read_source(spark, folder, feed), label) for label, feed in NODE_FEEDS.items()]
    return _stored(parts, "feed-nodes", "label")


def load_data_box_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges from product segments and processes to their data boxes, one table per edge type."""
    graph, parts = StaticInputs(spark, folder), []
    for edge_type, (source, _, label) in BOX_EDGES.items():
        keys = graph.nodes(source).select(F.col(NODE_SPECS[source].key).alias("srcId"))
        parts.append(box_edges(read_source(spark, folder, NODE_FEEDS[label]), edge_type, keys))
    return _stored(parts, "box-edges", "edgeType")


def event_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each delivered event file were new, repeated, conflicting, late or rejected."""
    return delivery_report(read_source(spark, folder, "event_log"))
