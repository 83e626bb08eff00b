"""The whole graph as the CSV files that a graph database's loader reads, one per node label and edge type.

Nodes hold stubs too, and edges only pairs whose nodes exist, so the files load onto an empty database in any order of
rows. The loader derives an event's thread, links and attributes from its row, so the event file holds every accepted
row of the log, resends included, in order of arrival.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import json_object_to_map
from millrace.plans.events import LINK_FIELDS, EventInputs, receipt_links, system_links
from millrace.plans.master_feeds import BOX_EDGES, NODE_FEEDS, box_edges, feed_nodes
from millrace.plans.model import EDGE_SPECS, NODE_SPECS, EdgeSpec
from millrace.plans.static_graph import STATIC_NODE_LABELS, StaticInputs
from millrace.sources.csv_file import write_csv_file
from millrace.sources.storage import materialize, new_run_dir
from millrace.sources.tables import read_source

EVENT_FILES = {"EventType": "e_eventType.csv", "TRIGGERS": "e_triggers.csv", "Event": "e_event.csv"}
ARRIVAL = "ingest_seq"
# Most files are small: several jobs at once keep the cluster busy.
FILES_AT_ONCE = 8


def edge_file(spec: EdgeSpec) -> str:
    """The file of an edge type: both labels around its name in camel case."""
    if spec.type == "HAS_BOM":
        return "relations/r_part_hasBOM_BOM.csv"
    first, *others = spec.type.lower().split("_")
    return f"relations/r_{spec.src_label}_{first}{''.join(w.title() for w in others)}_{spec.dst_label}.csv"


def event_rows(accepted: DataFrame) -> DataFrame:
    """Accepted rows in the loader's columns; attributes that are no JSON object would stop it and are left out."""
    attrs = F.when(json_object_to_map("attrs").isNotNull(), F.col("attrs")).alias("attrs")
    return accepted.select(
        "eventId", "eventType", F.col("instant").alias("occurredAt"), "threadId", *LINK_FIELDS, attrs, ARRIVAL
    )


def node_tables(spark: SparkSession, folder: str, graph: StaticInputs) -> dict[str, DataFrame]:
    """Every label's nodes with their properties; event types, events, threads and agents come with the events."""
    accepted = graph.events.accepted
    tables = {label: graph.nodes(label) for label in STATIC_NODE_LABELS}
    for label, feed in NODE_FEEDS.items():
        tables[label] = feed_nodes(read_source(spark, folder, feed), label).select(F.col("nodeId").alias(NODE_SPECS[label].key))
    tables["System"] = system_links(accepted).select(F.col("systemName").alias("name")).distinct()
    tables["OutsourcedGoodsReceipt"] = receipt_links(accepted).select(F.col("docId").alias("ogrId")).distinct()
    return tables


def edge_tables(spark: SparkSession, folder: str, graph: StaticInputs) -> dict[str, DataFrame]:
    """Every edge type between those nodes, its ends named by the keys of their labels."""
    graph.store_keys(*{label for spec in EDGE_SPECS.values() for label in (spec.src_label, spec.dst_label)} & {*STATIC_NODE_LABELS})
    tables = {}
    for key, spec in EDGE_SPECS.items():
        if key in BOX_EDGES:
            starts = graph.keys(spec.src_label).withColumnRenamed("nodeId", "srcId")
            edges = box_edges(read_source(spark, folder, NODE_FEEDS[spec.dst_label]), key, starts)
        else:
            edges = graph.edges(key)
        ends = [F.col("srcId").alias(NODE_SPECS[spec.src_label].key), F.col("dstId").alias(NODE_SPECS[spec.dst_label].key)]
        tables[key] = edges.select(*ends, *[p.name for p in spec.props])
    return tables


def write_graph_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the graph of the source tables in ``folder`` as CSV files below the new folder ``out_dir``.

    Returns ``kind, name, rows`` per file: 'node' with its label, 'edge' with its type, or 'event' for the designed
    process and the event rows. A table without rows gives a file with its header.
    """
    accepted = materialize(EventInputs(spark, folder).accepted, job="accepted-events")
    events = EventInputs(spark, folder, accepted=accepted)
    graph = StaticInputs(spark, folder, events=events)
    files = [("node", label, f"nodes/n_{label}.csv", nodes) for label, nodes in node_tables(spark, folder, graph).items()]
    files += [
        ("edge", EDGE_SPECS[key].type, edge_file(EDGE_SPECS[key]), edges)
        for key, edges in edge_tables(spark, folder, graph).items()
    ]
    intent = {"EventType": events.types, "TRIGGERS": events.triggers, "Event": event_rows(accepted)}
    files += [("event", name, EVENT_FILES[name], rows) for name, rows in intent.items()]

    def write(kind: str, name: str, file: str, rows: DataFrame) -> tuple[str, str, int]:
        order = ARRIVAL if name == "Event" else None
        return kind, name, write_csv_file(rows, f"{out_dir}/{file}", f"{out_dir}/work/{kind}-{name}", order)

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        report = list(pool.map(write, *zip(*files, strict=True)))
    return spark.createDataFrame(report, "kind string, name string, rows bigint")


def graph_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """The whole graph, events included, as loader files in a fresh shared folder."""
    return write_graph_files(spark, folder, new_run_dir(spark, "graph-files"))
