"""The static graph load: extracts and feeds to node and edge tables.

Every node label is loaded by one function, :func:`load_nodes`, driven by its
spec: resolve header spellings, strip and require the key, then upsert each
property by the last value supplied (or, for rows without an order, any
supplied value). Every edge type is loaded by :func:`load_edges`: resolve both
endpoints, strip and require them, keep the edge only when both nodes exist,
and deduplicate on the pair. Stub WorkOrder and ProductSegment nodes named by
events are added before edges are checked, so one load equals two.

A graph is two dicts of DataFrames, keyed by label and by edge spec key, and
is stored as one Parquet table per label and per edge type.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import to_date, to_float, to_instant, to_integer
from millrace.functions.text import non_empty, strip_ws
from millrace.operators.relational import flag_match, require_keys, resolve_aliases, with_endpoints
from millrace.operators.upsert import Supplied, insert_if_absent, upsert_columns
from millrace.plans import extracts as X
from millrace.plans.events import EventInputs
from millrace.plans.model import EDGE_SPECS, NODE_SPECS, STATIC_EDGE_TYPES, EdgeSpec, NodeSpec, Prop
from millrace.sources.interchange import as_interchange_text, read_interchange, write_interchange
from millrace.sources.storage import WRITES_AT_ONCE, new_run_dir, path_exists, write_table, write_tables
from millrace.sources.tables import Sources

_SPARK_TYPES = {"string": "string", "double": "double", "long": "bigint", "date": "date", "instant": "timestamp"}


def typed_value(c: Column, kind: str) -> Supplied:
    """How a text property is parsed, and when a row counts as supplying it.

    Text: any non-NULL value (including '') is supplied. Numbers: exactly ''
    supplies nothing, while unparsable text is supplied and clears the value.
    Dates and instants: only a parsable value is supplied.
    """
    if kind == "double":
        return Supplied(to_float(c), c.isNotNull() & (c != ""))
    if kind == "long":
        return Supplied(to_integer(c), c.isNotNull() & (c != ""))
    if kind == "date":
        v = to_date(c)
        return Supplied(v, v.isNotNull())
    if kind == "instant":
        v = to_instant(strip_ws(c))
        return Supplied(v, v.isNotNull())
    return Supplied(c, c.isNotNull())


def load_nodes(existing: DataFrame | None, rows: DataFrame, spec: NodeSpec, order: str | None = None) -> DataFrame:
    """Upsert ``rows`` into the node table of ``spec``; one row per stripped key."""
    aliases = {spec.key: list(spec.key_aliases), **{p.name: list(p.aliases) for p in spec.props}}
    resolved = resolve_aliases(rows, aliases, ignore_case=True)
    keyed = require_keys(resolved, [spec.key])
    if not spec.props:
        found = keyed.select(spec.key)
        return (found if existing is None else existing.select(spec.key).unionByName(found)).distinct()
    values = {p.name: typed_value(F.col(p.name), p.kind) for p in spec.props}
    types = {p.name: _SPARK_TYPES[p.kind] for p in spec.props}
    return upsert_columns(existing, keyed, spec.key, values, order, types).select(*spec.columns)


def node_keys(nodes: DataFrame, spec: NodeSpec) -> DataFrame:
    return nodes.select(F.col(spec.key).alias("nodeId"))


def with_stubs(nodes: DataFrame, spec: NodeSpec, stub_ids: DataFrame) -> DataFrame:
    """Add key-only nodes for ids not yet present (stubs named by events)."""
    stubs = stub_ids.select(F.col(stub_ids.columns[0]).alias(spec.key)).distinct()
    missing = stubs.join(nodes.select(spec.key), spec.key, "left_anti")
    filler = [F.lit(None).cast(nodes.schema[c].dataType).alias(c) for c in spec.columns[1:]]
    return nodes.unionByName(missing.select(spec.key, *filler))


def offered_edges(rows: DataFrame, spec: EdgeSpec) -> DataFrame:
    """Rows resolved to stripped, non-empty ``srcId, dstId`` (plus properties)."""
    aliases = {"srcId": list(spec.src_aliases), "dstId": list(spec.dst_aliases)}
    aliases.update({p.name: list(p.aliases) for p in spec.props})
    return require_keys(resolve_aliases(rows, aliases, ignore_case=True), ["srcId", "dstId"])


def load_edges(
    existing: DataFrame | None,
    rows: DataFrame,
    spec: EdgeSpec,
    src_nodes: DataFrame,
    dst_nodes: DataFrame,
    order: str | None = None,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Edges of ``spec`` whose endpoints exist, one per (srcId, dstId), merged into ``existing``.

    ``pending`` holds edges offered by earlier deliveries whose endpoints were
    missing then; they are offered again, so loading A then B gives the edges
    of loading A and B together. Properties set on creation come from the
    pair's first row and are never changed by later rows or later loads.
    """
    offered = offered_edge_rows(rows, spec, order)
    if pending is not None:
        offered = offered.unionByName(pending)
    kept = with_endpoints(offered, "srcId", "dstId", src_nodes, dst_nodes)
    if spec.props and spec.set_on_create:
        props = [p.name for p in spec.props]
        return insert_if_absent(existing, kept, ["srcId", "dstId"], props, order)
    found = kept.select("srcId", "dstId")
    return (found if existing is None else existing.select("srcId", "dstId").unionByName(found)).distinct()


def offered_edge_rows(rows: DataFrame, spec: EdgeSpec, order: str | None) -> DataFrame:
    """Offered edges with typed properties and the order column, ready to check or park."""
    offered = offered_edges(rows, spec)
    cols = [F.col("srcId"), F.col("dstId")]
    if spec.props and spec.set_on_create:
        cols += [F.col(order), *[_edge_prop(F.col(p.name), p).alias(p.name) for p in spec.props]]
    return offered.select(*cols)


def pending_edges(offered: DataFrame, edges: DataFrame) -> DataFrame:
    """Offered edges not loaded because an endpoint is missing; parked for the next load."""
    return offered.join(edges.select("srcId", "dstId"), ["srcId", "dstId"], "left_anti")


def checked_edges(
    existing: DataFrame | None, offered: DataFrame, spec: EdgeSpec, src_nodes: DataFrame, dst_nodes: DataFrame
) -> DataFrame:
    """Distinct ``srcId, dstId`` of stored and offered edges, with ``loaded``: stored before, or both nodes exist.

    One pass finds the edges to load and those to park. The pairs are dealt out once, by the end that few of them
    share; repeats are dropped and that end is checked where they lie then. Both node tables have a row per key.
    """
    pairs = offered.select("srcId", "dstId", F.lit(False).alias("_stored"))
    if existing is not None:
        pairs = existing.select("srcId", "dstId", F.lit(True).alias("_stored")).unionByName(pairs)
    ends = [("srcId", src_nodes), ("dstId", dst_nodes)]
    if spec.type in ONE_TO_MANY:
        ends.reverse()
    found = pairs.repartition(ends[0][0]).groupBy("srcId", "dstId").agg(F.max("_stored").alias("_stored"))
    for end, nodes in ends:
        keys = nodes.select(F.col(nodes.columns[0]).alias(end), F.lit(True).alias(f"_{end}"))
        found = found.join(keys, end, "left")
    exist = F.col("_srcId").isNotNull() & F.col("_dstId").isNotNull()
    return found.select("srcId", "dstId", (F.col("_stored") | exist).alias("loaded"))


def _edge_prop(c: Column, prop: Prop) -> Column:
    if prop.kind == "long":
        return to_integer(c)
    if prop.kind == "double":
        return to_float(c)
    return c


class StaticInputs:
    """Node and edge tables of one source folder, built lazily and shared.

    ``rows`` overrides the input rows of a label or edge type, for instance
    with interchange files read back from CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        events: EventInputs | None = None,
        rows: dict[str, tuple[DataFrame, str | None]] | None = None,
        existing: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.src = Sources(spark, folder)
        self.events = events or EventInputs(spark, folder)
        self._rows = dict(rows or {})
        self._existing = dict(existing or {})
        self._memo: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}
        self._keys: DataFrame | None = None
        self._key_labels: set[str] = set()

    def use_stored_nodes(self, label: str, nodes: DataFrame) -> None:
        """Check later edges against an already written node table."""
        self._stored[label] = nodes
        self._memo.pop(f"nodes:{label}", None)

    def use_stored_edges(self, key: str, edges: DataFrame) -> None:
        """Use an already written edge table from now on."""
        self._memo[f"edges:{key}"] = edges

    def store_keys(self, *labels: str) -> StaticInputs:
        """Write the node keys of these labels once; edges loaded from now on are checked against them."""
        folder = new_run_dir(self.spark, "node-keys")
        write_tables({f"{folder}/label={label}": self.keys(label) for label in sorted(labels)})
        self._keys = self.spark.read.parquet(folder).select("label", "nodeId")
        self._key_labels = set(labels)
        return self

    def keys(self, label: str) -> DataFrame:
        """``nodeId`` of the label's nodes, stubs included."""
        if label in self._key_labels:
            return self._keys.where(F.col("label") == label).select("nodeId")
        return node_keys(self.nodes(label), NODE_SPECS[label])

    # -- inputs ------------------------------------------------------------
    def node_rows(self, label: str) -> tuple[DataFrame, str | None]:
        if label in self._rows:
            return self._rows[label]
        s = self.src
        if label == "Part":
            return as_interchange_text(X.parts(s.material)), None
        if label == "BOM":
            return as_interchange_text(X.boms(s.bom)), None
        if label == "BOMComponent":
            return as_interchange_text(X.bom_components(s.bom)), None
        if label in ("ProductSegment", "ProductionRouting"):
            return s.routing_segment, "ingest_seq"
        if label == "Process":
            return as_interchange_text(X.processes(s.processes)), None
        if label == "WorkOrder":
            keys = X.item_keys(X.sales_order_items(s.salesorder))
            return as_interchange_text(X.work_orders(s.kanban_produceinstruction, keys)), None
        if label == "SalesOrder":
            return as_interchange_text(X.sales_orders(s.salesorder)), None
        if label == "SalesOrderItem":
            return as_interchange_text(X.sales_order_items(s.salesorder)), None
        if label == "WorkCenter":
            return as_interchange_text(X.work_centers(s.workcenter)), None
        if label == "ProductionReport":
            return s.production_report, "ingest_seq"
        if label == "ProductionKanban":
            return s.production_kanban.select("productionKanbanId"), None
        if label == "Operator":
            return s.production_report.select("operatorId"), None
        if label == "OperationsSchedule":
            return s.production_kanban.select("operationsScheduleId"), None
        raise KeyError(f"no source feeds label {label}")

    def edge_rows(self, key: str) -> tuple[DataFrame, str | None]:
        if key in self._rows:
            return self._rows[key]
        s = self.src
        etype = EDGE_SPECS[key].type
        if etype == "HAS_BOM":
            return as_interchange_text(X.part_bom_edges(s.bom)), None
        if etype == "INCLUDES_COMPONENT":
            return as_interchange_text(X.bom_component_edges(s.bom)), None
        if etype == "CONSUMES_CHILD_PART":
            return as_interchange_text(X.component_part_edges(s.bom)), None
        if etype in ("HAS_ORDERED_SEGMENT", "REALIZES", "HAS_PRODUCTION_ROUTING"):
            return s.routing_segment, "ingest_seq"
        if etype == "HAS_ITEM":
            return s.salesorder.select(F.col("orderNo").alias("salesOrderId"), F.col("oid").alias("salesOrderItemId")), None
        if etype == "CREATES_WORK_ORDER":
            formal = s.kanban_produceinstruction.where(
                (F.col("ScheduleType") == X.FORMAL_SCHEDULE) & (F.col("IsMarkAsDelete") == X.NOT_DELETED)
            )
            return formal.select(F.col("OrderOid").alias("salesOrderItemId"), F.col("WorkOrderNo").alias("workOrderId")), None
        if etype == "REQUIRED_PART":
            return as_interchange_text(X.sales_order_items(s.salesorder)), None
        if etype in ("HAS_PRODUCTION_KANBAN", "BELONGS_TO_WORK_ORDER", "EXECUTES_PRODUCT_SEGMENT", "SCHEDULED_AT_WORK_CENTER"):
            return s.production_kanban, "ingest_seq"
        if key in ("FOR_PRODUCT_SEGMENT", "ProductionReport-PERFORMED_BY-Operator", "ProductionReport-RELATES_TO-ProductionKanban"):
            return s.production_report, "ingest_seq"
        raise KeyError(f"no source feeds edge {key}")

    # -- loaded tables -----------------------------------------------------
    def loaded_nodes(self, label: str) -> DataFrame:
        """The label's nodes from its own rows (no stubs)."""
        memo = f"loaded:{label}"
        if memo not in self._memo:
            rows, order = self.node_rows(label)
            self._memo[memo] = load_nodes(self._existing.get(label), rows, NODE_SPECS[label], order)
        return self._memo[memo]

    def nodes(self, label: str) -> DataFrame:
        """The label's nodes including stubs created by events."""
        memo = f"nodes:{label}"
        if memo not in self._memo and label in self._stored:
            self._memo[memo] = self._stored[label]
        if memo not in self._memo:
            spec = NODE_SPECS[label]
            nodes = self.loaded_nodes(label)
            if label == "WorkOrder":
                nodes = with_stubs(nodes, spec, self.events.accepted.where(non_empty("workOrderId")).select("workOrderId"))
            elif label == "ProductSegment":
                nodes = with_stubs(nodes, spec, self.events.accepted.where(non_empty("productSegmentId")).select("productSegmentId"))
            self._memo[memo] = nodes
        return self._memo[memo]

    def edges(self, key: str) -> DataFrame:
        memo = f"edges:{key}"
        if memo not in self._memo:
            spec = EDGE_SPECS[key]
            rows, order = self.edge_rows(key)
            src, dst = self.keys(spec.src_label), self.keys(spec.dst_label)
            pending = self._existing.get(f"pending:{key}")
            self._memo[memo] = load_edges(self._existing.get(key), rows, spec, src, dst, order, pending)
        return self._memo[memo]

    def offers(self, key: str) -> DataFrame:
        """All offered edges of ``key``, those that earlier loads parked included."""
        rows, order = self.edge_rows(key)
        offered = offered_edge_rows(rows, EDGE_SPECS[key], order)
        parked = self._existing.get(f"pending:{key}")
        return offered if parked is None else offered.unionByName(parked)

    def pending(self, key: str) -> DataFrame:
        """Offered edges of ``key`` still waiting for an endpoint node."""
        # a rerun offers the rows again that wait already
        return pending_edges(self.offers(key).distinct(), self.edges(key))

    def write_edges(self, key: str, graph_dir: str, work_dir: str) -> int:
        """Write the edges of ``key`` and those that wait for a node; returns how many edges there are."""
        spec = EDGE_SPECS[key]
        path, parked = (f"{graph_dir}/{kind}/edgeKey={key}" for kind in ("edges", "pending"))
        if spec.set_on_create:
            count = write_table(_as_partition(self.edges(key)), path)
            self.use_stored_edges(key, self.spark.read.parquet(path).select(*_edge_columns(key)))
            write_table(_as_partition(self.pending(key), self.edge_rows(key)[1]), parked)
            return count
        src, dst = self.keys(spec.src_label), self.keys(spec.dst_label)
        checked = checked_edges(self._existing.get(key), self.offers(key), spec, src, dst)
        write_table(checked, f"{work_dir}/{key}")
        checked = self.spark.read.schema(checked.schema).parquet(f"{work_dir}/{key}")
        count = write_table(_as_partition(checked.where("loaded")), path)
        write_table(_as_partition(checked.where("NOT loaded"), "_none"), parked)
        return count

    def checked_offers(self, keys: Sequence[str]) -> DataFrame:
        """Distinct ``edgeKey, srcId, dstId`` that the feeds offer, with ``loadable``: whether both nodes exist.

        A feed is read once for all edge types it offers, and all ends are checked against one table of keys.
        """
        feeds: dict[int, tuple[DataFrame, list[str]]] = {}
        for key in keys:
            rows, _ = self.edge_rows(key)
            feeds.setdefault(id(rows), (rows, []))[1].append(key)
        offers = []
        for rows, own in feeds.values():
            specs = [EDGE_SPECS[key] for key in own]
            aliases = {f"_src{i}": spec.src_aliases for i, spec in enumerate(specs)}
            aliases |= {f"_dst{i}": spec.dst_aliases for i, spec in enumerate(specs)}
            ends = [
                F.struct(
                    F.lit(key).alias("edgeKey"),
                    F.lit(spec.src_label).alias("srcLabel"),
                    F.lit(spec.dst_label).alias("dstLabel"),
                    strip_ws(f"_src{i}").alias("srcId"),
                    strip_ws(f"_dst{i}").alias("dstId"),
                )
                for i, (key, spec) in enumerate(zip(own, specs, strict=True))
            ]
            offers.append(resolve_aliases(rows, aliases, ignore_case=True).select(F.inline(F.array(*ends))))
        found = reduce(DataFrame.unionByName, offers).where(non_empty("srcId") & non_empty("dstId")).distinct()
        self.store_keys(*{label for key in keys for label in (EDGE_SPECS[key].src_label, EDGE_SPECS[key].dst_label)})
        for end in ("src", "dst"):
            ends = self._keys.select(F.col("label").alias(f"{end}Label"), F.col("nodeId").alias(f"{end}Id"))
            found = flag_match(found, ends, [f"{end}Label", f"{end}Id"], f"{end}_found")
        return found.select("edgeKey", "srcId", "dstId", (F.col("src_found") & F.col("dst_found")).alias("loadable"))


STATIC_NODE_LABELS = (
    "Part",
    "BOM",
    "BOMComponent",
    "ProductSegment",
    "ProductionRouting",
    "Process",
    "WorkOrder",
    "SalesOrder",
    "SalesOrderItem",
    "WorkCenter",
    "ProductionReport",
    "ProductionKanban",
    "Operator",
    "OperationsSchedule",
)

# Labels whose rows come from extracts and therefore pass through interchange files.
_INTERCHANGE_NODES = ("Part", "BOM", "BOMComponent", "Process", "WorkOrder", "SalesOrder", "SalesOrderItem", "WorkCenter")
_INTERCHANGE_EDGES = ("HAS_BOM", "INCLUDES_COMPONENT", "CONSUMES_CHILD_PART", "REQUIRED_PART")


# Edge types whose source has many edges and whose target has few.
ONE_TO_MANY = ("INCLUDES_COMPONENT", "HAS_ITEM", "CREATES_WORK_ORDER", "HAS_PRODUCTION_KANBAN")


def typed_edge_table(edges: DataFrame, key: str) -> DataFrame:
    """An edge table as ``edgeType, srcId, dstId``."""
    return edges.select(F.lit(EDGE_SPECS[key].type).alias("edgeType"), "srcId", "dstId")


def _edge_union(inputs: StaticInputs, keys: tuple[str, ...]) -> DataFrame:
    """The edges of several types, each written as a table of its own."""
    inputs.store_keys(*{label for k in keys for label in (EDGE_SPECS[k].src_label, EDGE_SPECS[k].dst_label)})
    folder = new_run_dir(inputs.spark, "edges")
    write_tables({f"{folder}/{k}": inputs.edges(k) for k in keys})
    return reduce(DataFrame.unionByName, [typed_edge_table(inputs.spark.read.parquet(f"{folder}/{k}"), k) for k in keys])


# ---------------------------------------------------------------------------
# Storage of a graph
# ---------------------------------------------------------------------------


def graph_table_path(graph_dir: str, kind: str, name: str) -> str:
    return f"{graph_dir.rstrip('/')}/{kind}s/{name}"


def _edge_columns(key: str) -> list[str]:
    spec = EDGE_SPECS[key]
    return ["srcId", "dstId", *[p.name for p in spec.props]] if spec.set_on_create else ["srcId", "dstId"]


def _as_partition(df: DataFrame, with_order: str | None = None) -> DataFrame:
    """An edge-type table in the shared edge layout: all property columns. Its folder names the ``edgeKey``."""
    cols = []
    for name, dtype in (("srcId", "string"), ("dstId", "string"), ("sequence", "bigint")):
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name))
    if with_order:
        order = F.col(with_order).cast("string") if with_order in df.columns else F.lit(None).cast("string")
        cols.append(order.alias("_order"))
    return df.select(*cols)


def read_graph(spark: SparkSession, graph_dir: str | None) -> dict[str, DataFrame]:
    """Stored node and edge tables, keyed by label and edge-spec key; missing tables are skipped.

    Edge types share one table partitioned by ``edgeKey``; reading one type
    prunes to its partition. Parked edges (``pending:<key>``) come back with
    the order column they were offered with.
    """
    out: dict[str, DataFrame] = {}
    if not graph_dir:
        return out
    for label in NODE_SPECS:
        path = graph_table_path(graph_dir, "node", label)
        if path_exists(spark, path):
            out[label] = spark.read.parquet(path)
    edges_path = f"{graph_dir.rstrip('/')}/edges"
    pending_path = f"{graph_dir.rstrip('/')}/pending"
    stored = spark.read.parquet(edges_path) if path_exists(spark, edges_path) else None
    parked = spark.read.parquet(pending_path) if path_exists(spark, pending_path) else None
    for key in EDGE_SPECS:
        if stored is not None:
            out[key] = stored.where(F.col("edgeKey") == key).select(*_edge_columns(key))
        if parked is not None:
            out[f"pending:{key}"] = _parked_rows(parked.where(F.col("edgeKey") == key), key)
    return out


def _parked_rows(parked: DataFrame, key: str) -> DataFrame:
    spec = EDGE_SPECS[key]
    if not spec.set_on_create:
        return parked.select("srcId", "dstId")
    return parked.select("srcId", "dstId", F.col("_order").cast("bigint").alias("ingest_seq"), "sequence")


def build_graph(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    existing_dir: str | None = None,
    via_interchange: bool = True,
) -> DataFrame:
    """Load the whole static graph into ``out_dir``, merged over ``existing_dir``.

    Extract-derived rows are written as interchange CSV and read back by
    header name as text, exactly as a separate extraction job would hand them
    over. Their order depends on how the job was split, so it decides nothing. The nodes that accepted event rows name are parsed once and
    written; node tables are written one per label, then every edge type is
    checked against the written nodes and written as its own part of one
    table partitioned by type. Returns ``kind, name, rows``.
    """
    raw_events = EventInputs(spark, folder)
    accepted_path = f"{out_dir}/work/accepted_events"
    write_table(raw_events.accepted.select("workOrderId", "productSegmentId"), accepted_path)
    events = EventInputs(spark, folder, accepted=spark.read.parquet(accepted_path))
    base = StaticInputs(spark, folder, events=events)
    rows: dict[str, tuple[DataFrame, str | None]] = {}
    if via_interchange:
        found = {label: (f"{out_dir}/interchange/n_{label}", base.node_rows(label)[0]) for label in _INTERCHANGE_NODES}
        found |= {key: (f"{out_dir}/interchange/r_{key}", base.edge_rows(key)[0]) for key in _INTERCHANGE_EDGES}

        def handed_over(item: tuple[str, DataFrame]) -> tuple[DataFrame, None]:
            path, extract = item
            write_interchange(extract, path)
            return read_interchange(spark, path), None

        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            rows = dict(zip(found, pool.map(handed_over, found.values()), strict=True))
    inputs = StaticInputs(spark, folder, events=events, rows=rows, existing=read_graph(spark, existing_dir))
    report = []
    graph_dir = f"{out_dir}/graph"
    paths = {label: graph_table_path(graph_dir, "node", label) for label in STATIC_NODE_LABELS}
    counts = write_tables({path: inputs.nodes(label) for label, path in paths.items()})
    for label, path in paths.items():
        inputs.use_stored_nodes(label, spark.read.parquet(path))
        report.append(("node", label, counts[path]))
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        edges = pool.map(lambda key: inputs.write_edges(key, graph_dir, f"{out_dir}/work/checked"), STATIC_EDGE_TYPES)
        report += [("edge", EDGE_SPECS[key].type, count) for key, count in zip(STATIC_EDGE_TYPES, edges, strict=True)]
    return spark.createDataFrame(report, "kind string, name string, rows bigint")


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def _nodes(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return StaticInputs(spark, folder).loaded_nodes(label)


def load_part_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "Part")


def load_bom_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "BOM")


def load_bom_component_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "BOMComponent")


def load_product_segment_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "ProductSegment")


def load_production_routing_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "ProductionRouting")


def load_process_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "Process")


def load_work_order_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "WorkOrder")


def load_sales_order_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "SalesOrder")


def load_sales_order_item_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "SalesOrderItem")


def load_work_center_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "WorkCenter")


def load_production_report_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes(spark, folder, "ProductionReport")


def load_key_only_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Key-only kanban, operator and operations-schedule nodes as ``label, nodeId``."""
    inputs = StaticInputs(spark, folder)
    parts = [
        inputs.loaded_nodes(label).select(F.lit(label).alias("label"), F.col(NODE_SPECS[label].key).alias("nodeId"))
        for label in ("ProductionKanban", "Operator", "OperationsSchedule")
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_bom_structure_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _edge_union(StaticInputs(spark, folder), ("HAS_BOM", "INCLUDES_COMPONENT", "CONSUMES_CHILD_PART"))


def load_kanban_edges(spark: SparkSession, folder: str) -> DataFrame:
    keys = ("HAS_PRODUCTION_KANBAN", "BELONGS_TO_WORK_ORDER", "EXECUTES_PRODUCT_SEGMENT", "SCHEDULED_AT_WORK_CENTER")
    return _edge_union(StaticInputs(spark, folder), keys)


def load_report_edges(spark: SparkSession, folder: str) -> DataFrame:
    keys = ("FOR_PRODUCT_SEGMENT", "ProductionReport-PERFORMED_BY-Operator", "ProductionReport-RELATES_TO-ProductionKanban")
    return _edge_union(StaticInputs(spark, folder), keys)


def load_routing_segment_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = StaticInputs(spark, folder).edges("HAS_ORDERED_SEGMENT")
    return edges.select(F.col("srcId").alias("productionRoutingId"), F.col("dstId").alias("segmentId"), "sequence")


def load_segment_process_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = StaticInputs(spark, folder).edges("REALIZES")
    return edges.select(F.col("srcId").alias("segmentId"), F.col("dstId").alias("processId"))


def load_part_routing_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = StaticInputs(spark, folder).edges("HAS_PRODUCTION_ROUTING")
    return edges.select(F.col("srcId").alias("partId"), F.col("dstId").alias("productionRoutingId"))


def load_order_item_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = StaticInputs(spark, folder).edges("HAS_ITEM")
    return edges.select(F.col("srcId").alias("salesOrderId"), F.col("dstId").alias("salesOrderItemId"))


def load_item_work_order_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = StaticInputs(spark, folder).edges("CREATES_WORK_ORDER")
    return edges.select(F.col("srcId").alias("salesOrderItemId"), F.col("dstId").alias("workOrderId"))


def load_item_part_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = StaticInputs(spark, folder).edges("REQUIRED_PART")
    return edges.select(F.col("srcId").alias("salesOrderItemId"), F.col("dstId").alias("partId"))


def build_static_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The whole static graph load onto an empty graph, in a fresh shared folder."""
    return build_graph(spark, folder, new_run_dir(spark, "static-graph"))
