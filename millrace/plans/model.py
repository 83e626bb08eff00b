"""The graph model as data: node labels and edge types with their column aliases.

A node spec names the stored key, the header spellings it may arrive under,
and typed properties with their own spellings. An edge spec names its
(source label, type, target label) triple - two triples share the names
PERFORMED_BY and RELATES_TO, so edge tables are keyed by the whole triple -
and the spellings of both endpoints. ``id`` and ``id2`` are the last
fallbacks for a key and for an edge's target.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Prop:
    """A node or edge property: stored name, accepted spellings, type."""

    name: str
    aliases: tuple[str, ...]
    kind: str = "string"  # string | double | long | date | instant | text_timestamp


@dataclass(frozen=True)
class NodeSpec:
    label: str
    key: str
    key_aliases: tuple[str, ...]
    props: tuple[Prop, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key, *[p.name for p in self.props]]


@dataclass(frozen=True)
class EdgeSpec:
    src_label: str
    type: str
    dst_label: str
    src_aliases: tuple[str, ...]
    dst_aliases: tuple[str, ...]
    props: tuple[Prop, ...] = field(default=())
    set_on_create: bool = False

    @property
    def name(self) -> str:
        return f"{self.src_label}-{self.type}-{self.dst_label}"


def _p(name: str, *aliases: str, kind: str = "string") -> Prop:
    return Prop(name, aliases or (name,), kind)


NODE_SPECS: dict[str, NodeSpec] = {
    s.label: s
    for s in [
        NodeSpec("Part", "partId", ("partId", "partNo", "id"), (_p("name", "name", "partName"), _p("uom"))),
        NodeSpec("BOM", "bomId", ("bomId", "id"), (_p("version"), _p("siteId"), _p("note"))),
        NodeSpec(
            "BOMComponent",
            "bomComponentId",
            ("bomComponentId", "componentId", "id"),
            (
                _p("quantity", kind="double"),
                _p("uom"),
                _p("effectiveFrom", "effectiveFrom", "bomEffectiveFrom"),
                _p("effectiveTo", "effectiveTo", "bomEffectiveTo"),
                _p("sequence", "sequence", "componentNo", kind="long"),
            ),
        ),
        NodeSpec(
            "ProductSegment",
            "segmentId",
            ("segmentId", "productSegmentId", "id"),
            (_p("sequence", kind="long"), _p("name", "name", "segmentName")),
        ),
        NodeSpec(
            "ProductionRouting",
            "productionRoutingId",
            ("productionRoutingId", "routingId", "id"),
            (_p("version", "version", "routingVersion"), _p("siteId")),
        ),
        NodeSpec("Process", "processId", ("processId", "id"), (_p("name"),)),
        NodeSpec(
            "WorkOrder",
            "workOrderId",
            ("workOrderId", "workOrderNo", "woId", "id"),
            (
                _p("status", "status", "workOrderStatus"),
                _p("qtyPlanned", "qtyPlanned", "workOrderQuantityPlanned", kind="double"),
                _p("workOrderNo"),
                _p("partId", "partId", "partNo"),
                _p("startDate", kind="date"),
                _p("dueDate", kind="date"),
            ),
        ),
        NodeSpec(
            "SalesOrder",
            "salesOrderId",
            ("salesOrderId", "orderNo", "id"),
            (_p("orderDate", kind="date"), _p("customerCode", "customerCode", "customerId"), _p("orderNo")),
        ),
        NodeSpec(
            "SalesOrderItem",
            "salesOrderItemId",
            ("salesOrderItemId", "orderItemId", "itemId", "id"),
            (
                _p("lineNo", "lineNo", "seqNo", kind="long"),
                _p("partId", "partId", "partNo"),
                _p("qtyOrdered", "qtyOrdered", "requiredQuantity", kind="double"),
                _p("dueDate", "dueDate", "itemRequestedDueDate", kind="date"),
            ),
        ),
        NodeSpec(
            "WorkCenter",
            "workCenterId",
            ("workCenterId", "id"),
            (_p("name", "name", "workCenterName"), _p("department"), _p("region")),
        ),
        NodeSpec(
            "ProductionReport",
            "productionReportId",
            ("productionReportId", "reportId", "id"),
            (
                _p("qty", "qty", "quantityCompleted", kind="double"),
                _p("reportTime", "reportTime", "actualEndTime", kind="instant"),
            ),
        ),
        NodeSpec("ProductionKanban", "productionKanbanId", ("productionKanbanId", "kanbanId", "id")),
        NodeSpec("Operator", "operatorId", ("operatorId", "agentId", "id")),
        NodeSpec("WarehouseClerk", "warehouseClerkId", ("warehouseClerkId", "agentId", "id")),
        NodeSpec("Subcontractor", "subcontractorId", ("subcontractorId", "agentId", "id")),
        NodeSpec("System", "name", ("name", "systemName", "id")),
        NodeSpec("ActualDataBox", "actualDataBoxId", ("actualDataBoxId", "id")),
        NodeSpec("OperationsSchedule", "operationsScheduleId", ("operationsScheduleId", "id")),
        NodeSpec("ProcessDataBox", "processDataBoxId", ("processDataBoxId", "id")),
        NodeSpec(
            "OutsourcedGoodsReceipt", "ogrId", ("ogrId", "docId", "outsourcedGoodsReceiptId", "id")
        ),
    ]
}


def _endpoints(label: str, fallback: str) -> tuple[str, ...]:
    aliases = [a for a in NODE_SPECS[label].key_aliases if a != "id"]
    return (*aliases, fallback)


def _edge(src: str, etype: str, dst: str, src_first: tuple[str, ...] = (), dst_first: tuple[str, ...] = (), **kw) -> EdgeSpec:
    src_aliases = tuple(dict.fromkeys((*src_first, *_endpoints(src, "id"))))
    dst_aliases = tuple(dict.fromkeys((*dst_first, *_endpoints(dst, "id2"))))
    return EdgeSpec(src, etype, dst, src_aliases, dst_aliases, **kw)


EDGE_SPECS: dict[str, EdgeSpec] = {
    s.type if s.type not in ("PERFORMED_BY", "RELATES_TO") else s.name: s
    for s in [
        _edge("Part", "HAS_BOM", "BOM"),
        _edge("BOM", "INCLUDES_COMPONENT", "BOMComponent"),
        _edge("BOMComponent", "CONSUMES_CHILD_PART", "Part", dst_first=("childPartId",)),
        _edge(
            "ProductionRouting",
            "HAS_ORDERED_SEGMENT",
            "ProductSegment",
            props=(Prop("sequence", ("sequence", "seq"), "long"),),
            set_on_create=True,
        ),
        _edge("ProductSegment", "REALIZES", "Process"),
        _edge("ProductSegment", "HAS_ACTUAL_DATA_BOX", "ActualDataBox"),
        _edge("Part", "HAS_PRODUCTION_ROUTING", "ProductionRouting"),
        _edge("SalesOrder", "HAS_ITEM", "SalesOrderItem"),
        _edge("SalesOrderItem", "CREATES_WORK_ORDER", "WorkOrder"),
        _edge("SalesOrderItem", "REQUIRED_PART", "Part"),
        _edge("OperationsSchedule", "HAS_PRODUCTION_KANBAN", "ProductionKanban"),
        _edge("ProductionKanban", "BELONGS_TO_WORK_ORDER", "WorkOrder"),
        _edge("ProductionKanban", "EXECUTES_PRODUCT_SEGMENT", "ProductSegment"),
        _edge("ProductionKanban", "SCHEDULED_AT_WORK_CENTER", "WorkCenter"),
        _edge("ProductionReport", "FOR_PRODUCT_SEGMENT", "ProductSegment"),
        _edge("ProductionReport", "PERFORMED_BY", "Operator"),
        _edge("ProductionReport", "RELATES_TO", "ProductionKanban"),
        _edge("Process", "HAS_PROCESS_DATA_BOX", "ProcessDataBox"),
    ]
}

# The static edge types the source tables feed, in load order.
STATIC_EDGE_TYPES = (
    "HAS_BOM",
    "INCLUDES_COMPONENT",
    "CONSUMES_CHILD_PART",
    "HAS_ORDERED_SEGMENT",
    "REALIZES",
    "HAS_PRODUCTION_ROUTING",
    "HAS_ITEM",
    "CREATES_WORK_ORDER",
    "REQUIRED_PART",
    "HAS_PRODUCTION_KANBAN",
    "BELONGS_TO_WORK_ORDER",
    "EXECUTES_PRODUCT_SEGMENT",
    "SCHEDULED_AT_WORK_CENTER",
    "FOR_PRODUCT_SEGMENT",
    "ProductionReport-PERFORMED_BY-Operator",
    "ProductionReport-RELATES_TO-ProductionKanban",
)
