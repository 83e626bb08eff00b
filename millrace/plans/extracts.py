"""Extraction jobs: ERP source tables to interchange tables for the graph load.

Each extract is a declarative DataFrame plan over one or two source tables.
Due-date windows are half-open ranges that Parquet can prune with its
statistics; the item-to-work-order hand-off is a key set applied as a
semi-join, so no id list ever passes through the driver. The configured run
writes every extract as an interchange CSV and reports its row count from the
write itself.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.codes import PART_TYPE_NAMES, decode, lifecycle_status
from millrace.functions.parse import to_decimal6, to_unsigned
from millrace.functions.text import blank_to_null, trim_spaces
from millrace.operators.relational import (
    distinct_rows,
    drop_columns,
    first_per_key,
    having_children,
    in_window,
    restrict_to_keys,
    select_columns,
    with_constants,
    with_parent,
)
from millrace.sources.interchange import write_interchange
from millrace.sources.keys import key_set, require_non_empty
from millrace.sources.sql_extract import sql_extract
from millrace.sources.storage import materialize, new_run_dir
from millrace.sources.tables import Sources

log = logging.getLogger(__name__)

# Configured due-date windows of the order and item extracts, [start, end).
ORDER_WINDOW = (dt.date(2025, 10, 1), dt.date(2026, 12, 1))
ITEM_WINDOW = (dt.date(2025, 10, 1), dt.date(2025, 12, 1))
# Work-order filters: formal schedule, not marked as deleted.
FORMAL_SCHEDULE = 2
NOT_DELETED = "N"
# Constants the order extract adds.
ORDER_CURRENCY = "TWD"
ORDER_STATUS = "confirmed"
# Default unit of measure when a source gives none.
DEFAULT_UOM = "EA"
# Kanbans of given work orders: an extract stated as SQL, with the columns its file holds.
KANBAN_COLUMNS = (
    "productionKanbanId",
    "isControl",
    "isTaktPoint",
    "isMarkAsDelete",
    "expectStartDatetime",
    "expectEndDatetime",
    "quantityPlanned",
    "quantityCompleted",
)
KANBAN_SQL = f"""
SELECT workOrderId, {", ".join(KANBAN_COLUMNS)}
FROM kanban_feed LEFT SEMI JOIN work_order_keys USING (workOrderId)
WHERE isMarkAsDelete = :no_deleted
"""


def sales_orders(salesorder: DataFrame, start=ORDER_WINDOW[0], end=ORDER_WINDOW[1]) -> DataFrame:
    """Order headers: lines due in [start, end) grouped by order number.

    The window filters lines first; each minimum (creation time, due date,
    customer) is taken on its own, so the three can come from different lines.
    """
    due = in_window(salesorder, "orderDueDate", start, end)
    grouped = due.groupBy("orderNo").agg(
        F.min("createDatetime").alias("orderDate"),
        F.min("orderDueDate").alias("orderRequestedDueDate"),
        F.min("customer").alias("customerId"),
    )
    return with_constants(
        grouped.withColumn("salesOrderId", F.col("orderNo")),
        currency=F.lit(ORDER_CURRENCY),
        salesOrderStatus=F.lit(ORDER_STATUS),
    ).select("salesOrderId", "orderNo", "orderDate", "orderRequestedDueDate", "currency", "customerId", "salesOrderStatus")


def sales_order_items(salesorder: DataFrame, start=ITEM_WINDOW[0], end=ITEM_WINDOW[1]) -> DataFrame:
    """Distinct order-line records due in [start, end); values pass unchanged."""
    due = in_window(salesorder, "orderDueDate", start, end)
    return due.select(
        F.col("oid").alias("salesOrderItemId"),
        F.col("seqNo"),
        F.col("productNo").alias("partId"),
        F.col("orderQty").alias("requiredQuantity"),
        F.col("orderDueDate").alias("itemRequestedDueDate"),
    ).distinct()


def item_keys(items: DataFrame) -> DataFrame:
    """The key set handed from the item extract to the work-order extract."""
    return key_set(items, "salesOrderItemId")


def work_order_rows(
    instructions: DataFrame,
    keys: DataFrame,
    schedule_type: int = FORMAL_SCHEDULE,
    delete_flag: str = NOT_DELETED,
    keep_item: bool = False,
) -> DataFrame:
    """Instructions serving the given items, with lifecycle status; repeats kept."""
    kept = restrict_to_keys(instructions, keys, "OrderOid").where(
        (F.col("ScheduleType") == schedule_type) & (F.col("IsMarkAsDelete") == delete_flag)
    )
    cols = [
        F.col("WorkOrderNo").alias("workOrderId"),
        F.col("WorkOrderNo").alias("workOrderNo"),
        lifecycle_status("ActualStartTime", "ActualEndTime").alias("workOrderStatus"),
        F.col("RequestQuantity").alias("workOrderQuantityPlanned"),
    ]
    if keep_item:
        cols.append(F.col("OrderOid").alias("salesOrderItemId"))
    return kept.select(*cols)


def work_orders(
    instructions: DataFrame,
    keys: DataFrame,
    schedule_type: int = FORMAL_SCHEDULE,
    delete_flag: str = NOT_DELETED,
) -> DataFrame:
    """One row per work order, sorted by number.

    Status and quantity come together from one of the work order's rows: the
    first by item id, status and quantity, which is a total order over the
    distinct candidates and so gives the same row on every run.
    """
    rows = work_order_rows(instructions, keys, schedule_type, delete_flag, keep_item=True)
    one = first_per_key(
        rows.select("workOrderNo", "salesOrderItemId", "workOrderStatus", "workOrderQuantityPlanned"),
        "workOrderNo",
        ["salesOrderItemId", "workOrderStatus", "workOrderQuantityPlanned"],
    )
    return one.select(
        F.col("workOrderNo").alias("workOrderId"),
        "workOrderNo",
        "workOrderStatus",
        "workOrderQuantityPlanned",
    ).orderBy("workOrderNo")


def parts(material: DataFrame) -> DataFrame:
    """Part records: trimmed ids, decoded types, blank-to-NULL names, default unit."""
    return material.where(F.col("PartNo").isNotNull()).select(
        trim_spaces("PartNo").alias("partId"),
        blank_to_null("PartName").alias("partName"),
        decode("PartType", PART_TYPE_NAMES).alias("partType"),
        blank_to_null("PartSpec").alias("partSpec"),
        F.coalesce(blank_to_null("ProduceUnit"), F.lit(DEFAULT_UOM)).alias("uom"),
    ).distinct()


def boms(bom: DataFrame) -> DataFrame:
    """BOM headers: each row named as a parent, with the part it builds.

    A parent id that matches no row yields one all-NULL row.
    """
    children = with_parent(bom, "UUID", "ParentUUID", ["PartNo"]).where(F.col("ParentUUID").isNotNull())
    return distinct_rows(children.select(F.col("parent_UUID").alias("bomId"), trim_spaces("parent_PartNo").alias("forPartId")))


def bom_components(bom: DataFrame) -> DataFrame:
    """Component lines: rows with a parent and a part, normalised; repeats kept."""
    return bom.where(F.col("ParentUUID").isNotNull() & F.col("PartNo").isNotNull()).select(
        F.col("UUID").alias("bomComponentId"),
        F.col("ParentUUID").alias("bomId"),
        trim_spaces("PartNo").alias("childPartId"),
        to_unsigned("Seq").alias("componentNo"),
        to_decimal6("Quantity").alias("quantity"),
        F.coalesce(blank_to_null("Unit"), F.lit(DEFAULT_UOM)).alias("uom"),
        F.lit(None).cast("double").alias("scrapRate"),
        blank_to_null("groupCode").alias("altGroup"),
        blank_to_null("Type").alias("partType"),
        F.lit("").alias("effectiveFrom"),
        F.coalesce(F.col("ExpireDatetime"), F.col("ValidDatetime")).alias("effectiveTo"),
        F.coalesce(F.col("Spec"), F.lit("")).alias("note"),
    )


def processes(process: DataFrame) -> DataFrame:
    """Process records renamed for the graph; outsourcing flag always 'N'."""
    return process.select(
        "processId",
        F.col("processName").alias("name"),
        F.lit("N").alias("isOutsourced"),
        F.col("CreateDatetime").alias("createDatetime"),
        F.col("UpdateDatetime").alias("updateDatetime"),
    )


def work_centers(workcenter: DataFrame) -> DataFrame:
    """Work-center records with an empty status column."""
    return workcenter.select("workCenterId", "workCenterName", "region", "calendarId", F.lit("").alias("workCenterStatus"))


def part_bom_edges(bom: DataFrame) -> DataFrame:
    """Part-to-BOM links for header rows that have at least one child."""
    headers = having_children(bom, "UUID", "ParentUUID").where(F.col("PartNo").isNotNull())
    return distinct_rows(headers.select(trim_spaces("PartNo").alias("partId"), F.col("UUID").alias("bomId")))


def bom_component_edges(bom: DataFrame) -> DataFrame:
    """BOM-to-component links from parent ids, rows without a part included."""
    return (
        bom.where(F.col("ParentUUID").isNotNull() & F.col("UUID").isNotNull())
        .select(F.col("ParentUUID").alias("bomId"), F.col("UUID").alias("bomComponentId"))
        .distinct()
    )


def component_part_edges(bom: DataFrame) -> DataFrame:
    """Component-to-part links with trimmed part numbers, roots included."""
    return (
        bom.where(F.col("UUID").isNotNull() & F.col("PartNo").isNotNull())
        .select(F.col("UUID").alias("bomComponentId"), trim_spaces("PartNo").alias("childPartId"))
        .distinct()
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def extract_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sales_orders(Sources(spark, folder).salesorder)


def extract_sales_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return sales_order_items(Sources(spark, folder).salesorder)


def item_key_set(spark: SparkSession, folder: str) -> DataFrame:
    return item_keys(sales_order_items(Sources(spark, folder).salesorder))


def union_key_sets_of_lines_and_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union of order-line ids and the line ids instructions point to."""
    from millrace.sources.keys import union_key_sets

    src = Sources(spark, folder)
    return union_key_sets([(src.salesorder, "oid"), (src.kanban_produceinstruction, "OrderOid")])


def extract_work_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return work_order_rows(src.kanban_produceinstruction, item_keys(sales_order_items(src.salesorder)))


def write_extract(df: DataFrame, job: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Write an extract's interchange file to a fresh folder and log its row count; returns the rows.

    The extract runs once: the file is written from its stored result, sorted by ``order``.
    """
    stored = materialize(df, job=job)
    stored = stored.orderBy(*order) if order else stored
    path = new_run_dir(df.sparkSession, f"{job}-csv")
    log.info("%s: %d rows written to %s", job, write_interchange(stored, path), path)
    return stored


def extract_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The work-order job: fails when no item keys exist, else writes one row per work order, by number."""
    src = Sources(spark, folder)
    keys = require_non_empty(item_keys(sales_order_items(src.salesorder)), "item key set")
    return write_extract(work_orders(src.kanban_produceinstruction, keys), "work-orders", ("workOrderNo",))


def shaped(rows: DataFrame, distinct: bool = False, drop: tuple[str, ...] = (), select: tuple[str, ...] = ()) -> DataFrame:
    """An extract's column options, in this order: drop repeated rows, drop columns, select columns."""
    rows = drop_columns(distinct_rows(rows) if distinct else rows, drop)
    return select_columns(rows, select) if select else rows


def extract_production_kanbans(spark: SparkSession, folder: str) -> DataFrame:
    """The kanbans of the extracted work orders, by an extract stated as SQL, written as a file."""
    src = Sources(spark, folder)
    orders = work_orders(src.kanban_produceinstruction, item_keys(sales_order_items(src.salesorder)))
    rows = sql_extract(
        spark,
        KANBAN_SQL,
        {"no_deleted": NOT_DELETED},
        {"kanban_feed": src.production_kanban},
        {"work_order_keys": key_set(orders, "workOrderId")},
    )
    return write_extract(shaped(rows, distinct=True, drop=("workOrderId",), select=KANBAN_COLUMNS), "kanbans")


def extract_parts(spark: SparkSession, folder: str) -> DataFrame:
    return parts(Sources(spark, folder).material)


def extract_boms(spark: SparkSession, folder: str) -> DataFrame:
    return boms(Sources(spark, folder).bom)


def extract_bom_components(spark: SparkSession, folder: str) -> DataFrame:
    return bom_components(Sources(spark, folder).bom)


def extract_processes(spark: SparkSession, folder: str) -> DataFrame:
    return processes(Sources(spark, folder).processes)


def extract_work_centers(spark: SparkSession, folder: str) -> DataFrame:
    return work_centers(Sources(spark, folder).workcenter)


def extract_part_bom_edges(spark: SparkSession, folder: str) -> DataFrame:
    return part_bom_edges(Sources(spark, folder).bom)


def extract_bom_component_edges(spark: SparkSession, folder: str) -> DataFrame:
    return bom_component_edges(Sources(spark, folder).bom)


def extract_component_part_edges(spark: SparkSession, folder: str) -> DataFrame:
    return component_part_edges(Sources(spark, folder).bom)


# ---------------------------------------------------------------------------
# The configured run: five extracts in dependency order, written as CSV
# ---------------------------------------------------------------------------

CONFIGURED_JOBS = ("n_SalesOrder", "n_SalesOrderItem", "n_WorkOrder", "n_Process", "n_WorkCenter")


class EmptyExtractError(RuntimeError):
    """Raised by the configured run when ``fail_on_empty`` is set and an extract is empty."""


def configured_extracts(src: Sources, item_file: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five configured extracts; work orders read keys from the item file when given."""
    items = sales_order_items(src.salesorder)
    keys = item_keys(item_file if item_file is not None else items)
    return {
        "n_SalesOrder": sales_orders(src.salesorder),
        "n_SalesOrderItem": items,
        "n_WorkOrder": work_order_rows(src.kanban_produceinstruction, keys),
        "n_Process": processes(src.processes),
        "n_WorkCenter": work_centers(src.workcenter),
    }


def run_configured_extracts(
    spark: SparkSession, folder: str, out_dir: str, fail_on_empty: bool = False
) -> DataFrame:
    """Write the five extracts as CSV under ``out_dir``; returns ``job, rows``.

    Work orders run after the item file is written and read their keys from
    it, as text, so ids such as '001' keep their form.
    """
    from millrace.sources.interchange import read_interchange

    src = Sources(spark, folder)
    counts: dict[str, int] = {}
    plan = configured_extracts(src)
    for job in ("n_SalesOrder", "n_SalesOrderItem"):
        counts[job] = write_interchange(plan[job], f"{out_dir}/{job}")
    item_file = read_interchange(spark, f"{out_dir}/n_SalesOrderItem", with_order=False)
    plan = configured_extracts(src, item_file=item_file)
    for job in ("n_WorkOrder", "n_Process", "n_WorkCenter"):
        counts[job] = write_interchange(plan[job], f"{out_dir}/{job}")
    empty = [job for job in CONFIGURED_JOBS if counts[job] == 0]
    if fail_on_empty and empty:
        raise EmptyExtractError(f"empty extracts: {', '.join(empty)}")
    return spark.createDataFrame([(job, counts[job]) for job in CONFIGURED_JOBS], "job string, rows bigint")


def configured_extraction_run(spark: SparkSession, folder: str) -> DataFrame:
    """The configured run into a fresh folder under the shared root."""
    return run_configured_extracts(spark, folder, new_run_dir(spark, "extracts"))


def empty_output_check(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the configured extracts that return no rows."""
    src = Sources(spark, folder)
    counted = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(job).alias("job"), "rows")
        for job, df in configured_extracts(src).items()
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out.where(F.col("rows") == 0).select("job")
