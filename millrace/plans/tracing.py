"""From parts, lots and work orders to the sales orders and customers behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import utc_date
from millrace.functions.text import non_empty, strip_ws
from millrace.plans.bom import where_used
from millrace.plans.events import EventInputs, work_order_links
from millrace.plans.extracts import FORMAL_SCHEDULE, NOT_DELETED
from millrace.plans.reports import cycle_times
from millrace.plans.static_graph import StaticInputs
from millrace.sources.tables import Sources


def line_work_orders(instructions: DataFrame) -> DataFrame:
    """Distinct ``oid, workOrderId``: the order lines that formal, undeleted instructions serve."""
    formal = instructions.where((F.col("ScheduleType") == FORMAL_SCHEDULE) & (F.col("IsMarkAsDelete") == NOT_DELETED))
    pairs = formal.select(strip_ws("OrderOid").alias("oid"), strip_ws("WorkOrderNo").alias("workOrderId"))
    return pairs.where(non_empty("oid") & non_empty("workOrderId")).distinct()


def recall_impact(parts: DataFrame, used_in: DataFrame, salesorder: DataFrame, instructions: DataFrame) -> DataFrame:
    """What a recall of each part hits: assemblies, order lines, sales orders, customers, work orders.

    ``used_in`` holds ``partId, assemblyPartId`` at any level. An id that belongs to one product is
    counted with that product, and these counts add up over the products hit. Only ids shared by
    several products are followed one by one, so that none counts twice.
    """
    above = used_in.where("partId <> assemblyPartId").select("partId", F.col("assemblyPartId").alias("product"))
    hits = above.unionByName(parts.select("partId", F.col("partId").alias("product")))
    lines = salesorder.select(strip_ws("productNo").alias("product"), *[strip_ws(c).alias(c) for c in ("oid", "orderNo", "customer")])
    lines = lines.where(non_empty("product")).distinct()
    made_for = lines.select("product", "oid").join(line_work_orders(instructions), "oid")
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("id")) for k, c in
                      (("items", "oid"), ("orders", "orderNo"), ("customers", "customer"))])
    ids = lines.select("product", F.inline(kinds)).unionByName(
        made_for.select("product", F.lit("workOrders").alias("kind"), F.col("workOrderId").alias("id"))
    )
    ids = ids.where(non_empty("id")).distinct()
    homes = ids.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("products"), F.min("product").alias("product"))
    own = homes.where("products = 1").groupBy("product", "kind").agg(F.count(F.lit(1)).alias("found"))
    sold = lines.select("product", F.lit("lines").alias("kind"), F.lit(1).cast("bigint").alias("found")).distinct()
    shared = ids.join(homes.where("products > 1").select("kind", "id"), ["kind", "id"], "left_semi")
    followed = hits.join(shared, "product").select("partId", "kind", "id").distinct()
    counted = (
        hits.join(own.unionByName(sold), "product")
        .select("partId", "kind", "found")
        .unionByName(followed.select("partId", "kind", F.lit(1).cast("bigint").alias("found")))
    )
    names = ("items", "orders", "customers", "workOrders")
    reached = counted.groupBy("partId").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("found"))), F.lit(0)).alias(k) for k in names]
    )
    assemblies = above.groupBy("partId").agg(F.count(F.lit(1)).alias("assemblies"))
    return reached.join(assemblies, "partId", "left").select(
        "partId", F.coalesce("assemblies", F.lit(0)).cast("bigint").alias("assemblies"), *names
    )


def lots_to_orders(events: EventInputs, salesorder: DataFrame, instructions: DataFrame) -> DataFrame:
    """Each lot with the work orders, sales orders and customers it was made for, and when it was first seen.

    Events are reduced to one row per lot and work order before orders are looked up.
    """
    lots = events.attributes.select("eventId", F.col("attrs")["lotId"].alias("lotId")).where(non_empty(strip_ws("lotId")))
    seen = (
        lots.join(events.events.select("eventId", "occurredAt"), "eventId")
        .join(work_order_links(events.accepted), "eventId", "left")
        .groupBy("lotId", "workOrderId")
        .agg(F.min("occurredAt").alias("firstSeen"))
    )
    lines = salesorder.select(strip_ws("oid").alias("oid"), strip_ws("orderNo").alias("orderNo"), "customer")
    lines = lines.where(non_empty("orderNo"))
    customers = lines.groupBy("orderNo").agg(F.min("customer").alias("customerId"))
    served = line_work_orders(instructions).join(lines.select("oid", "orderNo").distinct(), "oid")
    orders = served.select("workOrderId", "orderNo").distinct().join(customers, "orderNo")
    return seen.join(orders, "workOrderId", "left").select("lotId", "workOrderId", "orderNo", "customerId", "firstSeen")


def line_progress(instructions: DataFrame, completions: DataFrame) -> DataFrame:
    """Per planned order line: its work orders, whether all are complete, and the UTC date of the last completion.

    ``completions`` holds ``workOrderId, completedAt``.
    """
    return line_work_orders(instructions).join(completions, "workOrderId", "left").groupBy("oid").agg(
        F.count(F.lit(1)).alias("planned"),
        (F.count(F.lit(1)) == F.count("completedAt")).alias("done"),
        utc_date(F.max("completedAt")).alias("doneOn"),
    )


def deliveries_on_time(salesorder: DataFrame, instructions: DataFrame, completions: DataFrame) -> DataFrame:
    """Per customer and due month: order lines completed on time or late, still open, or never planned.

    ``completions`` holds ``workOrderId, completedAt``. A line is complete on the UTC date on which the
    last of its work orders is.
    """
    lines = salesorder.withColumn("oid", strip_ws("oid")).where(non_empty("oid")).groupBy("oid").agg(
        F.min("orderDueDate").alias("dueDate"), F.min("customer").alias("customer")
    )
    done = F.col("done")
    return (
        lines.where(F.col("dueDate").isNotNull())
        .join(line_progress(instructions, completions), "oid", "left")
        .groupBy("customer", F.trunc("dueDate", "month").alias("dueMonth"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(done & (F.col("doneOn") <= F.col("dueDate"))).alias("onTime"),
            F.count_if(done & (F.col("doneOn") > F.col("dueDate"))).alias("late"),
            F.count_if(~done).alias("open"),
            F.count_if(F.col("planned").isNull()).alias("unplanned"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def part_recall_impact(spark: SparkSession, folder: str) -> DataFrame:
    graph = StaticInputs(spark, folder)
    src = graph.src
    return recall_impact(graph.nodes("Part").select("partId"), where_used(graph), src.salesorder, src.kanban_produceinstruction)


def lot_trace(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return lots_to_orders(EventInputs(spark, folder), src.salesorder, src.kanban_produceinstruction)


def on_time_delivery(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    completions = cycle_times(EventInputs(spark, folder)).select("workOrderId", "completedAt")
    return deliveries_on_time(src.salesorder, src.kanban_produceinstruction, completions)
