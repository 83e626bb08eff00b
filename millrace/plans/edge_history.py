"""Which NEXT edges each delivery of events added and removed.

The edges that stand at the end join neighbours in a thread's final order, and came with the later delivery of the two
events. Any other edge once skipped events that had yet to arrive. Each such edge is found from the first of
them to arrive: it joined the nearest events on both sides that had been delivered before. Only
events with an earlier delivery behind them can have come between two others. They are few, and so are the
steps to look past neighbours that came no earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.chains import DEFAULT_BUCKET_SECONDS, ordered_chain, with_extremes
from millrace.plans.events import EventInputs
from millrace.sources.storage import materialize

BUCKET_MEMBERS = 4096


def _edge_lives(line: DataFrame) -> DataFrame:
    """``fromEventId, toEventId, added, removed`` per thread; ``removed`` is NULL for edges that stand.

    ``line`` holds each thread's members in order: ``threadId, position, eventId, batch`` and the next member's ``next_item,
    next_batch``.
    """
    standing = line.where(F.col("next_item").isNotNull()).select(
        F.col("eventId").alias("fromEventId"),
        F.col("next_item").alias("toEventId"),
        F.greatest("batch", "next_batch").alias("added"),
        F.lit(None).cast("int").alias("removed"),
    )
    placed = line.select("threadId", "position", "eventId", "batch")
    seen = with_extremes(placed, "threadId", "position", "batch", F.floor(F.col("position") / BUCKET_MEMBERS))
    late = seen.where("_after < batch").select("threadId", "position", "batch")

    def side(step: int, name: str) -> DataFrame:
        beside = F.struct((F.col("position") - step).alias("of"), F.struct("position", "eventId", "batch").alias(name))
        return placed.select("threadId", beside.alias("n")).select("threadId", F.col("n.of").alias("position"), f"n.{name}")

    between = late.join(side(-1, "left"), ["threadId", "position"], "left").join(side(1, "right"), ["threadId", "position"], "left")
    between = materialize(between, job="late-events")
    unsettled = (F.col("left.batch") >= F.col("batch")) | (F.col("right.batch") >= F.col("batch"))
    while not between.where(unsettled).isEmpty():
        for name in ("left", "right"):
            # a neighbour that came no earlier is late itself and knows who stands beyond it
            beyond = between.select("threadId", F.col("position").alias("_place"), F.col(name).alias("_beyond"), F.lit(True).alias("_known"))
            here = (F.col(f"{name}.batch") >= F.col("batch")) & (F.col(f"{name}.position") == F.col("_place"))
            joined = between.withColumnRenamed("threadId", "_thread").join(beyond, (F.col("_thread") == F.col("threadId")) & here, "left")
            moved = F.when(F.col("_known"), F.col("_beyond")).otherwise(F.col(name))
            columns = [moved.alias(name) if c == name else F.col(c) for c in ("position", "batch", "left", "right")]
            between = joined.select(F.col("_thread").alias("threadId"), *columns)
        between = materialize(between, job="late-events")
    skipped = between.where(F.col("left").isNotNull() & F.col("right").isNotNull()).select(
        F.col("left.eventId").alias("fromEventId"),
        F.col("right.eventId").alias("toEventId"),
        F.greatest("left.batch", "right.batch").alias("added"),
        F.col("batch").alias("removed"),
    )
    return standing.unionByName(skipped.distinct())


def edge_changes(events: EventInputs) -> DataFrame:
    """``load_batch, fromEventId, toEventId, change`` for each edge that a delivery added or removed.

    Deliveries are numbered in the order in which their rows arrived. Two events can follow each other in two threads; their edge stands
    as long as it does in one.
    """
    first = events.accepted.groupBy("eventId", "threadId").agg(F.min("load_batch").alias("batch"))
    members = events.members.select("eventId", "threadId", "occurredAt").join(first, ["eventId", "threadId"])
    line = materialize(ordered_chain(members, "threadId", "eventId", "occurredAt", DEFAULT_BUCKET_SECONDS, ["batch"]), job="edge-history")
    edge = Window.partitionBy("fromEventId", "toEventId").orderBy("added", F.desc_nulls_first("removed"))
    never = F.lit(2**31 - 1)
    lives = _edge_lives(line).withColumn("end", F.coalesce("removed", never))
    until = F.max("end").over(edge.rowsBetween(Window.unboundedPreceding, -1))
    lives = lives.withColumn("until", until).withColumn("anew", F.col("until").isNull() | (F.col("added") > F.col("until")))
    lives = lives.withColumn("life", F.sum(F.col("anew").cast("int")).over(edge.rowsBetween(Window.unboundedPreceding, 0)))
    whole = lives.groupBy("fromEventId", "toEventId", "life").agg(F.min("added").alias("added"), F.max("end").alias("end"))
    change = F.struct(F.col("added").alias("load_batch"), F.lit("added").alias("change"))
    gone = F.when(F.col("end") < never, F.struct(F.col("end").alias("load_batch"), F.lit("removed").alias("change")))
    return whole.select("fromEventId", "toEventId", F.inline(F.array_compact(F.array(change, gone)))).select(
        "load_batch", "fromEventId", "toEventId", "change"
    )


def next_edge_changes(spark: SparkSession, folder: str) -> DataFrame:
    return edge_changes(EventInputs(spark, folder))
