"""Structured Streaming ingest of event deliveries.

The event log arrives as delivery files. A file-source stream reads them in
arrival order and a ``foreachBatch`` sink keeps a set of tables current under
one store folder:

* ``rows``        accepted rows, stripped and parsed (the input of every rebuild)
* ``quarantine``  rejected rows with their reasons
* ``events``      new or changed first-row versions of events
* ``links/*``     thread, work-order, segment, agent, system and receipt links
* ``attrs``       parsed attribute maps, merged at read time
* ``hourly``      +1 / -1 count deltas per (hour, event type)
* ``next``        the rebuilt NEXT edges of every thread a batch touched

Every table is written per micro-batch into ``<table>/batch_id=<n>`` and a
replayed batch overwrites its own folder, so restarting from the stream's
checkpoint neither loses nor doubles a row. Merge rules are all "first by
ingest_seq" or "latest version", so the final tables do not depend on which
micro-batch a row arrived in. The read-side views combine the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from millrace.functions.parse import json_object_to_map, utc_hour
from millrace.functions.text import non_empty
from millrace.operators.chains import ordered_chain
from millrace.operators.upsert import merge_maps
from millrace.plans.events import (
    REQUIRED_FIELDS,
    agent_links,
    classify,
    clean_event_rows,
    receipt_rows,
    segment_rows,
    system_rows,
    work_order_rows,
)
from millrace.sources.storage import path_exists

EVENT_LOG_SCHEMA = StructType(
    [
        *[
            StructField(c, StringType())
            for c in (
                "eventId",
                "eventType",
                "occurredAt",
                "threadId",
                "salesOrderId",
                "workOrderId",
                "productSegmentId",
                "agentId",
                "agentRole",
                "sourceSystem",
                "docId",
                "attrs",
            )
        ],
        StructField("load_batch", IntegerType()),
        StructField("ingest_seq", LongType()),
    ]
)


def agent_rows(accepted: DataFrame) -> DataFrame:
    """What each row says of its agent. The first row of all batches decides the role, so that is left to the reader."""
    return accepted.where(non_empty("agentId")).select("eventId", "agentId", "agentRole", "ingest_seq")


def thread_rows(accepted: DataFrame) -> DataFrame:
    """The thread each row puts its event in, repeated when rows repeat it."""
    return accepted.select("eventId", "threadId")


# Links are stored as the rows name them. Equal ones can come in different batches, so the reader makes them distinct,
# and a batch needs no shuffle to write them.
_LINKS = {
    "threads": thread_rows,
    "work_orders": work_order_rows,
    "segments": segment_rows,
    "agents": agent_rows,
    "systems": system_rows,
    "receipts": receipt_rows,
}


# Most threads end within a week, so they are chained in one piece. Shorter pieces would hold an event or two each, and
# what joins them would be shuffled twice at nearly the size of the events. A thread that never ends is still cut by the week.
CHAIN_PIECE_SECONDS = 7 * 24 * 3600


def read_event_deliveries(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over the delivery files under ``path``, oldest first."""
    return (
        spark.readStream.schema(EVENT_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )


class EventStreamStore:
    """The tables a stream of event deliveries keeps current, under ``store_dir``."""

    def __init__(self, spark: SparkSession, store_dir: str, triggers: DataFrame):
        self.spark = spark
        self.dir = store_dir.rstrip("/")
        self.triggers = triggers.select("fromType", "toType").distinct()

    # -- writing -----------------------------------------------------------
    def _path(self, table: str) -> str:
        return f"{self.dir}/{table}"

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self._path(table)}/batch_id={batch_id}")

    def _read(self, table: str, upto: int | None = None, before: int | None = None) -> DataFrame | None:
        if not path_exists(self.spark, self._path(table)):
            return None
        df = self.spark.read.parquet(self._path(table))
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of raw rows into the store (idempotent per batch id)."""
        cleaned = clean_event_rows(batch)
        accepted = cleaned.where("accepted").drop("accepted")
        rejected = cleaned.where(~F.col("accepted")).select(
            "ingest_seq",
            "load_batch",
            "eventId",
            F.array_compact(
                F.array(
                    *[F.when(~non_empty(c), F.lit(f"missing_{c}")) for c in REQUIRED_FIELDS],
                    F.when(non_empty("occurredAt") & F.col("instant").isNull(), F.lit("bad_time")),
                )
            ).alias("reasons"),
        )
        self._write(accepted, "rows", batch_id)
        self._write(rejected, "quarantine", batch_id)
        rows = self.spark.read.parquet(f"{self._path('rows')}/batch_id={batch_id}")
        for name, link in _LINKS.items():
            self._write(link(rows), f"links/{name}", batch_id)
        attrs = rows.where(non_empty("attrs")).select(
            "eventId", "ingest_seq", json_object_to_map(F.col("attrs")).alias("attrs")
        ).where(F.col("attrs").isNotNull())
        self._write(attrs, "attrs", batch_id)

        self._write(self._changed_events(rows, self._read("events", before=batch_id)), "events", batch_id)
        changed = self.spark.read.parquet(f"{self._path('events')}/batch_id={batch_id}")
        hour = utc_hour("instant")
        prior_hour = utc_hour("priorInstant")
        deltas = changed.select(hour.alias("hour"), "eventType", F.lit(1).alias("delta")).unionByName(
            changed.where(F.col("priorInstant").isNotNull()).select(
                prior_hour.alias("hour"), F.col("priorType").alias("eventType"), F.lit(-1).alias("delta")
            )
        )
        self._write(deltas.groupBy("hour", "eventType").agg(F.sum("delta").alias("delta")), "hourly", batch_id)
        self._rebuild_next(rows, changed, batch_id)

    @staticmethod
    def _changed_events(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
        """Events that are new or whose first row came only now, each with the type and instant it had before.

        New rows and stored versions meet in one aggregation, so each is shuffled once.
        """
        version = F.struct("ingest_seq", "eventType", "instant")
        versions = rows.select("eventId", F.struct("ingest_seq", "eventType", "instant", "threadId").alias("fresh"))
        nothing = F.lit(None).cast(versions.schema["fresh"].dataType)
        versions = versions.withColumn("prior", F.lit(None).cast(rows.select(version.alias("v")).schema["v"].dataType))
        if stored is not None:
            versions = versions.unionByName(stored.select("eventId", nothing.alias("fresh"), version.alias("prior")))
        found = versions.groupBy("eventId").agg(
            F.min_by("fresh", F.col("fresh.ingest_seq")).alias("fresh"), F.min_by("prior", F.col("prior.ingest_seq")).alias("prior")
        )
        earlier = F.col("prior").isNull() | (F.col("fresh.ingest_seq") < F.col("prior.ingest_seq"))
        return found.where(F.col("fresh").isNotNull() & earlier).select(
            "eventId", "fresh.*", F.col("prior.eventType").alias("priorType"), F.col("prior.instant").alias("priorInstant")
        )

    def _rebuild_next(self, rows: DataFrame, changed: DataFrame, batch_id: int) -> None:
        """Re-chain every thread the batch touched, from all rows seen so far."""
        all_threads = self._read("links/threads", upto=batch_id).select("eventId", "threadId")
        touched = rows.select("threadId")
        # the threads of a new event are all in this batch; only a revised one can stand in earlier threads
        revised = changed.where(F.col("priorInstant").isNotNull()).select("eventId")
        if not revised.isEmpty():
            touched = touched.unionByName(all_threads.join(revised, "eventId", "left_semi").select("threadId"))
        touched = touched.distinct()
        # laid out by event before repeats are dropped, as the join with the events needs them
        members = all_threads.join(touched, "threadId", "left_semi").repartition("eventId").distinct()
        chain_events = self._latest_events(["eventType", "instant"], upto=batch_id).withColumnRenamed("instant", "occurredAt")
        typed = next_edges_with_types_per_thread(chain_events, members)
        markers = touched.select(
            "threadId",
            *[F.lit(None).cast(typed.schema[c].dataType).alias(c) for c in typed.columns if c != "threadId"],
        )
        self._write(typed.unionByName(markers), "next", batch_id)

    # -- reading -----------------------------------------------------------
    def _latest_events(self, columns: list[str], upto: int | None = None) -> DataFrame:
        """These columns of the current version of each stored event."""
        versions = self._read("events", upto=upto)
        return versions.groupBy("eventId").agg(
            F.min_by(F.struct(*columns), F.col("ingest_seq")).alias("v")
        ).select("eventId", "v.*")

    def events(self) -> DataFrame:
        """Current events: one per id, first accepted row's type, instant and thread."""
        return self._latest_events(["eventType", "instant", "threadId"]).select("eventId", "eventType", F.col("instant").alias("occurredAt"), "threadId")

    def links(self, name: str) -> DataFrame:
        stored = self._read(f"links/{name}").drop("batch_id")
        return agent_links(stored) if name == "agents" else stored.distinct()

    def attributes(self) -> DataFrame:
        return merge_maps(None, self._read("attrs"), "eventId", "attrs", "ingest_seq")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").drop("batch_id")

    def hourly_counts(self) -> DataFrame:
        """Distinct events per (UTC hour, type); hours whose count fell to zero are absent."""
        return (
            self._read("hourly")
            .groupBy("hour", "eventType")
            .agg(F.sum("delta").cast("bigint").alias("events"))
            .where(F.col("events") > 0)
        )

    def next_edges(self) -> DataFrame:
        """Current classified NEXT edges: each thread's latest rebuild, deduplicated."""
        versions = self._read("next")
        latest = versions.groupBy("threadId").agg(F.max("batch_id").alias("batch_id"))
        current = versions.join(latest, ["threadId", "batch_id"]).where(F.col("fromEventId").isNotNull())
        edges = current.drop("threadId", "batch_id").dropDuplicates(["fromEventId", "toEventId"])
        return classify(edges, self.triggers).select("fromEventId", "toEventId", "fromType", "toType", "cause")


def next_edges_with_types_per_thread(events: DataFrame, threads: DataFrame) -> DataFrame:
    """NEXT edges of the given threads, keeping the thread each edge came from."""
    members = threads.join(events.select("eventId", "occurredAt", "eventType"), "eventId")
    chain = ordered_chain(members, "threadId", "eventId", "occurredAt", CHAIN_PIECE_SECONDS, carry=["eventType"])
    return chain.where(F.col("next_item").isNotNull()).select(
        "threadId",
        F.col("eventId").alias("fromEventId"),
        F.col("next_item").alias("toEventId"),
        F.col("eventType").alias("fromType"),
        F.col("next_eventType").alias("toType"),
    )


def run_event_stream(
    spark: SparkSession,
    deliveries_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    triggers: DataFrame,
    files_per_trigger: int = 1,
) -> EventStreamStore:
    """Process every delivery available now, then stop; resumes from ``checkpoint_dir``."""
    store = EventStreamStore(spark, store_dir, triggers)
    query = (
        read_event_deliveries(spark, deliveries_dir, files_per_trigger)
        .writeStream.foreachBatch(store.apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store

