"""The event stream resumes from its checkpoint and ends where the batch job ends.

The delivery files are made up for the test: a first delivery, then a second
one with a resend, a conflicting resend, a late event and a rejected row. One
agent acts throughout, named with another role in the second delivery.
"""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from millrace.plans import events as ev
from millrace.streaming import EVENT_LOG_SCHEMA, run_event_stream
from millrace.streaming.event_stream import _LINKS, EventStreamStore, next_edges_with_types_per_thread


def rows(spark, data):
    full = [
        (e, t, at, th, None, wo, seg, "U1", "ERPSystem" if batch else "Operator", None, None, attrs, batch, seq)
        for (e, t, at, th, wo, seg, attrs, batch, seq) in data
    ]
    return spark.createDataFrame(full, EVENT_LOG_SCHEMA)


FIRST = [
    ("E1", "OperationCheckIn", "2025-01-01T00:00:00Z", "T", "W", "S", '{"a":1}', 0, 0),
    ("E3", "OperationCheckOut", "2025-01-01T02:00:00Z", "T", "W", "S", None, 0, 1),
    ("E4", "OperationCheckIn", "2025-01-01T03:00:00Z", "U", None, None, None, 0, 2),
]
SECOND = [
    ("E3", "OperationCheckOut", "2025-01-01T02:00:00Z", "T", "W", "S", '{"a":2}', 1, 3),
    ("E4", "CompleteWorkOrder", "2025-01-05T00:00:00Z", "V", None, None, None, 1, 4),
    ("E2", "OperationCheckOut", "2025-01-01T01:00:00Z", "T", "W", "S", None, 1, 5),
    ("E9", "OperationCheckIn", "not a time", "T", None, None, None, 1, 6),
]


def as_set(df):
    return {tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect()}


def test_stream_resumes_and_matches_batch(spark):
    run = tempfile.mkdtemp(prefix="stream-test-")
    deliveries = os.path.join(run, "deliveries")
    triggers = spark.createDataFrame(
        [("OperationCheckIn", "OperationCheckOut")], "fromType string, toType string"
    )
    rows(spark, FIRST).coalesce(1).write.parquet(os.path.join(deliveries, "d0"))
    store = run_event_stream(spark, f"{deliveries}/*", f"{run}/store", f"{run}/ck", triggers)
    assert store.events().count() == 3
    rows(spark, SECOND).coalesce(1).write.parquet(os.path.join(deliveries, "d1"))
    store = run_event_stream(spark, f"{deliveries}/*", f"{run}/store", f"{run}/ck", triggers)

    everything = rows(spark, FIRST + SECOND)
    acc = ev.accepted_event_rows(everything)
    batch_events = ev.event_nodes(None, acc)
    assert as_set(store.events()) == as_set(batch_events)
    batch_next = ev.classify(ev.next_edges_with_types(batch_events, ev.thread_links(acc)), triggers)
    assert as_set(store.next_edges()) == as_set(batch_next.select("fromEventId", "toEventId", "fromType", "toType", "cause"))
    assert {(r.fromEventId, r.toEventId) for r in store.next_edges().collect()} == {("E1", "E2"), ("E2", "E3")}
    assert {r.eventId: r.eventType for r in store.events().collect()}["E4"] == "OperationCheckIn"
    hourly = as_set(store.hourly_counts())
    expected = as_set(batch_events.groupBy(F.date_trunc("hour", "occurredAt"), "eventType").count())
    assert hourly == expected
    assert store.quarantine().count() == 1
    assert as_set(store.links("agents")) == {(e, "U1", "Operator") for e in ("E1", "E2", "E3", "E4")}
    assert as_set(store.attributes()) == as_set(ev.event_attributes(None, acc))


def test_a_new_batch_and_stored_events_are_shuffled_once(spark):
    """Made-up versions: E1 is resent, E2 turns out to have an earlier row, E3 is new."""
    shape = "eventId string, ingest_seq bigint, eventType string, instant timestamp, threadId string"
    at = datetime(2025, 1, 1)
    stored = spark.createDataFrame([("E1", 0, "A", at, "T"), ("E2", 5, "A", at, "T")], shape)
    fresh = spark.createDataFrame([("E1", 7, "B", at, "T"), ("E2", 3, "B", at, "U"), ("E3", 8, "C", at, "T")], shape)
    changed = EventStreamStore._changed_events(fresh, stored)
    assert {(r.eventId, r.eventType, r.priorType) for r in changed.collect()} == {("E2", "B", "A"), ("E3", "C", None)}
    assert changed._jdf.queryExecution().executedPlan().toString().split("Final Plan")[-1].split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_a_batch_stores_its_links_without_a_shuffle(spark):
    accepted = ev.accepted_event_rows(rows(spark, FIRST))
    for name, link in _LINKS.items():
        assert "Exchange" not in link(accepted)._jdf.queryExecution().executedPlan().toString(), name


def test_what_joins_the_pieces_of_a_thread_is_smaller_than_the_thread(spark):
    """A made-up thread with an event every two hours for two weeks: its pieces are joined by a few rows, not one an event."""
    events = spark.range(168).select(
        F.concat(F.lit("E"), F.lpad(F.col("id").cast("string"), 3, "0")).alias("eventId"),
        F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id") * 7200).alias("occurredAt"),
        F.lit("OperationCheckIn").alias("eventType"),
    )
    edges = next_edges_with_types_per_thread(events, events.select("eventId", F.lit("T").alias("threadId")))
    assert {(r.fromEventId, r.toEventId) for r in edges.collect()} == {(f"E{i:03}", f"E{i + 1:03}") for i in range(167)}
    pieces = re.search(r"unix_micros\(occurredAt#\d+\)[^/]*/ [^0-9]*([0-9.E]+)", edges._jdf.queryExecution().optimizedPlan().toString())
    assert float(pieces[1]) >= 24 * 3600 * 1_000_000
