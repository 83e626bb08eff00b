"""Alignment of event threads with the designed process.

A thread follows the design when every two neighbouring events are an allowed transition; it may start
and end anywhere. The alignment is the cheapest way to turn a thread into such a run:
events taken out are steps that were inserted, types put in are steps that were skipped.

Dynamic programming over the trace needs only the cheapest cost for each designed type that the events
kept so far can end with. One event changes these costs by sums and minima, and so does a whole stretch of events.
Threads are therefore cut into stretches: each becomes a table of costs from every type to
every type, and tables of neighbouring stretches are merged until one is left. No task
holds more than a stretch of a thread, however long the thread is.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.events import EventInputs
from millrace.sources.storage import materialize

STRETCH = 256  # events, and then tables, that are merged at once

# A cost is one number: the steps skipped and inserted, then, to settle ties, the steps inserted.
STEP = 1 << 31
INSERTED, SKIPPED = STEP + 1, STEP


def steps_between(pairs: list[tuple[str, str]], types: list[str]) -> dict[tuple[str, str], int]:
    """The fewest transitions, one or more, from each designed type to each it can lead to."""
    steps = {pair: 1 for pair in pairs}
    for via, first, last in product(types, types, types):
        if (first, via) in steps and (via, last) in steps:
            around = steps[first, via] + steps[via, last]
            steps[first, last] = min(around, steps.get((first, last), around))
    return steps


def _costs(rows: list[list[int | None]]) -> Column:
    return F.lit(rows).cast("array<array<bigint>>")


def _cheapest(costs: Column, further: Column) -> Column:
    """The least sum of two lists of costs, item by item; null where no way leads."""
    return F.array_min(F.zip_with(costs, further, lambda a, b: a + b))


def alignments(events: EventInputs, stretch: int = STRETCH) -> DataFrame:
    """``threadId, events, skipped, inserted`` of every thread; the designed process is a few types and so read here."""
    types = sorted(r["name"] for r in events.types.select("name").collect())
    steps = steps_between([(r.fromType, r.toType) for r in events.triggers.select("fromType", "toType").collect()], types)
    # State 0 has kept no event yet, state i ends with the i-th type.
    states = len(types) + 1
    enter = [[0] + [(steps[a, b] - 1) * SKIPPED if (a, b) in steps else None for a in types] for b in types]
    number = F.coalesce(F.array_position(F.lit(types).cast("array<string>"), F.col("eventType")), F.lit(0)).cast("int")

    members = events.chain.select("threadId", "position", number.alias("type"))
    part = F.floor((F.col("position") - 1) / stretch)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("position", "type"))), lambda m: m["type"])
    stretches = members.groupBy("threadId", part.alias("part")).agg(ordered.alias("types"))

    def add_event(costs: Column, kind: Column) -> Column:
        """Costs after one more event: it is taken out, or kept after whatever has to be put in before it."""
        kept = _cheapest(costs, F.get(_costs(enter), kind - 1))
        return F.transform(costs, lambda cost, state: F.least(cost + INSERTED, F.when((kind > 0) & (state == kind), kept)))

    # A thread starts in state 0, so its first stretch needs only that row of its table.
    rows = [[0 if a == b else None for b in range(states)] for a in range(states)]
    starts = F.when(F.col("part") == 0, _costs(rows[:1])).otherwise(_costs(rows))
    table = F.transform(starts, lambda start: F.aggregate("types", start, add_event))
    tables = materialize(
        stretches.select("threadId", "part", F.size("types").cast("bigint").alias("events"), table.alias("table")), job="alignment"
    )

    def follow(first: Column, second: Column) -> Column:
        """One table for two stretches that follow each other."""
        ends = F.sequence(F.lit(0), F.lit(states - 1))
        return F.transform(first, lambda row: F.transform(ends, lambda end: _cheapest(row, F.transform(second, lambda r: F.get(r, end)))))

    while tables.agg(F.max("part")).first()[0]:
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("part", "table"))), lambda t: t["table"])
        merged = tables.groupBy("threadId", F.floor(F.col("part") / stretch).alias("part")).agg(
            F.sum("events").alias("events"), in_order.alias("tables")
        )
        rest = F.slice("tables", F.lit(2), F.size("tables"))
        merged = merged.select("threadId", "part", "events", F.aggregate(rest, F.get("tables", F.lit(0)), follow).alias("table"))
        tables = materialize(merged, job="alignment")

    cost = F.array_min(F.get("table", F.lit(0)))
    inserted = cost % STEP
    skipped = F.floor(cost / STEP) - inserted
    return tables.select("threadId", "events", skipped.alias("skipped"), inserted.alias("inserted"))


def trace_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return alignments(EventInputs(spark, folder))
