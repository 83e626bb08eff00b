"""Process-mining analytics over the event traces.

* Trace variants: threads are grouped by a signature of their ordered type
  sequence (length plus two position-aware hash sums), computed with partial
  aggregation, so no thread's event list is ever gathered to compare threads.
  Only one representative thread per variant is then spelled out as a list.
* Step durations: approximate quantiles per type pair with ``percentile_approx``.
* Active threads per day: distinct (day, thread) pairs, counted per day.
* Guards: which attribute value of an event best foretells the type that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import utc_date
from millrace.plans.events import EventInputs
from millrace.sources.storage import materialize

# Rank accuracy of the duration quantiles: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000

_HASH_MOD = 2_147_483_647


def variants(events: EventInputs) -> DataFrame:
    """Distinct ordered type sequences with their thread and event counts."""
    chain = events.chain.select("threadId", "position", "eventType")
    token_a = F.pmod(F.xxhash64(F.col("position"), F.col("eventType")), F.lit(_HASH_MOD))
    token_b = F.pmod(F.hash(F.col("eventType"), F.col("position")), F.lit(_HASH_MOD))
    signatures = chain.groupBy("threadId").agg(
        F.count(F.lit(1)).alias("n"), F.sum(token_a).alias("h1"), F.sum(token_b).alias("h2")
    )
    groups = signatures.groupBy("n", "h1", "h2").agg(
        F.count(F.lit(1)).alias("threads"),
        F.sum("n").alias("events"),
        F.min("threadId").alias("threadId"),
    )
    spelled = (
        chain.join(groups.select("threadId"), "threadId", "left_semi")
        .groupBy("threadId")
        .agg(F.array_sort(F.collect_list(F.struct("position", "eventType"))).alias("_steps"))
        .select("threadId", F.transform("_steps", lambda s: s["eventType"]).alias("variant"))
    )
    return groups.join(spelled, "threadId").select("variant", "threads", "events")


def duration_quantiles(events: EventInputs, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Edge count and approximate median and 90th percentile of step durations per type pair."""
    seconds = (F.unix_micros("toOccurredAt") - F.unix_micros("fromOccurredAt")) / F.lit(1_000_000.0)
    edges = events.classified.select("fromType", "toType", seconds.alias("seconds"))
    return edges.groupBy("fromType", "toType").agg(
        F.count(F.lit(1)).alias("edges"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("p50Seconds"),
        F.percentile_approx("seconds", 0.9, accuracy).alias("p90Seconds"),
    )


def daily_activity(events: EventInputs) -> DataFrame:
    """Per UTC day: distinct events and distinct active threads.

    Distinct (day, thread) pairs are found first, so a day's threads are counted in many tasks.
    """
    days = events.events.select("eventId", utc_date("occurredAt").alias("day"))
    per_day_events = days.groupBy("day").agg(F.count(F.lit(1)).alias("events"))
    active = events.members.select(utc_date("occurredAt").alias("day"), "threadId")
    threads = active.distinct().groupBy("day").agg(F.count("threadId").alias("activeThreads"))
    return per_day_events.join(threads, "day", "left").select("day", "events", "activeThreads")


def best_guards(events: EventInputs) -> DataFrame:
    """Per type pair, the attribute value of the earlier event that best foretells the step, beside the designed guard.

    A value is as good as the overlap of the steps it comes before and the pair's steps: twice their number in common over
    the sum of both. All values of all keys are counted. Of equals the least key and value is named.
    """
    pair = ["fromType", "toType"]
    attributes = events.attributes.select(F.col("eventId").alias("fromEventId"), F.explode("attrs").alias("attrKey", "attrValue"))
    met = events.classified.select("fromEventId", *pair).join(attributes, "fromEventId")
    hits = materialize(met.groupBy(*pair, "attrKey", "attrValue").agg(F.count(F.lit(1)).alias("hits")), job="guards")
    matched = hits.groupBy("fromType", "attrKey", "attrValue").agg(F.sum("hits").alias("matched"))
    steps = events.classified.groupBy(*pair).agg(F.count(F.lit(1)).alias("steps"))
    scored = hits.join(matched, ["fromType", "attrKey", "attrValue"]).join(steps, pair)
    scored = scored.withColumn("score", 2 * F.col("hits") / (F.col("steps") + F.col("matched")))
    order = F.struct(-F.col("score"), "attrKey", "attrValue")
    best = scored.groupBy(*pair).agg(F.min_by(F.struct("attrKey", "attrValue", "steps", "matched", "hits", "score"), order).alias("best"))
    designed = events.triggers.select(*pair, F.col("guard").alias("designedGuard"))
    return best.join(designed, pair, "left").select(*pair, "best.*", "designedGuard")


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def process_variants(spark: SparkSession, folder: str) -> DataFrame:
    return variants(EventInputs(spark, folder))


def transition_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return duration_quantiles(EventInputs(spark, folder))


def active_threads_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return daily_activity(EventInputs(spark, folder))


def guard_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return best_guards(EventInputs(spark, folder))
