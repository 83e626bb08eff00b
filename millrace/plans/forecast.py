"""Forecast when unfinished work orders will be completed.

Work orders completed so far tell how long after their planned end completion comes. An unfinished order
has already gone without completion for some time past its planned end, so only the delays longer than that are
left to it; the forecast is their median, which keeps the mean absolute error least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import to_instant
from millrace.functions.text import non_empty, strip_ws
from millrace.plans.events import EventInputs, accepted_event_rows
from millrace.plans.master_feeds import FIRST_DELIVERY
from millrace.plans.reports import cycle_times
from millrace.sources.tables import Sources

LAST_BATCH = 242
POINTS, ACCURACY = 1000, 10_000  # points of the delays' distribution, and their relative rank error's inverse


def planned_ends(production_kanban: DataFrame) -> DataFrame:
    """``workOrderId, plannedEnd``: the latest expected end among a work order's kanbans."""
    text = F.col("expectEndDatetime")
    end = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), to_instant(text))
    rows = production_kanban.select(strip_ws("workOrderId").alias("workOrderId"), end.alias("plannedEnd"))
    return rows.where(non_empty("workOrderId") & F.col("plannedEnd").isNotNull()).groupBy("workOrderId").agg(F.max("plannedEnd").alias("plannedEnd"))


def forecast_ends(planned: DataFrame, completions: DataFrame, as_of: str) -> DataFrame:
    """``workOrderId, plannedEnd, forecastEnd`` of the planned work orders without a ``completedAt``.

    ``as_of`` is the time up to which completions are known. An order that is overdue by more than any
    delay so far is expected at once; with no completed order, each is expected at its planned end.
    """
    known = planned.join(completions.select("workOrderId", "completedAt"), "workOrderId", "left")
    delay = F.unix_micros("completedAt") - F.unix_micros("plannedEnd")
    shares = F.lit([i / POINTS for i in range(POINTS + 1)]).cast("array<double>")
    delays = known.where(F.col("completedAt").isNotNull()).agg(F.percentile_approx(delay, shares, ACCURACY).alias("delays"))
    waited = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("plannedEnd")
    left = F.filter("delays", lambda d: d > F.col("waited"))
    median = F.get(left, F.floor(F.size(left) / 2).cast("int"))
    still_open = known.where(F.col("completedAt").isNull()).select("workOrderId", "plannedEnd", waited.alias("waited"))
    # one row, which every order needs
    rows = still_open.join(F.broadcast(delays), F.lit(True), "left")
    late = F.when(F.size("delays") > 0, F.coalesce(median, "waited")).otherwise(0)
    return rows.select("workOrderId", "plannedEnd", F.timestamp_micros(F.unix_micros("plannedEnd") + F.coalesce(late, F.lit(0))).alias("forecastEnd"))


def completion_forecast(spark: SparkSession, folder: str, last_batch: int = LAST_BATCH) -> DataFrame:
    """Forecast from the events that had been delivered up to ``last_batch``."""
    tables = Sources(spark, folder)
    delivered = accepted_event_rows(tables.event_log.where(F.col("load_batch") <= last_batch))
    completions = cycle_times(EventInputs(spark, folder, accepted=delivered))
    as_of = spark.sql(f"SELECT string(date_add(DATE'{FIRST_DELIVERY}', {last_batch + 1})) AS day").first()["day"]
    return forecast_ends(planned_ends(tables.production_kanban), completions, f"{as_of} 00:00:00Z")
