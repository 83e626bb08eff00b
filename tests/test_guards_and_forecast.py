"""Guard discovery against a count of all conditions, and forecasts of held-out completions."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from millrace.plans.analytics import best_guards
from millrace.plans.events import EventInputs
from millrace.plans.forecast import completion_forecast, forecast_ends, planned_ends
from millrace.plans.reports import cycle_times


def test_best_guard_of_every_type_pair(spark):
    rng = random.Random(1)
    attributes = {f"E{i}": {k: rng.choice("xyz") for k in rng.sample("abc", rng.randrange(4))} for i in range(200)}
    edges = [(e, rng.choice("AB"), rng.choice("ABC")) for e in attributes]
    rows = [(e, a) for e, a in attributes.items() if a]
    events = SimpleNamespace(
        classified=spark.createDataFrame(edges, "fromEventId string, fromType string, toType string"),
        attributes=spark.createDataFrame(rows, "eventId string, attrs map<string,string>"),
        triggers=spark.createDataFrame([("A", "B", "a=x"), ("B", "B", "")], "fromType string, toType string, guard string"),
    )
    expected = set()
    for pair in {(a, b) for _, a, b in edges}:
        steps = {e for e, *p in edges if tuple(p) == pair}
        found = []
        for key, value in {c for a in attributes.values() for c in a.items()}:
            matched = {e for e, a, _ in edges if a == pair[0] and attributes[e].get(key) == value}
            score = 2 * len(steps & matched) / (len(steps) + len(matched))
            found.append((-score, key, value, len(steps), len(matched), len(steps & matched), score))
        expected.add((*pair, *min(found)[1:], {("A", "B"): "a=x", ("B", "B"): ""}.get(pair)))
    assert set(map(tuple, best_guards(events).collect())) == expected


def test_forecasts_take_the_median_of_the_delays_still_possible(spark):
    start = dt.datetime(2025, 1, 1)
    planned = [(f"W{i}", start) for i in range(5)] + [("new", start + dt.timedelta(days=9)), ("old", start - dt.timedelta(days=90))]
    done = [(f"W{i}", start + dt.timedelta(days=i)) for i in range(5)]
    table = spark.createDataFrame(planned, "workOrderId string, plannedEnd timestamp")
    completions = spark.createDataFrame(done, "workOrderId string, completedAt timestamp")
    found = {r.workOrderId: r.forecastEnd for r in forecast_ends(table, completions, "2025-01-11 00:00:00Z").collect()}
    assert found == {"new": start + dt.timedelta(days=9 + 3), "old": dt.datetime(2025, 1, 11)}
    nothing = forecast_ends(table, completions.where(F.lit(False)), "2025-01-11 00:00:00Z")
    assert nothing.where("forecastEnd = plannedEnd").count() == len(planned)


def test_forecasts_of_later_completions_come_near(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = EventInputs(spark, folder).accepted.where("load_batch <= 242")
    before, after = (
        {r.workOrderId: r.completedAt for r in cycle_times(EventInputs(spark, folder, accepted=a)).where("completedAt IS NOT NULL").collect()}
        for a in (known, None)
    )
    planned = {r.workOrderId: r.plannedEnd for r in planned_ends(spark.read.parquet(f"{folder}/production_kanban.parquet")).collect()}
    usual = np.median([(before[w] - planned[w]).total_seconds() for w in before if w in planned])
    rows = completion_forecast(spark, folder).collect()
    assert {r.workOrderId for r in rows} == planned.keys() - before.keys()
    tested = [r for r in rows if r.workOrderId in after]
    errors = [abs((r.forecastEnd - after[r.workOrderId]).total_seconds()) for r in tested]
    plain = [abs((r.plannedEnd - after[r.workOrderId]).total_seconds() + usual) for r in tested]
    assert np.mean(errors) <= 1.1 * np.mean(plain)
