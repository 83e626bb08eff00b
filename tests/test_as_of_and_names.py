"""As-of joins, near-equal names and rolling sums against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from millrace.operators.as_of import as_of_join
from millrace.operators.similar import SHORT, close_pairs
from millrace.plans.quality import near_equal_names
from millrace.plans.reports import planned_quantities, reports_with_plans, rolling_center_output

START = dt.datetime(2025, 1, 1)


def test_as_of_values_equal_a_plain_search(spark):
    rng = random.Random(3)

    def moment():
        return START + dt.timedelta(hours=rng.randrange(300))

    keys = ["hot"] * 6 + ["a", "b", None]
    changes = [(rng.choice(keys), moment(), i, rng.choice([None, i])) for i in range(200)]
    rows = [(rng.choice(keys), rng.choice([moment(), None]), i) for i in range(300)]
    found = as_of_join(
        spark.createDataFrame(rows, "k string, at timestamp, row int"),
        spark.createDataFrame(changes, "k string, at timestamp, seq int, v int"),
        "k", "at", ["seq"],
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [(at, seq, v) for k, at, seq, v in changes if k == r.k and k and r["at"] and at <= r["at"]]
        assert r.v == (max(earlier)[2] if earlier else None)


def test_reports_show_the_plan_that_held_when_they_were_made(spark):
    shape = ", ".join(
        f"{c} string" for c in ("productionKanbanId", "expectStartDatetime", "quantityPlanned", "expectEndDatetime", "quantityCompleted")
    )
    feed = [
        ("k1 ", "2025-01-01 08:00:00", "10", "2025-01-03 08:00:00", "7", 1),
        ("k1", "2025-01-01 08:00:00", "12", "2025-01-01 08:00:00", "11", 2),
        ("k1", "2025-01-02 08:00:00", "n/a", None, "3", 3),
        (None, "2025-01-01 08:00:00", "1", None, None, 4),
    ]
    times = {"r1": (1, 7), "r2": (1, 8), "r3": (3, 9), "r4": None}
    reports = [("k1", r, dt.datetime(2025, 1, t[0], t[1]) if t else None, 1.0) for r, t in times.items()]
    reports.append(("k2", "r5", START, None))
    table = spark.createDataFrame(reports, "kanbanId string, reportId string, reportTime timestamp, qty double")
    plans = planned_quantities(spark.createDataFrame(feed, f"{shape}, ingest_seq bigint"))
    found = {r.productionReportId: (r.plannedQuantity, r.plannedSince) for r in reports_with_plans(table, plans).collect()}
    assert found == {
        "r1": (None, None),
        "r2": (11.0, dt.datetime(2025, 1, 1, 8)),
        "r3": (7.0, dt.datetime(2025, 1, 3, 8)),
        "r4": (None, None),
        "r5": (None, None),
    }


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_pairs_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = {"", "a", "ab", "ba", "abc", "夾具 M4", "夾具 M14", "夾具　M4", "😀b", "b"}
    for size in (5, SHORT - 2, SHORT - 1, SHORT, SHORT + 1, SHORT + 3, 90):
        for _ in range(5):
            text = "".join(rng.choice("ab漢") for _ in range(size))
            for _ in range(5):
                texts.add(text)
                at = rng.randrange(len(text))
                text = text[:at] + rng.choice(["", "z", "zb", text[at]]) + text[at + rng.randrange(2) :]
    table = spark.createDataFrame([(t,) for t in [*texts, None, "ab"]], "t string")
    found = sorted((r.a, r.b, r.distance) for r in close_pairs(table, "t").collect())
    ordered = sorted(texts, key=lambda t: t.encode())
    expected = [(a, b, d) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if (d := distance(a, b)) <= 2]
    assert found == sorted(expected) and len(expected) > 100


def test_near_equal_names_count_their_parts(spark):
    rows = [("p1", "Bolt"), ("p1", "Bolt"), ("p2", "Bolt"), ("p2", "bolts"), ("p3", None), ("p4", "Plate")]
    found = near_equal_names(spark.createDataFrame(rows, "partId string, partName string"))
    assert [tuple(r) for r in found.collect()] == [("Bolt", "bolts", 2, 2, 1)]


def test_rolling_output_adds_up_seven_days(spark):
    scheduled = spark.createDataFrame([("k1", "c1"), ("k1", "c2"), ("k2", "c1"), ("k3", "c3")], "kanbanId string, workCenterId string")
    made = [("k1", 1, 5.0), ("k1", 1, None), ("k2", 4, 2.0), ("k2", 12, 1.0), ("k3", 10, None), ("k1", None, 9.0)]
    reports = [(k, dt.datetime(2025, 3, day, 23) if day else None, qty) for k, day, qty in made]
    table = spark.createDataFrame(reports, "kanbanId string, reportTime timestamp, qty double")
    found = {(r.workCenterId, r.day.day): (r.qty, r.qty7d) for r in rolling_center_output(scheduled, table).collect()}
    sums = {("c1", 1): 5.0, ("c1", 4): 2.0, ("c1", 12): 1.0, ("c2", 1): 5.0, ("c3", 10): 0.0}
    expected = {}
    for center in ("c1", "c2", "c3"):
        for day in range(1, 13):
            window = [q for (c, d), q in sums.items() if c == center and day - 7 < d <= day]
            if window:
                expected[center, day] = (sums.get((center, day), 0.0), sum(window))
    assert found == expected
