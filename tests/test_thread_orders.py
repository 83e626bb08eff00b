"""Order repair and edge history against plain searches on made-up threads."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from types import SimpleNamespace

import pytest

from millrace.plans import edge_history, order_repair

START = dt.datetime(2025, 1, 1)


@pytest.fixture(params=[100_000, 7])
def bucket_rows(request, monkeypatch):
    monkeypatch.setattr(order_repair, "BUCKET_ROWS", request.param)


def test_repair_takes_out_the_fewest_rows(spark, tmp_path, bucket_rows):
    rng, rows = random.Random(6), []
    for i in range(900):
        late = rng.choice([0] * 8 + [30, 200])
        rows.append((rng.choice(["hot", "hot", "hot", f"t{i % 40}"]), i, f"E{i}", START + dt.timedelta(minutes=i // 2 - rng.randrange(late + 1))))
    rows += rows[:20]  # copies count once
    table = spark.createDataFrame(rows, "threadId string, ingest_seq bigint, eventId string, instant timestamp")
    path = str(tmp_path / "taken-out")
    found = {r.threadId: (r["rows"], r.dropped) for r in order_repair.repair_orders(table.repartition(5), path).collect()}
    out = {r.ingest_seq for r in spark.read.parquet(path).collect()}
    for thread in {r[0] for r in rows}:
        own, ends = sorted({(seq, at) for t, seq, _, at in rows if t == thread}), []
        for _, at in own:
            place = bisect_right(ends, at)
            ends[place : place + 1] = [at]
        assert found[thread] == (len(own), len(own) - len(ends))
        left = [at for seq, at in own if seq not in out]
        assert left == sorted(left) and len(left) == len(ends)


def test_edge_changes_equal_rebuilding_after_every_delivery(spark):
    rng, rows = random.Random(8), []
    for i in range(260):
        batch = i // 20
        at = START + dt.timedelta(hours=max(batch * 4 + rng.randrange(4) - rng.choice([0, 0, 0, 5, 20, 60]), 0))
        rows.append((f"E{rng.randrange(230):03}", rng.choice("aaab"), at, batch, i))
    first = {}
    for event, _, at, _, _ in rows:
        first.setdefault(event, at)
    members = {(event, thread) for event, thread, *_ in rows}
    events = SimpleNamespace(
        accepted=spark.createDataFrame([(e, t, b) for e, t, _, b, _ in rows], "eventId string, threadId string, load_batch int"),
        members=spark.createDataFrame([(e, t, first[e]) for e, t in members], "eventId string, threadId string, occurredAt timestamp"),
    )
    expected, before = set(), set()
    for batch in range(13):
        edges = set()
        for thread in "ab":
            own = sorted({(first[e], e) for e, t, _, b, _ in rows if t == thread and b <= batch})
            edges |= {(a, b) for (_, a), (_, b) in zip(own, own[1:])}
        expected |= {(batch, *e, "added") for e in edges - before} | {(batch, *e, "removed") for e in before - edges}
        before = edges
    found = list(map(tuple, edge_history.edge_changes(events).collect()))
    assert len(found) == len(set(found)) and set(found) == expected
    assert sum(c == "removed" for *_, c in found) > 30
