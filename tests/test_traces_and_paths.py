"""Trace alignment, path patterns and cycle groups against plain searches on small made-up graphs."""

from __future__ import annotations

import heapq
import random
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.operators.graph import cycle_groups, shortest_paths
from millrace.operators.paths import PatternError, match_paths
from millrace.plans.alignment import alignments


def cheapest_alignment(trace, types, allowed):
    """(skipped, inserted) by a search over all ways to take events out and put types in."""
    seen, queue = set(), [(0, 0, 0, "")]
    while queue:
        steps, inserted, at, last = heapq.heappop(queue)
        if at == len(trace):
            return steps - inserted, inserted
        if (at, last) in seen:
            continue
        seen.add((at, last))
        heapq.heappush(queue, (steps + 1, inserted + 1, at + 1, last))
        for kind in types:
            if not last or (last, kind) in allowed:
                heapq.heappush(queue, (steps + 1, inserted, at, kind))
                if kind == trace[at]:
                    heapq.heappush(queue, (steps, inserted, at + 1, kind))


@pytest.mark.parametrize("stretch", [2, 256])
def test_alignment_is_the_cheapest(spark, stretch):
    types, allowed = ["A", "B", "C", "D", "Hold"], {("A", "B"), ("B", "C"), ("C", "D"), ("C", "A"), ("D", "D")}
    rng = random.Random(4)
    traces = {f"t{i}": [rng.choice("ABCDaX") for _ in range(rng.randint(1, 11))] for i in range(60)}
    traces |= {"design": list("ABCABCDD"), "hold": ["Hold", "Hold"], "unknown": ["X"], "gap": list("AD")}
    chain = [(t, i, kind) for t, trace in traces.items() for i, kind in enumerate(trace, 1)]
    events = SimpleNamespace(
        types=spark.createDataFrame([(t,) for t in types], "name string"),
        triggers=spark.createDataFrame(list(allowed), "fromType string, toType string"),
        chain=spark.createDataFrame(chain, "threadId string, position bigint, eventType string"),
    )
    found = {r.threadId: (r.events, r.skipped, r.inserted) for r in alignments(events, stretch).collect()}
    assert found == {t: (len(trace), *cheapest_alignment(trace, types, allowed)) for t, trace in traces.items()}
    assert found["design"] == (8, 0, 0) and found["hold"] == (2, 0, 1) and found["gap"] == (2, 0, 1)


# Made-up edges: x leads round a cycle, y branches, z leads back from an end.
EDGES = {"x": [(1, 2), (2, 3), (3, 1), (4, 4)], "y": [(3, 5), (3, 6), (6, 7)], "z": [(7, 1), (8, 9)]}


def plain_relation(pattern):
    """The same as nested tuples: a type, ('then', …), ('or', …), ('many', one) or ('back', type)."""
    nodes = range(1, 10)
    if isinstance(pattern, str):
        return set(EDGES[pattern])
    kind, *parts = pattern
    if kind == "back":
        return {(b, a) for a, b in EDGES[parts[0]]}
    relations = [plain_relation(p) for p in parts]
    if kind == "or":
        return set().union(*relations)
    found = {(n, n) for n in nodes}
    if kind == "then":
        for relation in relations:
            found = {(a, d) for (a, b), (c, d) in product(found, relation) if b == c}
        return found
    while True:
        more = found | {(a, d) for (a, b), (c, d) in product(found, relations[0]) if b == c}
        if more == found:
            return found
        found = more


@pytest.mark.parametrize(
    ("pattern", "plain"),
    [
        ("x y", ("then", "x", "y")),
        ("x* y", ("then", ("many", "x"), "y")),
        ("y x*", ("then", "y", ("many", "x"))),
        ("(x | y)* z x*", ("then", ("many", ("or", "x", "y")), "z", ("many", "x"))),
        ("^y (x|^x)", ("then", ("back", "y"), ("or", "x", ("back", "x")))),
        ("y (x* | z) y*", ("then", "y", ("or", ("many", "x"), "z"), ("many", "y"))),
        ("z (y y*)*", ("then", "z", ("many", ("then", "y", ("many", "y"))))),
        ("(x y)*", ("many", ("then", "x", "y"))),
    ],
)
def test_patterns_connect_what_a_plain_walk_does(spark, pattern, plain):
    found = match_paths(pattern, lambda name: spark.createDataFrame(EDGES[name], "root int, node int"))
    pairs = {(r.root, r.node) for r in found.pairs.collect()}
    assert found.pairs.count() == len(pairs)
    if found.empty:
        pairs |= {(n, n) for n in range(1, 10)}
    assert pairs == plain_relation(plain)


@pytest.mark.parametrize("pattern", ["x)", "(x", "*", "^(x)", "x & y", "^"])
def test_patterns_that_can_t_be_read_say_so(spark, pattern):
    with pytest.raises(PatternError):
        match_paths(pattern, lambda name: spark.createDataFrame(EDGES[name], "root int, node int"))


def test_cycle_groups_and_shortest_paths_of_random_graphs(spark):
    rng = random.Random(9)
    edges = {(g, rng.randrange(25), rng.randrange(25)) for g in range(6) for _ in range(6 * g + 8)}
    table = spark.createDataFrame([(f"{g}-{a:02}", f"{g}-{b:02}") for g, a, b in edges], "src string, dst string")
    after: dict[str, set[str]] = {}
    for r in table.collect():
        after.setdefault(r.src, set()).add(r.dst)
    depth = {}
    for root in after:
        ring, steps = after[root], 1
        while ring:
            depth |= {(root, node): steps for node in ring}
            ring = {n for node in ring for n in after.get(node, ())} - {n for r, n in depth if r == root}
            steps += 1
    assert {(r.root, r.node): r.depth for r in shortest_paths(table).collect()} == depth
    groups = {n: {m for m in after if (n, m) in depth and (m, n) in depth} for n in after if (n, n) in depth}
    found = {r.node: (r.cycle, r.nodes) for r in cycle_groups(table).collect()}
    assert found == {n: (min(g), len(g)) for n, g in groups.items()}
    assert cycle_groups(table.where(F.lit(False))).count() == 0
