"""Graph operators against brute-force Python on small made-up graphs with cycles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.graph import dependency_levels, levels_by_jumps, path_sums, reachable, shortest_paths


def bfs_depths(edges, start):
    """Fewest steps from ``start`` to every node it reaches in one or more steps."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
    out, frontier, depth = {}, [start], 0
    while frontier:
        depth += 1
        following = []
        for v in frontier:
            for w in adj.get(v, []):
                if w not in out:
                    out[w] = depth
                    following.append(w)
        frontier = following
    return out


def brute_shortest(edges):
    nodes = {n for e in edges for n in e}
    result = {}
    for s in nodes:
        for t, d in bfs_depths(edges, s).items():
            result[(s, t)] = d
    return result


def brute_levels(nodes, edges):
    deps = {n: set() for n in nodes}
    for a, b in edges:
        deps.setdefault(a, set()).add(b)
    memo = {}

    def level(n, stack=()):
        if n in memo:
            return memo[n]
        if n in stack or n not in nodes:
            return None
        vals = [level(d, stack + (n,)) for d in deps.get(n, ())]
        memo[n] = None if any(v is None for v in vals) else (1 + max(vals) if vals else 0)
        return memo[n]

    out = {}
    for n in nodes:
        memo.clear()
        out[n] = level(n)
    return out


def random_graph(seed, n=12, m=18, cycles=True):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(n)]
    edges = set()
    while len(edges) < m:
        a, b = rng.sample(range(n), 2)
        if not cycles and a > b:
            a, b = b, a
        edges.add((names[a], names[b]))
    return names, sorted(edges)


@pytest.mark.parametrize("seed", range(4))
def test_shortest_paths_match_bfs(spark, seed):
    _, edges = random_graph(seed)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.root, r.node): r.depth for r in shortest_paths(df).collect()}
    assert got == brute_shortest(edges)


@pytest.mark.parametrize("seed", range(3))
def test_frontier_reach_matches_closure_with_self_rows(spark, seed):
    names, edges = random_graph(seed)
    df = spark.createDataFrame(edges, "src string, dst string")
    seeds = spark.createDataFrame([(n,) for n in names[:4]], "n string")
    got = {(r.root, r.node): r.depth for r in reachable(df, seeds, include_self=True).collect()}
    closure = brute_shortest(edges)
    expected = {(s, s): 0 for s in names[:4]}
    expected.update({k: v for k, v in closure.items() if k[0] in names[:4] and k[0] != k[1]})
    assert got == expected


def test_levels_of_the_documented_example(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "n string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    for fn in (dependency_levels, levels_by_jumps):
        got = {r.node: r.level for r in fn(nodes, edges).collect()}
        assert got == {"a": None, "b": None, "c": None, "d": 0}


@pytest.mark.parametrize("seed", range(4))
def test_levels_match_recursion(spark, seed):
    names, edges = random_graph(seed, cycles=seed % 2 == 0)
    nodes = spark.createDataFrame([(n,) for n in names[:-1]], "n string")
    df = spark.createDataFrame(edges, "src string, dst string")
    expected = brute_levels(set(names[:-1]), edges)
    for fn in (dependency_levels, levels_by_jumps):
        assert {r.node: r.level for r in fn(nodes, df).collect()} == expected


def test_path_sums_match_enumerated_paths(spark):
    names, edges = random_graph(7, n=9, m=16, cycles=False)
    rng = random.Random(3)
    weighted = [(a, b, float(rng.randint(1, 4)), True) for a, b in edges]
    df = spark.createDataFrame(weighted, "src string, dst string, weight double, known boolean")
    adj = {}
    for a, b, w, _ in weighted:
        adj.setdefault(a, []).append((b, w))
    expected = {}

    def walk(root, node, product, depth):
        for nxt, w in adj.get(node, []):
            key = (root, nxt)
            total, shortest = expected.get(key, (0.0, depth + 1))
            expected[key] = (total + product * w, min(shortest, depth + 1))
            walk(root, nxt, product * w, depth + 1)

    for n in names:
        walk(n, n, 1.0, 0)
    got = {(r.root, r.node): (r.w, r.minDepth) for r in path_sums(df).collect()}
    assert got == expected


def test_path_sums_add_several_weights_along_the_same_paths(spark):
    # made up: a chain of four links and a shortcut over two of them
    rows = [("a", "b", 2.0, 3.0), ("b", "c", 2.0, 3.0), ("c", "d", 2.0, None), ("d", "e", 2.0, 1.0), ("a", "c", 5.0, 7.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double, most double")
    edges = edges.withColumn("known", F.col("most").isNotNull())
    got = {(r.root, r.node): (r.w, r.most, r.ok, r.minDepth) for r in path_sums(edges, also=["most"]).collect()}
    assert got[("a", "c")] == (9.0, 16.0, True, 1)
    assert got[("a", "e")] == (36.0, None, False, 3)
    assert got[("d", "e")] == (2.0, 1.0, True, 1)
    assert len(got) == 10
