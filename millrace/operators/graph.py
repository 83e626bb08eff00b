"""Iterative graph operators on edge tables: reachability and dependency levels.

Both are breadth-first loops of joins. Each round's new rows are
checkpointed to the cluster's checkpoint folder (reliable storage, never
executor-local), which cuts the lineage so a lost executor costs one round,
not the whole loop. The only value brought to the driver is whether a round
produced anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.storage import ensure_checkpoint_dir


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def reachable(
    edges: DataFrame,
    seeds: DataFrame,
    src: str = "src",
    dst: str = "dst",
    include_self: bool = True,
) -> DataFrame:
    """For every seed, the nodes it reaches and the fewest steps: ``root, node, depth``.

    With ``include_self`` each seed reaches itself at depth 0, and a cycle back
    to the seed adds nothing. Without it, rows start at depth 1 and a seed on a
    cycle reaches itself at the cycle's length. Cycles always terminate: a
    (root, node) pair is visited once.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = (
        edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
        .where(F.col("_s").isNotNull() & F.col("_d").isNotNull())
        .distinct()
        .checkpoint()
    )
    seed_col = seeds.columns[0]
    roots = seeds.select(F.col(seed_col).alias("root")).where(F.col("root").isNotNull()).distinct()
    if include_self:
        frontier = roots.select("root", F.col("root").alias("node"), F.lit(0).cast("bigint").alias("depth"))
    else:
        frontier = (
            roots.join(e, F.col("root") == F.col("_s"))
            .select("root", F.col("_d").alias("node"))
            .distinct()
            .withColumn("depth", F.lit(1).cast("bigint"))
        )
    frontier = frontier.checkpoint()
    levels = [frontier]
    depth = 0 if include_self else 1
    while True:
        step = (
            frontier.join(e, F.col("node") == F.col("_s"))
            .select("root", F.col("_d").alias("node"))
            .distinct()
            .join(_union(levels).select("root", "node"), ["root", "node"], "left_anti")
            .withColumn("depth", F.lit(depth + 1).cast("bigint"))
        ).checkpoint()
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
        depth += 1
    return _union(levels)


def dependency_levels(
    nodes: DataFrame,
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Level of each node: 0 without dependencies, else 1 + the deepest dependency.

    An edge ``src -> dst`` means src depends on dst. Nodes on a cycle, behind a
    cycle, or depending on a node missing from ``nodes`` get a NULL level.
    Returns ``node, level``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    node_col = nodes.columns[0]
    all_nodes = nodes.select(F.col(node_col).alias("node")).where(F.col("node").isNotNull()).distinct()
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct().checkpoint()
    unresolved = all_nodes.checkpoint()
    resolved: list[DataFrame] = []
    level = 0
    while True:
        if resolved:
            done = _union(resolved).select(F.col("node").alias("_d"))
            blocking = e.join(done, "_d", "left_anti")
        else:
            blocking = e
        ready = (
            unresolved.join(blocking, F.col("node") == F.col("_s"), "left_anti")
            .withColumn("level", F.lit(level).cast("bigint"))
        ).checkpoint()
        if ready.isEmpty():
            break
        resolved.append(ready)
        unresolved = unresolved.join(ready.select("node"), "node", "left_anti").checkpoint()
        level += 1
    if not resolved:
        return all_nodes.withColumn("level", F.lit(None).cast("bigint"))
    return all_nodes.join(_union(resolved), "node", "left")


# ---------------------------------------------------------------------------
# All-pairs forms by repeated squaring: rounds grow with log2 of the longest
# path, not with its length. Used when every source node is a seed.
# ---------------------------------------------------------------------------


def _pairs(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.select(F.col(src).alias("root"), F.col(dst).alias("node"))
        .where(F.col("root").isNotNull() & F.col("node").isNotNull())
        .distinct()
    )


def shortest_paths(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (root, node) joined by a path of one or more edges, with the fewest steps.

    Min-plus squaring: after round k all pairs within 2^k steps are known
    with their shortest length, so a chain of length L needs about log2(L)
    rounds. A node on a cycle reaches itself at the cycle's length.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    closure = _pairs(edges, src, dst).select("root", "node", F.lit(1).cast("bigint").alias("depth"), F.lit(True).alias("fresh"))
    closure = closure.checkpoint()
    while not closure.where("fresh").isEmpty():
        a = closure.select("root", F.col("node").alias("_mid"), F.col("depth").alias("_d1"), "fresh")
        b = closure.select(F.col("root").alias("_mid"), "node", F.col("depth").alias("_d2"), "fresh")
        # two halves that were both known before the last round have met already
        meetings = [(a.where("fresh"), b), (a.where("NOT fresh"), b.where("fresh"))]
        longer = _union(
            [
                x.drop("fresh").join(y.drop("fresh"), "_mid").select("root", "node", (F.col("_d1") + F.col("_d2")).alias("depth"))
                for x, y in meetings
            ]
        )
        known = closure.select("root", "node", "depth", F.col("depth").alias("before"))
        found = known.unionByName(longer.withColumn("before", F.lit(None).cast("bigint")))
        best = found.groupBy("root", "node").agg(F.min("depth").alias("depth"), F.min("before").alias("before"))
        fresh = F.col("before").isNull() | (F.col("depth") < F.col("before"))
        closure = best.select("root", "node", "depth", fresh.alias("fresh")).checkpoint()
    return closure.drop("fresh")


def _steps_on(pairs: DataFrame, power: DataFrame) -> DataFrame:
    """``root, node``: where the pairs lead by one pair of ``power`` more."""
    jump = power.select(F.col("root").alias("_via"), F.col("node").alias("_end"))
    return pairs.join(jump, F.col("node") == F.col("_via")).select("root", F.col("_end").alias("node")).distinct()


def endless_nodes(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node``: those that lie on a cycle or are missing from ``nodes``, and all that lead to them.

    They have no dependency level. The other nodes and what they lead to form an acyclic graph.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _pairs(edges, src, dst)
    known = nodes.select(F.col(nodes.columns[0]).alias("node"))
    cyclic = cycle_groups(e, "root", "node").select("node")
    blocked = cyclic.unionByName(e.select("node").join(known, "node", "left_anti")).distinct().checkpoint()
    if blocked.isEmpty():
        return blocked
    backwards = e.select(F.col("node").alias("root"), F.col("root").alias("node"))
    return led_on(blocked.select(F.lit(0).alias("root"), "node"), backwards).select("node")


def levels_by_jumps(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Dependency levels as :func:`dependency_levels`, in logarithmically many rounds.

    Nodes on a cycle and unknown nodes, with all that lead to them, have no level. The rest form an
    acyclic graph, where a node's level is the length of its longest path. That is put together from
    powers of two: the pairs 1, 2, 4 ... steps apart are worked out until there are none, and each node then
    takes, from the largest power down, every jump that still leads somewhere.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    node_col = nodes.columns[0]
    all_nodes = nodes.select(F.col(node_col).alias("node")).where(F.col("node").isNotNull()).distinct().checkpoint()
    e = _pairs(edges, src, dst).checkpoint()
    blocked = endless_nodes(all_nodes, e, "root", "node")
    if not blocked.isEmpty():
        e = e.join(blocked.withColumnRenamed("node", "root"), "root", "left_anti").join(blocked, "node", "left_anti").checkpoint()
    powers = [e]
    while not powers[-1].isEmpty():
        powers.append(_steps_on(powers[-1], powers[-1]).checkpoint())
    # where each node has got to, and how many steps that took
    at = e.select("root", F.col("root").alias("node"), F.lit(0).cast("bigint").alias("level")).distinct()
    for k in range(len(powers) - 2, -1, -1):
        jumped = _steps_on(at, powers[k]).checkpoint()
        levels = at.select("root", "level").distinct()
        gone = jumped.join(levels, "root").select("root", "node", (F.col("level") + (1 << k)).alias("level"))
        at = gone.unionByName(at.join(jumped.select("root"), "root", "left_anti")).checkpoint()
    found = at.select(F.col("root").alias("node"), "level").distinct()
    free = all_nodes.join(blocked, "node", "left_anti").join(found, "node", "left")
    return all_nodes.join(free.select("node", F.coalesce("level", F.lit(0)).cast("bigint").alias("level")), "node", "left")


def path_sums(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    known: str = "known",
    also: Sequence[str] = (),
) -> DataFrame:
    """On an acyclic graph: per (root, node), the sum over all paths of the product of weights, as ``w``.

    ``also`` names more weight columns, summed along the same paths under their own names.
    Doubling: a pair holds the sums of all its paths of 1..2^j steps and apart from
    them those of exactly 2^j steps (``far``, NULL without such a path). One join leads
    the far paths on by all paths, which gives both sums of the next round. Stops when no path of
    2^j steps is left. Also returns the fewest steps of any path and whether every weight on every path was known.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    weights = {"w": weight, **{name: name for name in also}}
    sums = [F.struct(*[F.sum(f"{part}.{n}").alias(n) for n in weights], F.min(f"{part}.ok").alias("ok")) for part in ("all", "far")]

    def added(paths: DataFrame) -> DataFrame:
        return (
            paths.groupBy("root", "node")
            .agg(sums[0].alias("all"), sums[1].alias("far"), F.max("isFar").alias("isFar"), F.min("minDepth").alias("minDepth"))
            .checkpoint()
        )

    def product(left: str, right: str) -> Column:
        ok = F.col(f"{left}.ok") & F.col(f"{right}.ok")
        return F.struct(*[(F.col(f"{left}.{n}") * F.col(f"{right}.{n}")).alias(n) for n in weights], ok.alias("ok"))

    single = F.struct(*[F.col(c).cast("double").alias(n) for n, c in weights.items()], F.col(known).alias("ok"))
    base = edges.select(
        F.col(src).alias("root"),
        F.col(dst).alias("node"),
        single.alias("all"),
        single.alias("far"),
        F.lit(True).alias("isFar"),
        F.lit(1).cast("bigint").alias("minDepth"),
    )
    total = added(base.where(F.col("root").isNotNull() & F.col("node").isNotNull()))
    step = 1
    while not total.where("isFar").isEmpty():
        first = total.where("isFar").select("root", F.col("node").alias("_mid"), F.col("far").alias("_first"))
        then = total.withColumnRenamed("root", "_mid")
        longer = first.join(then, "_mid").select(
            "root",
            "node",
            product("_first", "all").alias("all"),
            F.when(F.col("isFar"), product("_first", "far")).alias("far"),
            "isFar",
            (F.col("minDepth") + F.lit(step)).alias("minDepth"),
        )
        nothing = F.lit(None).cast(total.schema["far"].dataType)
        total = added(total.withColumns({"far": nothing, "isFar": F.lit(False)}).unionByName(longer))
        step *= 2
    return total.select("root", "node", *[F.col(f"all.{n}").alias(n) for n in weights], "all.ok", "minDepth")


def cyclic_core(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The edges without most of those that lie on no cycle, as ``root, node``.

    An edge on a cycle starts at a node that something leads to and ends at one that leads on.
    Rounds drop all others as long as a round takes a good share of what is left; chains that hang on would go one link a round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    core = _pairs(edges, src, dst).checkpoint()
    before, left = 0, core.count()
    while left and (not before or before - left > before // 8):
        entered = core.select(F.col("node").alias("root"))
        left_again = core.select(F.col("root").alias("node"))
        core = core.join(entered, "root", "left_semi").join(left_again, "node", "left_semi").checkpoint()
        before, left = left, core.count()
    return core.select("root", "node")


def cycle_groups(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Strongly connected nodes that lie on a cycle: ``node``, ``cycle`` (the group's least node) and ``nodes``.

    Two nodes belong together when each reaches the other; a node with an edge to itself is a group even alone.
    """
    reach = shortest_paths(cyclic_core(edges, src, dst), "root", "node").select("root", "node")
    back = reach.select(F.col("node").alias("root"), F.col("root").alias("node"))
    mutual = reach.join(back, ["root", "node"], "left_semi")
    return mutual.groupBy(F.col("root").alias("node")).agg(F.min("node").alias("cycle"), F.count(F.lit(1)).alias("nodes"))


def led_on(pairs: DataFrame, step: DataFrame) -> DataFrame:
    """``root, node``: the given pairs, led on from their node by any number of steps, none included.

    Round k adds what lies exactly 2^k steps behind the pairs found so far, so a chain of length L
    needs about log2(L) rounds. No more is kept than the result and the pairs 2^k steps apart. Once such a round adds nothing, nothing lies
    further on.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    found, power = pairs.select("root", "node").distinct().checkpoint(), _pairs(step, "root", "node").checkpoint()
    count = found.count()
    while True:
        found = found.unionByName(_steps_on(found, power)).distinct().checkpoint()
        before, count = count, found.count()
        if count == before:
            return found
        power = _steps_on(power, power).checkpoint()
