"""Multi-level bill-of-materials queries over the loaded BOM edges.

The part graph has an edge A -> B when part A has a BOM that includes a
component consuming part B. On it: reach (everything an assembly needs),
where-used (every assembly that needs a part), low-level codes (dependency
depth), cycle groups and the quantity explosion. Every part is a seed, so each is an
all-pairs computation by repeated squaring: the number of rounds grows with
the logarithm of the longest chain, not with its length or with the number of
parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.graph import cycle_groups, endless_nodes, levels_by_jumps, path_sums, shortest_paths
from millrace.plans.static_graph import StaticInputs
from millrace.sources.storage import materialize


def component_lines(graph: StaticInputs) -> DataFrame:
    """``src, compId, dst``: part src needs part dst through the component compId of one of its BOMs."""
    has_bom = graph.edges("HAS_BOM").select(F.col("srcId").alias("src"), F.col("dstId").alias("bomId"))
    includes = graph.edges("INCLUDES_COMPONENT").select(F.col("srcId").alias("bomId"), F.col("dstId").alias("compId"))
    consumes = graph.edges("CONSUMES_CHILD_PART").select(F.col("srcId").alias("compId"), F.col("dstId").alias("dst"))
    return has_bom.join(includes, "bomId").join(consumes, "compId").select("src", "compId", "dst")


def part_dependencies(graph: StaticInputs) -> DataFrame:
    """Distinct ``src, dst``: part src needs part dst through one BOM level."""
    return component_lines(graph).select("src", "dst").distinct()


def reach(graph: StaticInputs) -> DataFrame:
    """For every part with a BOM, itself (depth 0) and each part it needs, with the fewest steps.

    Every part with a BOM is a seed, so this is the whole closure of the part
    graph, computed by repeated squaring plus each seed's own depth-0 row.
    """
    seeds = graph.edges("HAS_BOM").select(F.col("srcId").alias("root")).distinct()
    closure = shortest_paths(part_dependencies(graph))
    selves = seeds.select("root", F.col("root").alias("node"), F.lit(0).cast("bigint").alias("depth"))
    found = closure.unionByName(selves).groupBy("root", "node").agg(F.min("depth").alias("depth"))
    return found.select(F.col("root").alias("rootPartId"), F.col("node").alias("partId"), "depth")


def where_used(graph: StaticInputs) -> DataFrame:
    """For every used part, each assembly needing it directly or not, with the fewest steps."""
    deps = part_dependencies(graph)
    reverse = deps.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    found = shortest_paths(reverse)
    return found.select(F.col("root").alias("partId"), F.col("node").alias("assemblyPartId"), "depth")


def low_level_codes(graph: StaticInputs) -> DataFrame:
    """Dependency depth of every Part node; NULL on or behind a cycle."""
    parts = graph.nodes("Part").select("partId")
    levels = levels_by_jumps(parts, part_dependencies(graph))
    return levels.select(F.col("node").alias("partId"), "level")


def cycles(graph: StaticInputs) -> DataFrame:
    """Every part that needs itself, with its cycle group and the components that lead back into the group.

    Parts form a group when each needs the other. Without the components listed the BOM has no cycle.
    """
    lines = materialize(component_lines(graph), graph.spark, "bom-lines")
    groups = materialize(cycle_groups(lines), graph.spark, "bom-cycles")
    inside = lines.join(groups.select(F.col("node").alias("src"), "cycle", "nodes"), "src")
    inside = inside.join(groups.select(F.col("node").alias("dst"), "cycle"), ["dst", "cycle"], "left_semi")
    return inside.groupBy(F.col("src").alias("partId"), F.col("cycle").alias("cycleId"), F.col("nodes").alias("parts")).agg(
        F.array_sort(F.collect_set("compId")).alias("componentIds")
    )


def bom_lines(graph: StaticInputs) -> DataFrame:
    """``src, dst`` with the ``least`` and ``most`` of dst that one unit of src takes, over all BOMs of src.

    A part can head several BOM rows: the same sub-assembly placed in several
    trees, or alternatives. Quantities of one child within a BOM add up; a BOM
    without the child takes none of it. ``known`` is false when a quantity is missing.
    """
    has_bom = graph.edges("HAS_BOM").select(F.col("srcId").alias("src"), F.col("dstId").alias("bomId"))
    boms = has_bom.groupBy("src").agg(F.count_distinct("bomId").alias("boms"))
    includes = graph.edges("INCLUDES_COMPONENT").select(F.col("srcId").alias("bomId"), F.col("dstId").alias("compId"))
    consumes = graph.edges("CONSUMES_CHILD_PART").select(F.col("srcId").alias("compId"), F.col("dstId").alias("dst"))
    qty = graph.nodes("BOMComponent").select(F.col("bomComponentId").alias("compId"), "quantity")
    lines = has_bom.join(includes, "bomId").join(consumes, "compId").join(qty, "compId", "left")
    per_bom = lines.groupBy("src", "bomId", "dst").agg(
        F.sum("quantity").alias("quantity"), F.min(F.col("quantity").isNotNull()).alias("known")
    )
    ranges = per_bom.groupBy("src", "dst").agg(
        F.min("quantity").alias("least"),
        F.max("quantity").alias("most"),
        F.min("known").alias("known"),
        F.count(F.lit(1)).alias("having"),
    )
    least = F.when(F.col("having") < F.col("boms"), F.lit(0.0)).otherwise(F.col("least"))
    return ranges.join(boms, "src").select("src", "dst", least.alias("least"), "most", "known")


def explosion(graph: StaticInputs) -> DataFrame:
    """Least and greatest total quantity of every lower-level part per unit of each assembly.

    Sums over every path the product of per-unit quantities, by doubling the
    path length each round; ``complete`` is false when some path has an
    unknown quantity, whose share is then missing from the totals.
    Assemblies on or behind a BOM cycle have no finite explosion: their
    quantities are NULL. Only what these need is searched for shortest paths; the
    sums give the fewest steps of all others.
    """
    lines = materialize(bom_lines(graph), graph.spark, "bom-lines")
    endless = endless_nodes(graph.nodes("Part").select("partId"), lines).withColumnRenamed("node", "src")
    totals = path_sums(lines.join(endless, "src", "left_anti"), weight="least", known="known", also=["most"])
    finite = totals.select("root", "node", F.col("w").alias("leastQuantity"), F.col("most").alias("mostQuantity"), "minDepth", F.col("ok").alias("complete"))
    # from an endless assembly, paths run over endless parts first and then below a finite one
    upper = shortest_paths(lines.join(endless, "src", "left_semi"))
    below = totals.select(F.col("root").alias("_mid"), F.col("node").alias("_end"), "minDepth")
    lower = upper.join(below, F.col("node") == F.col("_mid")).select(
        "root", F.col("_end").alias("node"), (F.col("depth") + F.col("minDepth")).alias("depth")
    )
    unknown = F.lit(None).cast("double")
    infinite = (
        upper.unionByName(lower)
        .where(F.col("root") != F.col("node"))
        .groupBy("root", "node")
        .agg(F.min("depth").alias("minDepth"))
        .select("root", "node", unknown.alias("leastQuantity"), unknown.alias("mostQuantity"), "minDepth", F.lit(False).alias("complete"))
    )
    return finite.unionByName(infinite).withColumnsRenamed({"root": "assemblyPartId", "node": "partId"})


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------


def bom_reachable_parts(spark: SparkSession, folder: str) -> DataFrame:
    return reach(StaticInputs(spark, folder))


def bom_where_used(spark: SparkSession, folder: str) -> DataFrame:
    return where_used(StaticInputs(spark, folder))


def bom_dependency_levels(spark: SparkSession, folder: str) -> DataFrame:
    return low_level_codes(StaticInputs(spark, folder))


def bom_explosion_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return explosion(StaticInputs(spark, folder))


def bom_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return cycles(StaticInputs(spark, folder))
