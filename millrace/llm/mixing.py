"""Mix the sources of a corpus to target weights by Pareto order sampling.

A source's target is its share, by weight, of ``share`` times all words. No target exceeds ``most``
times the source's own words; what that cuts off goes to the other sources by weight.

Inside a source, documents differ in how often the mix should hold them: in proportion to ``favour``, by
default less for short fragments, and never more than ``most`` times. The whole part of that number is certain.
The rest is the document's chance p of one more copy: documents are ranked by the odds of a
random number over the odds of p, and the first of them are taken until their words make up the sum
that the chances promise. Documents of each length class, from long to short, are ranked by themselves,
and each class makes up for what the longer ones left over or overdrew. So a source comes as near its
target as its shortest documents allow.

Random numbers are hashes of key and text: a rerun takes the same documents, and rows that repeat key and text
are treated alike. Texts that are null or without a word count no words and are never taken. Rows
without a source form a source of their own, the last; sources without a weight are left out of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.storage import materialize

STEPS = 16  # levels of favour between a number and its double
REACH = 64  # documents of a length class, about, among which its last one is chosen
FRAGMENT = 32  # words at which a document is taken half as often as a long one


def count_words(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def fill_shares(groups: DataFrame, total: str, weight: str, cap: str, name: str, within: tuple[str, ...] = ()) -> Column:
    """Each group's part of ``total`` by weight, at most ``cap``; what caps cut off goes to the others by weight.

    Groups fill up in order of cap per weight. The level that the rest reaches is the highest that
    any number of full groups gives. ``name`` is unique among the groups of one total.
    """
    full_at = F.try_divide(F.col(cap).cast("double"), F.col(weight))
    rising = Window.partitionBy(*within).orderBy(full_at.asc_nulls_last(), F.col(name))
    falling = Window.partitionBy(*within).orderBy(full_at.desc_nulls_first(), F.col(name).desc())
    spent = F.coalesce(F.sum(cap).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = F.try_divide(F.col(total) - spent, F.sum(weight).over(falling.rowsBetween(Window.unboundedPreceding, 0)))
    levels = groups.withColumn("_level", level)
    highest = F.coalesce(F.max("_level").over(Window.partitionBy(*within)), F.lit(0.0))
    return levels.withColumn("share", F.least(F.col(cap).cast("double"), F.col(weight) * highest)).drop("_level")


def _measured(documents: DataFrame, kept: list[str], key: str, text: str, source: str, favour: Column | None) -> DataFrame:
    """Each row as ``doc`` (the ``kept`` columns) with its source, words, level of favour and random number."""
    words = count_words(text)
    rows = documents.select(
        F.struct(*kept).alias("doc"),
        F.col(source).alias("source"),
        words.alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key, text), 11).alias("draw"),
        (F.lit(None) if favour is None else favour).cast("double").alias("favour"),
    )
    favoured = F.coalesce("favour", F.greatest("size", F.lit(1)) / (F.greatest("size", F.lit(1)) + FRAGMENT))
    return rows.select(
        "doc",
        "source",
        "size",
        F.length(F.bin("size")).alias("class"),
        F.round(F.log2(favoured) * STEPS).cast("int").alias("level"),
        ((F.col("draw") + 0.5) / float(1 << 53)).alias("draw"),
    )


def _rank(draw: Column, chance: Column) -> Column:
    """Random odds over the odds of being taken."""
    chance = chance.cast("double")
    return draw / (1 - draw) * (1 - chance) / chance


def _plan(rows: DataFrame, weights: DataFrame, source: str, share: float, most: int) -> tuple[DataFrame, DataFrame]:
    """Copies per source and level of favour, and per source and class the rank of the last document taken."""
    spark = rows.sparkSession
    rows = materialize(rows.select("source", "size", "class", "level", "draw"), job="mix-sizes")
    sums = rows.groupBy("source", "class", "level").agg(F.sum("size").alias("size"))
    sums = materialize(sums, job="mix-sums")

    given = weights.select(F.col(source).alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("number"),
        "source",
        "source_size",
        (F.col("source_size") * most).alias("cap"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.sum("source_size").over(Window.partitionBy()) * share).alias("total"),
    )
    sources = fill_shares(sources, "total", "weight", "cap", "number").withColumnRenamed("share", "target")

    levels = sums.groupBy("source", "level").agg(F.sum("size").alias("size"))
    levels = levels.withColumnRenamed("source", "own").join(sources, F.col("own").eqNullSafe(F.col("source")))
    levels = levels.select(
        "number",
        "source",
        "source_size",
        "target",
        "level",
        "size",
        (F.col("size") * most).alias("cap"),
        (F.col("size") * F.pow(F.lit(2.0), F.col("level") / STEPS)).alias("weight"),
    )
    levels = fill_shares(levels, "target", "weight", "cap", "level", ("number",))
    copies = F.coalesce(F.round(F.try_divide("share", "size"), 9), F.lit(0.0))
    levels = levels.select(
        "number",
        "source",
        "source_size",
        "target",
        "level",
        F.floor(copies).alias("certain"),
        (copies - F.floor(copies)).cast("decimal(10,9)").alias("chance"),
    )
    levels = materialize(levels, job="mix-levels")

    # Words up to each document in order of rank, by parts that one task orders.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    risky = levels.where("chance > 0").select("number", "source", "level", "chance")
    named = [F.col("own").eqNullSafe(F.col("source")), F.col("own_level") == F.col("level")]
    own = {"source": "own", "level": "own_level"}
    drawn = rows.where("size > 0").withColumnsRenamed(own).join(risky, named)
    drawn = drawn.select("number", "class", "size", _rank(F.col("draw"), F.col("chance")).alias("rank"))
    ordered = drawn.repartitionByRange(parts, "number", "class", "rank").withColumn("part", F.spark_partition_id())
    ordered = materialize(ordered, job="mix-order")
    earlier = Window.partitionBy("number", "class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ordered.groupBy("number", "class", "part").agg(F.sum("size").alias("size"))
    bases = bases.select("number", "class", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    inside = F.sum("size").over(Window.partitionBy("number", "class", "part").orderBy("rank"))
    goals = sums.withColumnsRenamed(own).join(risky, named).groupBy("number", "class")
    goals = goals.agg(F.sum(F.col("size") * F.col("chance")).cast("double").alias("goal"))
    places = ordered.withColumn("inside", inside).join(bases, ["number", "class", "part"]).join(goals, ["number", "class"])
    places = places.select("number", "class", (F.col("base") + F.col("inside") - F.col("goal")).alias("over"), "rank")
    near = places.where(F.abs("over") <= REACH * F.pow(F.lit(2.0), "class"))
    near = near.unionByName(goals.select("number", "class", (-F.col("goal")).alias("over"), F.lit(0.0).alias("rank")))

    def choose(cuts):
        """From long to short documents, end each class where the words taken so far come nearest their sum."""
        carried, chosen = 0.0, []
        for length, ends in sorted(cuts.groupby("class"), reverse=True):
            off = (ends["over"] + carried).abs()
            end = ends.assign(off=off).sort_values(["off", "rank"]).iloc[0]
            carried += end["over"]
            chosen.append((cuts["number"].iloc[0], length, end["rank"]))
        return type(cuts)(chosen, columns=["number", "class", "last"])

    ends = near.groupBy("number").applyInPandas(choose, "number int, class int, last double")
    return levels, materialize(ends, job="mix-ends")


def _decided(
    documents: DataFrame, weights: DataFrame, kept: list[str], key: str, text: str, source: str, share: float, most: int, favour
) -> DataFrame:
    """``doc`` with its ``size``, ``source_size``, ``target`` and ``copies``.

    The tables joined hold a row for each source and level or class, so Spark broadcasts them by their
    measured size and texts are not shuffled.
    """
    rows = _measured(documents, kept, key, text, source, favour)
    levels, ends = _plan(rows, weights, source, share, most)
    levels = levels.withColumnsRenamed({"source": "own", "level": "own_level"})
    rows = rows.join(levels, [F.col("source").eqNullSafe(F.col("own")), F.col("level") == F.col("own_level")], "left")
    rows = rows.join(ends, ["number", "class"], "left")
    extra = (F.col("size") > 0) & (F.col("chance") > 0) & (_rank(F.col("draw"), F.nullif("chance", F.lit(0))) <= F.col("last"))
    copies = F.when(F.col("size") > 0, F.col("certain") + F.coalesce(extra.cast("int"), F.lit(0))).otherwise(0)
    return rows.select("doc", "size", "source_size", "target", copies.cast("bigint").alias("copies"))


def mix_shares(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    favour: Column | None = None,
) -> DataFrame:
    """What the mix takes of each document.

    ``weights`` has the source column and ``weight``. Columns: key, ``size`` (words), ``source_size``,
    ``target`` (words the mix should take of the source), ``copies`` and ``taken`` (words).
    """
    rows = _decided(documents, weights, [key], key, text, source, share, most, favour)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return rows.select(F.col(f"doc.{key}").alias(key), "size", "source_size", "target", "copies", taken)


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    favour: Column | None = None,
) -> DataFrame:
    """The mix itself: rows of ``documents``, all columns as they were, each as often as the mix takes it."""
    rows = _decided(documents, weights, documents.columns, key, text, source, share, most, favour)
    taken = rows.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return taken.select("doc.*")
