"""Pairs of strings within two edits of each other, without comparing all pairs.

Two short strings that are one or two edits apart become equal when up to two characters are left out of each, so they
meet in an index of all such remainders. That index would grow with the square of a string's length. Long strings are
cut in three instead: two edits leave one third untouched, and it stands in the other string
at most two characters further on or back. Pairs that meet are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
SHORT = 24  # up to 301 remainders of a string


def _remainders(text: Column) -> Column:
    """The text without none, one or two of its characters."""
    size = F.length(text)

    def without(s: Column, i: Column) -> Column:
        return F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1))

    def places(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    # the second character left out stands before the first one
    pairs = F.transform(places(F.lit(1), size), lambda i: F.transform(places(F.lit(1), i - 1), lambda j: without(without(text, i), j)))
    singles = F.transform(places(F.lit(1), size), lambda i: without(text, i))
    return F.concat(F.array(text), singles, F.flatten(pairs))


def _thirds(size: Column) -> Column:
    """Start and length of the thirds of a string of a length."""
    part = F.floor(size / 3).cast("int")
    return F.array(
        *[F.struct(F.lit(i).alias("third"), (part * i + 1).alias("start"), (size - part * 2 if i == 2 else part).alias("size")) for i in range(3)]
    )


def close_pairs(strings: DataFrame, text: str) -> DataFrame:
    """``a, b, distance``: every two distinct strings that are one or two edits apart, ``a`` the lesser.

    An edit puts in, takes out or replaces one code point. NULLs take no part.
    """
    texts = strings.where(F.col(text).isNotNull()).select(F.col(text).alias("s"), F.length(text).alias("size")).distinct()

    short = texts.where(F.col("size") <= SHORT)
    index = short.select("s", F.explode(F.array_distinct(F.transform(_remainders(F.col("s")), lambda r: F.xxhash64(r)))).alias("key"))
    met = index.withColumnRenamed("s", "a").join(index.withColumnRenamed("s", "b"), "key").where("a < b")

    # One of such a pair is longer than SHORT, the other no more than two characters shorter.
    long = texts.where(F.col("size") > SHORT - EDITS)
    kept = long.select("s", "size", F.inline(_thirds(F.col("size"))).alias("third", "start", "length"))
    kept = kept.select(F.col("s").alias("a"), F.xxhash64("size", "third", F.substr("s", "start", "length")).alias("key"))
    sizes = F.explode(F.sequence(F.col("size") - EDITS, F.col("size") + EDITS))
    sought = long.select("s", sizes.alias("other"))
    sought = sought.select("s", "other", F.inline(_thirds(F.col("other"))).alias("third", "start", "length"))
    moved = F.explode(F.sequence(F.greatest(F.lit(1), F.col("start") - EDITS), F.col("start") + EDITS))
    sought = sought.select("s", "other", "third", "length", moved.alias("start"))
    sought = sought.select(F.col("s").alias("b"), F.xxhash64("other", "third", F.substr("s", "start", "length")).alias("key"))
    far = kept.join(sought, "key").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    pairs = met.select("a", "b").unionByName(far).distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", EDITS)).where("distance > 0")
