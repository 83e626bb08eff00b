"""As-of joins: the value in force at the time of each row, safe for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def as_of_join(rows: DataFrame, changes: DataFrame, on: str, at: str, order: list[str], period: int = DAY) -> DataFrame:
    """``rows`` with the columns of the last change of their key at or before their time; NULL before the first.

    ``changes`` has the columns ``on``, ``at`` and ``order`` and others that go into the result; of changes at the
    same time, the last in ``order`` holds. A window runs through a key's rows and changes together, ``period`` seconds at a
    time; what held at a period's start comes from a summary of one row a period. So
    many tasks share a key. Rows without a time get NULLs.
    """
    values = [c for c in changes.columns if c not in (on, at, *order)]
    change = F.struct(*[F.col(c) for c in values])
    none = F.lit(None).cast(changes.select(change.alias("c")).schema["c"].dataType)
    rank = F.struct(*[F.col(c) for c in order])
    unranked = F.lit(None).cast(changes.select(rank.alias("r")).schema["r"].dataType)
    row = F.struct(*[F.col(c) for c in rows.columns])
    rowless = F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType)
    key, time = F.col(on).alias("_key"), F.col(at).alias("_at")

    known = changes.where(F.col(on).isNotNull() & F.col(at).isNotNull())
    both = known.select(key, time, rank.alias("_rank"), change.alias("_change"), rowless.alias("_row"))
    # a change comes before the rows of its very instant
    both = both.withColumn("_late", F.lit(0)).unionByName(
        rows.select(key, time, unranked.alias("_rank"), none.alias("_change"), row.alias("_row"), F.lit(1).alias("_late"))
    )
    both = both.withColumn("_period", F.coalesce(F.floor(F.unix_micros("_at") / (period * 1_000_000)), F.lit(-(1 << 62))))
    inside = Window.partitionBy("_key", "_period").orderBy("_at", "_late", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    held = both.withColumn("_held", F.last("_change", ignorenulls=True).over(inside)).where("_late = 1")
    last = F.max_by("_change", F.when(F.col("_late") == 0, F.struct("_at", "_rank"))).alias("_change")
    earlier = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy("_key", "_period").agg(last)
    starts = starts.select(
        F.col("_key").alias("_own"), F.col("_period").alias("_own_period"), F.last("_change", ignorenulls=True).over(earlier).alias("_start")
    )
    same = F.col("_key").eqNullSafe(F.col("_own")) & (F.col("_period") == F.col("_own_period"))
    found = held.join(starts, same).withColumn("_value", F.coalesce("_held", "_start"))
    return found.select("_row.*", *[F.col("_value")[c].alias(c) for c in values])
