"""Ordered chains within groups: positions and successors, safe for hot groups.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to one task. In the event log a single rework thread can hold a large share of
all rows, so the chain is computed in two levels:

1. rows are bucketed by time (``bucket_seconds``) inside their group, and the
   window runs per (group, bucket) - a hot group spreads over many tasks;
2. a small per-(group, bucket) summary - row count and first row - is chained
   with a window per group. Its size grows with the time span a group covers,
   not with the number of rows, and it supplies each bucket's position offset
   and the successor of each bucket's last row.

The result equals the single-window chain exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def ordered_chain(
    members: DataFrame,
    group: str,
    item: str,
    instant: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    carry: list[str] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Per member: ``position`` (1-based rank by instant, then item) and ``next_item``.

    ``members`` must hold distinct (group, item) rows with a non-null instant.
    Returns ``group, item, instant, *carry, position, next_item, next_instant``
    and ``next_<c>`` for every carried column ``c``; the last member of a group
    has NULL successor columns. ``instant`` may be any orderable column when
    ``bucket`` gives the bucketing expression (a monotone function of it).
    """
    carry = list(carry or [])
    nexts = [item, instant, *carry]
    bucketed = members.select(
        F.col(group),
        F.col(item),
        F.col(instant),
        *[F.col(c) for c in carry],
        (
            bucket
            if bucket is not None
            else F.floor(F.unix_micros(F.col(instant)) / F.lit(bucket_seconds * 1_000_000))
        ).alias("_bucket"),
    )
    local_window = Window.partitionBy(group, "_bucket").orderBy(F.col(instant), F.col(item))
    local = bucketed.select(
        F.col(group),
        F.col(item),
        F.col(instant),
        *[F.col(c) for c in carry],
        F.col("_bucket"),
        F.row_number().over(local_window).alias("_rank"),
        F.lead(F.struct(*[F.col(c) for c in nexts])).over(local_window).alias("_next"),
    )
    # from the ranked rows, which lie together by bucket already: the members are not shuffled again
    summary = local.groupBy(group, "_bucket").agg(
        F.max("_rank").alias("_n"), F.min_by(F.struct(*[F.col(c) for c in nexts]), F.col("_rank")).alias("_first")
    )
    bucket_window = Window.partitionBy(group).orderBy("_bucket")
    summary = summary.select(
        F.col(group),
        F.col("_bucket"),
        F.coalesce(
            F.sum("_n").over(bucket_window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lead("_first").over(bucket_window).alias("_next_first"),
    )
    joined = local.join(summary, [group, "_bucket"], "inner")
    successor = F.coalesce(F.col("_next"), F.col("_next_first"))
    return joined.select(
        F.col(group),
        F.col(item),
        F.col(instant),
        *[F.col(c) for c in carry],
        (F.col("_rank") + F.col("_offset")).cast("bigint").alias("position"),
        successor[item].alias("next_item"),
        successor[instant].alias("next_instant"),
        *[successor[c].alias(f"next_{c}") for c in carry],
    )


def with_extremes(rows: DataFrame, group: str, order: str, value: str, bucket: Column) -> DataFrame:
    """``rows`` with ``_before``, the greatest ``value`` before each row of its group, and ``_after``, the least behind it.

    ``order`` is unique in a group and ``bucket`` a monotone function of it. As in :func:`ordered_chain`,
    windows run per bucket and over one row a bucket, so a hot group spreads over many tasks.
    """
    cut = rows.withColumn("_bucket", bucket)
    earlier = Window.unboundedPreceding, -1
    inside = Window.partitionBy(group, "_bucket")
    local = cut.select(
        "*",
        F.max(value).over(inside.orderBy(order).rowsBetween(*earlier)).alias("_low"),
        F.min(value).over(inside.orderBy(F.desc(order)).rowsBetween(*earlier)).alias("_high"),
    )
    sums = cut.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_own")).agg(
        F.max(value).alias("_most"), F.min(value).alias("_least")
    )
    across = Window.partitionBy("_group")
    sums = sums.select(
        "_group",
        "_own",
        F.max("_most").over(across.orderBy("_own").rowsBetween(*earlier)).alias("_most"),
        F.min("_least").over(across.orderBy(F.desc("_own")).rowsBetween(*earlier)).alias("_least"),
    )
    joined = local.join(sums, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_own")))
    return joined.select(
        *rows.columns, F.greatest("_low", "_most").alias("_before"), F.least("_high", "_least").alias("_after")
    )
