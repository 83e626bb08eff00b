"""Upserts: merging delivered rows into stored tables under four merge rules.

The graph keeps one row per key, and different properties follow different
rules when rows repeat:

* :func:`upsert_columns` - last *supplied* value wins, per column. A NULL
  supplies nothing and keeps the earlier value; what counts as supplied is
  decided per column (a typed column may treat ``''`` as "not supplied" but
  an unparsable number as "supplied, and clears").
* :func:`insert_if_absent` - the first row wins, even with NULL values, and a
  stored row is never changed.
* :func:`last_row_wins` - the last row overwrites every column.
* :func:`merge_maps` - last value wins per map key; a NULL value removes the key.

Each rule is a hash aggregate with ``max_by``/``min_by`` over an explicit
order column (Spark keeps no file order), followed by a full outer join to the
stored table. Aggregates combine partially on the map side, so a key that
holds a large share of the rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Supplied:
    """A property's value expression and the condition under which a row supplies it."""

    value: Column
    supplied: Column


def upsert_columns(
    existing: DataFrame | None,
    rows: DataFrame,
    key: str,
    values: Mapping[str, Supplied],
    order: Column | str | None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per key and column, the last supplied value; merged over ``existing``.

    With ``order=None`` the rows carry no order: a supplied value beats no
    value, and among several supplied values the greatest is kept, which makes
    the result independent of how the rows were split into deliveries.
    """
    types = dict(types or {})
    aggs = []
    if order is None:
        for name, spec in values.items():
            aggs.append(F.max(F.when(spec.supplied, spec.value)).alias(name))
            aggs.append(F.max(spec.supplied.cast("int")).alias(f"_sup_{name}"))
    else:
        ord_col = F.col(order) if isinstance(order, str) else order
        for name, spec in values.items():
            when_supplied = F.when(spec.supplied, ord_col)
            aggs.append(F.max_by(spec.value, when_supplied).alias(name))
            aggs.append(F.max(when_supplied).isNotNull().cast("int").alias(f"_sup_{name}"))
    fresh = rows.groupBy(key).agg(*aggs)
    names = list(values)
    if existing is None:
        return fresh.select(key, *[_typed(F.col(n), types.get(n)).alias(n) for n in names])
    old = existing.select(F.col(key).alias("_old_key"), *[F.col(n).alias(f"_old_{n}") for n in names])
    merged = fresh.join(old, fresh[key] == old["_old_key"], "full_outer")
    cols = [F.coalesce(F.col(key), F.col("_old_key")).alias(key)]
    for n in names:
        if order is None:
            cols.append(_typed(F.greatest(F.col(n), F.col(f"_old_{n}")), types.get(n)).alias(n))
            continue
        chosen = F.when(F.coalesce(F.col(f"_sup_{n}"), F.lit(0)) == 1, F.col(n)).otherwise(F.col(f"_old_{n}"))
        cols.append(_typed(chosen, types.get(n)).alias(n))
    return merged.select(*cols)


def insert_if_absent(
    existing: DataFrame | None,
    rows: DataFrame,
    key: str | Sequence[str],
    cols: Sequence[str],
    order: Column | str,
) -> DataFrame:
    """First row per key wins; keys already stored keep their stored row."""
    keys = [key] if isinstance(key, str) else list(key)
    ord_col = F.col(order) if isinstance(order, str) else order
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), ord_col).alias("_row"))
    first = first.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    if existing is None:
        return first
    stored = existing.select(*keys, *cols)
    return stored.unionByName(first.join(stored.select(*keys), keys, "left_anti"))


def last_row_wins(
    existing: DataFrame | None,
    rows: DataFrame,
    key: str | Sequence[str],
    cols: Sequence[str],
    order: Column | str,
) -> DataFrame:
    """The last row per key overwrites every column; untouched stored keys stay."""
    keys = [key] if isinstance(key, str) else list(key)
    ord_col = F.col(order) if isinstance(order, str) else order
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ord_col).alias("_row"))
    last = last.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    if existing is None:
        return last
    kept = existing.select(*keys, *cols).join(last.select(*keys), keys, "left_anti")
    return kept.unionByName(last)


def merge_maps(
    existing: DataFrame | None,
    rows: DataFrame,
    key: str,
    map_col: str,
    order: Column | str,
) -> DataFrame:
    """Per key, merge map columns entry by entry: the last value of each map key wins.

    A NULL value removes the entry (a later value brings it back). Stored maps
    apply before every delivered row. Keys left with no entry are absent.
    Within one map, a repeated map key resolves to its later position.
    """
    ord_col = F.col(order) if isinstance(order, str) else order
    delivered = rows.select(
        F.col(key),
        F.struct(F.lit(1).alias("phase"), ord_col.alias("ord")).alias("_o"),
        F.posexplode(F.col(map_col)).alias("_pos", "_k", "_v"),
    )
    if existing is not None:
        null_ord = F.lit(None).cast(delivered.schema["_o"].dataType["ord"].dataType)
        stored = existing.select(
            F.col(key),
            F.struct(F.lit(0).alias("phase"), null_ord.alias("ord")).alias("_o"),
            F.posexplode(F.col(map_col)).alias("_pos", "_k", "_v"),
        )
        delivered = stored.unionByName(delivered)
    per_entry = delivered.groupBy(key, "_k").agg(
        F.max_by(F.col("_v"), F.struct(F.col("_o"), F.col("_pos"))).alias("_v")
    )
    return (
        per_entry.where(F.col("_v").isNotNull())
        .groupBy(key)
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("_k"), F.col("_v"))))).alias(map_col))
    )


def _typed(c: Column, type_name: str | None) -> Column:
    return c.cast(type_name) if type_name else c
