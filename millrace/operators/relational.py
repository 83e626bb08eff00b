"""Relational building blocks shared by the jobs.

Each is a thin, declarative composition of DataFrame operations, so Catalyst
still sees the whole plan: filters reach the Parquet scan, semi-joins become
broadcast or shuffled hash joins as AQE decides, and "first row per key" is a
hash aggregate with map-side partial aggregation rather than a window that
would pull a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import strip_ws


def resolve_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], ignore_case: bool = False
) -> DataFrame:
    """Add one column per name: the first non-null of its aliases present in ``df``.

    An alias that is not a column counts as NULL, so a header that lacks some
    spellings still loads. With ``ignore_case`` an alias without an exact
    column matches a column that differs only in case.
    """
    present = set(df.columns)
    lowered = {c.lower(): c for c in df.columns}

    def lookup(alias: str) -> str | None:
        if alias in present:
            return alias
        return lowered.get(alias.lower()) if ignore_case else None

    cols = []
    for name, names in aliases.items():
        found = [F.col(f"`{hit}`") for hit in dict.fromkeys(lookup(a) for a in names) if hit is not None]
        if not found:
            value = F.lit(None).cast("string")
        elif len(found) == 1:
            value = found[0]
        else:
            value = F.coalesce(*found)
        cols.append(value.alias(name))
    keep = [F.col(c) for c in df.columns if c not in aliases]
    return df.select(*keep, *cols)


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip the key columns of white space and drop rows where any is NULL or empty."""
    cols = list(cols)
    out = df.withColumns({c: strip_ws(F.col(c)) for c in cols})
    cond = None
    for c in cols:
        term = F.col(c).isNotNull() & (F.col(c) != "")
        cond = term if cond is None else cond & term
    return out.where(cond) if cond is not None else out


def in_window(df: DataFrame, col: str, start: Any, end: Any) -> DataFrame:
    """Rows with ``start <= col < end``; NULL never qualifies."""
    c = F.col(col)
    return df.where((c >= F.lit(start)) & (c < F.lit(end)))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; unknown names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select in the given order; unknown names are skipped."""
    return df.select(*[c for c in cols if c in df.columns])


def with_constants(df: DataFrame, **values: Column | Any) -> DataFrame:
    """Add constant columns; pass typed ``F.lit(None).cast(...)`` for placeholders."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()})


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is in ``keys`` (a semi-join, never multiplying rows)."""
    key_col = key_col or keys.columns[0]
    return df.join(keys.select(F.col(key_col).alias("_key")).distinct(), F.col(on) == F.col("_key"), "left_semi")


def with_parent(df: DataFrame, id_col: str, parent_col: str, parent_cols: Sequence[str], prefix: str = "parent_") -> DataFrame:
    """Left self-join from each row to the row its ``parent_col`` names; missing parents give NULLs."""
    parents = df.select(F.col(id_col).alias(f"{prefix}{id_col}"), *[F.col(c).alias(f"{prefix}{c}") for c in parent_cols])
    return df.join(parents, F.col(parent_col) == F.col(f"{prefix}{id_col}"), "left")


def having_children(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Rows that at least one row names as its parent (a correlated EXISTS as a semi-join)."""
    children = df.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_child_parent"))
    return df.join(children, F.col(id_col) == F.col("_child_parent"), "left_semi")


def expand(df: DataFrame, edges: DataFrame, on: str, to: str, optional: bool = False) -> DataFrame:
    """One hop along ``edges`` from column ``on`` to a new column ``to``; one row per path.

    ``edges`` has columns ``srcId, dstId``. With ``optional`` rows without a
    match are kept with a NULL ``to`` (an OPTIONAL MATCH).
    """
    hop = edges.select(F.col("srcId").alias(on), F.col("dstId").alias(to))
    return df.join(hop, on, "left" if optional else "inner")


def expand_optional(df: DataFrame, edges: DataFrame, on: str, to: str) -> DataFrame:
    """One hop that keeps unmatched rows; see :func:`expand`."""
    return expand(df, edges, on, to, optional=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.distinct()


def with_endpoints(edges: DataFrame, src_col: str, dst_col: str, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """Keep an edge only when both endpoint nodes exist (two semi-joins)."""
    src_keys = src_nodes.select(F.col(src_nodes.columns[0]).alias("_src_key"))
    dst_keys = dst_nodes.select(F.col(dst_nodes.columns[0]).alias("_dst_key"))
    kept = edges.join(src_keys, F.col(src_col) == F.col("_src_key"), "left_semi")
    return kept.join(dst_keys, F.col(dst_col) == F.col("_dst_key"), "left_semi")


def flag_match(df: DataFrame, other: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row has a match in ``other``; never multiplies rows."""
    marks = other.select(*on).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, list(on), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str], last: bool = False) -> DataFrame:
    """One whole row per key: the first (or last) by an explicit total order.

    Expressed as ``min_by``/``max_by`` over a struct, which Spark aggregates
    partially on the map side; a key holding a third of all rows is reduced in
    many tasks before its few partial results meet.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    pick = F.max_by if last else F.min_by
    packed = pick(F.struct(*[F.col(c) for c in payload]), ordering).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def sort_nulls_last(df: DataFrame, keys: Sequence[str | tuple[str, bool]]) -> DataFrame:
    """Multi-key sort; ascending keys put NULL last, descending keys put it first.

    A key is a column name (ascending) or ``(name, descending)``.
    """
    cols = []
    for k in keys:
        name, descending = (k, False) if isinstance(k, str) else k
        cols.append(F.col(name).desc_nulls_first() if descending else F.col(name).asc_nulls_last())
    return df.orderBy(*cols)


def top_n(df: DataFrame, n: int, keys: Sequence[str | tuple[str, bool]]) -> DataFrame:
    """First ``n`` rows under an explicit order (planned as TakeOrderedAndProject)."""
    return sort_nulls_last(df, keys).limit(n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate DataFrames by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
