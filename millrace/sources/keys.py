"""Key sets handed from one extract to the next.

A key set is a one-column DataFrame of distinct, stripped, non-blank ids. It
is never collected: the next extract restricts its input with a semi-join, so
the keys stay distributed however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import strip_ws


class MissingColumnError(KeyError):
    """Raised when a key column is found neither exactly nor ignoring case."""


class EmptyKeySetError(ValueError):
    """Raised when a job that needs keys receives none."""


def find_column(df: DataFrame, name: str) -> str:
    """The column called ``name`` exactly, else the one matching it ignoring case."""
    if name in df.columns:
        return name
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise MissingColumnError(f"column {name!r} not found among {df.columns}")
    return matches[0]


def key_set(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Distinct stripped non-blank values of ``column`` as a one-column DataFrame."""
    source = find_column(df, column)
    out_name = name or column
    key = strip_ws(F.col(source))
    return df.select(key.alias(out_name)).where(F.col(out_name) != "").distinct()


def require_non_empty(keys: DataFrame, what: str = "key set") -> DataFrame:
    """Fail fast when ``keys`` has no row; one cheap ``limit(1)`` action."""
    if keys.isEmpty():
        raise EmptyKeySetError(f"{what} is empty")
    return keys


def union_key_sets(inputs: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct union of several key sets, named after the first input's column."""
    if not inputs:
        raise ValueError("union_key_sets needs at least one input")
    name = inputs[0][1]
    parts = [key_set(df, col, name) for df, col in inputs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
