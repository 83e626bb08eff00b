"""Parameterised SQL extracts over source tables.

Users add extracts as SQL text with ``:name`` parameters. The source tables
and any key sets are visible as temporary views; a key set stands in for the
literal id list a database client would have pasted into the statement, and
Spark turns the ``IN``/join against it into a distributed semi-join.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_extract(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    key_sets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``sql`` with named parameters over the given tables and key sets.

    ``tables`` and ``key_sets`` map view names to DataFrames; a key set's
    column keeps its own name, so SQL refers to it as ``<view>.<column>``.
    """
    for name, df in {**(tables or {}), **(key_sets or {})}.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))
