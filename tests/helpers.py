"""Comparison helpers: normalise Spark and DuckDB rows into comparable multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from millrace.sources.tables import Sources

SOURCE_TABLES = (
    "salesorder", "kanban_produceinstruction", "material", "bom", "processes", "workcenter",
    "routing_segment", "production_kanban", "production_report", "event_log", "event_type", "event_trigger",
)


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(normalise(v) for v in row) for row in cur.fetchall())
    con.close()
    return cols, rows


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"


def write_plant(spark, samples: str, folder: str, tables: dict[str, tuple[list[str], list[tuple]]]) -> str:
    """Every source table in ``folder``, typed as the sample tables are; ``tables`` holds columns and rows, others are empty."""
    for name in SOURCE_TABLES:
        schema = Sources(spark, samples).table(name).schema
        columns, rows = tables.get(name, ([], []))
        whole = [tuple(dict(zip(columns, row)).get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(whole, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
