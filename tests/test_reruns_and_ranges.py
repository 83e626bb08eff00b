"""Split loads, strict JSON objects and BOM quantity ranges on small hand-made rows."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from millrace.functions.parse import json_object_to_map, to_date
from millrace.operators.upsert import Supplied, upsert_columns
from millrace.plans.bom import bom_lines


def test_rows_without_an_order_load_alike_in_two_halves(spark):
    rows = spark.createDataFrame([("p", "Z"), ("p", "A")], "k string, name string")
    values = {"name": Supplied(F.col("name"), F.col("name").isNotNull())}
    first = upsert_columns(None, rows.where("name = 'Z'"), "k", values, None)
    halves = upsert_columns(first, rows.where("name = 'A'"), "k", values, None)
    assert halves.collect() == upsert_columns(None, rows, "k", values, None).collect()


def test_only_one_whole_json_object_counts(spark):
    texts = ['{"a":1}', '\n{"a":"x"}\n', '{"a":1}}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "", "[1]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.m for r in rows.select(json_object_to_map("t").alias("m")).collect()] == [{"a": "1"}, {"a": "x"}, *[None] * 6]


def test_json_numbers_stay_as_written(spark):
    # Made-up attributes; numbers inside strings and nested values are part of their text.
    texts = {
        '{"a":1.50,"b":"x 1.50, 2","c":-0.0,"d":1e3,"e":true,"f":null}': {"a": "1.50", "b": "x 1.50, 2", "c": "-0.0", "d": "1e3", "e": "true", "f": None},
        r'{"q\"1.5":"[2.50", "n":{"k":[2]}, "z" : 3.10 }': {'q"1.5': "[2.50", "n": '{"k":[2]}', "z": "3.10"},
        '{"a":01.5}': None,
        '{"a":1.50}}': None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.m for r in rows.select("t", json_object_to_map("t").alias("m")).collect()} == texts


def test_only_full_dates_count(spark):
    texts = ["2025", "2025-01", "2025-1-5", "2025-02-30", " 2025-01-05", "2025-01-05 10:00:00", "2025-01-05T10:00:00Z", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(to_date("t").cast("string").alias("d"))
    assert [r.d for r in found.collect()] == [None] * 4 + ["2025-01-05"] * 3 + [None]


def test_two_boms_of_a_part_give_a_range(spark):
    edges = {
        "HAS_BOM": [("P", "b1"), ("P", "b2")],
        "INCLUDES_COMPONENT": [("b1", "c1"), ("b1", "c2"), ("b2", "c3")],
        "CONSUMES_CHILD_PART": [("c1", "X"), ("c2", "Y"), ("c3", "X")],
    }
    graph = SimpleNamespace(
        edges=lambda key: spark.createDataFrame(edges[key], "srcId string, dstId string"),
        nodes=lambda _: spark.createDataFrame([("c1", 2.0), ("c2", 1.0), ("c3", 5.0)], "bomComponentId string, quantity double"),
    )
    found = {r.dst: (r.least, r.most) for r in bom_lines(graph).collect()}
    assert found == {"X": (2.0, 5.0), "Y": (0.0, 1.0)}
