"""The graph as CSV files: values of any kind come back, and loading the files gives the graph again."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.events import EventInputs, event_type_nodes, trigger_edges
from millrace.plans.graph_files import edge_file, write_graph_files
from millrace.plans.model import EDGE_SPECS, NODE_SPECS
from millrace.plans.static_graph import STATIC_EDGE_TYPES, STATIC_NODE_LABELS, StaticInputs, load_nodes, typed_edge_table
from millrace.sources.csv_file import write_csv_file
from tests.helpers import rows_of_spark

NULL = "\x01"  # lets Spark's reader tell an empty text from NULL


def read_file(spark, path):
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": NULL, "lineSep": "\n"}
    return spark.read.csv(path, **options)


def test_any_text_comes_back_in_order(spark, tmp_path):
    texts = ['a"b', "", None, " x\t", "a,b", "one\ntwo", "one\r\ntwo\r", "\\", '\\"', "工單 ’", "#", '""'] * 20
    rows = spark.createDataFrame([(i, t, dt.date(2025, 1, 2)) for i, t in enumerate(texts)], "n int, t string, d date")
    path = str(tmp_path / "out" / "t.csv")
    assert write_csv_file(rows.repartition(7), path, str(tmp_path / "work"), order="n") == len(texts)
    with open(path, newline="", encoding="utf-8") as file:
        found = list(csv.reader(file))
    assert found == [["t", "d"], *[[t or "", "2025-01-02"] for t in texts]]
    with open(path, newline="", encoding="utf-8") as file:
        assert file.read().count('\n"",') == texts.count("")


def test_pieces_that_are_copied_take_less_room_than_the_file(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "'the same words' AS t").repartition(3)
    assert write_csv_file(rows, str(tmp_path / "t.csv"), str(tmp_path / "work"), order="id") == 20_000
    assert (tmp_path / "t.csv").read_text() == "t\n" + '"the same words"\n' * 20_000
    assert sum(f.stat().st_size for f in (tmp_path / "work").glob("part-*")) < (tmp_path / "t.csv").stat().st_size / 2


def test_instants_are_written_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = ["2025-10-26T00:30:00Z", "2025-10-26T01:30:00.25Z", "1969-12-31T23:59:59Z"]
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("at"), "t")
        write_csv_file(rows, str(tmp_path / "t.csv"), str(tmp_path / "work"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    with open(tmp_path / "t.csv", encoding="utf-8") as file:
        found = [(r["at"], r["t"]) for r in csv.DictReader(file)]
    assert len(found) == 3 and all(at == t for at, t in found)


def csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_loading_the_files_gives_the_graph_again(spark, data_root, tmp_path):
    folder, out = f"{data_root}/odd", str(tmp_path / "graph")
    report = {(r.kind, r.name): r.rows for r in write_graph_files(spark, folder, out).collect()}
    assert [sum(kind == k for k, _ in report) for kind in ("node", "edge", "event")] == [20, 18, 3]
    graph = StaticInputs(spark, folder)
    for label, spec in NODE_SPECS.items():
        found = csv_rows(f"{out}/nodes/n_{label}.csv")
        assert len({r[spec.key] for r in found}) == len(found) == report["node", label], label
        if label in STATIC_NODE_LABELS:
            loaded = load_nodes(None, read_file(spark, f"{out}/nodes/n_{label}.csv"), spec)
            assert rows_of_spark(loaded) == rows_of_spark(graph.nodes(label)), label
    graph.store_keys(*STATIC_NODE_LABELS)
    edges = [typed_edge_table(graph.edges(key), key) for key in STATIC_EDGE_TYPES]
    stored = Counter(tuple(r) for r in reduce(DataFrame.unionByName, edges).collect())
    found = Counter()
    for key, spec in EDGE_SPECS.items():
        rows = csv_rows(f"{out}/{edge_file(spec)}")
        assert len(rows) == report["edge", spec.type]
        if key in STATIC_EDGE_TYPES:
            found.update((spec.type, r[NODE_SPECS[spec.src_label].key], r[NODE_SPECS[spec.dst_label].key]) for r in rows)
    assert found == stored

    events = EventInputs(spark, folder)
    types = event_type_nodes(None, read_file(spark, f"{out}/e_eventType.csv").withColumn("ingest_seq", F.lit(1)))
    assert rows_of_spark(types) == rows_of_spark(events.types)
    triggers = read_file(spark, f"{out}/e_triggers.csv").withColumn("ingest_seq", F.lit(1))
    assert rows_of_spark(trigger_edges(None, triggers, types)) == rows_of_spark(events.triggers)
    found = [(r["eventId"], r["threadId"], r["docId"]) for r in csv_rows(f"{out}/e_event.csv")]
    accepted = events.accepted.orderBy("ingest_seq").select("eventId", "threadId", F.coalesce("docId", F.lit("")))
    assert found == [tuple(r) for r in accepted.collect()] and len(found) == report["event", "Event"]
