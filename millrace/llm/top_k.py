"""Exact search for the largest inner products with a pivot-distance index.

Vectors are whole numbers. Each belongs to its nearest pivot's cell, and cells are sorted by
distance to the pivot and cut into annuli: rows of the index table that hold up to
``ANNULUS`` vectors. The triangle inequality bounds the distance between a query and an
annulus from below, and with the largest norm there its inner products from above. A query
first searches the annulus with the best bound on each page of the directory. Its twentieth score there then rules out
every annulus whose bound is lower, and the rest are searched, so the result is exact.

Pivots are a fixed number of vectors, chosen by hash. The directory of annuli is a table of pages of about ``PAGE``
entries, joined with blocks of queries. Null vectors and those
that hold null or non-finite components take no part; shorter vectors are filled up with zeros. Rows that repeat an id
count once, with the smallest vector. Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.vectors import filled, width_of
from millrace.sources.storage import new_run_dir

PIVOTS, ANNULUS, PAGE = 64, 2048, 8192
QUERY_BLOCK = 1024


def whole_vectors(vectors: DataFrame, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v``, every component times ``scale``, rounded down, of the vectors that take part."""
    exact = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    exact = exact.where(F.col("id").isNotNull() & F.col("v").isNotNull() & sound).groupBy("id").agg(F.min("v").alias("v"))
    return exact.select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` best vectors without its own id.

    Both tables have the columns of :func:`whole_vectors`.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "top-k")
    vectors.write.parquet(f"{folder}/vectors")
    queries.select("id", "v").write.parquet(f"{folder}/queries")
    vectors, queries = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    width = max(width_of(vectors, "v"), width_of(queries, "v"))
    vectors, queries = filled(vectors, "v", width), filled(queries, "v", width)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.array([r.v for r in chosen]) if chosen else np.zeros((1, 1))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch.column(1)), pivots)
                cell = away.argmin(1)
                columns = [*batch.columns, pa.array(cell), pa.array(away[np.arange(len(cell)), cell])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "v", "cell", "away"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = vectors.mapInArrow(place, "id bigint, v array<double>, cell bigint, away double")
    ordered = placed.repartitionByRange(parts, "cell", "away", "id").sortWithinPartitions("cell", "away", "id")

    def cut(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 4 * ANNULUS:
                table = pa.Table.from_batches(held)
                last = int(np.searchsorted(table["cell"], table["cell"][-1].as_py()))
                last = last or table.num_rows // ANNULUS * ANNULUS
                yield from _annuli(table.slice(0, last), ANNULUS)
                held = table.slice(last).to_batches()
        if held:
            yield from _annuli(pa.Table.from_batches(held), ANNULUS)

    shape = "cell bigint, nearest double, farthest double, norm double, ids binary, matrix binary"
    ordered.mapInArrow(cut, shape).withColumn("annulus", F.monotonically_increasing_id()).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    pages = index.count() // PAGE + 1
    entries = F.collect_list(F.struct("annulus", "cell", "nearest", "farthest", "norm")).alias("entries")
    directory = index.groupBy(F.pmod(F.xxhash64("annulus"), F.lit(pages)).alias("page")).agg(entries)

    def block(batches):
        """Queries in blocks, a row each."""
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                found = [np.asarray(part.column(0)), _matrix(part.column(1)), np.asarray(part.column(2))]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in found], names=["q_ids", "q", "bar"])

    def pack(first: bool):
        """Blocks of queries for the annuli of a page that they must search: the best one, or all that can reach the bar."""

        def run(batches):
            for batch in batches:
                for q_ids, q, bar, entries in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                    ids, bar = np.frombuffer(q_ids, np.int64), np.frombuffer(bar)
                    q = np.frombuffer(q).reshape(len(ids), -1)
                    names, cells, near, far, norms = (np.array([e[n] for e in entries]) for n in entries[0])
                    away = _distances(q, pivots)[:, cells]
                    gap = np.maximum(np.maximum(near - away, away - far), 0) * (1 - 1e-9)
                    bound = ((q * q).sum(1)[:, None] + norms**2 - gap**2) / 2 + 0.5
                    wanted = bound >= bar[:, None]
                    if first:
                        wanted = np.arange(len(names)) == bound.argmax(1)[:, None]
                    rows = [
                        (n, ids[w].tobytes(), q[w].tobytes(), bar[w].tobytes())
                        for n, w in zip(names.tolist(), wanted.T, strict=True)
                        if w.any()
                    ]
                    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=["annulus", "q_ids", "q", "bar"]
                    )

        return run

    def search(batches):
        for batch in batches:
            for q_ids, q, bar, v_ids, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                q_ids, v_ids, bar = np.frombuffer(q_ids, np.int64), np.frombuffer(v_ids, np.int64), np.frombuffer(bar)
                scores = np.frombuffer(q).reshape(len(q_ids), -1) @ np.frombuffer(v).reshape(len(v_ids), -1).T
                scores[q_ids[:, None] == v_ids] = -np.inf
                found = []
                for i, row in enumerate(scores):
                    good = np.flatnonzero((row >= bar[i]) & (row > -np.inf))
                    if len(good) > k:  # ids ascend, so a stable sort settles ties
                        good = good[np.argsort(-row[good], kind="stable")[:k]]
                    found.append((np.full(len(good), q_ids[i]), v_ids[good], row[good].astype(np.int64)))
                columns = [pa.array(np.concatenate([f[i] for f in found])) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        every_page = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(pages - 1).cast("bigint")))
        blocks = asked.mapInArrow(block, "q_ids binary, q binary, bar binary").withColumn("page", every_page)
        packed = blocks.join(directory, "page").select("q_ids", "q", "bar", "entries")
        packed = packed.mapInArrow(pack(first), "annulus bigint, q_ids binary, q binary, bar binary")
        pairs = packed.join(index.select("annulus", "ids", "matrix"), "annulus").drop("annulus")
        found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    if not width or index.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    bars = searched(queries.select("id", "v", F.lit(float("-inf")).alias("bar")), True)
    bars = bars.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("bar"))
    asked = queries.join(bars, "id", "left").select("id", "v", F.coalesce("bar", F.lit(float("-inf"))).alias("bar"))
    return searched(asked, False).select("query_id", "rank", "vec_id", "score")


def _annuli(table: pa.Table, size: int):
    """Index rows of vectors in order of cell and distance."""
    cells = np.asarray(table["cell"])
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(cells)) + 1, [len(cells)]])
    rows = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        for start in range(a, b, size):
            part = table.slice(start, min(size, b - start)).combine_chunks()
            away, order = np.asarray(part["away"]), np.argsort(np.asarray(part["id"]))
            v = np.asarray(part["v"].combine_chunks().flatten(), np.float64).reshape(len(order), -1)[order]
            norm = float(np.sqrt((v * v).sum(1).max()))
            rows.append((int(cells[a]), away.min(), away.max(), norm, np.asarray(part["id"])[order].tobytes(), v.tobytes()))
    kinds = (pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.binary(), pa.binary())
    names = ["cell", "nearest", "farthest", "norm", "ids", "matrix"]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)
