"""Whiten embeddings: project them on their principal directions, each with variance one.

Components become whole numbers, so equal vectors are found exactly and sums have no rounding. The
directions are fitted to every distinct vector once. Tasks reduce their centred rows to triangles by QR; triangles
are stacked and reduced again, some at a time, until the last one, as wide as a vector, fits the solver of
:mod:`millrace.llm.singular`. No covariance is formed, so nothing is lost by squaring.

Rows whose vector is null or holds null or non-finite components take no part; shorter vectors are filled up with
zeros. Rows that repeat an id each have their own result. Directions without variance are left out, so
equal vectors, or a single one, give no rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.singular import leading_directions
from millrace.llm.vectors import level_widths, matrix, scaled, sound_vector
from millrace.sources.storage import materialize

STACK = 16  # triangles reduced together


def _last_triangle(fit: DataFrame, width: int, mean: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all centred rows."""

    def reduce_rows(batches):
        triangle = np.zeros((width, width))
        for batch in batches:
            triangle = np.linalg.qr(np.vstack([triangle, matrix(batch.column(0), width) - mean]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()])], names=["triangle"])

    def reduce_triangles(batches):
        triangle = np.zeros((width, width))
        for batch in batches:
            for other in batch.column(0):
                triangle = np.linalg.qr(np.vstack([triangle, _square(other.as_py(), width)]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()])], names=["triangle"])

    triangles = materialize(fit.mapInArrow(reduce_rows, "triangle binary"), job="triangles")
    while (count := triangles.count()) > STACK:
        fewer = triangles.repartition(-(-count // STACK)).mapInArrow(reduce_triangles, "triangle binary")
        triangles = materialize(fewer, job="triangles")
    rows = [_square(r.triangle, width) for r in triangles.collect()]  # STACK at most
    return np.linalg.qr(np.vstack(rows), mode="r")


def _square(triangle: bytes, width: int) -> np.ndarray:
    return np.frombuffer(triangle).reshape(width, width)


def whiten(
    vectors: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector and component.

    Columns: key, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (``n`` squared times the
    squared distance from the mean, exact; too large a number is an error), ``whitened``, ``explained`` (the
    component's part of all variance) and ``identity_error`` (how far the covariance of the whitened distinct vectors
    is from the identity, at most).
    """
    rows = vectors.where(sound_vector(vector)).select(F.col(key).alias("key"), scaled(vector, scale).alias("x"))
    rows, width = level_widths(rows, "x", "whitening-vectors")
    fit = materialize(rows.select("x").distinct(), job="whitening-fit")
    count = fit.count()
    sums = dict(fit.select(F.posexplode("x").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x")).collect())
    total = np.array([sums[i] for i in range(width)], np.int64)  # a row per dimension
    mean = total / max(count, 1)
    values, directions, squares = np.zeros(0), np.zeros((width, 0)), 0.0
    if count and width:
        values, directions, squares = leading_directions(_last_triangle(fit, width, mean), components)
    axes = directions * np.sqrt(count / values) if len(values) else directions

    def project(batches):
        for batch in batches:
            white = (matrix(batch.column("x"), width) - mean) @ axes
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * axes.shape[1])
            column = pa.ListArray.from_arrays(offsets, pa.array(white.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "white"])

    def projected(table: DataFrame) -> DataFrame:
        shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
        return table.mapInArrow(project, f"{shape}, white array<double>")

    error = 0.0
    if len(values):
        pairs = list(combinations_with_replacement(range(len(values)), 2))
        spread = projected(fit).agg(*(F.covar_pop(F.col("white")[a], F.col("white")[b]) for a, b in pairs)).first()
        error = max(abs(c - (a == b)) for c, (a, b) in zip(spread, pairs, strict=True))

    away = F.zip_with("x", F.lit(total.tolist()).cast("array<bigint>"), lambda x, s: (x * count - s) * (x * count - s))
    deviation = F.aggregate(away, F.lit(0).cast("bigint"), lambda a, b: a + b)
    explained = F.lit((values / squares).tolist() if len(values) else []).cast("array<double>")
    placed = projected(rows.select("key", "x")).select("key", deviation.alias("deviation"), F.posexplode("white").alias("place", "whitened"))
    return placed.select(
        F.col("key").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
