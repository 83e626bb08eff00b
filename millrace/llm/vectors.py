"""Vectors of whole numbers for exact vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.storage import materialize


def sound_vector(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    sound = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(sound, F.lit(False))


def scaled(vector: str, scale: int) -> Column:
    """Each component, as double, times ``scale`` and rounded down."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))


def width_of(rows: DataFrame, vector: str) -> int:
    """The length of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def filled(rows: DataFrame, vector: str, width: int) -> DataFrame:
    """Vectors shorter than ``width`` with zeros at their end."""
    zeros = F.array_repeat(F.lit(0), F.lit(width) - F.size(vector)).cast(rows.schema[vector].dataType)
    return rows.withColumn(vector, F.when(F.size(vector) < width, F.concat(vector, zeros)).otherwise(F.col(vector)))


def level_widths(rows: DataFrame, vector: str, job: str) -> tuple[DataFrame, int]:
    """The rows as a written table with vectors of one length, shorter ones filled up, and that length."""
    rows = materialize(rows, job=job)
    width = width_of(rows, vector)
    return filled(rows, vector, width), width


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of an Arrow column as rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)
