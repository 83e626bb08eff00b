"""Pack documents into training sequences along a space-filling curve.

A document's token ids, hashed to a few hundred buckets, make a count vector. A fixed
random matrix projects its direction to four dimensions, and the place on a Hilbert
curve through them is the document's key: neighbours on the curve use similar tokens.
Documents are range-sorted by that key and laid end to end; sequences are cut every
``length`` ids. Only the very last sequence is shorter.

Each document is encoded once; its ids wait in the shared folder while their order is
found from keys and lengths alone. Null and empty texts have the end id only, and equal
documents are neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import TokenizerFile, codec
from millrace.llm.text_arrays import mix64
from millrace.llm.token_files import with_end_id
from millrace.sources.storage import new_run_dir

SEQUENCE = 2048
BUCKETS, DIMENSIONS, BITS = 256, 4, 15


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of integer points, one row each, on a Hilbert curve through their cube.

    The coordinates' bits are turned to those of the curve from the highest down, each step
    undoing the reflection and exchange of axes of the sub-cube above it.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def curve_keys(ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Curve keys of documents, each at least one id long."""
    sums = np.add.reduceat(projection[ids], offsets[:-1], axis=0)
    direction = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(((direction + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def token_projection(size: int) -> np.ndarray:
    """What each token adds to a document's place: the row of its bucket in the random matrix."""
    matrix = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    matrix -= matrix.mean(0)
    return matrix[mix64(np.arange(size)) % np.uint64(BUCKETS)]


def pack_documents(
    documents: DataFrame,
    tokenizer: bytes,
    end_id: int = 1,
    length: int = SEQUENCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of documents in sequences.

    Columns: key, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (unsigned little-endian, 32 bits each).
    """
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()

    def encode(batches):
        coder = codec(TokenizerFile, tokenizer)
        narrow = "<u2" if coder.encoder.size <= 1 << 16 else "<u4"
        projection = token_projection(max(coder.encoder.size, end_id + 1))
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in coder.encode(batch.column(1)):
                ids, offsets = with_end_id(block.ids, block.offsets, end_id)
                count = len(offsets) - 1
                size = np.dtype(narrow).itemsize
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), count, [None, pa.py_buffer(offsets * size), pa.py_buffer(ids.astype(narrow))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + count)),
                        batch.column(0)[block.first : block.first + count],
                        pa.array(curve_keys(ids, offsets, projection)),
                        pa.array(np.diff(offsets)),
                        pa.array(np.full(count, size, np.int32)),
                        raw.cast(pa.binary()),
                    ],
                    names=["row", "key", "curve", "tokens", "width", "ids"],
                )
                row += count

    folder = new_run_dir(spark, "packing")
    shape = f"row bigint, key {kind}, curve bigint, tokens bigint, width int, ids binary"
    documents.select(key, text).mapInArrow(encode, shape).write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")

    # Order and place: written once, so that the ranges found by sampling stay the same for sums and places.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = encoded.select("row", "curve", "tokens").repartitionByRange(parts, "curve", "row")
    order = order.withColumn("part", F.spark_partition_id())
    order.sortWithinPartitions("curve", "row").write.parquet(f"{folder}/order")
    order = spark.read.parquet(f"{folder}/order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = order.groupBy("part").agg(F.sum("tokens").alias("all"))
    bases = bases.select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("curve", "row").rowsBetween(Window.unboundedPreceding, -1)
    places = order.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(bases, "part")
    placed = encoded.drop("curve").join(places.select("row", (F.col("base") + F.col("inside")).alias("place")), "row")

    def cut(batches):
        for batch in batches:
            at, keys, tokens, widths, ids = (batch.column(c) for c in ("place", "key", "tokens", "width", "ids"))
            places, tokens = at.to_numpy(), tokens.to_numpy()
            first, last = places // length, (places + tokens - 1) // length
            pieces = last - first + 1
            whose = np.repeat(np.arange(len(places)), pieces)
            sequence = first[whose] + np.arange(len(whose)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length - places[whose], 0)
            end = np.minimum((sequence + 1) * length - places[whose], tokens[whose])
            width = widths[0].as_py() if len(widths) else 4
            raw = [np.frombuffer(x, f"<u{width}").astype("<u4") for x in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(whose)),
                    pa.array(start),
                    pa.array(end - start),
                    pa.array(tokens[whose]),
                    pa.array(sequence),
                    pa.array(places[whose] + start - sequence * length),
                    pa.array([raw[i][a:b].tobytes() for i, a, b in zip(whose, start, end, strict=True)], pa.binary()),
                ],
                names=["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    shape = (
        f"key {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    )
    return placed.select("place", "key", "tokens", "width", "ids").mapInArrow(cut, shape).withColumnRenamed("key", key)
