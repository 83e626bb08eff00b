"""Write a corpus as shards of token ids and read them back.

Documents are encoded whole, each with an end id, and written in order of their key
(nulls first, equal keys by their texts' hashes). A shard is a row of the table at ``path``: its
place (``part``, ``shard``), its documents' keys and token counts, and ``matrix``,
the content of one wavelet-matrix file. Spark's Parquet writer stores the rows, so any
store that Spark writes to can hold them and a lost task leaves nothing half done.
Null and empty texts have the end id only.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import TokenizerFile, codec
from millrace.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 2_000_000


def with_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts with an end id after each, and their new offsets."""
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: bytes,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode ``documents`` and write their shards as a new table at ``path``."""
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # ranges are found from a sample of the keys; the text's hash parts equal keys without sampling texts
    ordered = documents.select(key, text).repartitionByRange(parts, F.col(key), F.xxhash64(text))
    ordered = ordered.sortWithinPartitions(F.col(key), F.xxhash64(text))

    def encode(batches):
        coder = codec(TokenizerFile, tokenizer)
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        counts: list[np.ndarray] = []
        held: list[np.ndarray] = []
        for batch in batches:
            for block in coder.encode(batch.column(1)):
                ids, offsets = with_end_id(block.ids, block.offsets, end_id)
                keys += batch.column(0)[block.first : block.first + len(offsets) - 1].to_pylist()
                counts.append(np.diff(offsets))
                held.append(ids)
                size += len(ids)
                if size >= shard_tokens:
                    yield _shard(part, shard, keys, counts, held, batch.column(0).type)
                    keys, counts, held, shard, size = [], [], [], shard + 1, 0
            kept = batch.column(0).type
        if size:
            yield _shard(part, shard, keys, counts, held, kept)

    shape = f"part int, shard int, keys array<{kind}>, counts array<bigint>, tokens bigint, matrix binary"
    ordered.mapInArrow(encode, shape).write.parquet(path)


def _shard(part: int, shard: int, keys: list, counts: list, held: list, key_type: pa.DataType) -> pa.RecordBatch:
    ids = np.concatenate(held)
    columns = [
        pa.array([part], pa.int32()),
        pa.array([shard], pa.int32()),
        pa.array([keys], pa.list_(key_type)),
        pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
        pa.array([len(ids)], pa.int64()),
        pa.array([WaveletMatrix.build(ids)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["part", "shard", "keys", "counts", "tokens", "matrix"])


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids stand before each shard: sums per part first, so that one task only sees a row per part."""
    shards = spark.read.parquet(path).select("part", "shard", "tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("all"))
    parts = parts.select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.join(parts, "part").select(
        "part", "shard", (F.col("base") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("shard_start")
    )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document from its shard: key, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    shards = spark.read.parquet(path).select("part", "shard", "keys", "counts", "matrix")
    kind = shards.schema["keys"].dataType.elementType.simpleString()

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part, shard, keys, counts, matrix = (c[i] for c in batch.columns)
                counts = np.asarray(counts.values)
                ends = np.cumsum(counts)
                ids = memoryview(WaveletMatrix(matrix.as_py()).decode().astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(counts), part.as_py(), np.int32)),
                        pa.array(np.full(len(counts), shard.as_py(), np.int32)),
                        keys.values,
                        pa.array(ends - counts),
                        pa.array(counts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "shard", "key", "offset", "n_tokens", "ids_crc32"],
                )

    shape = f"part int, shard int, key {kind}, offset bigint, n_tokens bigint, ids_crc32 bigint"
    found = shards.mapInArrow(read, shape).join(shard_starts(spark, path), ["part", "shard"])
    return found.select(
        F.col("key").alias(key), (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often a token stands in each shard, by rank alone."""

    def count(batches):
        for batch in batches:
            found = [WaveletMatrix(m).rank(token) for m in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], names=["part", "shard", "count"]
            )

    return spark.read.parquet(path).select("part", "shard", "matrix").mapInArrow(count, "part int, shard int, count bigint")
