"""Exact deduplication: only documents that a Bloom filter can't rule out are shuffled.

Two texts are equal when they are identical after lower-casing A-Z; null is empty.
The first pass puts every text's hash into a Bloom filter that remembers which bits were
set more than once. The second pass looks each text up: if one of its bits was set
only once, no other text equals it and the row passes straight through. The others are
grouped by SHA-256, so a false alarm costs a little shuffling and never a wrong result.

The filter has about 16 bits a row, 2**31 (256 MB) at most; past some 100 million rows it fills up
and more rows take the shuffled way. Of equal texts the largest key stays; of rows that
repeat key and text, one. Null keys are the smallest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.llm.text_arrays import lower_ascii, text_blocks
from millrace.sources.storage import new_run_dir

SEGMENT_BITS, MOST_BITS = 16, 31


def text_digests(column: pa.Array) -> list[bytes]:
    """SHA-256 of each text with A-Z in lower case."""
    found = []
    for _, _, data, offsets in text_blocks(column):
        raw = memoryview(lower_ascii(data))
        found += [hashlib.sha256(raw[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return found


def _slots(digests: list[bytes], bits: int) -> np.ndarray:
    """The two filter bits of each digest, one row each."""
    return np.frombuffer(b"".join(d[:8] for d in digests), "<u4").reshape(-1, 2) & np.uint32((1 << bits) - 1)


def repeated_bits(documents: DataFrame, text: str = "text") -> Broadcast:
    """First pass: the filter bits that were set more than once, as (number of bits, packed array)."""
    spark = documents.sparkSession
    bits = min(max((16 * documents.count()).bit_length(), SEGMENT_BITS), MOST_BITS)

    def sketch(batches):
        """What a task saw, per segment of the filter: positions set once and those set again."""
        seen = [_slots(text_digests(b.column(0)), bits).reshape(-1) for b in batches]
        slots, counts = np.unique(np.concatenate(seen or [np.empty(0, np.uint32)]), return_counts=True)
        segments, first = np.unique(slots >> SEGMENT_BITS, return_index=True)
        rows = [
            (int(s), slots[a:b].astype("<u2").tobytes(), slots[a:b][counts[a:b] > 1].astype("<u2").tobytes())
            for s, a, b in zip(segments, first, np.append(first, len(slots))[1:], strict=True)
        ]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, names=["segment", "once", "again"])

    def merge(key, rows):
        counts = np.zeros(1 << SEGMENT_BITS, np.uint32)
        for name in ("once", "again"):  # a task's repeats count twice
            for part in rows.column(name).to_pylist():
                counts[np.frombuffer(part, "<u2")] += 1
        return pa.table({"segment": [key[0].as_py()], "bits": [np.packbits(counts > 1).tobytes()]})

    sketches = documents.select(text).mapInArrow(sketch, "segment bigint, once binary, again binary")
    merged = sketches.groupBy("segment").applyInArrow(merge, "segment bigint, bits binary")
    packed = np.zeros((1 << bits - SEGMENT_BITS, (1 << SEGMENT_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        packed[row.segment] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast((bits, packed.reshape(-1)))


def may_repeat(digests: list[bytes], repeated: tuple[int, np.ndarray]) -> np.ndarray:
    """Whether each text's bits were all set more than once."""
    bits, packed = repeated
    slots = _slots(digests, bits)
    return (packed[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).all(1)


def copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    filter_bits = repeated_bits(documents, text)

    def look_up(batches):
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            digests = text_digests(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.arange(row, row + len(digests))),
                    pa.array([d.hex() for d in digests], pa.string()),
                    pa.array(may_repeat(digests, filter_bits.value)),
                ],
                names=["key", "row", "sha", "candidate"],
            )
            row += len(digests)

    path = f"{new_run_dir(spark, 'copies')}/digests"
    shape = f"key {kind}, row bigint, sha string, candidate boolean"
    documents.select(key, text).mapInArrow(look_up, shape).write.partitionBy("candidate").parquet(path)
    rows = spark.read.schema(shape).parquet(path)
    alone = rows.where("NOT candidate").select(
        F.col("key").alias(key),
        F.col("key").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
    candidates = rows.where("candidate").drop("candidate")
    groups = candidates.groupBy("sha").agg(
        F.max(F.struct("key", "row")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = candidates.join(groups, "sha").select(
        F.col("key").alias(key),
        F.col("best.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
    return alone.unionByName(grouped)


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the copies that :func:`copy_groups` drops, all columns as they were."""
    filter_bits = repeated_bits(documents, text)
    columns = documents.columns
    at, sha = columns.index(text), "_" + max(columns, key=len)  # names that no column has
    best_sha, best_key = f"_{sha}", f"__{sha}"

    def look_up(batches):
        for batch in batches:
            digests = text_digests(batch.column(at))
            candidate = may_repeat(digests, filter_bits.value)
            shas = [d.hex() if c else None for d, c in zip(digests, candidate, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shas, pa.string())], names=[*columns, sha])

    shape = StructType([*documents.schema.fields, StructField(sha, StringType())])
    rows = documents.mapInArrow(look_up, shape)
    alone = rows.where(F.col(sha).isNull())
    candidates = rows.where(F.col(sha).isNotNull())
    best = candidates.groupBy(F.col(sha).alias(best_sha)).agg(F.max(key).alias(best_key))
    stay = candidates.join(
        best, (F.col(sha) == F.col(best_sha)) & F.col(key).eqNullSafe(F.col(best_key)), "left_semi"
    ).dropDuplicates([key, sha])
    return alone.unionByName(stay).drop(sha)
