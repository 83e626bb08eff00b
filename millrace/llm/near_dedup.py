"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

A document's set holds the hashes of its distinct runs of ``words`` words, A-Z in lower
case; a shorter text is one shingle, and a text without words has none and no links. Two documents
are linked when 100 * intersection >= ``percent`` * union. A group is what links connect.

Signatures need two permutations: one scatters the shingles, the other, shifted by one
place for each coordinate, ranks them, so a coordinate is the least entry of a column in a
stack of slices. Bands of coordinates find candidates; one pair in a million of those just at
the threshold is missed. Candidates are joined to clusters through their buckets' least
members, so no bucket lists its pairs. Every cluster's whole sets are then compared, in
blocks of bounded size, and each block returns a spanning forest of its links.

Documents with equal sets count once until the end. Rows that repeat key and text stay or go together.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.text_arrays import lower_ascii, mix64, slice_hashes, text_blocks, words
from millrace.sources.storage import new_run_dir

UNIVERSE = 1 << 22
BAND_ROWS = 7
MISSED = 1e-6
#: Shingles of a cluster that one block of the comparison holds; a longer document is a block of its own.
BLOCK_SHINGLES = 400_000


def band_count(percent: int, rows: int = BAND_ROWS) -> int:
    """Bands after which a pair at the threshold is missed with probability ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    data = lower_ascii(data)
    starts, ends, texts = words(data, offsets)
    hashes = slice_hashes(data, starts, ends)
    total = max(len(hashes) - size + 1, 0)
    runs = np.zeros(total, np.uint64)
    for i in range(size):
        runs = mix64(runs + hashes[i : i + total])
    found = []
    for a, b in zip(texts[:-1].tolist(), texts[1:].tolist(), strict=True):
        if b - a >= size:
            found.append(np.unique(runs[a : b - size + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for x in hashes[a:b]:
                short = mix64(short + x)
            found.append(short)
    return found


@functools.cache
def _ranks(length: int) -> np.ndarray:
    """Row s holds ``length`` entries of the second permutation from place s on, around its end."""
    order = np.random.default_rng(11).permutation(UNIVERSE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: length - 1]]), length)


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """MinHash coordinates, one row per non-empty set."""
    ranks, out = _ranks(length), np.empty((len(sets), length), np.uint32)
    for i, shingles in enumerate(sets):
        places = mix64(shingles) & np.uint64(UNIVERSE - 1)
        out[i] = ranks[places[:4096]].min(0)
        for a in range(4096, len(places), 4096):
            np.minimum(out[i], ranks[places[a : a + 4096]].min(0), out=out[i])
    return out


def band_hashes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """One hash per band and set; equal numbers make two sets candidates."""
    bands = band_count(percent)
    parts = signatures(sets, bands * BAND_ROWS).reshape(len(sets), bands, BAND_ROWS)
    out = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
    for i in range(BAND_ROWS):
        out = mix64(out + parts[:, :, i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out.view(np.int64)


def forest(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what all links connect; where two sides are given, only between them."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    places = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    side, both = sides[order], len(set(sides.tolist())) > 1
    group, found = np.arange(len(order)), []
    mark = np.zeros(int(places.max()) + 1, bool)
    for i in range(len(order) - 1):
        # only sets at most so much larger can be linked
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        if last <= i + 1 or (group[i + 1 : last] == group[i]).all():
            continue
        own = places[ends[i] : ends[i + 1]]
        mark[own] = True
        shared = np.add.reduceat(mark[places[ends[i + 1] : ends[last]]], ends[i + 1 : last] - ends[i + 1], dtype=np.int64)
        mark[own] = False
        linked = 100 * shared >= percent * (sizes[i] + sizes[i + 1 : last] - shared)
        if both:
            linked &= side[i + 1 : last] != side[i]
        for j in (np.flatnonzero(linked) + i + 1).tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(order[i]), int(order[j])))
    return found


def near_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id`` (the group's smallest key), ``kept``, ``text_hash``."""
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    folder = new_run_dir(spark, "near")
    source = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def sign(batches):
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2)):
                sets = shingle_sets(data, offsets, words)
                full = [s for s in sets if len(s)]
                sizes = np.array([len(s) for s in sets])
                bands = band_hashes(full, percent)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands.shape[1], 0))])
                digests = [[int(mix64(s ^ np.uint64(seed)).sum().view(np.int64)) for s in sets] for seed in (0, 99)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(sets))),
                        batch.column(0)[first:end],
                        batch.column(1)[first:end],
                        pa.array(sizes),
                        pa.array(digests[0], pa.int64()),
                        pa.array(digests[1], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.reshape(-1))),
                    ],
                    names=["row", "key", "text_hash", "size", "d1", "d2", "bands"],
                )
                row += len(sets)

    shape = f"row bigint, key {kind}, text_hash bigint, size bigint, d1 bigint, d2 bigint, bands array<bigint>"
    source.mapInArrow(sign, shape).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    # equal sets are one class, named by its first row
    rows = signed.where("size > 0").groupBy("d1", "d2").agg(F.min("row").alias("class"), F.min("key").alias("low"))
    rows.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # every class points at the least class of each of its buckets
    members = signed.join(classes.select(F.col("class").alias("row")), "row", "left_semi")
    members = members.select(F.col("row").alias("class"), F.explode("bands").alias("band"))
    members = members.groupBy("band").agg(F.min("class").alias("b"), F.max("class").alias("top")).where("b <> top").join(
        members, "band"
    )
    clusters = connected_components(members.select(F.col("class").alias("a"), "b"))
    compared = _compare(source, signed, clusters, words, percent)
    compared.write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links"))

    # the smallest key of each group, back to its classes and their rows
    found = classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
    found = found.withColumn("root", F.coalesce("root", "class"))
    lows = found.groupBy("root").agg(F.min("low").alias("component_id"))
    named = found.join(lows, "root").select("d1", "d2", "component_id")
    return (
        signed.drop("bands", "row")
        .join(named, ["d1", "d2"], "left")
        .select(
            F.col("key").alias(key),
            F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
            ((F.col("size") == 0) | F.col("key").eqNullSafe(F.col("component_id"))).alias("kept"),
            "text_hash",
        )
    )


def _compare(source: DataFrame, signed: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) between the classes of each cluster."""
    members = signed.select("row", "key", "text_hash", "size").join(clusters.withColumnRenamed("node", "row"), "row")
    totals = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(totals, "root").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    texts = source.withColumnRenamed("text_hash", "own_hash").withColumnRenamed("key", "own_key")
    texts = texts.join(
        members, (F.col("own_hash") == F.col("text_hash")) & F.col("own_key").eqNullSafe(F.col("key"))
    ).select("root", "blocks", "block", "row", "text")

    def sets(batches):
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(4)):
                found = [s.tobytes() for s in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays(
                    [*(c[first:end] for c in batch.columns[:4]), pa.array(found, pa.binary())],
                    names=["root", "blocks", "block", "row", "shingles"],
                )

    shape = "root bigint, blocks bigint, block bigint, row bigint, shingles binary"
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    pairs = (
        texts.mapInArrow(sets, shape)
        .withColumn("other", other)
        .select(
            "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "row", "shingles"
        )
    )

    def compare(batches):
        now, rows, held = None, {}, []

        def done():
            names = list(rows)
            links = forest([rows[n][1] for n in names], np.array([rows[n][0] for n in names]), percent) if names else []
            held.extend((names[a], names[b]) for a, b in links)

        for batch in batches:
            for root, i, j, block, row, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (root, i, j) != now:
                    done()
                    now, rows = (root, i, j), {}
                rows[row] = block, np.frombuffer(shingles, np.uint64)
            yield _links(held)
            held.clear()
        done()
        yield _links(held)

    return pairs.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(compare, "a bigint, b bigint")


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])


def drop_near_copies(
    documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents whose key is the smallest of their group, all columns as they were."""
    gone_key = "_" + max(documents.columns, key=len)  # names that no column has
    gone_hash = "_" + gone_key
    gone = near_groups(documents, words, percent, key, text).where("NOT kept")
    gone = gone.select(F.col(key).alias(gone_key), F.col("text_hash").alias(gone_hash))
    same = F.xxhash64(documents[text]).eqNullSafe(F.col(gone_hash)) & documents[key].eqNullSafe(F.col(gone_key))
    return documents.join(gone, same, "left_anti")
