"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are laid along a Hilbert curve, label by label, and cut into blocks. A block is one row of a
Parquet table whose zone map holds the least and greatest value of every dimension. Interval
arithmetic on these bounds the inner products of an anchor with a whole block from both sides, so an
anchor reads only blocks that can reach one of its windows of scores. The first search has
one window, all scores of the anchor's own label, and finds its positives. The second has a window below each
positive and finds its negatives. Both are exact.

Anchors come in chunks that read the same blocks, highest bound first, and keep their best rows
while the blocks pass by. Scores are exact up to 2**53. Equal scores go to the smaller id.

Rows without id, label or vector, or with a null or non-finite component, take no part. Shorter vectors are filled up
with zeros. Rows that repeat an id count once, with the smallest label and vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.packing import BITS, hilbert_keys
from millrace.llm.vectors import level_widths, matrix, scaled, sound_vector
from millrace.sources.storage import materialize

BLOCK, CHUNK, PAGE = 4096, 1024, 512  # vectors a block, anchors a chunk, zones a page
DIMENSIONS = 4


def _regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``size`` rows, the last one shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= size:
            table = pa.Table.from_batches(held)
            yield table.slice(0, size)
            held = table.slice(size).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _row(values: dict[str, object]) -> pa.RecordBatch:
    """One row; arrays become their bytes."""
    plain = {n: v.tobytes() if isinstance(v, np.ndarray) else v for n, v in values.items()}
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in plain.values()], names=list(plain))


def _along_curve(rows: DataFrame, width: int) -> DataFrame:
    """Rows sorted by label and by their direction's place on the curve, in ranges of many tasks."""
    axes = np.random.default_rng(11).standard_normal((width, DIMENSIONS)) / np.sqrt(max(width, 1))

    def place(batches):
        for batch in batches:
            v = matrix(batch.column("v"), width)
            near = np.tanh(v @ axes / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9) * np.sqrt(width))
            keys = hilbert_keys(((near + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=[*batch.schema.names, "curve"])

    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(place, f"{shape}, curve bigint")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("label", "curve", "id")
    return placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The table of blocks: zone map, ids in rising order, labels and matrix."""

    def cut(batches):
        for table in _regrouped(batches, BLOCK):
            order = np.argsort(np.asarray(table["id"]))
            v, labels = matrix(table["v"], width)[order], np.asarray(table["label"])[order]
            yield _row(
                {
                    "first_label": int(labels.min()),
                    "last_label": int(labels.max()),
                    "low": v.min(0),
                    "high": v.max(0),
                    "ids": np.asarray(table["id"])[order],
                    "labels": labels,
                    "matrix": v,
                }
            )

    shape = "first_label bigint, last_label bigint, low binary, high binary, ids binary, labels binary, matrix binary"
    blocks = _along_curve(vectors, width).mapInArrow(cut, shape)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), job="negative-blocks")


def _chunks(asked: DataFrame, width: int, slots: int) -> DataFrame:
    """Anchors in chunks: ids, labels, matrix and the bounds of ``slots`` windows each; missing windows are empty."""

    def cut(batches):
        for table in _regrouped(batches, CHUNK):
            bounds = {"lows": np.full((table.num_rows, slots), np.inf), "highs": np.full((table.num_rows, slots), -np.inf)}
            for name, filled in bounds.items():
                for row, values in zip(filled, table[name].to_pylist(), strict=True):
                    row[: len(values)] = values
            yield _row(
                {
                    "ids": np.asarray(table["id"]),
                    "labels": np.asarray(table["label"]),
                    "matrix": matrix(table["v"], width),
                    **bounds,
                }
            )

    shape = "ids binary, labels binary, matrix binary, lows binary, highs binary"
    chunks = _along_curve(asked, width).mapInArrow(cut, shape)
    return materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()), job="negative-anchors")


class Best:
    """The ``k`` best rows so far for each window of a chunk's anchors."""

    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, lows: bytes, highs: bytes, same: bool, k: int):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        count = len(self.ids)
        self.vectors = np.frombuffer(vectors).reshape(count, -1)
        self.lows, self.highs = np.frombuffer(lows).reshape(count, -1), np.frombuffer(highs).reshape(count, -1)
        self.same, self.k = same, k
        self.scores = np.full((self.lows.shape[1], count, k), -np.inf)
        self.found = np.zeros(self.scores.shape, np.int64)

    def add(self, ids: bytes, labels: bytes, vectors: bytes) -> None:
        """Let a block pass by."""
        ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        scores = self.vectors @ np.frombuffer(vectors).reshape(len(ids), -1).T
        scores[((self.labels[:, None] == labels) != self.same) | (self.ids[:, None] == ids)] = -np.inf
        for slot in range(len(self.scores)):
            bar = np.maximum(self.lows[:, slot], self.scores[slot, :, -1])
            inside = np.where((scores >= bar[:, None]) & (scores <= self.highs[:, slot, None]), scores, -np.inf)
            if len(ids) > self.k:  # what more than k others in the block surpass is out
                bar = np.maximum(bar, np.partition(inside, -self.k, axis=1)[:, -self.k])
            rows, places = np.nonzero((inside >= bar[:, None]) & (inside > -np.inf))
            if len(rows):
                self._merge(slot, rows, inside[rows, places], ids[places])

    def _merge(self, slot: int, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(rows)
        rows = np.concatenate([np.repeat(touched, self.k), rows])
        scores = np.concatenate([self.scores[slot, touched].reshape(-1), scores])
        ids = np.concatenate([self.found[slot, touched].reshape(-1), ids])
        order = np.lexsort((ids, -scores, rows))
        rows, scores, ids = rows[order], scores[order], ids[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = rank < self.k
        self.scores[slot, rows[top], rank[top]] = scores[top]
        self.found[slot, rows[top], rank[top]] = ids[top]

    def rows(self) -> pa.RecordBatch:
        slot, anchor, rank = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.ids[anchor]),
                pa.array(slot),
                pa.array(self.found[slot, anchor, rank]),
                pa.array(self.scores[slot, anchor, rank].astype(np.int64)),
            ],
            names=["id", "slot", "vec_id", "score"],
        )


def _search(asked: DataFrame, blocks: DataFrame, width: int, slots: int, same: bool, k: int) -> DataFrame:
    """``id``, ``slot``, ``rank``, ``vec_id``, ``score``: the best ``k`` rows in each window of the anchors asked."""
    spark = asked.sparkSession
    chunks = _chunks(asked, width, slots)
    pages = blocks.count() // PAGE + 1
    zones = F.struct("block", "first_label", "last_label", "low", "high")
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(zones).alias("zones"))
    share = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // max(chunks.count(), 1), 1)

    def choose(batches):
        """The blocks a chunk must read, with their highest bound."""
        for batch in batches:
            for row in batch.to_pylist():
                labels = np.frombuffer(row["labels"], np.int64)[:, None]
                v = np.frombuffer(row["matrix"]).reshape(len(labels), -1)
                lows, highs = (np.frombuffer(row[n]).reshape(len(labels), -1) for n in ("lows", "highs"))
                least, most = lows.min(1)[:, None], highs.max(1)[:, None]
                low, high = (np.array([np.frombuffer(z[n]) for z in row["zones"]]).T for n in ("low", "high"))
                first, last = (np.array([z[n] for z in row["zones"]]) for n in ("first_label", "last_label"))
                up, down = np.maximum(v, 0), np.minimum(v, 0)
                bound = up @ high + down @ low
                wanted = (bound >= least) & (up @ low + down @ high <= most)
                wanted &= (first <= labels) & (labels <= last) if same else (first != labels) | (labels != last)
                bound = np.where(wanted, bound, -np.inf).max(0)
                read = np.flatnonzero(wanted.any(0))
                names = np.array([z["block"] for z in row["zones"]])[read]
                columns = [pa.array(np.full(len(read), row["chunk"])), pa.array(names), pa.array(bound[read])]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "block", "bound"])

    every_page = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(pages - 1).cast("bigint")))
    asking = chunks.withColumn("page", every_page).join(zones, "page")
    reads = materialize(asking.mapInArrow(choose, "chunk bigint, block bigint, bound double"), job="negative-reads")

    none = F.lit(None).cast("binary")
    first = chunks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(share - 1).cast("bigint"))))
    first = first.select("chunk", "part", F.lit(float("inf")).alias("bound"), "ids", "labels", "matrix", "lows", "highs")
    read = reads.join(blocks, "block").select(
        "chunk",
        F.pmod(F.xxhash64("block"), F.lit(share)).alias("part"),
        "bound",
        "ids",
        "labels",
        "matrix",
        none.alias("lows"),
        none.alias("highs"),
    )
    passing = first.unionByName(read).repartition("chunk", "part").sortWithinPartitions("chunk", "part", F.desc("bound"))

    def search(batches):
        best = None
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, vectors, lows, highs = (batch.column(i)[row].as_py() for i in range(3, 8))
                if lows is None:
                    best.add(ids, labels, vectors)
                    continue
                if best:
                    yield best.rows()
                best = Best(ids, labels, vectors, lows, highs, same, k)
        if best:
            yield best.rows()

    found = passing.mapInArrow(search, "id bigint, slot bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Negatives of each anchor and positive.

    Anchors are the rows that meet ``anchor``, a condition on the id ``id``. Positives are the ``positives`` best rows of the anchor's
    label. A negative has another label and scores at least ``percent`` of the positive's score and no more than it.
    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & sound_vector(vector))
    rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), scaled(vector, scale).alias("v"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")
    rows, width = level_widths(rows, "v", "negative-vectors")
    blocks = _blocks(rows, width)
    anchors = rows.where(anchor)

    everything = anchors.select("*", F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs"))
    best = materialize(_search(everything, blocks, width, 1, True, positives), job="positives")
    ranked = F.array_sort(F.collect_list(F.struct("rank", "score")))
    windows = best.groupBy("id").agg(ranked.alias("best")).select(
        "id",
        F.transform("best", lambda p: F.ceil(p["score"] * percent / 100).cast("double")).alias("lows"),
        F.transform("best", lambda p: p["score"].cast("double")).alias("highs"),
    )
    found = _search(anchors.join(windows, "id"), blocks, width, positives, False, negatives)
    pairs = best.select("id", (F.col("rank") - 1).cast("bigint").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["id", "slot"]).select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
