"""Remove passages that repeat across a corpus, by sliding spans of sentences.

A sentence ends after ``.``, ``!``, ``?`` or a line break. Those that run on are also cut: of any
``WINDOW`` words without the start of a sentence, the one with the least hash starts a new one. So
copies of a passage are cut alike, but for ``WINDOW`` words at either end, whatever surrounds them, and
any 50 shared words hold ``RUN`` or more whole sentences that make up 30 words. Every run of
``RUN`` consecutive sentences is hashed and joined across the corpus. Of equal runs the first stays: that of the smallest
key, then the earliest in the text. Sentences that any other one covers go. A caller that wants stock
phrases and short lines to stay can ask for a least number of words.

Null and empty texts stay as they are. Rows that repeat key and text are treated alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.text_arrays import characters_before, lower_ascii, mix64, slice_hashes, text_blocks, words

RUN, WINDOW = 3, 10


def _least(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word of least hash, the last of equals, in each window of words none of which is marked in ``first``."""
    marked = np.concatenate([[0], np.cumsum(first)])
    start = np.flatnonzero(marked[WINDOW:] == marked[:-WINDOW])
    at, least = start.copy(), hashes[start]
    for i in range(1, WINDOW):
        other = hashes[start + i]
        at = np.where(other <= least, start + i, at)
        least = np.minimum(other, least)
    return at


class Sentences:
    """The sentences of a block of texts: first words, word counts, hashes and where each text's begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lower = lower_ascii(data)
        self.starts, self.ends, texts = words(lower, offsets)
        count = len(self.starts)
        end = lower[self.ends - 1]
        closes = (end == ord(".")) | (end == ord("!")) | (end == ord("?"))
        breaks = np.concatenate([[0], np.cumsum(lower == 10)])
        first = np.zeros(count + 1, bool)
        if count:
            first[1:-1] = closes[:-1] | (breaks[self.starts[1:]] > breaks[self.ends[:-1]])
            first[texts[texts < count]] = True
        hashes = slice_hashes(lower, self.starts, self.ends)
        first = first[:count]
        first[_least(hashes, first)] = True
        self.first = np.flatnonzero(first)
        self.bounds = np.searchsorted(self.first, texts)
        self.counts = np.diff(np.append(self.first, count))
        place = np.arange(count) - np.repeat(self.first, self.counts)
        placed = mix64(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.hashes = np.add.reduceat(placed, self.first) if count else placed

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, text, sentence in the text) of every run; runs never span texts."""
        total = max(len(self.first) - RUN + 1, 0)
        found = np.zeros(total, np.uint64)
        for i in range(RUN):
            found = mix64(found + self.hashes[i : i + total])
        text = np.searchsorted(self.bounds, np.arange(total), side="right") - 1
        inside = np.arange(total) + RUN <= self.bounds[text + 1]
        return found[inside].view(np.int64), text[inside], (np.arange(total) - self.bounds[text])[inside]


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 0) -> DataFrame:
    """One row per document: key, ``text`` without repeated passages, ``removed_words`` and ``removed_spans``.

    Covered stretches of fewer than ``least`` words stay. Spans are pairs of code points of the former text, the
    end exclusive.
    """
    kind = documents.schema[key].dataType.simpleString()
    source = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def hashed(batches):
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2)):
                run, whose, at = Sentences(data, offsets).runs()
                whose = pa.array(whose)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run), batch.column(0)[first:end].take(whose), batch.column(1)[first:end].take(whose), pa.array(at)],
                    names=["run", "key", "text_hash", "at"],
                )

    # Hashing twice is cheaper than keeping the runs, which take more room than the texts.
    runs = source.mapInArrow(hashed, f"run bigint, key {kind}, text_hash bigint, at bigint")
    place = F.struct("key", "text_hash", "at")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    later = runs.join(firsts.select("run", "first"), "run").where(place != F.col("first"))
    later = later.groupBy("key", "text_hash").agg(F.collect_set("at").alias("runs"))
    later = later.select(F.col("key").alias("own_key"), F.col("text_hash").alias("own_hash"), "runs")
    same = (F.col("text_hash") == F.col("own_hash")) & F.col("key").eqNullSafe(F.col("own_key"))

    def clean(batches):
        for batch in batches:
            marked, texts = batch.column(2).to_pylist(), batch.column(1).to_pylist()
            lost, spans = [0] * len(texts), [[] for _ in texts]
            for row, runs in enumerate(marked):
                if runs:
                    texts[row], lost[row], spans[row] = _without(texts[row].encode(), runs, least)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(lost, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                names=["key", "text", "removed_words", "removed_spans"],
            )

    shape = f"key {kind}, text string, removed_words bigint, removed_spans array<array<bigint>>"
    return source.join(later, same, "left").select("key", "text", "runs").mapInArrow(clean, shape).withColumnRenamed("key", key)


def _without(raw: bytes, runs: list[int], least: int) -> tuple[str, int, list[list[int]]]:
    """A text without the stretches of ``least`` words that repeated runs cover, the words lost, and their spans."""
    data = np.frombuffer(raw, np.uint8)
    parts = Sentences(data, np.array([0, len(data)]))
    covered = np.zeros(len(parts.first) + 2, np.int8)
    for i in range(RUN):
        covered[np.asarray(runs) + i + 1] = 1
    edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
    kept, at, lost, spans = [], 0, 0, []
    starts, count = np.append(parts.starts[parts.first], len(data)), characters_before(data)
    for a, b in edges.tolist():
        if (gone := int(parts.counts[a:b].sum())) >= least:
            spans.append([int(count[starts[a]]), int(count[starts[b]])])
            kept.append(raw[at : starts[a]])
            at, lost = int(starts[b]), lost + gone
    return b"".join([*kept, raw[at:]]).decode(), lost, spans
