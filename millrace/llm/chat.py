"""Format conversations as training text with a loss mask, and read it back.

A turn becomes ``<s>role`` + line break + text + ``</s>`` + line break. Control
strings inside roles and texts get a backslash after their first character, on top
of any that stand there, so taking one away restores the text. Roles also have
their backslashes and line breaks escaped.

Turns are range-sorted by (conversation, turn, role, text), so many tasks share a long
conversation. Its rows that meet in one Arrow batch become one part. Part numbers rise along a
conversation, which is its parts one after another, however they are stored. Null roles
and texts are empty; rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from millrace.llm.text_arrays import text_blocks

_CONTROL = rb"(?=/?s>|/?INST\])"
ESCAPE = re.compile(rb"([<\[])(\\*)" + _CONTROL)
UNESCAPE = re.compile(rb"([<\[])\\(\\*)" + _CONTROL)
OPEN, CLOSE = b"<s>", b"</s>\n"
TURN = re.compile(rb"<s>([^\n]*)\n(.*?)</s>\n", re.DOTALL)


def escape_text(text: bytes) -> bytes:
    return ESCAPE.sub(rb"\1\\\2", text)


def unescape_text(text: bytes) -> bytes:
    return UNESCAPE.sub(rb"\1\2", text)


def _header(role: str | None) -> bytes:
    return OPEN + escape_text((role or "").replace("\\", "\\\\").replace("\n", "\\n").encode()) + b"\n"


def _role(header: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescape_text(header))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets of 3 segments per turn and the end): header, content and footer, copied into one buffer."""
    coded = roles.dictionary_encode(null_encoding="encode")
    headers = [_header(r) for r in coded.dictionary.to_pylist()]
    pool, sources, lengths = [np.frombuffer(b"".join([CLOSE, *headers]), np.uint8)], [], []
    base = len(pool[0])
    for _, _, data, offsets in text_blocks(texts):
        raw = data.tobytes()
        if ESCAPE.search(raw):
            parts = [escape_text(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            data, offsets = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
        pool.append(data)
        sources.append(offsets[:-1] + base)
        lengths.append(np.diff(offsets))
        base += len(data)
    which = coded.indices.to_numpy(zero_copy_only=False)
    header_ends = np.cumsum([len(CLOSE), *map(len, headers)])
    starts, sizes = np.zeros((len(roles), 3), np.int64), np.full((len(roles), 3), len(CLOSE))
    starts[:, 0], sizes[:, 0] = header_ends[which], np.diff(header_ends)[which]
    starts[:, 1], sizes[:, 1] = np.concatenate(sources), np.concatenate(lengths)
    starts, sizes = starts.reshape(-1), sizes.reshape(-1)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(ends[-1], np.uint8)
    np.take(np.concatenate(pool), np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1]), out=out)
    return out, ends


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Parts of conversations: key, ``part``, ``formatted`` and ``loss``, the byte spans of assistant texts."""
    kind = turns.schema[key].dataType.simpleString()
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select(key, turn, role, text).repartitionByRange(parts, key, turn, role, text)
    rows = rows.sortWithinPartitions(key, turn, role, text)

    def build(batches):
        part = TaskContext.get().partitionId() << 36  # ranges are numbered in their order
        for batch in batches:
            if not batch.num_rows:
                continue
            roles, keys = batch.column(2).cast(pa.string()), batch.column(0)
            data, ends = assemble(roles, batch.column(3))
            own = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [len(own)]])
            learned = np.array([r == "assistant" for r in roles.to_pylist()], bool)
            parts, loss = [], []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                parts.append(part)
                part += 1
                mine = np.flatnonzero(learned[a:b]) + a
                spans = np.stack([ends[3 * mine + 1], ends[3 * mine + 2]], 1) - ends[3 * a]
                loss.append([{"start": s, "end": e} for s, e in spans.tolist()])
            text_out = pa.LargeStringArray.from_buffers(
                len(parts), pa.py_buffer(np.ascontiguousarray(ends[3 * cuts])), pa.py_buffer(data)
            ).cast(pa.string())
            masks = pa.array(loss, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(cuts[:-1])), pa.array(parts, pa.int64()), text_out, masks],
                names=["key", "part", "formatted", "loss"],
            )

    shape = f"key {kind}, part bigint, formatted string, loss array<struct<start: bigint, end: bigint>>"
    return rows.mapInArrow(build, shape).withColumnRenamed("key", key)


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read formatted parts back: turns, masked characters and digests per conversation.

    A digest reads a conversation from its start to its end, so one task reads all parts of a conversation, one by one.
    """
    kind = formatted.schema[key].dataType.simpleString()
    ordered = formatted.select(key, "part", "formatted", "loss").repartition(key).sortWithinPartitions(key, "part")
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        state: list = []

        def closed(state):
            return [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]

        for batch in batches:
            rows = []
            for conv, _, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not state or conv != state[0]:
                    if state:
                        rows.append(closed(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                raw = text.encode()
                state[5] += len(text)
                for m in TURN.finditer(raw):
                    state[1] += 1
                    state[2].update(_role(m[1]) + b"\n" + unescape_text(m[2]) + b"\n")
                for span in loss:
                    learned = unescape_text(raw[span["start"] : span["end"]])
                    state[3] += len(learned.decode())
                    state[4].update(learned)
            yield _digest_batch(rows, batch.column(0).type, names)
            kept = batch.column(0).type
        if state:
            yield _digest_batch([closed(state)], kept, names)

    shape = (
        f"key {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return ordered.mapInArrow(read, shape).withColumnRenamed("key", key)


def _digest_batch(rows: list[list], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)
