"""Find and mask credentials in whole texts.

One Aho-Corasick pass over a block of documents finds keywords; anchored
expressions run only where one stands. Tokens that embed a checksum count only if
it is right. Runs of hexadecimal digits have no keyword: any 32 of them cover two
neighbouring multiples of 16, so only blocks' sampled bytes are looked at first.

Spans are code points with an exclusive end. Null and empty texts have none.
Matches of one kind never overlap; matches of different kinds may.
"""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.text_arrays import characters_before, lower_ascii, text_blocks

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

# What each keyword may begin; kinds are listed in the order that ties take.
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MASK = b"[SECRET]"


def checksum62(body: bytes) -> bytes:
    """The CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(body), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return bytes(digits[::-1])


# Whether a match counts; one that fails still uses up its characters.
VALID = {
    "assign": lambda m: len(m[2]) >= 8,
    "access": lambda m: m.end() - m.start() >= 16,
    "hex": lambda m: m.end() - m.start() >= 32,
    "checked": lambda m: checksum62(m[1]) == m[2],
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "checked": CHECKED}


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


@functools.cache
def _hex_digits() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(b"0123456789abcdef")] = True
    return table


def _hex_starts(data: np.ndarray, raw: bytes, offsets: np.ndarray) -> list[tuple[int, str]]:
    """Starts of the runs of hexadecimal digits that may be 32 long."""
    digit = _hex_digits()
    at = np.flatnonzero(digit[data[16::16]] & digit[data[:-16:16]]) * 16 if len(data) > 16 else np.empty(0, np.int64)
    for step in (8, 4, 12, 2, 6, 10, 14):
        at = at[digit[data[at + step]]]
    found, end = [], 0
    for i in at.tolist():
        if i >= end:
            text = np.searchsorted(offsets, i, side="right") - 1
            low, high = int(offsets[text]), int(offsets[text + 1])
            while i > low and digit[raw[i - 1]]:
                i -= 1
            found.append((i, "hex"))
            end = HEX.match(raw, i, high).end()
    return found


def find_secrets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, str, int]]:
    """(text, start, kind, end) of every secret in UTF-8 texts, in bytes from the block's start, in order."""
    raw = data.tobytes()
    hits = [
        (end - length + 1, kind) for end, (kind, length) in _keywords().iter(lower_ascii(data).tobytes().decode("latin-1"))
    ]
    hits += _hex_starts(data, raw, offsets)
    if not hits:
        return []
    hits.sort()
    texts = np.searchsorted(offsets, [h[0] for h in hits], side="right") - 1
    used, found = dict.fromkeys(KINDS, 0), []
    for (start, kind), text in zip(hits, texts.tolist(), strict=True):
        if start >= used[kind] and (match := PATTERNS[kind].match(raw, start, int(offsets[text + 1]))):
            used[kind] = match.end()
            if VALID[kind](match):
                found.append((text, start, kind, match.end()))
    return sorted(found, key=lambda x: (x[0], x[1], KINDS.index(x[2])))


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``secrets``, an array of (kind, start, end) in order of start and kind."""
    kind = documents.schema[key].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, _, data, offsets in text_blocks(batch.column(1)):
                secrets = find_secrets(data, offsets)
                count = characters_before(data) if secrets else offsets
                for i, start, name, end in secrets:
                    before = int(count[start] - count[offsets[i]])
                    rows[first + i].append({"kind": name, "start": before, "end": before + end - start})
            secrets = pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), secrets], names=["key", "secrets"])

    found = documents.select(key, text).mapInArrow(
        scan, f"key {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return found.withColumnRenamed("key", key)


def mask_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, every secret in ``text`` replaced by a mark; overlapping ones by a single mark."""
    at = documents.columns.index(text)

    def mask(batches):
        for batch in batches:
            texts = None
            for first, _, data, offsets in text_blocks(batch.column(at)):
                spans: dict[int, list[tuple[int, int]]] = {}
                for i, start, _, end in find_secrets(data, offsets):
                    own = spans.setdefault(i, [])
                    if own and start < own[-1][1]:
                        own[-1] = own[-1][0], max(end, own[-1][1])
                    else:
                        own.append((start, end))
                if spans and texts is None:
                    texts = batch.column(at).to_pylist()
                for i, own in spans.items():
                    cuts = [offsets[i], *(x for span in own for x in span), offsets[i + 1]]
                    kept = [data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
                    texts[first + i] = MASK.join(kept).decode()
            if texts is None:
                yield batch
            else:
                columns = batch.columns
                columns[at] = pa.array(texts, batch.column(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return documents.mapInArrow(mask, documents.schema)
