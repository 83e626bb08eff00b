"""Byte-level BPE over Spark: encode whole texts to token ids and decode them again.

Pieces come from :mod:`pretokenize`. Equal pieces of a block are encoded once
(Arrow's dictionary encoding finds them), and a bounded cache per worker keeps
pieces across blocks. A text's ids are then gathered as one buffer. Two encoders
of single pieces exist: :class:`RankMerger` merges byte pairs by rank, all new
pieces of a block together; :class:`TokenizerFile` asks the ``tokenizers`` library.

Null and empty texts have no ids. Special tokens never come out of a text: their
strings are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.pretokenize import piece_offsets
from millrace.llm.text_arrays import slices_of, text_blocks

CACHED_PIECES, CACHED_BYTES = 500_000, 32_000_000
BLOCK = 3_000_000
#: Longer pieces are merged one by one with a heap, in n log n time.
SHORT_PIECE = 32
#: Pieces that the ``tokenizers`` library gets as the words of one text, which saves it a result for each.
GROUPED_PIECES = 4096


class RankMerger:
    """Encode pieces by repeatedly merging the adjacent pair whose bytes have the lowest rank."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, or ``size`` where the pair is no token."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], self.size)

    def _merge_short(self, pieces: list[bytes]) -> list[list[int]]:
        """Merge pieces of similar length together: one matrix row per piece, one merge per row and step."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        flat = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        out: list[list[int]] = [[]] * len(pieces)
        ids, columns, who = self.bytes[flat], np.arange(width), np.arange(len(pieces))
        ranks = np.full((len(pieces), width), self.size)
        ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
        ranks[columns >= lengths[:, None] - 1] = self.size
        while len(who):
            best = ranks.argmin(1)
            rows = np.arange(len(who))
            rank = ranks[rows, best]
            over = rank == self.size
            if over.any():
                for i, row, length in zip(who[over].tolist(), ids[over].tolist(), lengths[over].tolist(), strict=True):
                    out[i] = row[:length]
                keep = ~over
                ids, ranks, lengths, who, best, rank = (x[keep] for x in (ids, ranks, lengths, who, best, rank))
                rows = np.arange(len(who))
                if not len(who):
                    break
            # the token after the merged one goes, and the rest moves up
            later = columns[:-1] > best[:, None]
            ids[rows, best] = rank
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(later, ranks[:, 1:], ranks[:, :-1])
            lengths = lengths - 1
            right = np.minimum(best + 1, width - 1)
            ranks[rows, best] = np.where(best < lengths - 1, self._ranks(rank, ids[rows, right]), self.size)
            left = np.maximum(best - 1, 0)
            ranks[rows, left] = np.where(best > 0, self._ranks(ids[rows, left], rank), ranks[rows, left])
        return out

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges over a linked list, the next one found by a heap."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                rank = self.pairs.get(ids[i] * self.size + ids[after[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], after[i], ids[after[i]]))

        heap: list[tuple[int, int, int, int, int]] = []
        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, left, j, right = heapq.heappop(heap)
            if ids[i] != left or after[i] != j or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [x for x in ids if x >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' ids one after another, and where each piece's ids end."""
        out: list[list[int]] = [[]] * len(pieces)
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > SHORT_PIECE:
                out[i] = self._merge_long(piece)
            elif piece:
                by_length.setdefault(-(-len(piece) // 4), []).append(i)
        for group in by_length.values():
            for i, ids in zip(group, self._merge_short([pieces[i] for i in group]), strict=True):
                out[i] = ids
        ends = np.cumsum(np.fromiter(map(len, out), np.int64, len(out)))
        return np.fromiter(chain.from_iterable(out), np.uint32), ends


class TokenizerFile:
    """Encode pieces with a tokenizer file of the ``tokenizers`` library (byte-level BPE without normaliser)."""

    def __init__(self, content: bytes):
        # Spark runs a worker per core; the library's own threads would only compete with them
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        # the file writes each byte of a token as one character
        self.lengths = np.zeros(self.size, np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.lengths[number] = len(token)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' ids one after another, and where each piece's ids end."""
        words = [p.decode() for p in pieces]
        groups = [words[i : i + GROUPED_PIECES] for i in range(0, len(words), GROUPED_PIECES)]
        found = self.tokenizer.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        # no token spans two pieces, so a piece's last token ends at the same byte as the piece
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return ids, np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes)) + 1


class Encoded(NamedTuple):
    """The ids of a block of texts, one after another."""

    first: int  # row of the block's first text
    ids: np.ndarray  # unsigned 32-bit
    offsets: np.ndarray  # of each text's first id, and the end
    decimals: bytes  # where wanted, the same ids as text, a comma after each
    decimal_offsets: np.ndarray


class Codec:
    """Encodes with one encoder of pieces and its cache; ``decimals``: ids also as decimal numbers."""

    def __init__(self, encoder: RankMerger | TokenizerFile, decimals: bool = False):
        self.encoder = encoder
        self.decimals = pa.array([b"%d," % i for i in range(encoder.size)], pa.large_binary()) if decimals else None
        self.cache: dict[bytes, bytes] = {}
        self.cached_bytes = 0

    def _fill(self, pieces: list[bytes]) -> None:
        new = [p for p in pieces if p not in self.cache]
        if len(self.cache) + len(new) > CACHED_PIECES or self.cached_bytes > CACHED_BYTES:
            self.cache.clear()
            self.cached_bytes, new = 0, pieces
        if new:
            ids, ends = self.encoder.encode_pieces(new)
            raw = ids.astype("<u4").tobytes()
            self.cached_bytes += len(raw) + sum(map(len, new))
            self.cache.update(zip(new, (raw[a:b] for a, b in pairwise([0, *(4 * ends).tolist()])), strict=True))

    def encode(self, column: pa.Array) -> Iterator[Encoded]:
        """Encode a column of texts block by block."""
        for first, _, data, offsets in text_blocks(column, BLOCK):
            cuts, texts = piece_offsets(data, offsets)
            pieces = slices_of(data, cuts).dictionary_encode()
            distinct = pieces.dictionary.to_pylist()
            self._fill(distinct)
            raw, ends = _gather(pa.array([self.cache[p] for p in distinct], pa.large_binary()), pieces.indices)
            ids, starts = np.frombuffer(raw, "<u4"), ends[texts] // 4
            text, text_starts = b"", np.zeros(len(texts), np.int64)
            if self.decimals is not None:
                text, ends = _gather(self.decimals, pa.array(ids))
                text_starts = ends[starts]
            yield Encoded(first, ids, starts, text, text_starts)


def _gather(values: pa.LargeBinaryArray, indices: pa.Array) -> tuple[bytes | pa.Buffer, np.ndarray]:
    """The chosen values one after another in one buffer, and where each starts, with the end."""
    if not len(indices):
        return b"", np.zeros(1, np.int64)
    taken = values.take(indices)
    return taken.buffers()[2] or b"", np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]


class Decoder:
    """Token ids back to bytes; ``offsets`` say where each token's bytes start."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())

    def decode(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        text, starts = _gather(self.tokens, pa.array(ids))
        return memoryview(text), starts


@functools.lru_cache(maxsize=2)
def codec(kind: type[RankMerger] | type[TokenizerFile], content: bytes, decimals: bool = False) -> Codec:
    """The codec of a vocabulary file's content, kept with its cache while the Python worker lives."""
    return Codec(kind(content), decimals)


@functools.lru_cache(maxsize=2)
def decoder(content: bytes) -> Decoder:
    return Decoder(RankMerger(content).tokens)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's content (about a megabyte), read once where the job is planned and sent with its tasks."""
    with open(path, "rb") as file:
        return file.read()
