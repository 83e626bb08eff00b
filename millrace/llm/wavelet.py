"""A wavelet matrix: a sequence of token ids as bit-planes with rank support.

One plane per bit of the largest id, the highest first. Each plane holds its bits
for the order that the planes above it leave: ids with a 0 there come first,
then those with a 1, each in their former order. A running count of ones every 512
bits makes rank a lookup, so a token can be read, counted or found from the planes
without decoding the rest.

Layout, little-endian: magic ``WMX1``, plane count (u32), length (u64), zeros per
plane (u64 each), then per plane its counts (u32) and its bits (512 to a block).
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC, STEP = b"WMX1", 512


class WaveletMatrix:
    """Reads the format above; ``build`` writes it."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        self.levels, self.length = struct.unpack_from("<IQ", content, 4)
        at = 16
        self.zeros = np.frombuffer(content, "<u8", self.levels, at).astype(np.int64)
        at += 8 * self.levels
        blocks = -(-self.length // STEP)
        self.counts, self.planes = [], []
        for _ in range(self.levels):
            self.counts.append(np.frombuffer(content, "<u4", blocks + 1, at))
            at += 4 * (blocks + 1)
            self.planes.append(np.frombuffer(content, np.uint8, blocks * STEP // 8, at))
            at += blocks * STEP // 8

    @staticmethod
    def build(ids: np.ndarray) -> bytes:
        levels = int(ids.max()).bit_length() if len(ids) else 0
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, body = [], []
        for level in range(levels - 1, -1, -1):
            one = (now >> level) & 1 != 0
            bits = np.packbits(one)
            bits = np.concatenate([bits, np.zeros(-len(bits) % (STEP // 8), np.uint8)])
            ones = np.bitwise_count(bits.view(np.uint64)).reshape(-1, STEP // 64).sum(1)
            body += [np.concatenate([[0], np.cumsum(ones)]).astype("<u4").tobytes(), bits.tobytes()]
            low = now[~one]
            zeros.append(len(low))
            now = np.concatenate([low, now[one]])
        head = MAGIC + struct.pack("<IQ", levels, len(ids)) + np.array(zeros, "<u8").tobytes()
        return b"".join([head, *body])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many ones the plane has before each position."""
        block, rest = np.divmod(at, STEP)
        window = np.zeros((len(at), STEP // 8), np.uint8)
        inside = block < len(self.counts[level]) - 1
        window[inside] = self.planes[level].reshape(-1, STEP // 8)[block[inside]]
        before = np.unpackbits(window, axis=1) & (np.arange(STEP) < rest[:, None])
        return self.counts[level][block].astype(np.int64) + before.sum(1, dtype=np.int64)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for level in range(self.levels):
            ones = self._ones(level, at)
            bit = (self.planes[level][at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            ids = ids * 2 + bit
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
        return ids

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand after the last plane."""
        if token < 0 or token.bit_length() > self.levels:
            return 0, 0
        low, high = 0, end
        for level in range(self.levels):
            ones = self._ones(level, np.array([low, high]))
            if token >> (self.levels - 1 - level) & 1:
                low, high = (int(self.zeros[level] + x) for x in ones)
            else:
                low, high = low - int(ones[0]), high - int(ones[1])
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token stands before ``end``, or in all."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Positions of a token's occurrences, counted from 0, up to but without ``last``."""
        low, high = self._range(token, self.length)
        at = np.arange(low, high)[first:last]
        for level in range(self.levels - 1, -1, -1):
            one = token >> (self.levels - 1 - level) & 1
            at = self._select(level, one, at - (self.zeros[level] if one else 0))
        return at

    def _select(self, level: int, one: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the plane's nth ones or zeros."""
        counts = self.counts[level].astype(np.int64)
        if not one:
            counts = np.arange(len(counts)) * STEP - counts
        block = np.searchsorted(counts, nth, side="right") - 1
        bits = np.unpackbits(self.planes[level].reshape(-1, STEP // 8)[block], axis=1) == one
        return block * STEP + np.argmax(np.cumsum(bits, axis=1) == (nth - counts[block] + 1)[:, None], axis=1)

    def decode(self) -> np.ndarray:
        """All ids in order: the planes' reorderings undone from the last to the first."""
        now = np.zeros(self.length, np.uint16 if self.levels <= 16 else np.uint32)
        for level in range(self.levels - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.length).view(bool)
            before = np.empty_like(now)
            before[~one] = now[: self.zeros[level]]
            before[one] = now[self.zeros[level] :] | now.dtype.type(1 << (self.levels - 1 - level))
            now = before
        return now.astype(np.uint32)
