"""Wavelet matrix: a sequence of ids as bit planes that answer access, count
and occurrence lookups without being unpacked.

Plane 0 holds the highest bit of every id in sequence order.  Each further
plane holds the next bit, after the ids whose previous bit was 0 were moved,
in order, in front of those whose bit was 1.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """``planes``: packed bits, highest bit first; ``size``: number of ids."""

    def __init__(self, planes: list[bytes], size: int):
        self.size = size
        self.planes = [np.frombuffer(x, dtype=np.uint8) for x in planes]
        self._ones: list[np.ndarray | None] = [None] * len(planes)

    @staticmethod
    def build(ids: np.ndarray) -> list[bytes]:
        """The planes of ``ids``; as many as the largest id has bits."""
        planes = []
        depth = int(ids.max()).bit_length() if len(ids) else 0
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for shift in range(depth - 1, -1, -1):
            bits = ((ids >> shift) & 1).astype(bool)
            planes.append(np.packbits(bits).tobytes())
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return planes

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        plane = self.planes[level]
        if self._ones[level] is None:
            self._ones[level] = np.concatenate([[0], np.cumsum(np.bitwise_count(plane), dtype=np.int64)])
        byte, bit = at >> 3, at & 7
        inside = np.where(bit > 0, plane[np.minimum(byte, len(plane) - 1)] >> (8 - bit).astype(np.uint8) % 8, 0)
        return self._ones[level][byte] + np.bitwise_count(inside.astype(np.uint8))

    def _zeros(self, level: int) -> int:
        return self.size - int(self._rank(level, np.array([self.size]))[0])

    def access(self, positions) -> np.ndarray:
        """Ids at the given positions."""
        at, out = np.asarray(positions, dtype=np.int64), np.zeros(len(positions), dtype=np.int64)
        for level, plane in enumerate(self.planes):
            bit = (plane[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            ones = self._rank(level, at)
            at = np.where(bit, self._zeros(level) + ones, at - ones)
            out = out << 1 | bit
        return out

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in [start, end) end up below the last plane."""
        at = np.array([start, end], dtype=np.int64)
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, at)
            at = self._zeros(level) + ones if value >> (len(self.planes) - 1 - level) & 1 else at - ones
        return int(at[0]), int(at[1])

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` in [start, end)."""
        first, last = self._range(value, start, self.size if end is None else end)
        return last - first

    def _select(self, level: int, one: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the nth (from 0) ones or zeros of a plane, by bisection on rank."""
        low, high = np.zeros(len(nth), dtype=np.int64), np.full(len(nth), self.size, dtype=np.int64)
        while (low < high).any():
            mid = (low + high) >> 1
            ones = self._rank(level, np.minimum(mid + 1, self.size))
            enough = (ones if one else mid + 1 - ones) > nth
            high, low = np.where(enough, mid, high), np.where(enough | (low >= high), low, mid + 1)
        return low

    def occurrences(self, value: int) -> np.ndarray:
        """Every position that holds ``value``, ascending."""
        first, last = self._range(value, 0, self.size)
        at = np.arange(first, last, dtype=np.int64)
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - (self._zeros(level) if one else 0))
        return np.sort(at)

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane upwards."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.size, dtype=kind)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.size).view(bool)
            zeros = self.size - int(np.count_nonzero(bits))
            above = np.empty_like(out)
            above[~bits] = out[:zeros]
            above[bits] = out[zeros:] | kind(1 << shift)
            out = above
        return out
