"""Hashes of all words of many texts at once, without cutting a text into Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text is hashed in slices of about this many bytes.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """64-bit hashes of words, which are runs without ASCII white space.

    A word's hash is a sum over its bytes, taken as a difference of running sums.
    With `fold_case`, A-Z count as a-z.
    """

    def __init__(self, fold_case: bool):
        self.codes = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)
        if fold_case:
            self.codes[ord("A"):ord("Z") + 1] = self.codes[ord("a"):ord("z") + 1]
        self.up = self.down = np.empty(0, np.uint64)

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self.up = _powers(_BASE, len(data) + SLICE_BYTES)
            self.down = _powers(pow(_BASE, -1, 2**64), len(data) + SLICE_BYTES)
        solid, edge = ~_SPACE[data], np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(solid & (edge[:-1] | ~np.append(False, solid[:-1])))
        ends = np.flatnonzero(solid & (edge[1:] | ~np.append(solid[1:], False))) + 1
        sums = np.append(np.uint64(0), np.cumsum(self.codes[data] * self.up[:len(data)], dtype=np.uint64))
        return mix((sums[ends] - sums[starts]) * self.down[starts]), np.searchsorted(starts, bounds)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one slice of the texts after another: the hashes of its words, and where each text begins in them.

        A text is never cut; a null one has no words.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)))
            end = min(end, len(texts))
            yield self._words(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
            start = end
