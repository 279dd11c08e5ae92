"""Words and fingerprints of many texts at once, on the bytes that Arrow holds.

Spark hands texts to Python as Arrow batches. Here one batch's texts stay one
array of UTF-8 bytes, and every step works on the whole array with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _table(of: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(of.encode())] = True
    return out


#: White space: tab to carriage return, and the space.
SPACE = _table("\t\n\v\f\r ")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_powers = [np.ones(1, _U), np.ones(1, _U)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, _U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text; a longer text comes alone or last."""
    for batch in batches:
        if not batch.num_rows:
            continue
        n = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(n) - n) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


class Texts:
    """The texts of one Arrow column: ``data`` holds all bytes, ``ends[i]:ends[i+1]`` those of text i. Null is empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
        self.data, self.ends, self.n = LOWER[data] if lower else data, at - at[0], len(column)
        self._prefix: np.ndarray | None = None

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.ends, at, side="right") - 1

    def runs(self, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, stop and text number of every maximal run of bytes that ``apart`` doesn't mark."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~apart[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        # A run ends where its text ends, also if the next text goes on without a separator.
        edges = self.ends[:-1][self.ends[:-1] < self.ends[1:]]
        starts[edges] = inside[edges + 1]
        last = self.ends[1:][self.ends[:-1] < self.ends[1:]] - 1
        stops[last] = inside[last + 1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(stops) + 1, self.text_of(starts)

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of byte ranges: equal bytes have equal ones, wherever they stand."""
        power, inverse = _power(len(self.data) + 1)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, _U)
            np.cumsum(_BYTE[self.data] * power[:len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[stops] - self._prefix[starts]) * inverse[starts] + (stops - starts).astype(_U))


def windows(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words within one text, and the place of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    total = np.zeros(n, _U)
    for k in range(size):
        total = mix(total + words[k:k + n])
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return total[at], at


def repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its text holds it at least twice, and whether it did so earlier in the text."""
    order = np.lexsort((keys, text))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later
