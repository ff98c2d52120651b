"""Words of text batches as 64-bit hashes, in numpy.

A word is a run of bytes other than blank, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z.  Word statistics over a corpus run
on these hashes: Spark deals out and shuffles them, numpy sorts and counts
them inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLANKS = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_SEGMENT = 2 << 20


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return keys ^ (keys >> np.uint64(31))


_IS_BLANK = np.isin(np.arange(256), _BLANKS)
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BYTE_VALUE = mix(_FOLDED + np.uint64(1))
_CASED_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, _SEGMENT + 1)
        _powers[:] = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, np.uint64(factor))
            table[0] = 1
            _powers.append(np.cumprod(table))
    return _powers


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = _SEGMENT
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most max_bytes of text, or one row."""
    for batch in batches:
        ends = _offsets(batch.column(column))[1:]
        at = 0
        while at < batch.num_rows:
            begin = ends[at - 1] if at else _offsets(batch.column(column))[0]
            to = max(at + 1, int(np.searchsorted(ends, begin + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _offsets(text: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    return np.frombuffer(text.buffers()[1], kind)[text.offset : text.offset + len(text) + 1]


def word_positions(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows' bytes laid end to end, the rows' bounds in them, and where each word starts and ends."""
    offsets = _offsets(text).astype(np.int64)
    body = text.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    blank = np.append(_IS_BLANK[data], True)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge.copy()
    before[1:] |= blank[:-1]
    starts = np.flatnonzero(before & ~blank)
    ends = np.flatnonzero((edge | blank)[1:] & ~blank[:-1]) + 1
    return data, offsets, starts, ends


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in row order, and the bounds of each row's words among them.

    The text holds no nulls.  Equal words have equal hashes; the hash of a
    word does not depend on where it stands.
    """
    data, offsets, starts, ends = word_positions(text)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hash of each of the ordered, disjoint byte spans; fold: A-Z count as a-z."""
    values = _BYTE_VALUE if fold else _CASED_VALUE
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    with np.errstate(over="ignore"):
        while at < len(starts):
            base = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, base + _SEGMENT, side="right")))
            part = data[base : ends[to - 1]]
            power, inverse = _power_tables(len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * power[: len(part)], out=sums[1:])
            first, last = starts[at:to] - base, ends[at:to] - base
            hashes[at:to] = (sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)
            at = to
    return mix(hashes)


_STEP = 0xA0761D6478BD642F
_steps: list[np.ndarray] = []


def hash_runs(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of each run hashes[a:b], the same wherever the run stands."""
    n = len(hashes) + 1
    with np.errstate(over="ignore"):
        if not _steps or len(_steps[0]) < n:
            _steps[:] = []
            for factor in (_STEP, pow(_STEP, -1, 1 << 64)):
                table = np.full(max(n, 1 << 20), np.uint64(factor))
                table[0] = 1
                _steps.append(np.cumprod(table))
        sums = np.zeros(n, np.uint64)
        np.cumsum(hashes * _steps[0][: n - 1], out=sums[1:])
        return mix((sums[b] - sums[a]) * _steps[1][a] + (b - a).astype(np.uint64))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Counts keys of one task; hands them over whenever too many distinct ones are held."""

    def __init__(self, limit: int = 3_000_000):
        self.limit, self.held, self.parts = limit, 0, []

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        part = np.unique(keys, return_counts=True)
        self.parts.append(part)
        self.held += len(part[0])
        if self.held > self.limit:
            merged = self._merge()
            if len(merged[0]) > self.limit // 2:
                yield merged
                merged = (merged[0][:0], merged[1][:0])
            self.parts, self.held = [merged], len(merged[0])

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.held:
            yield self._merge()
        self.parts, self.held = [], 0

    def _merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = zip(*self.parts, strict=True)
        return add_up(np.concatenate(keys), np.concatenate(counts))
