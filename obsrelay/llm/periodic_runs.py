"""Runs of words that repeat with a period: loops of a generator, menus, copied rows.

A run is a stretch with smallest period q and at least two periods, which no
neighbouring word continues.  At the scale of block length b the search looks
for periods from 2b - 1 to 4b - 2: a run with such a period holds a whole
aligned block that occurs again one period on.  Where every word pair of a
block comes back soon enough, the squared differences between the block and
the words after it are summed by convolution in whole numbers; a sum of zero
gives a distance at which the block may repeat.  From there the match is
extended both ways.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.llm.number_transform import PRIME, correlate, powers
from obsrelay.llm.words import mix, text_slices

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_CELLS = 1 << 18
_PRIMES = (2**31 - 1, 2**31 - 19)


def _return_distances(ids: np.ndarray) -> np.ndarray:
    """How far on each word pair occurs again; the number of words where it doesn't."""
    pairs = ids[:-1] * (ids.max() + 1) + ids[1:]
    order = np.argsort(pairs, kind="stable")
    again = pairs[order[1:]] == pairs[order[:-1]]
    out = np.full(len(ids), len(ids))
    out[order[:-1][again]] = np.diff(order)[again]
    return out


def _block_matches(
    ids: np.ndarray, starts: np.ndarray, block: int, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks and the distances from low to high at which their numbered words may occur again.

    Words are numbered so low that no sum of squared differences reaches the
    prime.  Different words can share a number, so matches are to be checked.
    """
    kinds = int(((PRIME - 1) // block) ** 0.5)
    codes = mix(ids.astype(np.uint64)) % np.uint64(kinds)
    span = high - low + block
    at_once = max(1, _CELLS // (4 * block))
    for at in range(0, len(starts), at_once):
        first = starts[at : at + at_once]
        blocks = codes[first + np.arange(block)[:, None]]
        windows = np.take(codes, first + low + np.arange(span)[:, None], mode="clip")
        squares = np.zeros((span + 1, len(first)), np.uint64)
        np.cumsum(windows * windows, axis=0, out=squares[1:])
        both = (blocks * blocks).sum(axis=0) + squares[block:] - squares[:-block]
        products = correlate(blocks, windows, 4 * block)
        distance, which = np.nonzero(both % np.uint64(PRIME) == 2 * products % np.uint64(PRIME))
        yield first[which], distance + low


class _Stretches:
    """Compares stretches of words by their remainders under two primes."""

    def __init__(self, ids: np.ndarray, base: int):
        self.size, self.sums = len(ids), []
        for prime in _PRIMES:
            power = powers(base, len(ids) + 1, prime)
            sums = np.zeros(len(ids) + 1, np.uint64)
            np.cumsum((ids + 1).astype(np.uint64) * power[:-1] % np.uint64(prime), out=sums[1:])
            self.sums.append((np.uint64(prime), power, sums % np.uint64(prime)))

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches of this length at a and at b, further on, are equal; beyond the ends none are."""
        fits = (a >= 0) & (b + length <= self.size)
        a, b = np.where(fits, a, 0), np.where(fits, b, 0)
        length = np.where(fits, length, 0)
        for prime, power, sums in self.sums:
            left = (sums[a + length] + prime - sums[a]) * power[b - a] % prime
            fits &= left == (sums[b + length] + prime - sums[b]) % prime
        return fits

    def common(self, a: np.ndarray, b: np.ndarray, longest: int, ahead: bool) -> np.ndarray:
        """Length of the longest equal stretches that start at a and b, or with ahead off, end there."""
        found = np.zeros(len(a), np.int64)
        step = 1 << longest.bit_length()
        while step:
            shift = found if ahead else -found - step
            found += step * self.same(a + shift, b + shift, step)
            step >>= 1
        return found


def find_runs(ids: np.ndarray, longest: int, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``least`` (5 or more) numbers, in order.

    ``longest`` bounds the length of a run.
    """
    none = np.zeros(0, np.int64)
    if least < 5:
        raise ValueError("runs of fewer than five words are not found at all scales")
    if longest < least:
        return none, none, none
    starts, distances, blocks = [none], [none], [none]
    returns = _return_distances(ids)
    block, latest = 2, returns[:-1:2]
    while block == 2 or 2 * block - 1 <= longest // 2:
        low, high = (1 if block == 2 else 2 * block - 1), min(4 * block - 2, longest // 2)
        candidates = np.flatnonzero(latest <= high) * block
        for at, distance in _block_matches(ids, candidates, block, low, high):
            starts.append(at)
            distances.append(distance)
            blocks.append(np.full(len(at), block))
        block *= 2
        whole = len(ids) // block
        latest = np.maximum(latest[: 2 * whole : 2], latest[1 : 2 * whole : 2])
        latest = np.maximum(latest, returns[block // 2 - 1 :: block][:whole])
    at, distance, block = map(np.concatenate, (starts, distances, blocks))
    if not len(at):
        return none, none, none
    for base in count(1_000_003, 2):
        begin, end, period = _extended(_Stretches(ids, base), at, distance, block, longest, least)
        # A false match of remainders would show here; another base then settles it.
        length = end - begin - period
        place = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
        if (ids[place] == ids[place + np.repeat(period, length)]).all():
            return begin, end, period
    raise AssertionError("unreachable")


def _extended(
    stretches: _Stretches, at: np.ndarray, distance: np.ndarray, block: np.ndarray, longest: int, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    true = stretches.same(at, at + distance, block)
    at, distance, block = at[true], distance[true], block[true]
    # Of adjoining blocks that match at one distance, the first leads to the same run.
    order = np.lexsort((at, distance, block))
    at, distance, block = at[order], distance[order], block[order]
    follows = (np.diff(at) == block[1:]) & (np.diff(distance) == 0) & (np.diff(block) == 0)
    leads = np.append(True, ~follows)[: len(at)]
    at, distance = at[leads], distance[leads]
    begin = at - stretches.common(at, at + distance, longest, ahead=False)
    end = at + distance + stretches.common(at, at + distance, longest, ahead=True)
    run = end - begin >= np.maximum(least, 2 * distance)
    begin, end, distance = begin[run], end[run], distance[run]
    # Multiples of a run's period reach just as far.
    order = np.lexsort((distance, end, begin))
    begin, end, distance = begin[order], end[order], distance[order]
    new = np.append(True, (np.diff(begin) != 0) | (np.diff(end) != 0))[: len(begin)]
    begin, end, distance = begin[new], end[new], distance[new]
    order = np.lexsort((distance, begin))
    return begin[order], end[order], distance[order]


def search_texts(texts: list[bytes | None], least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and the text with only the first period of each run."""
    said = [(text or b"").split() for text in texts]
    sizes = np.fromiter(map(len, said), np.int64, len(said))
    numbers = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(said)), np.int64, sizes.sum())
    # A number of its own behind every text keeps runs from crossing over.
    ids = np.insert(words, np.cumsum(sizes), len(numbers) + np.arange(len(said)))
    firsts = np.cumsum(sizes + 1) - sizes - 1
    begin, end, period = find_runs(ids, int(sizes.max(initial=0)), least)
    text = np.searchsorted(firsts, begin, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(column) for column in (begin - firsts[text], end - begin, period)], fields=list(_RUN)
    )
    bounds = np.searchsorted(text, np.arange(len(said) + 1)).astype(np.int32)

    depth = np.zeros(len(ids) + 1, np.int64)
    np.add.at(depth, begin + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth) == 0
    for which in np.unique(text):
        said[which] = compress(said[which], kept[firsts[which] :])
    collapsed = pa.array([b" ".join(left) for left in said], pa.binary()).cast(pa.string())
    return pa.ListArray.from_arrays(pa.array(bounds), runs), collapsed


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed): each text's periodic runs, and its words without their repetitions.

    ``docs`` has doc_id and text; words are separated by ASCII blanks and
    compared as they are.  ``runs`` lists (start, length, period) by start, then
    period, counted in words from 0.  ``collapsed`` joins the words that are left
    when every run keeps its first period only; a word goes if any run drops it.
    Texts that are null, empty or blank have no runs and collapse to an empty
    text.  Rows are taken one by one: repeated ones give the same result again.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = search_texts(batch.column("text").cast(pa.binary()).to_pylist(), least)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(search, schema)
