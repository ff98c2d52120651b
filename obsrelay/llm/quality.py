"""Judges text quality by rules that vote, weighed by how reliable they prove to be.

Each rule looks at one property of a text and votes good or bad, or abstains.
No rule decides alone: expectation-maximisation estimates from the votes of all
documents how often each rule is right, and a document stays if good quality
is the likelier reading of its votes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.llm.words import hash_runs, hash_spans, text_slices, word_positions

_WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_SHOUTS = np.isin(np.arange(256), [ord(c) for c in "!?"])
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_SMALL = np.isin(np.arange(256), np.arange(97, 123))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_shouts", "n_capitals", "n_small", "n_digits", "n_lines",
)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use, for every row's whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.record_batch({"doc_id": part.column("doc_id")} | _measures(part.column("text")))

    columns = ", ".join(f"{name} long" for name in MEASURES)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(measure, f"doc_id long, {columns}")


def _measures(text: pa.Array) -> dict[str, np.ndarray]:
    data, offsets, starts, ends = word_positions(text)
    bounds = np.searchsorted(starts, offsets)

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    dup_lines, lines = _lines(data, offsets, starts)
    return {
        "n_words": np.diff(bounds),
        "word_chars": per_row(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(_SYMBOLS[data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _repeated_words(hash_spans(data, starts, ends, fold=False), bounds),
        "n_shouts": per_row(_SHOUTS[data]),
        "n_capitals": per_row(_CAPITALS[data]),
        "n_small": per_row(_SMALL[data]),
        "n_digits": per_row(_DIGITS[data]),
        "n_lines": lines,
    }


def _lines(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, lines with a word that equal an earlier line; and lines with a word."""
    rows = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = np.unique(starts[starts < len(data)])
    stops = np.append(starts[1:], len(data))
    stops = stops - (data[stops - 1] == 10)
    full = np.searchsorted(words, stops) > np.searchsorted(words, starts)
    starts, stops = starts[full], stops[full]
    hashes = hash_spans(data, starts, stops, fold=False)
    row = np.searchsorted(offsets, starts, side="right") - 1
    _, again = _seen_before(hashes, row)
    return np.bincount(row[again], minlength=rows), np.bincount(row, minlength=rows)


def _seen_before(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the items that occur twice or more in their row, and of all but the first of each."""
    order = np.lexsort((hashes, row))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    later, repeated = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, words in five-word windows that occur twice or more in it."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(np.arange(len(hashes)) + _WINDOW <= bounds[1:][row])
    repeated, _ = _seen_before(hash_runs(hashes, at, at + _WINDOW), row[at])
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, at[repeated], 1)
    np.add.at(depth, at[repeated] + _WINDOW, -1)
    return np.bincount(row[np.cumsum(depth)[:-1] > 0], minlength=len(bounds) - 1)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains.

    Rules that look for a defect vote only where they find it, as a text
    without that defect may well have another; one more rule votes good where
    no defect is found at all.
    """
    words, chars = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    latin = F.nullif(F.col("n_capitals") + F.col("n_small"), F.lit(0))
    length = F.col("word_chars") / words
    defects = {
        "symbols": F.col("n_symbols") / chars > 0.1,
        "shouting": F.col("n_shouts") / chars > 0.08,
        "capitals": F.col("n_capitals") / latin > 0.5,
        "digits": F.col("n_digits") / chars > 0.3,
        "repeated_words": F.col("n_repeat_words") / words > 0.15,
        "repeated_lines": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)) > 0.3,
    }
    any_defect = F.greatest(*(F.coalesce(found, F.lit(False)) for found in defects.values()))
    return {
        "word_length": F.when((length >= 3) & (length <= 10), 1).when((length < 2) | (length > 20), -1).otherwise(0),
        "no_defect": F.when(any_defect, 0).otherwise(1),
    } | {name: F.when(found, -1).otherwise(0) for name, found in defects.items()}


@dataclass
class Reliability:
    """The share of good documents, and what a rule's bad or good vote adds to the log-odds of good quality."""

    good: float
    bad_weight: np.ndarray
    good_weight: np.ndarray

    @property
    def prior(self) -> float:
        return math.log(self.good / (1 - self.good))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.prior + (votes < 0) @ self.bad_weight + (votes > 0) @ self.good_weight)))


def rule_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Reliability:
    """Estimate by expectation-maximisation how far each rule can be trusted.

    votes holds one row per distinct combination of votes, counts how many
    documents have it.  The first guess doubts every document with a bad vote.
    A bad vote never speaks for a document nor a good one against it, so that
    the two classes keep their meaning.
    """

    def rates(cast: np.ndarray, share: np.ndarray) -> np.ndarray:
        return ((counts * share) @ cast + 0.1) / (counts @ share + 1)

    bad, good = votes < 0, votes > 0
    p = np.where(bad.any(axis=1), 0.05, 0.99)
    for _ in range(rounds):
        found = Reliability(
            float(np.clip((counts @ p + 4) / (counts.sum() + 5), 0.05, 0.99)),
            np.minimum(np.log(rates(bad, p) / rates(bad, 1 - p)), 0),
            np.maximum(np.log(rates(good, p) / rates(good, 1 - p)), 0),
        )
        before, p = p, found.posterior(votes)
        if np.abs(p - before).max(initial=0) < 1e-9:
            break
    return found


def judge_quality(docs: DataFrame, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Measures, votes and verdict for every row of docs (doc_id, text).

    base_failed marks texts of fewer than least_words words or with more than
    most_repeated percent of them in repeated windows; these are not kept.
    Of the others, those with a posterior quality of at least a half are.  A
    null text counts as empty.  Repeated rows are judged one by one; other
    columns are ignored.
    """
    rules = rule_votes()
    names = list(rules)
    judged = text_measures(docs).withColumns(rules).withColumn(
        # One number per combination of votes, of which there are at most 3 ** 8.
        "pattern", sum(((F.col(name) + 1) * 3**i for i, name in enumerate(names)), F.lit(0))
    )
    found = judged.groupBy("pattern").count().collect()
    patterns = np.array([row["pattern"] for row in found], np.int64)
    counts = np.array([row["count"] for row in found], np.float64)
    votes = patterns.reshape(-1, 1) // 3 ** np.arange(len(names)) % 3 - 1
    found = rule_reliability(votes, counts)
    evidence = sum(
        (
            F.when(F.col(name) < 0, float(bad)).when(F.col(name) > 0, float(good)).otherwise(0.0)
            for name, bad, good in zip(names, found.bad_weight, found.good_weight, strict=True)
        ),
        F.lit(found.prior),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.drop("pattern").withColumns({"quality": 1 / (1 + F.exp(-evidence)), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )
