"""Periodic runs against trying every period, on texts made up for the test."""

import random

import numpy as np
import pytest

from obsrelay.llm.number_transform import PRIME, correlate
from obsrelay.llm.periodic_runs import collapse_runs, find_runs


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice((1, 2, 3, 26))]
        period = rng.choices(letters, k=rng.randint(1, 40))
        words += (period * rng.randint(1, 6))[: rng.randint(1, 150)]
    return words


def test_correlation_is_exact():
    rng = np.random.default_rng(1)
    blocks, windows = (rng.integers(0, PRIME, (n, 3)).astype(np.uint64) for n in (4, 11))
    want = [
        [sum(int(blocks[t, c]) * int(windows[at + t, c]) for t in range(4)) % PRIME for c in range(3)] for at in range(8)
    ]
    assert correlate(blocks, windows, 16).tolist() == want


def test_runs_equal_brute_force_and_repetitions_go(spark):
    rng = random.Random(3)
    texts = [looping(rng) for _ in range(150)]
    # Never the same three times in a row, yet full of repetitions.
    texts.append([str(bin(i).count("1") % 2) for i in range(512)])
    docs = spark.createDataFrame([(i, "\n \t".join(w), "x", i) for i, w in enumerate(texts)], "doc_id long, text string, runs string, collapsed int")
    found = 0
    for row in collapse_runs(docs.repartition(3)).collect():
        words = texts[row.doc_id]
        runs = runs_of(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        found += len(runs)
    assert found > 300


def test_odd_texts(spark):
    long = "one two three " * 100_000
    rows = [(1, None), (2, ""), (3, " \n "), (4, long), (None, "a " * 12), (None, "a " * 12), (5, "A a " * 5), (6, "é é " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert got == [
        (1, [], ""),
        (2, [], ""),
        (3, [], ""),
        (4, [(0, 300_000, 3)], "one two three"),
        (None, [(0, 12, 1)], "a"),
        (None, [(0, 12, 1)], "a"),
        (5, [], "A a A a A a A a A a"),
        (6, [(0, 12, 1)], "é é"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_too_short_runs_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.arange(9), 9, least=4)
