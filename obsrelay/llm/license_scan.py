"""Finds license texts and notices in documents.

Templates and documents are cut into overlapping runs of a few words; of every
window of neighbouring runs only the one with the smallest hash counts
(winnowing).  An inverted index from these fingerprints to template places
picks candidates, and a banded alignment of the words then measures how much of
the template a passage covers, and where.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.llm.words import hash_runs, hash_spans, text_slices, word_positions

#: Common license notices, as projects write them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met"
    ),
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

_RUN = 3
_WINDOW = 2
_EDGES = np.isin(np.arange(256), [ord(c) for c in ".,;:!?()[]\"'"])


def plain_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words without punctuation around them, and the rows' bounds; byte positions."""
    data, offsets, starts, ends = word_positions(text)
    for _ in range(2):
        starts = starts + ((ends - starts > 1) & _EDGES[data[starts]]) if len(starts) else starts
        ends = ends - ((ends - starts > 1) & _EDGES[data[ends - 1]]) if len(ends) else ends
    return hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def winnow(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, fingerprint) of the runs that winnowing selects, in each row."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(np.arange(len(hashes)) + _RUN <= bounds[1:][row])
    runs = hash_runs(hashes, at, at + _RUN)
    if len(runs) < _WINDOW:
        return at, runs
    chosen = np.zeros(len(runs), bool)
    right = (row[at[1:]] == row[at[:-1]]) & (runs[1:] < runs[:-1])
    paired = row[at[1:]] == row[at[:-1]]
    chosen[1:] |= right
    chosen[:-1] |= paired & ~right
    # A row with a single run has no window; its run counts.
    alone = ~np.append(False, paired) & ~np.append(paired, False)
    chosen |= alone
    return at[chosen], runs[chosen]


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Words of the template matched in order within the band around words[i + shift], and the matched passage.

    Returns (matched, first, end); the longest common subsequence within the
    band, the shortest passage first among equals.
    """
    width = 2 * band + 1
    before = [(0, 0, 0)] * (width + 1)
    for i, word in enumerate(template.tolist()):
        now = [(0, 0, 0)] * (width + 1)
        for j in range(width):
            at = i + shift + j - band
            best = before[j + 1] if j + 1 < width else (0, 0, 0)
            if j and now[j - 1][0] > best[0]:
                best = now[j - 1]
            if 0 <= at < len(words) and int(words[at]) == word:
                matched, start, _ = before[j]
                if matched + 1 > best[0]:
                    best = (matched + 1, start if matched else at, at + 1)
            now[j] = best
        before = now
    return max(before, key=lambda x: (x[0], x[1] - x[2]))


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str] = NOTICES, least_coverage: float = 0.8, band: int = 4
) -> DataFrame:
    """(doc_id, license, coverage, start, stop) for every license text found in docs (doc_id, text).

    coverage is the share of the template's words that the passage has in
    order; start and stop are UTF-8 byte positions.  Where passages overlap,
    the one with the most matched words stays.  Null texts and texts without
    words hold none.  Repeated rows are reported one by one; other columns are
    ignored.  The templates are sent to every task, so they should be a list
    of licenses, not a corpus.
    """
    names = sorted(templates)
    hashes, _, _, bounds = plain_words(pa.array([templates[n] for n in names], pa.string()))
    bodies = [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
    places, prints = winnow(hashes, bounds)
    order = np.argsort(prints, kind="stable")
    prints, places = prints[order], places[order]
    owners = np.searchsorted(bounds, places, side="right") - 1
    places = places - bounds[owners]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, starts, ends, rows = plain_words(part.column("text"))
            offsets = np.append(0, np.cumsum([len(t.as_py().encode()) for t in part.column("text")])) if len(words) else None
            at, found = winnow(words, rows)
            low, high = np.searchsorted(prints, found), np.searchsorted(prints, found, side="right")
            hits = np.flatnonzero(high > low)
            candidates: dict[int, set] = {}
            for hit in hits.tolist():
                row = int(np.searchsorted(rows, at[hit], side="right")) - 1
                for entry in range(low[hit], high[hit]):
                    shift = int(at[hit] - rows[row] - places[entry])
                    candidates.setdefault(row, set()).add((int(owners[entry]), shift))
            out = []
            for row, wanted in candidates.items():
                text = words[rows[row] : rows[row + 1]]
                for a, b, coverage, name in _passages(text, wanted, bodies, least_coverage, band):
                    first, last = rows[row] + a, rows[row] + b - 1
                    out.append((row, names[name], coverage, int(starts[first] - offsets[row]), int(ends[last] - offsets[row])))
            if out:
                row, name, coverage, start, stop = zip(*out, strict=True)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "license": pa.array(name, pa.string()),
                    "coverage": pa.array(coverage, pa.float64()), "start": pa.array(start, pa.int64()), "stop": pa.array(stop, pa.int64()),
                })

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, "doc_id long, license string, coverage double, start long, stop long"
    )


def _passages(text, wanted, bodies, least_coverage, band):
    """Aligned passages (first word, end, coverage, template) of one text, without overlaps."""
    found, done = [], {}
    for name, shift in sorted(wanted):
        # Neighbouring shifts lie in one band.
        if name in done and shift - done[name] <= band // 2:
            continue
        done[name] = shift
        matched, a, b = align(bodies[name], text, shift, band)
        if matched >= least_coverage * len(bodies[name]):
            found.append((matched, matched / len(bodies[name]), -a, b, name))
    kept = []
    for _, coverage, a, b, name in sorted(found, reverse=True):
        if all(b <= x[0] or -a >= x[1] for x in kept):
            kept.append((-a, b, coverage, name))
    return sorted(kept)
