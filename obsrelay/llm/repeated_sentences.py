"""Removes passages that occur more than once in a corpus, keeping the first.

Every text is cut into sentences.  A span is a run of consecutive sentences,
just long enough to hold ``min_words`` words and at least two sentences; one
such span starts at each sentence and one ends at each.  Spans are hashed and
joined over the whole corpus, and every sentence under a repeated span that is
not the span's first occurrence goes.  Single common sentences stay.

A passage may also start and end inside sentences of another text.  So runs of
33 words are compared as well.  They start at the word with the smallest hash
of every nine neighbours, which depends on nothing but these words: wherever a
passage of 50 words stands, the same two such runs or more lie within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.llm.rows import row_key
from obsrelay.llm.words import hash_runs, hash_spans, text_slices, word_positions
from obsrelay.session import materialize, shuffles_removed

_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_LONG_SENTENCE = 32
_RUN = _LONG_SENTENCE + 1
_WINDOW = 9
FILTER_SHIFT = np.uint64(43)


def sentence_starts(
    data: np.ndarray, words: np.ndarray, ends: np.ndarray, hashes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Index of the first word of every sentence, in all rows.

    A sentence ends at a word that ends in a full stop, exclamation or
    question mark, at a line break, and with its row.  One of more than 32
    words is also cut after words that their hash picks, so that text without
    punctuation has sentences that do not depend on what stands around them.
    """
    lines = np.append(0, np.cumsum(data == 10))
    starts = np.zeros(len(words) + 1, bool)
    starts[bounds] = True
    starts[1:-1] |= _STOPS[data[ends[:-1] - 1]] | (lines[words[1:]] > lines[ends[:-1]])
    first = np.flatnonzero(starts[:-1])
    long = np.repeat(np.diff(np.append(first, len(words))) > _LONG_SENTENCE, np.diff(np.append(first, len(words))))
    starts[1:] |= long & (hashes % np.uint64(12) == 0)
    return np.flatnonzero(starts[:-1])


def spans(first: np.ndarray, row_ends: np.ndarray, n_words: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds of all spans; first: the sentences' first words, row_ends: the word after each one's row."""
    after = np.append(first[1:], n_words)
    index = np.arange(len(first))
    to = np.maximum(np.searchsorted(after, first + min_words), index + 1)
    forward = to < len(first)
    forward[forward] = after[to[forward]] <= row_ends[forward]
    back = np.minimum(np.searchsorted(first, after - min_words, side="right") - 1, index - 1)
    backward = back >= 0
    backward[backward] = row_ends[back[backward]] == row_ends[backward]
    pairs = np.concatenate([
        np.stack([first[forward], after[to[forward]]], axis=1),
        np.stack([first[back[backward]], after[backward]], axis=1),
    ])
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    new = np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[: len(pairs)]
    return pairs[new, 0], pairs[new, 1]


def runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of the runs to compare, in all rows; bounds: the rows' first words and the last one's end.

    A row's first and last words are in a run too, so that nothing is left of
    a text that is repeated as a whole.
    """
    begins, ends = bounds[:-1], bounds[1:]
    whole = ends - begins >= _RUN
    found = [begins[whole], ends[whole] - _RUN]
    if len(hashes) >= _WINDOW:
        smallest = np.arange(len(hashes) - _WINDOW + 1)
        row_ends = np.repeat(ends, ends - begins)
        inside = smallest + _WINDOW <= row_ends[smallest]
        at = smallest + np.lib.stride_tricks.sliding_window_view(hashes, _WINDOW).argmin(axis=1)
        at = at[inside]
        found.append(at[at + _RUN <= row_ends[at]])
    return np.unique(np.concatenate(found))


def sentence_spans(docs: DataFrame, min_words: int = 20, wanted: Broadcast | None = None) -> DataFrame:
    """(h, doc_id, row_key, start, stop, again) of every span; start and stop are byte positions in the text.

    again: the same span stands earlier in the same row.  wanted: a bit table
    as made by ``hash_filter``; spans that it rules out are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets, words, ends = word_positions(part.column("text"))
            if not len(words):
                continue
            hashes = hash_spans(data, words, ends)
            bounds = np.searchsorted(words, offsets)
            first = sentence_starts(data, words, ends, hashes, bounds)
            rows = np.searchsorted(bounds, first, side="right") - 1
            a, b = spans(first, bounds[rows + 1], len(words), min_words)
            begins = runs(hashes, bounds)
            both = np.unique(np.append(a, begins) << 32 | np.append(b, begins + _RUN))
            a, b = both >> 32, both & 0xFFFFFFFF
            h = hash_runs(hashes, a, b)
            rows = np.searchsorted(bounds, a, side="right") - 1
            # A span reaches to the next sentence's first byte, so that what stays keeps its own spacing.
            stop = np.minimum(np.append(words, len(data))[b], offsets[rows + 1])
            order = np.lexsort((a, h, rows))
            again = np.zeros(len(a), bool)
            again[order[1:]] = (h[order[1:]] == h[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
            if wanted is not None:
                picked = may_hold(wanted.value, h)
                a, h, rows, stop, again = a[picked], h[picked], rows[picked], stop[picked], again[picked]
            taken = pa.array(rows)
            yield pa.record_batch({
                "h": h.view(np.int64),
                "doc_id": part.column("doc_id").take(taken),
                "row_key": part.column("row_key").take(taken),
                "start": (words[a] - offsets[rows]).astype(np.int32),
                "stop": (stop - offsets[rows]).astype(np.int32),
                "again": again,
            })

    return docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        find, "h long, doc_id long, row_key long, start int, stop int, again boolean"
    )


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A table of 2**27 bits with one set for every h: 16 MB, however many there are.

    What it rules out is surely not among the hashes; the fuller it is, the
    less it rules out.
    """
    with shuffles_removed(hashes.sparkSession):
        words = hashes.groupBy(F.shiftrightunsigned("h", int(FILTER_SHIFT)).cast("int").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")
        ).toArrow()
    table = np.zeros(1 << (64 - int(FILTER_SHIFT)), np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that ``hash_filter`` made the table of."""
    return (table[h >> FILTER_SHIFT] >> (h & np.uint64(63))) & np.uint64(1) > 0


def repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, row_key, first_doc_id, start, stop): what has to go, overlapping spans merged.

    A repeated span's first occurrence is the one in the smallest doc_id (null
    ids come last), and there the earliest.  first_doc_id names that document.
    Rows that share a doc_id count as one document: what only they share
    stays.  start and stop are UTF-8 byte positions.
    """
    owner = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    counted = sentence_spans(docs, min_words).groupBy("h").agg(F.min(owner).alias("first_doc_id"), F.count("*").alias("n"))
    shared = materialize(counted.where("n > 1").drop("n"))
    # Most spans occur once; the filter spares them the shuffle of the join.
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(shared))
    cuts = sentence_spans(docs, min_words, wanted).join(shared, "h").where(F.col("again") | (owner > F.col("first_doc_id")))
    parts = F.array_sort(F.collect_list(F.struct("start", "stop", "first_doc_id")))
    merged = F.aggregate(
        "parts",
        F.expr("cast(array() as array<struct<start:int,stop:int,first_doc_id:bigint>>)"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= x["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(
                    F.element_at(done, -1)["start"].alias("start"),
                    F.greatest(F.element_at(done, -1)["stop"], x["stop"]).alias("stop"),
                    F.element_at(done, -1)["first_doc_id"].alias("first_doc_id"),
                )),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return cuts.groupBy("doc_id", "row_key").agg(parts.alias("parts")).select("doc_id", "row_key", F.inline(merged))


def remove_repeated_sentences(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """docs with repeated passages cut out of text, and n_chars (if there is one) to match.

    Every row stays, with all its columns; a text that is wholly repeated
    becomes empty, and a null text stays null.
    """
    cuts = repeated_spans(docs, min_words).groupBy("row_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("cuts_")
    )
    marked = docs.withColumn("row_key_", row_key()).join(cuts.withColumnRenamed("row_key", "row_key_"), "row_key_", "left")
    out = marked.withColumn("text", F.when(F.col("cuts_").isNull(), F.col("text")).otherwise(_without("text", "cuts_")))
    if "n_chars" in docs.columns:
        out = out.withColumn(
            "n_chars",
            F.when(F.col("cuts_").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType),
        )
    return out.select(*(F.col(f"`{c}`") for c in docs.columns))


def _without(text: str, cuts: str):
    """The text's bytes outside the ordered, disjoint cuts."""
    body = F.col(text).cast("binary")
    begins = F.concat(F.array(F.lit(0)), F.col(cuts)["stop"])
    stops = F.concat(F.col(cuts)["start"], F.array(F.octet_length(text)))
    kept = F.transform(
        F.arrays_zip(begins.alias("a"), stops.alias("b")),
        lambda x: F.substring(body, x["a"] + 1, x["b"] - x["a"]).cast("string"),
    )
    return F.concat_ws("", kept)
