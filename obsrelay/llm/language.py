"""Tells a text's language by cross-parsing it against labelled text.

For every language a suffix automaton holds a bounded sample of labelled text.
A text is parsed into phrases, each the longest match with the sample from
where the last one ended.  The fewer phrases a language needs, the closer it is;
counts are normalised by what a phrase costs in a sample of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsrelay.llm.words import text_slices, word_positions

_BLOCK = 512
_SLOTS = 64
UNDETERMINED = "und"


def symbols() -> np.ndarray:
    """Class of each UTF-8 byte of lower-cased text: 0 for what is no letter, the byte itself otherwise."""
    kept = np.arange(256)
    kept[:128] = [c if chr(c).isalpha() else 0 for c in range(128)]
    return kept.astype(np.uint8)


_SYMBOLS = symbols()


def letters(data: np.ndarray) -> np.ndarray:
    """Positions in the bytes that count: every letter byte, and one blank between words."""
    found = _SYMBOLS[data]
    return np.flatnonzero((found > 0) | (np.append(1, found[:-1]) > 0))


class Parser:
    """Suffix automata of several samples in one transition table."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        clean = {k: self._clean(v) for k, v in samples.items()}
        seen = sorted(set(b"".join(clean.values())))
        self.classes = np.full(256, len(seen), np.uint8)
        self.classes[seen] = np.arange(len(seen))
        self.classes = self.classes[_SYMBOLS]
        self.width = len(seen) + 1
        tables, self.roots = [], []
        for language in self.languages:
            self.roots.append(sum(map(len, tables)))
            tables.append(self._automaton(self.classes[np.frombuffer(clean[language], np.uint8)].tolist()) + 2 * self.roots[-1])
        self.table = np.concatenate(tables).ravel()
        self.cost = np.log2([max(2, len(clean[k])) for k in self.languages])

    @staticmethod
    def _clean(sample: bytes) -> bytes:
        data = np.frombuffer(sample, np.uint8)
        return _SYMBOLS[data[letters(data)]].tobytes()

    def _automaton(self, text: list[int]) -> np.ndarray:
        """Per state and symbol: twice the next state, plus one if a phrase ends before the symbol."""
        step, link, length, last = [{}], [-1], [0], 0
        for c in text:
            new = len(step)
            step.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and c not in step[at]:
                step[at][c] = new
                at = link[at]
            if at >= 0:
                to = step[at][c]
                if length[at] + 1 == length[to]:
                    link[new] = to
                else:
                    copy = len(step)
                    step.append(dict(step[to]))
                    link.append(link[to])
                    length.append(length[at] + 1)
                    while at >= 0 and step[at].get(c) == to:
                        step[at][c] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new
        restart = np.ones(self.width, np.int32)
        restart[list(step[0])] += 2 * np.array(list(step[0].values()), np.int32)
        table = np.tile(restart, (len(step), 1))
        for state, moves in enumerate(step):
            table[state, list(moves)] = [2 * to for to in moves.values()]
        return table

    def phrases(self, text: pa.Array) -> np.ndarray:
        """Phrases that each row needs in each language; long rows are parsed in blocks side by side."""
        data, offsets, _, _ = word_positions(text)
        at = letters(data)
        bounds = np.searchsorted(at, offsets)
        found = self.classes[data[at]]
        blocks = -(-np.diff(bounds) // _BLOCK)
        rows = np.repeat(np.arange(len(text)), blocks)
        starts = bounds[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * _BLOCK
        sizes = np.minimum(bounds[rows + 1] - starts, _BLOCK)
        order = np.argsort(-sizes, kind="stable")
        rows, starts, sizes = rows[order], starts[order], sizes[order]
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(rows), axis=1)
        counts = np.ones(state.shape, np.int32)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -step, side="left"))
            moved = self.table.take(state[:, :live] * np.int32(self.width) + found[starts[:live] + step])
            counts[:, :live] += moved & 1
            state[:, :live] = moved >> 1
        return np.stack([np.bincount(rows, c, len(text)) for c in counts], axis=1)


_parsers: dict[int, Parser] = {}


def labelled_samples(docs: DataFrame, sample_chars: int) -> dict[str, bytes]:
    """Up to sample_chars characters of different labelled texts per language.

    Texts are drawn evenly by a hash of what they say, so copies count once.
    """
    texts = docs.where("lang is not null and text is not null").select(
        "lang", F.lower("text").alias("text"), F.xxhash64("text").alias("h")
    )
    drawn = texts.groupBy("lang", F.pmod("h", F.lit(_SLOTS)).alias("slot")).agg(F.min("h").alias("h"))
    share = max(1, 2 * sample_chars // _SLOTS)
    rows = texts.join(F.broadcast(drawn.drop("slot")), ["lang", "h"]).select("lang", "h", F.substring("text", 1, share).alias("text")).distinct()
    samples: dict[str, str] = {}
    for row in sorted(rows.collect()):
        samples[row.lang] = (samples.get(row.lang, "") + row.text + " ")[:sample_chars]
    return {k: v.encode() for k, v in samples.items()}


def identify_languages(docs: DataFrame, sample_chars: int = 40_000) -> DataFrame:
    """The language of every row of docs (doc_id, text, lang, held_out), learned from rows not held out.

    Returns doc_id, row_key, held_out, lang_pred and score (the posterior
    share of the best language).  lang serves for learning only.  The sample
    per language is bounded by sample_chars; every text is parsed whole.  A
    null text, or one without letters, is ``und`` with score 0, and so is
    every text if nothing is labelled.  Ties go to the first code.
    """
    samples = labelled_samples(docs.where(~F.coalesce("held_out", F.lit(False))), sample_chars)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "held_out", "text")
    return _tagged(rows, "text", samples, ["doc_id", "row_key", "held_out"])


def keep_languages(
    docs: DataFrame, languages: tuple[str, ...], least_score: float = 0.5, sample_chars: int = 40_000
) -> DataFrame:
    """The rows of docs whose text is in one of these languages, as told by the labelled texts among them.

    A missing lang is filled in; given ones stay.  Texts without letters go,
    and so do those whose best language scores less than ``least_score``.  If
    none of the languages is labelled, they can't be told from others, and
    every text with letters stays as it is.
    """
    samples = labelled_samples(docs, sample_chars)
    if not any(language in samples for language in languages):
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    # Numbered columns can't clash with those that are added.
    names = {c: f"c{at}" for at, c in enumerate(docs.columns)}
    rows = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    kept = _tagged(rows, names["text"], samples, rows.columns).where(
        F.col("lang_pred").isin(*languages) & (F.col("score") >= least_score)
    )
    return kept.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred")).select(
        *(F.col(name).alias(c) for c, name in names.items())
    )


def _tagged(rows: DataFrame, text: str, samples: dict[str, bytes], carried: list[str]) -> DataFrame:
    """The carried columns of rows, with lang_pred and score told from the column ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(samples)
    key = hash(tuple(sorted(samples.items())))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value and key not in _parsers:
            _parsers.clear()
            _parsers[key] = Parser(shared.value)
        for part in text_slices(batches, text):
            lettered = part.column("lettered_").to_numpy(zero_copy_only=False)
            names, scores = np.full(part.num_rows, UNDETERMINED, object), np.zeros(part.num_rows)
            if shared.value:
                parser = _parsers[key]
                bits = parser.phrases(pc.utf8_lower(pc.fill_null(part.column(text), ""))) * parser.cost
                best = bits.argmin(axis=1)
                lead = np.minimum(bits - bits.min(axis=1, keepdims=True), 700)
                names = np.where(lettered, np.array(parser.languages, object)[best], UNDETERMINED)
                scores = np.where(lettered, 1 / np.exp2(-lead).sum(axis=1), 0.0)
            yield pa.record_batch(
                {c: part.column(c) for c in carried} | {"lang_pred": pa.array(names, pa.string()), "score": scores}
            )

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered_")
    told = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([rows.schema[c] for c in carried] + told)
    return rows.select("*", lettered).mapInArrow(identify, schema)
