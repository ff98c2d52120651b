"""Packs tokenised documents into training sequences of several lengths.

Sequences come in tiers: powers of two up to the longest context.  A document
longer than the longest context gives whole windows to it; what remains, or a
shorter document, is routed to the tier that just holds it.  Within a tier,
documents are laid end to end and cut at sequence ends, so sequences are full.
What is left over in a tier fills the gaps of the longer ones.  Sequences are
dealt to step groups so that each group gets its share of every tier.

The work needs no shuffle: a task packs the documents it reads, some millions
of tokens at a time, and leaves at most one sequence with padding each time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.llm.words import text_slices

_BLANK = re.compile(r"[ \t\n\r]+")
_OTHER_BLANK = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_KNOWN_WORDS = 700_000
_TOKENS_AT_ONCE = 4_000_000


class WordTokenizer:
    """Token ids of texts, word by word, for lower-casing BPE files that never join what white space parts.

    Ids of words seen before come from a table; it starts anew when it holds
    700,000 words, which bounds its memory and changes no result.  New words of
    plain Latin letters go straight to the file's BPE model, as the file's
    normalisation only lower-cases them; all others take the whole way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = [chr(c) for c in range(0x61, 0x100)]
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in letters})
        self.stops = {c: self._encode(c) for c in ".,"} | {"": b""}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        words = _BLANK.split(text) if _OTHER_BLANK.search(text) else text.split()
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
        except KeyError:
            if len(self.known) > _KNOWN_WORDS:
                self.known.clear()
            for word in set(words).difference(self.known):
                self.known[word] = self._learn(word)
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)

    def _learn(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            return self._encode(word)
        tokens = self.model.tokenize(plain[1].lower().translate(self.spelling))
        return b"".join(t.id.to_bytes(4, "little") for t in tokens) + self.stops[plain[2]]

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer of this file, with the words that earlier tasks have met."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def plan_pieces(lengths: np.ndarray, longest: int, shortest: int) -> tuple[np.ndarray, ...]:
    """Cut documents of these lengths into sequences.

    Returns per piece: document, start, length, sequence, offset; and the
    length of each sequence, which is full except for the last one.
    """
    tiers = [longest]
    while tiers[-1] > shortest:
        tiers.append(tiers[-1] // 2)
    whole = lengths // longest
    docs = np.repeat(np.arange(len(lengths)), whole)
    starts = (np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole)) * longest
    zeros = np.zeros(len(docs), np.int64)
    out = [(docs, starts, zeros + longest, np.arange(len(docs)), zeros)]
    sizes = [zeros + longest]
    made = len(docs)
    rest = lengths - whole * longest
    route = np.searchsorted(-np.array(tiers), -np.maximum(rest, shortest), side="right") - 1
    # Tiers from the longest down.  A tier's documents come first; shorter tiers' left-overs close its last gap.
    queues = []
    for tier in range(len(tiers)):
        mine = np.flatnonzero((route == tier) & (rest > 0))
        queues.append([(mine, whole[mine] * longest, rest[mine])])
    for tier, size in enumerate(tiers):
        queue = queues[tier]
        short = -sum(int(part[2].sum()) for part in queue) % size
        for later in range(len(tiers) - 1, tier, -1):
            taken, queues[later], short = _take(queues[later], short)
            queue = queue + taken
        d, s, n = (np.concatenate(x) for x in zip(*queue, strict=True))
        total = int(n.sum())
        if not total:
            continue
        ends = np.cumsum(n)
        cuts = np.union1d(np.append(0, ends), np.arange(0, total, size))
        owner = np.searchsorted(ends, cuts[:-1], side="right")
        out.append((
            d[owner], s[owner] + cuts[:-1] - (ends - n)[owner], np.diff(cuts), made + cuts[:-1] // size, cuts[:-1] % size
        ))
        sizes.append(np.minimum(size, total - np.arange(0, total, size)))
        made += len(sizes[-1])
    return (*(np.concatenate(x) for x in zip(*out, strict=True)), np.concatenate(sizes))


def _take(queue: list, tokens: int) -> tuple[list, list, int]:
    """Move documents, the last one cut, from the end of a queue until so many tokens are taken."""
    if not tokens or not queue:
        return [], queue, tokens
    d, s, n = (np.concatenate(x) for x in zip(*queue, strict=True))
    before = np.append(0, np.cumsum(n[::-1]))
    used = np.clip(tokens - before[:-1], 0, n[::-1])[::-1]
    left = n - used
    some, rest = used > 0, left > 0
    return [(d[some], (s + left)[some], used[some])], [(d[rest], s[rest], left[rest])], tokens - int(used.sum())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    longest: int = 2048,
    shortest: int = 256,
    step_tokens: int = 65_536,
) -> DataFrame:
    """Pack all rows of docs (doc_id, text) into sequences of at most ``longest`` tokens.

    A document's tokens are its ids followed by end_id; a null or empty text
    is end_id alone.  Returns one row per piece: doc_id, start, length, ids
    (the piece's tokens), ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id, offset, sequence_length (the
    tier: a power of two), and step_group.  Rows that repeat a doc_id are packed one by one;
    other columns are ignored.  The tokenizer file must be at the same path on
    every executor; by default it is ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        sequence = group = TaskContext.get().partitionId() << 36
        ids, names, held = [], [], 0
        for part in chain(text_slices(batches), [None]):
            if part is not None:
                for text in part.column("text"):
                    ids.append(np.append(tokenizer.encode(text.as_py()), np.uint32(end_id)))
                    held += len(ids[-1])
                names.append(part.column("doc_id"))
            if names and (part is None or held >= _TOKENS_AT_ONCE):
                lengths = np.array([len(x) for x in ids])
                doc, start, length, at, offset, sizes = plan_pieces(lengths, longest, shortest)
                groups = _step_groups(sizes, max(1, held // step_tokens))
                pieces = [ids[d][a : a + n] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
                yield pa.record_batch({
                    "doc_id": pa.concat_arrays(names).take(pa.array(doc)),
                    "start": start,
                    "length": length,
                    "ids": pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(length)).astype(np.int32), np.concatenate(pieces).view(np.int32)
                    ),
                    "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()),
                    "doc_tokens": lengths[doc],
                    "sequence_id": sequence + at,
                    "offset": offset,
                    "sequence_length": sizes[at],
                    "step_group": group + groups[at],
                })
                sequence, group = sequence + len(sizes), group + int(groups.max()) + 1
                ids, names, held = [], [], 0

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        pack,
        "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
        " sequence_length long, step_group long",
    )


def _step_groups(sizes: np.ndarray, groups: int) -> np.ndarray:
    """Deal sequences out in turn, the longest first, so that all groups get about the same of each tier."""
    dealt = np.empty(len(sizes), np.int64)
    dealt[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes)) % groups
    return dealt
