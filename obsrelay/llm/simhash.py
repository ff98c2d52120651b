"""Groups near copies by the bit distance of their SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits.  Pairs within the
radius are found by covering locality-sensitive hashing: each bit position has
a vector of ``radius + 1`` bits, and every non-zero vector of that length gives
one table, keyed by the fingerprint bits whose vectors have odd overlap with
it.  Any ``radius`` positions leave some table that ignores all of them, so
every pair within the radius meets in at least one table: no link is missed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.llm.components import connected_components
from obsrelay.llm.rows import drop_rows, row_key
from obsrelay.llm.words import text_slices
from obsrelay.session import materialize

# A seed whose order of bit positions has little in common with the plain one.
_SECOND_ORDER = 11


def shingle_hashes(text: str, width: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``width`` words, A-Z lower-cased; of the whole if it is shorter."""
    words = text.encode().lower().split()
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(end + 1 for end in ends[: len(words) - width])]
    hashed = xxhash.xxh64_intdigest
    return [hashed(joined[a:b], 42) for a, b in zip(starts, ends[width - 1 :], strict=True)]


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set: eight bits at a time, in the eight bytes of one sum."""
    rows = -(-len(hashes) // 255)
    padded = np.zeros(rows * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = ((padded >> np.uint64(bit)) & np.uint64(0x0101010101010101)).reshape(rows, 255).sum(axis=1)
        counts[:, bit] = sums.view(np.uint8).reshape(rows, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str, width: int) -> int:
    """Bits that are set in over half of the text's shingle hashes; 0 for a text without words."""
    hashes = np.array(shingle_hashes(text, width), np.uint64)
    return int(np.packbits(_bit_counts(hashes) * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, row_key, fingerprint) of every row; row_key stands for the row's id and text."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [fingerprint(text.as_py(), width) for text in part.column("text")]
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "row_key": part.column("row_key"),
                "fingerprint": pa.array(found, pa.int64()),
            })

    return docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        make, "doc_id long, row_key long, fingerprint long"
    )


def cover_masks(radius: int, shuffle: int | None = None) -> list[int]:
    """Bit masks such that any two words within the radius agree under at least one of them.

    shuffle: seed of another order of the bit positions, for a second family.
    """
    vectors = (1 << (radius + 1)) - 1
    places = [i % vectors + 1 for i in range(64)]
    if shuffle is not None:
        random.Random(shuffle).shuffle(places)
    masks = [sum(1 << i for i, v in enumerate(places) if (v & t).bit_count() % 2) for t in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(points: DataFrame, radius: int = 4, large: int = 1 << 16) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius, directly or through others.

    points holds distinct fingerprints.  A bucket with n members gives fewer
    than n links, not all its pairs.  No task holds a bucket of more than about
    ``large`` members: these go to a second family of tables, whose keys also
    hold the bits of the first.  At radius 4 both leave at most 20 bits open.
    """
    keys = F.array(*(
        F.struct(F.lit(t).cast("long").alias("t"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("k"))
        for t, mask in enumerate(cover_masks(radius))
    ))
    found = materialize(_links_in_buckets(points.select("fingerprint", F.inline(keys)), radius, large))
    second = cover_masks(radius, _SECOND_ORDER)
    finer = F.array(*(
        F.struct(
            (F.col("t") * len(second) + u).alias("t"),
            F.col("k").bitwiseOR(F.col("a").bitwiseAND(F.lit(mask))).alias("k"),
        )
        for u, mask in enumerate(second)
    ))
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint"), F.inline(finer))
    links = found.where("b is not null").select("a", "b")
    return links.union(_links_in_buckets(crowded, radius, None).select("a", "b")).distinct()


def _links_in_buckets(members: DataFrame, radius: int, large: int | None) -> DataFrame:
    """Links (a, b) within the buckets (t, k); members of too large a bucket come back as (a, null, t, k)."""

    def rows(links: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(links), pa.int64())
        return pa.record_batch({"a": links[:, 0], "b": links[:, 1], "t": none, "k": none})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = np.zeros((3, 0), np.int64), None
        for batch in batches:
            part = np.stack([batch.column(c).to_numpy() for c in ("t", "k", "fingerprint")])
            if crowded is not None:
                # Rows are in order, so what belongs to the crowded bucket comes first.
                more = int(((part[0] == crowded[0]) & (part[1] == crowded[1])).sum())
                yield _members(part[:, :more])
                if more < part.shape[1]:
                    crowded = None
                part = part[:, more:]
            held = np.concatenate([held, part], axis=1)
            if not held.shape[1]:
                continue
            closed = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
            begin = int(closed[-1]) + 1 if len(closed) else 0
            if begin:
                yield rows(_bucket_links(*held[:, :begin], radius))
            held = held[:, begin:]
            if large is not None and held.shape[1] > large:
                yield _members(held)
                held, crowded = held[:, :0], held[:2, 0]
        if held.shape[1]:
            yield rows(_bucket_links(*held, radius))

    return (
        members.repartition("t", "k").sortWithinPartitions("t", "k", "fingerprint").mapInArrow(link, "a long, b long, t long, k long")
    )


def _members(bucket: np.ndarray) -> pa.RecordBatch:
    t, k, x = bucket
    return pa.record_batch({"a": x, "b": pa.nulls(len(x), pa.int64()), "t": t, "k": k})


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _bucket_links(t: np.ndarray, k: np.ndarray, x: np.ndarray, radius: int) -> np.ndarray:
    """Links within each run of equal (t, k)."""
    first = np.flatnonzero(np.concatenate(([True], (t[1:] != t[:-1]) | (k[1:] != k[:-1]))))
    sizes = np.diff(np.append(first, len(t)))
    pairs = first[sizes == 2]
    near = _distance(x[pairs], x[pairs + 1]) <= radius
    found = [np.stack([x[pairs], x[pairs + 1]], axis=1)[near]]
    for at, size in zip(first[sizes > 2], sizes[sizes > 2], strict=True):
        found.append(_spanning_links(x[at : at + size], radius))
    return np.concatenate(found)


def _spanning_links(x: np.ndarray, radius: int) -> np.ndarray:
    """One link for each fingerprint but the first of its group, so that groups stay connected."""
    left, links = x, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            center = reached.pop()
            near = _distance(left, center) <= radius
            if near.any():
                links.append(np.stack([np.full(near.sum(), center), left[near]], axis=1))
                reached.extend(left[near])
                left = left[~near]
    return np.concatenate(links) if links else np.zeros((0, 2), np.int64)


def near_copy_groups(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, row_key, fingerprint, group, component_id) for every row of docs (doc_id, text).

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    linked rows share a group.  component_id is the smallest doc_id of the
    group (null if it has none).  Texts without words have fingerprint 0 and
    are linked like any other.  Repeated rows and ids are kept; other columns
    are ignored.
    """
    marked = materialize(fingerprints(docs, width))
    points = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(points.select("fingerprint"), radius))
    grouped = points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
    )
    grouped = materialize(grouped)
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "group").drop("first_id"), "fingerprint").select(
        "doc_id", "row_key", "fingerprint", "group", "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """The rows of docs without near copies: of each group, one row with the smallest doc_id stays.

    All columns stay as they are.  Null ids come last; a row that occurs
    several times stays once.
    """
    groups = materialize(near_copy_groups(docs, width, radius).select("doc_id", "row_key", "group"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    chosen = groups.groupBy("group").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias("row_key"))
    return drop_rows(docs, groups.select("row_key").distinct().join(chosen, "row_key", "left_anti"))
