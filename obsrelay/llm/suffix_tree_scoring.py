"""Scores documents with a probabilistic suffix tree over words.

The tree's root holds the smoothed word frequencies of the training documents.
A context of one or more preceding words becomes a state when some next word
follows it clearly more often than the next shorter context predicts (a
likelihood-ratio test); it then keeps its own discounted probabilities for
those words and leaves the rest of its mass to the shorter context.  A
document is scored word by word from the longest suffix that is a state.

Every word sequence that occurs ``least`` times can form a state, however large
the corpus is, so the tree is a distributed table.  A text's score is a sum
over the words and sequences in it: each brings what it changes against the
shorter context.  These values are joined to the documents by sequence; only
the most frequent ones, a fixed number, are sent to the executors beforehand,
which spares the join most of its rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsrelay.llm.repeated_sentences import FILTER_SHIFT, hash_filter, may_hold
from obsrelay.llm.words import Tally, add_up, mix, text_slices, word_hashes
from obsrelay.session import discard, materialize

END = np.uint64(0x5851F42D4C957F2D)
_SPREAD = 0xD1342543DE82EF95
_NONE = np.uint64(0)
_SENT_AHEAD = 1_500_000
_SLOT_SHIFT = np.uint64(42)
_SLOTS = 1 << (64 - int(_SLOT_SHIFT))
_HELD = 400_000
_COMMON = 1_000_000
_PART_ROWS = 100_000
_SLICE = 1 << 20
_BUCKET_BYTES = 8 << 20


def tokens_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each row's words, and the rows' bounds."""
    words, bounds = word_hashes(text)
    ends = bounds[1:] + np.arange(len(text))
    tokens = np.empty(len(words) + len(text), np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[ends] = True
    tokens[is_end] = END
    tokens[~is_end] = words
    return tokens, np.append(0, ends + 1)


def sequence_keys(tokens: np.ndarray, bounds: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Keys of the sequences of 1, 2, ... depth + 1 words that end at each token; 0 where a row has too few before it."""
    keys = tokens
    yield keys
    for _ in range(depth):
        before = np.append(_NONE, keys[:-1])
        before[bounds[:-1]] = 0
        with np.errstate(over="ignore"):
            keys = np.where(before > 0, mix(before * np.uint64(_SPREAD) + tokens), _NONE)
        yield keys


def key_of(words: np.ndarray) -> np.ndarray:
    """The key that ``sequence_keys`` gives each row of word hashes."""
    keys = words[:, 0]
    for column in range(1, words.shape[1]):
        with np.errstate(over="ignore"):
            keys = mix(keys * np.uint64(_SPREAD) + words[:, column])
    return keys


def word_counts(docs: DataFrame) -> DataFrame:
    """(h, c): how often each word hash occurs in the texts, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for part in text_slices(batches, max_bytes=_SLICE):
            for keys, counts in tally.add(tokens_of(part.column("text"))[0]):
                yield _count_rows(keys, counts)
        for keys, counts in tally.rest():
            yield _count_rows(keys, counts)

    return docs.select("text").mapInArrow(count, "h long, c long").groupBy("h").agg(F.sum("c").alias("c"))


def _count_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"h": keys.view(np.int64), "c": counts.astype(np.int64)})


def blocks(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket, with its keys in order and what belongs to them as packed columns.

    A bucket holds an equal share of the key space.  Keys are scrambled, so the
    continuations of a frequent context are spread over all buckets.
    """
    order = np.argsort(keys)
    keys = keys[order]
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets))), len(keys)).tolist()
    parts = list(zip(cuts, cuts[1:], strict=False))
    if parts:
        packed = {n: [_planes(v[order[a:b]]) for a, b in parts] for n, v in columns.items()}
        packed["keys"] = [_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts]
        yield pa.record_batch({
            "bucket": pa.array(bucket[cuts[:-1]].astype(np.int32)), **{n: pa.array(v, pa.binary()) for n, v in packed.items()}
        })


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket that ``blocks`` puts a key in."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 32) * F.lit(buckets).cast("long"), 32).cast("int")


def _keys(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.cumsum(_unplanes(x, np.uint64)) for x in packed.to_pylist()] or [np.zeros(0, np.uint64)])


def _column(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unplanes(x, kind) for x in packed.to_pylist()] or [np.zeros(0, kind)])


def sequence_counts(docs: DataFrame, depth: int, buckets: int, least: int) -> DataFrame:
    """(level, bucket, keys, counts): word sequences of 2 to depth + 1 words that occur at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [Tally(_HELD) for _ in range(depth)]

        def sent(level: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for rows in blocks(keys, buckets, counts=np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)):
                yield _with_level(rows, level)

        for part in text_slices(batches, max_bytes=_SLICE):
            tokens, bounds = tokens_of(part.column("text"))
            longer = list(sequence_keys(tokens, bounds, depth))[1:]
            for level, (tally, keys) in enumerate(zip(tallies, longer, strict=True), 1):
                for found in tally.add(keys[keys > 0]):
                    yield from sent(level, *found)
        for level, tally in enumerate(tallies, 1):
            for found in tally.rest():
                yield from sent(level, *found)

    def total(group: pa.Table) -> pa.Table:
        keys, counts = add_up(_keys(group["keys"]), _column(group["counts"], np.uint32).astype(np.int64))
        kept = counts >= least
        rows = list(blocks(keys[kept], buckets, counts=counts[kept]))
        return pa.Table.from_batches([_with_level(r, group["level"][0].as_py()) for r in rows], _COUNTED)

    found = docs.select("text").mapInArrow(count, "level int, bucket int, keys binary, counts binary")
    return found.groupBy("level", "bucket").applyInArrow(total, "level int, bucket int, keys binary, counts binary")


_LINKS = pa.schema({
    "level": pa.int32(), "bucket": pa.int32(), "keys": pa.binary(), "contexts": pa.binary(), "suffixes": pa.binary(), "ranks": pa.binary()
})
_COUNTED = pa.schema({"level": pa.int32(), "bucket": pa.int32(), "keys": pa.binary(), "counts": pa.binary()})


def _with_level(rows: pa.RecordBatch, level: int) -> pa.RecordBatch:
    columns = {"level": pa.array(np.full(rows.num_rows, level, np.int32)), **{n: rows[n] for n in rows.schema.names}}
    first = ["level", "bucket", "keys"]
    return pa.record_batch({n: columns[n] for n in [*first, *(n for n in columns if n not in first)]})


def filter_of(found: DataFrame) -> np.ndarray:
    """The table that ``hash_filter`` makes, from keys in blocks: these are in order, so each word of it is nearly ready."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["keys"]:
                keys = np.cumsum(_unplanes(packed.as_py(), np.uint64))
                at = keys >> FILTER_SHIFT
                first = np.flatnonzero(np.diff(at, prepend=~at[:1]))
                bits = np.bitwise_or.reduceat(np.uint64(1) << (keys & np.uint64(63)), first)
                yield pa.record_batch({"at": at[first].astype(np.int32), "bits": bits.view(np.int64)})

    table = np.zeros(1 << (64 - int(FILTER_SHIFT)), np.uint64)
    words = found.select("keys").mapInArrow(set_bits, "at int, bits long").toArrow()
    np.bitwise_or.at(table, words["at"].to_numpy(), words["bits"].to_numpy().view(np.uint64))
    return table


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well for small steps."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def common_words(words: DataFrame, most: int) -> np.ndarray:
    """Hashes of the most frequent words of (h, c), about so many, the most frequent first."""
    keys, counts, *_ = most_frequent(
        words.select(F.col("h").alias("k"), F.col("c").alias("n"), F.col("c").alias("value"), F.lit(0).alias("base"), F.lit(0).alias("known")),
        most,
    )
    return keys[np.argsort(-counts, kind="stable")]


def linked_sequences(
    docs: DataFrame, found: DataFrame, depth: int, buckets: int, wanted: Broadcast, common: Broadcast
) -> DataFrame:
    """(level, k, n, context, suffix): the sequences in found, with their keys without the last and the first word.

    A sequence of common words is sent as their ranks, which take a third of
    the room of two keys; others are sent with both keys.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(depth)]
        places = slots_of(common.value)

        def sent(level: int) -> Iterator[pa.RecordBatch]:
            keys, contexts, suffixes, ranks = (np.concatenate(x) for x in zip(*held[level - 1], strict=True))
            keys, first = np.unique(keys, return_index=True)
            held[level - 1] = []
            ranked = (ranks[first] >= 0).all(axis=1)
            short, full = first[ranked], first[~ranked]
            for rows in blocks(keys[ranked], buckets, ranks=ranks[short]):
                yield _filled(_with_level(rows, level), _LINKS)
            for rows in blocks(keys[~ranked], buckets, contexts=contexts[full], suffixes=suffixes[full]):
                yield _filled(_with_level(rows, level), _LINKS)

        for part in text_slices(batches, max_bytes=_SLICE):
            tokens, bounds = tokens_of(part.column("text"))
            rank = np.full(len(tokens), -1, np.int32)
            if len(common.value):
                at = places[tokens >> _SLOT_SHIFT]
                rank = np.where(common.value[at] == tokens, at, rank)
            shorter = None
            for level, keys in enumerate(sequence_keys(tokens, bounds, depth)):
                if level:
                    at = np.flatnonzero((keys > 0) & may_hold(wanted.value, keys))
                    _, first = np.unique(keys[at], return_index=True)
                    at = at[first]
                    ranks = np.stack([rank[at - back] for back in range(level, -1, -1)], axis=1)
                    held[level - 1].append((keys[at], shorter[at - 1], shorter[at], ranks))
                    if sum(len(x[0]) for x in held[level - 1]) > _HELD:
                        yield from sent(level)
                shorter = keys
        for level in range(1, depth + 1):
            if held[level - 1]:
                yield from sent(level)

    def link(key: tuple[pa.Scalar, ...], counted: pa.Table, links: pa.Table) -> pa.Table:
        keys, n = _keys(counted["keys"]), _column(counted["counts"], np.int64)
        context, suffix = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
        for row in links.select(["keys", "contexts", "suffixes", "ranks"]).to_pylist() if len(keys) else []:
            linked = np.cumsum(_unplanes(row["keys"], np.uint64))
            at = np.minimum(np.searchsorted(keys, linked), len(keys) - 1)
            hit = keys[at] == linked
            if row["ranks"] is None:
                contexts, suffixes = (_unplanes(row[n], np.uint64) for n in ("contexts", "suffixes"))
            else:
                words = common.value[_unplanes(row["ranks"], np.int32).reshape(len(linked), -1)]
                contexts, suffixes = key_of(words[:, :-1]), key_of(words[:, 1:])
            context[at[hit]], suffix[at[hit]] = contexts[hit], suffixes[hit]
        return pa.table({
            "level": np.full(len(keys), key[0].as_py(), np.int32), "k": keys.view(np.int64), "n": n,
            "context": context.view(np.int64), "suffix": suffix.view(np.int64),
        })

    links = docs.select("text").mapInArrow(find, "level int, bucket int, keys binary, contexts binary, suffixes binary, ranks binary")
    return found.groupBy("level", "bucket").cogroup(links.groupBy("level", "bucket")).applyInArrow(
        link, "level int, k long, n long, context long, suffix long"
    )


def tree_level(sequences: DataFrame, shorter: DataFrame, evidence: float) -> DataFrame:
    """(k, n, score, value, longer) of one length of sequences and of their contexts.

    sequences: (k, n, context, suffix); shorter: (k, n, score) of all sequences
    one word shorter.  A row with ``longer`` is a sequence: score is the log10
    probability of its last word, value what that changes against the shorter
    context, null if the sequence is no state.  The others are the contexts;
    their value is the log10 factor that their states leave to the shorter context.
    """
    scored = sequences.join(shorter.select(F.col("k").alias("suffix"), F.col("score").alias("less")), "suffix")
    contexts = shorter.select(
        F.col("k").alias("context"), "k", "n", F.lit(None).cast("double").alias("less"), F.lit(False).alias("longer")
    )
    same = Window.partitionBy("context")
    expected = F.col("seen") * F.pow(F.lit(10.0), "less")
    gain = F.col("n") * F.log(F.col("n") / expected) - (F.col("n") - expected)
    p = F.when((F.col("n") > expected) & (gain > evidence), (F.col("n") - 0.5) / F.greatest("seen", "n"))
    replaced = F.when(F.col("p").isNotNull(), F.pow(F.lit(10.0), "less"))
    left = F.greatest(1 - F.sum("p").over(same), F.lit(1e-9)) / F.greatest(1 - F.sum(replaced).over(same), F.lit(1e-9))
    backed = F.col("less") + F.coalesce("rest", F.lit(0.0))
    return (
        scored.select("context", "k", "n", "less", F.lit(True).alias("longer")).unionByName(contexts)
        .withColumn("seen", F.max(F.when(~F.col("longer"), F.col("n"))).over(same))
        .withColumn("p", F.when(F.col("longer"), p))
        .withColumn("rest", F.when(F.sum("p").over(same).isNotNull(), F.log10(left)))
        .select(
            "k", "n", F.coalesce(F.log10("p"), backed).alias("score"),
            F.when(F.col("longer"), F.log10("p") - backed).otherwise(F.col("rest")).alias("value"), "longer",
        )
        .where("longer or value is not null")
    )


def most_frequent(values: DataFrame, most: int) -> tuple[np.ndarray, ...]:
    """Keys in order, value, base and known of the most frequent entries, about as many as told at most."""
    power = F.floor(F.log2(F.greatest("n", F.lit(1)))).cast("int")
    least, held = 64, 0
    for row in sorted(values.groupBy(power.alias("power")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["power"]
    return summed_values(values.where(power >= least).drop("n").toArrow())


def slots_of(keys: np.ndarray) -> np.ndarray:
    """A table that holds at each key's slot its place among keys; where several share a slot, the first of them."""
    places = np.zeros(_SLOTS, np.int32)
    places[keys[::-1] >> _SLOT_SHIFT] = np.arange(len(keys), dtype=np.int32)[::-1]
    return places


def summed_values(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Keys in order, and the sums of value, base and known of each."""
    keys = table["k"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    columns = [table[c].to_numpy()[order] for c in ("value", "base", "known")]
    return keys[first], *(np.add.reduceat(c, first) if len(first) else c for c in columns)


def score_documents(docs: DataFrame, depth: int = 2, least: int = 2, evidence: float = 10.0) -> DataFrame:
    """Score every row of docs (doc_id, text, held_out) by a tree learned from the rows not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word frequencies alone) and score (the tree),
    both as log10 probability of the whole text and its end token.

    A null text counts as empty: it is one end token.  Rows that repeat a
    doc_id are scored one by one.  Without training rows every token is
    unknown.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out")
    )
    train = docs.where(~F.col("held_out"))
    counts = materialize(word_counts(train))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    space = float(total + 0.5 * (distinct + 1))
    unknown = math.log10(0.5 / space)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, math.ceil(size / _BUCKET_BYTES))

    found = materialize(sequence_counts(train, depth, buckets, least))
    wanted = spark.sparkContext.broadcast(filter_of(found))
    common = spark.sparkContext.broadcast(common_words(counts, _COMMON))
    sequences = materialize(linked_sequences(train, found, depth, buckets, wanted, common))
    discard(found)
    shorter = counts.select(F.col("h").alias("k"), F.col("c").alias("n"), F.log10((F.col("c") + 0.5) / F.lit(space)).alias("score"))
    gained = F.col("score") - F.lit(unknown)
    values = shorter.select("k", "n", gained.alias("value"), gained.alias("base"), F.lit(1).alias("known"))
    for level in range(1, depth + 1):
        done = tree_level(sequences.where(F.col("level") == level).drop("level"), shorter, evidence)
        if level < depth:
            done = materialize(done)
            shorter = done.where("longer").select("k", "n", "score")
        else:
            done = materialize(done.where("value is not null").select("k", "n", "value"))
        values = values.unionByName(
            done.where("value is not null").select("k", "n", "value", F.lit(0.0).alias("base"), F.lit(0).alias("known"))
        )
    discard(sequences)
    ahead = spark.sparkContext.broadcast(most_frequent(values, _SENT_AHEAD))
    valued = spark.sparkContext.broadcast(hash_filter(values.select(F.col("k").alias("h"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, *columns = ahead.value
        places = slots_of(frequent)
        group, held = None, []

        def sent() -> Iterator[pa.RecordBatch]:
            keys, owners = (np.concatenate(x) for x in zip(*held, strict=True))
            for block in blocks(keys, buckets, owners=owners.astype(np.int32)):
                yield _filled(block.append_column("part", pa.array(np.full(block.num_rows, group))), _SCORED)

        for part in text_slices(batches, max_bytes=_SLICE):
            tokens, bounds = tokens_of(part.column("text"))
            rows, sizes = part.num_rows, np.diff(bounds)
            owner = np.repeat(np.arange(rows), sizes)
            sums = [sizes * unknown, sizes * unknown, np.zeros(rows)]
            uid = part.column("uid").to_numpy()
            group = uid[0] if group is None else group
            for keys in sequence_keys(tokens, bounds, depth):
                left = np.flatnonzero(keys)
                if len(frequent):
                    at = places[keys >> _SLOT_SHIFT]
                    hit = frequent[at] == keys
                    found, at = owner[hit], at[hit]
                    sums = [x + np.bincount(found, c[at], rows) for x, c in zip(sums, columns, strict=True)]
                    left = np.flatnonzero((keys > 0) & ~hit)
                left = left[may_hold(valued.value, keys[left])]
                held.append((keys[left], uid[owner[left]] - group))
            own = pa.record_batch({
                "bucket": (uid % buckets).astype(np.int32), "part": np.full(rows, group), "uid": uid, "doc_id": part.column("doc_id"),
                "held_out": part.column("held_out"), "n_tokens": sizes, "n_known": sums[2].astype(np.int64),
                "base_score": sums[1], "score": sums[0],
            })
            yield _filled(own, _SCORED)
            if sum(len(x[0]) for x in held) > _HELD or uid[-1] - group > _PART_ROWS:
                yield from sent()
                group, held = None, []
        if held:
            yield from sent()

    def look_up(scored: pa.Table, valued: pa.Table) -> pa.Table:
        known, *columns = summed_values(valued)
        own = scored.filter(pc.is_valid(scored["uid"])).select(_SUMS.names[:-1])
        own = own.append_column("sums", pa.nulls(len(own), pa.binary()))
        found = []
        for row in scored.filter(pc.is_null(scored["uid"])).select(["part", "keys", "owners"]).to_pylist() if len(known) else []:
            keys, owners = np.cumsum(_unplanes(row["keys"], np.uint64)), _unplanes(row["owners"], np.int32)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            rows, place = np.unique(owners[hit], return_inverse=True)
            sums = np.stack([np.bincount(place, c[at[hit]], len(rows)) for c in columns])
            found.append({"part": row["part"], "owners": rows.tobytes(), "sums": sums.tobytes()})
        return pa.concat_tables([own, pa.Table.from_pylist(found, _SUMS)])

    def add(part: pa.Table) -> pa.Table:
        own = part.filter(pc.is_valid(part["uid"])).sort_by("uid")
        n_known, base, value = (own[c].to_numpy().copy() for c in ("n_known", "base_score", "score"))
        for row in part.filter(pc.is_null(part["uid"])).select(["part", "owners", "sums"]).to_pylist():
            at = np.searchsorted(own["uid"].to_numpy(), np.frombuffer(row["owners"], np.int32) + np.int64(row["part"]))
            values, bases, known = np.frombuffer(row["sums"], np.float64).reshape(3, -1)
            n_known[at] += known.astype(np.int64)
            base[at] += bases
            value[at] += values
        return pa.table({
            "doc_id": own["doc_id"], "held_out": own["held_out"], "n_tokens": own["n_tokens"], "n_known": n_known,
            "train_tokens": np.full(len(own), total, np.int64), "base_score": base, "score": value,
        })

    sums = "part long, uid long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, owners binary"
    scored = docs.withColumn("uid", F.monotonically_increasing_id()).mapInArrow(score, f"bucket int, keys binary, {sums}")
    by_bucket = values.drop("n").withColumn("bucket", bucket_of("k", buckets)).groupBy("bucket")
    looked_up = scored.groupBy("bucket").cogroup(by_bucket).applyInArrow(look_up, f"{sums}, sums binary")
    return looked_up.groupBy("part").applyInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


_SUMS = pa.schema({
    "part": pa.int64(), "uid": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
    "base_score": pa.float64(), "score": pa.float64(), "owners": pa.binary(), "sums": pa.binary(),
})
_SCORED = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), *list(_SUMS)[:-1]])


def _filled(rows: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """rows with all columns of the schema, null where there were none."""
    return pa.record_batch(
        [rows[f.name] if f.name in rows.schema.names else pa.nulls(rows.num_rows, f.type) for f in schema], schema
    )
