"""Exact inner-product search by reading sorted component lists from their ends.

Vectors lie in blocks.  A block sorts its vectors by each component; for a
query, the list of a component is read from its largest values if the query's
component is positive, from its smallest if it is negative.  What has been read
bounds every vector's score from below and above, without looking up the rest.
Reading stops when the vectors that can still reach a query's top are few; only
their scores are worked out.  Bounds for many queries come from one matrix
product per reading depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsrelay.session import materialize

_VECTORS = 2048
_QUERIES = 1024
_EXACT = 2.0**53


def vector_blocks(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(block, dims, ids, parts): vectors of whole numbers, up to ``size`` of one length in a row.

    A component x becomes floor(scale * x).  Vectors that are null or hold null
    or non-finite components are left out.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list] = {}
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_length.setdefault(len(vector), []).append((vec_id, vector))
            for dims, rows in sorted(by_length.items()):
                for at in range(0, len(rows), size):
                    ids, parts = zip(*rows[at : at + size], strict=True)
                    yield pa.record_batch({
                        "dims": pa.array([dims], pa.int32()),
                        "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                        "parts": pa.array([np.floor(np.array(parts, np.float64) * scale).tobytes()], pa.binary()),
                    })

    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole)
        .select("vec_id", vector.alias("embedding"))
        .mapInArrow(group, "dims int, ids binary, parts binary")
        .select(F.monotonically_increasing_id().alias("block"), "*")
    )


def block_top(ids: np.ndarray, c: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query's place, vec_id, score): the k best of the block for each query, and perhaps some more."""
    if c.size and np.abs(c).max() * np.abs(q).max() * c.shape[1] >= _EXACT:
        return _large_number_top(ids, c, query_ids, q, k)
    n = len(ids)
    ordered = np.sort(c, axis=0)
    low, high = ordered[0], ordered[-1]
    found, live, depth = [], np.arange(len(q)), max(1, n // 4)
    while len(live):
        plus, minus = np.maximum(q[live], 0), np.minimum(q[live], 0)
        top, bottom = ordered[max(0, n - depth)], ordered[min(n - 1, depth - 1)]
        upper = plus @ np.maximum(c, top).T + minus @ np.minimum(c, bottom).T
        lower = plus @ np.where(c >= top, c, low).T + minus @ np.where(c <= bottom, c, high).T
        own = query_ids[live][:, None] == ids
        lower[own], upper[own] = -np.inf, -np.inf
        least = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(live), -np.inf)
        can = (upper >= least[:, None]) & ~own
        done = (can.sum(axis=1) <= max(4 * k, n // 16)) | (depth >= n)
        rows, columns = np.nonzero(can & done[:, None])
        scores = np.empty(len(rows))
        for at in range(0, len(rows), 1 << 16):
            part = slice(at, at + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", q[live[rows[part]]], c[columns[part]])
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < k
        found += zip(live[rows[best]].tolist(), ids[columns[best]].tolist(), scores[best].astype(np.int64).tolist(), strict=True)
        live, depth = live[~done], 2 * depth
    return found


def _large_number_top(ids, c, query_ids, q, k) -> list[tuple[int, int, int]]:
    """The same in Python's whole numbers, for components too large for exact floats; scores end at 64 bits."""
    rows = [[int(x) for x in row] for row in c]
    found = []
    for at, (query_id, query) in enumerate(zip(query_ids.tolist(), q, strict=True)):
        query = [int(x) for x in query]
        scores = [
            (-min(max(sum(map(int.__mul__, query, row)), -(1 << 63)), (1 << 63) - 1), vec_id)
            for vec_id, row in zip(ids.tolist(), rows, strict=True) if vec_id != query_id
        ]
        found += [(at, vec_id, -score) for score, vec_id in sorted(scores)[:k]]
    return found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k best rows of vectors, all if there are fewer.

    Both tables have vec_id and embedding.  Scores are inner products of
    floor(scale * component); ties go to the smaller vec_id.  Rows with the
    query's own vec_id, null ids, vectors of another length, and vectors that
    are null or not finite take no part.  A query that is repeated is asked
    once; repeated vectors count one by one.
    """
    blocks = materialize(vector_blocks(vectors, _VECTORS, scale))
    asked = materialize(vector_blocks(queries.select("vec_id", "embedding").distinct(), _QUERIES, scale))
    pairs = blocks.select("block", "dims").join(
        asked.select(F.col("block").alias("asked"), "dims"), "dims"
    ).drop("dims")
    # Every query meets every block: a small list of block numbers leads, and vectors travel in whole blocks.
    work = pairs.join(blocks, "block").join(
        asked.select(F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts")), "asked"
    ).select("asked", "dims", "ids", "parts", "query_ids", "query_parts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, dims, *data = (batch.column(i)[row].as_py() for i in range(6))
                ids, query_ids = np.frombuffer(data[0], np.int64), np.frombuffer(data[2], np.int64)
                c = np.frombuffer(data[1]).reshape(len(ids), dims)
                q = np.frombuffer(data[3]).reshape(len(query_ids), dims)
                best = block_top(ids, c, query_ids, q, k)
                if best:
                    place, vec_id, score = (np.array(x, np.int64) for x in zip(*best, strict=True))
                    yield pa.record_batch({
                        "asked": np.full(len(place), block), "place": place, "query_id": query_ids[place], "vec_id": vec_id, "score": score,
                    })

    order = Window.partitionBy("asked", "place").orderBy(F.desc("score"), "vec_id")
    return (
        work.repartition("asked", F.xxhash64("ids"))
        .mapInArrow(search, "asked long, place long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
