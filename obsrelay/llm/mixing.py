"""Mixes sources to target shares by entropy balancing.

Each source gets a target number of words.  Of all document rates that reach
the targets, the mix uses those nearest to "every document once" in relative
entropy, a document weighing size ** (1 - tilt).  They are exponentially tilted: exp(lambda * size ** tilt), with one
lambda a source, and never above the largest number of copies.  Newton steps on
the convex dual find all lambdas at once, from a distributed table of how often
each size occurs.  Rates then become whole copies whose words add up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsrelay.llm.rows import repeat_rows, row_key
from obsrelay.llm.words import text_slices, word_positions
from obsrelay.session import materialize

_ROUNDED_TOGETHER = 1000


def word_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, row_key, size): words in each row's text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            _, offsets, starts, _ = word_positions(part.column("text"))
            sizes = np.diff(np.searchsorted(starts, offsets))
            yield pa.record_batch(
                {c: part.column(c) for c in ("doc_id", "source", "row_key")} | {"size": sizes.astype(np.int64)}
            )

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select("doc_id", "source", row_key().alias("row_key"), text).mapInArrow(
        count, "doc_id long, source string, row_key long, size long"
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, target): all words shared by weight, no source above ``most`` times its own.

    Weights repeat over the sources in code-point order, null last.  What a
    full source cannot take goes to the others by weight.  With sources in
    order of how soon they are full, that is one running sum.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(w) for w in weights)), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most
    by_need = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("is_full", full <= F.col("level") * F.col("weight"))
        # The first source that is not full sets the level for all the others.
        .withColumn("level", F.min(F.when(~F.col("is_full"), F.struct(full / F.col("weight"), "level"))).over(everything)["level"])
        .select(
            "source", "source_size", "docs",
            F.when(F.col("is_full"), full.cast("double")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def solve_tilts(sizes: DataFrame, targets: DataFrame, tilt: float, most: int, tolerance: float = 1e-6) -> DataFrame:
    """(source, tilt) for every source: the lambda at which its expected words meet the target.

    Newton steps, kept between bounds that close in on the solution.
    """
    counted = materialize(
        sizes.where("size > 0").groupBy("source", "size").count()
        .select("source", F.col("size").cast("double").alias("size"), "count", F.pow("size", F.lit(tilt)).alias("x"))
    )
    state = materialize(targets.select(
        "source", "target", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(math.log(most)).alias("high")
    ))
    for _ in range(60):
        now = state.withColumnRenamed("source", "source_")
        rate = F.least(F.exp(F.col("tilt") * F.col("x")), F.lit(float(most)))
        words = F.col("count") * F.col("size") * rate
        found = counted.join(now, F.col("source").eqNullSafe(F.col("source_"))).groupBy("source").agg(
            *(F.first(c).alias(c) for c in ("target", "tilt", "low", "high")),
            F.sum(words).alias("words"),
            F.sum(F.when(rate < most, words * F.col("x")).otherwise(0.0)).alias("slope"),
        )
        off = F.col("words") - F.col("target")
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.when(F.col("slope") > 0, off / F.col("slope"))
        met = F.abs(off) <= tolerance * F.col("target")
        step = F.when(met, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = materialize(found.select(
            "source", "target", step.alias("tilt"), low.alias("low"), high.alias("high"), (~met & (high - low > 1e-12)).alias("open")
        ))
        if state.where("open").isEmpty():
            break
    return state.select("source", "tilt")


def mixing_rates(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, tilt: float = 0.25
) -> DataFrame:
    """How often the mix takes each row of docs (doc_id, text, source).

    Returns doc_id, row_key, size (words), source_size, target, rate, copies
    (0 to ``most``) and taken (copies * size).  tilt sets how much the length
    of a document matters: at 0 all documents of a source have one rate.
    Null texts have size 0; a text without words is taken once.  Null is a
    source of its own.  Equal inputs give equal mixes.
    """
    sizes = materialize(word_sizes(docs))
    targets = materialize(source_targets(sizes, weights, most))
    tilts = solve_tilts(sizes, targets, tilt, most)
    per_source = targets.join(
        tilts.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_")), "left"
    ).drop("source_").withColumnRenamed("source", "source_")
    rate = F.when(F.col("target") >= F.col("source_size") * most, float(most)).otherwise(
        F.least(F.exp(F.col("tilt") * F.pow("size", F.lit(tilt))), F.lit(float(most)))
    )
    parts = F.ceil(F.col("docs") / _ROUNDED_TOGETHER)
    rated = sizes.join(per_source, F.col("source").eqNullSafe(F.col("source_"))).select(
        "doc_id", "source", "row_key", "size", "source_size", "target",
        F.when(F.col("size") == 0, 1.0).otherwise(rate).alias("rate"), F.expr("pmod(row_key, 1000003)").alias("deal"), parts.alias("parts"),
    ).withColumn("part", F.col("deal") % F.col("parts")).drop("deal", "parts")
    return rated.groupBy("source", "part").applyInArrow(
        _whole_copies,
        "doc_id long, row_key long, size long, source_size long, target double, rate double, copies int, taken long",
    )


def _whole_copies(group: pa.Table) -> pa.Table:
    """Round rates up or down so that the words taken follow the words expected, the longest documents first."""
    group = group.sort_by([("size", "descending"), ("row_key", "ascending")])
    sizes, rates = group["size"].to_pylist(), group["rate"].to_pylist()
    copies, owed = [], 0.0
    for size, rate in zip(sizes, rates, strict=True):
        least = int(rate + 1e-9)
        owed += max(rate - least, 0.0) * size
        more = rate > least + 1e-9 and owed >= size / 2
        owed -= size * more
        copies.append(least + more)
    taken = np.array(copies, np.int64) * np.array(sizes, np.int64)
    return (
        group.select(["doc_id", "row_key", "size", "source_size", "target", "rate"])
        .append_column("copies", pa.array(copies, pa.int32()))
        .append_column("taken", pa.array(taken))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixed table: rows of docs left out, kept or repeated so that sources meet their targets."""
    return repeat_rows(docs, mixing_rates(docs, weights, most).select("row_key", "copies"))
