"""How text filters interact: what each one removes in every order they could run in.

Whether a filter removes much depends on the filters before it.  Every
document is reduced to a mask of the filters it fails, and the corpus to
counts per mask.  Each of these few cells is then folded along all orders of
the filters, so the audit costs one pass over the texts, however many orders
there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.session import materialize

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
_BIT = {name: 1 << at for at, name in enumerate(FILTERS)}
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself: all but E.

    A: fewer than 200 words; B: fewer than half of the words are distinct;
    C: more than 3 % capital letters; D: any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(fails, _BIT[name]).otherwise(0) for name, fails in failed.items()), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones per part and mask of failed filters.

    Filter E fails a text that a smaller doc_id has too.  The first holders of
    each text are found by aggregation alone, so a text that fills much of the
    table is reduced before it is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        text_failures(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    measured = materialize(measured)
    cell = ["part", "mask", "good", "toxic"]
    with_id = materialize(
        measured.where("doc_id is not null")
        .join(marks, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc_id", "digest", *cell)
        .agg(F.count("*").alias("n"))
    )
    holders = with_id.groupBy("doc_id", "digest").agg(F.collect_list(F.struct(*cell, "n")).alias("rows"))
    first = holders.groupBy("digest").agg(F.min_by("rows", "doc_id").alias("rows")).select(F.inline("rows"))
    # Rows count as copies, but for the first holders, which are moved to the mask without E.
    copy = (F.col("mask") + _BIT["E"]).alias("mask")
    rows = (
        with_id.select("part", copy, "good", "toxic", "n")
        .unionByName(first.select("part", copy, "good", "toxic", (-F.col("n")).alias("n")))
        .unionByName(first)
        .unionByName(
            measured.where("doc_id is null").select(
                "part", "mask", F.lit(False).alias("good"), F.lit(False).alias("toxic"), F.lit(1).cast("long").alias("n")
            )
        )
    )
    return rows.groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def _along_order(order: Column) -> Column:
    """What happens to a cell's documents at each step of one order of the filters."""
    n, mask = F.col("n"), F.col("mask")

    def count(condition: Column, of: Column = n) -> Column:
        return F.when(condition, of).otherwise(F.lit(0)).cast("long")

    def step(state: Column, bit: Column) -> Column:
        passed = mask.bitwiseAND(state["seen"]) == 0
        fails = mask.bitwiseAND(bit) != 0
        outcome = F.struct(
            bit.alias("bit"),
            count(passed & ~fails).alias("kept"),
            count(passed & fails).alias("removed"),
            count(~passed & fails).alias("redundant"),
            count(mask == bit).alias("unique_fails"),
            count(passed & fails, F.col("good")).alias("good_lost"),
            count(passed & fails, F.col("toxic")).alias("toxic_lost"),
        )
        return F.struct((state["seen"] + bit).alias("seen"), F.concat(state["steps"], F.array(outcome)).alias("steps"))

    nothing = "array<struct<bit:int," + ",".join(f"{name}:bigint" for name in _COUNTS) + ">>"
    start = F.struct(F.lit(0).alias("seen"), F.array().cast(nothing).alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part of the corpus, order of the filters and step: what the step's filter removes.

    ``docs`` has doc_id, text and lang, of which ``lang`` names the part;
    ``labels`` has doc_id, quality and toxic.  A null text counts as empty, a
    null lang as an empty one.  Rows without a doc_id are never copies and have
    no labels; rows that repeat a doc_id and its text are not copies of each
    other; a document with several labels has all of them.  Without documents
    there are no rows.

    ``shapley`` is what the filter removes, summed over all orders; divided by
    their number it is the filter's fair share of all removals.
    """
    orders = F.array(*(F.array(*(F.lit(_BIT[name]) for name in order)) for order in ORDERS))
    folded = mask_cells(docs, labels).select("part", F.flatten(F.transform(orders, _along_order)).alias("steps"))

    def add(left: Column, right: Column) -> Column:
        return F.struct(right["bit"].alias("bit"), *((left[name] + right[name]).alias(name) for name in _COUNTS))

    # A part has one array for each of its masks, 32 at most.
    arrays = F.collect_list("steps")
    merged = folded.groupBy("part").agg(arrays.alias("arrays")).select(
        "part",
        F.aggregate(
            F.slice("arrays", 2, 1 << len(FILTERS)), F.col("arrays")[0], lambda sums, more: F.zip_with(sums, more, add)
        ).alias("steps"),
    )

    def all_removed(bit: int) -> Column:
        return F.aggregate(
            "steps", F.lit(0).cast("long"), lambda total, s: total + F.when(s["bit"] == bit, s["removed"]).otherwise(0)
        )

    removals = F.create_map(*(column for bit in _BIT.values() for column in (F.lit(bit), all_removed(bit))))
    rows = merged.select("part", removals.alias("removals"), F.posexplode("steps").alias("at", "s"))
    length = len(FILTERS)
    return rows.select(
        "part",
        F.array(*map(F.lit, ORDERS))[F.floor(F.col("at") / length).cast("int")].alias("filter_order"),
        (F.col("at") % length + 1).cast("int").alias("step"),
        *(F.col("s")[name].alias(name) for name in _COUNTS),
        F.col("removals")[F.col("s")["bit"]].alias("shapley"),
    )
