"""Rows of a document table, told apart by content and copied by number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.session import materialize


def row_key() -> Column:
    """A 64-bit stand-in for a document's id and text, the same whenever and wherever it is computed."""
    return F.xxhash64("doc_id", "text")


def repeat_rows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """docs with each row as many times as copies (row_key, copies) says in sum, or not at all.

    Rows of the same id and text are one row here, of which the sum is made.
    """
    totals = materialize(copies.groupBy("row_key").agg(F.sum("copies").alias("copies")).where("copies > 0"))
    wanted = totals.withColumnsRenamed({"row_key": "row_key_", "copies": "copies_"})
    out = _each_once(docs).join(wanted, "row_key_")
    return out.withColumn("copy_", F.explode(F.sequence(F.lit(1), F.col("copies_").cast("int")))).select(
        *(F.col(f"`{c}`") for c in docs.columns)
    )


def drop_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """docs without the rows whose key is among gone (row_key); rows of the same id and text stay once.

    Texts are shuffled only if there are too many such keys to broadcast.
    """
    gone = materialize(gone.select(F.col("row_key").alias("row_key_")))
    return _each_once(docs).join(gone, "row_key_", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def _each_once(docs: DataFrame) -> DataFrame:
    """docs with row_key_, and one row of those that share it."""
    keyed = docs.withColumn("row_key_", row_key())
    twice = materialize(keyed.groupBy("row_key_").count().where("count > 1").select("row_key_"))
    if twice.isEmpty():
        return keyed
    repeated = keyed.join(twice, "row_key_", "left_semi").dropDuplicates(["row_key_"])
    return keyed.join(twice, "row_key_", "left_anti").unionByName(repeated)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, uses: str) -> DataFrame:
    """rows with the columns of lookup, which has every key once and how many rows use it.

    Keys that more than one row in 10,000 uses are fewer than 10,000; they are
    broadcast, so that no task gets all rows of one of them.  The others are
    shuffled.
    """
    total = lookup.agg(F.sum(uses)).first()[0] or 0
    often = F.col(uses) > max(total / 10_000, 1)
    frequent = F.broadcast(lookup.where(often))
    rest = rows.join(frequent.select(key), key, "left_anti").join(lookup.where(~often), key)
    return rows.join(frequent, key).unionByName(rest)
