"""Ordered scans per sensor that stay balanced when one sensor dominates.

Gaps, sessions, late arrivals and renames all compare each reading with the
previous one of the same sensor.  A window partitioned by sensor alone would
put a hot sensor, possibly a third of all rows, in one task.  Instead each
key's rows are cut into consecutive chunks along the ordering column:

1. the rows are range-partitioned on (key, order) into chunks of similar
   size, whatever the distribution, and written once with their chunk
   number, since later passes read them several times and must agree on
   the chunks;
2. within a chunk an ordinary window over (key, chunk) gives the previous
   row, running maxima and running counts;
3. a small summary per (key, chunk) – last row, maximum, count – carries
   those values across chunk borders with a window over the summaries,
   which hold at most one row per chunk.

The result equals one ordered pass per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsrelay.session import materialize

CHUNK = "_chunk"
# Chunks per shuffle partition: the rows are cut into this many ranges per
# task slot, so a key holding all rows still spreads over every slot.
CHUNKS_PER_PARTITION = 4


def _chunks(df: DataFrame, keys: list[str], order: list[str], n: int | None) -> DataFrame:
    """Cut the rows into consecutive chunks of similar size along (keys, order).

    A range partitioning on the keys and the ordering samples the data, so
    chunks stay balanced however the rows are distributed: a dominant key,
    even one reporting in bursts, is split into several consecutive chunks.
    The chunk of a row is its range partition; chunks and rows are written
    once as a table, so every later pass reads the same assignment.
    """
    spark = df.sparkSession
    parts = n or CHUNKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys, *order).withColumn(CHUNK, F.spark_partition_id())
    return materialize(ranged)


def previous_values(
    df: DataFrame, keys: list[str], order: list[str], columns: list[str], n: int | None = None
) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the same keys.

    Rows are ordered by ``order``, which must be unique within the keys.  The
    first row of every key gets nulls.
    """
    chunked = _chunks(df, keys, order, n)
    within = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    with_lag = chunked.select(
        "*",
        *[F.lag(c).over(within).alias(f"prev_{c}") for c in columns],
        (F.row_number().over(within) == 1).alias("_chunk_first"),
    )
    last_rows = chunked.groupBy(*keys, CHUNK).agg(
        F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_v_{c}") for c in columns])).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(CHUNK)
    carried = last_rows.select(
        *keys, CHUNK, F.lag("_last").over(across).alias("_carry")
    )
    joined = with_lag.join(carried, [*keys, CHUNK], "left")
    return joined.select(
        *[c for c in df.columns],
        *[
            F.when(F.col("_chunk_first"), F.col("_carry")[f"_v_{c}"]).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
            for c in columns
        ],
    )


def running_max_before(
    df: DataFrame, keys: list[str], order: list[str], column: str, n: int | None = None
) -> DataFrame:
    """Add ``max_before``: the largest ``column`` over earlier rows of the same keys."""
    chunked = _chunks(df, keys, order, n)
    within = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local_max", F.max(column).over(within))
    per_chunk = chunked.groupBy(*keys, CHUNK).agg(F.max(column).alias("_chunk_max"))
    across = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, CHUNK, F.max("_chunk_max").over(across).alias("_carry_max"))
    joined = local.join(carried, [*keys, CHUNK], "left")
    return joined.select(*df.columns, F.greatest("_local_max", "_carry_max").alias("max_before"))


def running_count(
    df: DataFrame, keys: list[str], order: list[str], flag: Column, name: str, n: int | None = None
) -> DataFrame:
    """Add ``name``: how many rows up to and including this one have ``flag`` set."""
    chunked = _chunks(df.withColumn("_flag", flag.cast("long")), keys, order, n)
    within = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_local", F.sum("_flag").over(within))
    per_chunk = chunked.groupBy(*keys, CHUNK).agg(F.sum("_flag").alias("_chunk_sum"))
    across = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, CHUNK, F.coalesce(F.sum("_chunk_sum").over(across), F.lit(0)).alias("_carry"))
    joined = local.join(carried, [*keys, CHUNK], "left")
    return joined.select(*df.columns, (F.col("_local") + F.col("_carry")).alias(name))
