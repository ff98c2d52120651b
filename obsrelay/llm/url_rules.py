"""Judges URLs by allow and block rules on hosts and paths.

A host's labels are put in reverse order ("com.example.www."), so a rule's host
and all its subdomains are one interval of sorted keys, and the intervals are
nested or apart.  URLs and rules are merged in key order; a sweep keeps the
stack of rules whose interval is open and tests their paths, the most specific
first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.session import materialize


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, and paths that start with path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a full stop."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, ranges: int = 0, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of pages (page_id, url).

    rules has host, path and verdict.  Of the rules that fit, the one with the
    longest host and path wins; without one the verdict is the default.  Null
    and malformed urls have an empty host, which no rule fits.  Repeated rows
    are judged one by one; other columns are ignored.

    The sorted keys are cut into ranges of equal size, a frequent host into
    several.  A rule goes to every range that its interval touches.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    # The id's hash behind the key parts the pages of a frequent host and keeps them inside its interval.
    keyed = materialize(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "key", F.concat(host_key(F.col("host")), F.lit("\x00"), F.hex(F.xxhash64("page_id", "path")))
    ))
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.select("key").repartitionByRange(ranges, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("key"))
    bounds = np.array(sorted(row.key for row in cuts.collect())[1:], object)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch.column("key").to_pylist(), object)
            at = np.searchsorted(bounds, keys, side="right") if len(bounds) else np.zeros(len(keys))
            yield batch.append_column("range", pa.array(at.astype(np.int32)))

    events = "page_id long, host string, path string, key string"
    placed = keyed.mapInArrow(place, f"{events}, range int").withColumn("verdict", F.lit(None).cast("string"))
    lists = F.array(*(F.lit(b) for b in bounds)).cast("array<string>")
    opened = F.when(F.col("host") == "", F.lit("")).otherwise(host_key(F.col("host")))
    spread = rules.select("host", "path", "verdict", opened.alias("key")).withColumn("bounds", lists).select(
        F.lit(None).cast("long").alias("page_id"), "host", "path", "key",
        F.explode(F.sequence(
            F.size(F.filter("bounds", lambda b: b <= F.col("key"))),
            F.size(F.filter("bounds", lambda b: b <= F.concat("key", F.lit("\U0010ffff")))),
        )).alias("range"),
        "verdict",
    )
    return (
        placed.unionByName(spread)
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "key", F.col("verdict").isNull())
        .mapInArrow(lambda batches: _sweep(batches, default), "page_id long, host string, path string, rule string, verdict string")
    )


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Pages with their verdicts, from pages and rules in key order; a rule comes before the keys it covers."""
    now, open_rules = None, []
    for batch in batches:
        found = []
        for page, host, path, key, part, verdict in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
            if part != now:
                now, open_rules = part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if verdict is not None:
                if open_rules and open_rules[-1][0] == key:
                    open_rules[-1][1].append((host, path, verdict))
                else:
                    open_rules.append((key, [(host, path, verdict)]))
                continue
            fits = [r for _, rules in open_rules for r in rules if path.startswith(r[1])]
            best = max(fits, key=lambda r: (len(r[0]) + len(r[1]), len(r[0]), r), default=None)
            found.append((page, host, path, best[0] + best[1] if best else None, best[2] if best else default))
        if found:
            columns = list(zip(*found, strict=True))
            kinds = [pa.int64(), *[pa.string()] * 4]
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["page_id", "host", "path", "rule", "verdict"]
            )
