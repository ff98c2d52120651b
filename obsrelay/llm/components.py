"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); nodes of a component share one root.

    Every round hangs each node on its smallest neighbour and keeps only the
    links between different parents, so the links shrink geometrically when
    node values are well mixed.  Each round's tables are written to the shared
    folder, which cuts the lineage.  Nothing is gathered on the driver but
    whether links are left.
    """
    links = materialize(links.select("a", "b").where("a != b"))
    both = links.union(links.select("b", "a"))
    parents = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")))
    roots = parents.withColumnsRenamed({"a": "node", "up": "root"})
    while True:
        links = materialize(
            links.join(parents, "a")
            .select("b", F.col("up").alias("x"))
            .join(parents.withColumnRenamed("a", "b"), "b")
            .select(F.least("x", "up").alias("a"), F.greatest("x", "up").alias("b"))
            .where("a != b")
            .distinct()
        )
        if links.isEmpty():
            return roots
        both = links.union(links.select("b", "a"))
        parents = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")))
        roots = materialize(_moved(roots, parents))


def _moved(roots: DataFrame, parents: DataFrame) -> DataFrame:
    up = parents.withColumnRenamed("a", "root")
    return roots.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
