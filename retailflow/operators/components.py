"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (bigint ``a``, ``b``).

    Every round points all neighbours of a node at the smallest of them, first those above the node and then
    those below it, until only stars remain; that takes about the logarithm of the longest path.  Links meet
    per node only in minima, and are staged each round so that plans and lost executors stay cheap.
    """
    links = checkpoint(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(links):
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        links = _point_down(both, F.col("b") > F.col("a"))
        links = checkpoint(_point_down(links, F.lit(True)))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has either one link down or only links up (``a`` lies above ``b``, and no link repeats)."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))
    down = links.select(F.inline(ends)).groupBy("node").agg(F.sum("down").alias("links"), F.min("down").alias("least"))
    return down.filter("links > 1 or (links = 1 and least = 0)").isEmpty()


def _point_down(links: DataFrame, moved) -> DataFrame:
    """Link each node's ``moved`` neighbours to the smallest node among it and all its neighbours."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (
        links.join(lowest, "a")
        .select(F.explode(F.array(F.struct(F.when(moved, F.col("b")).alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("l"))
        .select("l.*")
        .filter("a <> b")
        .distinct()
    )
