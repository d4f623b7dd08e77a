"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.staging import saved

#: Links that a task takes at most before there are more tasks than cores.
LINKS_AT_ONCE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has integer columns ``a`` and ``b``. Every round points nodes at
    the smallest neighbour of their neighbours, so that chains shrink to stars
    in a few rounds. Rounds are written out; no task and not the driver ever
    holds all links. Links are small, so a round uses one task and file for each
    core, or more for many links, rather than one for each shuffle partition.
    Returns ``node`` and ``component``.
    """
    edges = saved(_smaller_second(links), "links")
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, edges.count() // LINKS_AT_ONCE)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.union(edges.groupBy("a").agg(F.min("b").alias("b")))
        wide = saved(_smaller_second(wide).coalesce(tasks), "links")
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(_smaller_second(narrow.union(least)).coalesce(tasks), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _smaller_second(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
