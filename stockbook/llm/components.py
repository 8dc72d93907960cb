"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _to_least(links: DataFrame, up: bool) -> DataFrame:
    """Tie the neighbours of each node ``u`` to the least of them and ``u``: those above ``u``, or those below and ``u`` itself."""
    if up:
        links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = links.join(least, "u")
    if up:
        tied = tied.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        tied = tied.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return tied.filter("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node that a link ``a, b`` ties to a lower one; ``component`` is the least node reachable.

    Alternates the two steps until the links no longer change; every component
    is then a star around its least node. The number of passes grows with the
    logarithm of the longest path.
    """
    now = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), "links")
    mark = None
    while mark != (mark := now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()):
        now = stored(_to_least(_to_least(now, True), False), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
