"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.llm.storage import stored
from trackloss.operators.joins import shuffled


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``: long), where ``component`` is
    the smallest node that can be reached.

    In each round every node names its lowest-ranked neighbour or itself, and the nodes that named
    the same one merge into it.  Ranks are the ids at first, which settles stars around their
    smallest node at once, and then fresh pseudo-random orders, which shorten long chains by a
    constant factor a round.  A null end or a link of a node to itself connects nothing, but the
    node is listed."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    links = stored(links.where("a is not null and b is not null and a <> b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        rank = (lambda c: c) if not steps else (lambda c, k=len(steps): F.xxhash64(c, F.lit(k)))
        both = links.union(links.select("b", "a"))
        named = both.groupBy("a").agg(F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("id"))).alias("other"))
        own = F.struct(rank(F.col("a")).alias("rank"), F.col("a").alias("id"))
        step = stored(named.select(F.col("a").alias("node"), F.least(own, F.col("other"))["id"].alias("root")), "merges")
        steps.append(step)
        left = shuffled(step.select(F.col("node").alias("a"), F.col("root").alias("x")))
        right = shuffled(step.select(F.col("node").alias("b"), F.col("root").alias("y")))
        links = stored(links.join(left, "a").select("b", "x").join(right, "b")
                       .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not steps:
        return ends.select("node", F.col("node").alias("component"))
    roots = ends.select("node", F.col("node").alias("root"))
    for step in steps:
        later = shuffled(step.select(F.col("node").alias("root"), F.col("root").alias("next")))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    roots = stored(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(shuffled(stored(smallest, "components")), "root").select("node", "component")
