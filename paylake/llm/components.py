"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.tables import keep


def chain_ends(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` until every node names the end of its chain.

    There must be no circles, as when parents are smaller than their nodes.
    Each step halves the distance that is left.
    """
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = keep(parents.join(up, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"),
            (F.col("above").isNotNull()).alias("moved")), "component-roots")
        moved = parents.where("moved").limit(1).count()
        parents = parents.select("node", "parent")
        if not moved:
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(a, b)`` links; the smallest node names it.

    In each round every node that has a smaller neighbour joins the smallest
    one, chains are followed to their ends, and the links are redrawn between
    those ends.  At least half of the linked nodes go away per round, so the
    rounds grow with the logarithm of the graph.  A node with very many links
    is no burden: minima are combined before the shuffle, and the joins read
    written tables, which Spark splits where a key is frequent.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "component-links")
    steps = []
    while not links.isEmpty():
        steps.append(chain_ends(keep(links.groupBy("a").agg(F.min("b").alias("parent"))
                                     .select(F.col("a").alias("node"), "parent"),
                                     "component-parents")))
        for end in ("a", "b"):
            links = links.join(steps[-1].withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("parent", end)).drop("parent")
        links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b").distinct(), "component-links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        moved = found.join(later, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"))
        found = keep(moved.unionByName(step.join(found.select("node"), "node", "left_anti")),
                     "components")
    ends = found.select(F.col("parent").alias("node"), "parent").distinct()
    return found.unionByName(ends).withColumnRenamed("parent", "component")
