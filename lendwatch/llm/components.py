"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.session import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); root is the smallest node that links reach.

    Each step draws a new random rank for every node, points every node to the
    lowest-ranked one among itself and its neighbours, and replaces links by links
    between what their ends point to. Whatever the order of the nodes, about half
    of them remain, until no link is left. The steps' maps, applied in order,
    lead every node to one of its component, whose smallest node is the root.
    Minima aggregate before the shuffle, so a node with very many links costs no
    more than others; each step ends in a stored table. An empty table gives an
    empty result.
    """
    links = cut(links.select("a", "b").where("a <> b").distinct())
    maps = []
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))

        def ranked(node: str, step: int = len(maps)) -> Column:
            return F.struct(F.xxhash64(node, F.lit(step)).alias("rank"), F.col(node).alias("node"))

        lowest = ends.groupBy("a").agg(F.min(ranked("b")).alias("lowest"))
        points = cut(lowest.select(F.col("a").alias("node"), F.least("lowest", ranked("a"))["node"].alias("root")))
        maps.append(points)
        links = cut(
            links.join(points.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(points.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    ends = maps.pop()
    while maps:
        later = ends.select(F.col("node").alias("root"), F.col("root").alias("last"))
        ends = maps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    ends = cut(ends)
    return ends.join(ends.groupBy("root").agg(F.min("node").alias("smallest")), "root").select("node", F.col("smallest").alias("root"))
