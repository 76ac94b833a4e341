"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.operators.joins import lookup_join
from cardwatch.operators.reuse import computed_once

#: Groups that the links of one node are dealt over; adaptive execution splits those that are still too large.
SPREAD = 2


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each node of ``links``.

    Returns ``node``, ``component`` for every node that is linked to another one;
    links with a null end, and of a node to itself, don't count. Each pass hangs all
    neighbours of a node on the smallest of them, first the larger neighbours, then
    the smaller ones; the passes end when every component is a star around its
    smallest node, after about log(size) passes.

    Links are stored between passes. Where very many links share a node, its smallest
    neighbour is found before the shuffle, and the links are spread over several tasks
    when they are hung on it.
    """
    tree = computed_once(links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"),
                                      (F.col(a) != F.col(b)).alias("apart"))
                         .where("apart").select("child", "parent").distinct())
    before = None
    while True:
        size = tree.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(20,0)"))).first()
        if size == before or not size[0]:
            break
        before = size
        tree = computed_once(_hang_smaller(_hang_larger(tree)))
    nodes = tree.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = tree.select("parent").distinct().select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return nodes.unionByName(roots)


def _hang_larger(tree: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    smaller = tree.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("least"))
    # a node without a smaller neighbour is the smallest itself, and its links stay
    moved = lookup_join(tree, smaller, "parent", "node", row_id="child", parts=SPREAD)
    return moved.select("child", F.coalesce("least", "parent").alias("parent")).distinct()


def _hang_smaller(tree: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = tree.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("least"))
    moved = (lookup_join(tree, least, "child", "node", row_id="parent", how="inner", parts=SPREAD)
             .select(F.col("parent").alias("child"), F.col("least").alias("parent")))
    return (moved.unionByName(least.select(F.col("node").alias("child"), F.col("least").alias("parent")))
            .where("child <> parent").distinct())
