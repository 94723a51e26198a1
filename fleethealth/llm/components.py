"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``); the component is its
    smallest node. Nodes without links are absent; an empty table gives an empty result.

    Large-star and small-star steps alternate: each links a node's neighbours to the smallest
    of them, first the larger ones, then the smaller ones. Both need only a minimum per node
    and a join. The minima are written first: Spark splits the links of one node over tasks only if
    nothing else is left to do on either side of the join. The links shrink to
    stars in about log(n) rounds; every round is written to the shared folder. Joins are sorted, as
    links written compactly can look small enough to broadcast and then fill the driver's memory.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _relink(both, both.where("v > u"))
        small = _relink(large, large, keep_node=True)
        edges = materialize(small, "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _relink(around: DataFrame, moved: DataFrame, keep_node: bool = False) -> DataFrame:
    """Link the ``v`` of each row in ``moved`` to the smallest node next to its ``u``."""
    least = materialize(around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "smallest-neighbours")
    out = moved.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_node:
        out = out.union(least.select("u", F.col("m").alias("v")))
    return out.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
