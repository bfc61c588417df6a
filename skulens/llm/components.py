"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skulens.operators.common import drop_scratch, materialize


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among it and them:
    the larger neighbours only, or the smaller ones and the node itself."""
    if larger_only:
        near = edges.union(edges.select("b", "a")).toDF("node", "near")
    else:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = near.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    if larger_only:
        linked = near.filter("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        linked = near.join(least, "node").select(F.col("near").alias("a"), F.col("low").alias("b")).union(
            least.select("node", "low")
        )
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the two-column link table
    ``edges``; a component is named by its smallest node.

    Each round links the larger neighbours of every node, then the smaller
    ones, to the smallest node in reach, until every node links straight to the
    smallest of its component; the number of rounds grows with the logarithm of
    the number of nodes.  Rounds are tables in the shared checkpoint folder; each
    is deleted once the next is written.  No node's neighbours are gathered in one
    row: the smallest comes from an aggregate and goes back by a join.
    Self-links, repeated links and links with a null end add nothing.
    """
    edges = edges.toDF("a", "b").filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    before = None
    while True:
        edges, path = materialize(_towards_smallest(_towards_smallest(edges, True), False), "components")
        if before:
            drop_scratch(edges.sparkSession, before)
        before = path
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")).union(
            edges.select("b", F.lit(0), F.lit(1))
        )
        unsettled = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
        if unsettled.filter("links + linked > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
