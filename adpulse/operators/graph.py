"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialise


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """(a, b) pairs with the least b of their a; combined before the shuffle, and hot nodes are split in the join."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The least node of the component of every node that has an edge: ``node, component``.

    Each round moves the edges of every node to its least neighbour, first those
    to greater nodes, then those to smaller ones. Both steps keep the components,
    and the edges form stars around the least nodes after a number of rounds that
    grows with the logarithm of the number of nodes, long chains included. Each round's edges
    are written once. Edges with a null end and loops link nothing.
    """
    a, b = F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    current = materialise(
        edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).select(a, b).distinct(),
        "components")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to_greater = (
            _least_neighbour(both).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        to_smaller = (
            _least_neighbour(to_greater).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("b"))))
                                                .alias("e"), "least")
            .select(F.col("e.a").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        )
        current = materialise(to_smaller, "components")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the least ``right`` id (by code points) of its component.

    ``edges`` holds (left, right) pairs; equal ids on the two sides are different
    nodes. Returns (left labels, right labels) with columns (node_id, component).
    """
    # "0" sorts the right side's nodes before all of the left side's, so the least node of a component is one of them.
    sides = edges.select(F.concat(F.lit("1"), left).alias("l"), F.concat(F.lit("0"), right).alias("r"))
    labels = materialise(connected_components(sides, "l", "r"), "bipartite-components")

    def side(mark: str) -> DataFrame:
        return labels.where(F.col("node").startswith(mark)).select(
            F.expr("substring(node, 2)").alias("node_id"), F.expr("substring(component, 2)").alias("component"))

    return side("1"), side("0")
