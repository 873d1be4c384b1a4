"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stages


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang every larger neighbour of a node, then every smaller one,
    on the node's smallest neighbour. Two joins, linear in the edges."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (
        both.join(least, "u")
        .where("v > u AND v <> m")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    roots = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return small.unionByName(roots).distinct()


def components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Map each node of ``edges`` (a, b: long) to the smallest node of its
    component: columns node, component. Nodes without an edge to another node
    are left out. Works on edges as tables only, in a logarithmic number of
    rounds for usual graphs."""
    current = stages.keep(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        state = current.agg(
            F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if state == before or not state[0]:
            break
        before, old = state, current
        current = stages.keep(_stars(old))
        stages.drop(old)
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())
