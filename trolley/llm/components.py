"""Connected components of a graph whose edges are a DataFrame.

A distributed union-find: every round hooks each node and its neighbours to
the smallest neighbour (first the larger neighbours, then the smaller ones),
which at least halves long chains, until every node points straight at the
smallest node of its component. Rounds pass edges only, at most as many as
there were at the start; each round is written to shared storage so that a
lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolley.sources.tables import materialize


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.filter("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _hook_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (two long columns) that isn't the smallest of its component.

    Returns ``node`` and ``component``, the smallest node it can reach. Nodes
    that are missing from the result are the smallest of theirs. Loops,
    repeated edges and NULL ends are ignored.
    """
    left, right = (F.col(c) for c in edges.columns)
    pairs = (edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .filter(left.isNotNull() & right.isNotNull() & (F.col("a") > F.col("b"))).distinct())
    current, before = materialize(pairs, "component_edges"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = materialize(_hook_smaller(_hook_larger(current)), "component_edges")
