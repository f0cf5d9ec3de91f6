"""Exact counts of how many baskets hold both of two items.

A basket of k items has k * (k - 1) / 2 pairs, so one enormous basket (a
wholesale order, a replayed feed) has more than all others together. Baskets
are cut into blocks of up to ``BLOCK_ITEMS`` items. Most have one block, which
gives its pairs right away; the blocks of larger ones are joined two by two, so
their pairs come from as many tasks as there are pairs of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 128


def basket_blocks(lines: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Blocks of the distinct items of each basket: the basket, ``n_blocks``, ``block`` (from 0) and ``items`` in order.

    ``lines`` may hold an item of a basket more than once. One aggregate drops
    the repeats and gathers the rest: a basket is at most a list of all items.
    """
    baskets = (lines.groupBy(basket).agg(F.sort_array(F.collect_set(item)).alias("items"))
               .withColumn("n_blocks", F.ceil(F.size("items") / block_items)))
    return (baskets.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
            .select(basket, "n_blocks", "block",
                    F.slice("items", (F.col("block") * block_items + 1).cast("int"), F.lit(block_items)).alias("items")))


def pair_counts(blocks: DataFrame, basket: str) -> DataFrame:
    """``first``, ``second`` (the larger item) and ``n_together``, the baskets that hold both."""
    inside = (blocks.select("items", F.posexplode("items").alias("at", "first"))
              .select("first", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("second")))
    left = (blocks.filter("block < n_blocks - 1")
            .select(basket, "items", F.explode(F.expr("sequence(block + 1, n_blocks - 1)")).alias("block")))
    right = blocks.filter("n_blocks > 1").select(basket, "block", F.col("items").alias("others"))
    across = (left.join(right, [basket, "block"]).select("others", F.explode("items").alias("a"))
              .select("a", F.explode("others").alias("b"))
              .select(F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second")))
    return inside.union(across).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n_together"))
