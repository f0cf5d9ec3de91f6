"""Running sums and previous values along an ordered key, split into blocks.

A plain window partitioned by user runs each user's whole history in one
task. That is fine for typical users but one very large key (a wholesale
account, a bot, a replayed feed) would pull a third of all rows into a
single task. These scans cut every key into blocks of ``block_size``
consecutive order positions, work inside each (key, block) window, and
stitch blocks together through a small table of per-block summaries.
Ordinary keys fit in one block and pay only a cheap aggregate; a huge key is
spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 64


def _block(order: str, block_size: int):
    return F.floor(F.col(order) / F.lit(block_size)).cast("long")


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                block_size: int = BLOCK_SIZE, distinct: bool = False, only: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` whose
    ``order`` is at most this row's (ties included, as a RANGE frame). Like
    SQL's windowed sum, NULL values are skipped and the result is NULL until
    the first non-NULL value.

    With ``distinct`` repeated rows count once, and with ``only`` just the keys
    listed there are returned. Both happen where the rows lie by block anyway,
    so neither costs a shuffle of all rows.
    """
    zero = F.lit(0).cast(df.schema[value].dataType)
    blocked = df.withColumn("_block", _block(order, block_size))
    if distinct:
        # rows without a key are lost below anyway; without them both uses read one shuffle
        blocked = blocked.dropna(subset=[*keys, "_block"]).repartition(*keys, "_block").distinct()
    inner = Window.partitionBy(*keys, "_block").orderBy(order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (blocked.withColumn("_within", F.sum(value).over(inner))
              .withColumn("_within_n", F.count(value).over(inner)))
    totals = within.groupBy(*keys, "_block").agg(F.sum(value).alias("_block_total"),
                                                 F.count(value).alias("_block_n"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_block",
                            F.sum("_block_total").over(before).alias("_offset"),
                            F.sum("_block_n").over(before).alias("_offset_n"))
    if only is not None:
        offsets = offsets.join(only, keys, "left_semi")
    seen = F.coalesce(F.col("_offset_n"), F.lit(0)) + F.col("_within_n") > 0
    total = F.coalesce(F.col("_offset"), zero) + F.coalesce(F.col("_within"), zero)
    return (within.join(offsets, [*keys, "_block"])
            .withColumn(out, F.when(seen, total))
            .drop("_block", "_within", "_within_n", "_offset", "_offset_n"))


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                   block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out`` = ``value`` of the row before this one in ``order`` within
    the same ``keys`` (NULL on the first row), like ``lag``."""
    blocked = df.withColumn("_block", _block(order, block_size))
    inner = Window.partitionBy(*keys, "_block").orderBy(order)
    within = (blocked.withColumn("_lag", F.lag(value).over(inner))
              .withColumn("_first", F.row_number().over(inner) == 1))
    lasts = within.groupBy(*keys, "_block").agg(F.max_by(value, order).alias("_last"))
    blocks = Window.partitionBy(*keys).orderBy("_block")
    carried = lasts.select(*keys, "_block", F.lag("_last").over(blocks).alias("_carry"))
    return (within.join(carried, [*keys, "_block"])
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_block", "_lag", "_first", "_carry"))
