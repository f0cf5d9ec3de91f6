"""Grouped shares and contingency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_group(counts: DataFrame, value: str, group: list[str], alias: str) -> DataFrame:
    """Add ``alias`` = 100 * value / (sum of ``value`` over rows with equal ``group``).

    Meant for aggregated input (one row per group and sub-key, e.g. weekday and
    hour), where each window partition is a handful of rows. NULL group keys
    form their own group.
    """
    total = F.sum(value).over(Window.partitionBy(*group))
    return counts.withColumn(alias, F.lit(100.0) * F.col(value) / total)


def cross_table(df: DataFrame, row: str, col: str, alias: str = "n") -> DataFrame:
    """Counts per (row, col) pair of observed non-NULL values, zero cells included.

    Rows with a NULL in either column are left out. Counts are reduced to one
    row per ``row`` level holding a map of its ``col`` counts; the zero cells
    come from expanding that map over the observed ``col`` levels (a scalar
    subquery), so the table is built without a join of the two level lists.
    """
    clean = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = clean.groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    levels = clean.agg(F.array_sort(F.collect_set(col)).alias("_levels")).scalar()
    per_row = counts.groupBy(row).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(col), F.col("_n")))).alias("_m"))
    expanded = per_row.select(row, "_m", F.explode(levels).alias(col))
    return expanded.select(
        row, col, F.coalesce(F.try_element_at("_m", F.col(col)), F.lit(0).cast("long")).alias(alias))
