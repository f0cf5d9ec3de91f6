"""Exact quantiles by linear interpolation between order statistics.

The q-quantile of n values is v[lo] + (pos - lo) * (v[hi] - v[lo]) with
pos = (n - 1) * q, lo = floor(pos), hi = ceil(pos) and v sorted from 0.
Values are first reduced to a histogram of (value, count) per group with
map-side partial aggregation, so repeated values (basket sizes, codes,
counts) cost one row each; order statistics are read off the cumulative
counts of that histogram, one value range at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_BUCKETS = 256


def histogram(df: DataFrame, value: str, group: list[str] | None = None) -> DataFrame:
    """(group..., value, count) over non-NULL values."""
    group = group or []
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_count")))


def quantiles_from_histogram(hist: DataFrame, value: str, qs: dict[str, float],
                             group: list[str] | None = None,
                             n_buckets: int = N_BUCKETS) -> DataFrame:
    """One row per group with a column per named quantile (NULL without values).

    ``hist`` holds (group..., value, _count) with one row per distinct value.
    An id column has as many distinct values as rows, so the order
    statistics are not read off one window over a group's whole histogram:

    1. approximate quantiles of each group's distinct values give up to
       ``n_buckets - 1`` cut points (a table of groups x cut points);
    2. every distinct value falls into the range between two cut points, and
       exact counts per (group, range) give each range's offset;
    3. only the ranges holding a wanted order statistic (two per quantile)
       are windowed, each about 1/``n_buckets`` of the group's values.

    The cut points only decide the ranges; the result is exact. They are
    broadcast: ``n_buckets`` numbers for each group, and groups are the few
    rows of a report, such as columns or hours.
    """
    group = list(group or [])
    # one struct key stands for the group columns: a struct is never NULL, so
    # a group whose values are NULL still matches itself in the joins below
    keys = ["_g"]
    hist = hist.withColumn("_g", F.struct(*group) if group else F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    key = F.col(value).cast("double")
    cuts = hist.groupBy(*keys).agg(
        F.percentile_approx(key, probs, 10 * n_buckets).alias("_cuts"))
    ranged = (hist.join(F.broadcast(cuts), keys)
              .withColumn("_range", F.size(F.filter("_cuts", lambda c: c < key)))
              .drop("_cuts"))
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("_count").alias("_in_range"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("_before", F.coalesce(F.sum("_in_range").over(earlier),
                                                 F.lit(0).cast("long")))
               .withColumn("_n", F.sum("_in_range").over(Window.partitionBy(*keys))))

    def position(q: float):
        return (F.col("_n") - 1).cast("double") * F.lit(float(q))

    holds = F.lit(False)
    for q in qs.values():
        for rank in (F.floor(position(q)), F.ceil(position(q))):
            holds = holds | ((F.col("_before") <= rank)
                             & (rank < F.col("_before") + F.col("_in_range")))
    wanted = offsets.filter(holds).select(*keys, "_range", "_before", "_n")
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    cum = (ranged.join(F.broadcast(wanted), [*keys, "_range"])
           .withColumn("_cum", F.col("_before") + F.sum("_count").over(inside)))
    aggs = []
    for name, q in qs.items():
        pos = position(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_frac")]
    picked = cum.groupBy(*keys).agg(*aggs)
    if not group:
        # one row even without values, as an aggregate over nothing gives
        picked = (hist.sparkSession.range(1).select(F.lit(0).alias("_g"))
                  .join(picked, "_g", "left"))
    out = [F.col(f"_g.{g}").alias(g) for g in group]
    for name in qs:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        out.append((lo_v + F.col(f"_{name}_frac") * (hi_v - lo_v)).alias(name))
    return picked.select(*out)
