"""trolley: market-basket and repeat-purchase analytics on Spark.

The package turns an online grocer's order export (orders, order lines and a
product catalog) plus a basket text file into demand reports, repurchase
features, logistic reorder models and association rules. Every job is a
DataFrame plan: Catalyst prunes, pushes down and picks join strategies, and
the heavy lifting (joins, aggregates, windows, FP-Growth, GLM fitting) runs on
the executors.

Layout:

* ``trolley.sources``   reading, cleaning, snapshotting and exporting tables
* ``trolley.functions`` column expressions (weekday names, scores, hashing,
  basket text quoting)
* ``trolley.operators`` reusable relational building blocks (top-n with ties,
  exact hash sampling, skew-safe running sums, exact quantiles, logistic fits)
* ``trolley.plans``     the analyses: demand reports, features, models, rules
* ``trolley.streaming`` incremental versions of the counts and keyed tables
"""

__all__ = ["session"]
