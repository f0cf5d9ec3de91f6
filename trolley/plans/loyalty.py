"""Loyalty over the prior history: how users shop, and which products they rebuy.

* ``user_order_profile``: one row per labelled user (a user with a train
  order) describing their prior history: orders placed, lines bought, mean
  basket size, mean days between orders and the share of lines that were
  reorders. This is the user-level view that joins a user's orders with
  their baskets.
* ``order_gap_distribution``: prior orders per number of days since the
  user's previous order (first orders, which have no gap, as their own
  row), with each value's share of all prior orders: the weekly and
  monthly rhythm of repurchase (30 means 30 or more).
* ``department_reorder_rate``: per department, prior lines, reordered lines
  and the reorder rate: which departments customers come back for.
* ``product_reorder_rate``: one row per product bought in a prior order,
  with its lines, distinct buyers, reordered lines and reorder rate, ranked
  by that rate with ties sharing a rank, so products can be ranked by
  loyalty rather than by volume.

Plan notes: every measure is a grouped aggregate with map-side partial
aggregation, so a user or product holding a large share of the lines (the
hot product is about a tenth of all lines) is pre-aggregated in every task
before its shuffle. Lines meet their orders on ``order_id``, which no single
value dominates. The distinct buyer count groups by (product, user) first and
then by product. The rank avoids a window over the whole table (see
``competition_rank``); its input, one row per product, is written to the
shared folder first because the rank reads it three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.operators.ranking import competition_rank
from trolley.plans.cleaning_sql import CLEAN_CTES
from trolley.plans.prep import labelled_prior_orders
from trolley.sources.shop import Shop, load_shop
from trolley.sources.tables import materialize


def user_order_profile_of(shop: Shop) -> DataFrame:
    """Per labelled user: prior orders, prior lines and the derived means.

    ``mean_basket_size`` is prior lines over prior orders (an order without
    lines counts as an empty basket); ``mean_days_between`` averages the
    known gaps of the prior orders (the first order has none);
    ``reorder_share`` is the share of prior lines with a known reorder flag
    that are reorders. Users without prior orders keep 0 counts and NULL
    means.
    """
    users = shop.orders_in("train").select("user_id").distinct()
    orders = labelled_prior_orders(shop).select("order_id", "user_id", "days_since_prior_order")
    per_order_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_prior_orders"),
        F.avg("days_since_prior_order").alias("mean_days_between"))
    lines = shop.prior_lines.select("order_id", "reordered").join(
        orders.select("order_id", "user_id"), "order_id")
    per_line_user = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_prior_lines"),
        F.count_if(F.col("reordered") == 1).alias("_n_reordered"),
        F.count("reordered").alias("_n_flagged"))
    zero = F.lit(0).cast("long")
    n_orders = F.coalesce("n_prior_orders", zero)
    n_lines = F.coalesce("n_prior_lines", zero)
    return (users.join(per_order_user, "user_id", "left").join(per_line_user, "user_id", "left")
            .select("user_id", n_orders.alias("n_prior_orders"), n_lines.alias("n_prior_lines"),
                    F.when(n_orders > 0, n_lines / n_orders).alias("mean_basket_size"),
                    "mean_days_between",
                    F.when(F.col("_n_flagged") > 0,
                           F.col("_n_reordered") / F.col("_n_flagged")).alias("reorder_share")))


def user_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-history profile of every labelled user."""
    return user_order_profile_of(load_shop(spark, data_dir))


def order_gap_distribution_of(shop: Shop) -> DataFrame:
    """Prior orders per ``days_since_prior_order`` value (NULL: first orders)
    and their percentage of all prior orders.

    One grouped count with map-side partial aggregation; the total is a
    scalar subquery over the grouped counts, so no window spans the table.
    """
    orders = shop.orders_in("prior").select("days_since_prior_order")
    counts = orders.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("n_orders"))
    # the total sums the small grouped table, whose shuffle the subquery shares
    total = counts.agg(F.sum("n_orders").alias("_n")).scalar()
    return counts.select("days_since_prior_order", "n_orders",
                         (F.lit(100.0) * F.col("n_orders") / total).alias("pct_orders"))


def order_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days customers wait between orders, over all prior orders."""
    return order_gap_distribution_of(load_shop(spark, data_dir))


def department_reorder_rate_of(shop: Shop) -> DataFrame:
    """Per department: lines of prior orders, reordered lines (flag 1) and
    their share. Lines of unknown products, or products without a known
    department, fall under a NULL department; no line is lost."""
    prior = shop.orders_in("prior").select("order_id")
    lines = shop.prior_lines.select("order_id", "product_id", "reordered").join(
        prior, "order_id", "left_semi")
    departments = shop.departments.select("department_id", "department")
    named = (lines.join(shop.products.select("product_id", "department_id"), "product_id", "left")
             .join(departments, "department_id", "left"))
    return (named.groupBy("department")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("reordered") == 1).alias("n_reordered"))
            .withColumn("reorder_rate", F.col("n_reordered") / F.col("n_lines")))


def department_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each department's prior lines that are reorders."""
    return department_reorder_rate_of(load_shop(spark, data_dir))


def product_reorder_rate_of(shop: Shop) -> DataFrame:
    """Per product bought in a prior order: lines, distinct buyers, reordered
    lines (flag 1), the reorder rate over all its lines, and its rank by that
    rate (1 is the highest; ties share the lowest rank)."""
    prior = shop.orders_in("prior").select("order_id", "user_id")
    lines = shop.prior_lines.select("order_id", "product_id", "reordered").join(prior, "order_id")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("user_id").alias("n_buyers"),
        F.count_if(F.col("reordered") == 1).alias("n_reordered"))
    rated = per_product.withColumn("reorder_rate", F.col("n_reordered") / F.col("n_lines"))
    named = rated.join(shop.products.select("product_id", "product_name"), "product_id", "left")
    # the rank reads its input three times (cut points, histogram, join back):
    # one row per product is written to the shared folder once instead of
    # re-aggregating the lines for each read
    named = materialize(named, "product_reorder_rates")
    return competition_rank(named, "reorder_rate", "rank").select(
        "product_id", "product_name", "n_lines", "n_buyers", "n_reordered", "reorder_rate",
        F.col("rank").cast("long").alias("rank"))


def product_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the prior orders ranked by the share of their lines that are reorders."""
    return product_reorder_rate_of(load_shop(spark, data_dir))


def user_habit_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user comes to order more or less often, and in bigger or smaller baskets.

    Over a user's prior and target orders, ``gap_trend`` is the least-squares
    slope of the days between orders and ``size_trend`` that of the basket size,
    per order. First orders have no gap and orders without lines no size; they
    are left out. With fewer than two orders to compare a slope is NULL.
    """
    shop = load_shop(spark, data_dir)
    size = lambda lines, eval_set: lines.groupBy("order_id").agg(F.count_distinct("product_id").alias("size")).withColumn(
        "eval_set", F.lit(eval_set))
    sizes = size(shop.prior_lines, "prior").unionByName(size(shop.train_lines, "train"))
    orders = (shop.orders.filter(F.col("eval_set").isin("prior", "train"))
              .join(sizes, ["order_id", "eval_set"], "left"))
    trends = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.regr_slope("days_since_prior_order", "order_number").alias("gap_trend"),
        F.regr_slope("size", "order_number").alias("size_trend"))
    # a slope that is only rounding noise counts as none
    flat = lambda c: F.when(F.abs(c) < 1e-9, 0.0).otherwise(F.col(c)).alias(c)
    return trends.select("user_id", "n_orders", flat("gap_trend"), flat("size_trend"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------

USER_ORDER_PROFILE_SQL = f"""
WITH {CLEAN_CTES},
labelled AS (SELECT DISTINCT user_id FROM train_orders),
po AS (SELECT o.order_id, o.user_id, o.days_since_prior_order FROM orders_c o
       WHERE o.eval_set = 'prior' AND o.user_id IN (SELECT user_id FROM labelled)),
ou AS (SELECT user_id, count(*) AS n_orders, avg(days_since_prior_order) AS mean_gap
       FROM po GROUP BY user_id),
lu AS (SELECT po.user_id, count(*) AS n_lines,
              count(*) FILTER (WHERE l.reordered = 1) AS n_re, count(l.reordered) AS n_flag
       FROM prior_lines l JOIN po ON l.order_id = po.order_id GROUP BY po.user_id)
SELECT u.user_id, coalesce(ou.n_orders, 0) AS n_prior_orders,
       coalesce(lu.n_lines, 0) AS n_prior_lines,
       CASE WHEN coalesce(ou.n_orders, 0) > 0
            THEN coalesce(lu.n_lines, 0) / ou.n_orders END AS mean_basket_size,
       ou.mean_gap AS mean_days_between,
       CASE WHEN lu.n_flag > 0 THEN lu.n_re / lu.n_flag END AS reorder_share
FROM labelled u LEFT JOIN ou ON u.user_id = ou.user_id LEFT JOIN lu ON u.user_id = lu.user_id
"""

PRODUCT_REORDER_RATE_SQL = f"""
WITH {CLEAN_CTES},
pl AS (SELECT l.product_id, l.reordered, o.user_id FROM prior_lines l
       JOIN orders_c o ON l.order_id = o.order_id WHERE o.eval_set = 'prior'),
g AS (SELECT product_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_buyers,
             count(*) FILTER (WHERE reordered = 1) AS n_reordered FROM pl GROUP BY product_id)
SELECT g.product_id, p.product_name, g.n_lines, g.n_buyers, g.n_reordered,
       g.n_reordered / g.n_lines AS reorder_rate,
       rank() OVER (ORDER BY g.n_reordered / g.n_lines DESC) AS rank
FROM g LEFT JOIN products p ON g.product_id = p.product_id
"""

ORDER_GAP_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTES},
po AS (SELECT days_since_prior_order FROM orders_c WHERE eval_set = 'prior')
SELECT days_since_prior_order, count(*) AS n_orders,
       100.0 * count(*) / (SELECT count(*) FROM po) AS pct_orders
FROM po GROUP BY days_since_prior_order
"""

DEPARTMENT_REORDER_RATE_SQL = f"""
WITH {CLEAN_CTES},
pl AS (SELECT l.product_id, l.reordered FROM prior_lines l
       WHERE l.order_id IN (SELECT order_id FROM orders_c WHERE eval_set = 'prior'))
SELECT d.department, count(*) AS n_lines, count(*) FILTER (WHERE pl.reordered = 1) AS n_reordered,
       count(*) FILTER (WHERE pl.reordered = 1) / count(*) AS reorder_rate
FROM pl LEFT JOIN products p ON pl.product_id = p.product_id
     LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department
"""

USER_HABIT_TRENDS_SQL = f"""
WITH {CLEAN_CTES},
sizes AS (SELECT order_id, 'prior' AS eval_set, count(DISTINCT product_id) AS size FROM prior_lines GROUP BY order_id
          UNION ALL
          SELECT order_id, 'train', count(DISTINCT product_id) FROM train_lines GROUP BY order_id),
o AS (SELECT c.user_id, c.order_number, c.days_since_prior_order AS gap, s.size
      FROM orders_c c LEFT JOIN sizes s ON c.order_id = s.order_id AND c.eval_set = s.eval_set
      WHERE c.eval_set IN ('prior', 'train')),
t AS (SELECT user_id, count(*) AS n_orders,
             CASE WHEN count(DISTINCT order_number) FILTER (WHERE gap IS NOT NULL) > 1
                  THEN regr_slope(gap, order_number) END AS gap_trend,
             CASE WHEN count(DISTINCT order_number) FILTER (WHERE size IS NOT NULL) > 1
                  THEN regr_slope(size, order_number) END AS size_trend
      FROM o GROUP BY user_id)
SELECT user_id, n_orders, CASE WHEN abs(gap_trend) < 1e-9 THEN 0 ELSE gap_trend END AS gap_trend,
       CASE WHEN abs(size_trend) < 1e-9 THEN 0 ELSE size_trend END AS size_trend
FROM t
"""
