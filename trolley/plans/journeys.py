"""How users move through the range: how long they wait to buy again, and what they come to buy after what."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.plans.cleaning_sql import CLEAN_CTES
from trolley.plans.features import baskets_of, busy_users_of, next_purchases_of, timeline_of
from trolley.sources.shop import load_shop
from trolley.sources.tables import materialize

MIN_SHARE = 0.10


def survival_curve(waits: DataFrame, key: str) -> DataFrame:
    """The share still waiting after each number of days, by the product-limit estimate.

    ``waits`` holds ``days``, ``n_ended`` and ``n_open`` per ``key``. An open wait
    counts among those waiting for as long as it lasted, and then drops out
    without having ended. Returns the rows at which waits ended.
    """
    by_days = Window.partitionBy(key).orderBy("days")
    longer = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counted = (waits.groupBy(key, "days").agg(F.sum("n_ended").alias("n_bought"), F.sum(F.col("n_ended") + F.col("n_open")).alias("n"))
               .withColumn("n_waiting", F.sum("n").over(longer)))
    left = F.product(1 - F.col("n_bought") / F.col("n_waiting")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counted.withColumn("share_waiting", left).filter("n_bought > 0")
            .select(key, "days", "n_waiting", "n_bought", "share_waiting"))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the share of purchases not yet repeated after so many days.

    A wait runs from each purchase to the same user's next one. The last purchase
    starts a wait that is still open at the user's last order. Waits are counted by
    length before anything is put in order, so a product in most baskets has no
    more rows than days.
    """
    shop = load_shop(spark, data_dir)
    timeline = materialize(timeline_of(shop, shop.raw_orders.filter("eval_set = 'prior'")), "order_days")
    last_day = timeline.groupBy("user_id").agg(F.max("day").alias("last_day"))
    # the last order comes with each basket, which is far fewer rows than purchases
    placed = (timeline.select("order_id", "user_id", "order_number", "day").join(baskets_of(shop.raw_prior_lines), "order_id")
              .drop("order_id").join(last_day, "user_id"))
    waits = next_purchases_of(placed, busy_users_of(shop)).groupBy(
        "product_id", (F.coalesce("after", "last_day") - F.col("day")).alias("days")).agg(
        F.count("after").alias("n_ended"), F.count(F.when(F.col("after").isNull(), 1)).alias("n_open"))
    return survival_curve(waits, "product_id")


def frequent_sequences(starts: DataFrame, user: str, item: str, order: str, min_users: int) -> DataFrame:
    """Sequences of items that at least ``min_users`` users start with one after the other.

    ``starts`` holds each user's first ``order`` with an item. Returns ``items``,
    single ones included, and ``n_users``. Only items with enough users take part,
    so a user's list is short however much they buy.
    """
    common = starts.groupBy(item).count().filter(F.col("count") >= min_users).select(item)
    steps = starts.join(common, item).groupBy(user, order).agg(F.collect_list(item).alias("step"))
    lists = materialize(steps.groupBy(user).agg(F.array_sort(F.collect_list(F.struct(order, "step"))).alias("steps"))
                        .select(F.transform("steps", lambda s: s["step"]).alias("sequence")), "first_purchases")
    n = lists.count()
    if n < min_users:
        return starts.limit(0).select(F.array(item).alias("items"), F.lit(0).cast("long").alias("n_users"))
    # half a user below the bound, so that rounding can't move it
    span = PrefixSpan(minSupport=(min_users - 0.5) / n, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return (span.findFrequentSequentialPatterns(lists).filter(single)
            .select(F.flatten("sequence").alias("items"), F.col("freq").alias("n_users")))


def purchase_sequences(spark: SparkSession, data_dir: str, s: float = MIN_SHARE) -> DataFrame:
    """Orders in which at least a share ``s`` of all buyers first bought products.

    A user follows a sequence if they first bought each of its products in a later
    order than the one before. ``confidence`` is the share of those who got as far
    as the last product but one and went on.
    """
    shop = load_shop(spark, data_dir)
    orders = shop.orders_in("prior").select("order_id", "user_id", "order_number")
    starts = materialize(shop.prior_lines.select("order_id", "product_id").join(orders, "order_id")
                         .groupBy("user_id", "product_id").agg(F.min("order_number").alias("start")), "purchase_starts")
    n_users = starts.select("user_id").distinct().count()
    found = materialize(frequent_sequences(starts, "user_id", "product_id", "start", max(1, math.ceil(s * n_users - 1e-9))), "sequences")
    earlier = found.select(F.col("items").alias("prefix"), F.col("n_users").alias("n_before"))
    return (found.filter(F.size("items") > 1).withColumn("prefix", F.slice("items", 1, F.size("items") - 1)).join(earlier, "prefix")
            .select(F.col("items").alias("products"), "n_users", (F.col("n_users") / F.lit(float(max(n_users, 1)))).alias("support"),
                    (F.col("n_users") / F.col("n_before")).alias("confidence")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

REPURCHASE_CURVE_SQL = f"""WITH {CLEAN_CTES},
days AS (SELECT user_id, order_id, order_number,
                sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number) AS day
         FROM orders_c WHERE eval_set = 'prior'),
bought AS (SELECT DISTINCT d.user_id, l.product_id, d.order_number, d.day
           FROM days d JOIN prior_lines l ON d.order_id = l.order_id),
next AS (SELECT *, lead(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS again FROM bought),
waits AS (SELECT n.product_id, coalesce(again, last_day) - day AS days, (again IS NOT NULL)::INT AS ended
          FROM next n JOIN (SELECT user_id, max(day) AS last_day FROM days GROUP BY user_id) u ON n.user_id = u.user_id),
counted AS (SELECT product_id, days, sum(ended)::BIGINT AS n_bought, count(*) AS n FROM waits GROUP BY product_id, days),
waiting AS (SELECT *, (sum(n) OVER (PARTITION BY product_id ORDER BY days DESC))::BIGINT AS n_waiting FROM counted)
SELECT product_id, days, n_waiting, n_bought, share_waiting FROM (
  SELECT *, product(1 - n_bought / n_waiting) OVER (PARTITION BY product_id ORDER BY days) AS share_waiting FROM waiting)
WHERE n_bought > 0
"""
