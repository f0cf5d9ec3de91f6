"""What goes with what: products bought together, and what to suggest to each user.

Two products go together if more baskets hold both than chance would give.
The first analysis names each product's closest companions; the second adds
them up over all that a user ever bought and suggests what is missing there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.operators.pairs import basket_blocks, pair_counts
from trolley.plans.cleaning_sql import CLEAN_CTES
from trolley.sources.shop import Shop, load_shop
from trolley.sources.tables import materialize

COMPANIONS = 5
SUGGESTIONS = 10
#: Scores closer than this, relative to their size, are equal: sums in another order differ by less.
SAME_SCORE = 1e-9


def companions_of(shop: Shop, n: int = COMPANIONS) -> DataFrame:
    prior = shop.orders_in("prior").select("order_id")
    # repeated lines are dropped as the baskets are gathered
    lines = shop.raw_prior_lines.select("order_id", "product_id").repartition("order_id").join(prior, "order_id", "left_semi")
    blocks = materialize(basket_blocks(lines, "order_id", "product_id"), "basket_blocks")
    n_baskets = blocks.filter("block = 0").count()
    held = materialize(blocks.select(F.explode("items").alias("product_id")).groupBy("product_id").count(), "product_baskets")
    # a row for each product fits every executor; the pairs are far too many to be dealt out anew for each side
    by = lambda name: F.broadcast(held.select(F.col("product_id").alias(name), F.col("count").alias(f"n_{name}")))
    # no product exceeds the square of the baskets; decimals, for those beyond 64 bits, are several times slower to sort
    whole = "long" if n_baskets ** 2 < 2 ** 63 else "decimal(19,0)"
    excess = (F.lit(n_baskets).cast(whole) * F.col("n_together").cast(whole)
              - F.col("n_first").cast(whole) * F.col("n_second").cast(whole))
    close = (pair_counts(blocks, "order_id").join(by("first"), "first").join(by("second"), "second")
             .withColumn("excess", excess).filter("excess > 0"))
    side = lambda x, y: F.struct(F.col(x).alias("product_id"), F.col(y).alias("companion_id"),
                                 F.col(f"n_{x}").alias("n_product"), F.col(f"n_{y}").alias("n_companion"))
    both = close.select("excess", "n_together", F.inline(F.array(side("first", "second"), side("second", "first"))))
    rank = F.rank().over(Window.partitionBy("product_id").orderBy(F.desc("excess")))
    confidence = F.col("n_together") / F.col("n_product")
    return (both.withColumn("companion_rank", rank).filter(F.col("companion_rank") <= n)
            .select("product_id", "companion_id", "companion_rank", "n_together", confidence.alias("confidence"),
                    (confidence * n_baskets / F.col("n_companion")).alias("lift")))


def bought_together(spark: SparkSession, data_dir: str, n: int = COMPANIONS) -> DataFrame:
    """The ``n`` products that each product shares most baskets with beyond chance, ties at the end kept.

    Companions are ranked by how many baskets hold both beyond what independent
    purchases would give. All products of the prior orders take part, however rare.
    """
    return companions_of(load_shop(spark, data_dir), n)


def recommend_first_purchases(spark: SparkSession, data_dir: str, n: int = SUGGESTIONS) -> DataFrame:
    """The ``n`` products that go best with what a user bought, among those they never bought.

    ``score`` adds up the companions' confidence over the user's products. Ties
    at the end are kept. ``bought`` says whether the user took the product in the
    order that followed; it is NULL for users without such an order.
    """
    shop = load_shop(spark, data_dir)
    buyers = shop.orders_in("prior").select("order_id", "user_id")
    history = materialize(shop.prior_lines.select("order_id", "product_id").join(buyers, "order_id")
                          .select("user_id", "product_id").distinct(), "user_products")
    # written first, so that the planner knows its size: a few rows for each product
    companions = materialize(companions_of(shop).select("product_id", "companion_id", "confidence"), "companions")
    candidates = (history.join(companions, "product_id").groupBy("user_id", F.col("companion_id").alias("product_id"))
                  .agg(F.sum("confidence").alias("score")).join(history, ["user_id", "product_id"], "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"))
    everything = best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.coalesce(F.nth_value("score", n).over(everything), F.lit(0.0))
    kept = candidates.withColumn("last", last).filter(F.col("score") >= F.col("last") * (1 - SAME_SCORE)).drop("last")

    targets = shop.orders_in("train").select("order_id", "user_id")
    taken = (shop.train_lines.select("order_id", "product_id").join(targets, "order_id")
             .select("user_id", "product_id", F.lit(1).alias("taken")).distinct())
    known = targets.select("user_id", F.lit(0).alias("known")).distinct()
    return (kept.join(taken, ["user_id", "product_id"], "left").join(known, "user_id", "left")
            .select("user_id", "product_id", "score", F.coalesce("taken", "known").alias("bought")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_COMPANION_CTES = f"""{CLEAN_CTES},
b AS (SELECT DISTINCT order_id, product_id FROM prior_lines
      WHERE order_id IN (SELECT order_id FROM orders_c WHERE eval_set = 'prior')),
n AS (SELECT count(DISTINCT order_id)::HUGEINT AS n FROM b),
held AS (SELECT product_id, count(*)::HUGEINT AS c FROM b GROUP BY product_id),
together AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS n_together
             FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
             GROUP BY x.product_id, y.product_id),
ranked AS (SELECT t.*, hx.c AS nx, hy.c AS ny, n.n,
                  rank() OVER (PARTITION BY t.product_id ORDER BY n.n * n_together - hx.c * hy.c DESC)
                    AS companion_rank
           FROM together t JOIN held hx ON t.product_id = hx.product_id
                JOIN held hy ON t.companion_id = hy.product_id CROSS JOIN n
           WHERE n.n * n_together > hx.c * hy.c),
companions AS (SELECT product_id, companion_id, companion_rank::INT AS companion_rank, n_together,
                      n_together / nx AS confidence, n * n_together / (nx * ny) AS lift
               FROM ranked WHERE companion_rank <= 5)
"""

BOUGHT_TOGETHER_SQL = f"WITH {_COMPANION_CTES} SELECT * FROM companions"

RECOMMEND_FIRST_PURCHASES_SQL = f"""WITH {_COMPANION_CTES},
history AS (SELECT DISTINCT o.user_id, l.product_id FROM prior_lines l
            JOIN orders_c o ON l.order_id = o.order_id AND o.eval_set = 'prior'),
candidates AS (SELECT h.user_id, c.companion_id AS product_id, sum(c.confidence) AS score
               FROM history h JOIN companions c ON h.product_id = c.product_id
               GROUP BY h.user_id, c.companion_id),
fresh AS (SELECT * FROM candidates c WHERE NOT EXISTS (
            SELECT 1 FROM history h WHERE h.user_id = c.user_id AND h.product_id = c.product_id)),
-- the tenth best score of each user, or 0
cut AS (SELECT user_id, coalesce(list_sort(list(score), 'DESC')[10], 0) AS last FROM fresh GROUP BY user_id),
taken AS (SELECT DISTINCT o.user_id, l.product_id FROM train_lines l JOIN train_orders o ON l.order_id = o.order_id)
SELECT f.user_id, f.product_id, f.score,
       CASE WHEN f.user_id NOT IN (SELECT user_id FROM train_orders) THEN NULL
            WHEN t.product_id IS NULL THEN 0 ELSE 1 END AS bought
FROM fresh f JOIN cut ON f.user_id = cut.user_id
     LEFT JOIN taken t ON f.user_id = t.user_id AND f.product_id = t.product_id
WHERE f.score >= cut.last * (1 - 1e-9)
"""
