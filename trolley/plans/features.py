"""Repurchase features for each labelled user and product.

A labelled user has a train order (the target); their prior orders form the
history. Each prior order gets a day on the user's timeline: the running sum
of the gaps between orders (a missing gap counts 0). From the history lines
placed on that timeline come:

* ``n_orders``: in how many history orders the user bought the product;
* repurchase intervals: days between consecutive purchases of a product by
  a user, and their pooled mean per product (the product's periodicity);
* recency: days from the user's first purchase of the product to their last
  prior order (``purchase_recency_last`` measures from the latest purchase);
* ``d``: recency plus the target order's gap, ``p``: periodicity with a
  missing value as 1 and a floor of 7, and the attractiveness score;
* ``selected``: 1 when the product is in the user's target order.

Plan notes. Nothing here windows on the product: product 24 alone is a tenth
of all lines. The pooled mean interval telescopes: a pair's intervals sum to
its last-minus-first purchase day and number one less than its purchases,
so periodicity is two aggregates (per pair, then per product) with map-side
partial aggregation, not a window. Windows run per user (the timeline) and
per user and product (the per-row intervals), both cut into blocks of order
positions so that one enormous user cannot end up in a single task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.functions.scores import attractiveness, effective_periodicity
from trolley.operators.scans import previous_value, running_sum
from trolley.plans.cleaning_sql import CLEAN_CTES, HISTORY_CTES
from trolley.plans.prep import labelled_history_of, labelled_prior_orders, target_orders_of
from trolley.session import job_dir
from trolley.sources.shop import Shop, load_shop
from trolley.sources.tables import RunFolder, materialize


#: Products of users with more orders than this are dealt out over several tasks, up to ``MOST_PARTS``.
USER_ORDERS = 4096
MOST_PARTS = 64


def timeline_of(shop: Shop, prior_orders: DataFrame | None = None, users: DataFrame | None = None) -> DataFrame:
    """Each user's prior orders with ``gap`` and ``day`` since the first.

    ``prior_orders`` may hold repeats. They are all prior orders unless given, and
    then of labelled users unless ``users`` says of whom.
    """
    if prior_orders is None:
        prior_orders = shop.raw_orders.filter("eval_set = 'prior'")
        users = shop.raw_orders.filter("eval_set = 'train'").select("user_id") if users is None else users
    orders = prior_orders.select("user_id", "order_number", "order_id",
                                 F.coalesce("days_since_prior_order", F.lit(0.0)).alias("gap"))
    return running_sum(orders, ["user_id"], "order_number", "gap", "day", distinct=True, only=users).select(
        "user_id", "order_number", "order_id", "gap", "day")


def history_of(shop: Shop, timeline: DataFrame) -> DataFrame:
    """Distinct history lines with their user, order number and timeline day."""
    placed = timeline.select("order_id", "user_id", "order_number", "day")
    return shop.prior_lines.join(placed, "order_id").select(
        "user_id", "product_id", "order_id", "order_number", "day",
        "add_to_cart_order", "reordered")


def cart_start_report(shop: Shop) -> DataFrame:
    """Prior orders of labelled users whose lines have no, or two or more,
    lines at cart position 1 (``problem`` is 'no_first_line' or 'two_first_lines').

    The smallest and largest product there tell, and repeated rows don't change
    them, so the lines are read as they are.
    """
    orders = labelled_prior_orders(shop).select("order_id", "user_id", "order_number")
    first = F.when(F.col("add_to_cart_order") == 1, F.col("product_id"))
    per_order = (shop.raw_prior_lines.groupBy("order_id").agg(F.min(first).alias("low"), F.max(first).alias("high")))
    problem = F.when(F.col("low").isNull(), "no_first_line").when(F.col("low") < F.col("high"), "two_first_lines")
    return (per_order.select("order_id", problem.alias("problem")).filter(F.col("problem").isNotNull())
            .join(orders, "order_id"))


def pair_stats_of(history: DataFrame) -> DataFrame:
    """Per user and product: purchases, first and last purchase day, and the
    sum of its repurchase intervals (last minus first in order-number order).

    A user buys most products once or twice, so adding up before the shuffle
    saves few rows and makes each wider; the purchases are shuffled as they are.
    """
    purchases = history.select("user_id", "product_id", "order_number", "day")
    return purchases.repartition("user_id", "product_id").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("day").alias("first_day"),
        F.max("day").alias("latest_day"),
        (F.max_by("day", "order_number") - F.min_by("day", "order_number")).alias("span"))


def baskets_of(lines: DataFrame) -> DataFrame:
    """The distinct products of each order as one list, which is far smaller to shuffle than its lines."""
    products = F.collect_set("product_id")
    unknown = F.max(F.col("product_id").isNull())
    return (lines.select("order_id", "product_id").repartition("order_id").groupBy("order_id")
            .agg(F.when(unknown, F.array_append(products, F.lit(None).cast("long"))).otherwise(products).alias("products")))


def busy_users_of(shop: Shop) -> DataFrame:
    """The few users with more than ``USER_ORDERS`` orders, and over how many ``parts`` to deal their products."""
    parts = F.least(F.lit(MOST_PARTS), F.ceil(F.count(F.lit(1)) / USER_ORDERS).cast("int"))
    return shop.raw_orders.groupBy("user_id").agg(parts.alias("parts")).filter("parts > 1")


def basket_pair_stats_of(placed: DataFrame, busy: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """``pair_stats_of`` from whole baskets, with the user's ``last_day``, and ``target_gap`` and ``selected`` given ``targets``.

    ``placed`` holds the user, order number, day and products of each history
    order, ``targets`` the user, gap and products of the target orders. Baskets are
    shuffled once, by user, and opened only there. Each part of a busy user's
    products knows just its own last day; ``whole_users`` mends that.
    """
    rows = placed.select("user_id", "order_number", "day", F.lit(None).cast("double").alias("target_gap"), "products")
    if targets is not None:
        rows = rows.unionByName(targets.select("user_id", F.lit(None).cast("int").alias("order_number"),
                                               F.lit(None).cast("double").alias("day"), "target_gap", "products"))
    own = F.filter("products", lambda p: F.pmod(F.hash(p), F.col("parts")) == F.col("part"))
    dealt = (rows.join(F.broadcast(busy), "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("products", F.when(F.col("parts") == 1, F.col("products")).otherwise(own))
             .filter((F.size("products") > 0) | F.col("order_number").isNull())
             .repartition("user_id", "part"))
    chosen = F.col("order_number").isNull() & F.col("product_id").isNotNull()
    pairs = (dealt.select("user_id", "part", "parts", "order_number", "day", "target_gap", F.explode_outer("products").alias("product_id"))
             .groupBy("user_id", "part", "product_id").agg(
                 F.count("order_number").alias("n_orders"),
                 F.min("day").alias("first_day"),
                 F.max("day").alias("latest_day"),
                 (F.max_by("day", "order_number") - F.min_by("day", "order_number")).alias("span"),
                 F.max("parts").alias("parts"), F.max("target_gap").alias("target_gap"),
                 F.max(chosen.cast("int")).alias("selected")))
    of_user = Window.partitionBy("user_id", "part")
    known = ["user_id", "product_id", "n_orders", "first_day", "latest_day", "span", "parts",
             F.max("latest_day").over(of_user).alias("last_day")]
    if targets is not None:
        known += [F.max("target_gap").over(of_user).alias("target_gap"), "selected"]
    return pairs.select(*known).filter("n_orders > 0")


def next_purchases_of(placed: DataFrame, busy: DataFrame) -> DataFrame:
    """Each purchase in ``placed`` baskets with the ``before`` and ``after`` days of the same user's purchases of the product.

    Baskets are shuffled by user and opened there. Only the lines of ``busy`` users are
    dealt out one by one, in blocks of order positions.
    """
    pair = ["user_id", "product_id"]
    opened = lambda baskets: baskets.withColumn("product_id", F.explode("products")).drop("products")
    of_pair = Window.partitionBy(*pair).orderBy("order_number")
    usual = (opened(placed.join(F.broadcast(busy), "user_id", "left_anti").repartition("user_id"))
             .withColumn("before", F.lag("day").over(of_pair)).withColumn("after", F.lead("day").over(of_pair)))
    lines = opened(placed.join(F.broadcast(busy), "user_id", "left_semi")).withColumn("_back", -F.col("order_number"))
    both = previous_value(previous_value(lines, pair, "order_number", "day", "before"), pair, "_back", "day", "after")
    return usual.unionByName(both.drop("_back"))


def whole_users(pairs: DataFrame) -> DataFrame:
    """Pair statistics with the last day of busy users taken over all parts of their products."""
    busy = pairs.filter("parts > 1").groupBy("user_id").agg(F.max("last_day").alias("_last_day"))
    return (pairs.join(F.broadcast(busy), "user_id", "left")
            .withColumn("last_day", F.coalesce("_last_day", "last_day")).drop("_last_day", "parts"))


def periodicity_of(pairs: DataFrame) -> DataFrame:
    """Pooled mean repurchase interval per product, and the number of intervals."""
    per_product = pairs.groupBy("product_id").agg(
        F.sum("span").alias("_span"),
        F.sum(F.col("n_orders") - 1).alias("n_intervals"))
    return per_product.select(
        "product_id",
        F.when(F.col("n_intervals") > 0, F.col("_span") / F.col("n_intervals")).alias("periodicity"),
        "n_intervals")


def target_products_of(shop: Shop, targets: DataFrame) -> DataFrame:
    """(user, product) pairs of each labelled user's target order."""
    targets = targets.select("user_id", F.col("target_order_id").alias("order_id"))
    return (shop.train_lines.select("order_id", "product_id").join(targets, "order_id")
            .select("user_id", "product_id").distinct())


def purchase_counts_of(shop: Shop) -> DataFrame:
    """History orders in which each labelled user bought each product."""
    owners = labelled_prior_orders(shop).select("order_id", "user_id")
    return (shop.prior_lines.join(owners, "order_id").groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n_orders")))


class FeatureInputs:
    """The shared intermediate tables of the feature pipeline.

    The per-pair statistics feed the recency, the periodicity, the labels
    and the user's last day, so they are computed once and written as
    Parquet to the shared folder on first use: later steps read that small
    table instead of re-scanning and re-joining the history lines for each
    use, and a lost executor costs a re-read rather than a recomputation.
    Any member can be replaced by a table read back from storage.
    """

    def __init__(self, shop: Shop, timeline: DataFrame | None = None):
        self.shop = shop
        if timeline is not None:
            self.timeline = timeline

    @classmethod
    def build(cls, shop: Shop, timeline: DataFrame | None = None) -> "FeatureInputs":
        return cls(shop, timeline)

    @cached_property
    def targets(self) -> DataFrame:
        return target_orders_of(self.shop)

    @cached_property
    def timeline(self) -> DataFrame:
        return timeline_of(self.shop)

    @cached_property
    def history(self) -> DataFrame:
        return history_of(self.shop, self.timeline)

    @cached_property
    def baskets(self) -> DataFrame:
        return baskets_of(self.shop.raw_prior_lines)

    @cached_property
    def target_baskets(self) -> DataFrame:
        """The gap and products of each labelled user's target order."""
        targets = self.targets.select("user_id", "target_gap", F.col("target_order_id").alias("order_id"))
        return targets.join(baskets_of(self.shop.raw_train_lines), "order_id", "left").drop("order_id")

    @cached_property
    def placed(self) -> DataFrame:
        """The history orders with their user, order number, day and products."""
        return self.timeline.select("order_id", "user_id", "order_number", "day").join(self.baskets, "order_id").drop("order_id")

    def pair_stats(self, name: str, targets: DataFrame | None = None) -> DataFrame:
        return whole_users(materialize(basket_pair_stats_of(self.placed, busy_users_of(self.shop), targets), name))

    @cached_property
    def pairs(self) -> DataFrame:
        return self.pair_stats("pair_stats")

    @cached_property
    def periodicity(self) -> DataFrame:
        return periodicity_of(self.pairs)

    @cached_property
    def chosen(self) -> DataFrame:
        return target_products_of(self.shop, self.targets).withColumn("_hit", F.lit(1))

    def with_labels(self, pairs: DataFrame) -> DataFrame:
        return (pairs.join(self.chosen, ["user_id", "product_id"], "left")
                .withColumn("selected", F.coalesce("_hit", F.lit(0))).drop("_hit"))

    @cached_property
    def labelled_pairs(self) -> DataFrame:
        """The pair statistics with their labels and the gap before the target order."""
        self.pairs = self.pair_stats("labelled_pair_stats", self.target_baskets)
        return self.pairs

    def recency(self) -> DataFrame:
        return (self.pairs.withColumn("recency", F.col("last_day") - F.col("first_day"))
                .withColumn("recency_last", F.col("last_day") - F.col("latest_day")))

    @cached_property
    def counts(self) -> DataFrame:
        """Purchases per pair; needs no timeline unless the pair statistics exist already."""
        if "pairs" in self.__dict__:
            return self.pairs.select("user_id", "product_id", "n_orders")
        return materialize(purchase_counts_of(self.shop), "purchase_counts")

    def labels(self) -> DataFrame:
        if "labelled_pairs" in self.__dict__:
            return self.pairs.select("user_id", "product_id", "n_orders", "selected")
        return self.with_labels(self.counts).select("user_id", "product_id", "n_orders", "selected")

    def scored(self) -> DataFrame:
        """Recency rows with periodicity, d, p and attractiveness."""
        self.labelled_pairs
        # a row for each product fits every executor
        return (self.recency()
                .join(F.broadcast(self.periodicity.select("product_id", "periodicity")), "product_id", "left")
                .withColumn("d", F.col("recency") + F.col("target_gap"))
                .withColumn("p", effective_periodicity("periodicity"))
                .withColumn("attractiveness", attractiveness("d", "p")))

    def features(self) -> DataFrame:
        return self.scored().select("user_id", "product_id", "n_orders", "recency", "periodicity", "d", "p",
                                    "attractiveness", "selected")


def _inputs(spark: SparkSession, data_dir: str) -> FeatureInputs:
    return FeatureInputs.build(load_shop(spark, data_dir))


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------

def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History orders in which each labelled user bought each product."""
    return purchase_counts_of(load_shop(spark, data_dir))


def order_timeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Days from each labelled user's first order to each of their prior orders.

    Also writes ``cart_start_report``: the prior orders without a line at cart
    position 1, or with two.
    """
    shop = load_shop(spark, data_dir)
    run = RunFolder.open(spark, out_dir or job_dir(spark, "order_timeline", data_dir))
    run.table("cart_start_report", lambda: cart_start_report(shop))
    run.commit()
    return timeline_of(shop)


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history purchase with the days since the user's previous purchase
    of the same product (NULL on the first)."""
    inputs = _inputs(spark, data_dir)
    return next_purchases_of(inputs.placed, busy_users_of(inputs.shop)).select(
        "user_id", "product_id", "order_number", "day", (F.col("day") - F.col("before")).alias("interval_days"))


def product_periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).periodicity


def purchase_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return (inputs.recency()
            .join(F.broadcast(inputs.periodicity.select("product_id", "periodicity")), "product_id", "left")
            .select("user_id", "product_id", "recency", "periodicity"))


def purchase_recency_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).recency().select("user_id", "product_id", "recency_last")


def attractiveness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).scored().select(
        "user_id", "product_id", "d", "p", "attractiveness")


def reorder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).labels()


def reorder_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model input, written as table ``features`` for the model runs and read back."""
    run = RunFolder.open(spark, out_dir or job_dir(spark, "reorder_features", data_dir))
    features = run.table("features", lambda: _inputs(spark, data_dir).features())
    run.commit()
    return features


def product_interactions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Spread each pair's mean repurchase interval into one column per product
    among the ``k`` most ordered (``interval_<id>``), 0 on other products' rows.

    The mean interval of a pair is its interval sum over its purchases minus
    one (NULL for a single purchase). Only the ``k`` product ids reach the
    driver, to name the columns.
    """
    inputs = _inputs(spark, data_dir)
    top = (inputs.pairs.groupBy("product_id").agg(F.sum("n_orders").alias("_lines"))
           .orderBy(F.desc("_lines"), "product_id").limit(k))
    top_ids = [r.product_id for r in top.collect()]
    value = F.when(F.col("n_orders") > 1, F.col("span") / (F.col("n_orders") - 1))
    columns = [F.when(F.col("product_id") == pid, F.coalesce(value, F.lit(0.0)))
               .otherwise(F.lit(0.0)).alias(f"interval_{pid}") for pid in top_ids]
    return inputs.pairs.select("user_id", "product_id", "n_orders",
                               value.alias("mean_interval"), *columns)


def build_reorder_features_run(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Validate the history, build and write the feature tables for the model runs.

    Writes the cart-position report, then labelled_history, order_timeline,
    product_periodicity, reorder_labels and reorder_features, each built
    from the tables written before it. Returns the row count of each of the
    five tables. After a stop it goes on from the tables already written, unless
    the order or line tables have changed since.
    """
    shop = load_shop(spark, data_dir)
    run = RunFolder.open(spark, out_dir or job_dir(spark, "build_reorder_features_run", data_dir),
                         inputs=shop.describe_inputs("shop_orders", "order_lines_prior", "order_lines_train"))
    run.table("cart_start_report", lambda: cart_start_report(shop))
    names = ["labelled_history", "order_timeline", "product_periodicity",
             "reorder_labels", "reorder_features"]
    written = {"labelled_history": run.table("labelled_history", lambda: labelled_history_of(shop))}
    timeline = run.table("order_timeline", lambda: timeline_of(shop))
    written["order_timeline"] = timeline
    inputs = FeatureInputs.build(shop, timeline)
    inputs.baskets = baskets_of(written["labelled_history"].filter("set = 'history'"))
    written["product_periodicity"] = run.table("product_periodicity", lambda: periodicity_of(inputs.labelled_pairs))
    inputs.periodicity = written["product_periodicity"]
    written["reorder_labels"] = run.table("reorder_labels", inputs.labels)
    written["reorder_features"] = run.table("reorder_features", inputs.features)
    counts = [(name, written[name].count()) for name in names]
    run.commit({"tables": dict(counts)})
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_PAIRS_CTES = """
ints AS (SELECT user_id, product_id, order_number, day,
                day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number)
                  AS interval_days
         FROM history),
per AS (SELECT product_id, avg(interval_days) AS periodicity,
               count(interval_days) AS n_intervals FROM ints GROUP BY product_id),
lastd AS (SELECT user_id, max(day) AS last_day FROM history GROUP BY user_id),
pairs AS (SELECT h.user_id, h.product_id, count(*) AS n_orders,
                 max(l.last_day) - min(h.day) AS recency,
                 max(l.last_day) - max(h.day) AS recency_last
          FROM history h JOIN lastd l ON h.user_id = l.user_id GROUP BY h.user_id, h.product_id),
tgt AS (SELECT user_id, order_id AS target_order_id, days_since_prior_order AS target_gap
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                           ORDER BY order_number DESC, order_id) AS rn
              FROM train_orders) WHERE rn = 1),
chosen AS (SELECT DISTINCT t.user_id, l.product_id FROM train_lines l
           JOIN tgt t ON l.order_id = t.target_order_id),
scored AS (SELECT pr.*, per.periodicity, pr.recency + t.target_gap AS d,
                  greatest(coalesce(per.periodicity, 1.0), 7.0) AS p
           FROM pairs pr LEFT JOIN per ON pr.product_id = per.product_id
                LEFT JOIN tgt t ON pr.user_id = t.user_id)
"""

_FEATURE_CTES = f"WITH {CLEAN_CTES}, {HISTORY_CTES}, {_PAIRS_CTES}"

PURCHASE_COUNTS_SQL = f"""{_FEATURE_CTES}
SELECT user_id, product_id, n_orders FROM pairs
"""

ORDER_TIMELINE_SQL = f"""{_FEATURE_CTES}
SELECT user_id, order_number, order_id, gap, day FROM timeline
"""

REPURCHASE_INTERVALS_SQL = f"""{_FEATURE_CTES}
SELECT user_id, product_id, order_number, day, interval_days FROM ints
"""

PRODUCT_PERIODICITY_SQL = f"""{_FEATURE_CTES}
SELECT product_id, periodicity, n_intervals FROM per
"""

PURCHASE_RECENCY_SQL = f"""{_FEATURE_CTES}
SELECT pr.user_id, pr.product_id, pr.recency, per.periodicity
FROM pairs pr LEFT JOIN per ON pr.product_id = per.product_id
"""

PURCHASE_RECENCY_LAST_SQL = f"""{_FEATURE_CTES}
SELECT user_id, product_id, recency_last FROM pairs
"""

ATTRACTIVENESS_SCORES_SQL = f"""{_FEATURE_CTES}
SELECT user_id, product_id, d, p,
       CASE WHEN d < p THEN d / p WHEN d >= p THEN 1 - (d - p) / 3 / p END AS attractiveness
FROM scored
"""

REORDER_LABELS_SQL = f"""{_FEATURE_CTES}
SELECT pr.user_id, pr.product_id, pr.n_orders,
       CASE WHEN c.product_id IS NULL THEN 0 ELSE 1 END AS selected
FROM pairs pr LEFT JOIN chosen c ON pr.user_id = c.user_id AND pr.product_id = c.product_id
"""

REORDER_FEATURES_SQL = f"""{_FEATURE_CTES}
SELECT s.user_id, s.product_id, s.n_orders, s.recency, s.periodicity, s.d, s.p,
       CASE WHEN d < p THEN d / p WHEN d >= p THEN 1 - (d - p) / 3 / p END AS attractiveness,
       CASE WHEN c.product_id IS NULL THEN 0 ELSE 1 END AS selected
FROM scored s LEFT JOIN chosen c ON s.user_id = c.user_id AND s.product_id = c.product_id
"""
