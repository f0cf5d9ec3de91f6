"""Demand reports over the target (train) orders.

Each report is the table behind one chart of the exploratory analysis:
orders and lines by weekday and hour, volume per department, reorder rates
of the busiest aisles, and word-cloud weights for aisles and product names.
Line-grain reports count lines, order-grain reports count orders; the two
are kept apart on purpose because they answer different questions.

Plan notes: every report is one aggregate (partial aggregation before the
shuffle, so the hot product or a busy weekday never reaches one reducer in
bulk). Top/bottom-n selections find their cut-off with a bounded
take-ordered instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.calendar import day_rank, weekday_name
from trolley.operators.grouping import cross_table, share_of_group
from trolley.operators.quantiles import histogram, quantiles_from_histogram
from trolley.operators.ranking import bottom_n_with_ties, top_n_with_ties
from trolley.plans.cleaning_sql import CLEAN_CTES, DAY_RANK_SQL, WEEKDAY_SQL
from trolley.sources.shop import Shop, enriched_target_lines, load_shop, target_lines
from trolley.sources.tables import RunFolder


# ---------------------------------------------------------------------------
# Report builders over prepared inputs. ``orders`` are cleaned train orders,
# ``lines`` are distinct train lines carrying whichever order and catalog
# columns the report reads (order columns NULL when the order is unknown).
# ---------------------------------------------------------------------------

def _with_weekday(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday", weekday_name("order_dow"))


def orders_by_weekday_of(orders: DataFrame) -> DataFrame:
    return (_with_weekday(orders).groupBy("weekday")
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .select("weekday", day_rank("weekday").alias("day_rank"), "n_orders"))


def lines_by_weekday_of(lines: DataFrame) -> DataFrame:
    return (_with_weekday(lines).groupBy("weekday")
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select("weekday", day_rank("weekday").alias("day_rank"), "n_lines"))


def _weekday_hour_counts(df: DataFrame, alias: str) -> DataFrame:
    return (_with_weekday(df)
            .groupBy("weekday", F.col("order_hour_of_day").alias("hour"))
            .agg(F.count(F.lit(1)).alias(alias)))


def order_hour_share_of(orders: DataFrame) -> DataFrame:
    counts = _weekday_hour_counts(orders, "n_orders")
    return share_of_group(counts, "n_orders", ["weekday"], "pct_orders")


def line_hour_share_of(lines: DataFrame) -> DataFrame:
    counts = _weekday_hour_counts(lines, "n_lines")
    return share_of_group(counts, "n_lines", ["weekday"], "pct_lines")


def lines_by_weekday_hour_of(lines: DataFrame) -> DataFrame:
    return _weekday_hour_counts(lines, "n_lines")


def department_volume_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("department").agg(F.count(F.lit(1)).alias("n_lines"))


def aisle_reorder_rate_of(lines: DataFrame, n: int = 25) -> DataFrame:
    """Reorder share of the ``n`` aisles with the most lines (ties kept).

    An aisle without reorders keeps a NULL count and rate, not 0. The ranking
    is by line count, not by rate.
    """
    per_aisle = lines.groupBy("aisle").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.nullif(F.count_if(F.col("reordered") == 1), F.lit(0)).alias("n_reordered"))
    per_aisle = per_aisle.withColumn(
        "pct", F.lit(100.0) * F.col("n_reordered") / F.col("n_lines"))
    return top_n_with_ties(per_aisle, "n_lines", n)


def _word_counts(lines: DataFrame, word: str) -> DataFrame:
    return lines.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def _weighted(df: DataFrame, power: float) -> DataFrame:
    return df.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(float(power))))


def top_aisles_of(lines: DataFrame, n: int = 50, power: float = 0.7) -> DataFrame:
    return _weighted(top_n_with_ties(_word_counts(lines, "aisle"), "n", n), power)


def bottom_aisles_of(lines: DataFrame, n: int = 10, power: float = 0.7) -> DataFrame:
    return _weighted(bottom_n_with_ties(_word_counts(lines, "aisle"), "n", n), power)


def top_products_of(lines: DataFrame, n: int = 100, power: float = 0.7) -> DataFrame:
    return _weighted(top_n_with_ties(_word_counts(lines, "product_name"), "n", n), power)


def rare_products_of(lines: DataFrame, cap: int = 5, n: int = 50, power: float = 0.2) -> DataFrame:
    rare = _word_counts(lines, "product_name").filter(F.col("n") <= cap)
    return _weighted(bottom_n_with_ties(rare, "n", n), power)


def hourly_department_mix_of(lines: DataFrame) -> DataFrame:
    """Each department's percentage of the lines of every weekday and hour.

    Lines are counted per (weekday, hour, department) first; the share is
    then a window over at most one row per department of each weekday and
    hour, never over lines.
    """
    counts = (_with_weekday(lines)
              .groupBy("weekday", F.col("order_hour_of_day").alias("hour"), "department")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    return share_of_group(counts, "n_lines", ["weekday", "hour"], "pct_lines")


def basket_size_by_hour_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per weekday and hour: target orders with lines, and the mean and
    quartiles (linear interpolation) of their basket sizes.

    Sizes are one grouped count per order; the quartiles come from a
    histogram of sizes per weekday and hour, so no task holds the orders of
    a busy hour. A NULL weekday or hour forms its own group.
    """
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    placed = (sizes.join(orders.select("order_id", "order_dow", "order_hour_of_day"), "order_id")
              .select(weekday_name("order_dow").alias("weekday"),
                      F.col("order_hour_of_day").alias("hour"), "size"))
    stats = placed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("size").alias("mean_size"))
    quartiles = quantiles_from_histogram(
        histogram(placed, "size", ["weekday", "hour"]), "size",
        {"q1": 0.25, "median": 0.5, "q3": 0.75}, group=["weekday", "hour"])
    # a struct key matches a NULL weekday or hour with itself
    key = F.struct("weekday", "hour").alias("_k")
    return (stats.select(key, "*").join(quartiles.select(key, "q1", "median", "q3"), "_k", "left")
            .select("weekday", "hour", "n_orders", "mean_size", "q1", "median", "q3"))


def weekday_name_check_of(lines: DataFrame) -> DataFrame:
    """Weekday code against derived weekday name, zero cells included."""
    named = _with_weekday(lines).select("order_dow", "weekday")
    return cross_table(named, "order_dow", "weekday", "n")


# ---------------------------------------------------------------------------
# Minimal line inputs for the single-report queries.
# ---------------------------------------------------------------------------

def _lines_with_aisle(shop: Shop) -> DataFrame:
    products = shop.products.select("product_id", "aisle_id")
    aisles = shop.aisles.select("aisle_id", "aisle")
    return (shop.train_lines.select("product_id", "reordered")
            .join(products, "product_id", "left").join(aisles, "aisle_id", "left"))


def _lines_with_product(shop: Shop) -> DataFrame:
    products = shop.products.select("product_id", "product_name", "department_id")
    return shop.train_lines.select("product_id").join(products, "product_id", "left")


# ---------------------------------------------------------------------------
# Queries: (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def enrich_target_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train line with its order, product, department and aisle attached."""
    return enriched_target_lines(load_shop(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_weekday_of(load_shop(spark, data_dir).orders_in("train"))


def lines_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_by_weekday_of(target_lines(load_shop(spark, data_dir)))


def order_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_hour_share_of(load_shop(spark, data_dir).orders_in("train"))


def line_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_hour_share_of(target_lines(load_shop(spark, data_dir)))


def lines_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_by_weekday_hour_of(target_lines(load_shop(spark, data_dir)))


def department_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = load_shop(spark, data_dir)
    departments = shop.departments.select("department_id", "department")
    lines = _lines_with_product(shop).join(departments, "department_id", "left")
    return department_volume_of(lines)


def aisle_reorder_rate(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return aisle_reorder_rate_of(_lines_with_aisle(load_shop(spark, data_dir)), n)


def top_aisles(spark: SparkSession, data_dir: str, n: int = 50, power: float = 0.7) -> DataFrame:
    return top_aisles_of(_lines_with_aisle(load_shop(spark, data_dir)), n, power)


def bottom_aisles(spark: SparkSession, data_dir: str, n: int = 10, power: float = 0.7) -> DataFrame:
    return bottom_aisles_of(_lines_with_aisle(load_shop(spark, data_dir)), n, power)


def top_products(spark: SparkSession, data_dir: str, n: int = 100, power: float = 0.7) -> DataFrame:
    return top_products_of(_lines_with_product(load_shop(spark, data_dir)), n, power)


def rare_products(spark: SparkSession, data_dir: str, cap: int = 5, n: int = 50,
                  power: float = 0.2) -> DataFrame:
    return rare_products_of(_lines_with_product(load_shop(spark, data_dir)), cap, n, power)


def hourly_department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which departments make up the lines of each weekday and hour."""
    shop = load_shop(spark, data_dir)
    departments = shop.departments.select("department_id", "department")
    products = shop.products.select("product_id", "department_id")
    lines = (target_lines(shop).select("product_id", "order_dow", "order_hour_of_day")
             .join(products, "product_id", "left").join(departments, "department_id", "left"))
    return hourly_department_mix_of(lines)


def basket_size_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do busy hours bring bigger baskets? Basket sizes of target orders by weekday and hour."""
    shop = load_shop(spark, data_dir)
    return basket_size_by_hour_of(shop.orders_in("train"), shop.train_lines)


def weekday_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_name_check_of(target_lines(load_shop(spark, data_dir)))


# The reports written by ``build_demand_reports``: name -> builder over
# (train orders, enriched target lines).
REPORTS = {
    "orders_by_weekday": lambda orders, lines: orders_by_weekday_of(orders),
    "lines_by_weekday": lambda orders, lines: lines_by_weekday_of(lines),
    "order_hour_share": lambda orders, lines: order_hour_share_of(orders),
    "line_hour_share": lambda orders, lines: line_hour_share_of(lines),
    "lines_by_weekday_hour": lambda orders, lines: lines_by_weekday_hour_of(lines),
    "department_volume": lambda orders, lines: department_volume_of(lines),
    "aisle_reorder_rate": lambda orders, lines: aisle_reorder_rate_of(lines),
    "top_aisles": lambda orders, lines: top_aisles_of(lines),
    "bottom_aisles": lambda orders, lines: bottom_aisles_of(lines),
    "top_products": lambda orders, lines: top_products_of(lines),
    "rare_products": lambda orders, lines: rare_products_of(lines),
}


def build_demand_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every demand report over one shared cleaning and write each as a table.

    The cleaned train orders and enriched train lines are written once and
    every report reads them back, so the raw inputs are scanned, deduplicated
    and joined a single time. Each run writes a new run folder and publishes
    it last, so a rerun replaces the earlier reports as a whole. Returns one
    row per report with the number of rows it wrote.
    """
    from trolley.session import job_dir
    run = RunFolder.open(spark, out_dir or job_dir(spark, "build_demand_reports", data_dir))
    shop = load_shop(spark, data_dir)
    orders = run.table("_train_orders", lambda: shop.orders_in("train").drop("eval_set"))
    lines = run.table("_target_lines", lambda: enriched_target_lines(shop))
    rows = []
    for name, build in REPORTS.items():
        written = run.table(name, lambda build=build: build(orders, lines))
        rows.append((name, written.count()))
    run.commit({"reports": dict(rows)})
    return spark.createDataFrame(rows, "report string, n_rows bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------

ORDERS_BY_WEEKDAY_SQL = f"""
WITH {CLEAN_CTES},
named AS (SELECT {WEEKDAY_SQL} AS weekday FROM train_orders)
SELECT weekday, {DAY_RANK_SQL} AS day_rank, count(*) AS n_orders FROM named GROUP BY weekday
"""

TARGET_LINES_CTE = """
target AS (SELECT l.*, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
                  o.days_since_prior_order
           FROM train_lines l LEFT JOIN train_orders o ON l.order_id = o.order_id)
"""

LINES_BY_WEEKDAY_SQL = f"""
WITH {CLEAN_CTES}, {TARGET_LINES_CTE},
named AS (SELECT {WEEKDAY_SQL} AS weekday FROM target)
SELECT weekday, {DAY_RANK_SQL} AS day_rank, count(*) AS n_lines FROM named GROUP BY weekday
"""

ORDER_HOUR_SHARE_SQL = f"""
WITH {CLEAN_CTES},
c AS (SELECT {WEEKDAY_SQL} AS weekday, order_hour_of_day AS hour, count(*) AS n_orders
      FROM train_orders GROUP BY ALL)
SELECT weekday, hour, n_orders,
       100.0 * n_orders / sum(n_orders) OVER (PARTITION BY weekday) AS pct_orders FROM c
"""

LINE_HOUR_SHARE_SQL = f"""
WITH {CLEAN_CTES}, {TARGET_LINES_CTE},
c AS (SELECT {WEEKDAY_SQL} AS weekday, order_hour_of_day AS hour, count(*) AS n_lines
      FROM target GROUP BY ALL)
SELECT weekday, hour, n_lines,
       100.0 * n_lines / sum(n_lines) OVER (PARTITION BY weekday) AS pct_lines FROM c
"""

LINES_BY_WEEKDAY_HOUR_SQL = f"""
WITH {CLEAN_CTES}, {TARGET_LINES_CTE}
SELECT {WEEKDAY_SQL} AS weekday, order_hour_of_day AS hour, count(*) AS n_lines
FROM target GROUP BY ALL
"""

DEPARTMENT_VOLUME_SQL = f"""
WITH {CLEAN_CTES}
SELECT d.department, count(*) AS n_lines
FROM train_lines l LEFT JOIN products p ON l.product_id = p.product_id
     LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department
"""

AISLE_LINES_CTE = """
al AS (SELECT a.aisle, l.reordered FROM train_lines l
       LEFT JOIN products p ON l.product_id = p.product_id
       LEFT JOIN aisles a ON p.aisle_id = a.aisle_id)
"""

AISLE_REORDER_RATE_SQL = f"""
WITH {CLEAN_CTES}, {AISLE_LINES_CTE},
g AS (SELECT aisle, count(*) AS n_lines,
             nullif(count(*) FILTER (WHERE reordered = 1), 0) AS n_reordered FROM al GROUP BY aisle),
r AS (SELECT *, 100.0 * n_reordered / n_lines AS pct,
             rank() OVER (ORDER BY n_lines DESC) AS rk FROM g)
SELECT aisle, n_lines, n_reordered, pct FROM r WHERE rk <= 25
"""

TOP_AISLES_SQL = f"""
WITH {CLEAN_CTES}, {AISLE_LINES_CTE},
g AS (SELECT aisle AS word, count(*) AS n FROM al GROUP BY aisle),
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rk FROM g)
SELECT word, n, pow(n, 0.7) AS weight FROM r WHERE rk <= 50
"""

BOTTOM_AISLES_SQL = f"""
WITH {CLEAN_CTES}, {AISLE_LINES_CTE},
g AS (SELECT aisle AS word, count(*) AS n FROM al GROUP BY aisle),
r AS (SELECT *, rank() OVER (ORDER BY n ASC) AS rk FROM g)
SELECT word, n, pow(n, 0.7) AS weight FROM r WHERE rk <= 10
"""

PRODUCT_WORDS_CTE = """
pw AS (SELECT p.product_name AS word, count(*) AS n FROM train_lines l
       LEFT JOIN products p ON l.product_id = p.product_id GROUP BY p.product_name)
"""

TOP_PRODUCTS_SQL = f"""
WITH {CLEAN_CTES}, {PRODUCT_WORDS_CTE},
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rk FROM pw)
SELECT word, n, pow(n, 0.7) AS weight FROM r WHERE rk <= 100
"""

RARE_PRODUCTS_SQL = f"""
WITH {CLEAN_CTES}, {PRODUCT_WORDS_CTE},
r AS (SELECT *, rank() OVER (ORDER BY n ASC) AS rk FROM pw WHERE n <= 5)
SELECT word, n, pow(n, 0.2) AS weight FROM r WHERE rk <= 50
"""

ENRICH_TARGET_LINES_SQL = f"""
WITH {CLEAN_CTES}, {TARGET_LINES_CTE}
SELECT t.order_id, t.product_id, t.add_to_cart_order, t.reordered, t.user_id, t.order_number,
       t.order_dow, t.order_hour_of_day, t.days_since_prior_order, p.product_name,
       p.aisle_id, p.department_id, d.department, a.aisle
FROM target t LEFT JOIN products p ON t.product_id = p.product_id
     LEFT JOIN departments d ON p.department_id = d.department_id
     LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
"""

WEEKDAY_NAME_CHECK_SQL = f"""
WITH {CLEAN_CTES}, {TARGET_LINES_CTE},
named AS (SELECT order_dow, {WEEKDAY_SQL} AS weekday FROM target
          WHERE order_dow IS NOT NULL),
c AS (SELECT order_dow, weekday, count(*) AS n FROM named GROUP BY ALL),
codes AS (SELECT DISTINCT order_dow FROM named),
names AS (SELECT DISTINCT weekday FROM named)
SELECT codes.order_dow, names.weekday, coalesce(c.n, 0) AS n
FROM codes CROSS JOIN names LEFT JOIN c ON c.order_dow = codes.order_dow AND c.weekday = names.weekday
"""

HOURLY_DEPARTMENT_MIX_SQL = f"""
WITH {CLEAN_CTES}, {TARGET_LINES_CTE},
c AS (SELECT {WEEKDAY_SQL} AS weekday, t.order_hour_of_day AS hour, d.department,
             count(*) AS n_lines
      FROM target t LEFT JOIN products p ON t.product_id = p.product_id
           LEFT JOIN departments d ON p.department_id = d.department_id
      GROUP BY ALL)
SELECT weekday, hour, department, n_lines,
       100.0 * n_lines / sum(n_lines) OVER (PARTITION BY weekday, hour) AS pct_lines FROM c
"""

BASKET_SIZE_BY_HOUR_SQL = f"""
WITH {CLEAN_CTES},
s AS (SELECT order_id, count(*) AS size FROM train_lines GROUP BY order_id),
po AS (SELECT {WEEKDAY_SQL} AS weekday, o.order_hour_of_day AS hour, s.size
       FROM s JOIN train_orders o ON s.order_id = o.order_id)
SELECT weekday, hour, count(*) AS n_orders, avg(size) AS mean_size,
       quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.5) AS median,
       quantile_cont(size, 0.75) AS q3
FROM po GROUP BY ALL
"""
