"""Basket mining: transactions, item support and association rules.

Transactions come either from the basket text file (one basket per line,
space-separated, quoted items) or from the prior orders (the distinct
products of each order). Every basket counts in the support denominator,
empty ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.functions.baskets import basket_items, basket_line
from trolley.operators import itemsets
from trolley.operators.quantiles import histogram, quantiles_from_histogram
from trolley.plans.cleaning_sql import CLEAN_CTES
from trolley.session import job_dir
from trolley.sources.shop import load_shop, read_table
from trolley.sources.tables import RunFolder, write_attempt

MIN_SUPPORT = 0.007
MIN_CONFIDENCE = 0.25


# ---------------------------------------------------------------------------
# Transactions
# ---------------------------------------------------------------------------

def parsed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(basket_no, items, n_items) from the basket text lines."""
    text = read_table(spark, data_dir, "basket_text")
    return text.select("basket_no", basket_items("line").alias("items")).withColumn(
        "n_items", F.size("items"))


def read_basket_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every basket line into its distinct items in code-point order."""
    return parsed_baskets(spark, data_dir)


def write_basket_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each basket as one normalised text line (quoted items, one space).

    The text file keeps basket order: lines are range-partitioned and sorted
    by basket number before writing, so part files concatenate in order.
    Returns (basket_no, line).
    """
    text = read_table(spark, data_dir, "basket_text")
    lines = text.select("basket_no", basket_line(basket_items("line", trim=True)).alias("line"))
    run = RunFolder.open(spark, out_dir or job_dir(spark, "write_basket_file", data_dir))
    write_attempt(lines.orderBy("basket_no").select("line"), run.table_dir("baskets"), fmt="text")
    run.commit()
    return lines


def baskets_from_orders_of(shop) -> DataFrame:
    prior = shop.orders_in("prior").select("order_id")
    lines = shop.prior_lines.join(prior, "order_id", "left_semi")
    return (lines.groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
            .withColumn("n_items", F.size("items")))


def baskets_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket of distinct product ids per prior order that has lines."""
    return baskets_from_orders_of(load_shop(spark, data_dir))


# ---------------------------------------------------------------------------
# Summaries and item support
# ---------------------------------------------------------------------------

def basket_summary_of(baskets: DataFrame) -> DataFrame:
    """One row of basket statistics; the distinct item count and the size
    quartiles are scalar subqueries over the same baskets."""
    sizes = quantiles_from_histogram(histogram(baskets, "n_items"), "n_items",
                                     {"q1": 0.25, "median": 0.5, "q3": 0.75})
    n_items = (baskets.select(F.explode("items").alias("item")).distinct()
               .agg(F.count(F.lit(1)).alias("n_items")).scalar())
    totals = baskets.agg(
        F.count(F.lit(1)).alias("n_baskets"), F.sum("n_items").alias("_occurrences"),
        F.avg("n_items").alias("mean_size"), F.min("n_items").alias("min_size"),
        F.max("n_items").alias("max_size"))
    return totals.select(
        "n_baskets", n_items.alias("n_items"),
        F.try_divide(F.col("_occurrences").cast("double"),
                     (F.col("n_baskets") * n_items).cast("double")).alias("density"),
        "mean_size", "min_size", sizes.select("q1").scalar().alias("q1"),
        sizes.select("median").scalar().alias("median"),
        sizes.select("q3").scalar().alias("q3"), "max_size")


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket and item counts, density and basket size statistics."""
    return basket_summary_of(parsed_baskets(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return (parsed_baskets(spark, data_dir).groupBy(F.col("n_items").alias("size"))
            .agg(F.count(F.lit(1)).alias("n_baskets")))


def inspect_baskets(spark: SparkSession, data_dir: str, i: int = 1, j: int = 6) -> DataFrame:
    """Baskets at positions ``i``..``j`` in basket-number order (a take-ordered of j)."""
    first = parsed_baskets(spark, data_dir).orderBy("basket_no").limit(j)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy("basket_no"))
                                .cast("long"))
    return numbered.filter(F.col("position") >= i).select("basket_no", "position", "items")


def item_support_of(baskets: DataFrame) -> DataFrame:
    n = baskets.agg(F.count(F.lit(1)).alias("_n")).scalar()
    counts = (baskets.select(F.explode("items").alias("item")).groupBy("item")
              .agg(F.count(F.lit(1)).alias("n_baskets")))
    return counts.withColumn("support", F.col("n_baskets") / n.cast("double"))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all baskets holding each item."""
    return item_support_of(parsed_baskets(spark, data_dir))


def chosen_item_support(spark: SparkSession, data_dir: str, i: int = 1, j: int = 6) -> DataFrame:
    """Support of the items at positions ``i``..``j`` of all items in code-point order."""
    first = item_support(spark, data_dir).orderBy("item").limit(j)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy("item")).cast("long"))
    return numbered.filter(F.col("position") >= i).select("position", "item", "n_baskets", "support")


def frequent_items(spark: SparkSession, data_dir: str, s: float = 0.10) -> DataFrame:
    baskets = parsed_baskets(spark, data_dir)
    n = baskets.agg(F.count(F.lit(1)).alias("_n")).scalar()
    support = item_support_of(baskets)
    return (support.filter(F.col("n_baskets") >= F.lit(float(s)) * n.cast("double"))
            .select("item", "support"))


def top_items(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Exactly the ``n`` items of highest support (ties broken by item)."""
    support = item_support(spark, data_dir)
    return support.orderBy(F.desc("n_baskets"), "item").limit(n).select("item", "support")


# ---------------------------------------------------------------------------
# Item sets and rules
# ---------------------------------------------------------------------------

def _mined(baskets: DataFrame, s: float, c: float):
    baskets = baskets.select("items")
    n = baskets.count()
    return itemsets.mine(baskets, "items", s, c), n


def frequent_itemsets(spark: SparkSession, data_dir: str, s: float = MIN_SUPPORT) -> DataFrame:
    """All sets of 1-10 items held by at least ``s`` of the baskets."""
    model, n = _mined(parsed_baskets(spark, data_dir), s, MIN_CONFIDENCE)
    return itemsets.frequent_itemsets(model, n)


def maximal_itemsets(spark: SparkSession, data_dir: str, s: float = MIN_SUPPORT,
                     out_dir: str | None = None) -> DataFrame:
    """The frequent sets that no other frequent set contains: what is bought together, in short."""
    run = RunFolder.open(spark, out_dir or job_dir(spark, "maximal_itemsets", data_dir))
    sets = run.table("itemsets", lambda: frequent_itemsets(spark, data_dir, s))
    run.commit()
    return itemsets.maximal_sets(sets)


def association_rules(spark: SparkSession, data_dir: str, s: float = MIN_SUPPORT,
                      c: float = MIN_CONFIDENCE, out_dir: str | None = None) -> DataFrame:
    """Rules X => y from the basket text; the rule table is written.

    The parsed baskets are written first: FP-Growth reads its input in
    several passes (row count, item counts, conditional trees), and each
    pass then re-reads that table instead of re-parsing the text.
    """
    run = RunFolder.open(spark, out_dir or job_dir(spark, "association_rules", data_dir))
    baskets = run.table("baskets", lambda: parsed_baskets(spark, data_dir).select("items"))
    rules = _written_rules(run, baskets, s, c)
    run.commit()
    return rules


def _written_rules(run: RunFolder, baskets: DataFrame, s: float, c: float) -> DataFrame:
    """Mine written ``baskets``; write the item sets, then the rules derived from them."""
    model, n = _mined(baskets, s, c)
    sets = run.table("itemsets", lambda: itemsets.frequent_itemsets(model, n))
    return run.table("rules", lambda: itemsets.rules_from_itemsets(sets, n, c))


def _rule_order():
    return [F.size("antecedent") + 1, F.array_join("antecedent", " "), "consequent"]


def inspect_rules(spark: SparkSession, data_dir: str, i: int = 1, j: int = 2,
                  s: float = MIN_SUPPORT, c: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules at positions ``i``..``j`` ordered by size, antecedent text and consequent."""
    model, n = _mined(parsed_baskets(spark, data_dir), s, c)
    rules = itemsets.association_rules(model, n)
    first = rules.orderBy(*_rule_order()).limit(j)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy(*_rule_order()))
                                .cast("long"))
    return numbered.filter(F.col("position") >= i).select(
        "position", "antecedent", "consequent", "support", "confidence", "lift")


def top_rules_by_lift(spark: SparkSession, data_dir: str, k: int = 4, s: float = MIN_SUPPORT,
                      c: float = MIN_CONFIDENCE) -> DataFrame:
    model, n = _mined(parsed_baskets(spark, data_dir), s, c)
    rules = itemsets.association_rules(model, n)
    return (rules.orderBy(F.desc("lift"), *_rule_order()).limit(k)
            .select("antecedent", "consequent", "support", "confidence", "lift"))


def order_product_rules(spark: SparkSession, data_dir: str, s: float = MIN_SUPPORT,
                        c: float = MIN_CONFIDENCE, out_dir: str | None = None) -> DataFrame:
    """Product rules mined from the prior orders' baskets; the rule table is written.

    Building the baskets deduplicates and groups the largest table, so they
    are written once and FP-Growth's passes read that table back rather than
    rebuilding the baskets for each pass.
    """
    run = RunFolder.open(spark, out_dir or job_dir(spark, "order_product_rules", data_dir))
    baskets = run.table("baskets", lambda: baskets_from_orders_of(
        load_shop(spark, data_dir)).select("items"))
    rules = _written_rules(run, baskets, s, c)
    run.commit()
    return rules


def held_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count the baskets (``items``) that hold each rule's antecedent, and its consequent too.

    A basket can only hold an antecedent if it holds its rarest item, so baskets
    meet the antecedents through that item alone. Each antecedent is looked up
    once, however many rules it has.
    """
    held = baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    antecedents = (rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("item"))
                   .join(held, "item", "left").groupBy("antecedent")
                   .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "item"))["item"].alias("item")))
    met = (baskets.select("items", F.explode("items").alias("item")).join(antecedents, "item")
           .filter(F.size(F.array_except("antecedent", "items")) == 0).select("antecedent", "items"))
    return (rules.select("antecedent", "consequent").join(met, "antecedent").groupBy("antecedent", "consequent")
            .agg(F.count(F.lit(1)).alias("n_antecedent"), F.count_if(F.array_contains("items", F.col("consequent"))).alias("n_both")))


def confirm_product_rules(spark: SparkSession, data_dir: str, s: float = MIN_SUPPORT, c: float = MIN_CONFIDENCE,
                          out_dir: str | None = None) -> DataFrame:
    """Whether the rules mined from past baskets still hold in the target orders that followed.

    Every mined rule has a row with its confidence and lift then and now; now they
    are NULL if no target basket holds what they need.
    """
    run = RunFolder.open(spark, out_dir or job_dir(spark, "confirm_product_rules", data_dir))
    shop = load_shop(spark, data_dir)
    rules = order_product_rules(spark, data_dir, s, c, out_dir=f"{run.path}/mined")
    targets = shop.train_lines.join(shop.orders_in("train").select("order_id"), "order_id", "left_semi")
    baskets = run.table("target_baskets", lambda: targets.groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    run.commit()
    n = F.lit(float(baskets.count()))
    singles = baskets.select(F.explode("items").alias("consequent")).groupBy("consequent").agg(F.count(F.lit(1)).alias("n_consequent"))
    counted = rules.join(held_rules(rules, baskets), ["antecedent", "consequent"], "left").join(singles, "consequent", "left")
    n_antecedent, n_both = (F.coalesce(name, F.lit(0).cast("long")) for name in ("n_antecedent", "n_both"))
    confidence = F.try_divide(n_both.cast("double"), n_antecedent)
    return counted.select("antecedent", "consequent", "confidence", "lift", n_antecedent.alias("n_antecedent"), n_both.alias("n_both"),
                          confidence.alias("target_confidence"), F.try_divide(confidence * n, F.col("n_consequent")).alias("target_lift"))


def rule_mining_run(spark: SparkSession, data_dir: str, s: float = MIN_SUPPORT,
                    c: float = MIN_CONFIDENCE, out_dir: str | None = None) -> DataFrame:
    """Parse the basket text, mine, and write baskets, item sets and rules; report counts."""
    run = RunFolder.open(spark, out_dir or job_dir(spark, "rule_mining_run", data_dir))
    baskets = run.table("baskets", lambda: parsed_baskets(spark, data_dir))
    model, n = _mined(baskets, s, c)
    sets = run.table("itemsets", lambda: itemsets.frequent_itemsets(model, n))
    rules = run.table("rules", lambda: itemsets.rules_from_itemsets(sets, n, c))
    n_items = baskets.select(F.explode("items")).distinct().count()
    counts = (n, n_items, sets.count(), rules.count())
    run.commit(dict(zip(["n_baskets", "n_items", "n_itemsets", "n_rules"], counts)))
    return spark.createDataFrame([counts], "n_baskets bigint, n_items bigint, "
                                           "n_itemsets bigint, n_rules bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_PARSED_CTE = r"""
parsed AS (
  SELECT basket_no, list_sort(list_distinct(list_transform(
           regexp_extract_all(coalesce(line, ''), '"(?:[^"]|"")*"|[^ ]+'),
           lambda t: CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                     THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END))) AS items
  FROM basket_text),
baskets AS (SELECT basket_no, items, len(items) AS n_items FROM parsed),
support AS (SELECT item, count(*) AS n_baskets,
                   count(*) / (SELECT count(*) FROM baskets) AS support
            FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item)
"""

READ_BASKET_FILE_SQL = f"""WITH {_PARSED_CTE}
SELECT basket_no, items, n_items FROM baskets
"""

WRITE_BASKET_FILE_SQL = f"""WITH {_PARSED_CTE}
SELECT basket_no, array_to_string(list_transform(list_sort(list_distinct(
         list_transform(items, lambda x: trim(x)))),
         lambda x: '"' || replace(x, '"', '""') || '"'), ' ') AS line
FROM baskets
"""

BASKET_SIZE_HISTOGRAM_SQL = f"""WITH {_PARSED_CTE}
SELECT n_items AS size, count(*) AS n_baskets FROM baskets GROUP BY n_items
"""

BASKET_SUMMARY_SQL = f"""WITH {_PARSED_CTE}
SELECT count(*) AS n_baskets, (SELECT count(*) FROM support) AS n_items,
       sum(n_items) / (count(*) * (SELECT count(*) FROM support)) AS density,
       avg(n_items) AS mean_size, min(n_items) AS min_size,
       quantile_cont(n_items, 0.25) AS q1, quantile_cont(n_items, 0.5) AS median,
       quantile_cont(n_items, 0.75) AS q3, max(n_items) AS max_size
FROM baskets
"""

INSPECT_BASKETS_SQL = f"""WITH {_PARSED_CTE}
SELECT basket_no, position, items FROM (
  SELECT basket_no, row_number() OVER (ORDER BY basket_no) AS position, items FROM baskets)
WHERE position BETWEEN 1 AND 6
"""

ITEM_SUPPORT_SQL = f"""WITH {_PARSED_CTE}
SELECT item, n_baskets, support FROM support
"""

CHOSEN_ITEM_SUPPORT_SQL = f"""WITH {_PARSED_CTE}
SELECT position, item, n_baskets, support FROM (
  SELECT *, row_number() OVER (ORDER BY item) AS position FROM support)
WHERE position BETWEEN 1 AND 6
"""

FREQUENT_ITEMS_SQL = f"""WITH {_PARSED_CTE}
SELECT item, support FROM support WHERE n_baskets >= 0.10 * (SELECT count(*) FROM baskets)
"""

BASKETS_FROM_ORDERS_SQL = f"""
WITH {CLEAN_CTES}
SELECT order_id, list_sort(list_distinct(list(product_id))) AS items,
       len(list_distinct(list(product_id))) AS n_items
FROM prior_lines WHERE order_id IN (SELECT order_id FROM orders_c WHERE eval_set = 'prior')
GROUP BY order_id
"""
