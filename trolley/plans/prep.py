"""Loading, validating and splitting the shop tables.

These jobs run before any analysis: they read the raw tables with declared
schemas, count what cleaning keeps, quarantine rule violations, split orders
by evaluation set and list the labelled users whose last order is a target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.plans.cleaning_sql import CLEAN_CTES
from trolley.session import job_dir
from trolley.sources.schemas import SHOP_TABLES
from trolley.sources.shop import Shop, clean_orders, dedupe, load_shop, read_table
from trolley.sources.tables import RunFolder, materialize


def load_shop_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the seven shop tables, write each cleaned table, report rows read and kept.

    Reading fails on a missing or retyped declared column. Cleaning counts
    each exact repeat row once (``eval_set`` normalised first, nothing else
    changed); the cleaned tables are written for later jobs.
    """
    run = RunFolder.open(spark, out_dir or job_dir(spark, "load_shop_tables", data_dir))
    rows = []
    for name in SHOP_TABLES:
        raw = read_table(spark, data_dir, name)
        if name == "shop_orders":
            cleaned = clean_orders(raw)
        else:
            cleaned = dedupe(raw, name)
        kept = run.table(name, lambda cleaned=cleaned: cleaned)
        rows.append((name, raw.count(), kept.count()))
    run.commit({"tables": [r[0] for r in rows]})
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint")


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

LINE_KEYS = ["order_id", "product_id"]


def checked_lines(shop: Shop, raw_prior: DataFrame, raw_train: DataFrame) -> DataFrame:
    """The lines of both tables, one row for each order and product, with all that the checks ask of a line.

    ``line_table`` names the table, ``n_versions`` counts the distinct rows, ``in_prior``
    says whether the order is a prior one (NULL: there is no such order), and
    ``known_product`` whether the catalog has the product. All comes from one
    shuffle of the lines, by order.
    """
    raw = (raw_prior.withColumn("line_table", F.lit("prior"))
           .unionByName(raw_train.withColumn("line_table", F.lit("train"))))
    lines = (raw.repartition("order_id").distinct().groupBy("line_table", *LINE_KEYS)
             .agg(F.first("add_to_cart_order").alias("add_to_cart_order"), F.first("reordered").alias("reordered"),
                  F.count(F.lit(1)).alias("n_versions")))
    is_prior = F.coalesce(F.col("eval_set") == "prior", F.lit(False))
    orders = shop.orders.groupBy("order_id").agg(F.max(is_prior).alias("in_prior"))
    products = shop.products.select("product_id", F.lit(True).alias("known_product")).distinct()
    return (lines.join(orders, "order_id", "left").join(products, "product_id", "left")
            .withColumn("known_product", F.coalesce("known_product", F.lit(False))))


def violations(shop: Shop, checked: DataFrame) -> dict[str, DataFrame]:
    """The offending rows of each check, keyed by check name; ``checked`` are the ``checked_lines``."""
    orders = shop.orders
    lines = checked.select(*LINE_KEYS, "add_to_cart_order", "reordered", "line_table", "in_prior", "known_product")
    first_lines = (checked.filter("line_table = 'prior' AND in_prior").groupBy("order_id")
                   .agg(F.count_if(F.col("add_to_cart_order") == 1).alias("n_first_lines"),
                        F.count(F.lit(1)).alias("n_lines")))
    valid_sets = F.coalesce(F.col("eval_set").isin("prior", "train", "test"), F.lit(False))
    dow, hour = F.col("order_dow"), F.col("order_hour_of_day")
    return {
        "bad_eval_set": orders.filter(~valid_sets),
        "bad_weekday": orders.filter(dow.isNull() | (dow < 0) | (dow > 6)),
        "bad_hour": orders.filter(hour.isNull() | (hour < 0) | (hour > 23)),
        "orphan_line": lines.filter("in_prior IS NULL").drop("in_prior", "known_product"),
        "unknown_product": lines.filter("NOT known_product").drop("in_prior", "known_product"),
        "no_first_line": first_lines.filter(F.col("n_first_lines") == 0),
        "two_first_lines": first_lines.filter(F.col("n_first_lines") > 1),
        "repeated_line": checked.filter("n_versions > 1").select(*LINE_KEYS, "n_versions", "line_table"),
    }


def validate_shop_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rule violations and quarantine the offending rows, one folder per check.

    The valid orders and lines (those failing no row check) are written next
    to the quarantine for later jobs. Returns all eight checks, 0 when clean.
    """
    shop = load_shop(spark, data_dir)
    raw_prior = read_table(spark, data_dir, "order_lines_prior")
    raw_train = read_table(spark, data_dir, "order_lines_train")
    run = RunFolder.open(spark, out_dir or job_dir(spark, "validate_shop_tables", data_dir))
    checked = materialize(checked_lines(shop, raw_prior, raw_train), "checked_lines")
    checks = violations(shop, checked)
    counts = []
    for name, bad in checks.items():
        counts.append((name, run.table(f"quarantine/{name}", lambda bad=bad: bad).count()))

    bad_orders = reduce(DataFrame.unionByName, [
        run.read(f"quarantine/{c}").select("order_id")
        for c in ("bad_eval_set", "bad_weekday", "bad_hour")])
    run.table("valid/shop_orders", lambda: shop.orders.join(bad_orders, "order_id", "left_anti"))
    valid = checked.filter("in_prior IS NOT NULL AND known_product")
    for table in ("prior", "train"):
        run.table(f"valid/order_lines_{table}",
                  lambda table=table: valid.filter(F.col("line_table") == table).select(*LINE_KEYS, "add_to_cart_order", "reordered"))
    run.commit({"checks": dict(counts)})
    return spark.createDataFrame(counts, "check string, n_bad bigint")


def split_eval_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned orders partitioned by ``eval_set``; count orders and users per set.

    Later jobs that read one set from the written table touch only that
    set's folder (partition pruning).
    """
    shop = load_shop(spark, data_dir)
    run = RunFolder.open(spark, out_dir or job_dir(spark, "split_eval_sets", data_dir))
    run.table("orders", lambda: shop.orders, partition_by=["eval_set"])
    run.commit()
    # a partition folder can't tell an empty eval_set from a missing one
    return (shop.orders.groupBy("eval_set")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("user_id").alias("n_users")))


def preview_orders(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` distinct order rows by order id, ``eval_set`` as stored."""
    raw = dedupe(read_table(spark, data_dir, "shop_orders"), "shop_orders")
    return raw.orderBy("order_id").limit(n)


# ---------------------------------------------------------------------------
# Labelled users and their history
# ---------------------------------------------------------------------------

def target_orders_of(shop: Shop) -> DataFrame:
    """Each user's target order and its gap. With several train orders the
    one with the highest order number (then lowest order id) is the target."""
    train = shop.orders_in("train")
    return (train.groupBy("user_id")
            .agg(F.max_by(F.struct("order_id", "days_since_prior_order"),
                          F.struct(F.col("order_number"), -F.col("order_id"))).alias("t"))
            .select("user_id", F.col("t.order_id").alias("target_order_id"),
                    F.col("t.days_since_prior_order").alias("target_gap")))


def labelled_users_of(shop: Shop) -> DataFrame:
    """One row per user with a train order: the target order, its gap, and
    the number of prior orders."""
    n_prior = (shop.orders_in("prior").groupBy("user_id")
               .agg(F.count_distinct("order_id").alias("n_prior")))
    return (target_orders_of(shop).join(n_prior, "user_id", "left")
            .select("user_id", "target_order_id", "target_gap",
                    F.coalesce("n_prior", F.lit(0).cast("long")).alias("n_prior")))


def labelled_prior_orders(shop: Shop) -> DataFrame:
    """Prior orders of users who have a train order."""
    labelled = shop.orders_in("train").select("user_id")
    return shop.orders_in("prior").join(labelled, "user_id", "left_semi")


def labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_users_of(load_shop(spark, data_dir))


def orders_with_lines_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (orders.join(lines, "order_id", "left")
            .select("order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
                    "days_since_prior_order", "product_id", "add_to_cart_order", "reordered"))


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior orders of labelled users left-joined to their lines; an order
    without lines keeps one row with NULL line columns."""
    shop = load_shop(spark, data_dir)
    return orders_with_lines_of(labelled_prior_orders(shop), shop.prior_lines)


def labelled_history_of(shop: Shop) -> DataFrame:
    cols = ["user_id", "order_id", "order_number", "days_since_prior_order",
            "product_id", "add_to_cart_order", "reordered"]
    history = (shop.prior_lines.join(labelled_prior_orders(shop), "order_id")
               .select(F.lit("history").alias("set"), *cols))
    target = (shop.train_lines.join(shop.orders_in("train"), "order_id")
              .select(F.lit("target").alias("set"), *cols))
    return history.unionByName(target)


def labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines (set 'history') and target lines (set 'target') of labelled users."""
    return labelled_history_of(load_shop(spark, data_dir))


def export_user_history(spark: SparkSession, data_dir: str, user_ids: list[int] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write the prior-order lines of some users as headed CSV; return what reads back.

    ``user_ids`` defaults to the three smallest user ids, chosen inside the
    plan (a take-ordered of three) rather than on the driver.
    """
    from trolley.sources.csv_io import read_csv, write_csv
    shop = load_shop(spark, data_dir)
    if user_ids is None:
        users = shop.orders.select("user_id").distinct().orderBy("user_id").limit(3)
    else:
        users = spark.createDataFrame([(int(u),) for u in user_ids], "user_id bigint")
    orders = shop.orders_in("prior").join(users, "user_id", "left_semi")
    history = (orders.join(shop.prior_lines, "order_id", "left")
               .select("user_id", "order_id", "order_number", "days_since_prior_order",
                       "product_id", "add_to_cart_order", "reordered"))
    run = RunFolder.open(spark, out_dir or job_dir(spark, "export_user_history", data_dir))
    path = write_csv(history, run.table_dir("user_history"))
    run.commit()
    return read_csv(spark, path, history.schema)


# ---------------------------------------------------------------------------
# Snapshots and exports
# ---------------------------------------------------------------------------

def _cleaned_tables(shop: Shop) -> dict[str, DataFrame]:
    return {
        "shop_orders": shop.orders,
        "order_lines_prior": shop.prior_lines,
        "order_lines_train": shop.train_lines,
        "products": shop.products,
        "aisles": shop.aisles,
        "departments": shop.departments,
    }


def snapshot_prepared_tables(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Save the six cleaned tables as one snapshot; report rows and columns saved."""
    from trolley.sources.snapshot import save_snapshot
    root = out_dir or job_dir(spark, "snapshot_prepared_tables", data_dir)
    manifest = save_snapshot(spark, root, _cleaned_tables(load_shop(spark, data_dir)))
    return spark.createDataFrame(
        [(e["table_name"], e["n_rows"], e["n_columns"]) for e in manifest],
        "table_name string, n_rows bigint, n_columns int")


def restore_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the cleaned orders as a snapshot, then restore them as a fresh job would.

    The restore reads only what the snapshot's manifest vouches for and
    raises ``IncompleteSnapshot`` for a missing or half-written snapshot.
    """
    from trolley.sources.snapshot import restore_table, save_snapshot
    root = out_dir or job_dir(spark, "restore_snapshot", data_dir)
    save_snapshot(spark, root, {"shop_orders": load_shop(spark, data_dir).orders})
    return restore_table(spark, root, "shop_orders")


def export_table_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the products table as headed CSV and return it read back with its schema."""
    from trolley.sources.csv_io import read_csv, write_csv
    products = read_table(spark, data_dir, "products")
    run = RunFolder.open(spark, out_dir or job_dir(spark, "export_table_csv", data_dir))
    path = write_csv(products, run.table_dir("products"))
    run.commit()
    return read_csv(spark, path, products.schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

SPLIT_EVAL_SETS_SQL = f"""
WITH {CLEAN_CTES}
SELECT eval_set, count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users
FROM orders_c GROUP BY eval_set
"""

PREVIEW_ORDERS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM shop_orders) ORDER BY order_id LIMIT 6
"""

LABELLED_USERS_SQL = f"""
WITH {CLEAN_CTES},
t AS (SELECT user_id, order_id, days_since_prior_order,
             row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id) AS rn
      FROM train_orders),
p AS (SELECT user_id, count(DISTINCT order_id) AS n_prior FROM orders_c
      WHERE eval_set = 'prior' GROUP BY user_id)
SELECT t.user_id, t.order_id AS target_order_id, t.days_since_prior_order AS target_gap,
       coalesce(p.n_prior, 0) AS n_prior
FROM t LEFT JOIN p ON t.user_id = p.user_id WHERE t.rn = 1
"""

LABELLED_PRIOR_CTE = """
lp AS (SELECT * FROM orders_c WHERE eval_set = 'prior'
       AND user_id IN (SELECT user_id FROM train_orders))
"""

ORDERS_WITH_LINES_SQL = f"""
WITH {CLEAN_CTES}, {LABELLED_PRIOR_CTE}
SELECT o.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, l.product_id, l.add_to_cart_order, l.reordered
FROM lp o LEFT JOIN prior_lines l ON o.order_id = l.order_id
"""

LABELLED_HISTORY_SQL = f"""
WITH {CLEAN_CTES}, {LABELLED_PRIOR_CTE}
SELECT 'history' AS set, o.user_id, o.order_id, o.order_number, o.days_since_prior_order,
       l.product_id, l.add_to_cart_order, l.reordered
FROM prior_lines l JOIN lp o ON l.order_id = o.order_id
UNION ALL
SELECT 'target', o.user_id, o.order_id, o.order_number, o.days_since_prior_order,
       l.product_id, l.add_to_cart_order, l.reordered
FROM train_lines l JOIN train_orders o ON l.order_id = o.order_id
"""

EXPORT_USER_HISTORY_SQL = f"""
WITH {CLEAN_CTES},
u AS (SELECT DISTINCT user_id FROM orders_c ORDER BY user_id LIMIT 3),
o AS (SELECT * FROM orders_c WHERE eval_set = 'prior' AND user_id IN (SELECT user_id FROM u))
SELECT o.user_id, o.order_id, o.order_number, o.days_since_prior_order, l.product_id,
       l.add_to_cart_order, l.reordered
FROM o LEFT JOIN prior_lines l ON o.order_id = l.order_id
"""

LOAD_SHOP_TABLES_SQL = r"""
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, user_id,
     lower(regexp_replace(eval_set, '^\s+|\s+$', '', 'g')), order_number, order_dow,
     order_hour_of_day, days_since_prior_order FROM shop_orders)) AS rows_kept
UNION ALL SELECT 'order_lines_prior', (SELECT count(*) FROM order_lines_prior),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_prior))
UNION ALL SELECT 'order_lines_train', (SELECT count(*) FROM order_lines_train),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_train))
UNION ALL SELECT 'products', (SELECT count(*) FROM products),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'aisles', (SELECT count(*) FROM aisles),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM aisles))
UNION ALL SELECT 'departments', (SELECT count(*) FROM departments),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM departments))
UNION ALL SELECT 'basket_text', (SELECT count(*) FROM basket_text),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_text))
"""

VALIDATE_SHOP_TABLES_SQL = f"""
WITH {CLEAN_CTES},
lines AS (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines),
fl AS (SELECT order_id, count(*) FILTER (WHERE add_to_cart_order = 1) AS nf
       FROM prior_lines WHERE order_id IN (SELECT order_id FROM orders_c WHERE eval_set = 'prior')
       GROUP BY order_id),
rep AS (SELECT order_id, product_id FROM prior_lines GROUP BY ALL HAVING count(*) > 1
        UNION ALL
        SELECT order_id, product_id FROM train_lines GROUP BY ALL HAVING count(*) > 1)
SELECT 'bad_eval_set' AS "check", (SELECT count(*) FROM orders_c
  WHERE coalesce(eval_set NOT IN ('prior', 'train', 'test'), true)) AS n_bad
UNION ALL SELECT 'bad_weekday', (SELECT count(*) FROM orders_c
  WHERE order_dow IS NULL OR order_dow < 0 OR order_dow > 6)
UNION ALL SELECT 'bad_hour', (SELECT count(*) FROM orders_c
  WHERE order_hour_of_day IS NULL OR order_hour_of_day < 0 OR order_hour_of_day > 23)
UNION ALL SELECT 'orphan_line', (SELECT count(*) FROM lines
  WHERE order_id NOT IN (SELECT order_id FROM orders_c))
UNION ALL SELECT 'unknown_product', (SELECT count(*) FROM lines
  WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'no_first_line', (SELECT count(*) FROM fl WHERE nf = 0)
UNION ALL SELECT 'two_first_lines', (SELECT count(*) FROM fl WHERE nf > 1)
UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM rep)
"""

SNAPSHOT_PREPARED_TABLES_SQL = r"""
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT order_id, user_id,
     lower(regexp_replace(eval_set, '^\s+|\s+$', '', 'g')), order_number, order_dow,
     order_hour_of_day, days_since_prior_order FROM shop_orders)) AS n_rows, 7 AS n_columns
UNION ALL SELECT 'order_lines_prior', (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_prior)), 4
UNION ALL SELECT 'order_lines_train', (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_train)), 4
UNION ALL SELECT 'products', (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), 4
UNION ALL SELECT 'aisles', (SELECT count(*) FROM (SELECT DISTINCT * FROM aisles)), 3
UNION ALL SELECT 'departments', (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)), 2
"""

RESTORE_SNAPSHOT_SQL = f"""
WITH {CLEAN_CTES}
SELECT * FROM orders_c
"""

EXPORT_TABLE_CSV_SQL = """
SELECT * FROM products
"""
