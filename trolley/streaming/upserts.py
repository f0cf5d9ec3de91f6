"""Keyed tables merged batch by batch.

``upsert_orders_table`` keeps one row per order id. Each micro-batch writes the
orders that no earlier batch brought, into a folder of its own that is published
whole, so a replayed batch never adds rows twice.

``upsert_purchase_counts`` keeps (user, product) purchase counts. Each
micro-batch writes the counts of its new lines to a change log, and the keyed
table adds up the rows of each key. Writing a batch costs only its own
rows, not a rewrite of the whole table. Once ``compact_after`` batches have
piled up since the last base table, the rows of every key are added up
as a new base table named after the last batch it covers, so a read takes
the newest base plus only the batches after it. A base is published with
its commit marker last; a stop midway leaves the previous base in use.
Nothing is deleted: older bases and batches stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.session import job_dir
from trolley.sources.tables import committed_attempt, list_dir, write_attempt
from trolley.sources.schemas import ORDER_LINES, ORDERS
from trolley.sources.shop import clean_orders, normalised_eval_set, read_table
from trolley.streaming.runner import (committed_batches, read_stream, run_until_caught_up, stream_source_path,
                                      write_batch, write_new_rows)


def upsert_orders_table(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge order records into a table keyed by order id; return the table."""
    state = state_dir or job_dir(spark, "keyed_orders", data_dir)
    orders = read_stream(spark, stream_source_path(spark, data_dir, "shop_orders"),
                         ORDERS, max_files_per_trigger)
    table = f"{state}/orders"
    run_until_caught_up(orders.withColumn("eval_set", normalised_eval_set()),
                        lambda batch, batch_id: write_new_rows(batch, batch_id, ["order_id"], table), f"{state}/progress")
    batches = committed_batches(spark, table)
    return spark.read.schema(ORDERS).parquet(*[path for _, path in batches]) if batches else spark.createDataFrame([], ORDERS)


def placed_lines(lines: DataFrame, prior_orders: DataFrame) -> DataFrame:
    """The lines of prior orders, with their user and order number."""
    return (lines.select("order_id", "product_id")
            .join(prior_orders.select("order_id", "user_id", "order_number"), "order_id"))


def count_purchases(placed: DataFrame) -> DataFrame:
    """Per (user, product): the orders holding it and the first and last order number, over distinct lines."""
    return placed.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"))


def purchase_count_updates(lines: DataFrame, prior_orders: DataFrame) -> DataFrame:
    """``count_purchases`` over lines that may hold repeats."""
    return count_purchases(placed_lines(lines, prior_orders).dropDuplicates(["order_id", "product_id"]))


def added_up(changes: DataFrame) -> DataFrame:
    """The purchase counts of each (user, product) over all rows of a change log."""
    return changes.groupBy("user_id", "product_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.min("first_order_number").alias("first_order_number"),
        F.max("last_order_number").alias("last_order_number"))


BASE_PREFIX = "upto="
COMPACT_AFTER = 8


def committed_bases(spark: SparkSession, base_dir: str) -> list[tuple[int, str]]:
    """(last batch covered, folder) of every committed base table, oldest first."""
    found = []
    for name in list_dir(spark, base_dir):
        if name.startswith(BASE_PREFIX):
            path = committed_attempt(spark, f"{base_dir.rstrip('/')}/{name}")
            if path is not None:
                found.append((int(name[len(BASE_PREFIX):]), path))
    return sorted(found)


def keyed_changes(spark: SparkSession, state: str) -> tuple[list[str], int, int]:
    """What adds up to the current table: the folders of the newest base and the batches after it.

    Returns (folders, last batch covered, number of batches after the base).
    """
    bases = committed_bases(spark, f"{state}/base")[-1:]
    upto = bases[0][0] if bases else -1
    newer = [(b, path) for b, path in committed_batches(spark, f"{state}/changes") if b > upto]
    return [path for _, path in bases + newer], (newer[-1][0] if newer else upto), len(newer)


def upsert_purchase_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Merge batches of prior lines into purchase counts keyed by user and product.

    Compacts first when ``compact_after`` or more batches follow the newest
    base table.
    """
    state = state_dir or job_dir(spark, "keyed_purchase_counts", data_dir)
    lines = read_stream(spark, stream_source_path(spark, data_dir, "order_lines_prior"),
                        ORDER_LINES, max_files_per_trigger)
    orders = clean_orders(read_table(spark, data_dir, "shop_orders"))
    prior_orders = orders.filter(F.col("eval_set") == "prior")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # joined before repeats are dropped, so that a line which came before its order counts when replayed
        new = write_new_rows(placed_lines(batch, prior_orders), batch_id, ["order_id", "product_id"], f"{state}/seen")
        write_batch(batch.sparkSession, f"{state}/changes", batch_id, lambda: count_purchases(new))

    run_until_caught_up(lines, merge, f"{state}/progress")
    paths, last, n_newer = keyed_changes(spark, state)
    if not paths:
        return count_purchases(placed_lines(spark.createDataFrame([], ORDER_LINES), prior_orders))
    if len(paths) == 1:
        # one base or one batch has a row for each key already
        return spark.read.parquet(*paths)
    if n_newer < compact_after:
        return added_up(spark.read.parquet(*paths))
    return spark.read.parquet(write_attempt(added_up(spark.read.parquet(*paths)), f"{state}/base/{BASE_PREFIX}{last:012d}"))


# Reference SQL (DuckDB dialect): the final tables after every batch.

UPSERT_ORDERS_TABLE_SQL = r"""
SELECT DISTINCT order_id, user_id, lower(regexp_replace(eval_set, '^\s+|\s+$', '', 'g')) AS eval_set,
       order_number, order_dow, order_hour_of_day, days_since_prior_order
FROM shop_orders
"""

UPSERT_PURCHASE_COUNTS_SQL = r"""
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders
           WHERE lower(regexp_replace(eval_set, '^\s+|\s+$', '', 'g')) = 'prior'),
l AS (SELECT DISTINCT order_id, product_id FROM order_lines_prior)
SELECT o.user_id, l.product_id, count(DISTINCT o.order_id) AS n_orders,
       min(o.order_number) AS first_order_number, max(o.order_number) AS last_order_number
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.user_id, l.product_id
"""
