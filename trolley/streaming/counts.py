"""Running counts over streams of lines and orders.

Lines may arrive in any order and in batches of any size, and an exact
repeat of a line may arrive much later than the original. Each job writes the
rows of a batch that no earlier batch brought, counts them, and adds the
counts to those of the batch before. The result is bounded by the number of
groups (aisles, departments, weekday-hour cells), so each micro-batch writes the
complete table and the newest committed batch is the current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trolley.functions.calendar import weekday_name
from trolley.plans.cleaning_sql import WEEKDAY_SQL
from trolley.session import job_dir
from trolley.sources.schemas import ORDER_LINES, ORDERS
from trolley.sources.shop import read_table
from trolley.streaming.runner import (committed_batches, read_stream, run_until_caught_up, stream_source_path,
                                      write_batch, write_new_rows)


def product_line_counts(lines: DataFrame) -> DataFrame:
    """Lines and reorders per product, so that the catalog is joined to products and not to lines."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                           F.count_if(F.col("reordered") == 1).alias("n_reordered"))


def aisle_reorder_counts(lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Distinct ``lines`` per aisle and how many were reorders."""
    enriched = (product_line_counts(lines).join(products.select("product_id", "aisle_id"), "product_id", "left")
                .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left"))
    return enriched.groupBy("aisle").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_reordered").alias("n_reordered"))


def department_line_counts(lines: DataFrame, products: DataFrame,
                           departments: DataFrame) -> DataFrame:
    enriched = (product_line_counts(lines).join(products.select("product_id", "department_id"), "product_id", "left")
                .join(departments.select("department_id", "department"), "department_id", "left"))
    return enriched.groupBy("department").agg(F.sum("n_lines").alias("n_lines"))


def order_hour_counts(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(weekday_name("order_dow").alias("weekday"),
                           F.col("order_hour_of_day").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


#: What the counts need to know of a line and of an order.
LINE_COLUMNS = StructType([ORDER_LINES[c] for c in ("order_id", "product_id", "reordered")])
ORDER_COLUMNS = StructType([ORDERS[c] for c in ("order_id", "order_dow", "order_hour_of_day")])


def run_counts(spark: SparkSession, data_dir: str, name: str, schema: StructType, keys: list[str],
               count: Callable[[DataFrame], DataFrame], state_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Add what table ``name`` brought since the last run to its counts; return the current counts.

    ``count`` gives the counts (columns named ``n_...``) of distinct rows.
    """
    seen, results = f"{state_dir}/seen", f"{state_dir}/counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = write_new_rows(batch, batch_id, keys, seen, deal=True)
        earlier = [path for b, path in committed_batches(session, results) if b < batch_id]

        def total() -> DataFrame:
            counts = count(new)
            if earlier:
                counts = counts.union(session.read.parquet(earlier[-1]))
            groups = [c for c in counts.columns if not c.startswith("n_")]
            return counts.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in groups])

        write_batch(session, results, batch_id, total)

    stream = read_stream(spark, stream_source_path(spark, data_dir, name), schema, max_files_per_trigger)
    run_until_caught_up(stream, merge, f"{state_dir}/progress")
    batches = committed_batches(spark, results)
    return spark.read.parquet(batches[-1][1]) if batches else count(spark.createDataFrame([], schema))


def stream_aisle_reorder_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Line and reorder counts per aisle over the prior lines read as a stream."""
    state = state_dir or job_dir(spark, "running_aisle_counts", data_dir)
    products, aisles = (read_table(spark, data_dir, name) for name in ("products", "aisles"))
    return run_counts(spark, data_dir, "order_lines_prior", LINE_COLUMNS, ["order_id", "product_id"],
                      lambda lines: aisle_reorder_counts(lines, products, aisles), state, max_files_per_trigger)


def stream_department_volume(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Line counts per department over the prior lines read as a stream."""
    state = state_dir or job_dir(spark, "running_department_counts", data_dir)
    products, departments = (read_table(spark, data_dir, name) for name in ("products", "departments"))
    return run_counts(spark, data_dir, "order_lines_prior", LINE_COLUMNS, ["order_id", "product_id"],
                      lambda lines: department_line_counts(lines, products, departments), state, max_files_per_trigger)


def stream_order_hour_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Order counts per weekday and hour over the orders read as a stream."""
    state = state_dir or job_dir(spark, "running_hour_counts", data_dir)
    return run_counts(spark, data_dir, "shop_orders", ORDER_COLUMNS, ["order_id"], order_hour_counts, state, max_files_per_trigger)


# Reference SQL (DuckDB dialect): the counts once the whole stream is in.

STREAM_AISLE_REORDER_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines_prior)
SELECT a.aisle, count(*) AS n_lines, count(*) FILTER (WHERE l.reordered = 1) AS n_reordered
FROM l LEFT JOIN products p ON l.product_id = p.product_id
     LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
GROUP BY a.aisle
"""

STREAM_DEPARTMENT_VOLUME_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines_prior)
SELECT d.department, count(*) AS n_lines
FROM l LEFT JOIN products p ON l.product_id = p.product_id
     LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department
"""

STREAM_ORDER_HOUR_COUNTS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_dow, order_hour_of_day FROM shop_orders)
SELECT {WEEKDAY_SQL} AS weekday, order_hour_of_day AS hour, count(*) AS n_orders
FROM o GROUP BY ALL
"""
