"""Reading and cleaning the shop tables.

Every table is read with its declared schema after checking the file's own
schema against it, so a missing or retyped column fails the load instead of
silently turning into NULLs. Cleaning is deliberately minimal: exact repeat
rows count once and ``eval_set`` is trimmed and lower-cased. Everything else
(case and blanks of names, NULL codes, orphan keys) is left for the analyses
and the validation job to handle explicitly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trolley.sources.schemas import COPY_KEYS, SHOP_TABLES
from trolley.sources.snapshot import restore_table, snapshot_tables
from trolley.sources.tables import latest_committed, list_files


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found, declared) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table, checked against its declared schema.

    The file's own schema is read from the Parquet footer and compared with
    the declaration; the table is then used with exactly the declared
    columns, so extra columns are pruned at the scan.
    """
    declared = SHOP_TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


def normalised_eval_set(col: Column | str = "eval_set") -> Column:
    """``eval_set`` with surrounding white space removed and lower-cased."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Count each exact repeat row once.

    The tables promise that rows equal on their copy keys (``COPY_KEYS``) are
    exact copies, so grouping on further columns changes nothing. String
    columns join the grouping keys: a string kept with ``first`` would turn
    the hash aggregate into a sort-based one, and as a key it lets filters on
    it (``eval_set``) run below the dedupe. Numeric columns stay ``first``
    aggregates, which the optimizer drops when a query does not read them,
    so the scan and the shuffle carry only the columns in use (a whole-row
    ``distinct`` would carry every column). Map-side partial aggregation
    collapses copies before the shuffle, so a burst of repeats never reaches
    one reducer whole.
    """
    keys = list(COPY_KEYS[name])
    keys += [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and f.name not in keys]
    return df.dropDuplicates(keys)


def clean_orders(orders: DataFrame) -> DataFrame:
    return dedupe(orders.withColumn("eval_set", normalised_eval_set()), "shop_orders")


class Shop:
    """The cleaned shop tables of one data folder.

    Tables are read on first use, so a job touching two tables never opens
    the other four. Every member is a lazy plan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw_orders(self) -> DataFrame:
        """The orders with exact repeats, for what repeats don't change."""
        return read_table(self.spark, self.data_dir, "shop_orders").withColumn("eval_set", normalised_eval_set())

    @cached_property
    def orders(self) -> DataFrame:
        return dedupe(self.raw_orders, "shop_orders")

    @cached_property
    def raw_prior_lines(self) -> DataFrame:
        """The prior lines with exact repeats, for what repeats don't change."""
        return read_table(self.spark, self.data_dir, "order_lines_prior")

    @cached_property
    def prior_lines(self) -> DataFrame:
        """The distinct prior lines, dealt out by order.

        Most analyses join them to their orders next, which then needs no second
        shuffle. An order has no more distinct lines than there are products.
        """
        return dedupe(self.raw_prior_lines.repartition("order_id"), "order_lines_prior")

    @cached_property
    def raw_train_lines(self) -> DataFrame:
        """The train lines with exact repeats, for what repeats don't change."""
        return read_table(self.spark, self.data_dir, "order_lines_train")

    @cached_property
    def train_lines(self) -> DataFrame:
        return dedupe(self.raw_train_lines, "order_lines_train")

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "products")

    @cached_property
    def aisles(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "aisles")

    @cached_property
    def departments(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "departments")

    def describe_inputs(self, *names: str) -> str:
        """A text that changes whenever one of the named tables does."""
        return "\n".join(line for name in names for line in [name, *list_files(self.spark, table_path(self.data_dir, name))])

    def orders_in(self, eval_set: str) -> DataFrame:
        return self.orders.filter(F.col("eval_set") == eval_set)


class SavedShop(Shop):
    """The shop tables of a snapshot: cleaned when they were saved, and used as they are."""

    def _saved(name: str) -> cached_property:
        return cached_property(lambda self: restore_table(self.spark, self.data_dir, name))

    raw_orders = _saved("shop_orders")
    orders = _saved("shop_orders")
    raw_prior_lines = _saved("order_lines_prior")
    prior_lines = _saved("order_lines_prior")
    raw_train_lines = _saved("order_lines_train")
    train_lines = _saved("order_lines_train")
    products = _saved("products")
    aisles = _saved("aisles")
    departments = _saved("departments")

    def describe_inputs(self, *names: str) -> str:
        return latest_committed(self.spark, self.data_dir).path


def load_shop(spark: SparkSession, data_dir: str) -> Shop:
    """The cleaned order and catalog tables of ``data_dir`` (read on first use).

    ``data_dir`` holds either the raw tables or a snapshot of the prepared
    ones, from which an analysis starts without cleaning again.
    """
    return SavedShop(spark, data_dir) if snapshot_tables(spark, data_dir) else Shop(spark, data_dir)


def target_lines(shop: Shop) -> DataFrame:
    """Distinct train-order lines with the columns of their (cleaned) train order.

    A line whose order is unknown or not a train order keeps NULL order columns.
    """
    train_orders = shop.orders_in("train").drop("eval_set")
    return shop.train_lines.join(train_orders, "order_id", "left")


def enriched_target_lines(shop: Shop) -> DataFrame:
    """Target lines with product, department and aisle attached; no line is lost.

    The catalog tables are small dimensions; the planner broadcasts them when
    their measured size is under the broadcast threshold and shuffles
    otherwise, so nothing here assumes a size.
    """
    products = shop.products
    departments = shop.departments.select("department_id", "department")
    aisles = shop.aisles.select("aisle_id", "aisle")
    return (target_lines(shop)
            .join(products, "product_id", "left")
            .join(departments, "department_id", "left")
            .join(aisles, "aisle_id", "left")
            .select("order_id", "product_id", "add_to_cart_order", "reordered",
                    "user_id", "order_number", "order_dow", "order_hour_of_day",
                    "days_since_prior_order", "product_name", "aisle_id",
                    "department_id", "department", "aisle"))
