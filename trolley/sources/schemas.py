"""Declared schemas of the shop tables.

Ids are 64-bit, positions and calendar codes 32-bit, the day gap a double.
Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters without inference.
"""

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
    T.StructField("department_id", T.LongType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

BASKET_TEXT = T.StructType([
    T.StructField("basket_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Table name -> declared schema, in the order the loader reports them.
SHOP_TABLES = {
    "shop_orders": ORDERS,
    "order_lines_prior": ORDER_LINES,
    "order_lines_train": ORDER_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "basket_text": BASKET_TEXT,
}

# The column (or columns) whose equal values mark exact copies of a row.
# Deduplicating on these keys is the same as deduplicating whole rows, and
# hashes two longs instead of every column.
COPY_KEYS = {
    "shop_orders": ["order_id"],
    "order_lines_prior": ["order_id", "product_id"],
    "order_lines_train": ["order_id", "product_id"],
    "products": ["product_id"],
    "aisles": ["aisle_id"],
    "departments": ["department_id"],
    "basket_text": ["basket_no"],
}
