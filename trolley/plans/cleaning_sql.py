"""Shared SQL fragments used by the reference SQL of the analyses.

The reference SQL states, in plain SQL over the raw tables, what each analysis
returns; tests run it in DuckDB and compare. These common table expressions
perform the same minimal cleaning as ``trolley.sources.shop``: exact repeat
rows once and ``eval_set`` trimmed of white space and lower-cased.
"""

# Cleaned orders, train orders and distinct lines of both line tables.
CLEAN_CTES = r"""
orders_c AS (
  SELECT DISTINCT order_id, user_id,
         lower(regexp_replace(eval_set, '^\s+|\s+$', '', 'g')) AS eval_set,
         order_number, order_dow, order_hour_of_day, days_since_prior_order
  FROM shop_orders),
train_orders AS (SELECT * FROM orders_c WHERE eval_set = 'train'),
prior_lines AS (SELECT DISTINCT * FROM order_lines_prior),
train_lines AS (SELECT DISTINCT * FROM order_lines_train)
"""

# Weekday name of order_dow (0 Sunday .. 5 Friday, other codes Saturday).
WEEKDAY_SQL = """CASE WHEN order_dow = 0 THEN 'Sunday' WHEN order_dow = 1 THEN 'Monday'
  WHEN order_dow = 2 THEN 'Tuesday' WHEN order_dow = 3 THEN 'Wednesday'
  WHEN order_dow = 4 THEN 'Thursday' WHEN order_dow = 5 THEN 'Friday'
  WHEN order_dow IS NOT NULL THEN 'Saturday' END"""

# Weekday rank 1..7 of a weekday name.
DAY_RANK_SQL = """CASE weekday WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
  WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6
  WHEN 'Saturday' THEN 7 END"""

# Labelled users and the prior orders of labelled users, with their day on
# the user's timeline (running sum of gaps, NULL gap as 0, ties included).
HISTORY_CTES = r"""
labelled AS (SELECT DISTINCT user_id FROM train_orders),
prior_orders AS (
  SELECT o.* FROM orders_c o WHERE o.eval_set = 'prior'
    AND o.user_id IN (SELECT user_id FROM labelled)),
timeline AS (
  SELECT user_id, order_number, order_id,
         coalesce(days_since_prior_order, 0) AS gap,
         sum(coalesce(days_since_prior_order, 0)) OVER (
           PARTITION BY user_id ORDER BY order_number
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day
  FROM prior_orders),
history AS (
  SELECT t.user_id, t.order_id, t.order_number, t.day, l.product_id,
         l.add_to_cart_order, l.reordered
  FROM prior_lines l JOIN timeline t ON l.order_id = t.order_id)
"""
