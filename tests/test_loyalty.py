"""User profiles, product reorder rates and the hourly department mix."""

import os

import duckdb
import pytest

from tests.shop_builder import small_shop, write_shop
from trolley.plans import demand, loyalty


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return small_shop(spark, str(tmp_path_factory.mktemp("small-shop")))


@pytest.fixture(scope="module")
def odd_shop_dir(spark, tmp_path_factory):
    """User 7 has a copied order, a copied line, a line with no reorder flag
    and a line of an unknown order; user 8 is labelled (eval_set ' Train')
    but has no prior order; user 9 is not labelled."""
    orders = [(1, 7, "prior", 1, 0, 9, None), (2, 7, "prior", 2, 1, 9, 3.0),
              (2, 7, "prior", 2, 1, 9, 3.0), (3, 7, "train", 3, 1, 9, 5.0),
              (4, 8, " Train", 1, 2, 9, None), (5, 9, "prior", 1, 0, 9, None)]
    prior = [(1, 1, 1, 0), (1, 2, 2, None), (2, 1, 1, 1), (2, 1, 1, 1), (99, 1, 1, 0),
             (5, 1, 1, 0)]
    train = [(3, 1, 1, 1)]
    products = [(1, "Apple", 1, 1), (2, "Milk", 2, 2)]
    aisles = [(1, "fruit", 1), (2, "milk", 2)]
    departments = [(1, "produce"), (2, "dairy")]
    return write_shop(spark, str(tmp_path_factory.mktemp("odd-shop")), orders, prior, train,
                      products, aisles, departments)


def _r(x):
    return None if x is None else round(x, 6)


def test_user_order_profile(spark, shop_dir):
    rows = loyalty.user_order_profile(spark, shop_dir).collect()
    got = {r.user_id: (r.n_prior_orders, r.n_prior_lines, _r(r.mean_basket_size),
                       _r(r.mean_days_between), _r(r.reorder_share)) for r in rows}
    assert got == {1: (3, 6, 2.0, 15.0, 0.5), 2: (2, 4, 2.0, 4.0, 0.25)}


def test_user_order_profile_on_odd_rows(spark, odd_shop_dir):
    rows = loyalty.user_order_profile(spark, odd_shop_dir).collect()
    got = {r.user_id: (r.n_prior_orders, r.n_prior_lines, _r(r.mean_basket_size),
                       _r(r.mean_days_between), _r(r.reorder_share)) for r in rows}
    assert got == {7: (2, 3, 1.5, 3.0, 0.5), 8: (0, 0, None, None, None)}


def test_product_reorder_rate_ranks_ties_together(spark, shop_dir):
    rows = loyalty.product_reorder_rate(spark, shop_dir).collect()
    got = {r.product_id: (r.product_name, r.n_lines, r.n_buyers, r.n_reordered,
                          _r(r.reorder_rate), r.rank) for r in rows}
    assert got == {1: ("Apple", 4, 2, 2, 0.5, 1), 4: ("Yogurt", 2, 1, 1, 0.5, 1),
                   2: ("Milk", 3, 2, 1, 0.333333, 3), 3: ("Pear", 2, 2, 0, 0.0, 4)}


def test_product_reorder_rate_on_odd_rows(spark, odd_shop_dir):
    rows = loyalty.product_reorder_rate(spark, odd_shop_dir).collect()
    got = {r.product_id: (r.n_lines, r.n_buyers, r.n_reordered, _r(r.reorder_rate), r.rank)
           for r in rows}
    # the line of unknown order 99 has no buyer and is left out
    assert got == {1: (3, 2, 1, 0.333333, 1), 2: (1, 1, 0, 0.0, 2)}


def test_order_gap_distribution(spark, shop_dir):
    rows = loyalty.order_gap_distribution(spark, shop_dir).collect()
    got = {r.days_since_prior_order: (r.n_orders, _r(r.pct_orders)) for r in rows}
    # six prior orders: three first orders and gaps of 10, 20 and 4 days
    assert got == {None: (3, 50.0), 10.0: (1, 16.666667), 20.0: (1, 16.666667),
                   4.0: (1, 16.666667)}


def test_order_gap_distribution_on_odd_rows(spark, odd_shop_dir):
    rows = loyalty.order_gap_distribution(spark, odd_shop_dir).collect()
    got = {r.days_since_prior_order: (r.n_orders, _r(r.pct_orders)) for r in rows}
    # the copied order counts once; the train orders are left out
    assert got == {None: (2, 66.666667), 3.0: (1, 33.333333)}


def test_department_reorder_rate(spark, shop_dir):
    rows = loyalty.department_reorder_rate(spark, shop_dir).collect()
    got = {r.department: (r.n_lines, r.n_reordered, _r(r.reorder_rate)) for r in rows}
    # produce: products 1 and 3 (6 lines, 2 reordered); dairy: 2 and 4 (5 lines, 2)
    assert got == {"produce": (6, 2, 0.333333), "dairy": (5, 2, 0.4)}


def test_department_reorder_rate_on_odd_rows(spark, odd_shop_dir):
    rows = loyalty.department_reorder_rate(spark, odd_shop_dir).collect()
    got = {r.department: (r.n_lines, r.n_reordered, _r(r.reorder_rate)) for r in rows}
    # the copy counts once, the line without a flag is not a reorder and the
    # line of an unknown order is left out
    assert got == {"produce": (3, 1, 0.333333), "dairy": (1, 0, 0.0)}


def test_hourly_department_mix(spark, shop_dir):
    rows = demand.hourly_department_mix(spark, shop_dir).collect()
    got = {(r.weekday, r.hour, r.department): (r.n_lines, _r(r.pct_lines)) for r in rows}
    assert got == {("Sunday", 14, "produce"): (2, 66.666667), ("Sunday", 14, "bakery"): (1, 33.333333),
                   ("Sunday", 10, "dairy"): (1, 50.0), ("Sunday", 10, "produce"): (1, 50.0)}


def test_basket_size_by_hour(spark, shop_dir):
    rows = demand.basket_size_by_hour(spark, shop_dir).collect()
    got = {(r.weekday, r.hour): (r.n_orders, r.mean_size, r.q1, r.median, r.q3) for r in rows}
    assert got == {("Sunday", 14): (1, 3.0, 3.0, 3.0, 3.0), ("Sunday", 10): (1, 2.0, 2.0, 2.0, 2.0)}


TABLES = ["departments", "aisles", "products", "shop_orders", "order_lines_prior",
          "order_lines_train", "basket_text"]


def _rows(rows):
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("query, sql", [
    (loyalty.user_order_profile, loyalty.USER_ORDER_PROFILE_SQL),
    (loyalty.product_reorder_rate, loyalty.PRODUCT_REORDER_RATE_SQL),
    (demand.hourly_department_mix, demand.HOURLY_DEPARTMENT_MIX_SQL),
    (loyalty.order_gap_distribution, loyalty.ORDER_GAP_DISTRIBUTION_SQL),
    (loyalty.department_reorder_rate, loyalty.DEPARTMENT_REORDER_RATE_SQL),
    (demand.basket_size_by_hour, demand.BASKET_SIZE_BY_HOUR_SQL),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    sf = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    assert _rows(tuple(r) for r in query(spark, sf).collect()) == _rows(con.execute(sql).fetchall())
