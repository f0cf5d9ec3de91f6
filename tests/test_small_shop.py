"""Hand-checked results on the small shop: features, reports and hour shares."""

import pytest

from tests.shop_builder import small_shop
from trolley.plans import baskets, demand, features, loyalty, models, prep, profiling
from trolley.sources import schemas
from trolley.sources.shop import load_shop


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return small_shop(spark, str(tmp_path_factory.mktemp("small-shop")))


def _r(x):
    return None if x is None else round(x, 6)


def test_reorder_features(spark, shop_dir):
    rows = features.reorder_features(spark, shop_dir).collect()
    got = {(r.user_id, r.product_id): (r.n_orders, _r(r.periodicity), _r(r.recency), _r(r.d),
                                       _r(r.p), _r(r.attractiveness), r.selected) for r in rows}
    assert got == {
        (1, 1): (3, 15.0, 30.0, 42.0, 15.0, 0.4, 1),
        (1, 2): (2, 30.0, 30.0, 42.0, 30.0, 0.866667, 0),
        (1, 3): (1, None, 20.0, 32.0, 7.0, -0.190476, 1),
        (2, 1): (1, 15.0, 4.0, 6.0, 15.0, 0.4, 0),
        (2, 3): (1, None, 0.0, 2.0, 7.0, 0.285714, 0),
        (2, 4): (2, 4.0, 4.0, 6.0, 7.0, 0.857143, 1),
    }


def test_recency_from_last_purchase(spark, shop_dir):
    rows = features.purchase_recency_last(spark, shop_dir).collect()
    got = {(r.user_id, r.product_id): r.recency_last for r in rows}
    assert got == {(1, 1): 0.0, (1, 2): 0.0, (1, 3): 20.0, (2, 1): 4.0, (2, 3): 0.0, (2, 4): 0.0}


def test_timeline_orders_by_order_number(spark, shop_dir):
    rows = features.order_timeline(spark, shop_dir).collect()
    got = {(r.user_id, r.order_number): r.day for r in rows}
    assert got == {(1, 1): 0.0, (1, 2): 10.0, (1, 3): 30.0, (2, 1): 0.0, (2, 2): 4.0}


def test_aisle_reorder_rate_keeps_ties_and_null_rates(spark, shop_dir):
    rows = demand.aisle_reorder_rate(spark, shop_dir, n=2).collect()
    got = {r.aisle: (r.n_lines, r.n_reordered, _r(r.pct)) for r in rows}
    assert got == {"fruit": (3, 2, 66.666667), "pies": (1, None, None),
                   "yogurt": (1, 1, 100.0)}


def test_hour_shares_differ_by_grain(spark, shop_dir):
    orders = {r.hour: (r.n_orders, _r(r.pct_orders))
              for r in demand.order_hour_share(spark, shop_dir).collect()}
    lines = {r.hour: (r.n_lines, _r(r.pct_lines))
             for r in demand.line_hour_share(spark, shop_dir).collect()}
    assert orders == {10: (1, 50.0), 14: (1, 50.0)}
    assert lines == {10: (2, 40.0), 14: (3, 60.0)}


def test_top_products_merge_ids_sharing_a_name(spark, shop_dir):
    rows = demand.top_products(spark, shop_dir, n=1).collect()
    assert [(r.word, r.n, _r(r.weight)) for r in rows] == [("Apple", 2, 1.624505)]


def test_analyses_start_from_a_snapshot(spark, shop_dir, tmp_path):
    root = str(tmp_path / "saved")
    prep.snapshot_prepared_tables(spark, shop_dir, out_dir=root)
    assert all(root in path for path in load_shop(spark, root).prior_lines.inputFiles())
    assert sorted(features.reorder_features(spark, root).collect()) == sorted(
        features.reorder_features(spark, shop_dir).collect())


def test_habit_trends(spark, shop_dir):
    got = {r.user_id: (r.n_orders, _r(r.gap_trend), _r(r.size_trend))
           for r in loyalty.user_habit_trends(spark, shop_dir).collect()}
    assert got == {1: (4, 1.0, 0.3), 2: (3, -2.0, 0.0), 3: (1, None, None)}


def test_intervals_spread_into_columns(spark, shop_dir):
    rows = features.product_interactions(spark, shop_dir, k=2).collect()
    got = {(r.user_id, r.product_id): (r.mean_interval, r.interval_1, r.interval_2) for r in rows}
    assert got == {(1, 1): (15.0, 15.0, 0.0), (1, 2): (30.0, 0.0, 30.0), (1, 3): (None, 0.0, 0.0),
                   (2, 1): (None, 0.0, 0.0), (2, 3): (None, 0.0, 0.0), (2, 4): (4.0, 0.0, 0.0)}


def test_feature_run_counts_its_tables(spark, shop_dir):
    got = {r.table_name: r.n_rows for r in features.build_reorder_features_run(spark, shop_dir).collect()}
    assert got == {"labelled_history": 15, "order_timeline": 5, "product_periodicity": 4,
                   "reorder_labels": 6, "reorder_features": 6}


def test_whole_and_empty_cohorts(spark, shop_dir):
    rows = models.sample_cohort(spark, shop_dir, p=1.0).collect()
    assert {r.user_id: (r.n_orders, r.n_lines) for r in rows} == {1: (4, 9), 2: (3, 6)}
    assert models.sample_cohort(spark, shop_dir, p=0.0).count() == 0


def test_sketches_of_small_counts_are_exact(spark, shop_dir):
    rows = profiling.approx_buyers_per_product(spark, shop_dir).collect()
    assert {r.product_id: r.n_buyers for r in rows} == {1: 2, 2: 2, 3: 2, 4: 1}
    rows = profiling.approx_basket_size_quantiles(spark, shop_dir, qs=(0.1, 0.5)).collect()
    assert {r.q: r["size"] for r in rows} == {0.1: 1, 0.5: 2}


def test_items_and_rules_of_four_baskets(spark, tmp_path):
    lines = [(1, "a b"), (2, "b a a"), (3, "a"), (4, "")]
    spark.createDataFrame(lines, schemas.BASKET_TEXT).write.parquet(f"{tmp_path}/basket_text.parquet")
    folder = str(tmp_path)
    assert [tuple(r) for r in baskets.top_items(spark, folder, n=1).collect()] == [("a", 0.75)]
    assert [tuple(r) for r in baskets.chosen_item_support(spark, folder, i=2).collect()] == [(2, "b", 2, 0.5)]
    run = baskets.rule_mining_run(spark, folder, s=0.5, c=0.9).first()
    assert (run.n_baskets, run.n_items, run.n_itemsets, run.n_rules) == (4, 2, 3, 1)
