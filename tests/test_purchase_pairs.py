"""Statistics of users' products from whole baskets, on a shop made up here."""

import random

import pytest

from tests.shop_builder import write_shop
from trolley.operators.scans import running_sum
from trolley.plans import features
from trolley.plans.journeys import repurchase_curve
from trolley.sources.shop import load_shop


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    """User 1 has 70 prior orders, the others few; every row is there twice."""
    rng = random.Random(3)
    orders, prior, train = [], [], []
    for user, n in enumerate([70, 5, 3, 1], start=1):
        for number in range(1, n + 2):
            order = 1000 * user + number
            orders.append((order, user, "train" if number == n + 1 else "prior", number, 1, 9, float(rng.randrange(9)) if number > 1 else None))
            (train if number == n + 1 else prior).extend((order, p, at, 0) for at, p in enumerate(rng.sample(range(1, 9), 3), start=1))
    return write_shop(spark, str(tmp_path_factory.mktemp("pairs")), orders * 2, prior * 2, train * 2, [(1, "Apple", 1, 1)], [(1, "fruit", 1)],
                      [(1, "produce")])


@pytest.mark.parametrize("query", [features.reorder_features, features.purchase_recency_last, features.repurchase_intervals, repurchase_curve])
def test_dealing_out_busy_users_changes_nothing(spark, shop_dir, monkeypatch, query):
    rows = lambda: sorted((tuple(r) for r in query(spark, shop_dir).collect()), key=str)
    expected = rows()
    monkeypatch.setattr(features, "USER_ORDERS", 4)
    assert {r.user_id: r.parts for r in features.busy_users_of(load_shop(spark, shop_dir)).collect()}[1] > 10
    assert expected and rows() == expected


def test_history_lines_are_not_shuffled_one_by_one(spark, shop_dir):
    """By user and product go only the lines of busy users, of whom there are few."""
    inputs = features.FeatureInputs.build(load_shop(spark, shop_dir))
    pairs = features.basket_pair_stats_of(inputs.placed, features.busy_users_of(inputs.shop), inputs.target_baskets)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(user_id" in line and "product_id" in line]


def test_running_sum_of_distinct_rows_of_some_keys(spark):
    rows = spark.createDataFrame([(1, 1, 2.0), (1, 1, 2.0), (1, 70, 3.0), (2, 1, 5.0), (None, 1, 1.0)], "k long, at int, v double")
    got = running_sum(rows, ["k"], "at", "v", "total", distinct=True, only=spark.createDataFrame([(1,), (1,)], "k long"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 2.0, 2.0), (1, 70, 3.0, 5.0)]
