"""Repurchase curves, first-purchase sequences, largest item sets and calibration, on rows made up here."""

import random
from itertools import permutations

import pytest

from tests.shop_builder import small_shop
from trolley.plans.journeys import frequent_sequences, purchase_sequences, repurchase_curve, survival_curve


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return small_shop(spark, str(tmp_path_factory.mktemp("journeys")))


def test_product_limit_table(spark):
    # ten waits: ended after 2, 2, 5 and 9 days, still open after 0, 3, 3, 5, 9 and 12
    waits = spark.createDataFrame([(1, 2.0, 2, 0), (1, 5.0, 1, 1), (1, 9.0, 1, 1), (1, 0.0, 0, 1), (1, 3.0, 0, 2), (1, 12.0, 0, 1),
                                   (2, 4.0, 0, 3), (3, 1.0, 2, 0)], "p long, days double, n_ended long, n_open long")
    got = sorted(tuple(r) for r in survival_curve(waits, "p").collect())
    assert got == [(1, 2.0, 9, 2, pytest.approx(7 / 9)), (1, 5.0, 5, 1, pytest.approx(7 / 9 * 4 / 5)),
                   (1, 9.0, 3, 1, pytest.approx(7 / 9 * 4 / 5 * 2 / 3)), (3, 1.0, 2, 2, 0.0)]


def test_repurchase_curve_of_the_small_shop(spark, shop_dir):
    # product 1: user 1 after 10 and 20 days, then open for 0 days; user 2 open for 4 days
    got = {(r.product_id, r.days): (r.n_waiting, r.n_bought, r.share_waiting) for r in repurchase_curve(spark, shop_dir).collect()}
    assert got == {(1, 10.0): (2, 1, 0.5), (1, 20.0): (1, 1, 0.0), (2, 30.0): (1, 1, 0.0), (4, 4.0): (1, 1, 0.0)}


def test_sequences_equal_brute_force(spark):
    rng = random.Random(5)
    starts = {user: {p: p // 2 + rng.randrange(3) for p in rng.sample(range(7), rng.randrange(1, 8))} for user in range(40)}
    table = spark.createDataFrame([(u, p, k) for u, own in starts.items() for p, k in own.items()], "u long, p long, k int")
    expected = {}
    for n in range(1, 8):
        for items in permutations(range(7), n):
            users = sum(all(p in own for p in items) and all(own[a] < own[b] for a, b in zip(items, items[1:])) for own in starts.values())
            if users >= 4:
                expected[items] = users
    assert max(map(len, expected)) >= 3
    assert {tuple(r["items"]): r.n_users for r in frequent_sequences(table, "u", "p", "k", 4).collect()} == expected
    assert frequent_sequences(table, "u", "p", "k", 41).count() == 0


def test_sequences_of_the_small_shop(spark, shop_dir):
    got = {tuple(r.products): (r.n_users, round(r.support, 6), r.confidence) for r in purchase_sequences(spark, shop_dir, s=0.5).collect()}
    # users 1 and 2 bought product 1 before product 3
    assert got == {(1, 3): (2, 0.666667, 1.0)}
