"""Products bought together and suggestions, against brute force on a small shop made up here."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.shop_builder import write_shop
from trolley.operators.pairs import basket_blocks, pair_counts
from trolley.plans.baskets import confirm_product_rules
from trolley.plans.companions import bought_together, recommend_first_purchases


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Twenty users; few products, so that ranks tie; one basket with everything; half the users have a target order."""
    rng = random.Random(21)
    orders, prior, train = [], [], []
    for user in range(1, 21):
        for number in range(1, 5):
            order = user * 10 + number
            target = number == 4 and user % 2
            kind = "train" if target else "test" if number == 4 else " Prior"
            orders.append((order, user, kind, number, 0, 10, None if number == 1 else 7.0))
            basket = range(1, 31) if order == 11 else rng.sample(range(1, 31), rng.randrange(12 if target else 4))
            if number < 4 or target:
                (train if target else prior).extend((order, p, k, 0) for k, p in enumerate(basket, 1))
    prior += prior[:5] + [(999, 1, 1, 0)]
    folder = str(tmp_path_factory.mktemp("companions"))
    write_shop(spark, folder, orders + orders[:3], prior, train, [], [], [])
    return folder, orders, prior, train


def companions(orders, prior):
    known = {o[0] for o in orders if o[2] == " Prior"}
    baskets = defaultdict(set)
    for order, product, *_ in prior:
        if order in known:
            baskets[order].add(product)
    held = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in permutations(b, 2))
    excess = {(x, y): len(baskets) * n - held[x] * held[y] for (x, y), n in both.items()}
    found = {}
    for (x, y), value in excess.items():
        rank = 1 + sum(e > value for (a, _), e in excess.items() if a == x)
        if value > 0 and rank <= 5:
            found[x, y] = (rank, both[x, y], both[x, y] / held[x], len(baskets) * both[x, y] / held[x] / held[y])
    return found


def test_companions_equal_brute_force(spark, shop):
    folder, orders, prior, _ = shop
    expected = companions(orders, prior)
    assert max(Counter(x for x, _ in expected).values()) > 5, "no ties at the cut"
    got = {(r.product_id, r.companion_id): tuple(r)[2:] for r in bought_together(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_pairs_are_not_dealt_out_again_to_look_up_their_products(spark, shop, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        bought_together(spark, shop[0]).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    # the only sorted joins are those of the parts of large baskets
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1


def test_suggestions_equal_brute_force(spark, shop):
    folder, orders, prior, train = shop
    known = companions(orders, prior)
    user_of = {o[0]: o[1] for o in orders}
    history, targets = defaultdict(set), {o[1]: set() for o in orders if o[2] == "train"}
    for order, product, *_ in prior:
        if order in user_of:
            history[user_of[order]].add(product)
    for order, product, *_ in train:
        targets[user_of[order]].add(product)
    expected = {}
    for user, own in history.items():
        scores = defaultdict(float)
        for (x, y), (_, _, confidence, _) in known.items():
            if x in own and y not in own:
                scores[y] += confidence
        for product, score in scores.items():
            if sum(other > score * (1 + 1e-9) for other in scores.values()) < 10:
                expected[user, product] = (score, int(product in targets[user]) if user in targets else None)
    got = {(r.user_id, r.product_id): (r.score, r.bought) for r in recommend_first_purchases(spark, folder).collect()}
    assert got.keys() == expected.keys() and {b for _, b in got.values()} == {0, 1, None}
    assert all(got[k][0] == pytest.approx(expected[k][0]) and got[k][1] == expected[k][1] for k in got)


def test_pairs_of_large_baskets_come_from_blocks(spark):
    rng = random.Random(4)
    baskets = {k: rng.sample(range(60), n) for k, n in enumerate([1, 2, 9, 30, 60, 60])}
    lines = spark.createDataFrame([(k, p) for k, b in baskets.items() for p in b + b[:2]], "basket long, item long")
    blocks = basket_blocks(lines, "basket", "item", block_items=7)
    assert blocks.filter("basket = 4").count() > 5
    got = {(r["first"], r["second"]): r.n_together for r in pair_counts(blocks, "basket").collect()}
    assert got == Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))


def test_rules_are_counted_in_target_baskets(spark, shop, scratch):
    folder, _, _, train = shop
    baskets = defaultdict(set)
    for order, product, *_ in train:
        baskets[order].add(product)
    rows = confirm_product_rules(spark, folder, s=0.03, c=0.3, out_dir=scratch).collect()
    seen = set()
    for r in rows:
        with_x = [b for b in baskets.values() if set(r.antecedent) <= b]
        both, y = sum(r.consequent in b for b in with_x), sum(r.consequent in b for b in baskets.values())
        confidence = both / len(with_x) if with_x else None
        lift = confidence * len(baskets) / y if with_x and y else None
        assert (r.n_antecedent, r.n_both, r.target_confidence, r.target_lift) == (
            len(with_x), both, confidence and pytest.approx(confidence), lift and pytest.approx(lift))
        seen.add((bool(with_x), bool(both)))
    assert seen == {(False, False), (True, False), (True, True)}
