"""Basket parsing, item support and rules against hand results and brute force."""

from collections import Counter
from itertools import combinations

import pytest

from tests.shop_builder import write_shop
from trolley.plans import baskets

# The eight baskets of the small rule example.
LINES = ["bread milk", "bread butter milk", "bread butter", "milk tea",
         "bread butter milk", "tea", "bread", "milk"]


@pytest.fixture(scope="module")
def basket_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("baskets"))
    return write_shop(spark, folder, [], [], [], [], [], [],
                      baskets=[(i + 1, line) for i, line in enumerate(LINES)])


def test_summary_and_support(spark, basket_dir):
    s = baskets.basket_summary(spark, basket_dir).first()
    assert (s.n_baskets, s.n_items, s.min_size, s.max_size) == (8, 4, 1, 3)
    assert s.density == pytest.approx(0.46875)
    assert s.mean_size == pytest.approx(1.875)
    assert (s.q1, s.median, s.q3) == (1.0, 2.0, 2.25)
    support = {r.item: r.support for r in baskets.item_support(spark, basket_dir).collect()}
    assert support == {"bread": 0.625, "milk": 0.625, "butter": 0.375, "tea": 0.25}


def test_rules_on_thresholds_are_kept(spark, basket_dir):
    rules = baskets.association_rules(spark, basket_dir, s=0.25, c=0.6).collect()
    got = {(" ".join(r.antecedent), r.consequent): (round(r.support, 6), round(r.confidence, 6),
                                                    round(r.lift, 6)) for r in rules}
    assert got == {
        ("bread milk", "butter"): (0.25, 0.666667, 1.777778),
        ("bread", "butter"): (0.375, 0.6, 1.6),
        ("butter", "bread"): (0.375, 1.0, 1.6),
        ("butter milk", "bread"): (0.25, 1.0, 1.6),
        ("bread butter", "milk"): (0.25, 0.666667, 1.066667),
        ("butter", "milk"): (0.25, 0.666667, 1.066667),
        ("bread", "milk"): (0.375, 0.6, 0.96),
        ("milk", "bread"): (0.375, 0.6, 0.96),
    }


def test_quoted_items_repeats_and_empty_lines(spark, tmp_path):
    # Made-up basket lines with quoting, repeats, extra blanks and an empty basket.
    lines = ['"whole milk" milk "whole milk"', "", '  "12"" pizza"   tea ', "tea tea"]
    folder = write_shop(spark, str(tmp_path), [], [], [], [], [], [],
                        baskets=[(i + 1, line) for i, line in enumerate(lines)])
    got = {r.basket_no: list(r.items) for r in baskets.read_basket_file(spark, folder).collect()}
    assert got == {1: ["milk", "whole milk"], 2: [], 3: ['12" pizza', "tea"], 4: ["tea"]}
    written = {r.basket_no: r.line for r in baskets.write_basket_file(spark, folder).collect()}
    assert written[3] == '"12"" pizza" "tea"'
    assert written[2] == ""


def _brute_force_rules(item_sets, n, s, c, max_items=10):
    counts = Counter()
    frequent_items = {i for i, k in Counter(i for b in item_sets for i in b).items() if k >= s * n}
    size = 1
    level = {frozenset([i]) for i in frequent_items}
    while level and size <= max_items:
        for b in item_sets:
            for cand in combinations(sorted(b & frequent_items), size):
                if frozenset(cand) in level:
                    counts[frozenset(cand)] += 1
        kept = {x for x in level if counts[x] >= s * n}
        size += 1
        level = {a | b for a in kept for b in kept if len(a | b) == size}
    frequent = {x: k for x, k in counts.items() if k >= s * n}
    rules = {}
    for itemset, k in frequent.items():
        if len(itemset) < 2:
            continue
        for y in itemset:
            x = itemset - {y}
            if k / frequent[x] >= c:
                rules[(tuple(sorted(x)), y)] = k
    return frequent, rules


def test_rules_equal_brute_force_enumeration(spark, data_root):
    sf = f"{data_root}/sf0.01"
    parsed = [frozenset(r.items) for r in baskets.read_basket_file(spark, sf).collect()]
    s, c = 0.02, 0.3
    frequent, expected = _brute_force_rules(parsed, len(parsed), s, c)
    got_sets = {frozenset(r.items): r.n_baskets
                for r in baskets.frequent_itemsets(spark, sf, s=s).collect()}
    assert got_sets == frequent
    got = {(tuple(r.antecedent), r.consequent): r["count"]
           for r in baskets.association_rules(spark, sf, s=s, c=c).collect()}
    assert got == expected
    assert any(len(k[0]) >= 2 for k in got)


def test_inspect_and_top_rules_follow_their_order(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rules = baskets.association_rules(spark, sf, s=0.02, c=0.3).collect()
    ordered = sorted(rules, key=lambda r: (len(r.antecedent) + 1, " ".join(r.antecedent),
                                           r.consequent))
    first = baskets.inspect_rules(spark, sf, i=1, j=2, s=0.02, c=0.3).collect()
    assert [(list(r.antecedent), r.consequent) for r in sorted(first, key=lambda r: r.position)] \
        == [(list(r.antecedent), r.consequent) for r in ordered[:2]]
    top = baskets.top_rules_by_lift(spark, sf, k=4, s=0.02, c=0.3).collect()
    cut = min(r.lift for r in top)
    assert len(top) == 4
    assert all(r.lift <= cut * (1 + 1e-9) for r in rules if (list(r.antecedent), r.consequent)
               not in [(list(t.antecedent), t.consequent) for t in top])
