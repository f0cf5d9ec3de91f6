"""Stopped runs, very long items, missing labels, late orders and blank set names."""

import pytest
from pyspark.sql import functions as F

from tests.shop_builder import small_shop, write_shop
from trolley.functions.baskets import basket_items
from trolley.plans import baskets, features, models, prep
from trolley.sources.snapshot import restore_table, save_snapshot
from trolley.sources.tables import RunFolder, latest_committed
from trolley.streaming.upserts import purchase_count_updates

ORDERS = [(1, 1, "prior", 1, 0, 10, None), (2, 1, " ", 2, 0, 10, 1.0)]


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("unlabelled"))
    return write_shop(spark, folder, ORDERS, [(1, 1, 1, 0)], [], [(1, "Apple", 1, 1)], [(1, "fruit", 1)], [(1, "produce")],
                      [(k, '"a" b' if k % 2 else "a c") for k in range(10)])


def test_save_after_a_stopped_save_holds_new_tables_only(spark, scratch):
    number = lambda k: spark.createDataFrame([(k,)], "k long")
    stopped = RunFolder.open(spark, scratch)
    stopped.table("a", lambda: number(1))
    save_snapshot(spark, scratch, {"a": number(2), "b": number(2)})
    assert [restore_table(spark, scratch, t).first().k for t in "ab"] == [2, 2]


def test_rules_after_a_stopped_run_follow_the_new_support(spark, unlabelled, scratch):
    job = f"{scratch}/rules"
    RunFolder.open(spark, job).table("itemsets", lambda: spark.createDataFrame([(1,)], "k long"))
    first = baskets.rule_mining_run(spark, unlabelled, out_dir=job).collect()
    assert first == baskets.rule_mining_run(spark, unlabelled, out_dir=f"{scratch}/clean").collect()


def test_long_quoted_items_parse(spark):
    long = "x y" * 40_000
    lines = spark.createDataFrame([(f'"{long}" b',), (f'"open {long}',)], "line string")
    got = [r[0] for r in lines.select(basket_items("line")).collect()]
    assert got[0] == sorted(["b", long])
    assert '"open' in got[1]


def test_scoring_without_labelled_pairs(spark, unlabelled):
    assert models.score_reorders(spark, unlabelled).count() == 0
    assert models.classify_threshold(spark, unlabelled).count() == 0
    assert models.classify_random(spark, unlabelled).count() == 0
    assert [r.n for r in models.confusion_matrix(spark, unlabelled).collect()] == [0, 0, 0, 0]
    assert [r.threshold for r in models.classification_metrics(spark, unlabelled).collect()] == [0.5, 0.9]


def test_blank_eval_set_is_counted_as_blank(spark, unlabelled, scratch):
    assert {r.eval_set for r in prep.split_eval_sets(spark, unlabelled, scratch).collect()} == {"prior", ""}


def test_written_reports_read_back(spark, tmp_path, scratch):
    shop = small_shop(spark, str(tmp_path))
    assert features.order_timeline(spark, shop, f"{scratch}/t").count() == 5
    assert latest_committed(spark, f"{scratch}/t").read("cart_start_report").count() == 0
    rows = features.reorder_features(spark, shop, f"{scratch}/f")
    assert latest_committed(spark, f"{scratch}/f").read("features").count() == rows.count() == 6


def test_labels_need_no_timeline(spark, tmp_path):
    counts = features.purchase_counts(spark, small_shop(spark, str(tmp_path)))
    assert "Window" not in counts._jdf.queryExecution().executedPlan().toString()


def test_line_counts_once_its_order_has_come(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7)], "order_id long, product_id long")
    orders = spark.createDataFrame([(1, 5, 1)], "order_id long, user_id long, order_number int")
    assert purchase_count_updates(lines, orders).collect()[0].n_orders == 1
    more = orders.union(spark.createDataFrame([(2, 5, 2)], orders.schema))
    assert purchase_count_updates(lines, more).select(F.sum("n_orders")).first()[0] == 2
