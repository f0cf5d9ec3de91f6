"""Predictions for test orders, the comparison of models and segments of users, on rows made up here."""

import math
import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.shop_builder import small_shop
from trolley.plans import models
from trolley.plans.features import FeatureInputs
from trolley.plans.segments import best_clusters, user_segments
from trolley.sources.tables import latest_committed


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    """The small shop with three more users: one whose test order has no gap, one without any lines, and a labelled
    one without whom the scores would separate what is reordered from the rest."""
    plain = small_shop(spark, str(tmp_path_factory.mktemp("plain")))
    folder = str(tmp_path_factory.mktemp("tests"))
    more = {"shop_orders": [(41, 4, "prior", 1, 0, 9, None), (42, 4, "test", 2, 0, 9, None),
                            (51, 5, "prior", 1, 0, 9, None), (52, 5, "test", 2, 0, 9, 3.0),
                            (61, 6, "prior", 1, 0, 9, None), (62, 6, "train", 2, 0, 9, 6.0)],
            "order_lines_prior": [(41, 1, 1, 0), (41, 4, 2, 0), (61, 1, 1, 0)], "order_lines_train": [(62, 1, 1, 1)]}
    for name in ("shop_orders", "order_lines_prior", "order_lines_train", "products", "aisles", "departments"):
        table = spark.read.parquet(f"{plain}/{name}.parquet")
        table.union(spark.createDataFrame(more.get(name, []), table.schema)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_separated_points_come_back_as_clusters(spark):
    rng = random.Random(3)
    rows = [(k, [float(k % 5 == j) + rng.random() / 20 for j in range(5)]) for k in range(100)]
    points = spark.createDataFrame(rows, "k long, x array<double>").withColumn("x", array_to_vector("x"))
    found = best_clusters(points, "x", 5).groupBy((F.col("k") % 5).alias("own")).agg(F.collect_set("cluster").alias("c")).collect()
    assert sorted(r.c[0] for r in found) == list(range(5)) and all(len(r.c) == 1 for r in found)


def test_segments_of_users(spark, shop_dir, scratch):
    got = {r.user_id: (r.n_lines, r.segment) for r in user_segments(spark, shop_dir, k=2, out_dir=scratch).collect()}
    assert {user: n for user, (n, _) in got.items()} == {1: 6, 2: 4, 3: 1, 4: 2, 6: 1}
    assert {segment for _, segment in got.values()} == {1, 2}
    written = latest_committed(spark, scratch).read("segments").collect()
    assert sum(r.n_users for r in written) == 5 and all(sum(r.mean_shares.values()) == pytest.approx(1) for r in written)
