"""The reorder models over a whole shop, against a fit worked out with numpy."""

import os

import numpy as np
import pytest

from tests.shop_builder import small_shop
from trolley.plans import baskets, features, models


def newton_fit(x, y):
    """Maximum-likelihood coefficients of a logistic model, intercept first."""
    x = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (y - p))
    return beta


def probabilities(beta, x):
    return 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))


@pytest.fixture(scope="module")
def shop_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def pairs(spark, shop_dir):
    """Ids, both features and label of every pair with complete features."""
    rows = features.reorder_features(spark, shop_dir).filter("attractiveness IS NOT NULL").collect()
    return ([(r.user_id, r.product_id) for r in rows],
            np.array([(r.attractiveness, r.n_orders) for r in rows], float), np.array([r.selected for r in rows], float))


@pytest.fixture(scope="module")
def roles(spark, shop_dir):
    return {r.user_id: r.role for r in models.split_users(spark, shop_dir).collect()}


def test_periodicity_model_has_the_greatest_likelihood(spark, shop_dir, pairs):
    _, x, y = pairs
    row = models.fit_periodicity_model(spark, shop_dir).first()
    assert (row.intercept, row.b_attractiveness, row.b_n_orders) == pytest.approx(tuple(newton_fit(x, y)), abs=1e-5)
    assert (row.n_rows, row.residual_df) == (len(y), len(y) - 3)


def test_random_classes_follow_the_probabilities(spark, shop_dir):
    rows = models.classify_random(spark, shop_dir).collect()
    p = np.array([r.probability for r in rows])
    surprise = sum(r.predicted for r in rows) - p.sum()
    assert abs(surprise) < 5 * np.sqrt((p * (1 - p)).sum())
    assert sorted(rows) == sorted(models.classify_random(spark, shop_dir).collect())


def test_holdout_predictions(spark, shop_dir, pairs, roles, scratch):
    ids, x, y = pairs
    fit = np.array([roles[user] == "fit" for user, _ in ids])
    expected = probabilities(newton_fit(x[fit], y[fit]), x[~fit])
    threshold = float(np.median(expected)) + 1e-7
    rows = models.holdout_reorder_predictions(spark, shop_dir, threshold=threshold, out_dir=scratch).collect()
    got = {(r.user_id, r.product_id): r for r in rows}
    held = [pair for pair, known in zip(ids, fit) if not known]
    assert sorted(got) == sorted(held) and held
    assert [got[pair].probability for pair in held] == pytest.approx(list(expected), abs=1e-6)
    assert all(r.predicted == int(r.probability > threshold) for r in rows)


@pytest.mark.parametrize("curve, columns, threshold", [
    (models.learning_curve_count, [1], 0.5), (models.learning_curve_periodicity, [0, 1], 0.9)])
def test_learning_curves_score_the_same_holdout(spark, shop_dir, pairs, roles, curve, columns, threshold):
    ids, x, y = pairs
    n_fit = sum(role == "fit" for role in roles.values())
    nothing, half, whole = curve(spark, shop_dir, fractions=[0.0, 0.5, 1.0]).orderBy("sample").collect()
    assert (nothing.n_users, nothing.status, nothing.accuracy) == (0, "empty", None)
    assert (half.n_users, whole.n_users) == (round(n_fit / 2), n_fit)
    fit = np.array([roles[user] == "fit" for user, _ in ids])
    x = x[:, columns]
    right = (probabilities(newton_fit(x[fit], y[fit]), x[~fit]) > threshold) == (y[~fit] == 1)
    assert whole.status == "ok" and whole.accuracy == pytest.approx(right.mean())
    assert whole.error == pytest.approx(1 - right.mean())


def test_saved_model_is_part_of_the_finished_run(spark, shop_dir, scratch):
    _, run = models.learning_curve(spark, shop_dir, "features", models.PERIODICITY_FEATURES, [1.0], 0.9,
                                   out_dir=scratch, save_model=True)
    assert os.path.isdir(f"{run.path}/last_model")


def test_rules_of_the_orders_own_baskets(spark, tmp_path):
    # six prior baskets: 1 2, 1 3, 1 2, 1 4, 4 3, 2
    folder = small_shop(spark, str(tmp_path))
    rule, = baskets.order_product_rules(spark, folder, s=0.3, c=0.6).collect()
    assert (list(rule.antecedent), rule.consequent) == ([2], 1)
    assert (rule.support, rule.confidence, rule.lift) == pytest.approx((1 / 3, 2 / 3, 1.0))
