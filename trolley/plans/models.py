"""Reorder models: who re-buys which product in their next order.

Two logistic models are fitted on the history pairs of labelled users:

* the count model: the label on the number of history orders holding the
  product;
* the periodicity model: the label on the attractiveness score and the count.

Labelled users are split once into fit and holdout users (95/5, exact sizes,
by seeded hash). The learning curves fit on growing exact-size samples of
fit users and always score the same holdout pairs. The label and feature
tables are built once and written; every run reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.hashing import unit_hash
from trolley.operators.evaluation import classify, confusion_matrix as confusion_of
from trolley.operators.evaluation import metrics_by_threshold, with_rates, confusion_counts
from trolley.operators.logistic import LogisticFit, complete_rows, fit_logistic
from trolley.operators.sampling import bernoulli_keys, sample_keys, split_keys
from trolley.plans.features import FeatureInputs
from trolley.session import job_dir
from trolley.sources.shop import load_shop
from trolley.sources.tables import RunFolder

COUNT_FEATURES = ["n_orders"]
PERIODICITY_FEATURES = ["attractiveness", "n_orders"]
COUNT_FRACTIONS = [0.0001, 0.0005, 0.001, 0.005, 0.01]
PERIODICITY_FRACTIONS = [0.001, 0.005, 0.01, 0.05, 0.1, 0.5]
SEED = 123


# ---------------------------------------------------------------------------
# Users: labelled, split, sampled
# ---------------------------------------------------------------------------

def labelled_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_shop(spark, data_dir).orders_in("train").select("user_id").distinct()


def split_users(spark: SparkSession, data_dir: str, ratio: float = 0.95,
                seed: int = SEED) -> DataFrame:
    """Labelled users with role 'fit' (exactly floor(ratio * n)) or 'holdout'."""
    return split_keys(labelled_user_ids(spark, data_dir), "user_id", ratio, seed)


def sample_users(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                 seed: int = SEED) -> DataFrame:
    """Exactly round-half-even(fraction * n) labelled users."""
    return sample_keys(labelled_user_ids(spark, data_dir), "user_id", fraction, seed)


def sample_cohort(spark: SparkSession, data_dir: str, p: float = 0.1, seed: int = SEED,
                  out_dir: str | None = None) -> DataFrame:
    """Keep each labelled user with probability ``p``; cut the orders and both
    line tables to the kept users and write them. Returns each kept user's
    order and line counts."""
    shop = load_shop(spark, data_dir)
    kept = bernoulli_keys(shop.orders_in("train").select("user_id").distinct(), "user_id", p, seed)
    run = RunFolder.open(spark, out_dir or job_dir(spark, "sample_cohort", data_dir))
    kept = run.table("users", lambda: kept)
    orders = run.table("shop_orders", lambda: shop.orders.join(kept, "user_id", "left_semi"))
    owners = orders.select("order_id", "user_id")
    prior = run.table("order_lines_prior", lambda: shop.prior_lines.join(owners.select("order_id"),
                                                                         "order_id", "left_semi"))
    train = run.table("order_lines_train", lambda: shop.train_lines.join(owners.select("order_id"),
                                                                         "order_id", "left_semi"))
    run.commit()
    n_orders = orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("n_orders"))
    lines = prior.select("order_id", "product_id").unionByName(train.select("order_id", "product_id"))
    n_lines = (lines.join(owners, "order_id").groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("n_lines")))
    return (kept.join(n_orders, "user_id", "left").join(n_lines, "user_id", "left")
            .select("user_id", F.coalesce("n_orders", F.lit(0).cast("long")).alias("n_orders"),
                    F.coalesce("n_lines", F.lit(0).cast("long")).alias("n_lines")))


# ---------------------------------------------------------------------------
# Fits and scores
# ---------------------------------------------------------------------------

def _fit_row(spark: SparkSession, fit: LogisticFit, names: list[str]) -> DataFrame:
    cols = ", ".join(f"{n} double" for n in names)
    values = [fit.coefficients.get(f) for f in fit.features]
    row = (fit.intercept, *values, fit.deviance, fit.null_deviance, fit.aic,
           fit.residual_df, fit.n_rows)
    return spark.createDataFrame(
        [row], f"intercept double, {cols}, deviance double, null_deviance double, "
               f"aic double, residual_df bigint, n_rows bigint")


def fit_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic fit of the reorder label on the purchase count, all labelled pairs."""
    labels = FeatureInputs.build(load_shop(spark, data_dir)).labels()
    return _fit_row(spark, fit_logistic(labels, "selected", COUNT_FEATURES).converged(), ["slope"])


def fit_periodicity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic fit of the label on attractiveness and count, complete feature rows."""
    features = FeatureInputs.build(load_shop(spark, data_dir)).features()
    fit = fit_logistic(features, "selected", PERIODICITY_FEATURES).converged()
    return _fit_row(spark, fit, ["b_attractiveness", "b_n_orders"])


def _scored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = FeatureInputs.build(load_shop(spark, data_dir)).labels()
    fit = fit_logistic(labels, "selected", COUNT_FEATURES).converged()
    return labels.withColumn("probability", fit.probability())


def score_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-model probability for every labelled pair."""
    return _scored_labels(spark, data_dir).select(
        "user_id", "product_id", "n_orders", "selected", "probability")


def classify_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    scored = _scored_labels(spark, data_dir)
    return scored.select("user_id", "product_id", "probability",
                         classify(F.col("probability"), threshold).alias("predicted"), "selected")


def classify_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Predict 1 with the model's probability, by a seeded hash of the pair."""
    scored = _scored_labels(spark, data_dir)
    draw = unit_hash("random", seed, "user_id", "product_id")
    return scored.select("user_id", "product_id", "probability",
                         F.when(draw < F.col("probability"), 1).otherwise(0).alias("predicted"))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    scored = _scored_labels(spark, data_dir)
    predicted = scored.withColumn("predicted", classify(F.col("probability"), threshold))
    return confusion_of(predicted)


def classification_metrics(spark: SparkSession, data_dir: str,
                           thresholds: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    scored = _scored_labels(spark, data_dir)
    return metrics_by_threshold(scored, list(thresholds)).select(
        "threshold", "tp", "fp", "fn", "tn", "accuracy", "error", "precision", "recall")


# ---------------------------------------------------------------------------
# Learning curves and holdout predictions
# ---------------------------------------------------------------------------

def _run_metrics(holdout: DataFrame, fit: LogisticFit, threshold: float) -> dict:
    if fit.status == "empty":
        return {"accuracy": None, "error": None, "precision": None, "recall": None}
    predicted = classify(fit.probability(), threshold)
    row = with_rates(holdout.agg(*confusion_counts(predicted, F.col("selected")))).first()
    return {k: row[k] for k in ("accuracy", "error", "precision", "recall")}


def learning_curve(spark: SparkSession, data_dir: str, table: str, features: list[str],
                   fractions: list[float], threshold: float, seed: int = SEED,
                   out_dir: str | None = None, save_model: bool = False) -> tuple[DataFrame, RunFolder]:
    """Fit on growing samples of fit users; score the same holdout pairs each run.

    The split, the pair table (``reorder_labels`` or ``reorder_features``)
    and the holdout pairs are written once; each run samples fit users by
    hash, fits, and evaluates with one aggregate over the holdout. A sample that
    separates the classes has no finite fit; its status is ``ok`` like that of others
    with both classes, and the run's marker lists it as not converged. With
    ``save_model`` the last fit's model is saved with the run's tables, before
    the run counts as finished.
    """
    shop = load_shop(spark, data_dir)
    run = RunFolder.open(spark, out_dir or job_dir(spark, f"learning_curve_{table}", data_dir))
    inputs = FeatureInputs.build(shop)
    users = run.table("split", lambda: split_keys(
        shop.orders_in("train").select("user_id").distinct(), "user_id", 0.95, seed))
    build = inputs.labels if table == "labels" else inputs.features
    pairs = run.table("pairs", lambda: complete_rows(build(), "selected", features)
                      .join(users, "user_id"))
    holdout = pairs.filter(F.col("role") == "holdout")
    fit_users = users.filter(F.col("role") == "fit").select("user_id")
    rows, last, endless = [], None, []
    for fraction in fractions:
        sampled = sample_keys(fit_users, "user_id", fraction, seed, salt=f"sample:{fraction!r}")
        n_users = sampled.count()
        train = pairs.join(sampled, "user_id", "left_semi")
        fit = fit_logistic(train, "selected", features) if n_users else LogisticFit("empty", features)
        metrics = _run_metrics(holdout, fit, threshold)
        rows.append((float(fraction), n_users, metrics["accuracy"], metrics["error"],
                     metrics["precision"], metrics["recall"], "ok" if fit.status == "not_converged" else fit.status))
        endless += [float(fraction)] * (fit.status == "not_converged")
        last = fit
    if save_model and last is not None and last.model is not None:
        last.model.write().save(f"{run.path}/last_model")
    run.commit({"fractions": [r[0] for r in rows], "not_converged": endless})
    result = spark.createDataFrame(
        rows, "sample double, n_users bigint, accuracy double, error double, "
              "precision double, recall double, status string")
    return result, run


def learning_curve_count(spark: SparkSession, data_dir: str,
                         fractions: list[float] | None = None) -> DataFrame:
    result, _ = learning_curve(spark, data_dir, "labels", COUNT_FEATURES,
                               fractions or COUNT_FRACTIONS, 0.5)
    return result


def learning_curve_periodicity(spark: SparkSession, data_dir: str,
                               fractions: list[float] | None = None) -> DataFrame:
    """As ``learning_curve_count`` with the periodicity model and threshold 0.9;
    the model of the last run is saved next to the run's tables."""
    result, _ = learning_curve(spark, data_dir, "features", PERIODICITY_FEATURES,
                               fractions or PERIODICITY_FRACTIONS, 0.9, save_model=True)
    return result


def holdout_reorder_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.9,
                                seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Fit the periodicity model on fit users; predict the holdout users' pairs.

    Writes the predictions and saves the fitted model.
    """
    shop = load_shop(spark, data_dir)
    run = RunFolder.open(spark, out_dir or job_dir(spark, "holdout_reorder_predictions", data_dir))
    users = run.table("split", lambda: split_keys(
        shop.orders_in("train").select("user_id").distinct(), "user_id", 0.95, seed))
    features = FeatureInputs.build(shop).features()
    pairs = run.table("pairs", lambda: complete_rows(features, "selected", PERIODICITY_FEATURES)
                      .join(users, "user_id"))
    fit = fit_logistic(pairs.filter(F.col("role") == "fit"), "selected", PERIODICITY_FEATURES, written=True)
    if fit.model is not None:
        fit.model.write().save(f"{run.path}/model")
    holdout = pairs.filter(F.col("role") == "holdout")
    probability = fit.probability() if fit.status != "empty" else F.lit(None).cast("double")
    predictions = holdout.select("user_id", "product_id", probability.alias("probability"),
                                 classify(probability, threshold).alias("predicted"), "selected")
    written = run.table("predictions", lambda: predictions)
    run.commit({"status": fit.status})
    return written
