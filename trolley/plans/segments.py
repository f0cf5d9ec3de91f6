"""Kinds of shoppers, by the departments they buy from."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.session import job_dir
from trolley.sources.shop import Shop, load_shop
from trolley.sources.tables import RunFolder

SEGMENTS = 5
#: k-means ends in whatever dip its start leads to; the best of several starts is kept.
STARTS = 5


def department_counts(shop: Shop) -> DataFrame:
    """``n`` prior lines for each user and department; lines without a known department are left out."""
    products = shop.products.filter("department_id IS NOT NULL").select("product_id", "department_id")
    buyers = shop.orders_in("prior").select("order_id", "user_id")
    return (shop.prior_lines.select("order_id", "product_id").join(products, "product_id").join(buyers, "order_id")
            .groupBy("user_id", "department_id").agg(F.count(F.lit(1)).alias("n")))


def best_clusters(points: DataFrame, features: str, k: int, starts: int = STARTS, seed: int = 1) -> DataFrame:
    """Add ``cluster`` (from 0) by k-means, from the start that leaves the smallest sum of squared distances."""
    models = [KMeans(featuresCol=features, predictionCol="cluster", k=k, maxIter=20, seed=seed + start)
              .fit(points) for start in range(starts)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def user_segments(spark: SparkSession, data_dir: str, k: int = SEGMENTS, out_dir: str | None = None) -> DataFrame:
    """Divide users into ``k`` segments by the share of each department in what they bought.

    Returns each user's number of lines and segment (from 1). Also writes table
    ``segments``: each segment's number of users and mean share of every
    department.
    """
    shop = load_shop(spark, data_dir)
    run = RunFolder.open(spark, out_dir or job_dir(spark, "user_segments", data_dir))
    counts = run.table("department_counts", lambda: department_counts(shop))
    # a shop has a few dozen departments, each a column of the profiles
    departments = [r[0] for r in counts.select("department_id").distinct().orderBy("department_id").collect()]
    names = [f"share_{d}" for d in departments]
    shares = [(F.coalesce(F.sum(F.when(F.col("department_id") == d, F.col("n"))), F.lit(0)) / F.sum("n")).alias(name)
              for d, name in zip(departments, names)]
    profiles = run.table("profiles", lambda: counts.groupBy("user_id").agg(F.sum("n").alias("n_lines"), *shares))
    if not departments:
        return profiles.select("user_id", "n_lines", F.lit(1).alias("segment"))
    points = VectorAssembler(inputCols=names, outputCol="profile").transform(profiles).cache()
    clustered = best_clusters(points, "profile", k).withColumn("segment", F.col("cluster") + 1)
    users = run.table("users", lambda: clustered.select("user_id", "n_lines", "segment", *names))
    points.unpersist()
    shares = F.map_from_arrays(F.array(*map(F.lit, departments)), F.array(*[F.avg(name) for name in names]))
    run.table("segments", lambda: users.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"), shares.alias("mean_shares")))
    run.commit()
    return users.select("user_id", "n_lines", "segment")
