"""Learned models over the marketplace and clickstream: customer segments and product recommendations."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.clustering import stable_kmeans
from emporia.operators.indexing import dense_ids
from emporia.operators.products import greatest_products
from emporia.operators.scalars import attach_row
from emporia.plans.clickstream import silver_clickstream
from emporia.plans.marketplace import _mart
from emporia.session import use_utc
from emporia.sources.tables import read_source

SEGMENT_FEATURES = ("recency_days", "kept_orders", "log_revenue")


def segment_features(mart: DataFrame) -> DataFrame:
    """Standardized recency, kept orders and ln(1 + revenue) of customers with a kept order."""
    base = mart.filter(F.col("kept_orders") >= 1).select(
        "customer_key", F.col("recency_days").cast("double").alias("recency_days"),
        F.col("kept_orders").cast("double").alias("kept_orders"),
        F.log1p(F.col("revenue").cast("double")).alias("log_revenue"))
    stats = base.agg(*[F.avg(c).alias(f"{c}__m") for c in SEGMENT_FEATURES],
                     *[F.stddev_pop(c).alias(f"{c}__s") for c in SEGMENT_FEATURES])
    j = attach_row(base, stats)
    cols = [F.when(F.col(f"{c}__s") > 0, (F.col(c) - F.col(f"{c}__m")) / F.col(f"{c}__s")).otherwise(F.lit(0.0))
            .alias(c) for c in SEGMENT_FEATURES]
    return j.select("customer_key", *cols)


def customer_segments(mart: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    seg = stable_kmeans(segment_features(mart), list(SEGMENT_FEATURES), k, seed=seed)
    return seg.select("customer_key", F.col("segment").cast("int"))


# Implicit-feedback weight of each event type: stronger intent weighs more.
EVENT_WEIGHTS = {"page_view": 1.0, "add_to_cart": 3.0, "checkout": 4.0, "purchase": 5.0}


def interactions(silver: DataFrame) -> DataFrame:
    """Implicit feedback strength per (user, product): summed event weights."""
    w = F.lit(0.0)
    for t, v in EVENT_WEIGHTS.items():
        w = F.when(F.col("event_type") == t, F.lit(v)).otherwise(w)
    return (silver.withColumn("w", w).filter(F.col("w") > 0)
            .groupBy("user_id", "product_id").agg(F.sum("w").alias("strength")))


def product_recommendations(silver: DataFrame, n: int = 10, min_products: int = 3, rank: int = 16,
                            max_iter: int = 10, reg: float = 0.05, alpha: float = 10.0, seed: int = 11) -> DataFrame:
    """Top-n products per user from implicit ALS, for users who touched at least ``min_products`` products.

    Users and products get dense integer ids from a distributed global order
    (ALS needs int ids).  The factorization runs in Spark ML; its own search
    would compare every user with every product, see ``greatest_products``.
    """
    inter = interactions(silver).checkpoint()  # read five times
    users = dense_ids(inter, "user_id", "uid")
    items = dense_ids(inter, "product_id", "iid")
    data = inter.join(users, "user_id").join(items, "product_id")
    als = ALS(userCol="uid", itemCol="iid", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=max_iter,
              regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(data)
    active = (inter.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
              .filter(F.col("products") >= min_products).join(users, "user_id").select("uid"))
    recs = greatest_products(model.userFactors.join(active.withColumnRenamed("uid", "id"), "id"), model.itemFactors, n)
    return (recs.join(users, recs["query"] == users["uid"]).join(items, recs["candidate"] == items["iid"])
            .select("user_id", "rank", "product_id", F.col("score").cast("float").cast("double").alias("score")))


def run_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(_mart(spark, source_dir))


def run_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return product_recommendations(silver_clickstream(read_source(spark, source_dir, "clickstream")))
