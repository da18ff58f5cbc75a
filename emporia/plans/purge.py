"""Retention purge: persons without a recent order leave every layer, with all that hangs on them.

The keys to delete cascade from persons to their customer ids, their orders and all
rows of these.  Each table is rewritten beside its old files and then swapped; tables
without such rows are left alone, so a purge that was stopped can simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.plans import gold
from emporia.plans.silver import line_amounts
from emporia.operators.ranking import lower_median
from emporia.sources.tables import Lakehouse

DEFAULT_CUTOFF = dt.date(2023, 1, 1)
SOURCES = ("shoppers", "shop_orders", "order_lines", "order_payments", "order_reviews", "clickstream")
#: Per table of the purged persons, customers and orders: the column that holds their key.  The source tables
#: come in the order in which a stopped purge can go on: shoppers, which tell who is purged, last.
KEYS = {
    "bronze.clickstream": ("persons", "user_id"),
    "bronze.order_lines": ("orders", "order_id"),
    "bronze.order_payments": ("orders", "order_id"),
    "bronze.order_reviews": ("orders", "order_id"),
    "silver.silver_clickstream": ("persons", "user_id"),
    "silver.silver_customers": ("persons", "customer_unique_id"),
    "silver.silver_orders": ("orders", "order_id"),
    "silver.silver_order_items": ("orders", "order_id"),
    "silver.silver_reviews": ("reviews", "item_id"),
    "quarantine.clickstream_bad_time": ("persons", "user_id"),
    "gold.dim_customer": ("persons", "customer_key"),
    "gold.customer_address_history": ("persons", "customer_key"),
    "gold.fact_order_line": ("orders", "order_id"),
    "gold.fact_customer_activity": ("persons", "user_id"),
    "gold.mart_customer_360": ("persons", "customer_key"),
    "bronze.shop_orders": ("customers", "customer_id"),
    "bronze.shoppers": ("persons", "customer_unique_id"),
}


def inactive(shoppers: DataFrame, shop_orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Persons none of whose orders was purchased at or after ``cutoff``."""
    recent = shop_orders.filter(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp")).select("customer_id")
    active = shoppers.join(recent, "customer_id", "left_semi").select("customer_unique_id")
    return shoppers.filter("customer_unique_id IS NOT NULL").select("customer_unique_id").distinct().join(active, "customer_unique_id", "left_anti")


def purge_inactive_persons(lake: Lakehouse, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Delete inactive persons from all stored tables; reports the six source tables with rows before and rows removed.

    The source tables are those of the bronze layer named like them.  Of silver and
    gold, the tables that exist are purged: rows of a person, an order or a user go,
    and tables that count or span all rows are computed anew from what is left.
    """
    spark = lake.spark

    def kept(keys: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(keys.schema).parquet(lake.version(keys, "staging", f"purged_{name}"))

    shoppers, orders = lake.read("bronze", "shoppers"), lake.read("bronze", "shop_orders")
    gone = {"persons": kept(inactive(shoppers, orders, cutoff), "persons")}
    gone["customers"] = kept(shoppers.join(gone["persons"], "customer_unique_id", "left_semi").select("customer_id").distinct(), "customers")
    gone["orders"] = kept(orders.join(gone["customers"], "customer_id", "left_semi").select("order_id").distinct(), "orders")
    report = []
    for table, (kind, column) in KEYS.items():
        layer, name = table.split(".")
        if not lake.exists(layer, name):
            continue
        rows = lake.read(layer, name)
        keys = gone["orders" if kind == "reviews" else kind].toDF(column)
        if kind == "reviews":  # reviews of the shop only: products of the review feed may have such ids
            keys = keys.withColumn("source", F.lit("marketplace"))
        removed = rows.join(keys, keys.columns, "left_semi").count()
        if name in SOURCES:
            report.append((name, rows.count(), removed))
        if removed:
            lake.swap(rows.join(keys, keys.columns, "left_anti").select(rows.columns), layer, name)
    if lake.exists("gold", "dim_date"):
        lake.swap(gold.dim_date(lake.read("bronze", "shop_orders"), lake.read("bronze", "clickstream")), "gold", "dim_date")
    if lake.exists("gold", "dim_product"):
        lake.swap(sold_again(lake.read("gold", "dim_product"), lake.read("bronze", "order_lines")), "gold", "dim_product")
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint")


def sold_again(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The product dimension with sales and list prices of the lines that are left."""
    lines = line_amounts(order_lines)
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_sold")).join(
        lower_median(lines, ["product_id"], "price_dec", "_price"), "product_id", "left").withColumnRenamed("product_id", "product_key")
    return products.join(sold, "product_key", "left").withColumns({
        "list_price": F.col("_price").cast("decimal(18,2)"),
        "times_sold": F.coalesce("_sold", F.lit(0)).cast("long")}).select(products.columns)
