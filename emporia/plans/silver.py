"""Silver layer: cleansed, typed, deduplicated tables with quality flags.

No row is dropped for failing a rule; each table carries ``dq_flags`` (the
sorted names of the rules a row breaks) and ``is_valid``.  Lookups such as
category names or postal prefixes are plain joins: Catalyst and adaptive
execution broadcast them when their measured size is small and fall back to a
shuffle join when it is not, so no side is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import (
    clean_place,
    clean_state,
    epoch_millis_to_ts,
    flags,
    is_five_digits,
    is_valid,
    money,
    review_text,
)
from emporia.operators.dedupe import keep_greatest
from emporia.plans import sqltext as sq
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source

ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved")
CLOSED_STATUSES = ("canceled", "unavailable")


# --------------------------------------------------------------------------- orders

def latest_orders(shop_orders: DataFrame) -> DataFrame:
    """One raw row per order id: the latest purchase time, then the greatest row."""
    return keep_greatest(shop_orders, ["order_id"], ["order_purchase_timestamp"])


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One raw row per (order_id, order_item_id); repeated rows are copies."""
    return keep_greatest(order_lines, ["order_id", "order_item_id"])


def line_amounts(order_lines: DataFrame) -> DataFrame:
    """Distinct lines with decimal price, freight and line total."""
    lines = distinct_lines(order_lines)
    price, freight = money(F.col("price")), money(F.col("freight_value"))
    return lines.select("*", price.alias("price_dec"), freight.alias("freight_dec"),
                        (price + freight).cast("decimal(18,2)").alias("line_total"))


def order_totals(order_lines: DataFrame) -> DataFrame:
    return (line_amounts(order_lines).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sum("line_total").cast("decimal(18,2)").alias("order_total")))


def silver_orders(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    o = latest_orders(shop_orders).join(order_totals(order_lines), "order_id", "left")
    status = F.lower(F.trim(F.col("order_status")))
    out = o.select(
        "order_id", "customer_id", status.alias("status"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("carrier_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_at"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("order_total", F.lit(0).cast("decimal(18,2)")).alias("order_total"))
    dq = flags(
        ("unknown_status", ~F.col("status").isin(*ORDER_STATUSES)),
        ("missing_purchase_time", F.col("purchased_at").isNull()),
        ("carrier_before_approval", F.col("carrier_at") < F.col("approved_at")),
        ("delivered_without_date", (F.col("status") == "delivered") & F.col("delivered_at").isNull()),
        ("no_items", F.col("item_count") == 0))
    return out.withColumn("dq_flags", dq).withColumn("is_valid", is_valid(F.col("dq_flags")))


def silver_order_items(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    orders = latest_orders(shop_orders).select(
        "order_id", F.col("order_purchase_timestamp").alias("purchased_at"), F.lit(True).alias("__known"))
    li = line_amounts(order_lines).join(orders, "order_id", "left")
    out = li.select("order_id", "order_item_id", "product_id", "seller_id",
                    F.col("shipping_limit_date").alias("shipping_limit_at"),
                    F.col("price_dec").alias("price"), F.col("freight_dec").alias("freight"),
                    "line_total", "purchased_at", "__known")
    dq = flags(
        ("orphan_order", F.col("__known").isNull()),
        ("limit_before_purchase", F.col("shipping_limit_at") < F.col("purchased_at")),
        ("non_positive_price", F.col("price") <= 0),
        ("zero_freight", F.col("freight") == 0))
    return (out.withColumn("dq_flags", dq).withColumn("is_valid", is_valid(F.col("dq_flags")))
            .drop("__known"))


# --------------------------------------------------------------------------- parties

def silver_customers(shoppers: DataFrame) -> DataFrame:
    c = keep_greatest(shoppers, ["customer_id"])
    out = c.select("customer_id", "customer_unique_id",
                   F.col("customer_zip_code_prefix").alias("zip_prefix"),
                   clean_place(F.col("customer_city")).alias("city"),
                   clean_state(F.col("customer_state")).alias("state"))
    dq = flags(
        ("bad_zip", ~is_five_digits(F.col("zip_prefix")) | F.col("zip_prefix").isNull()),
        ("missing_city", F.col("city").isNull() | (F.col("city") == "")))
    return out.withColumn("dq_flags", dq).withColumn("is_valid", is_valid(F.col("dq_flags")))


def known_prefixes(geo_points: DataFrame) -> DataFrame:
    return geo_points.select(F.col("geolocation_zip_code_prefix").alias("zip_prefix")).distinct()


def silver_sellers(merchants: DataFrame, geo_points: DataFrame) -> DataFrame:
    s = keep_greatest(merchants, ["seller_id"])
    prefixes = known_prefixes(geo_points).withColumn("__known", F.lit(True))
    out = (s.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_prefix"),
                    clean_place(F.col("seller_city")).alias("city"),
                    clean_state(F.col("seller_state")).alias("state"))
           .join(prefixes, "zip_prefix", "left"))
    city = F.col("city")
    dq = flags(
        ("unknown_location", F.col("__known").isNull()),
        ("invalid_city", city.isNull() | (city == "") | city.rlike("[0-9@]") | (city == "-")),
        ("bad_zip", ~is_five_digits(F.col("zip_prefix")) | F.col("zip_prefix").isNull()))
    return (out.withColumn("dq_flags", dq).withColumn("is_valid", is_valid(F.col("dq_flags")))
            .select("seller_id", "zip_prefix", "city", "state", "dq_flags", "is_valid"))


# --------------------------------------------------------------------------- products

def silver_products(catalog_products: DataFrame, category_names: DataFrame) -> DataFrame:
    p = keep_greatest(catalog_products, ["product_id"])
    names = category_names.select(F.col("product_category_name").alias("category_local"),
                                  F.col("product_category_name_english").alias("__english"))
    out = (p.withColumn("category_local", F.trim("product_category_name"))
           .join(names, "category_local", "left"))
    dims = ["product_length_cm", "product_height_cm", "product_width_cm"]
    volume = (F.col(dims[0]).cast("long") * F.col(dims[1]).cast("long") * F.col(dims[2]).cast("long"))
    out = out.select("product_id", "category_local",
                     F.coalesce("__english", "category_local").alias("category"),
                     F.col("product_weight_g").cast("long").alias("weight_g"),
                     volume.alias("volume_cm3"),
                     F.col("product_photos_qty").cast("int").alias("photos_qty"),
                     *[F.col(d) for d in dims])
    missing_dims = F.col("weight_g").isNull()
    for d in dims:
        missing_dims = missing_dims | F.col(d).isNull()
    dq = flags(
        ("missing_category", F.col("category_local").isNull() | (F.col("category_local") == "")),
        ("missing_dimensions", missing_dims),
        ("zero_weight", F.col("weight_g") == 0))
    return (out.withColumn("dq_flags", dq).withColumn("is_valid", is_valid(F.col("dq_flags")))
            .select("product_id", "category_local", "category", "weight_g", "volume_cm3", "photos_qty",
                    "dq_flags", "is_valid"))


# --------------------------------------------------------------------------- reviews

def product_review_key(df: DataFrame) -> F.Column:
    return F.concat_ws(":", F.col("user_id"), F.col("asin"), F.col("timestamp").cast("string"))


def silver_reviews(order_reviews: DataFrame, product_reviews: DataFrame) -> DataFrame:
    market = keep_greatest(order_reviews, ["review_id", "order_id"]).select(
        F.lit("marketplace").alias("source"),
        F.concat_ws(":", "review_id", "order_id").alias("review_key"),
        F.col("order_id").alias("item_id"),
        F.col("review_score").cast("int").alias("rating"),
        review_text(F.col("review_comment_title")).alias("title"),
        review_text(F.col("review_comment_message")).alias("body"),
        F.col("review_creation_date").alias("created_at"))
    keyed = product_reviews.withColumn("review_key", product_review_key(product_reviews))
    best = keep_greatest(keyed.select("review_key", "asin", "rating", "title", "text", "timestamp",
                                      "helpful_vote"),
                         ["review_key"], ["helpful_vote", "text", "title", "rating"])
    product = best.select(
        F.lit("product").alias("source"), "review_key",
        F.col("asin").alias("item_id"),
        F.col("rating").cast("int").alias("rating"),
        review_text(F.col("title")).alias("title"),
        review_text(F.col("text")).alias("body"),
        epoch_millis_to_ts(F.col("timestamp")).alias("created_at"))
    both = market.unionByName(product)
    dq = flags(
        ("empty_text", F.col("body").isNull()),
        ("rating_out_of_range", ~F.col("rating").between(1, 5)))
    return both.withColumn("dq_flags", dq).withColumn("is_valid", is_valid(F.col("dq_flags")))


# --------------------------------------------------------------------------- jobs

def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, name)


def run_silver_orders(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    df = silver_orders(_src(spark, source_dir, "shop_orders"), _src(spark, source_dir, "order_lines"))
    return (lake or Lakehouse(spark)).write_and_read(df, "silver", "silver_orders")


def run_silver_order_items(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    df = silver_order_items(_src(spark, source_dir, "order_lines"), _src(spark, source_dir, "shop_orders"))
    return (lake or Lakehouse(spark)).write_and_read(df, "silver", "silver_order_items")


def run_silver_customers(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    df = silver_customers(_src(spark, source_dir, "shoppers"))
    return (lake or Lakehouse(spark)).write_and_read(df, "silver", "silver_customers")


def run_silver_products(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    df = silver_products(_src(spark, source_dir, "catalog_products"), _src(spark, source_dir, "category_names"))
    return (lake or Lakehouse(spark)).write_and_read(df, "silver", "silver_products")


def run_silver_sellers(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    df = silver_sellers(_src(spark, source_dir, "merchants"), _src(spark, source_dir, "geo_points"))
    return (lake or Lakehouse(spark)).write_and_read(df, "silver", "silver_sellers")


def run_silver_reviews(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    df = silver_reviews(_src(spark, source_dir, "order_reviews"), _src(spark, source_dir, "product_reviews"))
    return (lake or Lakehouse(spark)).write_and_read(df, "silver", "silver_reviews")


SILVER_TABLES = ("silver_orders", "silver_order_items", "silver_customers", "silver_products",
                 "silver_sellers", "silver_reviews", "silver_clickstream")


def build_silver(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Build all seven silver tables (overwriting) and report rows, flagged and quarantined rows."""
    from emporia.plans.clickstream import run_silver_clickstream

    lake = lake or Lakehouse(spark)
    built = {
        "silver_orders": run_silver_orders(spark, source_dir, lake),
        "silver_order_items": run_silver_order_items(spark, source_dir, lake),
        "silver_customers": run_silver_customers(spark, source_dir, lake),
        "silver_products": run_silver_products(spark, source_dir, lake),
        "silver_sellers": run_silver_sellers(spark, source_dir, lake),
        "silver_reviews": run_silver_reviews(spark, source_dir, lake),
        "silver_clickstream": run_silver_clickstream(spark, source_dir, lake),
    }
    reports = []
    for name in SILVER_TABLES:
        t = built[name]
        flagged = (F.sum((~F.col("is_valid")).cast("long")) if "is_valid" in t.columns
                   else F.lit(0).cast("long"))
        reports.append(t.agg(F.count(F.lit(1)).alias("rows_written"), flagged.alias("rows_flagged"))
                       .select(F.lit(name).alias("table_name"), "rows_written",
                               F.coalesce("rows_flagged", F.lit(0)).cast("long").alias("rows_flagged")))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    quarantined = lake.read("quarantine", "clickstream_bad_time").agg(F.count(F.lit(1)).alias("q"))
    q = quarantined.select(F.lit("silver_clickstream").alias("table_name"), "q")
    return (report.join(q, "table_name", "left")
            .select("table_name", "rows_written", "rows_flagged",
                    F.coalesce("q", F.lit(0)).cast("long").alias("rows_quarantined")))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating each silver table; the tests
# compare the jobs with them.

_STATUSES_SQL = ", ".join(f"'{s}'" for s in ORDER_STATUSES)

SILVER_ORDERS_SQL = f"""
WITH {sq.ORDERS}, {sq.LINES},
t AS (SELECT order_id, count(*) AS item_count, sum(line_total) AS order_total FROM l GROUP BY 1),
base AS (
  SELECT o.order_id, customer_id, lower(trim(order_status)) AS status, order_purchase_timestamp AS purchased_at,
         CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_approved_at AS approved_at,
         order_delivered_carrier_date AS carrier_at, order_delivered_customer_date AS delivered_at,
         order_estimated_delivery_date AS estimated_delivery_at, coalesce(item_count, 0) AS item_count,
         CAST(coalesce(order_total, 0) AS DECIMAL(18,2)) AS order_total
  FROM o LEFT JOIN t USING (order_id)),
flagged AS (
  SELECT *, {sq.flags(("unknown_status", f"status NOT IN ({_STATUSES_SQL})"),
                      ("missing_purchase_time", "purchased_at IS NULL"),
                      ("carrier_before_approval", "carrier_at < approved_at"),
                      ("delivered_without_date", "status = 'delivered' AND delivered_at IS NULL"),
                      ("no_items", "item_count = 0"))} AS dq_flags
  FROM base)
SELECT *, len(dq_flags) = 0 AS is_valid FROM flagged
"""

SILVER_ORDER_ITEMS_SQL = f"""
WITH {sq.ORDERS}, {sq.LINES},
base AS (
  SELECT l.order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
         price_dec AS price, freight_dec AS freight, line_total, o.order_purchase_timestamp AS purchased_at,
         o.order_id IS NOT NULL AS known
  FROM l LEFT JOIN o USING (order_id)),
flagged AS (
  SELECT * EXCLUDE (known), {sq.flags(("orphan_order", "NOT known"),
                                      ("limit_before_purchase", "shipping_limit_at < purchased_at"),
                                      ("non_positive_price", "price <= 0"),
                                      ("zero_freight", "freight = 0"))} AS dq_flags
  FROM base)
SELECT *, len(dq_flags) = 0 AS is_valid FROM flagged
"""

SILVER_CUSTOMERS_SQL = f"""
WITH {sq.CUSTOMERS},
base AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_prefix,
         {sq.clean_place('customer_city')} AS city, {sq.clean_state('customer_state')} AS state
  FROM c),
flagged AS (
  SELECT *, {sq.flags(("bad_zip", "zip_prefix IS NULL OR NOT regexp_matches(zip_prefix, '^[0-9]{5}$')"),
                      ("missing_city", "city IS NULL OR city = ''"))} AS dq_flags
  FROM base)
SELECT *, len(dq_flags) = 0 AS is_valid FROM flagged
"""

SILVER_PRODUCTS_SQL = f"""
WITH {sq.PRODUCTS},
flagged AS (
  SELECT product_id, category_local, category, weight_g, volume_cm3, photos_qty,
         {sq.flags(("missing_category", "category_local IS NULL OR category_local = ''"),
                   ("missing_dimensions", "weight_g IS NULL OR product_length_cm IS NULL "
                                          "OR product_height_cm IS NULL OR product_width_cm IS NULL"),
                   ("zero_weight", "weight_g = 0"))} AS dq_flags
  FROM p)
SELECT *, len(dq_flags) = 0 AS is_valid FROM flagged
"""

SILVER_SELLERS_SQL = f"""
WITH s AS (
  SELECT seller_id, seller_zip_code_prefix AS zip_prefix, {sq.clean_place('seller_city')} AS city,
         {sq.clean_state('seller_state')} AS state
  FROM merchants
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix DESC NULLS LAST,
    seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1),
flagged AS (
  SELECT *, {sq.flags(
      ("unknown_location",
       "zip_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geo_points "
       "WHERE geolocation_zip_code_prefix IS NOT NULL) OR zip_prefix IS NULL"),
      ("invalid_city", "city IS NULL OR city = '' OR regexp_matches(city, '[0-9@]') OR city = '-'"),
      ("bad_zip", "zip_prefix IS NULL OR NOT regexp_matches(zip_prefix, '^[0-9]{5}$')"))} AS dq_flags
  FROM s)
SELECT *, len(dq_flags) = 0 AS is_valid FROM flagged
"""

SILVER_REVIEWS_SQL = f"""
WITH m AS (
  SELECT 'marketplace' AS source, review_id || ':' || order_id AS review_key, order_id AS item_id,
         CAST(review_score AS INTEGER) AS rating, {sq.review_text('review_comment_title')} AS title,
         {sq.review_text('review_comment_message')} AS body, review_creation_date AS created_at
  FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY review_score DESC NULLS LAST,
    review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST,
    review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) = 1),
p AS (
  SELECT 'product' AS source, review_key, asin AS item_id, CAST(trunc(rating) AS INTEGER) AS rating,
         {sq.review_text('title')} AS title, {sq.review_text('text')} AS body,
         make_timestamp("timestamp" * 1000) AS created_at
  FROM (SELECT *, user_id || ':' || asin || ':' || CAST("timestamp" AS VARCHAR) AS review_key FROM product_reviews)
  QUALIFY row_number() OVER (PARTITION BY review_key ORDER BY helpful_vote DESC NULLS LAST,
    text DESC NULLS LAST, title DESC NULLS LAST, rating DESC NULLS LAST, asin DESC NULLS LAST) = 1),
u AS (SELECT * FROM m UNION ALL SELECT * FROM p),
flagged AS (
  SELECT *, {sq.flags(("empty_text", "body IS NULL"),
                      ("rating_out_of_range", "rating NOT BETWEEN 1 AND 5"))} AS dq_flags
  FROM u)
SELECT *, len(dq_flags) = 0 AS is_valid FROM flagged
"""


def _build_silver_sql() -> str:
    from emporia.plans.clickstream import SILVER_CLICKSTREAM_SQL

    parts = [(name, sql) for name, sql in (
        ("silver_orders", SILVER_ORDERS_SQL), ("silver_order_items", SILVER_ORDER_ITEMS_SQL),
        ("silver_customers", SILVER_CUSTOMERS_SQL), ("silver_products", SILVER_PRODUCTS_SQL),
        ("silver_sellers", SILVER_SELLERS_SQL), ("silver_reviews", SILVER_REVIEWS_SQL))]
    flagged = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows_written, count_if(NOT is_valid) AS rows_flagged, "
        f"0 AS rows_quarantined FROM ({sql})" for name, sql in parts)
    return (flagged + f"\nUNION ALL\nSELECT 'silver_clickstream', (SELECT count(*) FROM ({SILVER_CLICKSTREAM_SQL})), 0, "
            f"(SELECT count(*) FROM clickstream WHERE ({sq.EVENT_TIME}) IS NULL)")


# The silver build report: rows, flagged rows and quarantined rows per silver table.
BUILD_SILVER_SQL = _build_silver_sql()
