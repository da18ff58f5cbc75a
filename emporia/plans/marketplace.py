"""Marketplace analytics over orders, lines, payments, reviews and parties.

Every report aggregates before it joins where it can, so a join never
multiplies a measure, and every lookup join is left to Catalyst/AQE to
broadcast by measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import clean_state, money, safe_ratio, year_month
from emporia.operators.dedupe import keep_greatest
from emporia.operators.indexing import global_position, ntile_from_position
from emporia.operators.scalars import attach_row
from emporia.plans import sqltext as sq
from emporia.plans.gold import DEFAULT_AS_OF, MART_CUSTOMER_360_SQL, geography_centres, mart_customer_360
from emporia.plans.clickstream import fact_customer_activity, silver_clickstream
from emporia.plans.silver import CLOSED_STATUSES, line_amounts, latest_orders, silver_products
from emporia.session import use_utc
from emporia.sources.tables import read_source

NONE_LABEL = "(none)"


def _orders(shop_orders: DataFrame) -> DataFrame:
    o = latest_orders(shop_orders)
    return o.select("order_id", "customer_id", F.lower(F.trim("order_status")).alias("status"),
                    F.col("order_purchase_timestamp").alias("purchased_at"),
                    F.col("order_approved_at").alias("approved_at"),
                    F.col("order_delivered_carrier_date").alias("carrier_at"),
                    F.col("order_delivered_customer_date").alias("delivered_at"),
                    F.col("order_estimated_delivery_date").alias("estimated_at"))


def _customer_states(shoppers: DataFrame) -> DataFrame:
    return keep_greatest(shoppers, ["customer_id"]).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        clean_state(F.col("customer_state")).alias("state"))


def _days_between(later: F.Column, earlier: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 86_400_000_000.0


def _kept(status: F.Column) -> F.Column:
    return ~status.isin(*CLOSED_STATUSES) | status.isNull()


# --------------------------------------------------------------------------- delivery

def delivery_performance(shop_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    o = (_orders(shop_orders)
         .filter((F.col("status") == "delivered") & F.col("purchased_at").isNotNull()
                 & F.col("delivered_at").isNotNull())
         .join(_customer_states(shoppers), "customer_id", "left"))
    on_time = F.to_date("delivered_at") <= F.to_date("estimated_at")
    return (o.groupBy("state", year_month(F.col("purchased_at")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(on_time.cast("double")).alias("on_time_share"),
        F.avg(_days_between(F.col("delivered_at"), F.col("purchased_at"))).alias("avg_delivery_days"),
        F.avg(F.when(~on_time, _days_between(F.col("delivered_at"), F.col("estimated_at")))).alias("avg_delay_days")))


def approx_delivery_percentiles(shop_orders: DataFrame, shoppers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state p50/p90/p99 of delivery days from mergeable quantile sketches.

    With ``accuracy`` 10,000 the rank error is at most n/10,000, well inside 1%
    of n, and the sketches combine map-side so a large state is not one task.
    """
    o = (_orders(shop_orders).filter(F.col("purchased_at").isNotNull() & F.col("delivered_at").isNotNull())
         .join(_customer_states(shoppers), "customer_id", "left")
         .withColumn("d", (F.unix_micros("delivered_at") - F.unix_micros("purchased_at")) / 86_400_000_000.0))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy("state").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
            .select("state", "orders", F.col("__q")[0].alias("p50_days"), F.col("__q")[1].alias("p90_days"),
                    F.col("__q")[2].alias("p99_days")))


def review_score_by_delay(order_reviews: DataFrame, shop_orders: DataFrame) -> DataFrame:
    r = order_reviews.select("review_id", "order_id", "review_score").distinct()
    o = _orders(shop_orders).select("order_id", "delivered_at", "estimated_at")
    delay = F.datediff(F.to_date("delivered_at"), F.to_date("estimated_at"))
    band = (F.when(F.col("delivered_at").isNull(), "not_delivered").when(delay < 0, "early")
            .when(delay == 0, "on_time").when(delay <= 7, "1-7").when(delay <= 30, "8-30").otherwise("31+"))
    return (r.join(o, "order_id").withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
        F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share")))


# --------------------------------------------------------------------------- sellers and revenue

def seller_scorecard(order_lines: DataFrame, shop_orders: DataFrame, order_reviews: DataFrame,
                     merchants: DataFrame) -> DataFrame:
    o = _orders(shop_orders).select("order_id", "carrier_at")
    lines = line_amounts(order_lines).join(o, "order_id")
    late = F.when(F.col("carrier_at").isNotNull(), (F.col("carrier_at") > F.col("shipping_limit_date")).cast("int"))
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
        F.sum("price_dec").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight_dec").cast("decimal(18,2)").alias("freight"),
        F.avg(late.cast("double")).alias("late_handover_share"))
    reviews = order_reviews.select("review_id", "order_id", "review_score").distinct()
    seller_orders = lines.select("seller_id", "order_id").distinct()
    scores = (seller_orders.join(reviews, "order_id").groupBy("seller_id")
              .agg(F.avg("review_score").alias("avg_review_score")))
    known = merchants.select("seller_id", F.lit(True).alias("__k")).distinct()
    return (per_seller.join(scores, "seller_id", "left").join(known, "seller_id", "left")
            .select("seller_id", "items", "orders", "revenue", "freight", "late_handover_share",
                    "avg_review_score", F.coalesce("__k", F.lit(False)).alias("known_seller")))


def kept_lines(order_lines, shop_orders, catalog_products, category_names) -> DataFrame:
    """Distinct lines of kept orders with purchase time, customer and category."""
    o = _orders(shop_orders).filter(_kept(F.col("status"))).select("order_id", "customer_id", "purchased_at")
    products = silver_products(catalog_products, category_names).select("product_id", "category")
    return (line_amounts(order_lines).join(o, "order_id").join(products, "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit(NONE_LABEL))))


def revenue_rollup(order_lines, shop_orders, shoppers, catalog_products, category_names) -> DataFrame:
    lines = (kept_lines(order_lines, shop_orders, catalog_products, category_names)
             .join(_customer_states(shoppers).select("customer_id", "state"), "customer_id", "left")
             .select(F.year("purchased_at").cast("int").alias("year"),
                     F.coalesce("state", F.lit(NONE_LABEL)).alias("state"), "category", "order_id", "line_total"))
    cube = lines.cube("year", "state", "category").agg(
        F.grouping_id().alias("__g"),
        F.sum("line_total").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"))
    level = F.bit_count(F.col("__g")).cast("int")
    return cube.select("year", "state", "category", level.alias("grouping_level"), "revenue", "orders", "items")


def category_sales_monthly(order_lines, shop_orders, catalog_products, category_names) -> DataFrame:
    lines = kept_lines(order_lines, shop_orders, catalog_products, category_names)
    monthly = (lines.groupBy("category", F.trunc("purchased_at", "month").alias("__m"))
               .agg(F.sum("line_total").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("items")))
    w = Window.partitionBy("category").orderBy("__m")
    ytd = Window.partitionBy("category", F.year("__m")).orderBy("__m").rowsBetween(Window.unboundedPreceding, 0)
    prev_month = F.lag("__m").over(w)
    prev_rev = F.lag("revenue").over(w)
    mom = F.when(prev_month == F.add_months("__m", -1),
                 safe_ratio(F.col("revenue"), prev_rev) - 1)
    return monthly.select("category", F.date_format("__m", "yyyy-MM").alias("year_month"), "revenue", "items",
                          mom.alias("mom_change"),
                          F.sum("revenue").over(ytd).cast("decimal(18,2)").alias("ytd_revenue"))


def payment_mix(order_payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    o = _orders(shop_orders).select("order_id", year_month(F.col("purchased_at")).alias("year_month"))
    p = order_payments.join(o, "order_id").withColumn("payment_type", F.lower(F.trim("payment_type")))
    agg = p.groupBy("year_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum(money(F.col("payment_value"))).cast("decimal(18,2)").alias("amount"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"))
    month_total = F.sum("amount").over(Window.partitionBy("year_month"))
    return agg.select("year_month", "payment_type", "payments", "orders", "amount",
                      safe_ratio(F.col("amount"), month_total).alias("share_of_amount"), "avg_installments")


def payment_reconciliation(shop_orders, order_lines, order_payments) -> DataFrame:
    items = (line_amounts(order_lines).groupBy("order_id")
             .agg(F.sum("line_total").cast("decimal(18,2)").alias("items_total")))
    paid = order_payments.groupBy("order_id").agg(
        F.sum(money(F.col("payment_value"))).cast("decimal(18,2)").alias("paid_total"),
        F.count(F.lit(1)).alias("payments"))
    known = shop_orders.select("order_id", F.lit(True).alias("__k")).distinct()
    ids = (known.select("order_id").unionByName(items.select("order_id"))
           .unionByName(paid.select("order_id")).distinct())
    j = ids.join(items, "order_id", "left").join(paid, "order_id", "left").join(known, "order_id", "left")
    diff = (F.col("paid_total") - F.col("items_total")).cast("decimal(18,2)")
    result = (F.when(F.col("items_total").isNull(), "no_items").when(F.col("paid_total").isNull(), "no_payment")
              .when(F.abs(diff) <= F.lit(0.01), "match").when(diff > 0, "overpaid").otherwise("underpaid"))
    return j.select("order_id", "items_total", "paid_total",
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), diff.alias("difference"),
                    result.alias("result"), F.coalesce("__k", F.lit(False)).alias("in_orders"))


# --------------------------------------------------------------------------- persons

def _person_orders(shop_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    return (_orders(shop_orders).join(_customer_states(shoppers), "customer_id")
            .select("order_id", "customer_id", "customer_unique_id", "state", "purchased_at", "status"))


def cohort_retention(shop_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    po = _person_orders(shop_orders, shoppers).filter(F.col("purchased_at").isNotNull())
    months = po.select("customer_unique_id", F.trunc("purchased_at", "month").alias("m")).distinct()
    cohort = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    last = months.agg(F.max("m").alias("last_month"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("m", "cohort").cast("int")
    active = (months.join(cohort, "customer_unique_id").withColumn("month_offset", offset)
              .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    grid = (attach_row(sizes, last)
            .select("cohort", "cohort_size",
                    F.explode(F.sequence(F.lit(0), F.months_between("last_month", "cohort").cast("int")))
                    .alias("month_offset")))
    return (grid.join(active, ["cohort", "month_offset"], "left")
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
                    F.col("month_offset").cast("int"), "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention")))


def repeat_purchase_rate(shop_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    po = _person_orders(shop_orders, shoppers)
    per = po.groupBy("customer_unique_id").agg(
        F.min(F.struct("purchased_at", "customer_id", "state")).alias("__first"),
        F.count_distinct("order_id").alias("n"))
    return (per.select(F.col("__first.state").alias("state"),
                       F.year("__first.purchased_at").cast("int").alias("first_year"), "n")
            .groupBy("state", "first_year").agg(
                F.count(F.lit(1)).alias("persons"), F.sum((F.col("n") >= 2).cast("long")).alias("repeaters"),
                F.avg("n").alias("avg_orders"))
            .withColumn("repeat_rate", F.col("repeaters") / F.col("persons"))
            .select("state", "first_year", "persons", "repeaters", "repeat_rate", "avg_orders"))


def rfm_scores(mart: DataFrame) -> DataFrame:
    """Quintile scores by rank position, computed with distributed global positions."""
    m = mart.filter(F.col("kept_orders") >= 1).select(
        "customer_key", "recency_days", F.col("kept_orders").alias("frequency"), F.col("revenue").alias("monetary"))
    total = m.agg(F.count(F.lit(1)).alias("__n"))
    r = global_position(m, [F.col("recency_days").desc(), F.col("customer_key")], "__pr")
    f = global_position(m.select("customer_key", "frequency"), [F.col("frequency"), F.col("customer_key")], "__pf")
    s = global_position(m.select("customer_key", "monetary"), [F.col("monetary"), F.col("customer_key")], "__pm")
    j = attach_row(r.join(f.select("customer_key", "__pf"), "customer_key")
                   .join(s.select("customer_key", "__pm"), "customer_key"), total)
    n = F.col("__n")
    out = j.select("customer_key", "recency_days", "frequency", "monetary",
                   ntile_from_position(F.col("__pr"), n, 5).alias("r_score"),
                   ntile_from_position(F.col("__pf"), n, 5).alias("f_score"),
                   ntile_from_position(F.col("__pm"), n, 5).alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


# --------------------------------------------------------------------------- geography

def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = 6371.0) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def seller_customer_distance(order_lines, shop_orders, shoppers, merchants, geo_points) -> DataFrame:
    centres = geography_centres(geo_points).select("zip_prefix", "lat", "lng")
    o = _orders(shop_orders).select("order_id", "customer_id")
    cust = (_customer_states(shoppers).select("customer_id", F.col("customer_zip_code_prefix").alias("zip_prefix"),
                                              F.col("state").alias("c_state"))
            .join(centres, "zip_prefix", "left")
            .select("customer_id", "c_state", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    sell = (keep_greatest(merchants, ["seller_id"])
            .select("seller_id", F.col("seller_zip_code_prefix").alias("zip_prefix"),
                    clean_state(F.col("seller_state")).alias("s_state"))
            .join(centres, "zip_prefix", "left")
            .select("seller_id", "s_state", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    lines = (keep_greatest(order_lines, ["order_id", "order_item_id"]).select("order_id", "order_item_id", "seller_id")
             .join(o, "order_id").join(cust, "customer_id", "left").join(sell, "seller_id", "left"))
    return lines.select("order_id", "order_item_id", "seller_id", "customer_id",
                        haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
                        .alias("distance_km"),
                        (F.col("c_state") == F.col("s_state")).alias("same_state"))


# --------------------------------------------------------------------------- reference gaps

def reference_gaps(catalog_products, category_names, shoppers, merchants, geo_points, order_lines,
                   order_payments, order_reviews, shop_orders) -> DataFrame:
    def gaps(kind, df, col, ref, ref_col):
        values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull())
        counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        known = ref.select(F.col(ref_col).alias("value")).distinct()
        return counts.join(known, "value", "left_anti").select(F.lit(kind).alias("kind"), "value", "rows")

    products = catalog_products.select(F.trim("product_category_name").alias("cat"))
    parts = [
        gaps("untranslated_category", products, "cat", category_names, "product_category_name"),
        gaps("unknown_customer_zip", shoppers, "customer_zip_code_prefix", geo_points, "geolocation_zip_code_prefix"),
        gaps("unknown_seller_zip", merchants, "seller_zip_code_prefix", geo_points, "geolocation_zip_code_prefix"),
        gaps("orphan_line_order", order_lines, "order_id", shop_orders, "order_id"),
        gaps("orphan_payment_order", order_payments, "order_id", shop_orders, "order_id"),
        gaps("orphan_review_order", order_reviews, "order_id", shop_orders, "order_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- jobs

def _s(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_source(spark, source_dir, n) for n in names]


def run_delivery_performance(spark, source_dir):
    return delivery_performance(*_s(spark, source_dir, "shop_orders", "shoppers"))


def run_approx_delivery_percentiles(spark, source_dir):
    return approx_delivery_percentiles(*_s(spark, source_dir, "shop_orders", "shoppers"))


def run_review_score_by_delay(spark, source_dir):
    return review_score_by_delay(*_s(spark, source_dir, "order_reviews", "shop_orders"))


def run_seller_scorecard(spark, source_dir):
    return seller_scorecard(*_s(spark, source_dir, "order_lines", "shop_orders", "order_reviews", "merchants"))


def run_revenue_rollup(spark, source_dir):
    return revenue_rollup(*_s(spark, source_dir, "order_lines", "shop_orders", "shoppers", "catalog_products",
                              "category_names"))


def run_category_sales_monthly(spark, source_dir):
    return category_sales_monthly(*_s(spark, source_dir, "order_lines", "shop_orders", "catalog_products",
                                      "category_names"))


def run_payment_mix(spark, source_dir):
    return payment_mix(*_s(spark, source_dir, "order_payments", "shop_orders"))


def run_payment_reconciliation(spark, source_dir):
    return payment_reconciliation(*_s(spark, source_dir, "shop_orders", "order_lines", "order_payments"))


def run_cohort_retention(spark, source_dir):
    return cohort_retention(*_s(spark, source_dir, "shop_orders", "shoppers"))


def run_repeat_purchase_rate(spark, source_dir):
    return repeat_purchase_rate(*_s(spark, source_dir, "shop_orders", "shoppers"))


def _mart(spark, source_dir, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    shoppers, orders, lines, clicks = _s(spark, source_dir, "shoppers", "shop_orders", "order_lines", "clickstream")
    return mart_customer_360(shoppers, orders, lines, fact_customer_activity(silver_clickstream(clicks)), as_of)


def run_rfm_scores(spark, source_dir):
    return rfm_scores(_mart(spark, source_dir))


def run_seller_customer_distance(spark, source_dir):
    return seller_customer_distance(*_s(spark, source_dir, "order_lines", "shop_orders", "shoppers", "merchants",
                                        "geo_points"))


def run_reference_gaps(spark, source_dir):
    return reference_gaps(*_s(spark, source_dir, "catalog_products", "category_names", "shoppers", "merchants",
                              "geo_points", "order_lines", "order_payments", "order_reviews", "shop_orders"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating each report; the tests compare
# the jobs with them.

DELIVERY_PERFORMANCE_SQL = f"""
WITH {sq.ORDERS}, {sq.CUSTOMERS},
d AS (
  SELECT {sq.clean_state('c.customer_state')} AS state, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
         CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE) AS on_time,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS dd,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS dl
  FROM o LEFT JOIN c USING (customer_id)
  WHERE lower(trim(order_status)) = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL)
SELECT state, year_month, count(*) AS delivered_orders, avg(CAST(on_time AS DOUBLE)) AS on_time_share,
       avg(dd) AS avg_delivery_days, avg(CASE WHEN NOT on_time THEN dl END) AS avg_delay_days
FROM d GROUP BY 1, 2
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH {sq.ORDERS},
r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews),
b AS (
  SELECT review_score,
         CASE WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
              WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                             CAST(order_delivered_customer_date AS DATE)) < 0 THEN 'early'
              WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                             CAST(order_delivered_customer_date AS DATE)) = 0 THEN 'on_time'
              WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                             CAST(order_delivered_customer_date AS DATE)) <= 7 THEN '1-7'
              WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                             CAST(order_delivered_customer_date AS DATE)) <= 30 THEN '8-30'
              ELSE '31+' END AS band
  FROM r JOIN o USING (order_id))
SELECT band, count(*) AS reviews, avg(review_score) AS avg_score, avg(CAST(review_score <= 2 AS DOUBLE)) AS low_share
FROM b GROUP BY band
"""

SELLER_SCORECARD_SQL = f"""
WITH {sq.ORDERS}, {sq.LINES},
j AS (SELECT l.*, o.order_delivered_carrier_date AS carrier_at FROM l JOIN o USING (order_id)),
s AS (
  SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price_dec) AS revenue,
         sum(freight_dec) AS freight,
         avg(CASE WHEN carrier_at IS NOT NULL THEN CAST(carrier_at > shipping_limit_date AS DOUBLE) END)
           AS late_handover_share
  FROM j GROUP BY 1),
r AS (
  SELECT so.seller_id, avg(review_score) AS avg_review_score
  FROM (SELECT DISTINCT seller_id, order_id FROM j) so
  JOIN (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) rv USING (order_id)
  GROUP BY 1)
SELECT seller_id, items, orders, revenue, freight, late_handover_share, avg_review_score,
       seller_id IN (SELECT seller_id FROM merchants) AS known_seller
FROM s LEFT JOIN r USING (seller_id)
"""

_KEPT_LINES_SQL = f"""{sq.ORDERS}, {sq.CUSTOMERS}, {sq.LINES}, {sq.PRODUCTS},
kl AS (
  SELECT l.order_id, l.line_total, o.customer_id, o.order_purchase_timestamp AS ts,
         coalesce(p.category, '(none)') AS category
  FROM l JOIN o USING (order_id) LEFT JOIN p USING (product_id)
  WHERE o.order_status IS NULL OR lower(trim(o.order_status)) NOT IN ('canceled', 'unavailable'))"""

REVENUE_ROLLUP_SQL = f"""
WITH {_KEPT_LINES_SQL},
x AS (SELECT year(ts) AS year, coalesce({sq.clean_state('c.customer_state')}, '(none)') AS state, category,
             order_id, line_total
      FROM kl LEFT JOIN c USING (customer_id))
SELECT year, state, category,
       CAST(bit_count(CAST(GROUPING(year, state, category) AS INTEGER)) AS INTEGER) AS grouping_level,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS items
FROM x GROUP BY CUBE (year, state, category)
"""

CATEGORY_SALES_MONTHLY_SQL = f"""
WITH {_KEPT_LINES_SQL},
m AS (SELECT category, date_trunc('month', CAST(ts AS TIMESTAMP)) AS m, sum(line_total) AS revenue,
             count(*) AS items FROM kl GROUP BY 1, 2)
SELECT a.category, strftime(a.m, '%Y-%m') AS year_month, a.revenue, a.items,
       a.revenue / b.revenue - 1 AS mom_change,
       (SELECT sum(c.revenue) FROM m c WHERE c.category = a.category AND year(c.m) = year(a.m) AND c.m <= a.m)
         AS ytd_revenue
FROM m a LEFT JOIN m b ON a.category = b.category AND b.m = a.m - INTERVAL 1 MONTH
"""

PAYMENT_MIX_SQL = f"""
WITH {sq.ORDERS},
p AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
             lower(trim(payment_type)) AS payment_type, order_id, payment_value, payment_installments
      FROM order_payments JOIN o USING (order_id)),
g AS (SELECT year_month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
             sum({sq.money('payment_value')}) AS amount, avg(CAST(payment_installments AS DOUBLE)) AS avg_installments
      FROM p GROUP BY 1, 2)
SELECT year_month, payment_type, payments, orders, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY year_month) = 0 THEN NULL
            ELSE amount / sum(amount) OVER (PARTITION BY year_month) END AS share_of_amount,
       avg_installments
FROM g
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {sq.LINES},
i AS (SELECT order_id, sum(line_total) AS items_total FROM l GROUP BY 1),
p AS (SELECT order_id, sum({sq.money('payment_value')}) AS paid_total, count(*) AS payments
      FROM order_payments GROUP BY 1),
ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT ids.order_id, items_total, paid_total, coalesce(payments, 0) AS payments,
       paid_total - items_total AS difference,
       CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payment'
            WHEN abs(paid_total - items_total) <= 0.01 THEN 'match'
            WHEN paid_total > items_total THEN 'overpaid' ELSE 'underpaid' END AS result,
       ids.order_id IN (SELECT order_id FROM shop_orders) AS in_orders
FROM ids LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
"""

COHORT_RETENTION_SQL = f"""
WITH {sq.ORDERS}, {sq.CUSTOMERS},
pm AS (SELECT DISTINCT c.customer_unique_id AS person,
                       date_trunc('month', CAST(o.order_purchase_timestamp AS TIMESTAMP)) AS m
       FROM o JOIN c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
coh AS (SELECT person, min(m) AS cohort FROM pm GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1),
last AS (SELECT max(m) AS last_month FROM pm),
grid AS (SELECT cohort, cohort_size,
                unnest(range(0, date_diff('month', cohort, last_month) + 1)) AS month_offset
         FROM sizes, last),
act AS (SELECT cohort, date_diff('month', cohort, m) AS month_offset, count(*) AS active
        FROM pm JOIN coh USING (person) GROUP BY 1, 2)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(month_offset AS INTEGER) AS month_offset, cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention
FROM grid LEFT JOIN act USING (cohort, month_offset)
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {sq.ORDERS}, {sq.CUSTOMERS},
po AS (SELECT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS ts, o.customer_id,
              {sq.clean_state('c.customer_state')} AS state
       FROM o JOIN c USING (customer_id)),
per AS (SELECT person, arg_min(state, (ts, customer_id, state)) AS state,
               year(arg_min(ts, (ts, customer_id, state))) AS first_year, count(DISTINCT order_id) AS n
        FROM po GROUP BY 1)
SELECT state, first_year, count(*) AS persons, count_if(n >= 2) AS repeaters, count_if(n >= 2) / count(*) AS repeat_rate,
       avg(n) AS avg_orders
FROM per GROUP BY 1, 2
"""

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH {sq.ORDERS}, {sq.CUSTOMERS},
g AS (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
      FROM (SELECT DISTINCT * FROM geo_points)
      WHERE geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30),
ctr AS (SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM g GROUP BY 1),
l AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_lines),
j AS (
  SELECT l.order_id, l.order_item_id, l.seller_id, o.customer_id,
         cc.lat AS clat, cc.lng AS clng, sc.lat AS slat, sc.lng AS slng,
         {sq.clean_state('c.customer_state')} AS cs, {sq.clean_state('m.seller_state')} AS ss
  FROM l JOIN o USING (order_id)
  LEFT JOIN c ON c.customer_id = o.customer_id
  LEFT JOIN ctr cc ON cc.zip = c.customer_zip_code_prefix
  LEFT JOIN merchants m ON m.seller_id = l.seller_id
  LEFT JOIN ctr sc ON sc.zip = m.seller_zip_code_prefix)
SELECT order_id, order_item_id, seller_id, customer_id,
       2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(slat - clat) / 2), 2)
         + cos(radians(clat)) * cos(radians(slat)) * pow(sin(radians(slng - clng) / 2), 2)))) AS distance_km,
       cs = ss AS same_state
FROM j
"""

REFERENCE_GAPS_SQL = """
WITH gaps AS (
  SELECT 'untranslated_category' AS kind, trim(product_category_name) AS value FROM catalog_products
  WHERE trim(product_category_name) NOT IN (SELECT product_category_name FROM category_names
                                            WHERE product_category_name IS NOT NULL)
  UNION ALL
  SELECT 'unknown_customer_zip', customer_zip_code_prefix FROM shoppers
  WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geo_points
                                         WHERE geolocation_zip_code_prefix IS NOT NULL)
  UNION ALL
  SELECT 'unknown_seller_zip', seller_zip_code_prefix FROM merchants
  WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geo_points
                                       WHERE geolocation_zip_code_prefix IS NOT NULL)
  UNION ALL
  SELECT 'orphan_line_order', order_id FROM order_lines
  WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'orphan_payment_order', order_id FROM order_payments
  WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'orphan_review_order', order_id FROM order_reviews
  WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
SELECT kind, value, count(*) AS rows FROM gaps WHERE value IS NOT NULL GROUP BY 1, 2
"""

RFM_SCORES_SQL = MART_CUSTOMER_360_SQL.replace(
    "SELECT customer_key, coalesce(orders, 0) AS orders", ", mart AS (SELECT customer_key, coalesce(orders, 0) AS orders",
    1) + """)
, k AS (SELECT customer_key, recency_days, kept_orders AS frequency, revenue AS monetary FROM mart
        WHERE kept_orders >= 1)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS VARCHAR)
         || CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS VARCHAR)
         || CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS VARCHAR) AS rfm
FROM k
"""
