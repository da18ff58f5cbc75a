"""Data-quality rules evaluated on raw tables: violation counts per rule, no rows dropped.

Each table is scanned once: per-key counts are aggregated first (so a key held
by a third of all rows is one partial count per task), then every rule of the
table is a conditional sum over that aggregate, unpivoted with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import flags, normalize_event_type
from emporia.plans import sqltext as sq
from emporia.plans.clickstream import FUNNEL_TYPES, parse_clickstream
from emporia.plans.silver import ORDER_STATUSES
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source


def _rules(df: DataFrame, table: str, sums: dict[str, F.Column]) -> DataFrame:
    """One row per rule: (rule, table_name, checked, violations) from one aggregation."""
    agg = df.agg(F.sum(F.col("__n")).alias("checked"),
                 *[F.coalesce(F.sum(expr), F.lit(0)).alias(f"r{i}") for i, expr in enumerate(sums.values())])
    pairs = ", ".join(f"'{name}', r{i}" for i, name in enumerate(sums))
    return agg.select(F.expr(f"stack({len(sums)}, {pairs}) AS (rule, violations)"),
                      F.lit(table).alias("table_name"), F.coalesce("checked", F.lit(0)).alias("checked")) \
        .select("rule", "table_name", F.col("checked").cast("long"), F.col("violations").cast("long"))


def _exists_in(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(col)).distinct().withColumn("__found", F.lit(True))
    return df.join(keys, col, "left")


def quality_report(shop_orders: DataFrame, order_lines: DataFrame, order_payments: DataFrame,
                   order_reviews: DataFrame, shoppers: DataFrame) -> DataFrame:
    # shop_orders: unique id, allowed status, purchase time present.
    o = (shop_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum((~F.col("order_status").isin(*ORDER_STATUSES)).cast("long")).alias("__bad_status"),
        F.sum(F.col("order_purchase_timestamp").isNull().cast("long")).alias("__no_ts")))
    orders = _rules(o, "shop_orders", {
        "shop_orders.order_id.unique": F.when(F.col("order_id").isNotNull() & (F.col("__n") > 1), F.col("__n")),
        "shop_orders.order_status.allowed": F.col("__bad_status"),
        "shop_orders.order_purchase_timestamp.not_null": F.col("__no_ts"),
    })
    # order_lines: unique (order_id, order_item_id), order exists, positive price.
    li = (order_lines.groupBy("order_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum((F.col("price") <= 0).cast("long")).alias("__bad_price")))
    li = _exists_in(li, "order_id", shop_orders, "order_id")
    key_present = F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
    lines = _rules(li, "order_lines", {
        "order_lines.order_id_order_item_id.unique": F.when(key_present & (F.col("__n") > 1), F.col("__n")),
        "order_lines.order_id.exists": F.when(F.col("order_id").isNotNull() & F.col("__found").isNull(), F.col("__n")),
        "order_lines.price.range": F.col("__bad_price"),
    })
    p = order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum((F.col("payment_value") < 0).cast("long")).alias("__neg"))
    p = _exists_in(p, "order_id", shop_orders, "order_id")
    payments = _rules(p, "order_payments", {
        "order_payments.order_id.exists": F.when(F.col("order_id").isNotNull() & F.col("__found").isNull(),
                                                 F.col("__n")),
        "order_payments.payment_value.range": F.col("__neg"),
    })
    r = order_reviews.select(F.lit(1).alias("__n"), (~F.col("review_score").between(1, 5)).cast("long").alias("__x"))
    reviews = _rules(r, "order_reviews", {"order_reviews.review_score.range": F.col("__x")})
    s = shoppers.select(F.lit(1).alias("__n"),
                        (~F.col("customer_zip_code_prefix").rlike("^[0-9]{5}$")).cast("long").alias("__x"))
    people = _rules(s, "shoppers", {"shoppers.customer_zip_code_prefix.pattern": F.col("__x")})
    return orders.unionByName(lines).unionByName(payments).unionByName(reviews).unionByName(people)


CLICKSTREAM_RULES = ("missing_event_id", "bad_timestamp", "unknown_event_type", "missing_device",
                     "repeated_event_id", "unknown_product")
QUARANTINE_RULES = ("missing_event_id", "bad_timestamp", "unknown_event_type")


def clickstream_rule_flags(clickstream: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Raw clickstream rows with the sorted list of rules each breaks (``failed_rules``)."""
    repeats = (clickstream.filter(F.col("event_id").isNotNull()).groupBy("event_id")
               .agg(F.count(F.lit(1)).alias("__copies")))
    products = catalog_products.select("product_id").distinct().withColumn("__known_product", F.lit(True))
    parsed = parse_clickstream(clickstream)
    j = parsed.join(repeats, "event_id", "left").join(products, "product_id", "left")
    etype = normalize_event_type(F.col("event_type"))
    failed = flags(
        ("missing_event_id", F.col("event_id").isNull() | (F.trim("event_id") == "")),
        ("bad_timestamp", F.col("event_time").isNull()),
        ("unknown_event_type", ~etype.isin(*FUNNEL_TYPES)),
        ("missing_device", F.col("device").isNull() | (F.col("device") == "")),
        ("repeated_event_id", F.col("__copies") > 1),
        ("unknown_product", F.col("product_id").isNotNull() & F.col("__known_product").isNull()))
    return j.withColumn("failed_rules", failed).select(*clickstream.columns, "failed_rules")


def clickstream_quality(clickstream: DataFrame, catalog_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, quarantine): violations per rule, and the unusable rows with their failed rules."""
    flagged = clickstream_rule_flags(clickstream, catalog_products)
    sums = [F.sum(F.array_contains("failed_rules", r).cast("long")).alias(r) for r in CLICKSTREAM_RULES]
    agg = flagged.agg(F.count(F.lit(1)).alias("checked"), *sums)
    pairs = ", ".join(f"'{r}', `{r}`" for r in CLICKSTREAM_RULES)
    report = agg.select(F.expr(f"stack({len(CLICKSTREAM_RULES)}, {pairs}) AS (rule, violations)"), "checked") \
        .select("rule", F.col("checked").cast("long"), F.coalesce("violations", F.lit(0)).cast("long")
                .alias("violations"))
    unusable = F.arrays_overlap("failed_rules", F.array(*[F.lit(r) for r in QUARANTINE_RULES]))
    return report, flagged.filter(unusable)


PROFILED_TABLES = ("clickstream", "product_reviews", "shop_orders", "order_lines", "catalog_products", "shoppers",
                   "merchants", "order_reviews", "geo_points", "order_payments", "category_names", "retail_lines",
                   "member_clicks")


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, blank texts, distinct values (within 6%) and range as text.

    The table is read once and reduced by mergeable aggregates.  Arrays are
    compared by content and have no range.
    """
    sums, rows = [F.count(F.lit(1)).alias("n")], []
    for i, (name, kind) in enumerate(df.dtypes):
        col = F.col(f"`{name}`")
        blank = F.count_if(F.regexp_like(col, F.lit(r"(?U)^\s*$"))) if kind == "string" else F.lit(0).cast("long")
        nested = kind.startswith(("array", "struct", "map"))
        least, most = (F.lit(None).cast("string"),) * 2 if nested else (F.min(col).cast("string"), F.max(col).cast("string"))
        value = F.to_json(F.struct(col)) if nested else col
        sums.append(F.struct(
            F.lit(name).alias("column_name"), F.count_if(col.isNull()).alias("nulls"), blank.alias("blanks"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(value)), 13)).alias("distinct_values"),
            least.alias("min_value"), most.alias("max_value")).alias(f"c{i}"))
        rows.append(f"c{i}")
    return (df.agg(*sums).select("n", F.explode(F.array(*rows)).alias("c"))
            .select(F.lit(table).alias("table_name"), "c.column_name", F.col("n").alias("rows"), "c.nulls", "c.blanks",
                    "c.distinct_values", "c.min_value", "c.max_value"))


def run_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the landed tables, to find faults before cleansing."""
    use_utc(spark)
    out = None
    for table in PROFILED_TABLES:
        profile = profile_table(read_source(spark, source_dir, table), table)
        out = profile if out is None else out.unionByName(profile)
    return out


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    names = ("shop_orders", "order_lines", "order_payments", "order_reviews", "shoppers")
    return quality_report(*[read_source(spark, source_dir, n) for n in names])


def run_clickstream_quality(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write the quarantined rows and the per-rule report; return the stored report."""
    use_utc(spark)
    lake = lake or Lakehouse(spark)
    report, quarantine = clickstream_quality(read_source(spark, source_dir, "clickstream"),
                                             read_source(spark, source_dir, "catalog_products"))
    lake.write(quarantine, "quarantine", "clickstream_rule_failures")
    return lake.write_and_read(report, "quality", "clickstream_quality")


# --------------------------------------------------------------------------- reference SQL

QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT 'shop_orders.order_id.unique' AS rule, 'shop_orders' AS table_name, count(*) AS checked,
         count(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) AS violations
  FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM shop_orders)
  UNION ALL
  SELECT 'shop_orders.order_status.allowed', 'shop_orders', count(*),
         count(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced',
                                                    'processing', 'created', 'approved'))
  FROM shop_orders
  UNION ALL
  SELECT 'shop_orders.order_purchase_timestamp.not_null', 'shop_orders', count(*),
         count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM shop_orders
  UNION ALL
  SELECT 'order_lines.order_id_order_item_id.unique', 'order_lines', count(*),
         count(*) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND n > 1)
  FROM (SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS n FROM order_lines)
  UNION ALL
  SELECT 'order_lines.order_id.exists', 'order_lines', count(*),
         count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN
                          (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
  FROM order_lines
  UNION ALL
  SELECT 'order_lines.price.range', 'order_lines', count(*), count(*) FILTER (WHERE price <= 0) FROM order_lines
  UNION ALL
  SELECT 'order_payments.order_id.exists', 'order_payments', count(*),
         count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN
                          (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
  FROM order_payments
  UNION ALL
  SELECT 'order_payments.payment_value.range', 'order_payments', count(*),
         count(*) FILTER (WHERE payment_value < 0) FROM order_payments
  UNION ALL
  SELECT 'order_reviews.review_score.range', 'order_reviews', count(*),
         count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM order_reviews
  UNION ALL
  SELECT 'shoppers.customer_zip_code_prefix.pattern', 'shoppers', count(*),
         count(*) FILTER (WHERE NOT regexp_matches(customer_zip_code_prefix, '^[0-9]{5}$')) FROM shoppers)
"""

CLICKSTREAM_QUALITY_SQL = f"""
WITH r AS (
  SELECT *, {sq.EVENT_TIME} AS event_time,
         count(*) OVER (PARTITION BY event_id) AS copies,
         product_id IN (SELECT product_id FROM catalog_products) AS known_product
  FROM clickstream),
f AS (
  SELECT event_id IS NULL OR trim(event_id) = '' AS missing_event_id, event_time IS NULL AS bad_timestamp,
         replace(lower(trim(event_type)), '-', '_') NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
           AS unknown_event_type,
         device IS NULL OR device = '' AS missing_device,
         event_id IS NOT NULL AND copies > 1 AS repeated_event_id,
         product_id IS NOT NULL AND NOT known_product AS unknown_product
  FROM r)
SELECT rule, count(*) AS checked, count(*) FILTER (WHERE failed IS TRUE) AS violations
FROM (SELECT unnest(['missing_event_id', 'bad_timestamp', 'unknown_event_type', 'missing_device',
                     'repeated_event_id', 'unknown_product']) AS rule,
             unnest([missing_event_id, bad_timestamp, unknown_event_type, missing_device, repeated_event_id,
                     unknown_product]) AS failed
      FROM f)
GROUP BY rule
"""
