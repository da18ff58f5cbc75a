"""Retail invoice lines: one cleansed table from the two yearly sheets, and reports on it.

The yearly sheets overlap for nine days, so their union holds those lines
twice; exact repeated rows collapse, while rows that only look alike stay.
Market-basket mining uses Spark ML's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import blank_to_null, collapse_spaces, money, safe_ratio, year_month
from emporia.operators.indexing import number_within
from emporia.operators.ranking import mode_of
from emporia.plans import sqltext as sq
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source


def invoice_kind(invoice: F.Column) -> F.Column:
    head = F.upper(F.substring(invoice, 1, 1))
    return F.when(head == "C", "cancellation").when(head == "A", "adjustment").otherwise("sale")


def retail_unify_sheets(retail_lines: DataFrame) -> DataFrame:
    r = retail_lines.distinct()
    unit = money(F.col("price"))
    typed = r.select(
        F.trim("invoice").alias("invoice"),
        F.upper(F.trim("stock_code")).alias("stock_code"),
        blank_to_null(collapse_spaces(F.col("description"))).alias("description"),
        F.col("quantity").cast("long").alias("quantity"),
        unit.alias("unit_price"),
        (F.col("quantity").cast("decimal(20,0)") * unit).cast("decimal(18,2)").alias("line_amount"),
        F.col("invoice_date").alias("invoiced_at"),
        F.col("customer_id").cast("long").alias("customer_id"),
        F.trim("country").alias("country"),
        # raw values break the remaining ties, so line numbers never depend on row order
        F.col("description").alias("__d"), F.col("price").alias("__p"), F.col("stock_code").alias("__s"),
        F.col("invoice").alias("__i"), F.col("country").alias("__c"))
    order = [F.col(c).asc_nulls_first() for c in ("stock_code", "quantity", "unit_price", "description",
                                                   "invoiced_at", "customer_id", "country", "__d", "__p", "__s",
                                                   "__i", "__c")]
    numbered = number_within(typed, ["invoice"], order, "line_no")
    return numbered.select(
        "invoice", "line_no", invoice_kind(F.col("invoice")).alias("kind"),
        "stock_code", "description", "quantity", "unit_price", "line_amount", "invoiced_at", "customer_id", "country")


def retail_invoice_totals(unified: DataFrame) -> DataFrame:
    totals = unified.groupBy("invoice").agg(
        F.first("kind").alias("kind"), F.min("invoiced_at").alias("invoiced_at"),
        F.max("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stock_code").alias("distinct_codes"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_amount").cast("decimal(18,2)").alias("amount"))
    country = mode_of(unified, ["invoice"], "country")
    return totals.join(country, "invoice", "left").select(
        "invoice", "kind", "invoiced_at", "customer_id", "country", "lines", "distinct_codes", "units", "amount")


def retail_product_master(unified: DataFrame) -> DataFrame:
    sales = unified.filter(F.col("kind") == "sale")
    base = sales.groupBy("stock_code").agg(
        F.count_distinct("description").alias("description_variants"),
        F.min("invoiced_at").alias("first_sold_at"), F.max("invoiced_at").alias("last_sold_at"),
        F.sum("quantity").cast("long").alias("units_sold"))
    desc = mode_of(sales, ["stock_code"], "description")
    price = mode_of(sales, ["stock_code"], "unit_price", "modal_price")
    return (base.join(desc, "stock_code", "left").join(price, "stock_code", "left")
            .select("stock_code", "description", "description_variants", "modal_price", "first_sold_at",
                    "last_sold_at", "units_sold"))


def retail_country_monthly(unified: DataFrame) -> DataFrame:
    r = unified.filter(F.col("kind").isin("sale", "cancellation")).withColumn(
        "year_month", year_month(F.col("invoiced_at")))
    zero = F.lit(0).cast("decimal(18,2)")
    agg = r.groupBy("country", "year_month").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "sale", F.col("line_amount"))), zero)
        .cast("decimal(18,2)").alias("gross"),
        F.coalesce(-F.sum(F.when(F.col("kind") == "cancellation", F.col("line_amount"))), zero)
        .cast("decimal(18,2)").alias("cancelled"),
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("invoice").alias("invoices"))
    net = (F.col("gross") - F.col("cancelled")).cast("decimal(18,2)")
    w = Window.partitionBy("year_month").orderBy(F.col("net").desc())
    return (agg.withColumn("net", net).withColumn("rank_in_month", F.dense_rank().over(w).cast("int"))
            .select("country", "year_month", "gross", "cancelled", "net", "customers", "invoices", "rank_in_month"))


def retail_customer_summary(invoices: DataFrame) -> DataFrame:
    inv = invoices.filter(F.col("customer_id").isNotNull())
    is_sale, is_cancel = F.col("kind") == "sale", F.col("kind") == "cancellation"
    agg = inv.groupBy("customer_id").agg(
        F.sum(is_sale.cast("long")).alias("sale_invoices"),
        F.sum(is_cancel.cast("long")).alias("cancel_invoices"),
        F.coalesce(F.sum(F.when(is_sale | is_cancel, F.col("amount"))), F.lit(0))
        .cast("decimal(18,2)").alias("net_amount"),
        F.min(F.when(is_sale, F.col("invoiced_at"))).alias("first_purchase_at"),
        F.max(F.when(is_sale, F.col("invoiced_at"))).alias("last_purchase_at"))
    span_days = (F.unix_micros("last_purchase_at") - F.unix_micros("first_purchase_at")) / 86_400_000_000.0
    country = mode_of(inv, ["customer_id"], "country")
    return (agg.join(country, "customer_id", "left").select(
        "customer_id", "sale_invoices", "cancel_invoices", "net_amount",
        safe_ratio(F.col("cancel_invoices"), F.col("sale_invoices") + F.col("cancel_invoices")).alias("cancel_rate"),
        "first_purchase_at", "last_purchase_at",
        F.when(F.col("sale_invoices") >= 2, span_days / (F.col("sale_invoices") - 1)).alias("avg_days_between"),
        "country"))


# --------------------------------------------------------------------------- market baskets

def baskets(retail_lines: DataFrame) -> DataFrame:
    """One row per sale invoice with its distinct item codes (quantity > 0 only)."""
    inv = F.trim("invoice")
    head = F.upper(F.substring(inv, 1, 1))
    lines = retail_lines.filter(~head.isin("C", "A") & F.col("invoice").isNotNull())
    items = (lines.filter(F.col("quantity") > 0)
             .groupBy(inv.alias("invoice")).agg(F.array_sort(F.collect_set(F.upper(F.trim("stock_code")))).alias("items")))
    all_baskets = lines.select(inv.alias("invoice")).distinct()
    return all_baskets.join(items, "invoice", "left").select(
        "invoice", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _min_count(n_baskets: int, min_support: float) -> int:
    """Smallest integer count c with c >= min_support * n (exact, no float rounding surprises)."""
    from fractions import Fraction

    need = Fraction(str(min_support)) * n_baskets
    c = need.numerator // need.denominator
    return c if c == need else c + 1


def frequent_itemsets(retail_lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every itemset in at least ``min_support`` of baskets, by parallel FP-growth.

    FP-growth's threshold is ceil(minSupport * n) on floats; the support passed
    to it is chosen so that threshold equals the exact integer bound.
    """
    b = baskets(retail_lines)
    n = b.count()
    if n == 0:
        return b.sparkSession.createDataFrame([], "items array<string>, size int, freq bigint, support double")
    need = max(_min_count(n, min_support), 1)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(
        b.filter(F.size("items") > 0))
    return (model.freqItemsets.filter(F.col("freq") >= need)
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("long").alias("freq"), (F.col("freq") / F.lit(float(n))).alias("support")))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.3) -> DataFrame:
    """Rules S minus {c} => c for every frequent S (size >= 2) and c in S, joined from the itemsets.

    Every subset of a frequent itemset is frequent, so each antecedent's count
    is found by an equi-join on the sorted item array.
    """
    big = itemsets.filter(F.col("size") >= 2).select("items", F.col("freq").alias("freq_s"),
                                                      F.col("support").alias("support"))
    rules = big.select("freq_s", "support", F.explode("items").alias("consequent"), "items").select(
        "freq_s", "support", "consequent",
        F.array_sort(F.array_remove("items", F.col("consequent"))).alias("antecedent"))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_a"))
    single = itemsets.filter(F.col("size") == 1).select(F.col("items")[0].alias("consequent"),
                                                        F.col("support").alias("support_c"))
    out = rules.join(ante, "antecedent").join(single, "consequent")
    confidence = F.col("freq_s") / F.col("freq_a")
    return (out.withColumn("confidence", confidence).filter(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "support", "confidence",
                    (F.col("confidence") / F.col("support_c")).alias("lift")))


# --------------------------------------------------------------------------- jobs

def _unified(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return retail_unify_sheets(read_source(spark, source_dir, "retail_lines"))


def run_retail_unify_sheets(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return (lake or Lakehouse(spark)).write_and_read(_unified(spark, source_dir), "silver", "silver_retail_lines")


def run_retail_invoice_totals(spark, source_dir):
    return retail_invoice_totals(_unified(spark, source_dir))


def run_retail_product_master(spark, source_dir):
    return retail_product_master(_unified(spark, source_dir))


def run_retail_country_monthly(spark, source_dir):
    return retail_country_monthly(_unified(spark, source_dir))


def run_retail_customer_summary(spark, source_dir):
    return retail_customer_summary(retail_invoice_totals(_unified(spark, source_dir)))


def run_frequent_itemsets(spark, source_dir):
    use_utc(spark)
    return frequent_itemsets(read_source(spark, source_dir, "retail_lines"))


def run_association_rules(spark, source_dir):
    use_utc(spark)
    return association_rules(frequent_itemsets(read_source(spark, source_dir, "retail_lines")))



# --------------------------------------------------------------------------- reference SQL

RETAIL_UNIFY_SHEETS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM retail_lines),
t AS (
  SELECT trim(invoice) AS invoice,
         CASE WHEN upper(left(trim(invoice), 1)) = 'C' THEN 'cancellation'
              WHEN upper(left(trim(invoice), 1)) = 'A' THEN 'adjustment' ELSE 'sale' END AS kind,
         upper(trim(stock_code)) AS stock_code,
         nullif(trim(regexp_replace(description, '\\s+', ' ', 'g')), '') AS description,
         CAST(quantity AS BIGINT) AS quantity, {sq.money('price')} AS unit_price,
         CAST(quantity * {sq.money('price')} AS DECIMAL(18,2)) AS line_amount, invoice_date AS invoiced_at,
         CAST(customer_id AS BIGINT) AS customer_id, trim(country) AS country,
         description AS d0, price AS p0, stock_code AS s0, invoice AS i0, country AS c0
  FROM r)
SELECT invoice,
       CAST(row_number() OVER (PARTITION BY invoice ORDER BY stock_code NULLS FIRST, quantity NULLS FIRST,
            unit_price NULLS FIRST, description NULLS FIRST, invoiced_at NULLS FIRST, customer_id NULLS FIRST,
            country NULLS FIRST, d0 NULLS FIRST, p0 NULLS FIRST, s0 NULLS FIRST, i0 NULLS FIRST, c0 NULLS FIRST)
            AS INTEGER) AS line_no,
       kind, stock_code, description, quantity, unit_price, line_amount, invoiced_at, customer_id, country
FROM t
"""

_UNIFIED_CTE = f"WITH u AS ({RETAIL_UNIFY_SHEETS_SQL})"

RETAIL_INVOICE_TOTALS_SQL = _UNIFIED_CTE + """,
cm AS (SELECT invoice, country FROM (SELECT invoice, country, count(*) AS n FROM u WHERE country IS NOT NULL
                                     GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY n DESC, country) = 1)
SELECT invoice, any_value(kind) AS kind, min(invoiced_at) AS invoiced_at, max(customer_id) AS customer_id,
       any_value(cm.country) AS country, count(*) AS lines, count(DISTINCT stock_code) AS distinct_codes,
       sum(quantity) AS units, CAST(sum(line_amount) AS DECIMAL(18,2)) AS amount
FROM u LEFT JOIN cm USING (invoice) GROUP BY invoice
"""

RETAIL_PRODUCT_MASTER_SQL = _UNIFIED_CTE + """,
s AS (SELECT * FROM u WHERE kind = 'sale'),
dm AS (SELECT stock_code, description FROM (SELECT stock_code, description, count(*) AS n FROM s
                                             WHERE description IS NOT NULL GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) = 1),
pm AS (SELECT stock_code, unit_price FROM (SELECT stock_code, unit_price, count(*) AS n FROM s
                                            WHERE unit_price IS NOT NULL GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, unit_price) = 1)
SELECT stock_code, any_value(dm.description) AS description, count(DISTINCT s.description) AS description_variants,
       any_value(pm.unit_price) AS modal_price, min(invoiced_at) AS first_sold_at, max(invoiced_at) AS last_sold_at,
       sum(quantity) AS units_sold
FROM s LEFT JOIN dm USING (stock_code) LEFT JOIN pm USING (stock_code) GROUP BY stock_code
"""

RETAIL_COUNTRY_MONTHLY_SQL = _UNIFIED_CTE + """,
g AS (
  SELECT country, strftime(invoiced_at, '%Y-%m') AS year_month,
         CAST(coalesce(sum(line_amount) FILTER (WHERE kind = 'sale'), 0) AS DECIMAL(18,2)) AS gross,
         CAST(coalesce(-sum(line_amount) FILTER (WHERE kind = 'cancellation'), 0) AS DECIMAL(18,2)) AS cancelled,
         count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices
  FROM u WHERE kind IN ('sale', 'cancellation') GROUP BY 1, 2)
SELECT country, year_month, gross, cancelled, gross - cancelled AS net, customers, invoices,
       CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY gross - cancelled DESC) AS INTEGER) AS rank_in_month
FROM g
"""

RETAIL_CUSTOMER_SUMMARY_SQL = "WITH it AS (" + RETAIL_INVOICE_TOTALS_SQL + """),
c AS (SELECT * FROM it WHERE customer_id IS NOT NULL),
cm AS (SELECT customer_id, country FROM (SELECT customer_id, country, count(*) AS n FROM c
                                          WHERE country IS NOT NULL GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) = 1)
SELECT customer_id, count_if(kind = 'sale') AS sale_invoices, count_if(kind = 'cancellation') AS cancel_invoices,
       CAST(coalesce(sum(amount) FILTER (WHERE kind IN ('sale', 'cancellation')), 0) AS DECIMAL(18,2)) AS net_amount,
       CASE WHEN count_if(kind IN ('sale', 'cancellation')) = 0 THEN NULL
            ELSE count_if(kind = 'cancellation') / count_if(kind IN ('sale', 'cancellation')) END AS cancel_rate,
       min(invoiced_at) FILTER (WHERE kind = 'sale') AS first_purchase_at,
       max(invoiced_at) FILTER (WHERE kind = 'sale') AS last_purchase_at,
       CASE WHEN count_if(kind = 'sale') >= 2 THEN
         (epoch_us(max(invoiced_at) FILTER (WHERE kind = 'sale'))
          - epoch_us(min(invoiced_at) FILTER (WHERE kind = 'sale'))) / 86400000000.0 / (count_if(kind = 'sale') - 1)
       END AS avg_days_between,
       any_value(cm.country) AS country
FROM c LEFT JOIN cm USING (customer_id) GROUP BY customer_id
"""
