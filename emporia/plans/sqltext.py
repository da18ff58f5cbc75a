"""Shared pieces of the DuckDB reference statements that state each job's result."""

from __future__ import annotations


def clean_place(col: str) -> str:
    """DuckDB form of ``emporia.functions.clean_place``."""
    collapsed = f"trim(regexp_replace(lower(strip_accents({col})), '\\s+', ' ', 'g'))"
    return f"trim(regexp_replace({collapsed}, ' - .*$', ''))"


def clean_state(col: str) -> str:
    return f"upper(trim({col}))"


def review_text(col: str) -> str:
    return f"nullif(trim(regexp_replace(replace({col}, '<br />', ' '), '\\s+', ' ', 'g')), '')"


def money(col: str) -> str:
    return f"CAST({col} AS DECIMAL(18,2))"


def flags(*rules: tuple[str, str]) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_sort(list_filter([{cases}], lambda x: x IS NOT NULL))"


ORDERS = """o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
    order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
    order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1)"""

CUSTOMERS = """c AS (
  SELECT * FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id DESC NULLS LAST,
    customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1)"""

LINES = f"""l AS (
  SELECT *, {money('price')} AS price_dec, {money('freight_value')} AS freight_dec,
         {money('price')} + {money('freight_value')} AS line_total
  FROM (SELECT DISTINCT * FROM order_lines))"""

PRODUCTS = """p AS (
  SELECT cp.product_id, trim(cp.product_category_name) AS category_local,
         coalesce(n.product_category_name_english, trim(cp.product_category_name)) AS category,
         CAST(cp.product_weight_g AS BIGINT) AS weight_g,
         CAST(cp.product_length_cm AS BIGINT) * cp.product_height_cm * cp.product_width_cm AS volume_cm3,
         cp.product_photos_qty AS photos_qty,
         cp.product_length_cm, cp.product_height_cm, cp.product_width_cm
  FROM catalog_products cp LEFT JOIN category_names n
    ON trim(cp.product_category_name) = n.product_category_name)"""

KEPT = "lower(trim(order_status)) NOT IN ('canceled', 'unavailable')"

EVENT_TIME = r"""CASE WHEN regexp_matches("timestamp",
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z?$')
  THEN try_strptime(regexp_replace("timestamp", 'Z$', ''), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']) END"""


def date_key(col: str) -> str:
    return f"CAST(strftime({col}, '%Y%m%d') AS INTEGER)"


DIM_CUSTOMER_BODY = f"""dimc AS (
  SELECT customer_unique_id AS customer_key, customer_zip_code_prefix AS zip_prefix,
         {clean_place('customer_city')} AS city, {clean_state('customer_state')} AS state,
         CASE WHEN customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geo_points)
              THEN coalesce(TRY_CAST(customer_zip_code_prefix AS BIGINT), -1) ELSE -1 END AS geography_key,
         n AS order_ids_count
  FROM (SELECT c.*, lo.last, count(*) OVER (PARTITION BY customer_unique_id) AS n
        FROM c LEFT JOIN (SELECT customer_id, max(order_purchase_timestamp) AS last FROM o GROUP BY 1) lo
          USING (customer_id)
        QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY last DESC NULLS LAST,
                                   customer_id DESC) = 1))"""
