"""Silver, gold and marketplace jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from emporia.plans import gold, marketplace as mk, silver
from emporia.sources.tables import read_source
from tests.oracle import assert_same


def _plain(fn, *names):
    def run(spark, source_dir):
        return fn(*[read_source(spark, source_dir, n) for n in names])
    run.__name__ = fn.__name__
    return run


CASES = [
    (_plain(silver.silver_orders, "shop_orders", "order_lines"), silver.SILVER_ORDERS_SQL),
    (_plain(silver.silver_order_items, "order_lines", "shop_orders"), silver.SILVER_ORDER_ITEMS_SQL),
    (_plain(silver.silver_customers, "shoppers"), silver.SILVER_CUSTOMERS_SQL),
    (_plain(silver.silver_products, "catalog_products", "category_names"), silver.SILVER_PRODUCTS_SQL),
    (_plain(silver.silver_sellers, "merchants", "geo_points"), silver.SILVER_SELLERS_SQL),
    (_plain(silver.silver_reviews, "order_reviews", "product_reviews"), silver.SILVER_REVIEWS_SQL),
    (gold.run_dim_date, gold.DIM_DATE_SQL),
    (gold.run_dim_geography, gold.DIM_GEOGRAPHY_SQL),
    (gold.run_dim_customer, gold.DIM_CUSTOMER_SQL),
    (gold.run_dim_product, gold.DIM_PRODUCT_SQL),
    (gold.run_dim_seller, gold.DIM_SELLER_SQL),
    (gold.run_dim_promotion, gold.DIM_PROMOTION_SQL),
    (gold.run_dim_shipping_method, gold.DIM_SHIPPING_METHOD_SQL),
    (gold.run_fact_order_line, gold.FACT_ORDER_LINE_SQL),
    (gold.run_fact_return, gold.FACT_RETURN_SQL),
    (gold.run_mart_customer_360, gold.MART_CUSTOMER_360_SQL),
    (_plain(lambda *t: gold.customer_address_history(*t).drop("first_customer_id"), "shoppers", "shop_orders"), gold.CUSTOMER_ADDRESS_HISTORY_SQL),
    (mk.run_delivery_performance, mk.DELIVERY_PERFORMANCE_SQL),
    (mk.run_review_score_by_delay, mk.REVIEW_SCORE_BY_DELAY_SQL),
    (mk.run_seller_scorecard, mk.SELLER_SCORECARD_SQL),
    (mk.run_revenue_rollup, mk.REVENUE_ROLLUP_SQL),
    (mk.run_category_sales_monthly, mk.CATEGORY_SALES_MONTHLY_SQL),
    (mk.run_payment_mix, mk.PAYMENT_MIX_SQL),
    (mk.run_payment_reconciliation, mk.PAYMENT_RECONCILIATION_SQL),
    (mk.run_cohort_retention, mk.COHORT_RETENTION_SQL),
    (mk.run_repeat_purchase_rate, mk.REPEAT_PURCHASE_RATE_SQL),
    (mk.run_seller_customer_distance, mk.SELLER_CUSTOMER_DISTANCE_SQL),
    (mk.run_reference_gaps, mk.REFERENCE_GAPS_SQL),
    (mk.run_rfm_scores, mk.RFM_SCORES_SQL),
    (silver.build_silver, silver.BUILD_SILVER_SQL),
    (gold.build_gold, gold.BUILD_GOLD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
