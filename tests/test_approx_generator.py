"""Approximate queries against exact values, the generator's guarantees, and the silver build report."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from emporia.plans import clickstream as cs
from emporia.plans import marketplace as mk
from emporia.plans import silver
from emporia.sources.generator import generate_clickstream, generated_from_tables


def test_approx_daily_users_within_bound(spark, sf_mid):
    s = cs._silver(spark, sf_mid)
    exact = {r.d: (r.u, r.p) for r in s.groupBy(F.to_date("event_time").alias("d")).agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("product_id").alias("p")).collect()}
    for r in cs.approx_daily_users(s).collect():
        u, p = exact[r.activity_date]
        assert abs(r.approx_users - u) <= 0.06 * u and abs(r.approx_products - p) <= 0.06 * p


def test_delivery_percentiles_within_rank_tolerance(spark, sf_mid):
    got = {r.state: r for r in mk.run_approx_delivery_percentiles(spark, sf_mid).collect()}
    orders = mk._orders(mk.read_source(spark, sf_mid, "shop_orders")).filter(
        F.col("purchased_at").isNotNull() & F.col("delivered_at").isNotNull())
    days = (orders.join(mk._customer_states(mk.read_source(spark, sf_mid, "shoppers")), "customer_id", "left")
            .select("state", ((F.unix_micros("delivered_at") - F.unix_micros("purchased_at")) / 86_400_000_000.0)
                    .alias("d")).collect())
    by_state: dict = {}
    for r in days:
        by_state.setdefault(r.state, []).append(r.d)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        row = got[state]
        assert row.orders == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_generator_exact_counts_types_and_repeatability(spark):
    for n in (1, 50_000, 50_001):
        df = generate_clickstream(spark, num_events=n)
        assert df.count() == n and df.select("event_id").distinct().count() == n
    only = generate_clickstream(spark, num_events=3000, batch_size=1000, num_sessions=60, event_types=["page_view"])
    assert {r.event_type for r in only.select("event_type").distinct().collect()} == {"page_view"}
    a = generate_clickstream(spark, num_events=4000, batch_size=1000, num_sessions=100, seed=3)
    b = generate_clickstream(spark, num_events=4000, batch_size=1000, num_sessions=100, seed=3).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    times = a.select(cs.parse_event_time(F.col("timestamp")).alias("t")).filter("t is null").count()
    assert times == 0


def test_generator_draws_from_the_tables(spark, sf_mid):
    g = generated_from_tables(spark, sf_mid)
    users = cs.read_source(spark, sf_mid, "shoppers").select(F.col("customer_unique_id").alias("user_id"))
    products = cs.read_source(spark, sf_mid, "catalog_products").select("product_id")
    assert g.count() == cs.read_source(spark, sf_mid, "clickstream").count()
    assert g.join(users, "user_id", "left_anti").count() == 0
    assert g.join(products, "product_id", "left_anti").count() == 0


def test_build_silver_report_matches_tables(spark, sf_mid):
    report = {r.table_name: r for r in silver.build_silver(spark, sf_mid).collect()}
    assert set(report) == set(silver.SILVER_TABLES)
    orders = silver.silver_orders(silver.read_source(spark, sf_mid, "shop_orders"),
                                  silver.read_source(spark, sf_mid, "order_lines"))
    assert report["silver_orders"].rows_written == orders.count()
    assert report["silver_orders"].rows_flagged == orders.filter("NOT is_valid").count()
    q = cs.clickstream_quarantine(cs.read_source(spark, sf_mid, "clickstream")).count()
    assert report["silver_clickstream"].rows_quarantined == q and q > 0
    again = {r.table_name: r.rows_written for r in silver.build_silver(spark, sf_mid).collect()}
    assert again == {k: v.rows_written for k, v in report.items()}
