"""Attribution, demand forecast, changed exports and the retention purge."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from emporia.plans import attribution, forecast, gold, purge, silver
from emporia.plans.clickstream import fact_customer_activity, silver_clickstream
from emporia.sources.tables import Lakehouse, read_source
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_attribution_matches_reference_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same(attribution.run_purchase_attribution(spark, source_dir), attribution.PURCHASE_ATTRIBUTION_SQL, source_dir)


def test_touches_are_bounded_by_range_and_purchase(spark):
    # Made-up events of one user; the range of 30 days is inclusive.
    day = dt.datetime(2024, 5, 31, 12, tzinfo=dt.timezone.utc)
    rows = [("a", "u", "page_view", day - dt.timedelta(days=30, seconds=1), "https://old.example/x"),
            ("b", "u", "page_view", day - dt.timedelta(days=30), "https://first.example"),
            ("c", "u", "page_view", day - dt.timedelta(days=3), "https://last.example"),
            ("d", "u", "purchase", day, None),
            ("e", "u", "page_view", day, "https://after.example"),
            ("f", "u", "purchase", day + dt.timedelta(days=40), "https://own.example"),
            ("g", "v", "purchase", day, "no link")]
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, event_time timestamp, referrer string")
    got = {tuple(r) for r in attribution.purchase_attribution(events).collect()}
    assert got == {("last.example", 1, 0, 1), ("first.example", 0, 1, 1), ("own.example", 1, 1, 1), ("(direct)", 1, 1, 1)}


def test_forecast_beats_last_week(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        out = forecast.run_category_demand_forecast(spark, f"{data_root}/{folder}").toPandas()
        assert out.groupby("category").size().eq(4).all() and (out.forecast >= 0).all()
        tables = [read_source(spark, f"{data_root}/{folder}", n) for n in ("order_lines", "shop_orders", "catalog_products", "category_names")]
        lines = forecast.kept_lines(*tables).select("category", F.to_date("purchased_at").alias("day")).toPandas()
        last = lines[(lines.day >= dt.date(2024, 11, 25)) & (lines.day < dt.date(2024, 12, 2))].groupby("category").size()
        later = lines[(lines.day >= dt.date(2024, 12, 2)) & (lines.day < dt.date(2024, 12, 30)) & lines.category.isin(set(out.category))]
        assert out.actual.sum() == len(later)
        naive = ((out.category.map(last).fillna(0) - out.actual) ** 2).sum()
        assert out.actual.sum() < 100 or ((out.forecast - out.actual) ** 2).sum() <= 0.8 * naive


def derived(tables):
    """The silver and gold tables that hold persons, orders and users."""
    s = tables
    geo = s["shoppers"].select(F.col("customer_zip_code_prefix").alias("geolocation_zip_code_prefix"))
    events = silver_clickstream(s["clickstream"])
    activity = fact_customer_activity(events)
    return {
        "silver.silver_orders": silver.silver_orders(s["shop_orders"], s["order_lines"]),
        "silver.silver_order_items": silver.silver_order_items(s["order_lines"], s["shop_orders"]),
        "silver.silver_clickstream": events,
        "gold.dim_customer": gold.dim_customer(s["shoppers"], s["shop_orders"], geo),
        "gold.dim_product": gold.dim_product(s["catalog_products"], s["category_names"], s["order_lines"]),
        "gold.dim_date": gold.dim_date(s["shop_orders"], s["clickstream"]),
        "gold.mart_customer_360": gold.mart_customer_360(s["shoppers"], s["shop_orders"], s["order_lines"], activity),
    }


def test_purge_leaves_tables_like_fresh_builds(spark, sf_small, scratch_dir):
    lake = Lakehouse(spark, f"{scratch_dir}/lake", prefix=f"purge_{uuid.uuid4().hex[:8]}_")
    source = {n: read_source(spark, sf_small, n) for n in (*purge.SOURCES, "catalog_products", "category_names")}
    for name in purge.SOURCES:
        lake.write(source[name], "bronze", name)
    for name, rows in derived(source).items():
        lake.write(rows, *name.split("."))
    report = {r.table_name: (r.rows_before, r.rows_removed) for r in purge.purge_inactive_persons(lake).collect()}
    assert set(report) == set(purge.SOURCES) and all(before == source[n].count() for n, (before, _) in report.items())
    assert all(removed > 0 for _, removed in report.values())
    left = source | {n: lake.read("bronze", n) for n in purge.SOURCES}
    persons = left["shoppers"].join(left["shop_orders"].filter("order_purchase_timestamp >= '2023-01-01'"), "customer_id")
    assert left["shoppers"].join(persons, "customer_unique_id", "left_anti").count() == 0
    for name, rows in derived(left).items():
        a, b = lake.read(*name.split(".")).toPandas(), rows.toPandas()
        assert rows_of(a, list(a.columns)) == rows_of(b, list(b.columns)), name
    assert {r.rows_removed for r in purge.purge_inactive_persons(lake).collect()} == {0}
