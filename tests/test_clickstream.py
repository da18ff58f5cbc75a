"""Clickstream jobs against their reference SQL, plus sessionization edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.plans import clickstream as cs
from tests.oracle import assert_same

CASES = [
    (cs._silver, cs.SILVER_CLICKSTREAM_SQL),
    (cs.run_clickstream_funnel, cs.CLICKSTREAM_FUNNEL_SQL),
    (cs.run_session_summary, cs.SESSION_SUMMARY_SQL),
    (cs.run_cart_abandonment, cs.CART_ABANDONMENT_SQL),
    (cs.run_session_paths, cs.SESSION_PATHS_SQL),
    (cs.run_active_users_rolling, cs.ACTIVE_USERS_ROLLING_SQL),
    (cs.run_referrer_hosts, cs.REFERRER_HOSTS_SQL),
    (cs.run_hourly_device_traffic, cs.HOURLY_DEVICE_TRAFFIC_SQL),
    (cs.run_crawler_detection, cs.CRAWLER_DETECTION_SQL),
    (cs.run_time_to_first_purchase, cs.TIME_TO_FIRST_PURCHASE_SQL),
    (cs.run_top_viewed_products, cs.TOP_VIEWED_PRODUCTS_SQL),
    (cs.run_product_engagement, cs.PRODUCT_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _events(spark, rows):
    cols = ["event_id", "session_id", "user_id", "event_type", "product_id", "timestamp", "device", "referrer"]
    return spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))


def test_gap_boundary_and_shuffled_input(spark):
    rows = [
        ("e3", "s", "u1", "purchase", "p", "2024-01-01T01:00:01", "mobile", None),
        ("e1", "s", "u1", "page_view", "p", "2024-01-01T00:00:00", "mobile", None),
        ("e2", "s", "u1", "Add-To-Cart ", "p", "2024-01-01T00:30:00Z", "mobile", None),
        ("e2", "s", "u1", "Add-To-Cart ", "p", "2024-01-01T00:30:00Z", "mobile", None),
        ("bad", "s", "u1", "page_view", "p", "2024-02-30T00:00:00", "mobile", None),
    ]
    got = cs.silver_clickstream(_events(spark, rows)).orderBy("event_id").collect()
    assert [(r.event_id, r.session_number, r.event_type) for r in got] == [
        ("e1", 1, "page_view"), ("e2", 1, "add_to_cart"), ("e3", 2, "purchase")]
    assert got[2].session_start == dt.datetime(2024, 1, 1, 1, 0, 1)
    assert got[2].session_key == "u1-2"


def test_sessions_cross_time_buckets(spark):
    # Events 20 minutes apart for five hours: one session across many hour buckets.
    rows = [(f"e{i:03d}", "s", "u", "page_view", "p",
             (dt.datetime(2024, 3, 1) + dt.timedelta(minutes=20 * i)).strftime("%Y-%m-%dT%H:%M:%S"),
             "tablet", None) for i in range(16)]
    rows.append(("z", "s", "u", "page_view", "p", "2024-03-02T00:00:00", "tablet", None))
    got = cs.silver_clickstream(_events(spark, rows))
    summary = got.groupBy("session_number").agg(F.count(F.lit(1)).alias("n"), F.min("session_start").alias("s"))
    assert sorted((r.session_number, r.n) for r in summary.collect()) == [(1, 16), (2, 1)]
    assert got.select("session_start").where("session_number = 1").distinct().count() == 1


def test_unparseable_times_are_quarantined(spark):
    rows = [("a", "s", "u", "page_view", "p", t, None, None)
            for t in ["", "null", "2024/01/01 00:00:00", "1704067200", "2024-01-01", "2024-02-30T00:00:00"]]
    rows.append(("ok", "s", "u", "page_view", "p", "2024-01-01T00:00:00.000Z", None, None))
    raw = _events(spark, rows)
    assert cs.clickstream_quarantine(raw).count() == 6
    assert [r.event_id for r in cs.silver_clickstream(raw).collect()] == ["ok"]


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_slicing_does_not_change_sessions(spark, bucket_seconds):
    from emporia.operators.sessionize import sessionize
    from emporia.sources.generator import generate_clickstream

    # Generated traffic plus one made-up dominant user: events minutes apart, a pause every tenth event.
    gen = generate_clickstream(spark, num_events=6000, batch_size=2000, num_sessions=150, num_users=40, seed=5)
    hot = (spark.range(3000).select(
        F.concat(F.lit("hot-"), F.col("id").cast("string")).alias("event_id"), F.lit("s").alias("session_id"),
        F.lit("hot_user").alias("user_id"), F.lit("page_view").alias("event_type"), F.lit("p").alias("product_id"),
        F.date_format(F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 420 + (F.col("id") % 7) * 300
                                                + F.floor(F.col("id") / 10) * 2400),
                      "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.lit("desktop").alias("device"), F.lit(None).cast("string").alias("referrer")))
    raw = gen.unionByName(hot)
    events = cs.clean_events(raw)
    single = sessionize(events, bucket_seconds=10 ** 9).select("event_id", "session_number", "session_start")
    sliced = sessionize(events, bucket_seconds=bucket_seconds).select("event_id", "session_number", "session_start")
    assert single.exceptAll(sliced).count() == 0 and sliced.exceptAll(single).count() == 0
    assert single.filter("event_id like 'hot-%'").select("session_number").distinct().count() > 1


def test_events_are_shuffled_once_for_their_sessions(spark, sf_small, capsys):
    sessions = cs.silver_clickstream(spark.read.parquet(f"{sf_small}/clickstream.parquet"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after a run
    try:
        sessions.explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") <= 1 and plan.count("FileScan") == 1
