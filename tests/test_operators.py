"""Column functions and operators on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from emporia.functions import clean_place, parse_event_time, sanitize_names
from emporia.operators import quality as q
from emporia.operators.dedupe import keep_greatest
from emporia.operators.indexing import global_position, ntile_from_position
from emporia.operators.ranking import hash_salt, lower_median, mode_of, top_n
from emporia.plans.gold import fact_customer_activity, mart_customer_360
from emporia.plans.clickstream import silver_clickstream


def test_sanitize_names_cases():
    raw = ["Customer ID", "price (usd)", "a, b;c", "a_ b", "_c0", "()", "a.b-c", "a b", "a_b", "Unit Price (EUR)"]
    assert sanitize_names(raw) == ["Customer_ID", "price_usd", "a_b_c", "a__b", "c0", "unnamed_column", "a.b-c",
                                   "a_b", "a_b_2", "Unit_Price_EUR"]
    assert sanitize_names(["A b", "a_B"]) == ["A_b", "a_B_2"]


def test_clean_place_law(spark):
    df = spark.createDataFrame([("São  Paulo",), (" sao paulo ",), ("SÃO PAULO - SP",), ("Tãnene",)], "c string")
    got = [r[0] for r in df.select(clean_place(F.col("c"))).collect()]
    assert got == ["sao paulo", "sao paulo", "sao paulo", "tanene"]


def test_parse_event_time_forms(spark):
    forms = ["2024-03-01T10:00:00", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00.250", "2024-03-01T10:00:00.250Z",
             "", "null", "2024/03/01 10:00:00", "1709287200", "2024-03-01", "2024-02-30T10:00:00", None]
    df = spark.createDataFrame([(f,) for f in forms], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    base = dt.datetime(2024, 3, 1, 10, 0, 0)
    assert got[:4] == [base, base, base.replace(microsecond=250000), base.replace(microsecond=250000)]
    assert got[4:] == [None] * 7


def test_conform_types(spark):
    df = spark.createDataFrame([(" 12 ", "a"), ("", "b"), ("x", "c"), (None, "d")], "n string, s string")
    out = q.conform_types(df, StructType([StructField("n", IntegerType())])).collect()
    assert [(r.n, r.cast_failures) for r in out] == [(12, []), (None, []), (None, ["n"]), (None, [])]


def test_keep_greatest_keeps_latest(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (1, 9, "c"), (2, None, "z")], "k int, t int, v string")
    got = sorted(tuple(r) for r in keep_greatest(df, ["k"], ["t"]).collect())
    assert got == [(1, 9, "c"), (2, None, "z")]


def test_flag_quality_rules(spark):
    # Made-up order rows: a repeated key, an orphan, a null, a bad pattern and an out-of-range value.
    orders = spark.createDataFrame([("o1", "c1", 5, "ok"), ("o1", "c1", 0, "ok"), ("o2", "cX", None, "ok"),
                                    ("o3", None, 3, "bad!")], "id string, cust string, score int, code string")
    parents = spark.createDataFrame([("c1",)], "cust string")
    rules = [q.NotNull("cust"), q.Range("score", 1, 5), q.Allowed("code", ("ok", "bad!")),
             q.Pattern("code", "^[a-z]+$"), q.Unique(("id",)), q.ForeignKey(("cust",), parents, ("cust",))]
    got = sorted((r.id, r.score, tuple(r.dq_flags), r.is_valid) for r in q.flag_quality(orders, rules).collect())
    assert got == [("o1", 0, ("id.unique", "score.range"), False), ("o1", 5, ("id.unique",), False),
                   ("o2", None, ("cust.exists",), False), ("o3", 3, ("code.pattern", "cust.not_null"), False)]
    report = {r.rule: r.violations for r in q.rule_report(orders, rules, "orders").collect()}
    assert report == {"cust.not_null": 1, "score.range": 1, "code.allowed": 0, "code.pattern": 1, "id.unique": 2,
                      "cust.exists": 1}


def test_lower_median_and_mode(spark):
    df = spark.createDataFrame([("a", 4.0), ("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 7.0), ("b", None)],
                               "g string, v double")
    assert dict(lower_median(df, ["g"], "v").collect()) == {"a": 2.0, "b": 7.0}
    m = spark.createDataFrame([("a", "y"), ("a", "x"), ("a", "y"), ("b", "q"), ("b", "p")], "g string, v string")
    assert dict(mode_of(m, ["g"], "v").collect()) == {"a": "y", "b": "p"}


def test_salted_top_n_equals_plain(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1000).alias("v"), "id")
    order = [F.col("v").desc(), F.col("id")]
    plain = sorted(tuple(r) for r in top_n(df, ["g"], order, 5).collect())
    salted = sorted(tuple(r) for r in top_n(df, ["g"], order, 5, salt=hash_salt("id")).collect())
    assert plain == salted and len(plain) == 15


@pytest.mark.parametrize("n", [1, 4, 5, 7, 23])
def test_ntile_from_positions_matches_sql(spark, n):
    df = spark.range(n).select(((F.col("id") * 37) % 11).alias("v"), "id")
    pos = global_position(df, ["v", "id"], "p").withColumn("t", ntile_from_position(F.col("p"), F.lit(n), 5))
    sql = df.selectExpr("v", "id", "ntile(5) OVER (ORDER BY v, id) AS t")
    assert sorted((r.v, r.id, r.t) for r in pos.collect()) == sorted((r.v, r.id, r.t) for r in sql.collect())


def _clicks(spark, rows):
    cols = ["event_id", "session_id", "user_id", "event_type", "product_id", "timestamp", "device", "referrer"]
    return spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))


def test_mart_no_facts_and_no_multiplication(spark):
    # Made-up shoppers, orders and lines: one person without orders, one with two orders on three active days.
    shoppers = spark.createDataFrame([("c1", "p1", "01000", "x", "AA"), ("c2", "p2", "02000", "y", "BB"),
                                      ("c3", "p2", "02000", "y", "BB")],
                                     "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                     "customer_city string, customer_state string")
    ts = dt.datetime(2024, 6, 1, 12)
    orders = spark.createDataFrame(
        [("o1", "c2", "delivered", ts, None, None, None, ts), ("o2", "c3", "canceled", ts + dt.timedelta(days=2),
                                                              None, None, None, ts)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    lines = spark.createDataFrame([("o1", 1, "p", "s", ts, 10.0, 1.5), ("o1", 2, "p", "s", ts, 20.0, 0.5),
                                   ("o1", 2, "p", "s", ts, 20.0, 0.5), ("o2", 1, "p", "s", ts, 99.0, 1.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, "
                                  "shipping_limit_date timestamp, price double, freight_value double")
    clicks = _clicks(spark, [(f"e{i}", "s", "p2", "page_view", "x", f"2024-06-0{d}T10:00:00", "mobile", None)
                             for i, d in enumerate([1, 1, 2, 3])])
    mart = {r.customer_key: r for r in mart_customer_360(shoppers, orders, lines,
                                                          fact_customer_activity(silver_clickstream(clicks))).collect()}
    assert mart["p1"].orders == 0 and mart["p1"].cancel_rate is None and mart["p1"].events == 0
    p2 = mart["p2"]
    assert (p2.orders, p2.kept_orders, float(p2.revenue), float(p2.avg_order_value)) == (2, 1, 32.0, 32.0)
    assert (p2.events, p2.active_days, p2.cancel_rate) == (4, 3, 0.5)
