"""Silver clickstream and the web analytics built on it.

``silver_clickstream`` parses tracker time, normalizes event types, collapses
repeated event ids and derives sessions from time (the tracker's own
``session_id`` restarts per producer batch and identifies nothing).  All the
reports below start from those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import (
    date_key,
    normalize_event_type,
    parse_event_time,
    safe_ratio,
    year_month,
)
from emporia.operators.dedupe import keep_greatest
from emporia.operators.ranking import mode_of, top_n
from emporia.operators.scalars import attach_row
from emporia.operators.sessionize import sessionize
from emporia.plans.sqltext import EVENT_TIME
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source

FUNNEL_TYPES = ("page_view", "add_to_cart", "checkout", "purchase")

SILVER_COLUMNS = ["event_id", "user_id", "event_type", "product_id", "event_time", "device",
                  "referrer", "session_number", "session_start", "session_key"]


# --------------------------------------------------------------------------- silver

def parse_clickstream(raw: DataFrame) -> DataFrame:
    """Raw tracker rows with ``event_time`` parsed (null when the text is unusable)."""
    return raw.withColumn("event_time", parse_event_time(F.col("timestamp")))


def clickstream_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose time does not parse, unchanged, with the reason."""
    return (parse_clickstream(raw).filter(F.col("event_time").isNull())
            .drop("event_time").withColumn("reason", F.lit("bad_timestamp")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Parsed, normalized events, one row per event id (copies collapse)."""
    parsed = (parse_clickstream(raw).filter(F.col("event_time").isNotNull())
              .select("event_id", "user_id", normalize_event_type(F.col("event_type")).alias("event_type"),
                      "product_id", "event_time", "device", "referrer"))
    return keep_greatest(parsed, ["event_id"])


def silver_clickstream(raw: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Deduplicated events with sessions: a gap over ``gap_seconds`` starts a new one.

    Rows equal in ``event_id`` are copies (same user and time), so they meet in
    the same (user, hour) slice of the sessionizer and collapse there: the
    events are shuffled once for both deduplication and sessions.
    """
    parsed = (parse_clickstream(raw).filter(F.col("event_time").isNotNull())
              .select("event_id", "user_id", normalize_event_type(F.col("event_type")).alias("event_type"),
                      "product_id", "event_time", "device", "referrer"))
    events = sessionize(parsed, gap_seconds=gap_seconds, dedupe_key="event_id")
    return (events.withColumn("session_key", F.concat_ws("-", "user_id", F.col("session_number").cast("string")))
            .select(*SILVER_COLUMNS))


def run_silver_clickstream(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write silver clickstream and its quarantine; return the stored silver table."""
    use_utc(spark)
    lake = lake or Lakehouse(spark)
    raw = read_source(spark, source_dir, "clickstream")
    lake.write(clickstream_quarantine(raw), "quarantine", "clickstream_bad_time")
    return lake.write_and_read(silver_clickstream(raw), "silver", "silver_clickstream")


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return silver_clickstream(read_source(spark, source_dir, "clickstream"))


# --------------------------------------------------------------------------- sessions

def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events for reports that need no sessions."""
    use_utc(spark)
    return clean_events(read_source(spark, source_dir, "clickstream"))


def session_flags(silver: DataFrame) -> DataFrame:
    """One row per session: user, start, end, events and which funnel types it holds."""
    has = {t: F.max((F.col("event_type") == t).cast("int")).cast("boolean").alias(f"has_{t}")
           for t in FUNNEL_TYPES}
    return silver.groupBy("session_key").agg(
        F.first("user_id").alias("user_id"),
        F.min("session_start").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        *has.values())


def _count_true(col: str):
    return F.sum(F.col(col).cast("long"))


def clickstream_funnel(silver: DataFrame) -> DataFrame:
    s = session_flags(silver).withColumn("session_date", F.to_date("session_start"))
    return (s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_true("has_page_view").alias("view_sessions"),
        _count_true("has_add_to_cart").alias("cart_sessions"),
        _count_true("has_checkout").alias("checkout_sessions"),
        _count_true("has_purchase").alias("purchase_sessions"))
        .withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions")))


def session_summary(silver: DataFrame) -> DataFrame:
    base = silver.groupBy("session_key").agg(
        F.first("user_id").alias("user_id"),
        F.min("session_start").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.max((F.col("event_type") == "purchase").cast("int")).cast("boolean").alias("has_purchase"),
        F.min_by("referrer", F.struct("event_time", "event_id")).alias("entry_referrer"))
    device = mode_of(silver, ["session_key"], "device")
    micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    return (base.join(device, "session_key", "left")
            .withColumn("duration_seconds", F.floor(micros / 1_000_000).cast("long"))
            .select("session_key", "user_id", "session_start", "session_end", "duration_seconds",
                    "events", "distinct_products", "has_purchase", "device", "entry_referrer"))


def cart_abandonment(silver: DataFrame) -> DataFrame:
    s = session_flags(silver).withColumn("session_date", F.to_date("session_start"))
    abandoned = s.filter(F.col("has_add_to_cart") & ~F.col("has_purchase")).select("session_key", "session_date")
    products = (silver.filter(F.col("event_type") == "add_to_cart").join(abandoned, "session_key")
                .groupBy("session_date").agg(F.count_distinct("product_id").alias("abandoned_products")))
    daily = s.groupBy("session_date").agg(
        F.sum(F.col("has_add_to_cart").cast("long")).alias("cart_sessions"),
        F.sum((F.col("has_add_to_cart") & ~F.col("has_purchase")).cast("long")).alias("abandoned_sessions"))
    return (daily.join(products, "session_date", "left")
            .select("session_date", "cart_sessions", "abandoned_sessions",
                    safe_ratio(F.col("abandoned_sessions"), F.col("cart_sessions")).alias("abandonment_rate"),
                    F.coalesce("abandoned_products", F.lit(0)).cast("long").alias("abandoned_products")))


def session_paths(silver: DataFrame) -> DataFrame:
    """Sessions counted by their first three event types (time, then event id)."""
    w = Window.partitionBy("session_key").orderBy("event_time", "event_id")
    first3 = (silver.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= 3)
              .groupBy("session_key")
              .agg(F.array_sort(F.collect_list(F.struct("__rn", "event_type"))).alias("__steps")))
    paths = first3.select("session_key", F.array_join(F.transform("__steps", lambda s: s["event_type"]), ">")
                          .alias("path"))
    purchase = silver.groupBy("session_key").agg(
        F.max((F.col("event_type") == "purchase").cast("int")).alias("__p"))
    per_path = (paths.join(purchase, "session_key").groupBy("path")
                .agg(F.count(F.lit(1)).alias("sessions"), F.sum("__p").cast("long").alias("purchase_sessions")))
    total = per_path.agg(F.sum("sessions").alias("__total"))
    return (attach_row(per_path, total)
            .withColumn("share", F.col("sessions") / F.col("__total")).drop("__total"))


# --------------------------------------------------------------------------- users and traffic

def active_users_rolling(events: DataFrame, shoppers: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily and trailing active users; everything derives from one reduction of the events to user-days."""
    user_days = (events.groupBy("user_id", F.to_date("event_time").alias("activity_date"))
                 .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    span = user_days.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))
    dau = user_days.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"), F.sum("n").alias("events"))
    persons = shoppers.select(F.col("customer_unique_id").alias("user_id")).distinct()
    known = (user_days.join(persons, "user_id", "left_semi")
             .groupBy("activity_date").agg(F.count(F.lit(1)).alias("known_dau")))
    # Each active user-day counts toward the days it falls in the trailing window of.
    spread = (attach_row(user_days, span)
              .select("user_id", F.explode(F.sequence(
                  F.col("activity_date"),
                  F.least(F.date_add("activity_date", window_days - 1), F.col("hi")))).alias("activity_date"))
              .distinct())
    wau = spread.groupBy("activity_date").agg(F.count(F.lit(1)).alias("wau"))
    zero = F.lit(0).cast("long")
    return (calendar.join(dau, "activity_date", "left").join(wau, "activity_date", "left")
            .join(known, "activity_date", "left")
            .select("activity_date",
                    F.coalesce("dau", zero).alias("dau"), F.coalesce("wau", zero).alias("wau"),
                    F.coalesce("known_dau", zero).alias("known_dau"),
                    F.coalesce("events", zero).alias("events")))


def referrer_host(col) -> F.Column:
    """Referring host: the authority after '://', lower-cased, or (direct)/(invalid)."""
    host = F.lower(F.regexp_extract(col, r"://([^/?#:]*)", 1))
    return (F.when(col.isNull() | (col == ""), F.lit("(direct)"))
            .when(~F.instr(col, "://").cast("boolean"), F.lit("(invalid)"))
            .otherwise(host))


def referrer_hosts(silver: DataFrame) -> DataFrame:
    hosted = silver.withColumn("host", referrer_host(F.col("referrer")))
    entry = (hosted.groupBy("session_key")
             .agg(F.min_by("host", F.struct("event_time", "event_id")).alias("host"))
             .groupBy("host").agg(F.count(F.lit(1)).alias("entry_sessions")))
    traffic = hosted.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_key").alias("sessions"))
    return (traffic.join(entry, "host", "left")
            .withColumn("entry_sessions", F.coalesce("entry_sessions", F.lit(0)).cast("long")))


def hourly_device_traffic(silver: DataFrame) -> DataFrame:
    device = F.lower(F.trim(F.col("device")))
    device = F.when(device.isNull() | (device == ""), F.lit("unknown")).otherwise(device)
    return (silver.select(F.date_trunc("hour", "event_time").alias("hour_start"), device.alias("device"), "user_id")
            .groupBy("hour_start", "device")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def crawler_detection(silver: DataFrame, min_events: int = 1000, max_per_hour: int = 60,
                      view_share_limit: float = 0.9) -> DataFrame:
    hourly = (silver.groupBy("user_id", F.date_trunc("hour", "event_time").alias("h"))
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("user_id").agg(F.max("n").alias("max_events_in_hour")))
    profile = silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.to_date("event_time")).alias("active_days"),
        F.count_distinct("session_key").alias("sessions"),
        F.sum((F.col("event_type") == "page_view").cast("long")).alias("__views"),
        F.sum((F.col("event_type") == "purchase").cast("long")).alias("purchases"))
    out = (profile.join(hourly, "user_id")
           .withColumn("view_share", F.col("__views") / F.col("events"))
           .withColumn("suspected_bot",
                       (F.col("events") >= min_events)
                       & ((F.col("max_events_in_hour") > max_per_hour) | (F.col("view_share") >= view_share_limit))
                       & (F.col("purchases") == 0)))
    return out.select("user_id", "events", "active_days", "sessions", "max_events_in_hour",
                      "view_share", "purchases", "suspected_bot")


def time_to_first_purchase(silver: DataFrame) -> DataFrame:
    """Time, events and sessions before each buyer's first purchase.

    Events are first reduced to (user, hour) summaries, so no task gets all events
    of a user; single events are compared only within the hour of the purchase.
    A user's session numbers have no gaps, so two of them tell how many lie between.
    """
    at = F.struct("event_time", "event_id")
    timed = silver.select("user_id", "event_type", "event_time", "event_id", F.date_trunc("hour", "event_time").alias("hour"),
                          F.substring_index("session_key", "-", -1).cast("long").alias("session"))
    hours = timed.groupBy("user_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.min("session").alias("low"),
        F.max("session").alias("high"), F.min(F.when(F.col("event_type") == "purchase", at)).alias("bought"))
    buyers = (hours.groupBy("user_id").agg(F.min("first").alias("first_event_at"), F.min("low").alias("low"), F.min("bought").alias("bought"))
              .filter(F.col("bought").isNotNull()).withColumn("hour", F.date_trunc("hour", "bought.event_time")))
    whole = (hours.select("user_id", F.col("hour").alias("h"), "n", "high").join(buyers.select("user_id", "hour"), "user_id")
             .filter(F.col("h") < F.col("hour")).select("user_id", "n", "high"))
    partly = (timed.join(buyers.select("user_id", "hour", "bought"), ["user_id", "hour"]).filter(at < F.col("bought"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("session").alias("high")))
    before = whole.unionByName(partly).groupBy("user_id").agg(F.sum("n").alias("n"), F.max("high").alias("high"))
    zero = F.lit(0).cast("long")
    return (buyers.join(before, "user_id", "left")
            .select("user_id", "first_event_at", F.col("bought.event_time").alias("first_purchase_at"),
                    F.floor((F.unix_micros(F.col("bought.event_time")) - F.unix_micros("first_event_at")) / 1_000_000)
                    .cast("long").alias("seconds_to_purchase"),
                    F.coalesce("n", zero).alias("events_before"),
                    F.coalesce(F.col("high") - F.col("low") + 1, zero).alias("sessions_before")))


def approx_daily_users(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct users and products per day from HLL sketches (Apache DataSketches).

    Sketches merge map-side and ignore order and repeats.  Small sets stay in
    the sketch's exact list mode; large ones have a relative standard error of
    about 1.04 / sqrt(2^k), 0.8% at k = 14, far inside a 6% bound.
    """
    def estimate(col: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("long")

    return (silver.groupBy(F.to_date("event_time").alias("activity_date"))
            .agg(estimate("user_id").alias("approx_users"), estimate("product_id").alias("approx_products"),
                 F.count(F.lit(1)).alias("events")))


def fact_customer_activity(silver: DataFrame) -> DataFrame:
    t = F.col("event_type")

    def count_of(cond):
        return F.sum(cond.cast("long"))

    return (silver.withColumn("activity_date", F.to_date("event_time"))
            .groupBy("user_id", "activity_date").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_distinct("session_key").alias("sessions"),
                count_of(t == "page_view").alias("page_views"),
                count_of(t == "add_to_cart").alias("add_to_carts"),
                count_of(t == "checkout").alias("checkouts"),
                count_of(t == "purchase").alias("purchases"),
                count_of(~t.isin(*FUNNEL_TYPES)).alias("other_events"))
            .withColumn("date_key", date_key(F.col("activity_date")))
            .select("user_id", "activity_date", "date_key", "events", "sessions", "page_views",
                    "add_to_carts", "checkouts", "purchases", "other_events"))


# --------------------------------------------------------------------------- products

def top_viewed_products(silver: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    views = (silver.filter(F.col("event_type") == "page_view")
             .groupBy(year_month(F.col("event_time")).alias("year_month"), "product_id")
             .agg(F.count(F.lit(1)).alias("views")))
    ranked = top_n(views, ["year_month"], [F.col("views").desc(), F.col("product_id")], n)
    return (ranked.join(products.select("product_id", "category"), "product_id", "left")
            .select("year_month", F.col("rank").cast("int").alias("rank"), "product_id", "views", "category"))


def product_engagement(silver: DataFrame, order_lines: DataFrame) -> DataFrame:
    t = F.col("event_type")
    clicks = silver.groupBy("product_id").agg(
        F.sum((t == "page_view").cast("long")).alias("views"),
        F.sum((t == "add_to_cart").cast("long")).alias("carts"),
        F.sum((t == "checkout").cast("long")).alias("checkouts"),
        F.sum((t == "purchase").cast("long")).alias("purchase_events"),
        F.count_distinct("user_id").alias("users"))
    sold = (order_lines.select("product_id", "order_id", "order_item_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("units_sold")))
    zero = F.lit(0).cast("long")
    out = clicks.join(sold, "product_id", "full")
    cols = {c: F.coalesce(c, zero).alias(c) for c in
            ["views", "carts", "checkouts", "purchase_events", "users", "units_sold"]}
    return out.select("product_id", cols["views"], cols["carts"], cols["checkouts"], cols["purchase_events"],
                      safe_ratio(F.col("purchase_events"), F.col("views")).alias("view_to_purchase"),
                      cols["users"], cols["units_sold"])


# --------------------------------------------------------------------------- jobs over source tables

def run_clickstream_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream_funnel(_silver(spark, source_dir))


def run_session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summary(_silver(spark, source_dir))


def run_cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    return cart_abandonment(_silver(spark, source_dir))


def run_session_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_paths(_silver(spark, source_dir))


def run_active_users_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_users_rolling(_events(spark, source_dir), read_source(spark, source_dir, "shoppers"))


def run_referrer_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    return referrer_hosts(_silver(spark, source_dir))


def run_hourly_device_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_device_traffic(_events(spark, source_dir))


def run_crawler_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return crawler_detection(_silver(spark, source_dir))


def run_time_to_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_to_first_purchase(_silver(spark, source_dir))


def run_approx_daily_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_users(_events(spark, source_dir))


def run_top_viewed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporia.plans.silver import silver_products

    products = silver_products(read_source(spark, source_dir, "catalog_products"),
                               read_source(spark, source_dir, "category_names"))
    return top_viewed_products(_events(spark, source_dir), products)


def run_product_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_engagement(_events(spark, source_dir), read_source(spark, source_dir, "order_lines"))



# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same results with plain
# windows; the tests compare each job with them.

SILVER_CLICKSTREAM_CTE = r"""
WITH parsed AS (
  SELECT event_id, user_id, replace(lower(trim(event_type)), '-', '_') AS event_type, product_id,
         """ + EVENT_TIME + r""" AS event_time,
         device, referrer
  FROM clickstream
), events AS (
  SELECT * FROM parsed WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY user_id DESC NULLS LAST,
      event_type DESC NULLS LAST, product_id DESC NULLS LAST, event_time DESC NULLS LAST,
      device DESC NULLS LAST, referrer DESC NULLS LAST) = 1
), gaps AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev FROM events
), numbered AS (
  SELECT *, CAST(sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_time, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number
  FROM gaps
), silver AS (
  SELECT event_id, user_id, event_type, product_id, event_time, device, referrer, session_number,
         min(event_time) OVER (PARTITION BY user_id, session_number) AS session_start,
         user_id || '-' || CAST(session_number AS VARCHAR) AS session_key
  FROM numbered
)
"""

SILVER_CLICKSTREAM_SQL = SILVER_CLICKSTREAM_CTE + "SELECT * FROM silver"

CLICKSTREAM_FUNNEL_SQL = SILVER_CLICKSTREAM_CTE + """
, sess AS (
  SELECT session_key, min(session_start) AS session_start,
         bool_or(event_type = 'page_view') AS v, bool_or(event_type = 'add_to_cart') AS c,
         bool_or(event_type = 'checkout') AS k, bool_or(event_type = 'purchase') AS p
  FROM silver GROUP BY session_key)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       count_if(v) AS view_sessions, count_if(c) AS cart_sessions, count_if(k) AS checkout_sessions,
       count_if(p) AS purchase_sessions, count_if(p) / count(*) AS conversion_rate
FROM sess GROUP BY 1
"""

SESSION_SUMMARY_SQL = SILVER_CLICKSTREAM_CTE + """
, dev AS (
  SELECT session_key, device FROM (
    SELECT session_key, device, count(*) AS n FROM silver WHERE device IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY n DESC, device) = 1)
SELECT s.session_key, any_value(user_id) AS user_id, min(session_start) AS session_start,
       max(event_time) AS session_end,
       (epoch_us(max(event_time)) - epoch_us(min(session_start))) // 1000000 AS duration_seconds,
       count(*) AS events, count(DISTINCT product_id) AS distinct_products,
       bool_or(event_type = 'purchase') AS has_purchase, any_value(dev.device) AS device,
       first(referrer ORDER BY event_time, event_id) AS entry_referrer
FROM silver s LEFT JOIN dev USING (session_key) GROUP BY s.session_key
"""

CART_ABANDONMENT_SQL = SILVER_CLICKSTREAM_CTE + """
, sess AS (
  SELECT session_key, CAST(min(session_start) AS DATE) AS session_date,
         bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'purchase') AS p
  FROM silver GROUP BY session_key)
SELECT session_date, count_if(c) AS cart_sessions, count_if(c AND NOT p) AS abandoned_sessions,
       CASE WHEN count_if(c) = 0 THEN NULL ELSE count_if(c AND NOT p) / count_if(c) END AS abandonment_rate,
       (SELECT count(DISTINCT e.product_id) FROM silver e JOIN sess a USING (session_key)
        WHERE e.event_type = 'add_to_cart' AND a.c AND NOT a.p AND a.session_date = sess.session_date)
         AS abandoned_products
FROM sess GROUP BY session_date
"""

SESSION_PATHS_SQL = SILVER_CLICKSTREAM_CTE + """
, firsts AS (
  SELECT session_key, string_agg(event_type, '>' ORDER BY event_time, event_id) AS path
  FROM (SELECT * FROM silver
        QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY event_time, event_id) <= 3)
  GROUP BY session_key),
buy AS (SELECT session_key, bool_or(event_type = 'purchase') AS p FROM silver GROUP BY 1)
SELECT path, count(*) AS sessions, count_if(p) AS purchase_sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM firsts JOIN buy USING (session_key) GROUP BY path
"""

ACTIVE_USERS_ROLLING_SQL = SILVER_CLICKSTREAM_CTE + """
, ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM silver),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM ud),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS activity_date FROM span)
SELECT activity_date,
       (SELECT count(*) FROM ud WHERE d = activity_date) AS dau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE d BETWEEN activity_date - 6 AND activity_date) AS wau,
       (SELECT count(*) FROM ud WHERE d = activity_date
          AND user_id IN (SELECT customer_unique_id FROM shoppers)) AS known_dau,
       (SELECT count(*) FROM silver WHERE CAST(event_time AS DATE) = activity_date) AS events
FROM cal
"""

REFERRER_HOSTS_SQL = SILVER_CLICKSTREAM_CTE + r"""
, h AS (
  SELECT *, CASE WHEN referrer IS NULL OR referrer = '' THEN '(direct)'
                 WHEN strpos(referrer, '://') = 0 THEN '(invalid)'
                 ELSE lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) END AS host
  FROM silver),
entry AS (SELECT session_key, first(host ORDER BY event_time, event_id) AS host FROM h GROUP BY 1)
SELECT host, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_key) AS sessions,
       (SELECT count(*) FROM entry WHERE entry.host = h.host) AS entry_sessions
FROM h GROUP BY host
"""

HOURLY_DEVICE_TRAFFIC_SQL = SILVER_CLICKSTREAM_CTE + """
SELECT date_trunc('hour', event_time) AS hour_start,
       CASE WHEN device IS NULL OR lower(trim(device)) = '' THEN 'unknown' ELSE lower(trim(device)) END AS device,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM silver GROUP BY 1, 2
"""

CRAWLER_DETECTION_SQL = SILVER_CLICKSTREAM_CTE + """
, hourly AS (
  SELECT user_id, max(n) AS max_events_in_hour FROM (
    SELECT user_id, date_trunc('hour', event_time) AS h, count(*) AS n FROM silver GROUP BY 1, 2)
  GROUP BY 1),
prof AS (
  SELECT user_id, count(*) AS events, count(DISTINCT CAST(event_time AS DATE)) AS active_days,
         count(DISTINCT session_key) AS sessions, count_if(event_type = 'page_view') / count(*) AS view_share,
         count_if(event_type = 'purchase') AS purchases
  FROM silver GROUP BY 1)
SELECT user_id, events, active_days, sessions, max_events_in_hour, view_share, purchases,
       events >= 1000 AND (max_events_in_hour > 60 OR view_share >= 0.9) AND purchases = 0 AS suspected_bot
FROM prof JOIN hourly USING (user_id)
"""

TIME_TO_FIRST_PURCHASE_SQL = SILVER_CLICKSTREAM_CTE + """
, fp AS (
  SELECT user_id, arg_min(event_id, (event_time, event_id)) AS pid, min(event_time) AS pt
  FROM silver WHERE event_type = 'purchase' GROUP BY 1)
SELECT fp.user_id, min(s.event_time) AS first_event_at, any_value(fp.pt) AS first_purchase_at,
       (epoch_us(any_value(fp.pt)) - epoch_us(min(s.event_time))) // 1000000 AS seconds_to_purchase,
       count_if(s.event_time < fp.pt OR (s.event_time = fp.pt AND s.event_id < fp.pid)) AS events_before,
       count(DISTINCT CASE WHEN s.event_time < fp.pt OR (s.event_time = fp.pt AND s.event_id < fp.pid)
                      THEN s.session_key END) AS sessions_before
FROM fp JOIN silver s USING (user_id) GROUP BY fp.user_id
"""

FACT_CUSTOMER_ACTIVITY_SQL = SILVER_CLICKSTREAM_CTE + """
SELECT user_id, CAST(event_time AS DATE) AS activity_date,
       CAST(strftime(CAST(event_time AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       count(*) AS events, count(DISTINCT session_key) AS sessions,
       count_if(event_type = 'page_view') AS page_views, count_if(event_type = 'add_to_cart') AS add_to_carts,
       count_if(event_type = 'checkout') AS checkouts, count_if(event_type = 'purchase') AS purchases,
       count_if(event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase')) AS other_events
FROM silver GROUP BY 1, 2
"""

TOP_VIEWED_PRODUCTS_SQL = SILVER_CLICKSTREAM_CTE + """
, cat AS (
  SELECT p.product_id,
         coalesce(n.product_category_name_english, trim(p.product_category_name)) AS category
  FROM catalog_products p LEFT JOIN category_names n
    ON trim(p.product_category_name) = n.product_category_name),
views AS (
  SELECT strftime(event_time, '%Y-%m') AS year_month, product_id, count(*) AS views
  FROM silver WHERE event_type = 'page_view' GROUP BY 1, 2)
SELECT year_month, CAST(row_number() OVER (PARTITION BY year_month ORDER BY views DESC, product_id) AS INTEGER)
         AS rank, product_id, views, category
FROM views LEFT JOIN cat USING (product_id)
QUALIFY rank <= 10
"""

PRODUCT_ENGAGEMENT_SQL = SILVER_CLICKSTREAM_CTE + """
, c AS (
  SELECT product_id, count_if(event_type = 'page_view') AS views, count_if(event_type = 'add_to_cart') AS carts,
         count_if(event_type = 'checkout') AS checkouts, count_if(event_type = 'purchase') AS purchase_events,
         count(DISTINCT user_id) AS users
  FROM silver GROUP BY 1),
u AS (SELECT product_id, count(*) AS units_sold
      FROM (SELECT DISTINCT product_id, order_id, order_item_id FROM order_lines) GROUP BY 1)
SELECT product_id, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(checkouts, 0) AS checkouts,
       coalesce(purchase_events, 0) AS purchase_events,
       CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE purchase_events / views END AS view_to_purchase,
       coalesce(users, 0) AS users, coalesce(units_sold, 0) AS units_sold
FROM c FULL JOIN u USING (product_id)
"""
