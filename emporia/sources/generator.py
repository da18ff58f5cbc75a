"""Reproducible synthetic clickstream, generated by executors.

Rules:

* Events come in batches of ``batch_size`` (the last may be smaller), exactly
  ``num_events`` in total.
* Each batch has ``num_sessions`` sessions, numbered across batches.  A
  session has one user and ``min_events``..``max_events`` events whose types
  follow the funnel page_view, page_view, add_to_cart, checkout, purchase
  (restricted to the allowed types; short sessions take a prefix, long ones
  add random allowed types).  It starts at 2024-01-01 plus 0..500,000
  minutes, and event k is ``k * draw(15..180)`` seconds after the start.
* Session events fill the batch in session order and are cut off at the
  batch size; the rest of the batch is filler: independent events with a
  session number above all real sessions and a whole-minute time.
* Every event draws an id, a product, one of three devices and a referrer
  that is null half of the time.

Every draw is a hash of (seed, field, ids), so output is identical for equal
seeds and independent of partitioning.  Users and products can be drawn from
tables (their ids get dense positions by a distributed sort).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators.indexing import dense_ids

SESSION_FUNNEL = ("page_view", "page_view", "add_to_cart", "checkout", "purchase")
EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "purchase")
DEVICES = ("mobile", "desktop", "tablet")
# Made-up referring sites for generated traffic.
REFERRER_HOSTS = ("search.example.com", "social.example.net", "news.example.org", "mail.example.com",
                  "blog.example.net", "deals.example.org")
BASE_TIME = dt.datetime(2024, 1, 1)
START_MINUTES = 500_000
FILLER_SESSION_RANGE = 500_000


def _draw(seed: int, field: str, *ids: Column) -> Column:
    """A 64-bit pseudo-random draw from (seed, field, ids); reduce it with ``pmod``."""
    return F.xxhash64(F.lit(seed), F.lit(field), *ids)


def _uniform(seed: int, field: str, lo: int, hi: int, *ids: Column) -> Column:
    """Integer in [lo, hi], inclusive."""
    return (F.lit(lo) + F.pmod(_draw(seed, field, *ids), F.lit(hi - lo + 1))).cast("long")


def _uuid(seed: int, *ids: Column) -> Column:
    hx = F.concat(F.lpad(F.hex(_draw(seed, "id1", *ids)), 16, "0"), F.lpad(F.hex(_draw(seed, "id2", *ids)), 16, "0"))
    hx = F.lower(hx)
    return F.concat_ws("-", F.substring(hx, 1, 8), F.substring(hx, 9, 4),
                       F.concat(F.lit("4"), F.substring(hx, 14, 3)),
                       F.concat(F.lit("8"), F.substring(hx, 18, 3)), F.substring(hx, 21, 12))


def _pick(values: tuple[str, ...] | list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _positions(ids: DataFrame | None, default_count: int) -> tuple[DataFrame | None, int]:
    """(table of dense position -> id, number of ids); without a table, ids are numbered names."""
    if ids is None:
        return None, default_count
    table = dense_ids(ids, ids.columns[0], "__pos")
    return table, table.count()


def generate_clickstream(spark: SparkSession, num_events: int = 1_000_000, seed: int = 42,
                         users: DataFrame | None = None, products: DataFrame | None = None,
                         num_users: int = 10_000, num_products: int = 500, num_sessions: int = 5_000,
                         min_events: int = 3, max_events: int = 12, batch_size: int = 50_000,
                         event_types: tuple[str, ...] | list[str] = EVENT_TYPES) -> DataFrame:
    """Exactly ``num_events`` tracker events as all-text columns.

    ``users``/``products`` are one-column DataFrames of ids to draw from;
    without them ids are ``user_<n>`` and ``prod_<n>``.
    """
    allowed = list(event_types)
    funnel = [t for t in SESSION_FUNNEL if t in allowed] or allowed
    n_batches = -(-num_events // batch_size) if num_events > 0 else 0
    user_table, n_users = _positions(users, num_users)
    product_table, n_products = _positions(products, num_products)

    # Sessions: (batch, session within batch) -> global number, length, and events before it in the batch.
    sessions = (spark.range(n_batches * num_sessions)
                .select((F.col("id") / num_sessions).cast("long").alias("batch"),
                        F.pmod(F.col("id"), F.lit(num_sessions)).alias("s"),
                        (F.col("id") + 1).alias("g")))
    sessions = sessions.withColumn("len", _uniform(seed, "len", min_events, max_events, F.col("g")))
    in_batch = Window.partitionBy("batch").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    sessions = sessions.withColumn("before", F.coalesce(F.sum("len").over(in_batch), F.lit(0)))
    target = F.least(F.lit(batch_size), F.lit(num_events) - F.col("batch") * batch_size)
    sessions = sessions.withColumn("target", target).filter(F.col("before") < F.col("target"))

    g = F.col("g")
    k = F.col("k")
    funnel_type = _pick(funnel, F.least(k, F.lit(len(funnel) - 1)))
    extra_type = _pick(allowed, F.pmod(_draw(seed, "extra", g, k), F.lit(len(allowed))))
    start = F.lit(BASE_TIME) + F.make_dt_interval(mins=_uniform(seed, "start", 0, START_MINUTES, g))
    step = _uniform(seed, "step", 15, 180, g, k)
    session_events = (sessions.select("batch", "g", "len", "before", "target",
                                      F.explode(F.sequence(F.lit(0), F.col("len") - 1)).alias("k"))
                      .filter(F.col("before") + k < F.col("target"))
                      .select("batch", F.col("g").alias("sess"), g.alias("who"), k.alias("ev"),
                              F.when(k < len(funnel), funnel_type).otherwise(extra_type).alias("event_type"),
                              (start + F.make_dt_interval(secs=(k * step).cast("decimal(20,6)")))
                              .alias("ts")))

    filled = (sessions.groupBy("batch").agg(F.sum("len").alias("sum_len"), F.max("target").alias("target"))
              .select("batch", (F.col("target") - F.least(F.col("sum_len"), F.col("target"))).alias("fill")))
    batches = spark.range(n_batches).select(F.col("id").alias("batch"))
    target_all = F.least(F.lit(batch_size), F.lit(num_events) - F.col("batch") * batch_size)
    fill = (batches.join(filled, "batch", "left")
            .select("batch", F.coalesce(F.col("fill"), target_all).alias("fill"))
            .filter(F.col("fill") > 0)
            .select("batch", F.explode(F.sequence(F.lit(0), F.col("fill") - 1)).alias("i")))
    fid = F.col("batch") * batch_size + F.col("i")
    filler = fill.select(
        "batch",
        (F.lit(n_batches * num_sessions) + _uniform(seed, "fsess", 1, FILLER_SESSION_RANGE, fid)).alias("sess"),
        (-fid - 1).alias("who"), F.lit(0).cast("long").alias("ev"),
        _pick(allowed, F.pmod(_draw(seed, "ftype", fid), F.lit(len(allowed)))).alias("event_type"),
        (F.lit(BASE_TIME) + F.make_dt_interval(mins=_uniform(seed, "fstart", 0, START_MINUTES, fid))).alias("ts"))

    events = session_events.unionByName(filler)
    who, ev = F.col("who"), F.col("ev")
    user_pos = F.pmod(_draw(seed, "user", who), F.lit(n_users))
    product_pos = F.pmod(_draw(seed, "product", who, ev), F.lit(n_products))
    referrer = F.when(F.pmod(_draw(seed, "ref", who, ev), F.lit(2)) == 1, F.concat(
        F.lit("https://"), _pick(REFERRER_HOSTS, F.pmod(_draw(seed, "host", who, ev), F.lit(len(REFERRER_HOSTS)))),
        F.lit("/p/"), F.lower(F.hex(F.pmod(_draw(seed, "page", who, ev), F.lit(1 << 20))))))
    events = events.select(
        _uuid(seed, who, ev).alias("event_id"), F.concat(F.lit("sess_"), F.col("sess").cast("string")).alias("session_id"),
        user_pos.alias("__u"), "event_type", product_pos.alias("__p"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        _pick(DEVICES, F.pmod(_draw(seed, "device", who, ev), F.lit(len(DEVICES)))).alias("device"),
        referrer.alias("referrer"))
    if user_table is not None:
        events = events.join(user_table.withColumnRenamed("__pos", "__u"), "__u").withColumnRenamed(
            user_table.columns[0], "user_id")
    else:
        events = events.withColumn("user_id", F.concat(F.lit("user_"), (F.col("__u") + 1).cast("string")))
    if product_table is not None:
        events = events.join(product_table.withColumnRenamed("__pos", "__p"), "__p").withColumnRenamed(
            product_table.columns[0], "product_id")
    else:
        events = events.withColumn("product_id", F.concat(F.lit("prod_"), (F.col("__p") + 1).cast("string")))
    return events.select("event_id", "session_id", "user_id", "event_type", "product_id", "timestamp", "device",
                         "referrer")


def write_clickstream(spark: SparkSession, output_path: str, max_records_per_file: int = 50_000,
                      mode: str = "ignore", **settings) -> str:
    """Generate and write the clickstream as JSON Lines in one write (nulls omitted).

    Output is deterministic for given settings, so by default an existing
    folder is reused as it is (``ignore``); pass ``errorifexists`` to insist on
    a new folder.
    """
    df = generate_clickstream(spark, **settings)
    df.write.mode(mode).option("maxRecordsPerFile", max_records_per_file).json(output_path)
    return output_path


def generated_from_tables(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A clickstream as large as the given one, for the given shoppers and catalog."""
    from emporia.session import use_utc
    from emporia.sources.tables import read_source

    use_utc(spark)
    users = read_source(spark, source_dir, "shoppers").select("customer_unique_id")
    products = read_source(spark, source_dir, "catalog_products").select("product_id")
    n = read_source(spark, source_dir, "clickstream").count()
    sessions = max(1, n // 200)
    return generate_clickstream(spark, num_events=n, seed=seed, users=users, products=products,
                                num_sessions=sessions, batch_size=max(1, n // 10) if n >= 10 else max(n, 1))
