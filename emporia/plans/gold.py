"""Gold layer: star-schema dimensions, facts, the customer-360 mart and its validation.

Dimensions hold current state keyed by natural keys and carry an unknown
member (key -1 or '-1') so that fact rows always find a dimension row.  Each
measure of the mart is aggregated to the person before any join, so no join
multiplies a sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import clean_place, clean_state, date_key, money, safe_ratio, year_month
from emporia.operators.dedupe import keep_greatest
from emporia.operators.indexing import number_within
from emporia.operators.ranking import lower_median, mode_of
from emporia.operators.scalars import attach_row
from emporia.plans import sqltext as sq
from emporia.plans.clickstream import (
    SILVER_CLICKSTREAM_CTE,
    fact_customer_activity,
    parse_clickstream,
    silver_clickstream,
)
from emporia.plans.silver import (
    CLOSED_STATUSES,
    line_amounts,
    latest_orders,
    silver_order_items,
    silver_orders,
    silver_products,
)
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source

DEFAULT_AS_OF = dt.date(2025, 1, 1)

ORDER_TIME_COLUMNS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                      "order_delivered_customer_date", "order_estimated_delivery_date")


def _with_unknown(df: DataFrame, unknown: dict) -> DataFrame:
    """Append the unknown member row, typed like ``df``."""
    row = [F.lit(unknown.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    return df.unionByName(df.sparkSession.range(1).select(*row))


# --------------------------------------------------------------------------- dimensions

def dated_times(shop_orders: DataFrame, clickstream: DataFrame) -> DataFrame:
    """All times of orders and events, as ``t``."""
    order_times = shop_orders.select(F.explode(F.array(*[F.col(c) for c in ORDER_TIME_COLUMNS])).alias("t"))
    return order_times.unionByName(parse_clickstream(clickstream).select(F.col("event_time").alias("t")))


def dim_date(shop_orders: DataFrame, clickstream: DataFrame) -> DataFrame:
    return calendar(dated_times(shop_orders, clickstream))


def calendar(times: DataFrame) -> DataFrame:
    """Every day of all years from the first to the last of ``t``, and the unknown day."""
    span = (times.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
            .select(F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("lo"),
                    F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("hi")))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    d = F.col("calendar_date")
    iso = (F.weekday(d) + 1).cast("int")
    out = days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"), F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso.alias("iso_weekday"), (iso >= 6).alias("is_weekend"),
        F.date_format(d, "MMMM").alias("month_name"), year_month(d).alias("year_month"))
    return _with_unknown(out, {"date_key": -1})


IN_COUNTRY_LAT = (-35.0, 5.0)
IN_COUNTRY_LNG = (-75.0, -30.0)


def geography_centres(geo_points: DataFrame) -> DataFrame:
    """Per postal prefix: mean of distinct in-country points, modal city and state."""
    g = geo_points.distinct()
    prefix = F.col("geolocation_zip_code_prefix")
    inside = (F.col("geolocation_lat").between(*IN_COUNTRY_LAT)
              & F.col("geolocation_lng").between(*IN_COUNTRY_LNG))
    points = (g.filter(inside).select(prefix.alias("zip_prefix"), "geolocation_lat", "geolocation_lng")
              .distinct()
              .groupBy("zip_prefix").agg(F.avg("geolocation_lat").alias("lat"),
                                         F.avg("geolocation_lng").alias("lng"),
                                         F.count(F.lit(1)).alias("point_count")))
    named = g.select(prefix.alias("zip_prefix"), clean_place(F.col("geolocation_city")).alias("city"),
                     clean_state(F.col("geolocation_state")).alias("state"))
    prefixes = named.select("zip_prefix").distinct()
    return (prefixes.join(mode_of(named, ["zip_prefix"], "city"), "zip_prefix", "left")
            .join(mode_of(named, ["zip_prefix"], "state"), "zip_prefix", "left")
            .join(points, "zip_prefix", "left")
            .select(F.col("zip_prefix").try_cast("bigint").alias("geography_key"), "zip_prefix", "city",
                    "state", "lat", "lng", F.coalesce("point_count", F.lit(0)).cast("long").alias("point_count")))


def dim_geography(geo_points: DataFrame) -> DataFrame:
    return _with_unknown(geography_centres(geo_points), {"geography_key": -1, "point_count": 0})


def _geography_key(zip_col: str, geo_points: DataFrame) -> tuple[DataFrame, F.Column]:
    known = (geo_points.select(F.col("geolocation_zip_code_prefix").alias(zip_col)).distinct()
             .withColumn("__geo_known", F.lit(True)))
    key = F.when(F.col("__geo_known"), F.col(zip_col).try_cast("bigint")).otherwise(F.lit(-1).cast("bigint"))
    return known, F.coalesce(key, F.lit(-1).cast("bigint"))


def current_addresses(shoppers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per person: the shoppers row of the latest order (ties: greatest customer id)."""
    customers = keep_greatest(shoppers, ["customer_id"])
    last_order = (latest_orders(shop_orders).groupBy("customer_id")
                  .agg(F.max("order_purchase_timestamp").alias("__last")))
    joined = customers.join(last_order, "customer_id", "left")
    pick = F.max(F.struct(F.col("__last"), F.col("customer_id"), F.col("customer_zip_code_prefix"),
                          F.col("customer_city"), F.col("customer_state"))).alias("__p")
    return (joined.groupBy("customer_unique_id")
            .agg(pick, F.count(F.lit(1)).alias("order_ids_count"))
            .select(F.col("customer_unique_id").alias("customer_key"),
                    F.col("__p.customer_zip_code_prefix").alias("zip_prefix"),
                    clean_place(F.col("__p.customer_city")).alias("city"),
                    clean_state(F.col("__p.customer_state")).alias("state"),
                    "order_ids_count"))


def dim_customer(shoppers: DataFrame, shop_orders: DataFrame, geo_points: DataFrame) -> DataFrame:
    known, key = _geography_key("zip_prefix", geo_points)
    out = (current_addresses(shoppers, shop_orders).join(known, "zip_prefix", "left")
           .select("customer_key", "zip_prefix", "city", "state", key.alias("geography_key"),
                   F.col("order_ids_count").cast("long")))
    return _with_unknown(out, {"customer_key": "-1", "geography_key": -1, "order_ids_count": 0})


def dim_product(catalog_products: DataFrame, category_names: DataFrame, order_lines: DataFrame) -> DataFrame:
    products = silver_products(catalog_products, category_names)
    lines = line_amounts(order_lines)
    median = lower_median(lines, ["product_id"], "price_dec", "list_price")
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("times_sold"))
    out = (products.join(median, "product_id", "left").join(sold, "product_id", "left")
           .select(F.col("product_id").alias("product_key"), "category", "category_local", "weight_g",
                   "volume_cm3", F.col("list_price").cast("decimal(18,2)"),
                   F.coalesce("times_sold", F.lit(0)).cast("long").alias("times_sold")))
    return _with_unknown(out, {"product_key": "-1", "times_sold": 0})


def dim_seller(merchants: DataFrame, geo_points: DataFrame) -> DataFrame:
    known, key = _geography_key("zip_prefix", geo_points)
    sellers = keep_greatest(merchants, ["seller_id"])
    out = (sellers.select(F.col("seller_id").alias("seller_key"),
                          F.col("seller_zip_code_prefix").alias("zip_prefix"),
                          clean_place(F.col("seller_city")).alias("city"),
                          clean_state(F.col("seller_state")).alias("state"))
           .join(known, "zip_prefix", "left")
           .select("seller_key", "zip_prefix", "city", "state", key.alias("geography_key")))
    return _with_unknown(out, {"seller_key": "-1", "geography_key": -1})


def dim_promotion(lineitem: DataFrame) -> DataFrame:
    pct = F.round(F.col("l_discount") * 100).cast("int")
    levels = lineitem.select(pct.alias("pct")).groupBy("pct").agg(F.count(F.lit(1)).alias("line_count"))
    known = levels.filter(F.col("pct").isNotNull()).select(
        F.col("pct").alias("promotion_key"), F.col("pct").alias("discount_pct"),
        (F.col("pct") > 0).alias("is_promotion"),
        F.when(F.col("pct") == 0, F.lit("none")).otherwise(F.concat(F.col("pct").cast("string"), F.lit("% off")))
        .alias("label"),
        "line_count")
    unknown = levels.agg(F.sum(F.when(F.col("pct").isNull(), F.col("line_count"))).alias("n")).select(
        F.lit(-1).alias("promotion_key"), F.lit(None).cast("int").alias("discount_pct"),
        F.lit(False).alias("is_promotion"), F.lit("unknown").alias("label"),
        F.coalesce("n", F.lit(0)).cast("long").alias("line_count"))
    return known.unionByName(unknown)


def dim_shipping_method(orders: DataFrame) -> DataFrame:
    code = F.col("o_orderpriority")
    has_hyphen = F.instr(code, "-") > 0
    head = F.when(has_hyphen, F.substring_index(code, "-", 1).try_cast("int"))
    tail = F.trim(F.expr("substring(o_orderpriority, instr(o_orderpriority, '-') + 1)"))
    mapped = orders.select(head.alias("shipping_key"), F.when(head.isNotNull(), tail).alias("service_level"))
    known = (mapped.filter(F.col("shipping_key").isNotNull()).groupBy("shipping_key")
             .agg(F.min("service_level").alias("service_level"), F.count(F.lit(1)).alias("order_count")))
    unknown = mapped.agg(F.sum(F.col("shipping_key").isNull().cast("long")).alias("n")).select(
        F.lit(-1).alias("shipping_key"), F.lit("UNKNOWN").alias("service_level"),
        F.coalesce("n", F.lit(0)).cast("long").alias("order_count"))
    return known.select("shipping_key", "service_level", "order_count").unionByName(unknown)


# --------------------------------------------------------------------------- facts

def fact_order_line(order_lines: DataFrame, shop_orders: DataFrame, shoppers: DataFrame,
                    catalog_products: DataFrame, merchants: DataFrame, geo_points: DataFrame) -> DataFrame:
    orders = silver_orders(shop_orders, order_lines)
    persons = keep_greatest(shoppers, ["customer_id"])
    customers = dim_customer(shoppers, shop_orders, geo_points)
    return order_line_facts(silver_order_items(order_lines, shop_orders), orders, persons, customers, catalog_products, merchants)


def order_line_facts(items: DataFrame, orders: DataFrame, persons: DataFrame, customers: DataFrame,
                     products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Cleansed order lines with the keys of their day, person, product and seller.

    ``persons`` maps customer ids to persons, ``customers`` is the customer dimension.
    """
    orders = orders.select("order_id", "customer_id", "status", "purchase_date")
    persons = persons.select("customer_id", "customer_unique_id")
    geo = customers.select(F.col("customer_key").alias("customer_unique_id"), F.col("geography_key").alias("__geo"))
    products = products.select("product_id", F.lit(True).alias("__p")).distinct()
    sellers = sellers.select("seller_id", F.lit(True).alias("__s")).distinct()
    f = (items.join(orders, "order_id", "left").join(persons, "customer_id", "left")
         .join(geo, "customer_unique_id", "left")
         .join(products, "product_id", "left").join(sellers, "seller_id", "left"))
    return f.select(
        "order_id", "order_item_id",
        F.coalesce(date_key(F.col("purchase_date")), F.lit(-1)).alias("date_key"),
        F.coalesce("customer_unique_id", F.lit("-1")).alias("customer_key"),
        F.when(F.col("__p"), F.col("product_id")).otherwise(F.lit("-1")).alias("product_key"),
        F.when(F.col("__s"), F.col("seller_id")).otherwise(F.lit("-1")).alias("seller_key"),
        F.coalesce("__geo", F.lit(-1).cast("bigint")).alias("customer_geography_key"),
        F.lit(1).alias("quantity"), "price", "freight", "line_total",
        F.col("status").alias("order_status"), "is_valid")


def is_return_invoice(invoice: F.Column) -> F.Column:
    return F.upper(F.substring(F.trim(invoice), 1, 1)) == "C"


def fact_return(retail_lines: DataFrame) -> DataFrame:
    r = retail_lines.distinct().filter(is_return_invoice(F.col("invoice")))
    qty = F.abs(F.col("quantity")).cast("long")
    unit = money(F.col("price"))
    return r.select(
        F.trim("invoice").alias("invoice"), F.upper(F.trim("stock_code")).alias("stock_code"),
        qty.alias("quantity_returned"), unit.alias("unit_price"),
        (qty.cast("decimal(20,0)") * unit).cast("decimal(18,2)").alias("refund"),
        F.col("invoice_date").alias("returned_at"), date_key(F.col("invoice_date")).alias("date_key"),
        F.col("customer_id").cast("long").alias("customer_id"), "country").distinct()


# --------------------------------------------------------------------------- mart

def person_orders(shoppers: DataFrame, shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per distinct order with its person, status and kept-order revenue."""
    persons = keep_greatest(shoppers, ["customer_id"]).select("customer_id", "customer_unique_id")
    totals = line_amounts(order_lines).groupBy("order_id").agg(F.sum("line_total").alias("__rev"))
    orders = latest_orders(shop_orders).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchased_at"),
        F.lower(F.trim("order_status")).alias("status"))
    return (orders.join(persons, "customer_id").join(totals, "order_id", "left")
            .withColumn("kept", ~F.col("status").isin(*CLOSED_STATUSES) | F.col("status").isNull()))


def mart_customer_360(shoppers: DataFrame, shop_orders: DataFrame, order_lines: DataFrame,
                      activity: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    people = shoppers.select(F.col("customer_unique_id").alias("customer_key")).distinct()
    o = person_orders(shoppers, shop_orders, order_lines)
    per_person = o.groupBy(F.col("customer_unique_id").alias("customer_key")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("kept").cast("long")).alias("kept_orders"),
        F.sum(F.when(F.col("kept"), F.col("__rev"))).alias("__revenue"),
        F.min("purchased_at").alias("first_order_at"),
        F.max("purchased_at").alias("last_order_at"))
    web = activity.groupBy(F.col("user_id").alias("customer_key")).agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("active_days"),
        F.sum("sessions").alias("sessions"))
    zero = F.lit(0).cast("long")
    m = people.join(per_person, "customer_key", "left").join(web, "customer_key", "left")
    revenue = F.coalesce(F.col("__revenue"), F.lit(0)).cast("decimal(18,2)")
    kept = F.coalesce(F.col("kept_orders"), zero)
    orders = F.coalesce(F.col("orders"), zero)
    return m.select(
        "customer_key", orders.alias("orders"), kept.alias("kept_orders"), revenue.alias("revenue"),
        F.when(kept > 0, F.round(revenue / kept, 2)).cast("decimal(18,2)").alias("avg_order_value"),
        "first_order_at", "last_order_at",
        F.datediff(F.lit(as_of), F.to_date("last_order_at")).cast("int").alias("recency_days"),
        safe_ratio(orders - kept, orders).alias("cancel_rate"),
        F.coalesce("events", zero).alias("events"), F.coalesce("active_days", zero).alias("active_days"),
        F.coalesce("sessions", zero).alias("sessions"))


def validate_mart(mart: DataFrame, fact_lines: DataFrame, activity: DataFrame, dims: dict[str, DataFrame],
                  shoppers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """One row per check with its violations; every count is 0 on a correct build."""
    persons = shoppers.select(F.col("customer_unique_id").alias("customer_key")).distinct()

    def minus_distinct(df, cols, name):
        return df.agg((F.count(F.lit(1)) - F.count_distinct(*cols)).alias("violations")) \
                 .select(F.lit(name).alias("check_name"), "violations")

    def orphans(key, dim, dim_key, name):
        keys = dim.select(F.col(dim_key).alias(key)).distinct()
        return (fact_lines.join(keys, key, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(name).alias("check_name"), "violations"))

    kept_fact = (fact_lines.filter(~F.col("order_status").isin(*CLOSED_STATUSES))
                 .join(persons, "customer_key", "left_semi"))
    revenue = (mart.agg(F.sum("revenue").alias("a"))
               .join(kept_fact.agg(F.sum("line_total").alias("b")))
               .select(F.lit("revenue_total").alias("check_name"),
                       (~F.coalesce(F.col("a"), F.lit(0)).eqNullSafe(F.coalesce(F.col("b"), F.lit(0))))
                       .cast("long").alias("violations")))
    order_persons = keep_greatest(shoppers, ["customer_id"]).select("customer_id")
    order_count = latest_orders(shop_orders).join(order_persons, "customer_id", "left_semi")
    orders = (mart.agg(F.sum("orders").alias("a")).join(order_count.agg(F.count(F.lit(1)).alias("b")))
              .select(F.lit("orders_total").alias("check_name"),
                      (F.coalesce("a", F.lit(0)) != F.col("b")).cast("long").alias("violations")))
    known_activity = activity.join(persons.withColumnRenamed("customer_key", "user_id"), "user_id", "left_semi")
    events = (mart.agg(F.sum("events").alias("a")).join(known_activity.agg(F.sum("events").alias("b")))
              .select(F.lit("events_total").alias("check_name"),
                      (F.coalesce("a", F.lit(0)) != F.coalesce("b", F.lit(0))).cast("long").alias("violations")))
    checks = [
        minus_distinct(mart, ["customer_key"], "mart_grain"),
        minus_distinct(fact_lines, ["order_id", "order_item_id"], "fact_grain"),
        orphans("date_key", dims["dim_date"], "date_key", "orphan_date"),
        orphans("customer_key", dims["dim_customer"], "customer_key", "orphan_customer"),
        orphans("product_key", dims["dim_product"], "product_key", "orphan_product"),
        orphans("seller_key", dims["dim_seller"], "seller_key", "orphan_seller"),
        revenue, orders, events,
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check_name", F.col("violations").cast("long"))


class ValidationError(RuntimeError):
    pass


def assert_valid(checks: DataFrame) -> DataFrame:
    """Fail when any check has violations; the checks are small (one row each)."""
    failed = checks.filter(F.col("violations") != 0).collect()
    if failed:
        raise ValidationError("gold validation failed: " + ", ".join(
            f"{r.check_name}={r.violations}" for r in failed))
    return checks


# --------------------------------------------------------------------------- address history

def address_observations(shoppers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Every order of a person with the (cleaned) address it was placed with."""
    customers = keep_greatest(shoppers, ["customer_id"])
    orders = latest_orders(shop_orders).select("customer_id", F.col("order_purchase_timestamp").alias("ts"))
    return orders.join(customers, "customer_id").select(
        F.col("customer_unique_id").alias("customer_key"), "ts", "customer_id",
        F.col("customer_zip_code_prefix").alias("zip_prefix"),
        clean_place(F.col("customer_city")).alias("city"), clean_state(F.col("customer_state")).alias("state"))


def _versions(obs: DataFrame, slice_days: int = 30) -> DataFrame:
    """Collapse consecutive equal addresses into versions with validity ranges.

    No window spans a whole person: each order is compared with its
    predecessor inside a (person, 30-day) slice, the first order of a slice
    with the last address of the person's previous slice (a window over slice
    summaries), version starts are numbered from a distributed global order,
    and each version ends where the next one starts (an equi-join on the next
    number).  A person with a third of all orders is spread over many tasks.
    """
    addr = F.struct("zip_prefix", "city", "state")
    key = "customer_key"
    e = (obs.withColumn("__b", F.floor(F.unix_micros("ts") / F.lit(slice_days * 86_400_000_000)).cast("long"))
         .repartition(key, "__b"))
    in_slice = Window.partitionBy(key, "__b").orderBy("ts", "customer_id")
    e = e.withColumn("__prev", F.lag(addr).over(in_slice))
    slices = (e.groupBy(key, "__b").agg(F.max_by(addr, F.struct("ts", "customer_id")).alias("__last"))
              .withColumn("__carry", F.lag("__last").over(Window.partitionBy(key).orderBy("__b")))
              .select(key, "__b", "__carry"))
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    starts = (e.join(slices, [key, "__b"])
              .filter(prev.isNull() | ~prev.eqNullSafe(addr))
              .select(key, "ts", "customer_id", "zip_prefix", "city", "state"))
    numbered = number_within(starts, [key], ["ts", "customer_id"], "version")
    following = numbered.select(key, (F.col("version") - 1).alias("version"), F.col("ts").alias("valid_to"))
    return (numbered.join(following, [key, "version"], "left")
            .select(key, F.col("version").cast("int"), "zip_prefix", "city", "state",
                    F.col("ts").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
                    F.col("customer_id").alias("first_customer_id")))


def customer_address_history(shoppers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    return _versions(address_observations(shoppers, shop_orders))


def merge_address_history(history: DataFrame, shoppers: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Merge the addresses of new orders into an existing type-2 history.

    Existing versions become observations at their ``valid_from``; new orders
    are added, and versions are recomputed.  A person's current row is closed
    when a later order brings a different address; equal addresses extend it.
    Merging the same orders again changes nothing.
    """
    old = history.select("customer_key", F.col("valid_from").alias("ts"), F.col("first_customer_id").alias("customer_id"),
                         "zip_prefix", "city", "state")
    return _versions(old.unionByName(address_observations(shoppers, new_orders)).distinct())


# --------------------------------------------------------------------------- jobs

def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, name)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a gold table and return it as stored."""
    return Lakehouse(df.sparkSession).write_and_read(df, "gold", name)


def _activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_customer_activity(silver_clickstream(_src(spark, source_dir, "clickstream")))


def run_dim_date(spark, source_dir):
    return _stored(dim_date(_src(spark, source_dir, "shop_orders"), _src(spark, source_dir, "clickstream")), "dim_date")


def run_dim_geography(spark, source_dir):
    return _stored(dim_geography(_src(spark, source_dir, "geo_points")), "dim_geography")


def run_dim_customer(spark, source_dir):
    return _stored(dim_customer(_src(spark, source_dir, "shoppers"), _src(spark, source_dir, "shop_orders"),
                        _src(spark, source_dir, "geo_points")), "dim_customer")


def run_dim_product(spark, source_dir):
    return _stored(dim_product(_src(spark, source_dir, "catalog_products"), _src(spark, source_dir, "category_names"),
                       _src(spark, source_dir, "order_lines")), "dim_product")


def run_dim_seller(spark, source_dir):
    return _stored(dim_seller(_src(spark, source_dir, "merchants"), _src(spark, source_dir, "geo_points")), "dim_seller")


def run_dim_promotion(spark, source_dir):
    return _stored(dim_promotion(_src(spark, source_dir, "lineitem")), "dim_promotion")


def run_dim_shipping_method(spark, source_dir):
    return _stored(dim_shipping_method(_src(spark, source_dir, "orders")), "dim_shipping_method")


def run_fact_order_line(spark, source_dir):
    names = ("order_lines", "shop_orders", "shoppers", "catalog_products", "merchants", "geo_points")
    return _stored(fact_order_line(*[_src(spark, source_dir, n) for n in names]), "fact_order_line")


def run_fact_return(spark, source_dir):
    return _stored(fact_return(_src(spark, source_dir, "retail_lines")), "fact_return")


def run_fact_customer_activity(spark, source_dir):
    return _stored(_activity(spark, source_dir), "fact_customer_activity")


def run_mart_customer_360(spark, source_dir, as_of: dt.date = DEFAULT_AS_OF):
    return _stored(mart_customer_360(_src(spark, source_dir, "shoppers"), _src(spark, source_dir, "shop_orders"),
                             _src(spark, source_dir, "order_lines"), _activity(spark, source_dir), as_of), "mart_customer_360")


def run_customer_address_history(spark, source_dir, lake: Lakehouse | None = None):
    """Build the history table of the given orders: earlier months first, then the last month merged in.

    The table is replaced, so it depends on the given tables only.
    """
    lake = lake or Lakehouse(spark)
    shoppers, orders = _src(spark, source_dir, "shoppers"), _src(spark, source_dir, "shop_orders")
    month = F.date_trunc("month", "order_purchase_timestamp")
    dated = attach_row(orders, orders.agg(F.max(month).alias("__last")))
    earlier, later = (dated.filter(c).drop("__last") for c in (month < F.col("__last"), month >= F.col("__last")))
    history = lake.write_and_read(customer_address_history(shoppers, earlier), "staging", "customer_address_history")
    merged = merge_address_history(history, shoppers, later)
    return lake.write_and_read(merged, "gold", "customer_address_history").drop("first_customer_id")


GOLD_TABLES = ("dim_date", "dim_geography", "dim_customer", "dim_product", "dim_seller", "dim_promotion",
               "dim_shipping_method", "fact_order_line", "fact_return", "fact_customer_activity",
               "mart_customer_360")


def write_gold_tables(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                      as_of: dt.date = DEFAULT_AS_OF) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write every gold table in dependency order; returns (stored tables, source tables).

    Each table is written and read back before later steps use it, so facts
    join stored dimensions and the mart reads the stored activity fact.
    """
    lake = lake or Lakehouse(spark)
    s = {n: _src(spark, source_dir, n) for n in (
        "shop_orders", "order_lines", "shoppers", "catalog_products", "category_names", "merchants",
        "geo_points", "clickstream", "retail_lines", "lineitem", "orders")}

    def put(df: DataFrame, name: str) -> DataFrame:
        return lake.write_and_read(df, "gold", name)

    t = {}
    t["dim_date"] = put(dim_date(s["shop_orders"], s["clickstream"]), "dim_date")
    t["dim_geography"] = put(dim_geography(s["geo_points"]), "dim_geography")
    t["dim_customer"] = put(dim_customer(s["shoppers"], s["shop_orders"], s["geo_points"]), "dim_customer")
    t["dim_product"] = put(dim_product(s["catalog_products"], s["category_names"], s["order_lines"]),
                           "dim_product")
    t["dim_seller"] = put(dim_seller(s["merchants"], s["geo_points"]), "dim_seller")
    t["dim_promotion"] = put(dim_promotion(s["lineitem"]), "dim_promotion")
    t["dim_shipping_method"] = put(dim_shipping_method(s["orders"]), "dim_shipping_method")
    t["fact_order_line"] = put(fact_order_line(s["order_lines"], s["shop_orders"], s["shoppers"],
                                               s["catalog_products"], s["merchants"], s["geo_points"]),
                               "fact_order_line")
    t["fact_return"] = put(fact_return(s["retail_lines"]), "fact_return")
    t["fact_customer_activity"] = put(fact_customer_activity(silver_clickstream(s["clickstream"])),
                                      "fact_customer_activity")
    t["mart_customer_360"] = put(mart_customer_360(s["shoppers"], s["shop_orders"], s["order_lines"],
                                                   t["fact_customer_activity"], as_of), "mart_customer_360")
    return t, s


def _validation_checks(t: dict[str, DataFrame], s: dict[str, DataFrame]) -> DataFrame:
    return validate_mart(t["mart_customer_360"], t["fact_order_line"], t["fact_customer_activity"], t,
                         s["shoppers"], s["shop_orders"])


def build_gold(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build dimensions, facts and mart in dependency order, then validate; rows per gold table.

    Fails after writing when validation finds violations.
    """
    t, s = write_gold_tables(spark, source_dir, lake, as_of)
    assert_valid(_validation_checks(t, s))
    counts = [t[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n in GOLD_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_validate_mart(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Check the gold tables built from the source tables; fail on any violation."""
    t, s = write_gold_tables(spark, source_dir, lake)
    return assert_valid(_validation_checks(t, s))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating each gold table; the tests
# compare the jobs with them.

DIM_DATE_SQL = f"""
WITH t AS (
  SELECT CAST(unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                      order_delivered_customer_date, order_estimated_delivery_date]) AS TIMESTAMP) AS t
  FROM shop_orders
  UNION ALL SELECT {sq.EVENT_TIME} FROM clickstream),
span AS (SELECT make_date(year(min(t)), 1, 1) AS lo, make_date(year(max(t)), 12, 31) AS hi FROM t WHERE t IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span)
SELECT {sq.date_key('calendar_date')} AS date_key, calendar_date, year(calendar_date) AS year,
       quarter(calendar_date) AS quarter, month(calendar_date) AS month, day(calendar_date) AS day_of_month,
       isodow(calendar_date) AS iso_weekday, isodow(calendar_date) >= 6 AS is_weekend,
       monthname(calendar_date) AS month_name, strftime(calendar_date, '%Y-%m') AS year_month
FROM d
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

DIM_GEOGRAPHY_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM geo_points),
pts AS (
  SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
         count(*) AS point_count
  FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM g
        WHERE geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30)
  GROUP BY 1),
named AS (
  SELECT geolocation_zip_code_prefix AS zip_prefix, {sq.clean_place('geolocation_city')} AS city,
         {sq.clean_state('geolocation_state')} AS state FROM g),
cm AS (SELECT zip_prefix, city FROM (SELECT zip_prefix, city, count(*) AS n FROM named WHERE city IS NOT NULL
                                     GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY n DESC, city) = 1),
sm AS (SELECT zip_prefix, state FROM (SELECT zip_prefix, state, count(*) AS n FROM named WHERE state IS NOT NULL
                                      GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY n DESC, state) = 1),
pre AS (SELECT DISTINCT zip_prefix FROM named)
SELECT TRY_CAST(zip_prefix AS BIGINT) AS geography_key, zip_prefix, cm.city, sm.state, lat, lng,
       coalesce(point_count, 0) AS point_count
FROM pre LEFT JOIN cm USING (zip_prefix) LEFT JOIN sm USING (zip_prefix) LEFT JOIN pts USING (zip_prefix)
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, NULL, 0
"""

DIM_CUSTOMER_SQL = f"""
WITH {sq.ORDERS}, {sq.CUSTOMERS}, {sq.DIM_CUSTOMER_BODY}
SELECT * FROM dimc
UNION ALL SELECT '-1', NULL, NULL, NULL, -1, 0
"""

DIM_PRODUCT_SQL = f"""
WITH {sq.PRODUCTS}, {sq.LINES},
med AS (
  SELECT product_id, price_dec AS list_price
  FROM (SELECT product_id, price_dec, row_number() OVER (PARTITION BY product_id ORDER BY price_dec) AS rn,
               count(*) OVER (PARTITION BY product_id) AS n FROM l)
  WHERE rn = (n + 1) // 2),
sold AS (SELECT product_id, count(*) AS times_sold FROM l GROUP BY 1)
SELECT p.product_id AS product_key, category, category_local, weight_g, volume_cm3, list_price,
       coalesce(times_sold, 0) AS times_sold
FROM p LEFT JOIN med USING (product_id) LEFT JOIN sold USING (product_id)
UNION ALL SELECT '-1', NULL, NULL, NULL, NULL, NULL, 0
"""

DIM_SELLER_SQL = f"""
SELECT seller_id AS seller_key, seller_zip_code_prefix AS zip_prefix, {sq.clean_place('seller_city')} AS city,
       {sq.clean_state('seller_state')} AS state,
       CASE WHEN seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geo_points)
            THEN coalesce(TRY_CAST(seller_zip_code_prefix AS BIGINT), -1) ELSE -1 END AS geography_key
FROM merchants
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix DESC NULLS LAST,
    seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1
UNION ALL SELECT '-1', NULL, NULL, NULL, -1
"""

DIM_PROMOTION_SQL = """
WITH lv AS (SELECT CAST(round(l_discount * 100) AS INTEGER) AS pct FROM lineitem)
SELECT pct AS promotion_key, pct AS discount_pct, pct > 0 AS is_promotion,
       CASE WHEN pct = 0 THEN 'none' ELSE CAST(pct AS VARCHAR) || '% off' END AS label, count(*) AS line_count
FROM lv WHERE pct IS NOT NULL GROUP BY pct
UNION ALL SELECT -1, NULL, false, 'unknown', count(*) FILTER (WHERE pct IS NULL) FROM lv
"""

DIM_SHIPPING_METHOD_SQL = """
WITH m AS (
  SELECT CASE WHEN strpos(o_orderpriority, '-') > 0
              THEN TRY_CAST(split_part(o_orderpriority, '-', 1) AS INTEGER) END AS k,
         trim(substr(o_orderpriority, strpos(o_orderpriority, '-') + 1)) AS s
  FROM orders)
SELECT k AS shipping_key, min(s) AS service_level, count(*) AS order_count FROM m WHERE k IS NOT NULL GROUP BY k
UNION ALL SELECT -1, 'UNKNOWN', count(*) FILTER (WHERE k IS NULL) FROM m
"""

FACT_ORDER_LINE_SQL = f"""
WITH {sq.ORDERS}, {sq.CUSTOMERS}, {sq.LINES}, {sq.DIM_CUSTOMER_BODY},
items AS (
  SELECT l.*, o.order_id IS NOT NULL AS known, o.order_purchase_timestamp AS purchased_at, o.customer_id,
         lower(trim(o.order_status)) AS status
  FROM l LEFT JOIN o USING (order_id))
SELECT i.order_id, i.order_item_id,
       coalesce({sq.date_key('CAST(i.purchased_at AS DATE)')}, -1) AS date_key,
       coalesce(c.customer_unique_id, '-1') AS customer_key,
       CASE WHEN i.product_id IN (SELECT product_id FROM catalog_products) THEN i.product_id ELSE '-1' END
         AS product_key,
       CASE WHEN i.seller_id IN (SELECT seller_id FROM merchants) THEN i.seller_id ELSE '-1' END AS seller_key,
       coalesce(dimc.geography_key, -1) AS customer_geography_key, 1 AS quantity, i.price_dec AS price,
       i.freight_dec AS freight, i.line_total, i.status AS order_status,
       known AND NOT (shipping_limit_date < purchased_at) IS TRUE AND price_dec > 0 AND freight_dec <> 0
         AS is_valid
FROM items i LEFT JOIN c USING (customer_id) LEFT JOIN dimc ON dimc.customer_key = c.customer_unique_id
"""

FACT_RETURN_SQL = f"""
SELECT DISTINCT trim(invoice) AS invoice, upper(trim(stock_code)) AS stock_code,
       CAST(abs(quantity) AS BIGINT) AS quantity_returned, {sq.money('price')} AS unit_price,
       CAST(abs(quantity) * {sq.money('price')} AS DECIMAL(18,2)) AS refund, invoice_date AS returned_at,
       {sq.date_key('invoice_date')} AS date_key, CAST(customer_id AS BIGINT) AS customer_id, country
FROM (SELECT DISTINCT * FROM retail_lines)
WHERE upper(left(trim(invoice), 1)) = 'C'
"""

MART_CUSTOMER_360_SQL = SILVER_CLICKSTREAM_CTE + f"""
, act AS (SELECT user_id, CAST(event_time AS DATE) AS d, count(*) AS events,
                 count(DISTINCT session_key) AS sessions FROM silver GROUP BY 1, 2),
web AS (SELECT user_id AS customer_key, sum(events) AS events, count(*) AS active_days,
               sum(sessions) AS sessions FROM act GROUP BY 1),
{sq.ORDERS}, {sq.CUSTOMERS}, {sq.LINES},
rev AS (SELECT order_id, sum(line_total) AS rev FROM l GROUP BY 1),
po AS (
  SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp AS ts,
         (order_status IS NULL OR {sq.KEPT}) AS kept, rev
  FROM o JOIN c USING (customer_id) LEFT JOIN rev USING (order_id)),
pp AS (
  SELECT customer_unique_id AS customer_key, count(*) AS orders, count_if(kept) AS kept_orders,
         sum(CASE WHEN kept THEN rev END) AS revenue, min(ts) AS first_order_at, max(ts) AS last_order_at
  FROM po GROUP BY 1),
people AS (SELECT DISTINCT customer_unique_id AS customer_key FROM shoppers)
SELECT customer_key, coalesce(orders, 0) AS orders, coalesce(kept_orders, 0) AS kept_orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN coalesce(kept_orders, 0) > 0
            THEN CAST(((CAST(coalesce(revenue, 0) * 100 AS HUGEINT) * 2 + kept_orders) // (2 * kept_orders)) / 100.0
                      AS DECIMAL(18,2))
       END AS avg_order_value,
       first_order_at, last_order_at, date_diff('day', CAST(last_order_at AS DATE), DATE '2025-01-01') AS recency_days,
       CASE WHEN coalesce(orders, 0) = 0 THEN NULL ELSE (orders - kept_orders) / orders END AS cancel_rate,
       coalesce(events, 0) AS events, coalesce(active_days, 0) AS active_days, coalesce(sessions, 0) AS sessions
FROM people LEFT JOIN pp USING (customer_key) LEFT JOIN web USING (customer_key)
"""

CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH {sq.ORDERS}, {sq.CUSTOMERS},
obs AS (
  SELECT c.customer_unique_id AS ck, o.order_purchase_timestamp AS ts, o.customer_id,
         c.customer_zip_code_prefix AS zip, {sq.clean_place('c.customer_city')} AS city,
         {sq.clean_state('c.customer_state')} AS state
  FROM o JOIN c USING (customer_id)),
ch AS (
  SELECT *, lag(zip) OVER w AS pz, lag(city) OVER w AS pc, lag(state) OVER w AS ps, row_number() OVER w AS rn
  FROM obs WINDOW w AS (PARTITION BY ck ORDER BY ts, customer_id)),
st AS (SELECT * FROM ch WHERE rn = 1 OR zip IS DISTINCT FROM pz OR city IS DISTINCT FROM pc
                           OR state IS DISTINCT FROM ps)
SELECT ck AS customer_key, CAST(row_number() OVER w2 AS INTEGER) AS version, zip AS zip_prefix, city, state,
       ts AS valid_from, lead(ts) OVER w2 AS valid_to, lead(ts) OVER w2 IS NULL AS is_current
FROM st WINDOW w2 AS (PARTITION BY ck ORDER BY ts, customer_id)
"""


def _build_gold_sql() -> str:
    from emporia.plans.clickstream import FACT_CUSTOMER_ACTIVITY_SQL

    parts = (("dim_date", DIM_DATE_SQL), ("dim_geography", DIM_GEOGRAPHY_SQL), ("dim_customer", DIM_CUSTOMER_SQL),
             ("dim_product", DIM_PRODUCT_SQL), ("dim_seller", DIM_SELLER_SQL), ("dim_promotion", DIM_PROMOTION_SQL),
             ("dim_shipping_method", DIM_SHIPPING_METHOD_SQL), ("fact_order_line", FACT_ORDER_LINE_SQL),
             ("fact_return", FACT_RETURN_SQL), ("fact_customer_activity", FACT_CUSTOMER_ACTIVITY_SQL),
             ("mart_customer_360", MART_CUSTOMER_360_SQL))
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
                                for name, sql in parts)


# The gold build report: rows per gold table.
BUILD_GOLD_SQL = _build_gold_sql()
