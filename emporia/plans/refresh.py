"""Recurring refresh: newly landed rows go through bronze, silver and gold, round after round.

A round adds its rows to the bronze tables and rebuilds only what they touch: the
orders, persons, products, sellers, places and users whose rows could change.  All
other rows are carried over as stored.  A round that brings a large share of all rows
touches nearly everything; it rebuilds the tables whole, since telling touched rows from
others would shuffle more than that.  The result of every round equals a full build
from all rows received so far, whatever the order in which rows arrive.

New silver and gold tables are written beside the current ones.  Once the mart is
valid, one line in the ledger makes the round count, and the catalog tables are
pointed to the new files.  A round that fails before that line leaves the tables as
they were and can be run again; a round that already counts is not applied twice.
One refresh runs at a time; files of earlier rounds stay until storage is cleaned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from emporia.plans import gold, silver
from emporia.plans.clickstream import clickstream_quarantine, fact_customer_activity, silver_clickstream
from emporia.session import use_utc
from emporia.sources.bronze import CLICKSTREAM_TABLE, LOAD_TIME_COLUMN, REVIEWS_TABLE, stamp_ingested_at
from emporia.sources.tables import COMPRESSION, Lakehouse

ROUND = "_round"
#: The bronze table of every source table.
BRONZE_TABLES = {
    "shop_orders": "bronze_orders_csv", "order_lines": "bronze_order_items_csv", "catalog_products": "bronze_products_csv",
    "shoppers": "bronze_customers_csv", "merchants": "bronze_sellers_csv", "order_reviews": "bronze_reviews_csv",
    "geo_points": "bronze_geolocation_csv", "order_payments": "bronze_order_payments_csv",
    "category_names": "bronze_product_category_translation_csv", "retail_lines": "bronze_uci_retail",
    "clickstream": CLICKSTREAM_TABLE, "product_reviews": REVIEWS_TABLE, "lineitem": "bronze_lineitem", "orders": "bronze_orders",
}
LEDGER = "number int, round string, tables map<string,string>"
#: So many tables are written at once.
PARALLEL = 4
#: A round with at least this share of all rows received rebuilds the tables whole.
WHOLE_FROM = 0.2


def among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose columns named as those of ``keys`` are found there; with ``left_anti``, the others.  Nulls match nulls."""
    renamed = keys.toDF(*[f"_key_{c}" for c in keys.columns])
    return rows.join(renamed, reduce(F.Column.__and__, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys.columns]), how)


def any_of(*keys: DataFrame) -> DataFrame:
    """The distinct keys of several one-column tables, named as in the first."""
    return reduce(lambda a, b: a.union(b), keys).distinct()


class Ledger:
    """The rounds that count, each with the folders of the tables as they were after it."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.path = f"{lake.root}/refresh-ledger"
        # Adding no line makes the folder.
        lake.spark.createDataFrame([], LEDGER).write.mode("append").json(self.path)
        lines = lake.spark.read.schema(LEDGER).json(self.path).collect()
        self.rounds = sorted(lines, key=lambda r: r.number)

    def names(self) -> list[str]:
        return [r["round"] for r in self.rounds]

    def tables(self) -> dict[str, str]:
        """Folder by ``layer.name`` after the last round."""
        return self.rounds[-1].tables if self.rounds else {}

    def add(self, name: str, tables: dict[str, str]) -> None:
        """Make a round count; one small file, which exists whole or not at all."""
        line = [(len(self.rounds) + 1, name, tables)]
        self.lake.spark.createDataFrame(line, LEDGER).coalesce(1).write.mode("append").json(self.path)
        publish(self.lake, tables)


class Round:
    """One round's view of the tables: all rows received, the new ones, and the tables before and after it."""

    def __init__(self, lake: Lakehouse, ledger: Ledger, name: str):
        self.lake, self.name, self.known = lake, name, ledger.names()
        self.before, self.after = ledger.tables(), {}
        self.whole = not self.before
        self.schemas: dict[str, StructType] = {}

    def land(self, source: str, rows: DataFrame) -> None:
        """Store the round's rows of one source in bronze; another attempt at the round replaces them."""
        table = BRONZE_TABLES[source]
        rows = stamp_ingested_at(rows)
        self.schemas[source] = StructType([*rows.schema.fields]).add(ROUND, StringType())
        path = self.lake.path("bronze", table)
        (rows.withColumn(ROUND, F.lit(self.name)).write.partitionBy(ROUND).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path, compression=COMPRESSION))
        name = self.lake.table("bronze", table)
        if not self.lake.exists("bronze", table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schemas[source])
            self.lake.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({ROUND}) LOCATION '{path}'")
        self.lake.spark.catalog.recoverPartitions(name)

    def measure(self) -> None:
        """Decide by the share of new rows, once all are stored, whether this round rebuilds the tables whole."""
        rows = reduce(DataFrame.union, [self._stored(source, [*self.known, self.name]).select(ROUND) for source in self.schemas])
        share = rows.agg(F.avg((F.col(ROUND) == self.name).cast("int"))).first()[0]
        self.whole = not self.before or (share or 0) >= WHOLE_FROM

    def _stored(self, source: str, rounds: list[str]) -> DataFrame:
        stored = self.lake.spark.read.schema(self.schemas[source]).parquet(self.lake.path("bronze", BRONZE_TABLES[source]))
        return stored.filter(F.col(ROUND).isin(rounds))

    def _bronze(self, source: str, rounds: list[str]) -> DataFrame:
        return self._stored(source, rounds).drop(ROUND, LOAD_TIME_COLUMN)

    def all(self, source: str) -> DataFrame:
        return self._bronze(source, [*self.known, self.name])

    def new(self, source: str) -> DataFrame:
        return self._bronze(source, [self.name])

    def old(self, table: str) -> DataFrame | None:
        return self.lake.spark.read.parquet(self.before[table]) if table in self.before else None

    def now(self, table: str) -> DataFrame:
        return self.lake.spark.read.parquet(self.after[table])

    def touched(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """The rows with one of ``keys``; all when the tables are rebuilt whole, since nothing is carried over then."""
        return rows if self.whole else among(rows, keys)

    def put(self, table: str, rows: DataFrame, touched: DataFrame | None = None, known: str = "true") -> None:
        """Write a table anew: ``rows`` for the ``touched`` keys, all others as before.

        ``known`` tells rows from the unknown member, which a dimension has from its first round on.
        """
        old = self.old(table)
        if old is not None and touched is not None and not self.whole:
            rows = among(old, touched, "left_anti").unionByName(rows.filter(known))
        self.after[table] = self.lake.version(rows, *table.split("."))

    def keep(self, name: str, keys: DataFrame) -> DataFrame:
        """Store a set of touched keys that several tables need; none does when they are rebuilt whole."""
        if self.whole:
            return keys
        return self.lake.spark.read.schema(keys.schema).parquet(self.lake.version(keys, "staging", f"touched_{name}"))


def at_once(*steps: Callable[[], None]) -> None:
    """Run independent steps side by side, so that small tables share the cluster."""
    with ThreadPoolExecutor(PARALLEL) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


def publish(lake: Lakehouse, tables: dict[str, str]) -> None:
    """Point the catalog tables to their folders."""
    at_once(*[lambda t=table, p=path: lake.publish(*t.split("."), p) for table, path in tables.items()])


def refresh_silver(r: Round, orders: DataFrame, users: DataFrame, prefixes: DataFrame) -> None:
    """Rebuild the silver rows that the round's rows touch."""
    names = r.new("category_names").select(F.trim("product_category_name").alias("_category"))
    catalog = r.all("catalog_products").withColumn("_category", F.trim("product_category_name"))
    products = r.keep("products", any_of(r.new("catalog_products").select("product_id"), r.touched(catalog, names).select("product_id")))
    customers = r.new("shoppers").select("customer_id")
    sellers = r.keep("sellers", any_of(r.new("merchants").select("seller_id"), r.touched(
        r.all("merchants"), prefixes.toDF("seller_zip_code_prefix")).select("seller_id")))

    def reviews() -> None:
        market = r.new("order_reviews").select("review_id", "order_id")
        product = r.new("product_reviews").select("user_id", "asin", "timestamp")
        rows = silver.silver_reviews(r.touched(r.all("order_reviews"), market), r.touched(r.all("product_reviews"), product))
        r.put("silver.silver_reviews", rows, rows.select("source", "review_key"))

    some_orders, some_lines = r.touched(r.all("shop_orders"), orders), r.touched(r.all("order_lines"), orders)
    events = r.touched(r.all("clickstream"), users)
    at_once(
        lambda: r.put("silver.silver_clickstream", silver_clickstream(events), users),
        lambda: r.put("silver.silver_orders", silver.silver_orders(some_orders, some_lines), orders),
        lambda: r.put("silver.silver_order_items", silver.silver_order_items(some_lines, some_orders), orders),
        lambda: r.put("silver.silver_customers", silver.silver_customers(r.touched(r.all("shoppers"), customers)), customers),
        lambda: r.put("silver.silver_products", silver.silver_products(r.touched(r.all("catalog_products"), products), r.all("category_names")), products),
        lambda: r.put("silver.silver_sellers", silver.silver_sellers(r.touched(r.all("merchants"), sellers), r.all("geo_points")), sellers),
        lambda: r.put("quarantine.clickstream_bad_time", clickstream_quarantine(events), users),
        reviews)


def refresh_gold(r: Round, orders: DataFrame, users: DataFrame, prefixes: DataFrame, as_of: dt.date) -> None:
    """Rebuild the gold rows that the round's rows touch, from the silver tables of the round where they hold the columns."""
    r.put("gold.dim_geography", gold.dim_geography(r.touched(r.all("geo_points"), prefixes.toDF("geolocation_zip_code_prefix"))),
          prefixes.toDF("zip_prefix"), "zip_prefix IS NOT NULL")
    places = r.now("gold.dim_geography").select(F.col("zip_prefix").alias("geolocation_zip_code_prefix"))
    customers = r.now("silver.silver_customers")
    buyers = any_of(r.new("shoppers").select("customer_id"), r.touched(r.now("silver.silver_orders"), orders).select("customer_id"))
    persons = r.keep("persons", any_of(
        r.touched(customers, buyers).select("customer_unique_id"),
        r.touched(customers, prefixes.toDF("zip_prefix")).select("customer_unique_id")))
    products = any_of(r.new("catalog_products").select("product_id"), r.new("order_lines").select("product_id"),
                      r.touched(r.now("silver.silver_products").withColumnRenamed("category_local", "_category"),
                            r.new("category_names").select(F.trim("product_category_name").alias("_category"))).select("product_id"))
    sellers = any_of(r.new("merchants").select("seller_id"), r.touched(
        r.now("silver.silver_sellers"), prefixes.toDF("zip_prefix")).select("seller_id"))

    def those_of(people: DataFrame) -> tuple[DataFrame, DataFrame]:
        shoppers = r.touched(r.all("shoppers"), people)
        return shoppers, r.touched(r.all("shop_orders"), shoppers.select("customer_id"))

    def dates() -> None:
        times, old = gold.dated_times(r.new("shop_orders"), r.new("clickstream")), r.old("gold.dim_date")
        if old is not None:
            times = times.union(old.select(F.col("calendar_date").cast("timestamp")))
        r.put("gold.dim_date", gold.calendar(times))

    def counted(table: str, rows: DataFrame, count: str, *keys: str) -> None:
        """Counts per level add up over the rounds."""
        old = r.old(table)
        rows = rows if old is None else old.unionByName(rows)
        others = [F.min(c).alias(c) for c in rows.columns if c not in (count, *keys)]
        r.put(table, rows.groupBy(*keys).agg(*others, F.sum(count).alias(count)).select(rows.columns))

    def returns() -> None:
        invoice = F.trim("invoice").alias("invoice")
        invoices = r.new("retail_lines").select(invoice).distinct()
        lines = r.all("retail_lines").withColumn("invoice", invoice)
        r.put("gold.fact_return", gold.fact_return(r.touched(lines, invoices)), invoices)

    at_once(
        lambda: r.put("gold.dim_customer", gold.dim_customer(*those_of(persons), places), persons.toDF("customer_key"), "customer_key <> '-1'"),
        lambda: r.put("gold.fact_customer_activity", fact_customer_activity(r.touched(r.now("silver.silver_clickstream"), users)), users),
        lambda: r.put("gold.dim_product", gold.dim_product(r.touched(r.all("catalog_products"), products), r.all("category_names"),
                                                           r.touched(r.all("order_lines"), products)), products.toDF("product_key"), "product_key <> '-1'"),
        lambda: r.put("gold.dim_seller", gold.dim_seller(r.touched(r.all("merchants"), sellers), places), sellers.toDF("seller_key"), "seller_key <> '-1'"),
        lambda: counted("gold.dim_promotion", gold.dim_promotion(r.new("lineitem")), "line_count", "promotion_key"),
        lambda: counted("gold.dim_shipping_method", gold.dim_shipping_method(r.new("orders")), "order_count", "shipping_key"),
        dates, returns)

    items, all_orders = r.now("silver.silver_order_items"), r.now("silver.silver_orders")

    def lines() -> None:
        """Lines change with their order, its person, and products and sellers that were unknown before."""
        theirs = r.touched(all_orders, r.touched(customers, persons).select("customer_id")).select("order_id")
        listed = r.touched(items, r.new("catalog_products").select("product_id")).select("order_id")
        sold = r.touched(items, r.new("merchants").select("seller_id")).select("order_id")
        touched = r.keep("facts", any_of(orders, theirs, listed, sold))
        r.put("gold.fact_order_line", gold.order_line_facts(
            r.touched(items, touched), r.touched(all_orders, touched), customers, r.now("gold.dim_customer"),
            r.now("silver.silver_products"), r.now("silver.silver_sellers")), touched)

    def mart() -> None:
        people = r.keep("people", any_of(persons, users))
        shoppers, their_orders = those_of(people)
        activity = r.touched(r.now("gold.fact_customer_activity"), people.toDF("user_id"))
        r.put("gold.mart_customer_360", gold.mart_customer_360(
            shoppers, their_orders, r.touched(r.all("order_lines"), their_orders.select("order_id")), activity, as_of), people.toDF("customer_key"))

    at_once(lines, mart)


def refresh(spark: SparkSession, landed: dict[str, DataFrame], name: str, lake: Lakehouse | None = None,
            as_of: dt.date = gold.DEFAULT_AS_OF) -> DataFrame:
    """Take the newly ``landed`` rows, by source table, into all layers as round ``name``; returns the customer mart.

    Every source of ``BRONZE_TABLES`` must be given, with no rows if it has no news.
    """
    use_utc(spark)
    lake = lake or Lakehouse(spark)
    ledger = Ledger(lake)
    publish(lake, ledger.tables())  # in case a round was stopped right after it began to count
    if name not in ledger.names():
        r = Round(lake, ledger, name)
        lake.ensure_layer("bronze")
        at_once(*[lambda s=source: r.land(s, landed[s]) for source in BRONZE_TABLES])
        r.measure()
        orders = r.keep("orders", any_of(r.new("shop_orders").select("order_id"), r.new("order_lines").select("order_id")))
        users = r.keep("users", r.new("clickstream").select("user_id").distinct())
        prefixes = r.keep("prefixes", r.new("geo_points").select("geolocation_zip_code_prefix").distinct())
        refresh_silver(r, orders, users, prefixes)
        refresh_gold(r, orders, users, prefixes, as_of)
        tables = {n: r.now(f"gold.{n}") for n in gold.GOLD_TABLES}
        gold.assert_valid(gold.validate_mart(tables["mart_customer_360"], tables["fact_order_line"], tables["fact_customer_activity"],
                                             tables, r.all("shoppers"), r.all("shop_orders")))
        ledger.add(name, r.after)
    return lake.read("gold", "mart_customer_360")
