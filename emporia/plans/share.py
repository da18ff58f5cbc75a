"""A copy of the marketplace tables for outside analysts, without anything that names a person.

Ids are replaced by keyed hashes, alike in all tables, so every join still works.
Addresses become areas that enough persons share.  Free text and places are left out.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans.replace import Exports
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source

#: The columns of every copied table that hold ids of persons, customers, orders, reviews, sessions or events.
IDS = {
    "shoppers": ("customer_id", "customer_unique_id"),
    "shop_orders": ("order_id", "customer_id"),
    "order_lines": ("order_id",),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id", "order_id"),
    "clickstream": ("event_id", "session_id", "user_id"),
}
LEFT_OUT = ("customer_zip_code_prefix", "customer_city", "customer_state", "review_comment_title", "review_comment_message")
PERSONS_PER_AREA, MOST_SPLITS = 20, 5


def areas(shoppers: DataFrame, persons: int = PERSONS_PER_AREA, splits: int = MOST_SPLITS) -> DataFrame:
    """``area`` of every postal ``prefix`` (its first ``splits`` characters; null counts as empty).

    All shoppers start in one group.  A group is split by the next character of the
    prefix, the end of the prefix counting as one, if each resulting group has at least
    ``persons`` distinct persons.  The area is the characters split by.
    """
    prefix = F.substring(F.coalesce("customer_zip_code_prefix", F.lit("")), 1, splits).alias("prefix")
    # A group after n splits is named by its first n characters; a shorter name is a prefix that ended.
    group = F.expr("substring(prefix, 1, level)").alias("group")
    homes = shoppers.select(prefix, "customer_unique_id").distinct()
    sizes = (homes.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(splits))))
             .groupBy("level", group).agg(F.count_distinct("customer_unique_id").alias("persons")))
    small = (sizes.filter(F.col("persons") < persons)
             .select((F.col("level") - 1).alias("level"), F.expr("substring(group, 1, level - 1)").alias("group")).distinct()
             .withColumn("whole", F.lit(True)))
    steps = homes.select("prefix").distinct().withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    return (steps.select("prefix", "level", group).join(small, ["level", "group"], "left")
            .groupBy("prefix").agg(F.coalesce(F.min(F.when(F.col("whole"), F.col("level"))), F.lit(splits)).alias("level"))
            .select("prefix", F.expr("substring(prefix, 1, level)").alias("area")))


def pseudonym(value: Column, key: str) -> Column:
    """A new id that only holders of ``key`` can compute from the old one; null stays null.

    Two nested hashes, so that no new id is the start of another one's computation.
    """
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), value.cast("string")), 256)), 256)


def shared_tables(tables: dict[str, DataFrame], key: str, persons: int = PERSONS_PER_AREA) -> dict[str, DataFrame]:
    """The tables named in ``IDS`` with new ids, ``area`` for addresses and no free text; repeated rows stay."""
    shoppers = tables["shoppers"]
    located = shoppers.withColumn("prefix", F.substring(F.coalesce("customer_zip_code_prefix", F.lit("")), 1, MOST_SPLITS))
    copies = tables | {"shoppers": located.join(areas(shoppers, persons), "prefix").drop("prefix")}
    return {name: copies[name].withColumns({c: pseudonym(F.col(c), key) for c in ids}).drop(*LEFT_OUT) for name, ids in IDS.items()}


def people_and_orders(shoppers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct persons and orders of every area of a shared copy."""
    orders = (shop_orders.join(shoppers.select("customer_id", "area").distinct(), "customer_id")
              .groupBy("area").agg(F.count(F.lit(1)).alias("orders")))
    return (shoppers.groupBy("area").agg(F.count_distinct("customer_unique_id").alias("persons")).join(orders, "area", "left")
            .select("area", "persons", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


def share_marketplace_copy(lake: Lakehouse, tables: dict[str, DataFrame], key: str | None = None,
                           persons: int = PERSONS_PER_AREA) -> DataFrame:
    """Write the copy to the layer ``shared``, all tables at once; reports persons and orders per area.

    By default every copy has a random key of its own that is stored nowhere, so two
    copies cannot be joined.  Give the same secret ``key`` of 64 characters for copies that
    belong together.  The key is part of the query plan: turn event logs off, or guard
    them like the original tables.
    """
    if key is not None and len(key) < 64:
        raise ValueError("the key needs at least 64 characters")
    Exports(lake, "shared").replace(shared_tables(tables, key or secrets.token_hex(32), persons))
    return people_and_orders(lake.read("shared", "shoppers"), lake.read("shared", "shop_orders"))


def run_share_marketplace_copy(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    use_utc(spark)
    return share_marketplace_copy(lake or Lakehouse(spark), {name: read_source(spark, source_dir, name) for name in IDS})


SHARE_MARKETPLACE_COPY_SQL = f"""
WITH p AS (SELECT customer_id, customer_unique_id AS person, left(coalesce(customer_zip_code_prefix, ''), {MOST_SPLITS}) AS prefix FROM shoppers),
sizes AS (SELECT n, left(prefix, n) AS g, count(DISTINCT person) AS persons FROM p, (SELECT unnest([1, 2, 3, 4, 5]) AS n) GROUP BY 1, 2),
small AS (SELECT DISTINCT n - 1 AS n, left(g, n - 1) AS g FROM sizes WHERE persons < {PERSONS_PER_AREA}),
located AS (
  SELECT customer_id, person, left(prefix, coalesce((SELECT min(n) FROM small WHERE g = left(p.prefix, n)), {MOST_SPLITS})) AS area FROM p),
bought AS (SELECT area, count(*) AS orders FROM shop_orders JOIN (SELECT DISTINCT customer_id, area FROM located) USING (customer_id) GROUP BY 1)
SELECT area, count(DISTINCT person) AS persons, coalesce(any_value(orders), 0) AS orders
FROM located LEFT JOIN bought USING (area) GROUP BY area"""
