"""Merging a batch of new and changed orders into the stored silver orders table.

Parquet tables have no MERGE statement, so the merge is a full outer join on
the order id: a batch row replaces the stored row, an unmatched batch row is
inserted, an unmatched stored row stays.  The merged rows are staged in the
lakehouse and then replace the table, so the plan never reads the files it
overwrites.  Applying the same batch twice leaves every row as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans.silver import latest_orders
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)
MILESTONES = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")


def orders_as_of(shop_orders: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The orders table as it stood at ``cutoff``: later orders absent, later milestones not yet reached."""
    t = F.lit(cutoff).cast("timestamp")
    o = latest_orders(shop_orders).filter(F.col("order_purchase_timestamp") < t)
    cols = {c: F.when(F.col(c) >= t, F.lit(None).cast("timestamp")).otherwise(F.col(c)).alias(c) for c in MILESTONES}
    delivery_unset = F.col("order_delivered_customer_date") >= t
    status = F.when(delivery_unset, F.lit("shipped")).otherwise(F.col("order_status")).alias("order_status")
    return o.select(*[cols.get(c, status if c == "order_status" else F.col(c)) for c in ORDER_COLUMNS])


def _same_row(a: str, b: str) -> F.Column:
    cond = F.lit(True)
    for c in ORDER_COLUMNS:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def change_batch(shop_orders: DataFrame, target: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """New orders since ``cutoff`` plus the current rows of orders whose stored row is out of date."""
    current = latest_orders(shop_orders).select(*ORDER_COLUMNS)
    new = current.filter(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp"))
    changed = (current.alias("c").join(target.alias("t"), "order_id")
               .filter(~_same_row("c", "t")).select(*[F.col(f"c.{c}").alias(c) for c in ORDER_COLUMNS]))
    return new.unionByName(changed)


def merge_orders(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target after the merge, one row per order id, with the action the merge took."""
    t = target.select(*ORDER_COLUMNS).withColumn("__in", F.lit(True))
    b = batch.select(*ORDER_COLUMNS).withColumn("__in", F.lit(True))
    j = t.alias("t").join(b.alias("b"), "order_id", "full")
    in_t, in_b = F.col("t.__in").isNotNull(), F.col("b.__in").isNotNull()
    pick = [F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in ORDER_COLUMNS[1:]]
    action = (F.when(in_b & ~in_t, "inserted").when(in_b & ~_same_row("t", "b"), "updated").otherwise("unchanged"))
    return j.select("order_id", *pick, action.alias("merge_action"))


def run_orders_upsert(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the orders as of the cutoff, merge the batch into the stored table, return it with actions."""
    use_utc(spark)
    lake = lake or Lakehouse(spark)
    shop_orders = read_source(spark, source_dir, "shop_orders")
    lake.write(orders_as_of(shop_orders, cutoff), "silver", "orders_current")
    target = lake.read("silver", "orders_current")
    batch = lake.write_and_read(change_batch(shop_orders, target, cutoff), "staging", "orders_batch")
    return apply_batch(lake, batch)


def apply_batch(lake: Lakehouse, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``silver.orders_current`` in place and return the merged rows with actions."""
    merged = merge_orders(lake.read("silver", "orders_current"), batch)
    staged = lake.write_and_read(merged, "staging", "orders_merged")
    lake.write(staged.drop("merge_action"), "silver", "orders_current")
    return staged
