"""Touch attribution: which sites brought the buyers, by first and by last touch before each purchase.

The touches of a purchase are a range of its user's earlier events.  Instead of joining
purchases with all of them, every purchase looks twice into hourly slices of the user's
events: for the latest touch up to itself, and for the earliest one after the range
begins.  What a slice lacks, short summaries of the neighbouring slices supply.  So a
user with a third of all events is spread over many tasks, and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.plans.clickstream import SILVER_CLICKSTREAM_CTE, clean_events, referrer_host
from emporia.session import use_utc
from emporia.sources.tables import read_source

DIRECT = "(direct)"
NOT_A_SITE = (DIRECT, "(invalid)")


def attributed_purchases(events: DataFrame, days: int = 30, slice_seconds: int = 3600) -> DataFrame:
    """Two rows per purchase event: ``touch`` first and last, each with the credited ``host`` and the ``user_id``."""
    at = F.struct(F.unix_micros("event_time").alias("us"), F.col("event_id").alias("id"))
    host = referrer_host(F.col("referrer"))
    e = events.select("user_id", "event_type", at.alias("at"), F.when(~host.isin(*NOT_A_SITE), F.struct(at.alias("at"), host.alias("host"))).alias("site"))
    bought = e.filter("event_type = 'purchase'")
    begin = F.struct((F.col("at.us") - days * 86_400_000_000).alias("us"), F.lit("").alias("id"))
    no_site, nothing = F.lit(None).cast(e.schema["site"].dataType), F.lit(None).cast(e.schema["at"].dataType)
    # "purchase" is null for touches; a purchase that is a touch itself counts as its own latest one.
    rows = (e.filter("site IS NOT NULL").select("user_id", "at", "site", nothing.alias("purchase"), F.lit("").alias("touch"))
            .unionByName(bought.select("user_id", "at", no_site.alias("site"), F.col("at").alias("purchase"), F.lit("last").alias("touch")))
            .unionByName(bought.select("user_id", begin.alias("at"), no_site.alias("site"), F.col("at").alias("purchase"), F.lit("first").alias("touch")))
            .withColumn("slice", F.floor(F.col("at.us") / (slice_seconds * 1_000_000))))
    inside = Window.partitionBy("user_id", "slice").orderBy("at", "touch")
    rows = (rows.withColumn("before", F.last("site", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("after", F.first("site", ignorenulls=True).over(inside.rowsBetween(0, Window.unboundedFollowing))))
    slices = Window.partitionBy("user_id").orderBy("slice")
    around = rows.groupBy("user_id", "slice").agg(F.min("site").alias("earliest"), F.max("site").alias("latest")).select(
        "user_id", "slice",
        F.last("latest", ignorenulls=True).over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("earliest", ignorenulls=True).over(slices.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    found = rows.filter("touch <> ''").join(around, ["user_id", "slice"]).withColumn(
        "found", F.when(F.col("touch") == "last", F.coalesce("before", "earlier")).otherwise(F.coalesce("after", "later")))
    in_range = (F.col("found.at") <= F.col("purchase")) & (F.col("found.at.us") >= F.col("purchase.us") - days * 86_400_000_000)
    return found.select("user_id", "touch", F.when(in_range, F.col("found.host")).otherwise(DIRECT).alias("host"))


def purchase_attribution(events: DataFrame, days: int = 30) -> DataFrame:
    """Purchases and buyers credited to every host; a purchase without a touch in ``days`` days goes to ``(direct)``."""
    credit = attributed_purchases(events, days)
    return credit.groupBy("host").agg(
        F.count_if(F.col("touch") == "last").alias("last_touch_purchases"),
        F.count_if(F.col("touch") == "first").alias("first_touch_purchases"),
        F.count_distinct("user_id").alias("buyers"))


def run_purchase_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit every web purchase of the clickstream."""
    use_utc(spark)
    return purchase_attribution(clean_events(read_source(spark, source_dir, "clickstream")))


PURCHASE_ATTRIBUTION_SQL = SILVER_CLICKSTREAM_CTE + r"""
, h AS (
  SELECT *, CASE WHEN referrer IS NULL OR referrer = '' THEN '(direct)'
                 WHEN strpos(referrer, '://') = 0 THEN '(invalid)'
                 ELSE lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) END AS host
  FROM silver),
touches AS (
  SELECT p.event_id, t.host, t.event_time, t.event_id AS touch_id
  FROM h p JOIN h t ON t.user_id = p.user_id AND t.host NOT IN ('(direct)', '(invalid)')
    AND t.event_time >= p.event_time - INTERVAL 30 DAY
    AND (t.event_time < p.event_time OR t.event_time = p.event_time AND t.event_id <= p.event_id)
  WHERE p.event_type = 'purchase'),
ends AS (
  SELECT event_id, first(host ORDER BY event_time DESC, touch_id DESC) AS last_host, first(host ORDER BY event_time, touch_id) AS first_host
  FROM touches GROUP BY 1),
credit AS (
  SELECT p.user_id, coalesce(last_host, '(direct)') AS last_host, coalesce(first_host, '(direct)') AS first_host
  FROM h p LEFT JOIN ends USING (event_id) WHERE p.event_type = 'purchase'),
both_ways AS (
  SELECT user_id, last_host AS host, 1 AS l, 0 AS f FROM credit UNION ALL SELECT user_id, first_host, 0, 1 FROM credit)
SELECT host, sum(l) AS last_touch_purchases, sum(f) AS first_touch_purchases, count(DISTINCT user_id) AS buyers
FROM both_ways GROUP BY 1
"""
