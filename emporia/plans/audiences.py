"""How far audiences overlap, answered from one small stored summary per audience.

An audience is the set of users with an event in one calendar month, or on one
device.  Its summary is a theta sketch: a bounded sample of user hashes from which
unions, intersections and differences can be estimated.  Summaries of the same
audience merge, so new events are added without reading earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import year_month
from emporia.plans import sqltext as sq
from emporia.plans.clickstream import parse_clickstream
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse, read_source

#: Binary logarithm of the hashes kept: with 16,384 an estimate is off by about 0.8% of the users in either audience.
SKETCH_SIZE = 14
SUMMARIES = ("gold", "audience_summaries")


def audience_summaries(events: DataFrame) -> DataFrame:
    """One sketch of users per month and device of ``events`` (user_id, event_time, device).

    Repeated events change nothing.  Events without user, or without device, are in no such audience.
    """
    audiences = F.array(F.concat(F.lit("month:"), year_month(F.col("event_time"))), F.concat(F.lit("device:"), F.col("device")))
    return (events.filter("user_id IS NOT NULL").select("user_id", F.explode(audiences).alias("audience")).filter("audience IS NOT NULL")
            .groupBy("audience").agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users")))


def add_to_audiences(lake: Lakehouse, events: DataFrame) -> None:
    """Append the summaries of new events to the stored ones."""
    lake.write(audience_summaries(events), *SUMMARIES, "append")


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Users in both, in either and only in the first of every two audiences, estimated from their summaries.

    The pairs are as many as the answer has rows; they grow with months and devices, not with events.
    """
    merged = summaries.groupBy("audience").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users")).checkpoint()
    a = merged.select(F.col("audience").alias("audience_a"), F.col("users").alias("a"))
    b = merged.select(F.col("audience").alias("audience_b"), F.col("users").alias("b"))

    def estimate(sketch):
        return F.theta_sketch_estimate(sketch).cast("long")

    return a.join(b, F.col("audience_a") < F.col("audience_b")).select(
        "audience_a", "audience_b",
        estimate(F.theta_intersection("a", "b")).alias("users_both"),
        estimate(F.theta_union("a", "b", SKETCH_SIZE)).alias("users_either"),
        estimate(F.theta_difference("a", "b")).alias("users_only_a"))


def run_audience_overlap(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Summarize the audiences of the whole clickstream, store the summaries and compare them."""
    use_utc(spark)
    lake = lake or Lakehouse(spark)
    events = parse_clickstream(read_source(spark, source_dir, "clickstream")).filter("event_time IS NOT NULL")
    return audience_overlap(lake.write_and_read(audience_summaries(events), *SUMMARIES))


# Exact counts, from which each estimate may differ by a small share of users_either.
AUDIENCE_OVERLAP_EXACT_SQL = f"""
WITH e AS (SELECT user_id, device, strftime(t, '%Y-%m') AS month FROM (SELECT *, {sq.EVENT_TIME} AS t FROM clickstream) WHERE t IS NOT NULL),
m AS (SELECT DISTINCT 'month:' || month AS audience, user_id FROM e
      UNION SELECT DISTINCT 'device:' || device, user_id FROM e WHERE device IS NOT NULL),
n AS (SELECT audience, count(*) AS n FROM m GROUP BY 1),
i AS (SELECT x.audience AS a, y.audience AS b, count(*) AS n FROM m x JOIN m y ON x.user_id = y.user_id AND x.audience < y.audience GROUP BY 1, 2)
SELECT x.audience AS audience_a, y.audience AS audience_b, coalesce(i.n, 0) AS users_both,
       x.n + y.n - coalesce(i.n, 0) AS users_either, x.n - coalesce(i.n, 0) AS users_only_a
FROM n x JOIN n y ON x.audience < y.audience LEFT JOIN i ON i.a = x.audience AND i.b = y.audience
"""
