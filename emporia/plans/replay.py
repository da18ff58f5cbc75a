"""Replay of quarantined web events whose time format has become readable.

Recovered events join the stored silver clickstream, where they may begin, join or
renumber sessions of their users.  Only these users' sessions and daily activity are
drawn anew; the rows of all others are carried over as stored.

The quarantine is emptied last.  A replay that was stopped before that finds the same
events again, and events that are already in silver collapse with their copies there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import normalize_event_type, parse_further_event_time
from emporia.operators.sessionize import sessionize
from emporia.plans.clickstream import SILVER_CLICKSTREAM_CTE, SILVER_COLUMNS, fact_customer_activity
from emporia.plans.sqltext import EVENT_TIME
from emporia.session import use_utc
from emporia.sources.tables import Lakehouse

EVENT_COLUMNS = ["event_id", "user_id", "event_type", "product_id", "event_time", "device", "referrer"]
REPORT_COLUMNS = ["event_id", "user_id", "event_type", "product_id", "event_time", "session_number", "session_key"]


def replay_quarantine(lake: Lakehouse, time: Column | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Move quarantined events that ``time`` can date to silver; correct sessions and daily activity.

    ``time`` reads the quarantined row's ``timestamp`` and is null where that stays
    unreadable; by default it knows slashed dates and seconds since 1970.  Afterwards
    the three tables equal full builds by a reader that knows all forms.  Returns the
    recovered events, one row per id, as they now stand in silver.  Without any, no
    table is written.
    """
    use_utc(lake.spark)
    if time is None:
        time = parse_further_event_time(F.col("timestamp"))

    def kept(rows: DataFrame, name: str) -> DataFrame:
        return lake.spark.read.schema(rows.schema).parquet(lake.version(rows, "staging", f"replayed_{name}"))

    quarantine, silver = lake.read("quarantine", "clickstream_bad_time"), lake.read("silver", "silver_clickstream")
    recovered = kept(quarantine.withColumn("event_time", time).filter("event_time IS NOT NULL")
                     .withColumn("event_type", normalize_event_type(F.col("event_type"))).select(EVENT_COLUMNS), "events")
    ids = recovered.select("event_id").distinct()
    if recovered.isEmpty():
        return silver.join(ids, "event_id", "left_semi").select(REPORT_COLUMNS)

    users = recovered.select("user_id").distinct()
    events = silver.join(users, "user_id", "left_semi").select(EVENT_COLUMNS).unionByName(recovered)
    redrawn = kept(sessionize(events, gap_seconds=gap_seconds, dedupe_key="event_id")
                   .withColumn("session_key", F.concat_ws("-", "user_id", F.col("session_number").cast("string")))
                   .select(SILVER_COLUMNS), "sessions")
    activity = lake.read("gold", "fact_customer_activity")
    activity = activity.join(users, "user_id", "left_anti").select(activity.columns).unionByName(fact_customer_activity(redrawn))
    lake.swap(silver.join(users, "user_id", "left_anti").select(SILVER_COLUMNS).unionByName(redrawn), "silver", "silver_clickstream")
    lake.swap(activity, "gold", "fact_customer_activity")
    lake.swap(quarantine.filter(time.isNull()), "quarantine", "clickstream_bad_time")
    return redrawn.join(ids, "event_id", "left_semi").select(REPORT_COLUMNS)


#: Event time by all forms, and the silver clickstream of a full build that knows them.
ANY_EVENT_TIME = rf"""coalesce({EVENT_TIME},
  CASE WHEN regexp_full_match("timestamp", '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime("timestamp", '%Y/%m/%d %H:%M:%S')
       WHEN regexp_full_match("timestamp", '[0-9]{{10}}') THEN make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) END)"""
FULL_CLICKSTREAM_CTE = SILVER_CLICKSTREAM_CTE.replace(EVENT_TIME, ANY_EVENT_TIME)
REPLAY_QUARANTINE_SQL = FULL_CLICKSTREAM_CTE + f"""
SELECT {', '.join(REPORT_COLUMNS)} FROM silver
WHERE event_id IN (SELECT event_id FROM clickstream WHERE {EVENT_TIME} IS NULL AND {ANY_EVENT_TIME} IS NOT NULL)"""
