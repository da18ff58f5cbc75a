"""Gap-based sessionization that stays balanced when one user dominates.

A plain ``Window.partitionBy(user)`` puts every event of a user in one task;
with a crawler holding a tenth (or a third) of the traffic that task holds a
tenth of the data.  Here events are shuffled once, by (user, time slice), and
all ordered work happens inside a slice:

1. Inside a slice, ``lag`` gives each event its predecessor; an event after a
   gap over the limit starts a session locally.  Running counts and the
   running latest local start are window aggregates over the slice.
2. Each slice is summarized (first and last time, local starts, latest local
   start).  A window over a user's slice summaries - a few thousand rows per
   user per year - decides whether a slice's first event starts a session
   (gap from the previous slice's last event), the number of sessions before
   the slice, and the session start carried into it.
3. One join of events with their slice summary (both partitioned by user and
   slice) gives session numbers and starts.

The result equals the single-window definition exactly, for any slice size.
With ``dedupe_key`` the events are also deduplicated inside their slice,
which is valid when rows sharing that key are copies (same user and time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.dedupe import keep_greatest

DEFAULT_GAP_SECONDS = 30 * 60
DEFAULT_BUCKET_SECONDS = 3600


def sessionize(events: DataFrame, user: str = "user_id", ts: str = "event_time",
               tiebreak: str = "event_id", gap_seconds: int = DEFAULT_GAP_SECONDS,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, dedupe_key: str | None = None) -> DataFrame:
    """Add ``session_number`` (int, from 1 per user) and ``session_start``.

    Events are ordered per user by ``ts`` then ``tiebreak``; an event more than
    ``gap_seconds`` (strictly) after the previous one starts a new session.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    columns = events.columns
    e = (events.withColumn("__us", F.unix_micros(F.col(ts)))
         .withColumn("__b", F.floor(F.col("__us") / F.lit(bucket_seconds * 1_000_000)).cast("long"))
         # The join below drops such rows anyway; dropped here, both of its sides read the same shuffle.
         .filter(F.col(user).isNotNull() & F.col("__b").isNotNull())
         .repartition(user, "__b"))
    if dedupe_key is not None:
        e = keep_greatest(e, [user, "__b", dedupe_key])

    in_slice = Window.partitionBy(user, "__b").orderBy("__us", tiebreak)
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("__us").over(in_slice)
    e = e.withColumn("__local", prev.isNotNull() & ((F.col("__us") - prev) > gap))
    local_us = F.when(F.col("__local"), F.col("__us"))
    e = (e.withColumn("__n_local", F.sum(F.col("__local").cast("int")).over(so_far))
         .withColumn("__last_local", F.max(local_us).over(so_far)))

    by_slice = Window.partitionBy(user).orderBy("__b")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    summary = (e.groupBy(user, "__b").agg(
        F.min("__us").alias("__first"), F.max("__us").alias("__last"),
        F.sum(F.col("__local").cast("int")).alias("__slice_local"), F.max(local_us).alias("__slice_last_local")))
    prev_last = F.lag("__last").over(by_slice)
    summary = summary.withColumn("__first_starts", prev_last.isNull() | ((F.col("__first") - prev_last) > gap))
    summary = (summary
               .withColumn("__starts", F.col("__slice_local") + F.col("__first_starts").cast("int"))
               .withColumn("__latest_start", F.coalesce(F.col("__slice_last_local"),
                                                        F.when(F.col("__first_starts"), F.col("__first"))))
               .withColumn("__offset", F.coalesce(F.sum("__starts").over(before), F.lit(0)))
               .withColumn("__carry", F.when(F.col("__first_starts"), F.col("__first"))
                           .otherwise(F.max("__latest_start").over(before)))
               .select(user, "__b", "__offset", "__first_starts", "__carry"))

    out = e.join(summary, [user, "__b"])
    number = F.col("__offset") + F.col("__first_starts").cast("int") + F.col("__n_local")
    start = F.coalesce(F.col("__last_local"), F.col("__carry"))
    return out.select(*columns, number.cast("int").alias("session_number"),
                      F.timestamp_micros(start).alias("session_start"))
