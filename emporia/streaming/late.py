"""Streaming sessions with a short allowed lateness; events that come too late are set aside, not lost.

Spark's own watermark drops late rows silently, and keeps a user's events in one
task.  Here every micro-batch is a small batch job over the events that are still
open, so the sessionizer spreads a dominant user over many tasks, and late rows get
a table of their own.

A micro-batch writes its results to a new folder and then adds one line to a log.
Only folders in the log count.  After a stop, the stream repeats a batch that has no
line and skips one that has, so nothing is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import normalize_event_type, parse_event_time
from emporia.operators.sessionize import DEFAULT_GAP_SECONDS, sessionize
from emporia.session import use_utc
from emporia.sources.tables import COMPRESSION
from emporia.streaming.events import CLICK_SCHEMA, read_arrivals

EVENT = "event_id string, user_id string, event_type string, event_time timestamp"
SESSION = "user_id string, session_start timestamp, session_end timestamp, events long, has_purchase boolean"
LOG = "number long, batch long, latest long, folder string"
#: The batch that closes all sessions, and its time in microseconds (the year 9999).
END, END_TIME = -1, 253_370_764_800_000_000


class LateSessions:
    """Sessions of one event stream, kept in ``work_dir`` on shared storage.  One run at a time."""

    def __init__(self, spark: SparkSession, work_dir: str, allowed_seconds: int = 86_400, gap_seconds: int = DEFAULT_GAP_SECONDS):
        use_utc(spark)
        self.spark, self.work = spark, work_dir.rstrip("/")
        self.allowed, self.gap = allowed_seconds * 1_000_000, gap_seconds * 1_000_000
        spark.createDataFrame([], LOG).write.mode("append").json(f"{self.work}/log")  # makes the folder

    def _log(self) -> list:
        return sorted(self.spark.read.schema(LOG).json(f"{self.work}/log").collect(), key=lambda line: line.number)

    def _commit(self, number: int, batch: int, latest: int | None, folder: str) -> None:
        self.spark.createDataFrame([(number, batch, latest, folder)], LOG).coalesce(1).write.mode("append").json(f"{self.work}/log")

    def _stored(self, part: str, schema: str) -> DataFrame:
        folders = [f"{line.folder}/{part}" for line in self._log()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def sessions(self) -> DataFrame:
        """All closed sessions."""
        return self._stored("sessions", SESSION)

    def late(self) -> DataFrame:
        """Events left out of the sessions.

        A late copy of an event that arrived in time before is here too; its event id tells.
        """
        return self._stored("late", EVENT)

    def _take(self, raw: DataFrame, batch: int, until: int | None = None) -> None:
        """Add the rows of one micro-batch and close the sessions that no later event can reach."""
        log = self._log()
        if any(line.batch == batch for line in log):
            return
        folder = f"{self.work}/batches/{uuid.uuid4().hex}"
        latest = log[-1].latest if log else None
        micros = F.unix_micros("event_time")
        events = (raw.withColumn("event_time", parse_event_time(F.col("timestamp"))).filter("event_time IS NOT NULL")
                  .withColumn("event_type", normalize_event_type(F.col("event_type"))).select("event_id", "user_id", "event_type", "event_time"))
        events.write.parquet(f"{folder}/arrived", compression=COMPRESSION)
        arrived = self.spark.read.schema(EVENT).parquet(f"{folder}/arrived")
        too_late = F.lit(False) if latest is None else micros < latest - self.allowed
        arrived.filter(too_late).write.parquet(f"{folder}/late", compression=COMPRESSION)

        times = [latest, until, arrived.agg(F.max(micros)).first()[0]]
        latest = max((t for t in times if t is not None), default=None)
        open_before = self.spark.read.schema(EVENT).parquet(f"{log[-1].folder}/open") if log else self.spark.createDataFrame([], EVENT)
        drawn = sessionize(open_before.unionByName(arrived.filter(~too_late)), gap_seconds=self.gap // 1_000_000, dedupe_key="event_id").checkpoint()
        # Later events are at most the allowed time behind the latest one.
        closed = (drawn.groupBy("user_id", "session_start").agg(
            F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"),
            F.max(F.col("event_type") == "purchase").alias("has_purchase"))
            .filter(F.unix_micros("session_end") + self.gap < F.lit(None if latest is None else latest - self.allowed)))
        closed.write.parquet(f"{folder}/sessions", compression=COMPRESSION)
        done = self.spark.read.schema(SESSION).parquet(f"{folder}/sessions").select("user_id", "session_start")
        drawn.join(done, ["user_id", "session_start"], "left_anti").select("event_id", "user_id", "event_type", "event_time").write.parquet(f"{folder}/open", compression=COMPRESSION)
        self._commit(len(log) + 1, batch, latest, folder)

    def run(self, source_dir: str, files_per_trigger: int | None = 1, end_of_input: bool = False) -> DataFrame:
        """Take in all files that arrived since the last run, oldest first; returns the closed sessions.

        ``end_of_input`` closes the open sessions too; whatever arrives after that is late.
        """
        stream = (read_arrivals(self.spark, source_dir, CLICK_SCHEMA, files_per_trigger).writeStream.foreachBatch(self._take)
                  .option("checkpointLocation", f"{self.work}/checkpoint").trigger(availableNow=True).start())
        stream.awaitTermination()
        if end_of_input:
            self._take(self.spark.createDataFrame([], CLICK_SCHEMA), END, END_TIME)
        return self.sessions()
