"""Time parsing and calendar keys.  Sessions run in UTC (see ``emporia.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted tracker time text: yyyy-MM-ddTHH:mm:ss, optional .fff, optional trailing Z.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z?$"


def parse_event_time(col: Column) -> Column:
    """Parse tracker time text as UTC; any other form or an impossible date gives null."""
    body = F.regexp_replace(col, "Z$", "")
    with_millis = F.when(F.length(body) == 19, F.concat(body, F.lit(".000"))).otherwise(body)
    parsed = F.try_to_timestamp(with_millis, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS"))
    return F.when(col.rlike(EVENT_TIME_PATTERN), parsed)


def parse_further_event_time(col: Column) -> Column:
    """Parse the further forms ``yyyy/MM/dd HH:mm:ss`` and ten digits of seconds since 1970, both UTC; else null."""
    return (F.when(col.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.try_to_timestamp(col, F.lit("yyyy/MM/dd HH:mm:ss")))
            .when(col.rlike(r"\A[0-9]{10}\z"), F.timestamp_seconds(col.try_cast("long"))))


def date_key(col: Column) -> Column:
    """yyyyMMdd as an int."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def year_month(col: Column) -> Column:
    """yyyy-MM text."""
    return F.date_format(col, "yyyy-MM")


def epoch_millis_to_ts(col: Column) -> Column:
    return F.timestamp_millis(col)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole-or-fractional seconds between two timestamps, as double."""
    return F.unix_micros(later).cast("double") / 1e6 - F.unix_micros(earlier).cast("double") / 1e6


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)
