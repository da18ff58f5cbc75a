"""Per-group ranking, modes and medians that stay safe under skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank", salt: Column | None = None) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order).

    With ``salt`` the ranking runs in two rounds: first inside each
    (group, salt) slice, keeping n rows each, then over the survivors.  A group
    holding a third of all rows is then sorted by many tasks, not one.
    """
    group = list(group)
    if salt is not None:
        sliced = df.withColumn("__salt", salt)
        w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
        df = sliced.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= n).drop("__r", "__salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def hash_salt(*cols: Column | str, buckets: int = SALT_BUCKETS) -> Column:
    """A deterministic salt from row content."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))


def mode_of(df: DataFrame, group: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group; ties go to the smallest value.

    Counting (group, value) first keeps the work an aggregation, so skew in a
    group only adds partial counts.
    """
    out = out or value
    group = list(group)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).count()
    best = counts.groupBy(*group).agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col(value).alias("v"))).alias("__m"))
    return best.select(*group, F.col("__m.v").alias(out))


def lower_median(df: DataFrame, group: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Exact lower median of ``value`` per group (the smaller middle value for even counts).

    Works on (group, value) counts, so a hot group is as large as its number
    of distinct values, not its number of rows.
    """
    out = out or value
    group = list(group)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).count()
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(*group)
    ranked = (counts.withColumn("__cum", F.sum("count").over(w))
              .withColumn("__n", F.sum("count").over(totals)))
    target = F.ceil(F.col("__n") / 2)
    return (ranked.filter(F.col("__cum") >= target)
            .groupBy(*group).agg(F.min(value).alias(out)))
