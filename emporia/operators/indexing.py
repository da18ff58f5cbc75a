"""Global row positions without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task.  Here the rows are range-partitioned by a distributed sort,
each partition counts its rows, and a running sum over those counts (one row
per partition, so its size is bounded by the partition count) gives each
partition's offset.  The sorted data is checkpointed to the session's
checkpoint folder first, so the counts and the positions see identical
partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: Sequence[Column | str], out: str = "position") -> DataFrame:
    """Add a 0-based position in the total order ``order`` (which must break all ties)."""
    sorted_df = (df.orderBy(*order)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mid", F.monotonically_increasing_id())
                 .checkpoint())
    in_part = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (sorted_df.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
            .withColumn(out, (F.col("__offset") + in_part).cast("long"))
            .drop("__pid", "__mid", "__offset"))


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` group (1-based) of a 0-based position among ``total`` rows.

    Like SQL ``ntile``: the first ``total % buckets`` groups hold one row more.
    """
    q = F.floor(total / buckets)
    rem = total - q * buckets
    big = q + 1
    head = rem * big
    return F.when(position < head, F.floor(position / big) + 1) \
        .otherwise(rem + F.floor((position - head) / q) + 1).cast("int")


def dense_ids(values: DataFrame, column: str, out: str) -> DataFrame:
    """Map each distinct value of ``column`` to a dense integer id 0..n-1 (ordered by value)."""
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    return global_position(distinct, [column], out).withColumn(out, F.col(out).cast("int"))


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], out: str) -> DataFrame:
    """1-based row number inside each group by ``order`` (a total order), without a per-group window.

    Rows get positions in the global (group, order) sort; a group's numbers are
    its positions minus its first position.  A group holding a third of all
    rows is sorted by many tasks.
    """
    group = list(group)
    positioned = global_position(df, [*group, *order], "__gpos")
    firsts = positioned.groupBy(*group).agg(F.min("__gpos").alias("__first"))
    return (positioned.join(firsts, group)
            .withColumn(out, (F.col("__gpos") - F.col("__first") + 1).cast("int"))
            .drop("__gpos", "__first"))
