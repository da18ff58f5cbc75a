"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.storage import staged


#: A group of rows with more than this share of a shard is large.  Others may shift a cut by up to half their size.
LARGE = 0.01


def running_total(rows: DataFrame, order: Sequence[str], amount: Column) -> DataFrame:
    """Add ``_total``: the sum of ``amount`` over this row and all before it in ``order``, in which no two rows tie.

    The rows are dealt to partitions by ranges of ``order``.  A running sum over the
    partitions' totals (one row each) gives every partition its global start, and a
    running sum inside each partition gives every row its own.
    """
    ranged = staged(rows.withColumn("_amount", amount).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(F.sum("_amount").alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_inside", F.sum("_amount").over(inside)).join(F.broadcast(starts), "_part")  # one row per partition
            .select(*rows.columns, (F.col("_start") + F.col("_inside")).alias("_total")))


def place_large(large: Sequence[tuple[int, int]], room: list[float]) -> dict[int, int | None]:
    """The shard of every large (group, size), the largest first, where most ``room`` is left; None if it fits nowhere.

    What a group takes is taken off ``room``.
    """
    placed: dict[int, int | None] = {}
    for group, size in sorted(large, key=lambda g: (-g[1], g[0])):
        shard = room.index(max(room))
        placed[group] = shard if size <= room[shard] else None
        if size <= room[shard]:
            room[shard] -= size
    return placed


def assign_shards(rows: DataFrame, size: str, group: str, order: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to slim ``rows``.

    Rows equal in ``group`` (a hash) share a shard.  Large groups are placed first.  A
    global running sum of sizes over all other groups is cut where each shard is full,
    so shards differ from the mean by about a hundredth at most, or by one larger row.
    Only groups that fit into no shard are dealt to several, row by row.  An empty
    table stays empty.
    """
    keyed = staged(rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_group", F.col(group)))
    mean = (keyed.agg(F.sum(size)).first()[0] or 0) / shards
    sizes = keyed.groupBy("_group").agg(F.sum(size).alias("_size"))
    large = sizes.filter(F.col("_size") > LARGE * mean).collect()  # fewer than shards / LARGE
    room = [mean] * shards
    placed = keyed.sparkSession.createDataFrame(list(place_large([tuple(g) for g in large], room).items()), "_group long, _whole int")
    keyed = (keyed.join(F.broadcast(placed.withColumn("_large", F.lit(True))), "_group", "left")
             .withColumn("_group", F.when(F.col("_large") & F.col("_whole").isNull(), F.xxhash64("_group", "_row")).otherwise(F.col("_group"))))

    others = keyed.filter("_whole IS NULL").groupBy("_group").agg(F.sum(size).alias("_size"))
    full = F.lit(list(accumulate(room))[:-1]).cast("array<double>")
    middle = F.col("_total") - F.col("_size") / 2
    cut = running_total(others, ["_group"], F.col("_size")).select("_group", F.size(F.filter(full, lambda end: end <= middle)).alias("shard"))
    firsts = sorted(tuple(r) for r in cut.groupBy("shard").agg(F.min("_group")).collect())  # one row per shard
    starts, numbers = F.lit([-(1 << 63), *(g for _, g in firsts)]), F.lit([0, *(n for n, _ in firsts)])
    shard = F.coalesce("_whole", F.element_at(numbers, F.size(F.filter(starts, lambda g: g <= F.col("_group"))))).cast("int")

    numbered = staged(running_total(keyed.select(*rows.columns, "_row", shard.alias("shard")), ["shard", *order, "_row"], F.lit(1)))
    before = numbered.groupBy("shard").agg(F.min("_total").alias("_first"))
    return (numbered.join(F.broadcast(before), "shard")  # one row per shard
            .select(*rows.columns, "shard", (F.col("_total") - F.col("_first")).alias("slot")))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one for its line end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard, slot, size and checksum of every document, equal texts lying side by side.

    The order is that of a text hash: it mixes sources and languages within each
    shard.  Copies of a text share a shard if it can hold them all.
    Only ids, sizes and hashes are moved, never texts.  Null texts and null ids
    are placed like others.
    """
    text = F.coalesce("text", F.lit(""))
    slim = documents.select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return assign_shards(slim, "size", "text_hash", ["text_hash", "doc_id"], shards)


def run_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put every document into one of 16 contiguous shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
