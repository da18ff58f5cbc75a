"""Exact deduplication with a stream that remembers every text ever seen.

A stream over the files of a table keeps one entry per text digest in disk-backed
state without expiry: how many rows had it, and the id and place of the row that
stays.  Texts themselves are never kept.  Where a digest was met more than once, the
rows' full texts are compared; digests that differing texts share are told apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import staged
from emporia.session import checkpoint_root

#: State on disk; without space set aside in advance, which many small partitions would mostly leave unused.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Up to so many digests, of 16 bytes or so each, are sent to every task to pick out the texts to compare.
SENT_DIGESTS = 500_000


def located(rows: DataFrame, digest_bytes: int) -> DataFrame:
    """Ids, texts and digests of a file-based table, with the file and row where each text stands."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return rows.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"),
    ).withColumn("digest", F.unhex(F.substring("text_sha256", 1, 2 * digest_bytes)))


def remember(spark: SparkSession, path: str, state: str, digest_bytes: int) -> DataFrame:
    """Add the files of ``path`` that ``state`` has not seen yet; returns every digest with its count and the row that stays."""
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for key, value in (STATE_CONF | {partitions: spark.conf.get(partitions)}).items():
        session.conf.set(key, value)
    # As a pattern, the path may name one file as well as a folder.
    files = session.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    seen = (located(files, digest_bytes).groupBy("digest")
            .agg(F.max(F.struct("doc_id", "place")).alias("stays"), F.count(F.lit(1)).alias("rows")))
    query = (seen.writeStream.outputMode("update").format("noop").trigger(availableNow=True)
             .option("checkpointLocation", state).start())
    query.awaitTermination()
    known = (session.read.format("statestore").load(state)
             .select("key.digest", F.col("value.max").alias("stays"), F.col("value.count").alias("rows")))
    table = f"{checkpoint_root(spark)}/emporia-{uuid.uuid4().hex}"
    known.write.parquet(table)
    return spark.read.schema(known.schema).parquet(table)


def shared_digests(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The digests among ``repeated`` that differing texts have, found by comparing whole texts."""
    if repeated.count() <= SENT_DIGESTS:
        texts = texts.join(F.broadcast(repeated.select("digest")), "digest", "left_semi")
    # Tasks compare what they read first, so of a text with very many copies each sends one.
    return (texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
            .filter("least <> greatest").select("digest"))


def deduplicate(spark: SparkSession, path: str, state: str | None = None, digest_bytes: int = 16) -> DataFrame:
    """For every row of the Parquet table at ``path``: the row with an equal text that stays, and the number of such rows.

    Of equal texts the row with the largest ``doc_id`` stays; of rows that share that id
    too, the one furthest on in the table.  Null texts count as empty; a null id is
    smaller than all others.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``; no row is left out, and other columns play no part.

    ``state`` is a folder in shared storage that remembers the texts between calls: a
    later call reads new files into it and answers for all files, which must still be
    there.  Without one, a new folder in the checkpoint folder is used.  The state
    holds ``digest_bytes`` (1 to 32) of each text's digest.
    """
    seen = remember(spark, path, state or f"{checkpoint_root(spark)}/texts-{uuid.uuid4().hex}", digest_bytes)
    repeated = staged(seen.filter("rows > 1"))
    rows = located(spark.read.parquet(path), digest_bytes)
    shared = staged(shared_digests(rows, repeated))
    alone = F.struct(F.struct("doc_id", "place").alias("stays"), F.lit(1).cast("long").alias("rows"))
    if shared.isEmpty():
        known = repeated.select("digest", F.struct("stays", "rows").alias("group"))
        placed = rows.drop("text").join(known, "digest", "left")
    else:
        known = repeated.join(shared, "digest", "left_anti").select("digest", F.struct("stays", "rows").alias("group"))
        apart = rows.join(shared, "digest", "left_semi")
        groups = apart.groupBy("digest", "text").agg(
            F.struct(F.max(F.struct("doc_id", "place")).alias("stays"), F.count(F.lit(1)).alias("rows")).alias("group"))
        placed = (rows.join(shared, "digest", "left_anti").drop("text").join(known, "digest", "left")
                  .unionByName(apart.join(staged(groups), ["digest", "text"]).drop("text")))
    group = F.coalesce("group", alone)
    return placed.select(
        "doc_id", group["stays"]["doc_id"].alias("keep_id"), group["rows"].alias("group_size"),
        (group["stays"]["place"] == F.col("place")).alias("kept"), "text_sha256")


def run_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all copies among the documents."""
    return deduplicate(spark, f"{source_dir}/documents.parquet")
