"""A Merkle manifest of a table of documents, and the check of a received copy against it.

Every document is a leaf of its language's tree, in order of ``doc_id``; the roots of
the languages make one more tree.  Places are found without sorting documents: each
block of 2^15 ids has a bitmap, a directory of running popcounts gives the block's
first place, and the bits below an id give its place in the block.  Leaves then go to
arrays of 1024 slots by their place.  Each array is folded ten levels at once, and the
arrays' roots are the leaves of the next pass, so no task ever holds more than an array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import staged
from emporia.operators.indexing import global_position

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ID_BITS = 15
SLOT_BITS = 10
#: A null id stands before all others, in a block of its own.
NULL_BLOCK = -(1 << 62)


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of joined texts."""
    return sha256("".join(parts).encode()).hexdigest()


def leaves(documents: DataFrame, name: str) -> DataFrame:
    """The tree, id and leaf digest of every document; a field counts as its byte length and value, a null as ``-``."""
    def field(column: str) -> Column:
        value = F.col(column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return documents.select(
        # A null language comes first, before any text.
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(F.concat(*map(field, FIELDS)).cast("binary"), 256).alias(name))


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``place``, the number of smaller ids in the row's tree, and ``size``, the tree's number of ids, to distinct (tree, doc_id)."""
    rows = (rows.withColumn("_block", F.coalesce(F.shiftright("doc_id", ID_BITS), F.lit(NULL_BLOCK)))
            .withColumn("_bit", F.coalesce(F.col("doc_id").bitwiseAND((1 << ID_BITS) - 1), F.lit(0))))
    blocks = rows.groupBy("tree", "_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    blocks = staged(blocks.withColumn("_count", F.bitmap_count("_bits")).repartitionByRange("tree", "_block")
                    .withColumn("_part", F.spark_partition_id()))
    totals = blocks.groupBy("_part").agg(F.sum("_count").alias("_total"))
    earlier = totals.select("_part", F.coalesce(F.sum("_total").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("tree", "_block").rowsBetween(Window.unboundedPreceding, 0)
    counted = (blocks.withColumn("_end", F.sum("_count").over(inside)).join(F.broadcast(earlier), "_part")  # one row per partition
               .withColumn("_start", F.col("_before") + F.col("_end") - F.col("_count")))
    trees = counted.groupBy("tree").agg(F.min("_start").alias("_first"), F.sum("_count").alias("size"))
    directory = counted.join(trees, "tree").select("tree", "_block", "_bits", (F.col("_start") - F.col("_first")).alias("_start"), "size")
    below = F.expr("bitmap_count(substring(_bits, 1, _bit div 8)) + bit_count("
                   "cast(conv(hex(substring(_bits, _bit div 8 + 1, 1)), 16, 10) AS int) & (shiftleft(1, cast(_bit % 8 AS int)) - 1))")
    return (rows.join(directory, ["tree", "_block"]).withColumn("place", F.col("_start") + below)
            .drop("_block", "_bit", "_bits", "_start"))


def arrays(nodes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put nodes into arrays of 1024 slots by ``tree`` and ``place``."""
    slot = F.col("place").bitwiseAND((1 << SLOT_BITS) - 1).alias("slot")
    return (nodes.groupBy("tree", "size", F.shiftright("place", SLOT_BITS).alias("array"))
            .agg(F.collect_list(F.struct(slot, *columns)).alias("nodes")))


def folded(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of an array, its own nodes first: pairs become one, up to ten times or until the tree has one node."""
    levels = [nodes]
    for _ in range(min(SLOT_BITS, (size - 1).bit_length())):
        last = levels[-1]
        levels.append([digest(*last[k: k + 2]) for k in range(0, len(last), 2)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> list[str]:
    """The other node of every pair on the way up: ``<`` marks a left one, ``>`` a right one, an empty text none."""
    path = []
    for level in levels[:-1]:
        other = slot ^ 1
        path.append(("<>"[slot < other] + level[other]) if other < len(level) else "")
        slot >>= 1
    return path


def each_array(batch: pa.RecordBatch) -> Iterator[tuple[dict, list[list], list[list[str]]]]:
    """Every array of a batch: its other columns, its node columns in order of slots, and its levels."""
    lists = batch.column(batch.schema.get_field_index("nodes"))
    nodes, offsets = lists.flatten(), lists.offsets.to_pylist()
    columns = [nodes.field(k).to_pylist() for k in range(nodes.type.num_fields)]
    start = offsets[0]
    for k, row in enumerate(batch.drop_columns(["nodes"]).to_pylist()):
        a, b = offsets[k] - start, offsets[k + 1] - start
        own = [[None] * (b - a) for _ in columns[1:]]
        for i in range(a, b):
            for target, column in zip(own, columns[1:], strict=True):
                target[columns[0][i]] = column[i]
        yield row, own, folded(own[0], row["size"])


def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root of every array, as a node of the next pass."""
    for batch in batches:
        rows = [(row["tree"], row["array"], -(-row["size"] >> SLOT_BITS), levels[-1][0]) for row, _, levels in each_array(batch)]
        yield table(rows, ROOT)


def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings of every node of every array, up to the root of all."""
    for batch in batches:
        yield table([(row["tree"], place + (row["array"] << SLOT_BITS), siblings(levels, place) + row["path"])
                     for row, own, levels in each_array(batch) for place in range(len(own[0]))], PATH)


def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every leaf: the digest of its siblings, and the root that its received leaf leads to."""
    for batch in batches:
        rows = []
        for row, (leaf, doc_id, received), levels in each_array(batch):
            for slot in range(len(leaf)):
                path = siblings(levels, slot) + row["path"]
                node = received[slot]
                if node is not None:
                    for other in path:
                        node = digest(other[1:], node) if other[:1] == "<" else digest(node, other[1:])
                rows.append((row["tree"], doc_id[slot], leaf[slot], digest(*[other[1:] for other in path]), node))
        yield table(rows, PROOF)


def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


ROOT = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
PATH = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.string()))])
PROOF = pa.schema([("tree", pa.string()), ("doc_id", pa.int64()), ("leaf", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string())])


def passes(nodes: DataFrame, columns: Sequence[str]) -> tuple[list[DataFrame], DataFrame]:
    """Fold trees pass by pass: the arrays of every pass, and one root per tree."""
    levels = []
    while True:
        levels.append(staged(arrays(nodes, columns)))
        columns = ["digest"]
        nodes = staged(levels[-1].mapInArrow(roots, "tree string, place long, size long, digest string"))
        if nodes.filter("size > 1").isEmpty():
            return levels, nodes


def spread(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the siblings above each tree's root (tree, place 0, path) down to the arrays of the first pass."""
    for level in reversed(levels[1:]):
        above = with_path(level, above).mapInArrow(paths, "tree string, place long, path array<string>")
    return with_path(levels[0], above)


def with_path(level: DataFrame, above: DataFrame) -> DataFrame:
    """The arrays of a pass with the siblings above their roots."""
    return level.join(above.withColumnRenamed("place", "array"), ["tree", "array"])


def verify_documents(documents: DataFrame, received: DataFrame) -> DataFrame:
    """Check every document of ``received`` against the manifest of ``documents``.

    Returns per document its ``leaf``, its language's ``subroot``, the ``root`` of all,
    the digest of its proof's siblings, the ``folded_root`` that the received document
    leads to with these siblings, and whether it equals the root.

    A document is known by language and ``doc_id``, nulls included.  Of rows that share
    both, the one with the greatest leaf digest counts, in either table, and one row is
    returned.  A document that was not received has no folded root; one that only
    ``received`` holds has neither leaf nor proof; neither is verified.  Empty tables
    give an empty result, and other columns play no part.
    """
    rows = leaves(documents, "digest").withColumn("received", F.lit(None).cast("string")).unionByName(
        leaves(received, "received").withColumn("digest", F.lit(None).cast("string")))
    rows = staged(rows.groupBy("tree", "doc_id").agg(F.max("digest").alias("digest"), F.max("received").alias("received")))
    levels, subroots = passes(ranked(rows.filter("digest IS NOT NULL")), ["digest", "doc_id", "received"])
    # Languages are nodes of one more tree, in byte order.
    languages = global_position(subroots.select(F.col("tree").alias("_tree"), "digest"), ["_tree"], "place")
    languages = languages.withColumn("tree", F.lit("")).withColumn("size", F.lit(subroots.count()))
    top, root = passes(languages, ["digest", "_tree"])
    no_siblings = root.select("tree", "place", F.array().cast("array<string>").alias("path"))
    above = spread(top, no_siblings).mapInArrow(paths, "tree string, place long, path array<string>")
    above = languages.select("place", F.col("_tree").alias("tree")).join(above.drop("tree"), "place").withColumn("place", F.lit(0).cast("long"))
    proved = spread(levels, above).mapInArrow(proofs, "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")
    whole = root.head()
    proved = (proved.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
              .withColumn("root", F.lit(whole and whole.digest).cast("string")))
    unknown = rows.filter("digest IS NULL").select("doc_id")
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")).unionByName(
        unknown.withColumn("verified", F.lit(False)), allowMissingColumns=True)
