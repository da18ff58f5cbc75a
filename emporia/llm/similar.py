"""Similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two documents of Jaccard similarity ``t`` share many shingles, so they also share
one within a short prefix of each, if all shingles are in one global order.  With
the rarest first, a prefix that is longer by ``m - 1`` shingles must share ``m``.
Each document takes the ``m`` whose estimated candidates cost least: one for rare
content, more where its shingles are common.

Equal sets form one class from the start.  Large groups of near copies are first
joined around hubs, one verified link per member, so only pairs of documents that
are still unconnected are ever compared in full.  No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.components import connected
from emporia.llm.storage import staged, text_slices
from emporia.llm.words import SET_BITS, mix, shingle_sets, words_of

#: Shingles that one task holds while it looks for shared ones.
BUCKET_SHINGLES = 3_000_000
#: Matches that a prefix may ask for, and the cost of comparing a candidate next to reading one list entry.
MATCHES = np.array([1, 2, 4, 8, 16, 32, 64])
COMPARISON_COST = 50.0
#: Classes of an area that one task compares at a time, about.
BLOCK_CLASSES = 2000
DF_BITS = 63 - SET_BITS


def sets_of(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, first shingle of each document, and a fingerprint of each document's whole set."""
    values, first = shingle_sets(words_of(texts, lower=True), width)
    total = np.r_[np.uint64(0), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)]
    return values, first, (total[first[1:]] - total[first[:-1]]).view(np.int64)


def document_classes(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, class) of every document; equal shingle sets have one class."""
    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, first, own = sets_of(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), pa.array(own)], ["doc_id", "n_shingles", "class"])

    return documents.mapInArrow(classes, "doc_id long, n_shingles long, class long")


def blobs(bucket: np.ndarray, owner: np.ndarray, names: np.ndarray, sizes: np.ndarray, values: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per bucket: its classes with set sizes and value counts, and their values in ``width`` bytes each.

    ``owner`` numbers the class of every value; values need no order.
    """
    order = np.lexsort((owner, bucket))
    bucket, owner, values = bucket[order], owner[order], values[order]
    edges = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)] if len(bucket) else np.zeros(1, np.int64)
    rows: list[list] = [[], [], [], [], []]
    for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        members, count = np.unique(owner[start:stop], return_counts=True)
        packed = np.ascontiguousarray(values[start:stop].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
        for column, value in zip(rows, (bucket[start], names[members].tobytes(), sizes[members].astype("<i4").tobytes(),
                                        count.astype("<i4").tobytes(), packed.tobytes()), strict=True):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), *(pa.array(c, pa.binary()) for c in rows[1:])],
                                      ["bucket", "classes", "sizes", "counts", "shingles"])


BLOB = "bucket int, classes binary, sizes binary, counts binary, shingles binary"


def unblob(group: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct class names and set sizes of a bucket's rows, and the class number and value of every entry."""
    own, size, count = (np.concatenate([np.frombuffer(x.as_py(), t) for x in group[c]]) for c, t in
                        (("classes", "<i8"), ("sizes", "<i4"), ("counts", "<i4")))
    narrow = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in group["shingles"]]).reshape(-1, width)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :width] = narrow
    names, number = np.unique(own, return_inverse=True)
    sizes = np.zeros(len(names), np.int64)
    sizes[number] = size
    return names, sizes, np.repeat(number.astype(np.int32), count), wide.reshape(-1).view("<u8")


def range_of(values: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Which of ``buckets`` equal ranges each ``bits``-bit hash lies in."""
    return ((values >> np.uint64(bits - 24)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def candidate_classes(documents: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """(class, n, codes) of the classes that share enough shingles with others to have a similar one.

    Shingles meet in ``buckets`` ranges of their hash, where those of a single
    class are left out, and then return to ranges of classes.  A code holds the
    number of classes with the shingle above the shingle itself, so codes sort
    rare ones first.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=12 << 20):
            values, first, own = sets_of(batch.column(0), width)
            keep = np.zeros(len(own), bool)
            keep[np.unique(own, return_index=True)[1]] = True  # copies within the batch count once
            owner = np.repeat(np.arange(len(own), dtype=np.int32), np.diff(first))
            chosen = keep[owner]
            values, owner = values[chosen], owner[chosen]
            yield blobs(range_of(values, SET_BITS, buckets), owner, own, np.diff(first), values, SET_BITS // 8)

    def meet(group: pa.Table) -> pa.Table:
        names, sizes, owner, values = unblob(group, SET_BITS // 8)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        same = values[1:] == values[:-1]
        several = np.r_[same, False] | np.r_[False, same]
        values, owner = values[several], owner[several]
        order = np.lexsort((owner, values))  # a class that came from several batches counts once
        values, owner = values[order], owner[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        values, owner = values[new], owner[new]
        _, back, classes = np.unique(values, return_inverse=True, return_counts=True)
        df = classes[back]
        codes = (np.minimum(df, (1 << DF_BITS) - 1).astype(np.uint64) << np.uint64(SET_BITS)) | values
        codes, owner = codes[df > 1], owner[df > 1]
        return pa.Table.from_batches([blobs(range_of(mix(names.view(np.uint64)), 64, buckets)[owner], owner, names, sizes, codes, 8)])

    def gather(group: pa.Table) -> pa.Table:
        names, sizes, owner, codes = unblob(group, 8)
        enough = 100 * np.bincount(owner, minlength=len(names)) >= percent * sizes
        codes, owner = codes[enough[owner]], owner[enough[owner]]
        order = np.lexsort((codes, owner))
        members, first = np.unique(owner[order], return_index=True)
        borders = pa.array(np.r_[first, len(order)].astype(np.int32))
        return pa.table({"class": names[members], "n": sizes[members], "codes": pa.ListArray.from_arrays(borders, pa.array(codes[order].astype(np.int64)))})

    dealt = documents.select("text").mapInArrow(deal, BLOB)
    return (dealt.groupBy("bucket").applyInArrow(meet, BLOB)
            .groupBy("bucket").applyInArrow(gather, "class long, n long, codes array<long>"))


def prefix_matches(codes: np.ndarray, least: int) -> int:
    """How many matches to ask of a class whose ascending shared ``codes`` must share ``least``.

    The cost of ``m`` matches is the length of the lists in the prefix, plus the
    comparisons with those that could appear ``m`` times in them.
    """
    options = MATCHES[MATCHES <= least]
    lists = np.cumsum((codes >> SET_BITS).astype(float))[len(codes) - least + options - 1]
    return int(options[np.argmin(lists * (1 + COMPARISON_COST / options))])


def prefixes(candidates: DataFrame, percent: int) -> DataFrame:
    """(code, class, n, matches, early): the adaptive prefix of every class, one row per shingle.

    A set that is the smaller of a pair must share more of its shingles, so only
    the ``early`` part of its prefix has to be met.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            flat, at = lists.flatten().to_numpy(), np.r_[0, np.cumsum(np.asarray(lists.value_lengths()))].astype(np.int64)
            least = -(-percent * batch.column(1).to_numpy() // 100)
            more = -(-2 * percent * batch.column(1).to_numpy() // (100 + percent))
            codes, matches, early = [np.zeros(0, np.int64)], [], [np.zeros(0, bool)]
            for k, (need, smaller) in enumerate(zip(least.tolist(), more.tolist(), strict=True)):
                own = flat[at[k]: at[k + 1]]
                matches.append(prefix_matches(own, need))
                codes.append(own[: len(own) - need + matches[-1]])
                early.append(np.arange(len(codes[-1])) < len(own) - smaller + matches[-1])
            owner = pa.array(np.repeat(np.arange(len(matches)), [len(c) for c in codes[1:]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(codes)), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(matches, pa.int32()).take(owner), pa.array(np.concatenate(early))],
                ["code", "class", "n", "matches", "early"])

    return candidates.select("class", "n", "codes").mapInArrow(cut, "code long, class long, n long, matches int, early boolean")


def verified(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose whole sets are similar enough."""
    side = {x: candidates.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("codes").alias(f"codes_{x}")) for x in "ab"}
    both = F.size(F.array_intersect("codes_a", "codes_b"))
    return (pairs.select("a", "b").join(side["a"], "a").join(side["b"], "b")
            .filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def close_in_size(n: str, m: str, percent: int) -> F.Column:
    """Whether two set sizes allow the similarity."""
    return (100 * F.col(n) >= percent * F.col(m)) & (100 * F.col(m) >= percent * F.col(n))


def linked_classes(candidates: DataFrame, percent: int) -> DataFrame:
    """(class, component) of the classes that may have similar ones."""
    entries = staged(prefixes(candidates, percent))
    components = staged(candidates.select("class", F.col("class").alias("component")))
    turn = 0
    while True:
        # One hub per shingle list that still spans components; each class tries the hub it meets most often.
        located = entries.join(components, "class")
        order = F.xxhash64("class", F.lit(turn))
        hubs = (located.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.min(F.struct(order.alias("order"), "class", "n", "component")).alias("hub"))
                .filter("low <> high").select("code", F.col("hub.class").alias("b"), F.col("hub.n").alias("m"), F.col("hub.component").alias("other")))
        tries = staged(located.join(hubs, "code").filter((F.col("component") != F.col("other")) & close_in_size("n", "m", percent))
                       .groupBy(F.col("class").alias("a"), "b").agg(F.count(F.lit(1)).alias("met"))
                       .groupBy("a").agg(F.max(F.struct("met", "b")).alias("best")).select("a", "best.b"))
        links = staged(verified(tries, candidates, percent))
        found = links.count()
        if found:
            components = connected(components, links)
        turn += 1
        if found < 0.005 * components.count() or not found:
            break
    links = staged(cross_links(entries, neighbourhoods(components, tries), candidates, percent))
    return connected(components, links) if links.count() else components


def neighbourhoods(components: DataFrame, tries: DataFrame) -> DataFrame:
    """(class, component, area): every class in one area, named after a component.

    A class that is still alone joins the area of the hub it last tried, so that
    many texts around one, all just too different, count as one area.  Areas
    decide only what is compared together, never what is linked.
    """
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    hubs = tries.join(components.select(F.col("class").alias("b"), F.col("component").alias("near")), "b").select(F.col("a").alias("class"), "near")
    return staged(components.join(sizes, "component").join(hubs, "class", "left")
                  .select("class", "component", F.when(F.col("size") == 1, F.coalesce("near", "component")).otherwise(F.col("component")).alias("area")))


def cross_links(entries: DataFrame, areas: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that join all components with similar members.

    Areas meet as wholes, one row per shingle and area, so a large group counts
    once.  Two areas of one class each are compared by a join; larger ones, and the
    components inside an area, are compared block by block inside tasks.
    """
    lists = staged(entries.join(areas, "class").groupBy("code", "area").agg(
        F.max("early").alias("early"), F.min("n").alias("least"), F.max("n").alias("most"), F.min("matches").alias("matches")))
    spanning = lists.groupBy("code").agg(F.count(F.lit(1)).alias("spans")).filter("spans > 1").select("code")
    left = lists.join(spanning, "code")
    right = left.select("code", F.col("area").alias("other"), F.col("least").alias("other_least"),
                        F.col("most").alias("other_most"), F.col("matches").alias("other_matches"))
    met = (left.filter("early").join(right, "code")
           .filter((F.col("area") != F.col("other")) & (F.col("least") <= F.col("other_most"))
                   & (100 * F.col("most") >= percent * F.col("other_least")))
           .groupBy("area", "other").agg(F.count(F.lit(1)).alias("met"), F.min(F.least("matches", "other_matches")).alias("needed"))
           .filter("met >= needed"))
    sizes = staged(areas.groupBy("area").agg(F.count(F.lit(1)).alias("size"), F.count_if(F.col("component") != F.col("area")).alias("guests")))
    pairs = staged(met.select(F.least("area", "other").alias("u"), F.greatest("area", "other").alias("v")).distinct()
                   .join(sizes.select(F.col("area").alias("u"), F.col("size").alias("size_u")), "u")
                   .join(sizes.select(F.col("area").alias("v"), F.col("size").alias("size_v")), "v"))
    alone = areas.select(F.col("area").alias("u"), F.col("class").alias("a")), areas.select(F.col("area").alias("v"), F.col("class").alias("b"))
    one_by_one = verified(pairs.filter("size_u = 1 and size_v = 1").join(alone[0], "u").join(alone[1], "v"), candidates, percent)
    swap = F.col("size_u") > F.col("size_v")
    between = (pairs.filter("size_u > 1 or size_v > 1")
               .select(F.when(swap, F.col("v")).otherwise(F.col("u")).alias("area"), F.when(swap, F.col("u")).otherwise(F.col("v")).alias("target"))
               .join(areas, "area").select("target", "class", "component"))
    within = (areas.join(sizes.filter("guests > 0 and size > 1").select("area"), "area").filter("component <> area")
              .select(F.col("area").alias("target"), "class", "component"))
    return one_by_one.unionByName(block_links(staged(between.unionByName(within)), areas, sizes, candidates, percent))


def block_links(probes: DataFrame, areas: DataFrame, sizes: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """(a, b) links between each probe (target, class, component) and the other components in its target area.

    Both sides are cut into blocks of about ``BLOCK_CLASSES``, and a task compares one block with one.
    """
    grid = staged(probes.groupBy("target").agg(F.count(F.lit(1)).alias("tried")).join(sizes.withColumnRenamed("area", "target"), "target")
                  .select("target", F.ceil(F.col("size") / BLOCK_CLASSES).alias("rows"), F.ceil(F.col("tried") / BLOCK_CLASSES).alias("columns")))
    place = {side: F.pmod(F.xxhash64("class"), F.col(side)) for side in ("rows", "columns")}
    every = {side: F.explode(F.sequence(F.lit(0).cast("long"), F.col(side) - 1)) for side in ("rows", "columns")}
    content = ["target", "row", "column", "class", "component", "n", "codes"]
    own_sets = candidates.select("class", *(F.col(c).alias(c) for c in ("n", "codes")))  # named anew, apart from those of the members
    tried = probes.join(grid, "target").withColumn("column", place["columns"]).withColumn("row", every["rows"]).join(own_sets, "class").select(content)
    members = (areas.withColumnRenamed("area", "target").join(grid, "target").withColumn("row", place["rows"]).withColumn("column", every["columns"])
               .join(candidates, "class").select(content))

    def compare(own: pa.Table, tried: pa.Table) -> pa.Table:
        found: tuple[list, list] = ([], [])
        if own.num_rows and tried.num_rows:
            lists = own["codes"].combine_chunks()
            codes, owner = lists.flatten().to_numpy(), np.repeat(np.arange(own.num_rows), np.asarray(lists.value_lengths()))
            order = np.argsort(codes, kind="stable")
            codes, owner = codes[order], owner[order]
            sizes, names, components = (own[c].to_numpy() for c in ("n", "class", "component"))
            for name, component, n, wanted in zip(*(tried[c].to_pylist() for c in ("class", "component", "n")), tried["codes"], strict=True):
                wanted = wanted.values.to_numpy()
                low, high = np.searchsorted(codes, wanted, "left"), np.searchsorted(codes, wanted, "right")
                count = high - low
                at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
                both = np.bincount(owner[at], minlength=len(names))
                linked = np.flatnonzero((100 * both >= percent * (n + sizes - both)) & (components != component))
                linked = linked[np.unique(components[linked], return_index=True)[1]]  # one link joins two components
                found[0].extend([name] * len(linked))
                found[1].extend(names[linked].tolist())
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    cell = ["target", "row", "column"]
    return members.groupBy(cell).cogroup(tried.groupBy(cell)).applyInArrow(compare, "a long, b long")


def similar_groups(documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents whose sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100 are linked; ``component_id`` is the
    smallest id reachable by links, the document's own included.  Words are
    compared without the case of A-Z.  Texts without words, and null ones, are
    linked with nothing.
    """
    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    classes = staged(document_classes(slim, width))
    total = classes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    candidates = staged(candidate_classes(slim, width, percent, max(1, -(-total // BUCKET_SHINGLES))))
    components = linked_classes(candidates, percent)
    # Texts without words get no class, so that they stay alone.
    worded = classes.filter("n_shingles > 0")
    firsts = worded.groupBy("class").agg(F.min("doc_id").alias("first"))
    named = firsts.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "component").select("class", "component_id")
    alone = classes.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return worded.join(ids, "class").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def run_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that are connected by a similarity of 0.75 or more."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
