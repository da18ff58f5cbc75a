"""Finding benchmark passages in training documents by spaced seeds.

A spaced seed hashes some positions of a short token window and ignores the
others, so a replaced word at an ignored position does not hide a match.  Test
items are hashed in blocks of bounded size; every document is scanned once per
block, where it lies, and each hit is verified along its alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import text_slices
from emporia.llm.words import BASE, LETTERS, mix, words_of

#: 1: the position counts, 0: it is ignored.
MASKS = ("11111111", "1101100111", "1110010111", "1011010011101")
#: Seeds for the first words of items too short for these: window, parts it is cut into, and parts ignored at a time.
#: Some seed of a window holds whichever words are replaced, up to the fifth that ``enough`` allows.
SHORT_WINDOWS = ((1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 1, 0), (5, 5, 1), (6, 6, 1), (8, 4, 1), (10, 5, 2))
SHORT_WORDS = 15
#: UTF-8 bytes of test items in one broadcast block; its index takes about 25 times as much memory.
BLOCK_BYTES = 2 << 20
FILTER_BITS = 22


def seed_hashes(hashes: np.ndarray, mask: str, number: int) -> np.ndarray:
    """The hash of ``mask`` laid on every word position of a batch."""
    count = max(0, len(hashes) - len(mask) + 1)
    total = np.full(count, number + 1, np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(BASE) + hashes[k: k + count]
    return mix(total)


def enough(length: int) -> int:
    """Equal words that make an item of ``length`` words count as a whole: four in five."""
    return -(-4 * length // 5)


def masks_for(lengths: np.ndarray) -> list[tuple[str, int, int]]:
    """Masks with the item lengths they are for, from and below; those of short windows only where such items exist."""
    masks = [(mask, len(mask), np.iinfo(np.int64).max) for mask in MASKS]
    ends = [window for window, _, _ in SHORT_WINDOWS[1:]] + [SHORT_WORDS]
    for (window, parts, ignored), end in zip(SHORT_WINDOWS, ends, strict=True):
        if np.any((lengths >= window) & (lengths < end)):
            masks += [("".join("0" if k * parts // window in left_out else "1" for k in range(window)), window, end)
                      for left_out in combinations(range(parts), ignored)]
    return masks


def index_items(items: pa.Table) -> dict:
    """Sorted seeds of a block of test items, with a bit table that rules most positions out."""
    words = words_of(items["text"], lower=True, classes=LETTERS)
    lengths, owner = np.diff(words.first), words.document()
    masks = masks_for(lengths)
    seeds, places = [], []
    for number, (mask, low, high) in enumerate(masks):
        found = seed_hashes(words.hashes, mask, number)
        own = owner[: len(found)] == owner[len(mask) - 1:][: len(found)]
        if high <= SHORT_WORDS:
            size = lengths[owner[: len(found)]]
            own &= (size >= low) & (size < high) & (np.arange(len(found)) == words.first[owner[: len(found)]])
        at = np.flatnonzero(own)
        seeds.append(found[at])
        places.append(at)
    seed, place = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(seed, kind="stable")
    seed, place = seed[order], place[order]
    table = np.zeros(1 << FILTER_BITS, bool)
    table[seed >> np.uint64(64 - FILTER_BITS)] = True
    return {"ids": items["item_id"].to_pylist(), "hashes": words.hashes, "first": words.first, "owner": owner,
            "masks": [mask for mask, _, _ in masks], "seed": seed, "place": place, "table": table}


def best_run(same: np.ndarray) -> tuple[int, int, int]:
    """The stretch with the most agreement, a difference costing two matches: start, end and matches."""
    total = np.r_[0, np.cumsum(np.where(same, 1, -2))]
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    start = int(np.argmin(total[: end + 1]))
    return start, end, int(same[start:end].sum())


def overlaps(texts: pa.Array, index: dict, least: int) -> list[tuple[int, int, int, int, int]]:
    """Verified overlaps of a batch: document, item, first word, words spanned, words equal; the best of each pair."""
    words = words_of(texts, lower=True, classes=LETTERS)
    owner = words.document()
    aligned = set()
    for number, mask in enumerate(index["masks"]):
        found = seed_hashes(words.hashes, mask, number)
        at = np.flatnonzero(index["table"][found >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(index["seed"], found[at], side) for side in ("left", "right"))
        count = high - low
        at, low = at[count > 0], low[count > 0]
        count = count[count > 0]
        position = np.repeat(at, count)
        hit = index["place"][np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        item = index["owner"][hit]
        aligned.update(zip(owner[position].tolist(), item.tolist(), (position - (hit - index["first"][item])).tolist(), strict=True))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for document, item, start in aligned:
        begin, length = index["first"][item], index["first"][item + 1] - index["first"][item]
        low, high = max(start, words.first[document]), min(start + length, words.first[document + 1])
        same = words.hashes[low:high] == index["hashes"][begin + low - start: begin + high - start]
        a, b, equal = best_run(same)
        if equal < min(least, length) and same.sum() >= enough(int(length)):
            at = np.flatnonzero(same)
            a, b, equal = int(at[0]), int(at[-1]) + 1, len(at)
        if equal >= min(least, enough(int(length))):
            best[document, item] = max(best.get((document, item), (0, 0, 0)), (equal, int(a - b), -int(low + a - words.first[document])))
    return [(d, i, -first, -span, equal) for (d, i), (equal, span, first) in sorted(best.items())]


def find_contamination(documents: DataFrame, benchmark: DataFrame, least: int = 12) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage, with its place and length in words.

    Words are compared without case and punctuation.  A pair counts when at least
    ``least`` words agree along one alignment, where up to a third of the words
    between may be replaced, or four in five words of the whole item.  Null and empty
    texts match nothing; repeated documents or items are each reported.  The
    benchmark may have any size: it is read in blocks, each scanning the documents.
    """
    spark = documents.sparkSession
    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select("item_id", F.col("text").cast("string")).filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    result = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(index_items(part.toArrow()))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                rows = overlaps(batch.column(1), index.value, least)
                document, item, first, span, equal = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(document, pa.int64())),
                     pa.array([index.value["ids"][i] for i in item], pa.int64()),
                     *(pa.array(x, pa.int64()) for x in (first, span, equal))],
                    ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        found = slim.mapInArrow(scan, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
        result = found if result is None else result.unionByName(found)
    return result


def run_find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find every benchmark passage in the documents."""
    return find_contamination(spark.read.parquet(f"{source_dir}/documents.parquet"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))
