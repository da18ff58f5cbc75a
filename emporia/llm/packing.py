"""Packing tokenized documents into fixed-length training sequences.

Partitions pack their pieces best-fit first.  Nearly full bins are final; the
underfull ones become items of the next round, which packs them in fewer
partitions, until one block holds what is left or a round no longer helps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import staged, text_slices
from emporia.llm.tokens import encode, tokenizer_file

END_ID = 2
#: Items that one task packs at a time; bounds its memory.
BLOCK_ITEMS = 200_000


def piece_lengths(total: int, length: int) -> list[int]:
    """Cut a document of ``total`` tokens into full pieces, the shorter one first."""
    first = total % length
    return ([first] if first else []) + [length] * (total // length)


def token_pieces(documents: DataFrame, length: int, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Tokenize every text, end it with the end id, and cut it into pieces of at most ``length`` ids.

    Null texts count as empty and give one piece with the end id alone.
    ``keep_ids`` adds the ids themselves.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encode(text or "", tokenizer), END_ID).astype("<u4")
                start = 0
                for number, n in enumerate(piece_lengths(len(ids), length)):
                    own = ids[start: start + n]
                    rows.append((doc, number, start, n, zlib.crc32(own.tobytes()), own if keep_ids else None))
                    start += n
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=False)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                arrays.append(pa.array([x.astype(np.int32) for x in columns[5]], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of every item: longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has r tokens left
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        with_room[room - need].append(chosen)
        rooms |= 1 << (room - need)
    return bins


def packed_round(items: DataFrame, length: int) -> DataFrame:
    """Best-fit the items of each partition; a bin lists its members and their offsets."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ITEMS:
                yield from packed(held)
                held = []
        if held:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        fill = table["fill"].to_numpy()
        bins = best_fit(fill, length)
        order = np.argsort(bins, kind="stable")
        sorted_fill, sorted_bins = fill[order], bins[order]
        first = np.flatnonzero(np.r_[True, sorted_bins[1:] != sorted_bins[:-1]]) if len(order) else np.zeros(0, np.int64)
        before = np.cumsum(sorted_fill) - sorted_fill
        shift = before - np.repeat(before[first], np.diff(np.r_[first, len(order)]))
        members = table["members"].combine_chunks().take(pa.array(order))
        offsets = table["offsets"].combine_chunks().take(pa.array(order))
        sizes = np.diff(members.offsets.to_numpy())
        ends = np.r_[0, np.cumsum(sizes)]
        borders = pa.array(ends[np.r_[first, len(order)]].astype(np.int32))
        moved = offsets.flatten().to_numpy() + np.repeat(shift, sizes).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.add.reduceat(sorted_fill, first) if len(first) else sorted_fill),
             pa.ListArray.from_arrays(borders, members.flatten()),
             pa.ListArray.from_arrays(borders, pa.array(moved))], ["fill", "members", "offsets"])

    return items.mapInArrow(pack, "fill long, members array<long>, offsets array<int>")


def pack_pieces(pieces: DataFrame, length: int, spare: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece so that few sequences of ``length`` tokens are needed.

    ``pieces`` needs a ``length`` column of 1 to ``length`` tokens.  Bins with at
    most ``spare`` tokens left are final at once.  A task sees at most a block of
    slim items, however many pieces there are; nothing is left out.
    """
    numbered = staged(pieces.withColumn("_item", F.monotonically_increasing_id()))
    full = numbered.filter(F.col("length") >= length).select(
        F.col("_item"), F.col("_item").alias("sequence_id"), F.lit(0).alias("offset"))
    items = numbered.filter(F.col("length") < length).select(
        F.col("length").cast("long").alias("fill"), F.array("_item").alias("members"), F.array(F.lit(0)).alias("offsets"))
    closed, left = [], None
    while True:
        rounds = staged(packed_round(items, length))
        opened = rounds.filter(F.col("fill") < length - spare)
        count = opened.count()
        done = left is not None and (left <= BLOCK_ITEMS or count > 0.98 * left)
        closed.append(rounds if done else rounds.filter(F.col("fill") >= length - spare))
        if done or not count:
            break
        left = count
        items = opened.repartition(-(-count // BLOCK_ITEMS))
    placed = full
    for part in closed:
        placed = placed.unionByName(
            part.select(F.element_at("members", 1).alias("sequence_id"), F.explode(F.arrays_zip("members", "offsets")).alias("m"))
            .select(F.col("m.members").alias("_item"), "sequence_id", F.col("m.offsets").alias("offset")))
    return numbered.join(placed, "_item").drop("_item").withColumn("offset", F.col("offset").cast("long"))


def run_pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 1024 tokens."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    packed = pack_pieces(token_pieces(documents, 1024, tokenizer_file()), 1024)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
