"""Sparse text features for linear models: hashed word n-grams, each counted once per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import text_slices
from emporia.llm.words import LETTERS_AND_MARKS, buffers, distinct_per_document, runs, span_hashes, words_of

BITS = 20
#: Word beginnings of these many bytes are features too, so that inflected and compound words share some.
BEGINNINGS = (4, 6)


def document_features(texts: pa.Array, grams: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers below ``2**BITS`` of each document, and each document's first one.

    Words are lower-cased runs of letters or of marks, so ``end%%%`` has the words
    ``end`` and ``%%%``.  All n-grams up to ``grams`` words count, and so do the
    beginnings of words.  A word that follows itself has a feature of its own,
    whatever the word.
    """
    words = words_of(texts, lower=True, classes=LETTERS_AND_MARKS)
    owner = words.document()
    owners, values = [], []
    for n in range(1, grams + 1):
        found = runs(words.hashes, n)
        own = owner[: len(found)] == owner[n - 1:][: len(found)]
        owners.append(owner[: len(found)][own])
        values.append(found[own] >> np.uint64(64 - BITS))
    twice = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
    owners.append(owner[twice])
    values.append(np.ones(len(twice), np.uint64))
    data = buffers(texts)[0]
    for size in BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts > size)
        owners.append(owner[long])
        values.append(span_hashes(data, words.starts[long], words.starts[long] + size, lower=True) >> np.uint64(64 - BITS))
    features, first = distinct_per_document(np.concatenate(owners), np.concatenate(values), len(texts))
    return features.astype(np.int32), first


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each document's values; 0 for a document without any."""
    total = np.r_[0.0, np.cumsum(values, dtype=np.float64)]
    return total[first[1:]] - total[first[:-1]]


def labelled_features(documents: DataFrame, labels: DataFrame, label: str, grams: int, most_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, first feature and label of a sample of about ``most_rows`` labelled documents at most.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Rows without label or id are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna()
    count = max(1, known.count())
    rows = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, most_rows / count) * (1 << 30)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, first = document_features(batch.column(1), grams)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(features))],
                ["doc_id", "label", "features"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    table = (texts.join(F.broadcast(rows), "doc_id")  # bounded by most_rows
             .mapInArrow(extract, "doc_id long, label int, features array<int>").toArrow().sort_by("doc_id"))
    lists = table["features"].combine_chunks()
    size = np.asarray(lists.value_lengths()).astype(np.int64)
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(size)], table["label"].to_numpy()


def scored(documents: DataFrame, grams: int, score: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]], names: str) -> DataFrame:
    """``doc_id`` and the model's columns for every document; ``score`` gets features and first features of a batch."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = score(*document_features(batch.column(1), grams))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.values())], ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(apply, f"doc_id long, {names}")


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum: rows that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
