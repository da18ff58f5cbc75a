"""The greatest inner products between two sets of vectors, without comparing all pairs.

An inner product is at most the product of both lengths.  So the long vectors
among the candidates are tried first, which gives every query a score that its
results reach at least, and from that the length below which no candidate can
matter.  Queries with like limits are put together, candidates of like length
too, and only blocks that can hold a result meet.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.indexing import global_position
from emporia.operators.ranking import top_n

BLOCK = 4096
#: Room for rounding when limits are compared.
SLACK = 1 - 1e-9


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _length(vector: str) -> F.Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def worth_comparing(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pairs of ``part`` and ``block`` in which a candidate is long enough for a query; one row per pair."""
    parts = queries.groupBy("part").agg(F.min("needed").alias("needed"))
    blocks = candidates.groupBy("block").agg(F.max("length").alias("longest"))
    return parts.join(F.broadcast(blocks), F.col("longest") >= F.col("needed")).select("part", "block")


def limited(queries: DataFrame, candidates: DataFrame, n: int, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Queries with ``floor`` (what their ``n`` results score at least), ``needed`` (length) and ``part``; candidates with ``length`` and ``block``."""
    candidates = global_position(candidates.withColumn("length", _length("features")), [F.desc("length"), "id"], "at")
    candidates = candidates.withColumn("block", F.floor(F.col("at") / block)).drop("at")
    longest = [row.features for row in candidates.filter("block = 0").select("features").collect()]  # one block at most
    first = np.array(longest, dtype=np.float64)

    def limits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                rows = batch.iloc[start:start + 1024]
                vectors = _matrix(rows["features"])
                if len(first) < n:
                    floor, needed = np.full(len(rows), -np.inf), np.zeros(len(rows))
                else:
                    floor = np.partition(vectors @ first.T, len(first) - n, axis=1)[:, len(first) - n]
                    lengths = np.linalg.norm(vectors, axis=1)
                    # Without a direction, all candidates are equal and the first block will do.
                    needed = np.divide(floor, lengths, out=np.full(len(rows), np.linalg.norm(first[0])), where=lengths > 0)
                yield rows.assign(floor=floor, needed=needed * SLACK)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema)
    queries = global_position(queries.mapInPandas(limits, f"{kinds}, floor double, needed double"), ["needed", "id"], "at")
    return queries.withColumn("part", F.floor(F.col("at") / block)).drop("at"), candidates


def greatest_products(queries: DataFrame, candidates: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """For each query the ``n`` candidates with the greatest inner product, as ``query``, ``candidate``, ``score`` and ``rank``.

    Both tables have an ``id`` (int) and ``features`` (array of numbers).  Equal scores rank by candidate id.
    """
    queries, candidates = limited(queries, candidates, n, block)
    pairs = worth_comparing(queries, candidates).checkpoint()

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("id")
        ids, scores = right["id"].to_numpy(), _matrix(left["features"]) @ _matrix(right["features"]).T
        floor = left["floor"].to_numpy()
        row, column = np.nonzero(scores >= (floor - np.abs(floor) * (1 - SLACK))[:, None])
        score = scores[row, column]
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < n
        return pd.DataFrame({"query": left["id"].to_numpy()[row[best]], "candidate": ids[column[best]], "score": score[best]})

    keys = ["part", "block"]
    left = queries.join(F.broadcast(pairs), "part").select(*keys, "id", "features", "floor")
    right = candidates.join(F.broadcast(pairs), "block").select(*keys, "id", "features")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query int, candidate int, score double")
    return top_n(found, ["query"], [F.desc("score"), F.col("candidate")], n)
