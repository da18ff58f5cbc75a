"""Periodic runs: stretches of words that repeat themselves two times or more, found exactly in every whole text.

A run of period ``q`` is a longest possible stretch in which words ``q`` apart are
equal, at least two periods long.  Short periods are compared directly.  Longer
ones are proposed scale by scale: at scale ``t`` a *synchronising set* holds the
places where a hash of ``t`` words is the least around; the choice depends on the
next ``2t`` words only, so a repeated stretch is marked in the same places each
time.  Two marks with equal words after them, ``3t`` to ``6t`` apart, propose their
distance as a period, and the words themselves confirm it.  Stretches that repeat
with a much shorter period hold no marks: they are runs found at an earlier scale,
and where two of them meet, their phases give the periods that no marks propose.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import text_slices
from emporia.llm.words import BASE, mix

#: Periods under this many words are compared directly; three times the first scale.
DIRECT = 12
NEVER = np.uint64(2**64 - 1)
#: Runs as rows of start, end (exclusive) and period.
NO_RUNS = np.zeros((0, 3), np.int64)


def equal_ahead(x: np.ndarray, i: int, j: int) -> int:
    """How many elements from ``i`` on equal those from ``j`` > ``i`` on."""
    total, size = 0, 64
    while j + total < len(x):
        b = x[j + total: j + total + size]
        differ = x[i + total: i + total + len(b)] != b
        k = int(differ.argmax())
        if differ[k]:
            return total + k
        total, size = total + len(b), 2 * size
    return total


def equal_behind(x: np.ndarray, i: int, j: int) -> int:
    """How many elements before ``i`` equal those before ``j`` > ``i``, going back."""
    total, size = 0, 64
    while total < i:
        low = max(0, i - total - size)
        a = x[low: i - total]
        differ = (a != x[j - i + low: j - total])[::-1]
        k = int(differ.argmax())
        if differ[k]:
            return total + k
        total, size = total + len(a), 2 * size
    return total


def direct_runs(x: np.ndarray, period: int) -> np.ndarray:
    """All stretches of one period, by comparing every word with the one a period later."""
    edges = np.flatnonzero(np.diff(x[:-period] == x[period:], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    long = end - start >= period
    return np.column_stack([start[long], end[long] + period, np.full(int(long.sum()), period)])


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, with its smallest period: multiples of a period show the same stretch again."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def marks(hashes: np.ndarray, t: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of scale ``t``, given the hash of every ``t`` words and the runs of shorter periods."""
    dense = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] - runs[:, 0] >= t) & (runs[:, 0] < len(hashes))]
    if len(dense):
        depth = np.zeros(len(hashes) + 1, np.int32)
        np.add.at(depth, dense[:, 0], 1)
        np.add.at(depth, dense[:, 1] - t + 1, -1)
        hashes = np.where(np.cumsum(depth[:-1]) > 0, NEVER, hashes)
    least, width = hashes, 1
    while width < t:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != NEVER) & ((least == hashes[: len(least)]) | (least == hashes[t: t + len(least)])))


def proposed_runs(x: np.ndarray, places: np.ndarray, contexts: np.ndarray, t: int) -> np.ndarray:
    """Runs of periods from ``3t`` to under ``6t`` that marks with equal contexts propose and the words confirm."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    pairs, step = [], 1
    while step < len(places):
        distance = places[step:] - places[:-step]
        near = np.flatnonzero((contexts[step:] == contexts[:-step]) & (distance < 6 * t))
        if not len(near):
            break
        near = near[distance[near] >= 3 * t]
        pairs.append(np.column_stack([distance[near], places[near]]))
        step += 1
    if not pairs:
        return NO_RUNS
    pairs = np.concatenate(pairs)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    # A mark whose context reaches the next one of the same distance lies in the same stretch.
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:, 0] != pairs[:-1, 0]) | (pairs[1:, 1] - pairs[:-1, 1] > 2 * t)
    found, known, reached = [], 0, 0
    for period, at in pairs[new].tolist():
        if period == known and at < reached:
            continue
        known, reached = period, at + equal_ahead(x, at, at + period)
        start = at - equal_behind(x, at, at + period)
        if reached - start >= period:
            found.append((start, reached + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def meeting_runs(x: np.ndarray, runs: np.ndarray, low: int, high: int) -> np.ndarray:
    """Runs of long periods where two runs of one period from ``low`` to under ``high`` meet.

    A long run with just one break in its inner rhythm has no two marks alike.  Its
    period shifts the first of the two onto the second, so all candidates are one
    phase plus multiples of the inner period.
    """
    inner = runs[(runs[:, 2] >= low) & (runs[:, 2] < high) & (runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2])]
    inner = inner[np.lexsort((inner[:, 0], inner[:, 2]))]
    meet = np.flatnonzero((inner[1:, 2] == inner[:-1, 2]) & (inner[1:, 0] <= inner[:-1, 1]))
    found = []
    for k in meet.tolist():
        (a, e, p), (f, b, _) = inner[k].tolist(), inner[k + 1].tolist()
        # The last place in the first run where the second one's first period stands: at most two periods back.
        back, root = x[e - 2 * p: e].tobytes(), x[f: f + p].tobytes()
        at = back.rfind(root)
        while at >= 0 and at % x.itemsize:
            at = back.rfind(root, 0, at + len(root) - 1)
        if at < 0:
            continue
        first = f - (e - 2 * p + at // x.itemsize)
        first += p * max(0, -(-(9 * p - first) // p))
        for period in range(first, min(e - a, b - f) + 1, p):
            start, end = f - period, e
            if start <= a or e + period >= b:
                at = max(start, a)
                start, end = at - equal_behind(x, at, at + period), at + equal_ahead(x, at, at + period)
            if end - start >= period:
                found.append((start, end + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def all_runs(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of texts, longest text first, each followed by an element found nowhere else.

    Rows of start, end and smallest period, two periods long or more; none passes a text's end.
    """
    ends = np.cumsum(sizes + 1)

    def reach(words: int) -> int:
        """End of the last text with at least so many words."""
        texts = int(np.searchsorted(-sizes, -words, "right"))
        return int(ends[texts - 1]) if texts else 0

    runs = np.concatenate([NO_RUNS, *(direct_runs(x[: reach(2 * q)], q) for q in range(1, DIRECT) if reach(2 * q))])
    runs = smallest_periods(runs)
    runs = np.concatenate([runs, meeting_runs(x, runs, 1, DIRECT)])
    names, t = mix((x.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)), 1
    while (n := reach(6 * t)) or t < DIRECT // 3:
        if not n:
            break
        names = names[: n - t + 1]
        wider = mix(names[:-t] * np.uint64(BASE) + names[t:])
        if t >= DIRECT // 3:
            places = marks(names, t, runs)
            runs = smallest_periods(np.concatenate([runs, proposed_runs(x[:n], places, wider[places], t)]))
            runs = np.concatenate([runs, meeting_runs(x, runs, 3 * t, 6 * t)])
        names, t = wider, 2 * t
    return smallest_periods(runs)


def runs_of_texts(texts: list[list[bytes]], shortest: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For every list of words: its runs of at least ``shortest`` words, by start and period, and which words stay.

    A word goes if a run holds it after the run's first period.
    """
    sizes = np.array([len(words) for words in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    longest_first = chain.from_iterable(texts[k] for k in order.tolist())
    numbers = pa.array(list(longest_first), pa.binary()).dictionary_encode().indices.to_numpy()
    ends = np.cumsum(sizes[order] + 1)
    x = np.empty(len(numbers) + len(texts), np.int64)
    inside = np.ones(len(x), bool)
    inside[ends - 1] = False
    x[inside] = numbers
    x[~inside] = len(x) + np.arange(len(texts))
    runs = all_runs(x, sizes[order])
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    depth = np.zeros(len(x) + 1, np.int32)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    stays = np.cumsum(depth[:-1]) == 0
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    borders = np.searchsorted(runs[:, 0], ends)
    own: list[np.ndarray] = [NO_RUNS] * len(texts)
    kept: list[np.ndarray] = [stays[:0]] * len(texts)
    first = begin = 0
    for k, end, border in zip(order.tolist(), ends.tolist(), borders.tolist(), strict=True):
        own[k], kept[k] = runs[first:border] - [begin, begin, 0], stays[begin: end - 1]
        first, begin = border, end
    return own, kept


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """Every document's runs of at least ``shortest`` words, and its text with each run cut to its first period.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` lists start,
    length and smallest period by start and then period; ``collapsed`` joins the words
    left by one space.  A null or blank text has no runs and an empty ``collapsed``; a
    null id and repeated rows pass like any others; other columns are not returned.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [(text or "").encode().split() for text in batch.column(1).to_pylist()]
            own, kept = runs_of_texts(texts, shortest)
            table = np.concatenate(own)
            flat = pa.StructArray.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1] - table[:, 0]), pa.array(table[:, 2])], fields=list(RUN))
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in own])]).astype(np.int32)
            collapsed = [b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays).tolist()])
                         for words, stays in zip(texts, kept, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per document of ``find_runs``: number of runs, the longest one, and digests of all runs and of the text left.

    Of runs of equal length the first is the longest one, then that of the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
