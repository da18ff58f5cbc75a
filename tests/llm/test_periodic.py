"""Periodic runs against a search over all periods, on made-up letter sequences."""

from __future__ import annotations

import hashlib
import random

from emporia.llm.periodic import find_runs, runs_of_texts, summarize_runs

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def every_run(words: list, shortest: int = 2) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, each period tried at every place."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start >= q:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items() if e - s >= shortest), key=lambda r: (r[0], r[2]))


def sequences(draw: random.Random) -> list[str]:
    """Sequences rich in repetition: famous ones, random ones, and repeated pieces with and without faults."""
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    out = [fibonacci[-1], "".join("ab"[bin(k).count("1") % 2] for k in range(260)), "a" * 90 + "b" + "a" * 70, "ab" * 40 + "a" + "ab" * 37]
    for _ in range(60):
        piece = "".join(draw.choices("abc"[:draw.randint(1, 3)], k=draw.randint(1, 70)))
        text = list(piece * draw.randint(1, 5))
        for _ in range(draw.randint(0, 2)):
            text[draw.randrange(len(text))] = "z"
        out.append("".join(text) + draw.choice(out)[: draw.randint(0, 90)])
    return out


def test_finds_every_run_of_every_period():
    texts = sequences(random.Random(5))
    own, _ = runs_of_texts([[c.encode() for c in text] for text in texts], 2)
    for text, runs in zip(texts, own, strict=True):
        assert [(s, e - s, q) for s, e, q in runs.tolist()] == every_run(list(text))


def test_runs_of_documents(spark):
    rows = [(k, " \t".join(text)) for k, text in enumerate(sequences(random.Random(6)))]
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "word"), (None, "x y " * 30), (3, rows[3][1]), (1004, "no repeats here é " + "w" * 9000)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = find_runs(table)
    assert sorted(map(repr, summarize_runs(found).collect())) == sorted(map(repr, summarize_runs(find_runs(table.repartition(1))).collect()))
    summary = {(r.doc_id, r.collapsed_sha256): r for r in summarize_runs(found).collect()}
    assert found.count() == len(rows)
    for doc_id, text in rows:
        words = (text or "").split()
        runs = every_run(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = summary[doc_id, hashlib.sha256(left.encode()).hexdigest()]
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
    assert summarize_runs(find_runs(table.limit(0))).count() == 0
