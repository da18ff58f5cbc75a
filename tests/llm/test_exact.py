"""Exact deduplication against groups formed in memory, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from emporia.llm.exact import deduplicate

SCHEMA = "doc_id long, text string, digest string, rows long"
TEXTS = [None, "", " ", "a", "a ", "A", "é", "é", "long " * 20_000, "long " * 20_000 + "x"]


def rows_of(first: int, n: int) -> list[tuple]:
    """Every third row has the same text, the others one of a few or their own."""
    return [(first + k, "hot" if k % 3 == 0 else TEXTS[k % 10] if k % 7 else f"own {k}", "x", 5) for k in range(n)]


def expected(rows: list[tuple]) -> dict[int, tuple]:
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_groups_of_equal_texts(spark, scratch_dir, digest_bytes):
    # With one byte of digest, many differing texts share theirs.
    rows = rows_of(0, 900)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch_dir}/t")
    got = deduplicate(spark, f"{scratch_dir}/t", digest_bytes=digest_bytes).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)


def test_later_files_join_known_texts(spark, scratch_dir):
    first, later = rows_of(0, 50), rows_of(1000, 70)
    spark.createDataFrame(first, SCHEMA).write.parquet(f"{scratch_dir}/t")
    deduplicate(spark, f"{scratch_dir}/t", f"{scratch_dir}/state")
    spark.createDataFrame(later, SCHEMA).write.mode("append").parquet(f"{scratch_dir}/t")
    for _ in range(2):  # a call without new files changes nothing
        got = deduplicate(spark, f"{scratch_dir}/t", f"{scratch_dir}/state").collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(first + later)


def test_repeated_rows_null_ids_and_an_empty_table(spark, scratch_dir):
    rows = [(None, "a", "x", 1), (None, "a", "x", 1), (None, "b", "x", 1), (3, "b", "x", 1), (4, "c", "x", 1), (4, "c", "x", 1)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/t")
    got = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in deduplicate(spark, f"{scratch_dir}/t").collect()), key=repr)
    assert got == [(0, 3, 2, False), (0, None, 2, False), (0, None, 2, True), (3, 3, 2, True), (4, 4, 2, False), (4, 4, 2, True)]
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/none")
    assert deduplicate(spark, f"{scratch_dir}/none").count() == 0
