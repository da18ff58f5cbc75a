"""The Merkle manifest against trees built plainly in memory, on made-up documents."""

from __future__ import annotations

from hashlib import sha256

from emporia.llm.manifest import verify_documents
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, leaf string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][k: k + 2]) for k in range(0, len(out[-1]), 2)])
    return out


def proof(tree: list[list[str]], place: int) -> list[tuple[bool, str]]:
    """Whether the sibling is a left one, and its digest, on every level."""
    return [((place >> k) % 2 == 1, "".join(level[(place >> k) ^ 1: ((place >> k) ^ 1) + 1])) for k, level in enumerate(tree[:-1])]


def test_manifest_equals_plain_trees(spark):
    rows = [(k * k - 900, "s", ("de", "en", "en", "é", None)[k % 5], k, f"text {k}") for k in range(2600)]
    rows += [(5, None, "single", None, None), (None, "s", "en", 1, ""), (2**62, "s", "en", 3, "far"), (-2**62, "s", "en", 3, "far")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    changed = table.withColumn("text", F.when(F.col("n_chars") % 10 == 3, "forged").otherwise(F.col("text")))
    received = changed.filter("coalesce(n_chars, 0) <> 20").union(changed.limit(1).withColumn("doc_id", F.lit(77_777_777)))
    got = {r.leaf: r for r in verify_documents(table.union(table.limit(9)), received).collect()}

    by_language: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        by_language.setdefault(row[2], []).append(row)
    languages = sorted(by_language, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: levels([leaf(r) for r in by_language[v]]) for v in languages}
    top = levels([trees[v][-1][0] for v in languages])
    assert len(got) == len(rows) + 1
    for number, language in enumerate(languages):
        for place, row in enumerate(by_language[language]):
            path = proof(trees[language], place) + proof(top, number)
            r = got[leaf(row)]
            assert (r.doc_id, r.subroot, r.root) == (row[0], trees[language][-1][0], top[-1][0])
            assert r.proof_sha256 == h(*(other for _, other in path))
            node = leaf((*row[:4], "forged")) if row[3] is not None and row[3] % 10 == 3 else leaf(row)
            for left, other in path:
                node = h(other, node) if left else h(node, other)
            assert r.folded_root == (None if row[3] == 20 else node)
            assert r.verified == (row[3] is None or row[3] % 10 != 3 and row[3] != 20)
    unknown = got[None]
    assert (unknown.doc_id, unknown.proof_sha256, unknown.verified) == (77_777_777, None, False)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert verify_documents(empty, empty).count() == 0
