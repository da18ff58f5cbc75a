"""Retail and data-quality jobs against reference SQL; basket mining against a brute-force count."""

from __future__ import annotations

import itertools

import pytest

from emporia.plans import quality, retail
from emporia.sources.tables import read_source
from tests.oracle import assert_same

CASES = [
    (retail.run_retail_unify_sheets, retail.RETAIL_UNIFY_SHEETS_SQL),
    (retail.run_retail_invoice_totals, retail.RETAIL_INVOICE_TOTALS_SQL),
    (retail.run_retail_product_master, retail.RETAIL_PRODUCT_MASTER_SQL),
    (retail.run_retail_country_monthly, retail.RETAIL_COUNTRY_MONTHLY_SQL),
    (retail.run_retail_customer_summary, retail.RETAIL_CUSTOMER_SUMMARY_SQL),
    (quality.run_quality_report, quality.QUALITY_REPORT_SQL),
    (quality.run_clickstream_quality, quality.CLICKSTREAM_QUALITY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _brute_force_itemsets(basket_sets: list[frozenset], min_support: float) -> dict[tuple, int]:
    """Exhaustive count over every candidate that could be frequent.

    With a minimum count of at least 2, a frequent itemset lies inside the
    intersection of two baskets that hold it, so the candidates are all
    subsets of pairwise intersections; each is counted against every basket.
    """
    n = len(basket_sets)
    need = min_support * n
    assert need > 1, "the candidate rule needs a minimum count of at least 2"
    candidates: set[tuple] = set()
    for a, b in itertools.combinations(basket_sets, 2):
        common = sorted(a & b)
        for size in range(1, len(common) + 1):
            candidates.update(itertools.combinations(common, size))
    counts = {c: sum(1 for b in basket_sets if b.issuperset(c)) for c in candidates}
    return {c: k for c, k in counts.items() if k >= need}


def test_frequent_itemsets_match_brute_force(spark, sf_mid):
    lines = read_source(spark, sf_mid, "retail_lines")
    baskets = [frozenset(r["items"]) for r in retail.baskets(lines).collect()]
    expected = _brute_force_itemsets(baskets, 0.01)
    got = {tuple(r["items"]): r["freq"] for r in retail.frequent_itemsets(lines, 0.01).collect()}
    assert got == expected
    assert any(len(k) >= 2 for k in got)


def test_association_rules_follow_definition(spark, sf_mid):
    lines = read_source(spark, sf_mid, "retail_lines")
    itemsets = retail.frequent_itemsets(lines, 0.01)
    freq = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    n = len(retail.baskets(lines).collect())
    expected = {}
    for items, f in freq.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(i for i in items if i != c)
            conf = f / freq[ante]
            if conf >= 0.3:
                expected[(ante, c)] = (f / n, conf, conf / (freq[(c,)] / n))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
           for r in retail.association_rules(itemsets, 0.3).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_min_count_is_exact():
    assert retail._min_count(300, 0.01) == 3
    assert retail._min_count(301, 0.01) == 4
    assert retail._min_count(100, 0.07) == 7
