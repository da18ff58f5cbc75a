"""Audience overlap against exact counts, and tables replaced by newer exports."""

from __future__ import annotations

import uuid

import pytest

from emporia.plans import audiences
from emporia.plans.clickstream import parse_clickstream
from emporia.plans.replace import Exports
from emporia.sources.tables import Lakehouse, read_source
from tests.oracle import duckdb_result


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_overlaps_are_near_exact_counts(spark, request, scratch_dir, folder):
    source_dir = request.getfixturevalue(folder)
    lake = Lakehouse(spark, scratch_dir, prefix=f"audience_{uuid.uuid4().hex[:8]}_")
    got = audiences.run_audience_overlap(spark, source_dir, lake).toPandas().set_index(["audience_a", "audience_b"]).sort_index()
    want = duckdb_result(audiences.AUDIENCE_OVERLAP_EXACT_SQL, source_dir).set_index(["audience_a", "audience_b"]).sort_index()
    assert list(got.index) == list(want.index) and len(got) > 3
    for column in want.columns:
        assert ((got[column] - want[column]).abs() <= 0.05 * want.users_either).all(), column


def test_months_are_added_to_stored_summaries(spark, sf_mid, scratch_dir):
    lake = Lakehouse(spark, scratch_dir, prefix=f"months_{uuid.uuid4().hex[:8]}_")
    events = parse_clickstream(read_source(spark, sf_mid, "clickstream")).filter("event_time IS NOT NULL")
    for part in ("event_time < '2024-04-01'", "event_time >= '2024-04-01'"):
        audiences.add_to_audiences(lake, events.filter(part))
    parts = audiences.audience_overlap(lake.read(*audiences.SUMMARIES)).collect()
    assert sorted(parts) == sorted(audiences.audience_overlap(audiences.audience_summaries(events)).collect())


def test_exports_are_replaced_together_and_restored(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir, prefix=f"exports_{uuid.uuid4().hex[:8]}_")
    exports = Exports(lake)

    def counts():
        return [lake.read("bronze", name).count() for name in ("a", "b")]

    with pytest.raises(ValueError, match="no earlier export"):
        exports.restore()
    exports.replace({"a": spark.range(3), "b": spark.range(4)})
    with pytest.raises(Exception, match="stopped"):
        exports.replace({"a": spark.range(30), "b": spark.range(4).selectExpr("id + raise_error('stopped') AS id")})
    assert counts() == [3, 4]
    exports.replace({"a": spark.range(5)})
    assert counts() == [5, 4]
    exports.restore()
    assert counts() == [3, 4]
    exports.restore()
    assert counts() == [5, 4]
    # A load that was killed after it began to count is finished by the next call.
    lake.publish("bronze", "a", exports.history()[0]["a"])
    Exports(lake).settle()
    assert counts() == [5, 4]
