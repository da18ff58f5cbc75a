"""Incremental refresh against full builds from all rows received so far."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from emporia.plans import gold, refresh, silver
from emporia.sources.tables import Lakehouse, read_source
from tests.oracle import rows_of

#: Rows of one order come together; all others are dealt by their place, so repeated rows come in different rounds.
ORDER_TABLES = ("shop_orders", "order_lines", "order_payments", "order_reviews")


def dealt(spark, source_dir, rounds):
    """The source tables split into rounds."""
    out = [{} for _ in range(rounds)]
    for name in refresh.BRONZE_TABLES:
        rows = read_source(spark, source_dir, name)
        key = F.xxhash64("order_id") if name in ORDER_TABLES else F.monotonically_increasing_id()
        rows = rows.withColumn("_n", F.pmod(key, F.lit(rounds)))
        for k in range(rounds):
            out[k][name] = rows.filter(F.col("_n") == k).drop("_n")
    return out


def full_build(spark, source_dir, root, prefix):
    lake = Lakehouse(spark, root, prefix)
    silver.build_silver(spark, source_dir, lake)
    gold.build_gold(spark, source_dir, lake)
    return lake


def same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    assert list(pa.columns) == list(pb.columns)
    assert rows_of(pa, list(pa.columns)) == rows_of(pb, list(pb.columns))


def test_rounds_end_like_a_full_build(spark, sf_small, scratch_dir, monkeypatch):
    tag = uuid.uuid4().hex[:8]
    lake = Lakehouse(spark, f"{scratch_dir}/lake", prefix=f"steps_{tag}_")
    parts = dealt(spark, sf_small, 3)
    before = sorted(refresh.refresh(spark, parts[0], "round 0", lake).collect())

    with monkeypatch.context() as broken:
        def stop(*_):
            raise RuntimeError("stopped")
        broken.setattr(gold, "assert_valid", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh(spark, parts[1], "round 1", lake)
    assert sorted(lake.read("gold", "mart_customer_360").collect()) == before  # a failed round changes nothing

    for k in (1, 2, 1):  # a round counts once
        refresh.refresh(spark, parts[k], f"round {k}", lake)
    full = full_build(spark, sf_small, f"{scratch_dir}/full", f"full_{tag}_")
    for layer, names in (("silver", silver.SILVER_TABLES), ("gold", gold.GOLD_TABLES)):
        for name in names:
            try:
                same(lake.read(layer, name), full.read(layer, name))
            except AssertionError as differs:
                raise AssertionError(name) from differs
    assert lake.read("bronze", "bronze_clickstream_json").count() == read_source(spark, sf_small, "clickstream").count()


def test_large_rounds_rebuild_what_small_ones_carry_over(spark, sf_small, scratch_dir, monkeypatch):
    parts, lakes = dealt(spark, sf_small, 2), {}

    def refreshed(name):
        lakes[name] = Lakehouse(spark, f"{scratch_dir}/{name}", prefix=f"{name}_{uuid.uuid4().hex[:8]}_")
        for k, landed in enumerate(parts):
            refresh.refresh(spark, landed, f"round {k}", lakes[name])

    with monkeypatch.context() as small:
        small.setattr(refresh, "WHOLE_FROM", 2)
        refreshed("carried")

    def join(*_):
        raise AssertionError("a large round was joined with the touched keys")
    monkeypatch.setattr(refresh, "among", join)
    refreshed("rebuilt")
    for layer, names in (("silver", silver.SILVER_TABLES), ("gold", gold.GOLD_TABLES)):
        for name in names:
            same(lakes["carried"].read(layer, name), lakes["rebuilt"].read(layer, name))
