"""Segments (stability law), recommendations (shape) and the orders merge (result and idempotence)."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from emporia.operators.products import greatest_products, limited, worth_comparing
from emporia.plans import models, upsert
from emporia.plans.marketplace import _mart
from emporia.sources.tables import Lakehouse, read_source


def test_segments_are_a_stable_clustering(spark, sf_mid):
    feats = models.segment_features(_mart(spark, sf_mid))
    seg = models.customer_segments(_mart(spark, sf_mid))
    rows = feats.join(seg, "customer_key").collect()
    assert len(rows) == feats.count() == seg.count()
    k = 4
    members = {i: [r for r in rows if r.segment == i] for i in range(k)}
    assert all(members[i] for i in range(k)), "a segment is empty"
    centres = {i: [sum(r[f] for r in members[i]) / len(members[i]) for f in models.SEGMENT_FEATURES]
               for i in range(k)}
    for r in rows:
        d = [sum((r[f] - centres[i][j]) ** 2 for j, f in enumerate(models.SEGMENT_FEATURES)) for i in range(k)]
        best = min(range(k), key=lambda i: (d[i], i))
        assert math.isclose(d[best], d[r.segment], rel_tol=1e-9, abs_tol=1e-12), (r.customer_key, d, r.segment)


def test_recommendations_shape(spark, sf_mid):
    recs = models.run_product_recommendations(spark, sf_mid)
    rows = recs.collect()
    assert rows
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r)
    for user, rs in per_user.items():
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1))
        assert len(rs) <= 10
        assert len({r.product_id for r in rs}) == len(rs)


def _vectors(spark, count, seed, sign=0.0):
    """Random vectors, a few of them long and one without a direction."""
    draw = random.Random(seed)
    rows = [(i, [(draw.random() - sign) * (20 if i % 50 == 7 else 1) for _ in range(4)]) for i in range(count)]
    rows[3] = (3, [0.0] * 4)
    return spark.createDataFrame(rows, "id int, features array<float>")


def test_greatest_products_equal_a_full_search(spark):
    for sign in (0.0, 0.5):
        queries, candidates = _vectors(spark, 300, 1, sign), _vectors(spark, 500, 2, sign)
        found = {}
        for r in greatest_products(queries, candidates, 5, block=32).orderBy("query", "rank").collect():
            found.setdefault(r["query"], []).append(r)
        others = candidates.collect()
        for q in queries.collect():
            scores = sorted((sum(a * b for a, b in zip(q.features, c.features)) for c in others), reverse=True)[:5]
            assert [r["rank"] for r in found[q.id]] == [1, 2, 3, 4, 5]
            assert len({r.candidate for r in found[q.id]}) == 5
            assert all(math.isclose(r.score, s, rel_tol=1e-9, abs_tol=1e-9) for r, s in zip(found[q.id], scores))


def test_greatest_products_with_fewer_candidates_than_asked_for(spark):
    rows = greatest_products(_vectors(spark, 40, 1), _vectors(spark, 4, 2), 5, block=32).collect()
    assert len(rows) == 40 * 4


def test_greatest_products_leave_out_blocks_of_short_vectors(spark):
    queries, candidates = limited(_vectors(spark, 300, 1), _vectors(spark, 3200, 2), 5, block=32)
    assert worth_comparing(queries, candidates).count() < 10 * 100 / 4  # of 10 parts and 100 blocks


def test_orders_merge_restores_table_and_is_idempotent(spark, sf_mid):
    lake = Lakehouse(spark)
    merged = upsert.run_orders_upsert(spark, sf_mid, lake)
    orders = read_source(spark, sf_mid, "shop_orders").select(*upsert.ORDER_COLUMNS)
    assert merged.drop("merge_action").exceptAll(orders).count() == 0
    assert orders.exceptAll(merged.drop("merge_action")).count() == 0
    actions = {r.merge_action: r["count"] for r in merged.groupBy("merge_action").count().collect()}
    assert actions.get("inserted", 0) > 0 and actions.get("updated", 0) > 0 and actions.get("unchanged", 0) > 0
    batch = lake.read("staging", "orders_batch")
    again = upsert.apply_batch(lake, batch)
    assert again.filter(F.col("merge_action") != "unchanged").count() == 0
    assert again.drop("merge_action").exceptAll(orders).count() == 0


def test_address_history_merge_equals_full_build(spark, sf_mid):
    from emporia.plans import gold

    shoppers = read_source(spark, sf_mid, "shoppers")
    orders = read_source(spark, sf_mid, "shop_orders")
    cut = F.lit("2023-06-01").cast("timestamp")
    early = orders.filter(F.col("order_purchase_timestamp") < cut)
    late = orders.filter(F.col("order_purchase_timestamp") >= cut)
    history = gold.customer_address_history(shoppers, early)
    merged = gold.merge_address_history(history, shoppers, late)
    full = gold.customer_address_history(shoppers, orders)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    again = gold.merge_address_history(merged, shoppers, late)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0
    closed = history.filter("is_current").join(merged.filter("NOT is_current"),
                                               ["customer_key", "version", "valid_from"])
    assert closed.count() > 0
