"""Replay of quarantined events, and the marketplace copy for outside analysts."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emporia.plans import replay, share
from emporia.plans.clickstream import fact_customer_activity, run_silver_clickstream
from emporia.sources.tables import Lakehouse, read_source
from tests.oracle import assert_same, duckdb_result, rows_of


def new_lake(spark, folder):
    return Lakehouse(spark, f"{folder}/lake", prefix=f"case_{uuid.uuid4().hex[:8]}_")


def content(lake):
    tables = [lake.read(*t).toPandas() for t in (("silver", "silver_clickstream"), ("gold", "fact_customer_activity"), ("quarantine", "clickstream_bad_time"))]
    return [rows_of(t, sorted(t.columns)) for t in tables]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_replay_equals_a_full_build_and_recovers_once(spark, request, folder, scratch_dir):
    source_dir, lake = request.getfixturevalue(folder), new_lake(spark, scratch_dir)
    lake.write(fact_customer_activity(run_silver_clickstream(spark, source_dir, lake)), "gold", "fact_customer_activity")
    quarantined = lake.read("quarantine", "clickstream_bad_time")
    before = lake.folder("quarantine", "clickstream_bad_time")
    recovered = replay.replay_quarantine(lake)
    assert recovered.count() > 0
    assert_same(recovered, replay.REPLAY_QUARANTINE_SQL, source_dir)
    assert_same(lake.read("silver", "silver_clickstream"), replay.FULL_CLICKSTREAM_CTE + "SELECT * FROM silver", source_dir)
    full = spark.createDataFrame(duckdb_result(replay.FULL_CLICKSTREAM_CTE + "SELECT * FROM silver", source_dir))
    expected = fact_customer_activity(full).toPandas()
    assert content(lake)[1] == rows_of(expected, sorted(expected.columns))
    assert lake.read("quarantine", "clickstream_bad_time").filter("timestamp RLIKE '^[0-9]{10}$'").count() == 0

    once = content(lake)
    assert replay.replay_quarantine(lake).count() == 0 and content(lake) == once
    # As after a stop before the quarantine was emptied: the same events are found again and change nothing.
    assert quarantined.columns == lake.read("quarantine", "clickstream_bad_time").columns
    lake.publish("quarantine", "clickstream_bad_time", lake.path("quarantine", before))
    assert_same(replay.replay_quarantine(lake), replay.REPLAY_QUARANTINE_SQL, source_dir)
    assert content(lake) == once


def test_further_time_forms(spark):
    from emporia.functions import parse_further_event_time

    texts = ["2024/02/29 23:59:59", "2023/02/29 10:00:00", "2024/01/01 24:00:00", "0000000001", "123456789", "12345678901",
             "2024/01/01 10:00:00\n", " 1700000000", "2024/1/1 10:00:00", "", None]
    got = (spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
           .select(F.unix_seconds(parse_further_event_time(F.col("t")))).collect())
    assert [r[0] for r in got] == [1709251199, None, None, 1] + [None] * 7


def areas_by_recursion(homes, least):
    """Area by prefix: every group split as long as all its parts are large enough."""
    found = {}

    def split(group, done):
        parts = defaultdict(list)
        for prefix, person in group:
            parts[prefix[done: done + 1]].append((prefix, person))
        if done < 5 and all(len({person for _, person in part}) >= least for part in parts.values()):
            for part in parts.values():
                split(part, done + 1)
        else:
            found.update({prefix: prefix[:done] for prefix, _ in group})

    split(homes, 0)
    return found


def test_areas_equal_splitting_group_by_group(spark):
    # Made-up persons; some prefixes end early, are empty or null, and persons have several addresses.
    homes = [(f"{n * n % 7}{n % 3}{n % 2}{'4' * (n % 5)}"[: n % 9], f"p{n % 400}") for n in range(1500)] + [(None, "x"), (None, "y"), ("1", "x")]
    rows = spark.createDataFrame(homes, "customer_zip_code_prefix string, customer_unique_id string")
    for least in (1, 2, 10, 50, 1000):
        expected = areas_by_recursion([((z or "")[:5], p) for z, p in homes], least)
        assert {r.prefix: r.area for r in share.areas(rows, least).collect()} == expected


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_shared_copy_keeps_joins_and_hides_ids(spark, request, folder, scratch_dir):
    source_dir, lake = request.getfixturevalue(folder), new_lake(spark, scratch_dir)
    assert_same(share.run_share_marketplace_copy(spark, source_dir, lake), share.SHARE_MARKETPLACE_COPY_SQL, source_dir)
    original = {name: read_source(spark, source_dir, name) for name in share.IDS}
    copy = {name: lake.read("shared", name) for name in share.IDS}

    def joined(t):
        orders = t["shop_orders"].join(t["shoppers"], "customer_id")
        return [t[n].count() for n in share.IDS] + [orders.join(t[n], "order_id").count() for n in ("order_lines", "order_payments", "order_reviews")] + [
            t["clickstream"].join(t["shoppers"].select(F.col("customer_unique_id").alias("user_id")).distinct(), "user_id").count(),
            *[t[n].select(c).distinct().count() for n, ids in share.IDS.items() for c in ids]]

    assert joined(copy) == joined(original)
    for name, ids in share.IDS.items():
        assert not set(share.LEFT_OUT) & set(copy[name].columns)
        assert all(copy[name].join(original[name], c, "left_semi").count() == 0 for c in ids)


def test_sharing_an_empty_marketplace(spark, sf_small, scratch_dir):
    empty = {name: read_source(spark, sf_small, name).limit(0) for name in share.IDS}
    assert share.share_marketplace_copy(new_lake(spark, scratch_dir), empty).count() == 0
    with pytest.raises(ValueError):
        share.share_marketplace_copy(new_lake(spark, scratch_dir), empty, key="short")
