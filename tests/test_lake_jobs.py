"""Jobs that store tables: gold runners, layer setup, address history, bronze edge cases, streams and profiles."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from emporia.functions import clean_place
from emporia.operators.clustering import stable_kmeans
from emporia.plans import gold, quality
from emporia.plans.clickstream import silver_clickstream, time_to_first_purchase
from emporia.sources import landing
from emporia.sources.tables import Lakehouse, read_source


@pytest.mark.parametrize("name", ["dim_geography", "dim_seller", "dim_product", "fact_customer_activity"])
def test_gold_runner_leaves_its_table(spark, sf_small, name):
    returned = getattr(gold, f"run_{name}")(spark, sf_small)
    assert Lakehouse(spark).read("gold", name).count() == returned.count() > 0


def test_address_history_depends_on_its_input_only(spark, sf_small, sf_mid):
    for folder in (sf_small, sf_mid, sf_small):
        got = gold.run_customer_address_history(spark, folder)
        want = gold.customer_address_history(read_source(spark, folder, "shoppers"), read_source(spark, folder, "shop_orders"))
        want = want.drop("first_customer_id")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_listing_of_a_root_with_scheme(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in/x")
    with open(f"{scratch_dir}/in/x/a.csv", "w") as file:
        file.write("a\n1\n")
    for root in (f"{scratch_dir}/in", f"file://{scratch_dir}/in/", f"file:{scratch_dir}/in"):
        assert [(r.folder, r.file_name) for r in landing.list_landing(spark, root).collect()] == [("x", "a.csv")]


def test_places_lose_accents_of_every_script(spark):
    names = spark.createDataFrame([("São  Paulo",), ("Αθήνα",), ("Йошкар",)], "x string")
    assert [r[0] for r in names.select(clean_place(F.col("x"))).collect()] == ["sao paulo", "αθηνα", "иошкар"]


def test_too_few_points_for_the_segments(spark):
    with pytest.raises(ValueError, match="distinct points"):
        stable_kmeans(spark.createDataFrame([(1.0,), (2.0,), (2.0,)], "x double"), ["x"], 4)


def clicks(path: str, rows: list[tuple[str, str]], age_days: int = 0) -> None:
    """Write made-up events (id, time) as a landing file of some age."""
    with open(path, "w") as file:
        for event, at in rows:
            file.write(json.dumps({"event_id": event, "user_id": "u", "event_type": "page_view", "timestamp": at}) + "\n")
    if age_days:
        os.utime(path, (os.path.getmtime(path) - 86_400 * age_days,) * 2)


def test_first_purchase_of_a_dominant_user(spark):
    rows = [(f"e{k:05d}", "big", "purchase" if k in (3500, 3900) else "page_view", None, f"2024-01-{1 + k // 200:02d}T{k % 200 // 9:02d}:{k % 60:02d}:00", None, None)
            for k in range(4000)]
    silver = silver_clickstream(spark.createDataFrame(rows, "event_id string, user_id string, event_type string, product_id string, timestamp string, device string, referrer string")).cache()
    got = time_to_first_purchase(silver).first()
    seen = sorted((r.event_time, r.event_id, r.event_type, r.session_key) for r in silver.collect())
    first = next(k for k, r in enumerate(seen) if r[2] == "purchase")
    assert (got.events_before, got.sessions_before) == (first, len({r[3] for r in seen[:first]}))


def test_column_profile(spark):
    df = spark.createDataFrame([("a", 1.0, ["x"]), (" ", None, ["x"]), (None, 3.0, None), ("a", 1.0, ["y"])], "t string, v double, l array<string>")
    got = {r.column_name: tuple(r)[2:] for r in quality.profile_table(df, "made_up").collect()}
    assert got == {"t": (4, 1, 1, 2, "a", " "), "v": (4, 1, 0, 2, "1.0", "3.0"), "l": (4, 1, 0, 2, None, None)}
