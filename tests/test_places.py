"""Nearest sellers and city repair against all pairs."""

from __future__ import annotations

import pytest

from emporia.plans import places
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_nearest_sellers_match_all_pairs(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same(places.run_nearest_sellers(spark, source_dir), places.NEAREST_SELLERS_SQL, source_dir)


def test_sellers_across_cube_borders_and_at_one_point(spark):
    # Made-up places around the corner of four cubes, with one far away; seven sellers share a point.
    spots = {"a": (0.001, -60.0), "b": (-0.001, -60.0), "c": (-0.002, -60.001), "far": (-34.0, -31.0)}
    geo = spark.createDataFrame([(z, lat, lng, "x", "AM") for z, (lat, lng) in spots.items()],
                                "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string")
    sellers = spark.createDataFrame([(f"s{i}", "b") for i in range(7)] + [("t", "a"), ("u", "nowhere"), ("v", None)], "seller_id string, seller_zip_code_prefix string")
    got = {}
    for r in places.nearest_sellers(geo, sellers).orderBy("zip_prefix", "rank").collect():
        got.setdefault(r.zip_prefix, []).append(r.seller_id)
    assert got == {"a": ["t", "s0", "s1", "s2", "s3"], **{z: ["s0", "s1", "s2", "s3", "s4"] for z in ("b", "c", "far")}}
    assert places.nearest_sellers(geo, sellers.filter("seller_id = 't'")).count() == 4
    assert places.nearest_sellers(geo, sellers.limit(0)).count() == 0


def test_cities_are_repaired_within_their_state(spark):
    # Made-up spellings.
    geo = spark.createDataFrame([("SP", "São Paulo")] * 3 + [("SP", "Santos"), ("SP", "Santo"), ("SP", "Santo"), ("RJ", "Rio"), ("RJ", ""), ("RJ", "Ab")],
                                "geolocation_state string, geolocation_city string")
    typed = [("1", "SP", "sao paulo"), ("2", "SP", "soa paulo"), ("3", "SP", "santoz"), ("4", "RJ", "santos"), ("5", "RJ", ""), ("6", "RJ", "roi"),
             ("7", None, "rio"), ("8", "SP", None), ("9", "SP", "sa paul"), ("10", "SP", "xa palo"), ("11", "SP", "soa paulo"), ("12", "SP", "s" * 400)]
    got = {r.customer_id: (r.city, r.edits) for r in places.repair_city_names(
        spark.createDataFrame(typed, "customer_id string, state string, typed_city string"), geo).collect()}
    assert got == {"1": ("sao paulo", 0), "2": ("sao paulo", 2), "3": ("santo", 1), "4": (None, None), "5": ("ab", 2), "6": ("rio", 2), "7": (None, None),
                   "8": (None, None), "9": ("sao paulo", 2), "10": (None, None), "11": ("sao paulo", 2), "12": (None, None)}
