"""Places: the sellers nearest to every postal prefix, and repair of misspelt cities.

Both are searches for close neighbours.  Neither compares all pairs: an index made
with DataFrame operations leads each row to the few others that can be close to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import clean_place, clean_state
from emporia.operators.dedupe import keep_greatest
from emporia.operators.ranking import hash_salt, top_n
from emporia.operators.scalars import attach_row
from emporia.plans import sqltext as sq
from emporia.plans.gold import DIM_GEOGRAPHY_SQL, geography_centres
from emporia.plans.marketplace import haversine_km
from emporia.session import use_utc
from emporia.sources.tables import read_source

# --------------------------------------------------------------------------- nearest sellers

#: Cubes are divided by this along each axis from one level to the next.
SPLIT = 4
#: Levels of cubes over the unit sphere; the smallest are about 3 km wide.
LEVELS = 6
#: Slack for rounding, in earth radii (under a centimetre).
SLACK = 1e-9

AXES = ("x", "y", "z")


def on_sphere(places: DataFrame) -> DataFrame:
    """Add the point of ``lat`` and ``lng`` on the unit sphere: straight distances there order like great-circle ones."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return places.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _width(level: int) -> float:
    return 2.0 / SPLIT ** level


def _cube(level: int) -> Column:
    """The cube of a level that holds a point."""
    return F.struct(*[F.least(F.floor((F.col(a) + 1) / _width(level)), F.lit(SPLIT ** level - 1)).cast("int").alias(a) for a in AXES])


def _reach(level: int, farthest: bool) -> Column:
    """Distance from a row's point to the nearest or farthest point of its ``cube``."""
    squares = []
    for a in AXES:
        low = F.col(f"cube.{a}") * _width(level) - 1 - F.col(a)
        high = low + _width(level)
        squares.append(F.pow(F.greatest(F.abs(low), F.abs(high)) if farthest else F.greatest(low, -high, F.lit(0.0)), 2))
    return F.sqrt(squares[0] + squares[1] + squares[2])


def nearest_sellers(geo_points: DataFrame, merchants: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sellers nearest to the centre of every postal prefix, with their distance.

    Sellers are counted in cubes of several sizes around the globe.  Every place
    starts with the largest cubes and keeps those that can hold one of its nearest
    sellers: the others begin beyond a distance within which ``n`` sellers are
    certain.  Only kept cubes are divided further, so a place looks at a few cubes
    of each size, near or far, in a crowded region or an empty one.

    Ties go to the smallest seller id.  Places and sellers without a centre are left out.
    """
    centres = geography_centres(geo_points).filter("lat IS NOT NULL AND lng IS NOT NULL").select("zip_prefix", "lat", "lng")
    places = on_sphere(centres).checkpoint()
    located = (keep_greatest(merchants, ["seller_id"]).select("seller_id", F.col("seller_zip_code_prefix").alias("zip_prefix"))
               .join(places, "zip_prefix").drop("zip_prefix"))
    # Of sellers at one point only the n first can be among the nearest of any place.
    sellers = top_n(located, ["lat", "lng"], [F.col("seller_id")], n, salt=hash_salt("seller_id")).drop("rank").checkpoint()

    # Once the largest cubes are known, at most SPLIT ** 3 of them, every place starts with all.
    first = sellers.groupBy(_cube(1).alias("cube")).agg(F.count(F.lit(1)).alias("sellers"))
    roots = first.agg(F.collect_list(F.struct("cube", "sellers")).alias("roots"))
    around = attach_row(places, roots).select(*places.columns, F.inline("roots"))
    for level in range(1, LEVELS + 1):
        if level > 1:
            inner = (sellers.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner"))
                     .agg(F.count(F.lit(1)).alias("sellers")))
            around = (around.drop("sellers").join(inner, "cube")
                      .select(*places.columns, F.col("inner").alias("cube"), "sellers"))
        outward = Window.partitionBy("zip_prefix").orderBy("far", "cube").rowsBetween(Window.unboundedPreceding, 0)
        enough = F.min(F.when(F.col("certain") >= n, F.col("far"))).over(Window.partitionBy("zip_prefix"))
        around = (around.withColumn("near", _reach(level, False)).withColumn("far", _reach(level, True))
                  .withColumn("certain", F.sum("sellers").over(outward)).withColumn("enough", enough)
                  .filter(F.col("enough").isNull() | (F.col("near") <= F.col("enough") + SLACK))
                  .select(*places.columns, "cube", "sellers"))
    candidates = (around.select("zip_prefix", "lat", "lng", "cube")
                  .join(sellers.select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"), _cube(LEVELS).alias("cube")), "cube")
                  .withColumn("distance_km", haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))))
    ranked = top_n(candidates, ["zip_prefix"], [F.col("distance_km"), F.col("seller_id")], n)
    return ranked.select("zip_prefix", F.col("rank").cast("int").alias("rank"), "seller_id", "distance_km")


# --------------------------------------------------------------------------- city names

def shortened(text: Column, deletions: int) -> Column:
    """Hashes of ``text`` and of all texts left when up to ``deletions`` of its characters are deleted."""
    def shorter(kept: Column, build) -> Column:
        # Deleting from left to right yields every choice of characters once.
        places = F.when(kept["next"] <= F.length(kept["text"]), F.sequence(kept["next"], F.length(kept["text"])))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: build(
            F.concat(F.substring(kept["text"], F.lit(1), i - 1), F.substring(kept["text"], i + 1, F.length(kept["text"]))), i))

    kept = F.array(F.struct(text.alias("text"), F.lit(1).alias("next")))
    hashes = [F.array(F.xxhash64(text))]
    for left in range(deletions - 1, -1, -1):
        hashes.append(F.flatten(F.transform(kept, lambda k: shorter(k, lambda t, i: F.xxhash64(t)))))
        if left:
            kept = F.flatten(F.transform(kept, lambda k: shorter(k, lambda t, i: F.struct(t.alias("text"), i.alias("next")))))
    return F.array_distinct(F.concat(*hashes))


def known_cities(geo_points: DataFrame) -> DataFrame:
    """Every city with its state and the number of points recorded for it."""
    return (geo_points.select(clean_state(F.col("geolocation_state")).alias("state"), clean_place(F.col("geolocation_city")).alias("city"))
            .filter("city <> ''").groupBy("state", "city").agg(F.count(F.lit(1)).alias("points")))


def repair_city_names(customers: DataFrame, geo_points: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each of ``customers`` (customer_id, state, typed_city) the known city of its state that is fewest edits away.

    An edit inserts, deletes or replaces a character.  Ties go to the city with more
    points, then to the smallest name; beyond ``max_edits`` there is no city.

    Two names within k edits share a text that is left when at most k characters are
    deleted from each, so a join on hashes of such texts finds every candidate.
    Each different spelling is looked up once, however many customers typed it.
    """
    known = known_cities(geo_points)
    typed = customers.select("state", "typed_city").distinct().join(
        known.select("state", F.col("city").alias("typed_city"), F.lit(True).alias("right")), ["state", "typed_city"], "left").checkpoint()
    wrong = typed.filter(F.col("right").isNull()).select("state", "typed_city", F.explode(shortened(F.col("typed_city"), max_edits)).alias("left_over"))
    index = known.select("state", "city", "points", F.explode(shortened(F.col("city"), max_edits)).alias("left_over"))
    edits = F.levenshtein("typed_city", "city")
    closest = (wrong.join(index, ["state", "left_over"]).withColumn("edits", edits).filter(F.col("edits") <= max_edits)
               .groupBy("state", "typed_city").agg(F.min(F.struct("edits", (-F.col("points")).alias("fewer"), "city")).alias("best"))
               .select("state", "typed_city", "best.city", "best.edits"))
    found = closest.unionByName(typed.filter("right").select("state", "typed_city", F.col("typed_city").alias("city"), F.lit(0).alias("edits")))
    return customers.join(found, ["state", "typed_city"], "left").select("customer_id", "state", "typed_city", "city", "edits")


# --------------------------------------------------------------------------- jobs

def run_nearest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return nearest_sellers(*[read_source(spark, source_dir, t) for t in ("geo_points", "merchants")])


# --------------------------------------------------------------------------- reference SQL

# All pairs of places and sellers, for small tables.
NEAREST_SELLERS_SQL = f"""
WITH centres AS (SELECT zip_prefix, lat, lng FROM ({DIM_GEOGRAPHY_SQL}) WHERE lat IS NOT NULL AND lng IS NOT NULL),
located AS (SELECT DISTINCT seller_id, lat AS slat, lng AS slng FROM merchants JOIN centres ON zip_prefix = seller_zip_code_prefix),
pairs AS (
  SELECT zip_prefix, seller_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(slat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(slat)) * pow(sin(radians(slng - lng) / 2), 2)))) AS distance_km
  FROM centres, located)
SELECT zip_prefix, CAST(row_number() OVER (PARTITION BY zip_prefix ORDER BY distance_km, seller_id) AS INTEGER) AS rank, seller_id, distance_km
FROM pairs QUALIFY rank <= 5
"""


def repair_city_names_sql(customers: str) -> str:
    """Every spelling compared with all cities of its state; ``customers`` is a query for (customer_id, state, typed_city)."""
    return f"""
WITH customers AS ({customers}),
known AS (SELECT {sq.clean_state('geolocation_state')} AS state, {sq.clean_place('geolocation_city')} AS city, count(*) AS points
          FROM geo_points GROUP BY 1, 2 HAVING city <> ''),
spellings AS (SELECT DISTINCT state, typed_city FROM customers),
best AS (SELECT s.state, s.typed_city, k.city, CAST(levenshtein(s.typed_city, k.city) AS INTEGER) AS edits
         FROM spellings s JOIN known k USING (state)
         QUALIFY row_number() OVER (PARTITION BY s.state, s.typed_city ORDER BY edits, points DESC, k.city) = 1)
SELECT customer_id, c.state, c.typed_city, b.city, b.edits
FROM customers c LEFT JOIN best b ON b.state = c.state AND b.typed_city = c.typed_city AND b.edits <= 2
"""
