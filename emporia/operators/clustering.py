"""K-means run to a stable assignment.

Spark ML's k-means (k-means|| seeding, distributed Lloyd steps) gives the
starting centres.  Lloyd steps then continue with plain DataFrame
aggregations until an assignment reproduces itself: every point is nearest
(ties to the lowest segment) to the mean of its own segment.  Each round is
one aggregation (k means) and one counting pass; only the k centres travel to
the driver, never the points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sq_dist(features: Sequence[str], centre: Sequence[float]) -> Column:
    return sum((F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v))) for f, v in zip(features, centre))


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance; ties go to the lowest index."""
    if len(centres) == 1:
        return F.lit(0)
    dists = [F.struct(_sq_dist(features, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return F.least(*dists)["i"]


def segment_means(assigned: DataFrame, features: Sequence[str], k: int, seg: str) -> list[list[float] | None]:
    rows = assigned.groupBy(seg).agg(*[F.avg(f).alias(f) for f in features]).collect()
    out: list[list[float] | None] = [None] * k
    for r in rows:
        out[r[seg]] = [float(r[f]) for f in features]
    return out


def stable_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 7, max_rounds: int = 200,
                  segment_col: str = "segment") -> DataFrame:
    """Assign each row a segment 0..k-1 at a fixed point of Lloyd's algorithm, no segment empty.

    Fails if there are fewer than ``k`` distinct points, or if no fixed point is
    reached in ``max_rounds``.
    """
    features = list(features)
    # Every round rereads the points: cut their lineage once, in the checkpoint folder.
    df = df.checkpoint()
    if df.select(*features).distinct().limit(k).count() < k:
        raise ValueError(f"{k} segments need {k} distinct points")
    vec = VectorAssembler(inputCols=features, outputCol="__v").transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="__v", maxIter=50, tol=0.0).fit(vec)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = df.withColumn(segment_col, nearest_centre(features, centres))
        means = segment_means(assigned, features, k, segment_col)
        for i, m in enumerate(means):
            if m is None:
                # An empty segment restarts at the point farthest from its current centre.
                own = F.lit(0.0)
                for j, c in enumerate(centres):
                    own = F.when(F.col(segment_col) == j, _sq_dist(features, c)).otherwise(own)
                far = assigned.orderBy(own.desc(), *features).limit(1).collect()
                means[i] = [float(far[0][f]) for f in features]
        changed = df.filter(nearest_centre(features, centres) != nearest_centre(features, means)).count()
        centres = means
        if changed == 0:
            break
    else:
        raise RuntimeError(f"no stable assignment within {max_rounds} rounds")
    return df.withColumn(segment_col, nearest_centre(features, centres))
