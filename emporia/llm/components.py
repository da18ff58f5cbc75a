"""Connected components by repeated joins; links and components stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import staged


def connected(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components of (class, component) that (a, b) links connect.

    Only components that a link touches take part.  Each turn takes the smallest
    neighbouring label and then the label of that label, so long chains shrink by
    a factor each time; it ends when nothing changes.
    """
    ends = [components.select(F.col("class").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab"]
    edges = links.join(ends[0], "a").join(ends[1], "b").select(F.col("component_a").alias("u"), F.col("component_b").alias("v")).filter("u <> v")
    edges = staged(edges.union(edges.select("v", "u")).distinct())
    labels = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("label"))
    while True:
        labels = staged(labels)
        near = (edges.join(labels.select(F.col("u").alias("v"), F.col("label").alias("seen")), "v")
                .groupBy("u").agg(F.min("seen").alias("seen")))
        lower = labels.join(near, "u").select("u", F.least("label", "seen").alias("next"), "label")
        jump = labels.select(F.col("u").alias("next"), F.col("label").alias("beyond"))
        moved = staged(lower.join(jump, "next", "left").select("u", F.least("next", F.coalesce("beyond", "next")).alias("next"), "label"))
        labels = moved.select("u", F.col("next").alias("label"))
        if moved.filter("next <> label").isEmpty():
            break
    merged = components.join(labels.withColumnRenamed("u", "component"), "component", "left")
    return staged(merged.select("class", F.coalesce("label", "component").alias("component")))
