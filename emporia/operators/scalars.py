"""Attaching one-row aggregates (totals, spans) to every row of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to each row.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting it
    is bounded by construction.
    """
    key = "__one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)
