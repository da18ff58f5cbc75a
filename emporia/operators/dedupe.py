"""Deduplication by key with a total order, as an aggregation.

``groupBy().agg(max(struct))`` is used instead of ``row_number`` over a window:
the aggregate combines map-side, so a key held by a third of all rows costs
one partial result per task instead of a single task sorting that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` then by every other column.

    Ties beyond ``order`` go to the row greatest in the remaining columns in
    table order, so the choice never depends on row order.  Nulls sort first.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = []
    for i, o in enumerate(order or []):
        order_cols.append((o if isinstance(o, Column) else F.col(o)).alias(f"__o{i}"))
    packed = F.struct(*order_cols, *[F.col(c) for c in rest]).alias("__best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in rest]).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return df.distinct()
