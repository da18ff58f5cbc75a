"""Money and quality-flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: Column) -> Column:
    """Round half up to cents as decimal(18,2).  Cast before summing: sums stay exact."""
    return F.round(col.cast("decimal(38,6)"), 2).cast(MONEY)


def sum_money(col: Column) -> Column:
    """Exact decimal sum, kept at decimal(18,2)."""
    return F.sum(col).cast(MONEY)


def flags(*rules: tuple[str, Column]) -> Column:
    """Sorted names of the failed rules.

    Each rule is (name, failed) where ``failed`` is true when the row breaks it.
    A null condition counts as passing, so a null only fails the rules that
    test for null explicitly.
    """
    named = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*named)))


def is_valid(flag_col: Column) -> Column:
    return F.size(flag_col) == 0


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
