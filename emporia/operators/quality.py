"""Typing raw text columns and flagging rule violations without dropping rows.

``conform_types`` trims text, turns blanks into nulls and casts with
``try_cast``, listing the columns whose non-blank value failed to cast.
``flag_quality`` evaluates declarative rules and adds ``dq_flags`` (sorted
names of broken rules) and ``is_valid``; ``rule_report`` counts violations per
rule.  A null fails only a not-null rule.  Uniqueness counts keys with an
aggregation and foreign keys join to the parent's distinct keys, so hot keys
cost partial counts, not a window over one key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from emporia.functions import flags


def conform_types(df: DataFrame, schema: StructType, failures_col: str = "cast_failures") -> DataFrame:
    """Cast each column named in ``schema`` to its type after trimming; blanks become null.

    Columns not in ``schema`` pass unchanged.  ``failures_col`` lists, sorted,
    the columns whose non-blank value did not cast.
    """
    targets = {f.name: f.dataType for f in schema.fields}
    cols, failed = [], []
    for name in df.columns:
        if name not in targets:
            cols.append(F.col(name))
            continue
        raw = F.col(name).cast("string")
        text = F.when(F.trim(raw) == "", F.lit(None).cast("string")).otherwise(F.trim(raw))
        typed = text if isinstance(targets[name], StringType) else text.try_cast(targets[name])
        cols.append(typed.alias(name))
        failed.append((name, text.isNotNull() & typed.isNull()))
    return df.select(*cols, flags(*failed).alias(failures_col))


@dataclass(frozen=True)
class NotNull:
    column: str
    name: str | None = None

    def label(self) -> str:
        return self.name or f"{self.column}.not_null"


@dataclass(frozen=True)
class Range:
    column: str
    low: object = None
    high: object = None
    name: str | None = None

    def label(self) -> str:
        return self.name or f"{self.column}.range"


@dataclass(frozen=True)
class Allowed:
    column: str
    values: tuple
    name: str | None = None

    def label(self) -> str:
        return self.name or f"{self.column}.allowed"


@dataclass(frozen=True)
class Pattern:
    column: str
    regex: str
    name: str | None = None

    def label(self) -> str:
        return self.name or f"{self.column}.pattern"


@dataclass(frozen=True)
class Unique:
    columns: tuple[str, ...]
    name: str | None = None

    def label(self) -> str:
        return self.name or f"{'_'.join(self.columns)}.unique"


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: DataFrame
    parent_columns: tuple[str, ...]
    name: str | None = None

    def label(self) -> str:
        return self.name or f"{'_'.join(self.columns)}.exists"


Rule = NotNull | Range | Allowed | Pattern | Unique | ForeignKey


def _present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _with_rule_columns(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """``df`` joined with what key rules need, and one failure condition per rule."""
    out, conds = df, []
    for i, rule in enumerate(rules):
        if isinstance(rule, NotNull):
            conds.append((rule.label(), F.col(rule.column).isNull()))
        elif isinstance(rule, Range):
            c = F.col(rule.column)
            bad = F.lit(False)
            if rule.low is not None:
                bad = bad | (c < F.lit(rule.low))
            if rule.high is not None:
                bad = bad | (c > F.lit(rule.high))
            conds.append((rule.label(), bad))
        elif isinstance(rule, Allowed):
            conds.append((rule.label(), ~F.col(rule.column).isin(*rule.values)))
        elif isinstance(rule, Pattern):
            conds.append((rule.label(), ~F.col(rule.column).rlike(rule.regex)))
        elif isinstance(rule, Unique):
            n = f"__u{i}"
            counts = df.groupBy(*rule.columns).agg(F.count(F.lit(1)).alias(n))
            out = out.join(counts, list(rule.columns), "left")
            conds.append((rule.label(), _present(rule.columns) & (F.col(n) > 1)))
        elif isinstance(rule, ForeignKey):
            k = f"__fk{i}"
            keys = (rule.parent.select(*[F.col(p).alias(c) for p, c in zip(rule.parent_columns, rule.columns)])
                    .distinct().withColumn(k, F.lit(True)))
            out = out.join(keys, list(rule.columns), "left")
            conds.append((rule.label(), _present(rule.columns) & F.col(k).isNull()))
        else:
            raise TypeError(f"unknown rule {rule!r}")
    return out, conds


def flag_quality(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_flags`` (sorted broken-rule names) and ``is_valid``; every row is kept."""
    out, conds = _with_rule_columns(df, rules)
    flagged = out.withColumn("dq_flags", flags(*conds))
    return flagged.select(*df.columns, "dq_flags", (F.size("dq_flags") == 0).alias("is_valid"))


def rule_report(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """One row per rule: (rule, table_name, checked, violations)."""
    out, conds = _with_rule_columns(df, rules)
    agg = out.agg(F.count(F.lit(1)).alias("checked"),
                  *[F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(f"r{i}") for i, (_, c) in enumerate(conds)])
    pairs = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(conds))
    return (agg.select(F.expr(f"stack({len(conds)}, {pairs}) AS (rule, violations)"), "checked")
            .select("rule", F.lit(table).alias("table_name"), F.col("checked").cast("long"),
                    F.col("violations").cast("long")))
