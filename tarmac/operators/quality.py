"""Data-quality rules checked together in one scan.

A rule is two row predicates: which rows it checks and which of those break
it.  ``validate`` turns a whole suite into one aggregate of ``count_if`` terms,
so twenty rules cost one pass over the table instead of one action each, and
returns one report row per rule: rule, kind, checked, observed, expected,
passed.  ``enforce`` raises after the report is written when a hard rule
fails.  ``violations`` lists the rows that break row-level rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _true(c: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(c, F.lit(False))


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str
    checked: Column
    observed: Column
    expected: int = 0
    hard: bool = False
    row_level: bool = True


def expect_count(name: str, expected: int, where: Column | None = None, hard: bool = False) -> Rule:
    """The number of rows where ``where`` holds (all rows when omitted) equals ``expected``."""
    return Rule(name, "count", F.lit(True), F.lit(True) if where is None else _true(where),
                expected, hard, row_level=False)


def implies(name: str, premise: Column, conclusion: Column) -> Rule:
    """Every row meeting ``premise`` meets ``conclusion``; a NULL conclusion breaks it."""
    p = _true(premise)
    return Rule(name, "implication", p, p & ~_true(conclusion))


def null_together(name: str, anchor: str, others: Sequence[str]) -> Rule:
    """Where ``anchor`` is NULL, every column of ``others`` is NULL too (one direction)."""
    a = F.col(anchor).isNull()
    return Rule(name, "co_missing", a, a & F.greatest(*[F.col(c).isNotNull() for c in others], F.lit(False)))


def sums_to(name: str, parts: Sequence[str], total: str) -> Rule:
    """The parts add up exactly to the total; rows with a NULL operand are not checked."""
    present = F.lit(True)
    for c in [*parts, total]:
        present = present & F.col(c).isNotNull()
    summed = F.col(parts[0])
    for c in parts[1:]:
        summed = summed + F.col(c)
    return Rule(name, "sum", present, present & (summed != F.col(total)))


def exclusive(name: str, a: Column, b: Column) -> Rule:
    """Two flags are never both set."""
    return Rule(name, "exclusive", F.lit(True), _true(a) & _true(b))


def integral(name: str, cols: Sequence[str]) -> Rule:
    """Present values of ``cols`` are whole numbers; NULLs pass."""
    checked = F.greatest(*[F.col(c).isNotNull() for c in cols], F.lit(False))
    broken = F.greatest(*[_true((F.col(c) % 1) != 0) for c in cols], F.lit(False))
    return Rule(name, "integral", checked, broken)


def anomaly(name: str, signature: Column, expected: int) -> Rule:
    """The number of rows matching ``signature`` equals ``expected``."""
    return Rule(name, "anomaly", F.lit(True), _true(signature), expected, row_level=False)


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One report row per rule, all from a single aggregate over ``df``."""
    aggs = []
    for i, r in enumerate(rules):
        aggs += [F.count_if(r.checked).alias(f"c{i}"), F.count_if(r.observed).alias(f"o{i}")]
    wide = df.agg(*aggs)
    report = F.inline(F.array(*[
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.kind).alias("kind"),
            F.col(f"c{i}").alias("checked"),
            F.col(f"o{i}").alias("observed"),
            F.lit(r.expected).cast("bigint").alias("expected"),
        )
        for i, r in enumerate(rules)
    ]))
    return wide.select(report).withColumn("passed", F.col("observed") == F.col("expected"))


class RuleFailure(AssertionError):
    pass


def enforce(report_rows: Sequence, rules: Sequence[Rule]) -> None:
    """Raise when a hard rule failed in a collected report (one row per rule)."""
    hard = {r.name for r in rules if r.hard}
    failed = [row["rule"] for row in report_rows if row["rule"] in hard and not row["passed"]]
    if failed:
        raise RuleFailure(f"hard rules failed: {', '.join(sorted(failed))}")


def violations(df: DataFrame, rules: Sequence[Rule], col: str = "rules") -> DataFrame:
    """Rows breaking at least one row-level rule, with the sorted names of those rules."""
    names = F.array_sort(F.array_compact(F.array(*[
        F.when(r.observed, F.lit(r.name)) for r in rules if r.row_level
    ])))
    return df.withColumn(col, names).where(F.size(F.col(col)) > 0)


def find_anomalies(df: DataFrame, signature: Column) -> DataFrame:
    return df.where(signature)


def drop_anomalies(df: DataFrame, signature: Column) -> DataFrame:
    """Rows where the signature is not true; an unknown (NULL) signature keeps the row."""
    return df.where(~_true(signature))
