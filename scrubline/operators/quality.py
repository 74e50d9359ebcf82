"""Data quality rules evaluated in one distributed pass.

A check is a named set of rules with a severity level. ``validate`` turns
every rule into an aggregate expression, runs one aggregation over the data
and returns one result row per rule; only those rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ("check_name", "level", "column_name", "rule", "n_rows", "violations", "status")


@dataclass(frozen=True)
class Rule:
    """One rule on one column: ``is_complete`` (no nulls) or ``is_unique`` (no repeated value)."""

    rule: str
    column: str

    def violations(self) -> Column:
        c = F.col(self.column)
        if self.rule == "is_complete":
            return F.count_if(c.isNull())
        if self.rule == "is_unique":
            # Nulls are left to is_complete.
            return F.count(c) - F.count_distinct(c)
        raise ValueError(f"unknown rule {self.rule!r}")


def is_complete(column: str) -> Rule:
    return Rule("is_complete", column)


def is_unique(column: str) -> Rule:
    return Rule("is_unique", column)


class QualityGateError(RuntimeError):
    """Raised when a gated load finds failing rules."""

    def __init__(self, failed_rules: int):
        super().__init__(f"{failed_rules} quality rule(s) failed; nothing was written")
        self.failed_rules = failed_rules


def validate(df: DataFrame, rules: Sequence[Rule], check_name: str, level: str = "ERROR") -> DataFrame:
    """One row per rule: (check_name, level, column_name, rule, n_rows, violations, status).

    status is 'PASS' when violations is 0, else 'FAIL'; empty input passes.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[r.violations().cast("bigint").alias(f"v{i}") for i, r in enumerate(rules)],
    )
    results = [
        F.struct(
            F.lit(check_name).alias("check_name"),
            F.lit(level).alias("level"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.rule).alias("rule"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"v{i}").alias("violations"),
            F.when(F.col(f"v{i}") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*results)))


def verdict(results: DataFrame) -> DataFrame:
    """One row: failed_rules (rules with status FAIL) and passed (no rule failed)."""
    failed = F.count_if(F.col("status") == "FAIL").cast("int")
    return results.agg(failed.alias("failed_rules")).withColumn("passed", F.col("failed_rules") == 0)


def require_passing(results: DataFrame) -> DataFrame:
    """Return the verdict row, or raise :class:`QualityGateError` when a rule failed.

    Only the verdict (one row) is brought to the driver.
    """
    row = verdict(results).first()
    if row is None or not row["passed"]:
        raise QualityGateError(0 if row is None else row["failed_rules"])
    return results.sparkSession.createDataFrame([row], verdict(results).schema)
