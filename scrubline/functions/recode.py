"""Recoding and bucketing of column values.

Three recode rules and three bucket rules exist because the cleaning
variants disagree on unknown and missing values; each is a plain CASE chain
of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.columns import ColumnOrName, col

# Gender codes used by every recode rule: exact text to code.
GENDER_CODES = {"Female": 0, "Male": 1}

# Age groups: label and closed range of ages.
AGE_GROUPS = (
    ("18-30", 18, 30),
    ("31-40", 31, 40),
    ("41-50", 41, 50),
    ("51-60", 51, 60),
    ("61-70", 61, 70),
)
AGE_GROUP_LABELS = tuple(label for label, _, _ in AGE_GROUPS)

# Age intervals closed on both ends, labelled as interval text.
AGE_INTERVALS = tuple((f"[{lo}, {hi}]", lo, hi) for _, lo, hi in AGE_GROUPS)
AGE_INTERVAL_LABELS = tuple(label for label, _, _ in AGE_INTERVALS)


def recode_or_keep(c: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Replace exact matches by their code (as text); anything else, null included, stays."""
    c = col(c)
    expr = None
    for key, code in mapping.items():
        cond = c == F.lit(key)
        value = F.lit(str(code))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return c if expr is None else expr.otherwise(c)


def recode_or_null(c: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look the value up in ``mapping``; anything not found, null included, is null."""
    c = col(c)
    expr = None
    for key, code in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def recode_or_default(c: ColumnOrName, match: str, code: object, default: object) -> Column:
    """``code`` when the value is exactly ``match``, else ``default`` (null included)."""
    return F.when(col(c) == F.lit(match), F.lit(code)).otherwise(F.lit(default))


def bucket_by_upper_bounds(c: ColumnOrName, bounds: Sequence[tuple[object, str]], last: str) -> Column:
    """Label by the first upper bound the value meets (``value <= bound``), else ``last``.

    A null value gives null.
    """
    c = col(c)
    expr = None
    for bound, label in bounds:
        cond = c <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(last)))


def bucket_by_ranges(
    c: ColumnOrName, ranges: Sequence[tuple[str, object, object]], default: str | None = None
) -> Column:
    """Label by the first closed range ``lo <= value <= hi`` holding the value.

    Every other value, null included, gets ``default`` (null when no default is given,
    which leaves values in gaps or outside all ranges without a label).
    """
    c = col(c)
    expr = None
    for label, lo, hi in ranges:
        cond = c.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is None:
        return expr
    return expr.otherwise(F.lit(default))


def age_group_upper_bounds(c: ColumnOrName) -> Column:
    """Age group by upper bounds 30, 40, 50, 60; older ages, and ages under 18, fall in the end groups."""
    bounds = [(hi, label) for label, _, hi in AGE_GROUPS[:-1]]
    return bucket_by_upper_bounds(c, bounds, AGE_GROUPS[-1][0])


def age_group_ranges(c: ColumnOrName, fallback: str = "61-70") -> Column:
    """Age group by closed ranges 18-30 … 51-60, and 61-70 as well when the fallback is another label."""
    ranges = AGE_GROUPS[:-1] if fallback == AGE_GROUPS[-1][0] else AGE_GROUPS
    return bucket_by_ranges(c, ranges, fallback)


def age_interval(c: ColumnOrName) -> Column:
    """Closed age interval label, null outside all intervals or for a null age."""
    return bucket_by_ranges(c, AGE_INTERVALS)
