"""Strict parsing of text fields into typed values.

Each parser returns null for text it rejects instead of failing the job, so a
loader can decide per row whether to load, quarantine or fail. Validation is a
regular expression plus a ``try_`` constructor, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.columns import ColumnOrName, col

# 'yyyy-MM-dd HH:mm:ss', with a space or a 'T' between date and time.
_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)\z"
# 'yyyy-MM-dd'.
_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
# 'yyyyMMdd'.
_COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})\z"
# An optionally signed integer.
_INTEGER = r"^[+-]?\d+\z"
# Digits with an optional '-', at most ten integer digits and at most two decimals.
_AMOUNT = r"^-?\d{1,10}(\.\d{1,2})?\z"


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).cast("int")


def parse_datetime_text(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (or with 'T') to timestamp without time zone.

    Null, empty or impossible text (such as February 30) gives null. Parsing
    never passes through the session time zone.
    """
    c = col(c)
    ok = c.rlike(_DATETIME)
    ts = F.try_make_timestamp_ntz(
        _part(c, _DATETIME, 1),
        _part(c, _DATETIME, 2),
        _part(c, _DATETIME, 3),
        _part(c, _DATETIME, 4),
        _part(c, _DATETIME, 5),
        _part(c, _DATETIME, 6),
    )
    return F.when(ok, ts)


def _make_date(c: Column, pattern: str) -> Column:
    ts = F.try_make_timestamp_ntz(
        _part(c, pattern, 1), _part(c, pattern, 2), _part(c, pattern, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(c.rlike(pattern), ts.cast("date"))


def parse_iso_date(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd' to date; anything else, impossible days included, gives null."""
    return _make_date(col(c), _DATE)


def parse_compact_date(c: ColumnOrName) -> Column:
    """'yyyyMMdd' to date; anything else gives null."""
    return _make_date(col(c), _COMPACT_DATE)


def parse_integer(c: ColumnOrName, type_name: str = "bigint") -> Column:
    """Optionally signed integer text to ``type_name``; null when not an integer or out of range."""
    c = col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast(type_name))


def parse_amount(c: ColumnOrName) -> Column:
    """Amount text to decimal(12,2): optional '-', up to ten integer digits, up to two decimals."""
    c = col(c)
    return F.when(c.rlike(_AMOUNT), c.try_cast("decimal(12,2)"))


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty text becomes null; other text, white space included, stays."""
    return F.nullif(col(c), F.lit(""))


def parse_optional_double(c: ColumnOrName) -> Column:
    """Numeric text to double; null or '' give null, '0' gives 0.0, bad text gives null."""
    return blank_to_null(c).try_cast("double")
