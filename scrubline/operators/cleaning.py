"""Row-level cleaning operators: fills, bounds, updates and deletes.

All are narrow transformations (no shuffle); they compose with
``DataFrame.transform`` and keep each column's type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.columns import col

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace null in the named columns by a value cast to the column's type."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()})


def fill_all(df: DataFrame, number: object = 0, text: str = "0") -> DataFrame:
    """Replace null by zero in every numeric column and by '0' in every text column.

    '' is not missing. Columns of other types (dates, booleans) have no zero
    and keep their nulls.
    """
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, _NUMERIC):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(number).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(text))
    return df.withColumns(fills)


def fill_blank(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """In text columns, replace '' or null by the given text; white space is not blank."""
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(v)).otherwise(F.col(c)) for c, v in values.items()}
    )


def keep_within_bounds(df: DataFrame, upper: Mapping[str, object]) -> DataFrame:
    """Keep rows whose columns are all at most their bound; a null drops the row."""
    cond = None
    for c, bound in upper.items():
        term = F.col(c) <= F.lit(bound)
        cond = term if cond is None else cond & term
    return df.where(cond)


def drop_outliers(df: DataFrame, upper: Mapping[str, object]) -> DataFrame:
    """Drop rows where any column is above its bound; a missing value is not an outlier."""
    cond = None
    for c, bound in upper.items():
        term = F.col(c) > F.lit(bound)
        cond = term if cond is None else cond | term
    return delete_where(df, cond)


def delete_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is null stay (SQL DELETE)."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(p, F.lit(False)))


def update_where(
    df: DataFrame, assignments: Mapping[str, Column | object], predicate: Column | str | None = None
) -> DataFrame:
    """SQL UPDATE: set columns where ``predicate`` is true, keeping each column's type.

    Every assignment sees the old row, as in one UPDATE statement.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    out = {}
    for c, value in assignments.items():
        v = (value if isinstance(value, Column) else F.lit(value)).cast(types[c])
        out[c] = v if p is None else F.when(F.coalesce(p, F.lit(False)), v).otherwise(F.col(c))
    return df.withColumns(out)


def rows_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(col(column).isNull())
