"""Array column functions for per-key value lists.

Thin, named uses of Spark's higher-order functions, so list logic runs in the
JVM on each row's array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.columns import ColumnOrName, col


def element(arr: ColumnOrName, index: int) -> Column:
    """Element at a 0-based index; null when out of range."""
    return F.get(col(arr), index)


def count_of(arr: ColumnOrName, value: object) -> Column:
    """How many elements equal ``value``."""
    return F.size(F.filter(col(arr), lambda x: x == F.lit(value)))


def index_of(arr: ColumnOrName, value: object, element_type: str | None = None) -> Column:
    """0-based position of the first element equal to ``value``; null when absent.

    ``element_type`` casts a literal value to the array's element type.
    """
    v = F.lit(value) if element_type is None else F.lit(value).cast(element_type)
    return (F.nullif(F.array_position(col(arr), v), F.lit(0)) - 1).cast("int")


def greater_than(arr: ColumnOrName, threshold: object) -> Column:
    """Elements above ``threshold``, in order."""
    return F.filter(col(arr), lambda x: x > F.lit(threshold))


def unique_sorted(arr: ColumnOrName) -> Column:
    """Each value once, ascending."""
    return F.array_sort(F.array_distinct(col(arr)))


def ordered_values(entries: ColumnOrName, field: str) -> Column:
    """Sort an array of structs by their fields in order and keep one field of each."""
    return F.transform(F.array_sort(col(entries)), lambda e: e.getField(field))
