"""Small shared helpers for column arguments."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def col(c: ColumnOrName) -> Column:
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c
