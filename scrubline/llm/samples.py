"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``; a null id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % divisor


def bounded_sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of a narrow table whose first column is an id, chosen by the id's hash.

    The choice depends on the ids alone, not on partitioning, so that a rerun
    fits the same model.
    """
    key = ids.columns[0]
    return ids.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), F.col(key)).limit(rows)
