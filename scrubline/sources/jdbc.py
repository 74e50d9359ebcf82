"""Operational database tables over JDBC.

Reads are split into parallel range queries on a numeric key column, so a
large table is read by many tasks; writes append in batches from every task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table, split on ``key`` into ``partitions`` range queries when given."""
    props = dict(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props
    )


def append_jdbc_table(
    df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: Mapping[str, str] | None = None
) -> None:
    """Append rows to a database table in batched inserts from every task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
