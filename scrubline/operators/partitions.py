"""Changes to partitioned tables that rewrite only the partitions they touch.

A table of daily loads grows by one partition per load. An update or delete
usually concerns a few of them, so only these are read and written again; the
files of all others stay as they are. Spark stages the new files and then swaps
whole partitions, so a run that stops midway leaves every partition either old
or new, and running it again finishes the change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.cleaning import delete_where, update_where


def create_partitioned(df: DataFrame, table: str, column: str) -> None:
    """Save ``df`` as a new catalog table with one partition per value of ``column``, which has no nulls."""
    # The option belongs to the table, so that every later overwrite replaces only the partitions it writes.
    df.write.partitionBy(column).option("partitionOverwriteMode", "dynamic").format("parquet").saveAsTable(table)


def change_partitions(
    spark: SparkSession, table: str, column: str, touched: Column, change: Callable[[DataFrame], DataFrame]
) -> list:
    """Apply ``change`` to the partitions that hold a row for which ``touched`` is true; returns their values.

    ``change`` gets all rows of these partitions and must leave each row's
    partition as it is. A partition without rows afterwards is dropped. What
    reaches the driver is one value per touched partition.
    """
    return _change_where_found(spark, table, column, spark.table(table).where(touched), change)


def _change_where_found(spark: SparkSession, table: str, column: str, found: DataFrame, change: Callable[[DataFrame], DataFrame]) -> list:
    rows = spark.table(table)
    values = [r[0] for r in found.select(column).distinct().collect()]
    if not values:
        return []
    changed = change(rows.where(F.col(column).isin(values))).select(*rows.columns)
    filled = {r[0] for r in changed.select(column).distinct().collect()}
    changed.write.insertInto(table, overwrite=True)
    for value in set(values) - filled:  # an overwrite leaves partitions alone for which it has no rows
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} DROP PARTITION ({column} = '{text}')")
    spark.catalog.refreshTable(table)
    return sorted(values)


def update_partitions(spark: SparkSession, table: str, column: str, assignments: Mapping[str, Column | object], where: Column) -> list:
    """SQL UPDATE ... SET ... WHERE, rewriting only partitions with a matching row; returns these."""
    return change_partitions(spark, table, column, where, lambda rows: update_where(rows, assignments, where))


def delete_partition_rows(spark: SparkSession, table: str, column: str, where: Column) -> list:
    """SQL DELETE ... WHERE, rewriting only partitions with a matching row; returns these."""
    return change_partitions(spark, table, column, where, lambda rows: delete_where(rows, where))


def delete_keys(spark: SparkSession, table: str, column: str, keys: DataFrame, key: str) -> list:
    """Delete the rows whose ``key`` is in ``keys``, rewriting only partitions that hold one; returns these.

    ``keys`` must not be derived from ``table``, since it is read again while the table changes.
    """
    listed = keys.select(key)
    found = spark.table(table).join(listed, key, "left_semi")
    return _change_where_found(spark, table, column, found, lambda rows: rows.join(listed, key, "left_anti"))
