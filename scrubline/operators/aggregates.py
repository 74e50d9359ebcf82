"""Grouped totals, means, missing-value counts and small result folds.

Sums of decimals stay exact decimals; means are computed as the exact
decimal sum divided by the count, as double, which does not depend on how
the rows are partitioned. Every aggregate has a partial (map-side) phase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.columns import ColumnOrName, col


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Mean as double from an exact sum and a count; null when the count is 0."""
    return F.try_divide(col(total).cast("double"), F.nullif(col(count), F.lit(0)).cast("double"))


def sum_by(df: DataFrame, key: ColumnOrName, value: str, name: str = "total_amount") -> DataFrame:
    """Sum of non-null ``value`` per key; null is a group; an all-null group sums to null."""
    return df.groupBy(col(key)).agg(F.sum(value).alias(name))


def sum_by_known_keys(df: DataFrame, key: str, value: str, name: str = "total_amount") -> DataFrame:
    """Sum per non-null key, 0 when all values are null, rows ascending by key."""
    summed = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value).alias(name))
    zero = F.lit(0).cast(summed.schema[name].dataType)
    return summed.select(key, F.coalesce(F.col(name), zero).alias(name)).orderBy(key)


def mean_by(df: DataFrame, key: ColumnOrName, value: str, name: str = "avg_amount") -> DataFrame:
    """Mean of non-null ``value`` per key, for keys that have rows; null when all are null."""
    return df.groupBy(col(key)).agg(exact_mean(F.sum(value), F.count(value)).alias(name))


def mean_by_declared_groups(
    df: DataFrame, key: str, value: str, groups: Sequence[str], name: str = "avg_amount"
) -> DataFrame:
    """Mean per declared group, every group listed in declared order, empty ones null.

    The declared groups are a fixed, small list, so their table is built
    from literals; rows of other groups are left out before the aggregate.
    """
    spark = df.sparkSession
    declared = spark.createDataFrame(
        [(i + 1, g) for i, g in enumerate(groups)], "group_order int, " + f"`{key}` string"
    )
    means = mean_by(df.where(F.col(key).isin(list(groups))), key, value, name)
    return (
        declared.join(means, on=key, how="left")
        .select("group_order", key, name)
        .orderBy("group_order")
    )


def totals_two_ways(
    df: DataFrame, first: Column, second: Column, value: str, declared_second: Sequence[str] = ()
) -> DataFrame:
    """Sums and counts of ``value`` per ``first`` key and per ``second`` key, in one pass.

    The heavy work is a single aggregation by (first, second); grouping sets
    over its few rows then give both per-key results. Output columns: ``by``
    (1 for rows per ``first``, 2 for rows per ``second``), ``a`` (the
    ``first`` key), ``b`` (the ``second`` key), ``s`` (sum, null when all
    values are null) and ``n`` (count of non-null values). Keys listed in
    ``declared_second`` always get a row, with n = 0 when they have no rows;
    nulls of a key are a group of their own.
    """
    fine = df.groupBy(first.alias("a"), second.alias("b")).agg(
        F.sum(value).alias("s"), F.count(value).alias("n")
    )
    both = fine.groupingSets([["a"], ["b"]], "a", "b").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.grouping_id().alias("gid")
    )
    both = both.select(F.when(F.col("gid") == 1, 1).otherwise(2).alias("by"), "a", "b", "s", "n")
    if declared_second:
        spark = df.sparkSession
        declared = spark.createDataFrame([(g,) for g in declared_second], "label string")
        joined = both.join(declared, (both["by"] == 2) & (both["b"] == declared["label"]), "full_outer")
        both = joined.select(
            F.coalesce("by", F.lit(2)).alias("by"),
            "a",
            F.coalesce("b", "label").alias("b"),
            "s",
            F.coalesce("n", F.lit(0)).alias("n"),
        )
    return both


def count_missing(df: DataFrame, columns: Sequence[str] | None = None, total_label: str = "*total*") -> DataFrame:
    """Null cells per column, plus one row holding the total; '' is not missing.

    One pass over the data: a single global aggregate with one counter per column.
    """
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_missing")) for i, c in enumerate(columns)]
    total = sum((F.col(f"c{i}") for i in range(len(columns))), F.lit(0).cast("bigint"))
    entries.append(F.struct(F.lit(total_label).alias("column_name"), total.alias("n_missing")))
    return counts.select(F.inline(F.array(*entries)))


def fold_to_json_map(df: DataFrame, key: str, value: str, name: str = "totals") -> DataFrame:
    """Fold an already aggregated table (one row per key) into one JSON object.

    Meant for small per-key results, such as totals per gender; keys must be
    distinct and non-null.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(key).cast("string"), F.col(value))))
    return df.agg(F.to_json(F.map_from_entries(entries)).alias(name))


def distinct_profile(df: DataFrame, column: str, relative_error: float = 0.01) -> DataFrame:
    """Row count, null count and a HyperLogLog++ estimate of distinct non-null values."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(column).isNull()).alias("n_null"),
        F.approx_count_distinct(column, relative_error).cast("double").alias("approx_distinct"),
    )
