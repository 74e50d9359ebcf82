"""Sample purchase rows for trying the jobs out.

Rows are generated by Spark from ``spark.range``: every column is a hash of
the row id and a seed, so the same seed gives the same rows however the
range is partitioned, and any row count is produced by all executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First and last names that sample customers are drawn from.
FIRST_NAMES = ("Amara", "Bruno", "Ciska", "Davor", "Elodie", "Farid", "Ginevra", "Hiro")
LAST_NAMES = ("Abernathy", "Bergstrom", "Castellano", "Dlamini", "Eriksen", "Fontaine", "Okonkwo", "Petrov", "Tanaka")
# Genders of sample customers.
GENDERS = ("Male", "Female")
# Ages 18..70, amounts 10.00..1000.00, dates within the 365 days before the end date.
MIN_AGE, MAX_AGE = 18, 70
MIN_CENTS, MAX_CENTS = 1_000, 100_000
DAYS = 365


def _draw(seed: int, tag: str, choices: int) -> Column:
    """A value in [0, choices) from the row id, the seed and a per-column tag."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(tag)), F.lit(choices))


def _pick(values: tuple[str, ...], seed: int, tag: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, tag, len(values)) + 1).cast("int"))


def generate_purchases(
    spark: SparkSession, rows: int, end_date: dt.date, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """``rows`` sample purchases with ids 1..rows, in the purchase table's six columns."""
    ids = spark.range(1, rows + 1, numPartitions=partitions)
    cents = F.lit(MIN_CENTS) + _draw(seed, "amount", MAX_CENTS - MIN_CENTS + 1)
    return ids.select(
        F.col("id").alias("customer_id"),
        F.concat(_pick(FIRST_NAMES, seed, "first"), F.lit(" "), _pick(LAST_NAMES, seed, "last")).alias("customer_name"),
        (F.lit(MIN_AGE) + _draw(seed, "age", MAX_AGE - MIN_AGE + 1)).cast("int").alias("age"),
        _pick(GENDERS, seed, "gender").alias("gender"),
        (cents.cast("decimal(12,0)") / 100).cast("decimal(12,2)").alias("purchase_amount"),
        F.date_sub(F.lit(end_date), _draw(seed, "date", DAYS + 1).cast("int")).alias("purchase_date"),
    )
