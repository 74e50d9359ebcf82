"""Erasure of customers who have not bought anything for a year, from all stored tables.

The tables are partitioned, not versioned: a versioned table would keep the
erased rows in its previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators import partitions
from scrubline.operators.tables import Table
from scrubline.plans.customers import account_updates, accounts
from scrubline.session import run_database
from scrubline.sources.tables import purchase_rows

PARTITIONED_BY = {"accounts": "part", "updates": "batch_id", "purchases": "load_id"}
"""The stored tables and the column that each is partitioned by."""

ACCOUNT_PARTS = 16


def store_tables(purchases: DataFrame, accounts: DataFrame, updates: DataFrame, database: str) -> None:
    """Save the three tables that hold customer data; accounts are dealt to parts by customer_id."""
    parts = accounts.withColumn("part", F.pmod("customer_id", F.lit(ACCOUNT_PARTS)).cast("int"))
    for name, rows in (("accounts", parts), ("updates", updates), ("purchases", purchases)):
        partitions.create_partitioned(rows, f"{database}.{name}", PARTITIONED_BY[name])


def dormant_customers(purchases: DataFrame, end_date: str) -> DataFrame:
    """customer_id and n_purchases of those whose latest dated purchase is over 365 days before ``end_date``."""
    latest = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.max("purchase_date").alias("_latest")
    )
    return latest.where(F.col("_latest") < F.date_sub(F.lit(end_date).cast("date"), 365)).drop("_latest")


def erase_dormant(spark: SparkSession, database: str, end_date: str) -> DataFrame:
    """Delete all rows of dormant customers from the tables of ``database``; return the number of rows per customer.

    Who is to be erased is written to the table ``erasures`` first, since it
    can't be told any more once some purchases are gone. If a run stops midway,
    the next one deletes what is left of these customers too, so repeat it
    before new purchases are loaded.
    """
    stored = {name: spark.table(f"{database}.{name}") for name in PARTITIONED_BY}
    found = dormant_customers(stored["purchases"], end_date)
    for name in ("accounts", "updates"):
        rows = stored[name].groupBy("customer_id").agg(F.count(F.lit(1)).alias(f"n_{name}"))
        found = found.join(rows, "customer_id", "left")
    found = found.na.fill(0).withColumn("done", F.lit(False))
    erasures = Table(spark, database, "erasures")
    if erasures.version:
        unfinished = erasures.read().where("NOT done")
        found = unfinished.unionByName(found.join(unfinished, "customer_id", "left_anti"))
    listed = erasures.replace(found).read()
    for name, column in PARTITIONED_BY.items():
        partitions.delete_keys(spark, f"{database}.{name}", column, listed, "customer_id")
    return erasures.replace(listed.withColumn("done", F.lit(True))).read().drop("done")


def customer_erasure(spark: SparkSession, folder: str, end_date: str = "2025-12-31") -> DataFrame:
    """Erase the customers who bought nothing for a year; return how many rows of each were deleted."""
    database = run_database(spark, "customer_erasure")
    store_tables(purchase_rows(spark, folder), accounts(spark, folder), account_updates(spark, folder), database)
    return erase_dormant(spark, database, end_date)
