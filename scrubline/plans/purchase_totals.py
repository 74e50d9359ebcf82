"""Purchase totals: per customer, carried forward from load to load, and per month and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.tables import Table
from scrubline.plans.customers import accounts
from scrubline.session import run_database
from scrubline.sources.tables import purchase_rows

TOTALS = ("customer_id", "n_purchases", "total_amount", "first_purchase", "last_purchase")
TOTALS_SCHEMA = (
    "load_id bigint, customer_id bigint, n_purchases bigint, total_amount decimal(22,2), "
    "first_purchase date, last_purchase date"
)


ROWS_PER_TASK = 1_000_000
"""Rows among which one task looks for copies; it holds them in memory."""


def _lines(rows: DataFrame) -> DataFrame:
    """Each file line once; copies of a line are identical.

    The number of tasks follows the number of rows, so that a task needs no
    more memory when there are more of them.
    """
    tasks = rows.count() // ROWS_PER_TASK + 1
    columns = rows.select("load_id", "line_no", "customer_id", "purchase_amount", "purchase_date")
    return columns.repartition(tasks, "load_id", "line_no").distinct()


def _total(amount: str) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias("total_amount")


def add_loads(table: Table, rows: DataFrame) -> Table:
    """Add the loads of ``rows`` that the totals do not count yet.

    The table holds the customers' totals (load_id null) and one row for each
    load that they count. Both are in one table so that they change together:
    a run that stops midway leaves the previous version, and a load that is
    given again is recognised.
    """
    if not table.version:
        table.create(TOTALS_SCHEMA)
    counted = table.read().where("load_id IS NOT NULL")
    new = rows.join(counted, "load_id", "left_anti")
    purchases = _lines(new).select(
        "customer_id",
        F.lit(1).alias("n_purchases"),
        F.col("purchase_amount").alias("total_amount"),
        F.col("purchase_date").alias("first_purchase"),
        F.col("purchase_date").alias("last_purchase"),
    )
    totals = read_totals(table).unionByName(purchases).groupBy("customer_id").agg(
        F.sum("n_purchases").alias("n_purchases"),
        _total("total_amount"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )
    loads = counted.select("load_id").union(new.select("load_id").distinct())
    return table.replace(loads.unionByName(totals, allowMissingColumns=True))


def read_totals(table: Table) -> DataFrame:
    """One row per customer: purchases, total amount, first and last purchase date."""
    return table.read().where("load_id IS NULL").select(*TOTALS)


def customer_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total all loads but the newest, then add the newest in a second run, as a daily job does."""
    rows, database = purchase_rows(spark, folder), run_database(spark, "customer_totals")
    newest = rows.agg(F.max("load_id")).first()[0]
    add_loads(Table(spark, database, "customer_totals"), rows.where(F.col("load_id") < newest))
    return read_totals(add_loads(Table(spark, database, "customer_totals"), rows))


def totals_by_state(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and customer state: purchases, customers and total amount; null is a group in both.

    Purchases are added up per month and customer before the join, so a
    customer with very many of them is one row per month there.
    """
    monthly = _lines(rows).groupBy(F.trunc("purchase_date", "month").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("purchase_amount").alias("amount")
    )
    states = customers.select("customer_id", F.upper("state_code").alias("state_code"))
    return monthly.join(states, "customer_id", "left").groupBy("month", "state_code").agg(
        F.sum("n_purchases").alias("n_purchases"), F.count("customer_id").alias("n_customers"), _total("amount")
    )


def purchase_totals_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchases per state of the customer."""
    return totals_by_state(purchase_rows(spark, folder), accounts(spark, folder))
