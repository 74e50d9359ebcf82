"""The nightly run over all purchase sources: new files, customer updates and the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import recode
from scrubline.operators.tables import Table
from scrubline.plans.customers import CUSTOMER_COLUMNS, account_updates, accounts, latest_versions
from scrubline.plans.purchase_files import delivered_lines, gated_load
from scrubline.plans.purchases import bounded_rows
from scrubline.session import run_database

CUSTOMERS_SCHEMA = (
    "customer_id bigint, zipcode string, city string, state_code string, "
    "datetime_created string, datetime_updated string, batch_id bigint"
)
REPORT_SCHEMA = (
    "month date, state_code string, age_group string, n_purchases bigint, n_customers bigint, total_amount decimal(22,2)"
)


def monthly_report(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned purchases, buyers and total amount per month, customer state and age group; null is a group.

    Purchases are added up per customer before the join, so one who has very
    many is a few rows per month there.
    """
    month = F.trunc("purchase_date", "month").cast("date").alias("month")
    age_group = recode.age_group_ranges("age", "UnknownAge").alias("age_group")
    per_customer = bounded_rows(purchases).groupBy(month, age_group, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("purchase_amount").alias("amount")
    )
    states = customers.select("customer_id", F.upper("state_code").alias("state_code"))
    return per_customer.join(states, "customer_id", "left").groupBy("month", "state_code", "age_group").agg(
        F.sum("n").alias("n_purchases"),
        F.count("customer_id").alias("n_customers"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )


def _replace_if_changed(table: Table, rows: DataFrame) -> None:
    """Replace the content of ``table``, which has no repeated rows, unless ``rows`` equals it."""
    old = table.read()
    if not (rows.subtract(old).isEmpty() and old.subtract(rows).isEmpty()):
        table.replace(rows)


def refresh(spark: SparkSession, database: str, lines: DataFrame, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Load, merge and report into the tables of ``database``, which earlier runs left; return the report.

    * files that pass the quality rules are appended to ``purchases`` once; ``file_verdicts`` names the others;
    * ``customers`` keeps each customer's latest version among the accounts and the update batches;
    * ``monthly_report`` is replaced as a whole.

    Each step adds only what its table lacks, so files and batches may come in
    any order and a run that stopped midway is simply repeated.
    """
    gated_load(spark, lines, database)
    stored = {}
    for name, schema in (("customers", CUSTOMERS_SCHEMA), ("monthly_report", REPORT_SCHEMA)):
        table = Table(spark, database, name)
        stored[name] = table if table.version else table.create(schema)
    offers = customers.select(*CUSTOMER_COLUMNS).unionByName(updates.select(*CUSTOMER_COLUMNS, "batch_id"), allowMissingColumns=True)
    _replace_if_changed(stored["customers"], latest_versions(stored["customers"].read(), offers))
    purchases = Table(spark, database, "purchases").read()
    _replace_if_changed(stored["monthly_report"], monthly_report(purchases, stored["customers"].read()))
    return stored["monthly_report"].read()


def purchase_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One nightly run over the delivered files, accounts and update batches; returns the monthly report."""
    database = run_database(spark, "daily_refresh")
    return refresh(spark, database, delivered_lines(spark, folder), accounts(spark, folder), account_updates(spark, folder))
