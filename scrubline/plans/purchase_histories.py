"""Purchases in time: the ledger in date order, and each purchase with its customer's address of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import parse
from scrubline.operators.as_of import join_as_of
from scrubline.operators.ordering import numbered_in_order
from scrubline.plans.customers import account_updates, accounts
from scrubline.sources.tables import purchase_rows


def ledger(rows: DataFrame) -> DataFrame:
    """Every purchase line once, numbered by date with the total so far; lines without a date come last."""
    lines = rows.select("load_id", "line_no", "purchase_date", "purchase_amount").distinct()
    order = [F.asc_nulls_last("purchase_date"), F.asc("load_id"), F.asc("line_no")]
    found = numbered_in_order(lines, order, "purchase_amount")
    return found.withColumns({"position": F.col("position").cast("long"), "running_total": F.col("running_total").cast("decimal(22,2)")})


def purchase_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All purchases in date order with position and running total."""
    return ledger(purchase_rows(spark, folder))


ADDRESS = ("zipcode", "city", "state_code")


def with_address_of_the_day(rows: DataFrame, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every purchase line once, with the customer's address as it was on the purchase date.

    A version counts from its datetime_updated, however late it was delivered. Of
    two with the same time, an update beats the account row and a later batch an
    earlier one; within a batch their content decides.
    """
    lines = rows.select("load_id", "line_no", "customer_id", "purchase_date")
    time = parse.parse_datetime_text("datetime_updated").alias("valid_from")
    versions = customers.select("customer_id", time, *ADDRESS, F.lit(None).cast("bigint").alias("batch_id")).unionByName(
        updates.select("customer_id", time, *ADDRESS, "batch_id")
    )
    found = join_as_of(lines, "purchase_date", versions, "customer_id", "valid_from", ["batch_id", *ADDRESS])
    return found.select("load_id", "line_no", "customer_id", "purchase_date", *[F.col("version")[c].alias(c) for c in ("valid_from", *ADDRESS)])


def purchase_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the address that its customer had on the day."""
    return with_address_of_the_day(purchase_rows(spark, folder), accounts(spark, folder), account_updates(spark, folder))


def cohorts(rows: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month (the cohort): who buys again how many months later, and for how much.

    Purchases are added up per customer and month first, so a customer with very
    many of them is one row per month from then on.
    """
    lines = rows.where("customer_id IS NOT NULL AND purchase_date IS NOT NULL")
    lines = lines.select("load_id", "line_no", "customer_id", "purchase_date", "purchase_amount").distinct()
    monthly = lines.groupBy("customer_id", F.trunc("purchase_date", "month").alias("month")).agg(F.sum("purchase_amount").alias("amount"))
    joined = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int").alias("months_after")
    found = monthly.join(joined, "customer_id").groupBy("cohort", later).agg(F.count(F.lit(1)).alias("n_customers"), F.sum("amount").alias("amount"))
    sizes = found.where("months_after = 0").select("cohort", F.col("n_customers").alias("size"))
    total = F.coalesce("amount", F.lit(0)).cast("decimal(22,2)").alias("total_amount")
    return found.join(sizes, "cohort").select("cohort", "months_after", "n_customers", (F.col("n_customers") / F.col("size")).alias("share"), total)


def purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month's newcomers come back, month by month."""
    return cohorts(purchase_rows(spark, folder))
