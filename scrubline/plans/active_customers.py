"""Active customers from stored distinct-count sketches.

Distinct counts can't be added up: a customer who bought on two days would count
twice. Sketches can be merged, and each has a limited size however many customers
it stands for. One per load and purchase date is enough to answer for any range of
loads or days without reading a purchase again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.tables import Table
from scrubline.session import run_database
from scrubline.sources.tables import purchase_rows

SKETCHES_SCHEMA = "load_id bigint, purchase_date date, customers binary"
SKETCH_BITS = 14
"""Sketches of 2^14 registers, 16 KB at most, are off by 0.8 % on average."""


def add_sketches(table: Table, rows: DataFrame) -> Table:
    """Append one sketch per purchase date of every load in ``rows`` that the table doesn't have yet."""
    if not table.version:
        table.create(SKETCHES_SCHEMA)
    new = rows.join(table.read().select("load_id").distinct(), "load_id", "left_anti")
    return table.append(new.groupBy("load_id", "purchase_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def active_in_days(sketches: DataFrame, days: int = 30) -> DataFrame:
    """For every purchase date, the estimated number of customers who bought on it or in the ``days`` - 1 days before."""
    by_day = sketches.where("purchase_date IS NOT NULL").groupBy("purchase_date").agg(F.hll_union_agg("customers").alias("customers"))
    later = F.sequence(F.lit(0), F.lit(days - 1))
    spread = by_day.select(F.explode(later).alias("after"), "purchase_date", "customers").withColumn("day", F.date_add("purchase_date", F.col("after")))
    # A day without purchases of its own gets sketches from others, but is not asked for.
    found = spread.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"), F.bool_or(F.col("after") == 0).alias("asked"))
    return found.where("asked").select(F.col("day").alias("purchase_date"), F.hll_sketch_estimate("customers").cast("double").alias("n_customers"))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch all loads but the newest, then the newest in a second run, as a daily job does, and report on all days."""
    rows, database = purchase_rows(spark, folder), run_database(spark, "active_customers")
    newest = rows.agg(F.max("load_id")).first()[0]
    add_sketches(Table(spark, database, "daily_customers"), rows.where(F.col("load_id") < newest))
    table = add_sketches(Table(spark, database, "daily_customers"), rows.where(F.col("load_id") == newest))
    return active_in_days(table.read())
