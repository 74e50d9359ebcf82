"""Checks that measure what is usual instead of being told: outliers per age group, and loads that drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.functions import recode
from scrubline.operators.drift import distances_to_earlier
from scrubline.operators.tables import Table
from scrubline.session import checkpoint_dir, run_database
from scrubline.sources.tables import PURCHASE_ROW_COLUMNS, purchase_rows

QUANTILE_ACCURACY = 1_000
"""Quartiles are off by a thousandth of the rows at most."""


def outlier_bounds(lines: DataFrame) -> DataFrame:
    """Per age_group of ``lines``: n_amounts, quartiles q1 and q3, and the bounds 1.5 times their distance away from them."""
    quartiles = F.percentile_approx("purchase_amount", [0.25, 0.75], QUANTILE_ACCURACY)
    found = lines.groupBy("age_group").agg(F.count("purchase_amount").alias("n_amounts"), quartiles.alias("q"))
    q1, q3 = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    reach = (q3 - q1) * F.lit("1.5").cast("decimal(2,1)")
    bounds = {"lower": q1 - reach, "upper": q3 + reach}
    return found.select("age_group", "n_amounts", q1.alias("q1"), q3.alias("q3"), *[c.cast("decimal(16,3)").alias(n) for n, c in bounds.items()])


def drop_measured_outliers(rows: DataFrame, table: Table) -> DataFrame:
    """Write every purchase line but the outliers of its age group to ``table``; returns the bounds with n_outliers.

    A missing amount is no outlier, nor is one equal to a bound.
    """
    checkpoint_dir(rows.sparkSession)  # makes sure that there is one
    lines = rows.select(*PURCHASE_ROW_COLUMNS).distinct().withColumn("age_group", recode.age_group_ranges("age", "UnknownAge"))
    # Fixed, since the quartiles may come out a little different when measured again.
    bounds = outlier_bounds(lines).checkpoint()
    outside = F.coalesce(~F.col("purchase_amount").between(F.col("lower"), F.col("upper")), F.lit(False))
    # One row per age group.
    judged = lines.join(F.broadcast(bounds), "age_group").withColumn("outlier", outside)
    table.replace(judged.where("NOT outlier").select(*PURCHASE_ROW_COLUMNS))
    counts = judged.groupBy("age_group").agg(F.count_if("outlier").alias("n_outliers"))
    return bounds.join(counts, "age_group")


def purchase_measured_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The usual range of amounts in every age group, with the number of purchases outside of it."""
    return drop_measured_outliers(purchase_rows(spark, folder), Table(spark, run_database(spark, "measured_outliers"), "purchases"))


def load_drift(rows: DataFrame, max_distance: float = 0.1) -> DataFrame:
    """Per load: n_rows, how far its ages and amounts lie from those of all earlier loads, and whether either is too far."""
    lines = rows.select("load_id", "line_no", "loaded_at", "age", "purchase_amount").distinct()
    loads = lines.groupBy("load_id").agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_rows"))
    # One row per load.
    order = Window.orderBy("loaded_at", "load_id")
    checkpoint_dir(rows.sparkSession)  # makes sure that there is one
    loads = loads.withColumn("place", F.row_number().over(order) - 1).drop("loaded_at").checkpoint()
    n_loads = loads.count()
    placed = lines.join(F.broadcast(loads.select("load_id", "place")), "load_id")
    for column, name in (("age", "age_distance"), ("purchase_amount", "amount_distance")):
        distances = distances_to_earlier(placed.select("place", F.col(column).cast("double").alias("value")), n_loads)
        loads = loads.join(distances.withColumnRenamed("distance", name), "place", "left")
    drifted = F.coalesce(F.greatest("age_distance", "amount_distance") > max_distance, F.lit(False))
    return loads.select("load_id", "n_rows", "age_distance", "amount_distance", drifted.alias("drifted"))


def purchase_load_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Loads whose ages or amounts are distributed differently from those before."""
    return load_drift(purchase_rows(spark, folder))
