"""Customers that may be listed under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.linkage import folded, similar_names
from scrubline.session import checkpoint_dir
from scrubline.sources.tables import purchase_rows


def latest_full_names(rows: DataFrame) -> DataFrame:
    """customer_id and folded name, from the customer's last line with a name of two words or more."""
    # Names are folded once per customer and spelling, not once per purchase.
    spellings = rows.where("customer_id IS NOT NULL").groupBy("customer_id", "customer_name").agg(F.max(F.struct("load_id", "line_no")).alias("last"))
    names = spellings.withColumn("name", folded("customer_name")).where(F.contains("name", F.lit(" ")))
    return names.groupBy("customer_id").agg(F.max_by("name", "last").alias("name"))


def duplicate_suspects(rows: DataFrame) -> DataFrame:
    """Customers whose name equals another one's or is one typing error apart: name, n_matches and first_match.

    Customers of one name are counted together, so a name that very many share
    costs no more comparisons than any other. Matches are not chained.
    """
    checkpoint_dir(rows.sparkSession)  # makes sure that there is one
    customers = latest_full_names(rows).checkpoint()
    names = customers.groupBy("name").agg(F.min("customer_id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = names.select(F.col("id").alias("b"), "n")
    similar = similar_names(names.select("id", "name")).join(sizes, "b").groupBy("a").agg(F.sum("n").alias("similar"), F.min("b").alias("nearest"))
    members = customers.join(names, "name")
    second = members.where("customer_id > id").groupBy("id").agg(F.min("customer_id").alias("second"))
    groups = names.select("id", "n").join(similar.withColumnRenamed("a", "id"), "id", "left").join(second, "id", "left").where("n > 1 OR similar > 0")
    same_name = F.when(F.col("customer_id") == F.col("id"), F.col("second")).otherwise(F.col("id"))
    return members.drop("n").join(groups, "id").select(
        "customer_id",
        "name",
        (F.col("n") - 1 + F.coalesce("similar", F.lit(0))).alias("n_matches"),
        F.least("nearest", same_name).alias("first_match"),
    )


def customer_duplicate_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that may belong to one person, for review."""
    return duplicate_suspects(purchase_rows(spark, folder))
