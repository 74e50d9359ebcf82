"""Customers per state, followed from update batch to update batch by who came and who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.operators.tables import Table
from scrubline.plans.customers import CUSTOMER_COLUMNS, account_updates, accounts, change_log
from scrubline.session import run_database


def state_changes(current: DataFrame, versions: DataFrame) -> DataFrame:
    """batch_id, state_code, n_arrived and n_left for all customers whose state changed with a batch.

    A customer who is new arrives without leaving another state. Null is a state.
    """
    state = F.struct(F.upper("state_code").alias("state_code"))
    before = current.select("customer_id", F.lit(None).cast("bigint").alias("batch_id"), state.alias("now"))
    history = before.unionByName(versions.select("customer_id", "batch_id", state.alias("now")))
    earlier = F.lag("now").over(Window.partitionBy("customer_id").orderBy("batch_id"))  # the row from before has no batch, and so is first
    moved = history.withColumn("then", earlier).where("batch_id IS NOT NULL AND NOT now <=> then")
    side = lambda place, arrived: F.struct(F.col(place).alias("at"), F.lit(arrived).alias("n_arrived"), F.lit(1 - arrived).alias("n_left"))
    sides = moved.select("batch_id", F.inline(F.array(side("now", 1), side("then", 0)))).where("at IS NOT NULL")
    return sides.groupBy("batch_id", F.col("at.state_code").alias("state_code")).agg(F.sum("n_arrived").alias("n_arrived"), F.sum("n_left").alias("n_left"))


def start_moves(customers: Table, moves: Table, source: DataFrame) -> None:
    """Begin with the customers of ``source``: their versions, and their number per state as a row without a batch."""
    moves.replace(
        source.groupBy(F.upper("state_code").alias("state_code"))
        .agg(F.count(F.lit(1)).alias("n_arrived"))
        .select(F.lit(None).cast("bigint").alias("batch_id"), "state_code", "n_arrived", F.lit(0).cast("long").alias("n_left"), F.col("n_arrived").alias("n_customers"))
    )
    customers.replace(source.select(*CUSTOMER_COLUMNS, F.lit(None).cast("bigint").alias("applied")))


def apply_batches(customers: Table, moves: Table, updates: DataFrame) -> None:
    """Apply the batches of ``updates`` that come after the last one applied, and carry the numbers on from there.

    The moves are written first. If the run stops before the customers are, the
    next one finds these moves to be newer than the customers and replaces them.
    """
    current = customers.read()
    applied = current.agg(F.max("applied")).first()[0]
    new = updates if applied is None else updates.where(F.col("batch_id") > applied)
    last = new.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    versions = change_log(current.select(*CUSTOMER_COLUMNS), new)
    known = moves.read().where(F.coalesce(F.col("batch_id") <= applied, F.col("batch_id").isNull()) if applied is not None else F.col("batch_id").isNull())
    start = known.groupBy("state_code").agg(F.max(F.struct("batch_id", "n_customers"))["n_customers"].alias("n_arrived"))
    changes = state_changes(current, versions)
    carried = changes.withColumn("new", F.lit(1)).unionByName(start.withColumns({"new": F.lit(0), "n_left": F.lit(0)}), allowMissingColumns=True)
    so_far = Window.partitionBy("state_code").orderBy("new", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = carried.withColumn("n_customers", F.sum(F.col("n_arrived") - F.col("n_left")).over(so_far)).where("new = 1").drop("new")
    moves.replace(known.unionByName(counted))

    newest = versions.groupBy("customer_id").agg(F.max_by(F.struct(*CUSTOMER_COLUMNS[1:]), "version_no").alias("row"))
    text = F.col("row")["datetime_updated"].cast("string").alias("datetime_updated")
    replaced = newest.select("customer_id", *[F.col("row")[c].alias(c) for c in CUSTOMER_COLUMNS[1:-1]], text)
    kept = current.select(*CUSTOMER_COLUMNS).join(newest, "customer_id", "left_anti")
    customers.replace(kept.unionByName(replaced).withColumn("applied", F.lit(last).cast("bigint")))


def customer_state_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who came to and left each state, in two runs of which the second carries on from the first."""
    updates, database = account_updates(spark, folder), run_database(spark, "state_moves")
    tables = lambda: (Table(spark, database, "customers"), Table(spark, database, "moves"))
    start_moves(*tables(), accounts(spark, folder))
    middle = updates.agg(F.floor(F.avg("batch_id")).cast("bigint")).first()[0]
    if middle is not None:
        apply_batches(*tables(), updates.where(F.col("batch_id") <= middle))
        apply_batches(*tables(), updates)
    return tables()[1].read().where("batch_id IS NOT NULL")
