"""Outages of the listing API: failed calls that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.plans.exchanges import responses
from scrubline.sources import api_responses

MAX_PAUSE_HOURS = 24


def outages(calls: DataFrame, max_pause_hours: int = MAX_PAUSE_HOURS) -> DataFrame:
    """Per endpoint, runs of failed calls at most ``max_pause_hours`` (1 or more) apart, with the successful ones in between.

    Calls of one hour always belong together, so they are counted first: an
    endpoint with a third of all calls has no more rows than hours when they are
    put in order.
    """
    hour = F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour")
    hours = api_responses.failed(calls).groupBy("endpoint", hour).agg(
        F.min("requested_at").alias("began"), F.max("requested_at").alias("ended"), F.count(F.lit(1)).alias("n_failed")
    )
    order = Window.partitionBy("endpoint").orderBy("hour")
    pause = F.col("began") - F.lag("ended").over(order)
    first = F.coalesce(pause > F.expr(f"INTERVAL {max_pause_hours} HOURS"), F.lit(True))
    runs = hours.withColumn("first", first).withColumn("run", F.count_if("first").over(order))
    found = runs.groupBy("endpoint", "run").agg(F.min("began").alias("began"), F.max("ended").alias("ended"), F.sum("n_failed").alias("n_failed"))

    # Successful calls meet an outage in the hours that it covers.
    covered = F.sequence(F.date_trunc("hour", "began").cast("timestamp_ntz"), F.col("ended"), F.expr("INTERVAL 1 HOUR"))
    during = found.select("endpoint", "run", "began", "ended", F.explode(covered).alias("hour"))
    good = calls.where("status_code = 200").groupBy("endpoint", hour, "requested_at").agg(F.count(F.lit(1)).alias("n"))
    met = during.join(good, ["endpoint", "hour"]).where("requested_at BETWEEN began AND ended")
    succeeded = met.groupBy("endpoint", "run").agg(F.sum("n").alias("n_succeeded"))
    counted = found.join(succeeded, ["endpoint", "run"], "left")
    return counted.select("endpoint", "began", "ended", "n_failed", F.coalesce("n_succeeded", F.lit(0)).cast("long").alias("n_succeeded"))


def exchange_api_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Failed API calls grouped into outages."""
    return outages(responses(spark, folder))
