"""As-of joins: for each event the version of its subject that was valid on the event's day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.operators.dedup import distinct_by_task, pick_per_key


def join_as_of(events: DataFrame, day: str, versions: DataFrame, key: str, since: str, later: Sequence[Column | str] = ()) -> DataFrame:
    """Each distinct row of ``events`` with the struct ``version``: the last of ``versions`` whose ``since`` is on or before ``day``.

    Both tables have ``key``. ``since`` is a timestamp; versions without one never
    count. Among equal times the greatest ``later`` wins. version is null where the
    key or the day is, or where no version is old enough.

    Only one version per key and day can count, and all events of a key on one day
    get the same, so both sides are reduced to that before they are put in order: a
    key with a third of all events has no more rows there than days.
    """
    valid = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).withColumn("_day", F.to_date(since))
    last = pick_per_key(valid, [key, "_day"], [since, *later], largest=True)
    changes = last.select(key, "_day", F.struct(*versions.columns).alias("version"))
    asked = events.select(key, F.col(day).alias("_day")).dropna().distinct()
    both = changes.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    # A change on the day itself comes first, since its null sorts before true.
    past = Window.partitionBy(key).orderBy("_day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("version", F.last("version", ignorenulls=True).over(past)).where("_asked")
    return distinct_by_task(events, [key, day]).join(known.select(key, F.col("_day").alias(day), "version"), [key, day], "left")
