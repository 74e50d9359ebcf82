"""A global order over a whole table: row numbers and running totals without one task that sees all rows.

Rows are dealt to range partitions in order, each is summed up once, and the sums
of the partitions before it are added to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.session import checkpoint_dir


def numbered_in_order(df: DataFrame, order: Sequence[Column], amount: str) -> DataFrame:
    """``df`` with position (1, 2, 3, ...) and running_total of ``amount`` (null counts as 0) in ``order``.

    The order must tell all rows apart. Many rows may agree in its first columns:
    the partitions are cut by all of them.
    """
    checkpoint_dir(df.sparkSession)  # makes sure that there is one
    # Checkpointed, since another run could cut the partitions elsewhere.
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    value = F.coalesce(F.col(amount), F.lit(0))
    sums = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_amount"))
    # One row per partition.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_rows", "_amount")])
    inside = Window.partitionBy("_range").orderBy(*order)
    own = ranged.withColumns({"_own": F.row_number().over(inside), "_sum": F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))})
    return own.join(F.broadcast(starts), "_range").select(
        *df.columns, (F.col("_rows") + F.col("_own")).alias("position"), (F.col("_amount") + F.col("_sum")).alias("running_total")
    )
