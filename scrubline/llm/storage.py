"""Intermediate tables in the session's shared checkpoint folder.

Iterative operators read one intermediate result several times. Writing it as
Parquet under ``spark.checkpoint.dir`` cuts the lineage, keeps only the needed
columns and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import checkpoint_dir, run_id


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_IDS = 2_000_000
"""A column of at most so many 8-byte ids, about 16 MB, may be broadcast."""


def narrowed(texts: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``texts`` without some of the rows whose ``column`` is not among ``ids`` (stored, one long column).

    Saves the shuffle of most texts before a join with few of them. Where the
    ids are too many to broadcast, all rows stay, and the join sorts them out.
    """
    if ids.limit(BROADCAST_IDS + 1).count() > BROADCAST_IDS:
        return texts
    return texts.join(F.broadcast(ids.distinct().toDF(column)), column, "left_semi")
