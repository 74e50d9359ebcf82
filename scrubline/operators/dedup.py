"""Deduplication: identical rows, first or latest row per key, and the rows dropped.

Picking one row per key is an aggregate of ``min``/``max`` over a struct that
starts with the ordering fields and carries the whole row. Partial
aggregation then reduces every key to one row per map task before the
shuffle, so a key holding a large share of all rows never lands whole in one
task, unlike a window partitioned by that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.functions import packing
from scrubline.functions.columns import ColumnOrName, col


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct combination of ``columns`` once; nulls compare equal."""
    return (df.select(*columns) if columns else df).distinct()


def distinct_by_task(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each distinct row once, with rows that agree in ``keys`` in one task and next to each other.

    For joins on ``keys`` and for writers of files by them: copies are found in the
    one shuffle that these need. They are found by sorting, as a distinct at this
    place would hold a task's rows twice. Copies are shuffled too, so there should
    not be many of one row.
    """
    copies = Window.partitionBy(*keys, *[c for c in df.columns if c not in keys]).orderBy(*keys)
    return df.repartition(*keys).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], largest: bool = False
) -> DataFrame:
    """One row per distinct key (null is a key): the row whose ``order`` tuple is smallest.

    With ``largest`` the row with the greatest tuple wins. Rows tied on
    ``order`` are decided by their remaining columns, so the result is
    deterministic. Columns keep their names, order and types.
    """
    # Columns named in the order are packed once, for the order.
    ordered = {o: f"_pick.o{i}" for i, o in enumerate(order) if isinstance(o, str) and o in df.columns and o not in keys}
    others = [c for c in df.columns if c not in keys and c not in ordered]
    packed = F.struct(
        *[col(o).alias(f"o{i}") for i, o in enumerate(order)],
        *([F.struct(*others).alias("row")] if others else []),
    )
    pick = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(pick.alias("_pick"))
    row = [F.col(place).alias(c) for c, place in ordered.items()] + (["_pick.row.*"] if others else [])
    return picked.select(*keys, *row).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ascending ``order`` (for example file position)."""
    return pick_per_key(df, keys, order)


def keep_latest(df: DataFrame, keys: Sequence[str], by: str, tie_breakers: Sequence[ColumnOrName] = ()) -> DataFrame:
    """The row with the greatest ``by`` per key, null values of ``by`` last.

    ``tie_breakers`` order rows tied on ``by``; the greatest wins.
    """
    order = [col(by).isNotNull(), col(by), *tie_breakers]
    return pick_per_key(df, keys, order, largest=True)


def repeat_rows(df: DataFrame, times: str, chunk: int = 1_000_000) -> DataFrame:
    """Emit each row ``times`` times (0 or less emits nothing) and drop the count column.

    Rows are first split into chunks of at most ``chunk`` copies, spread over
    tasks, and only then expanded, so one row with a huge count is generated
    by many tasks instead of one.
    """
    n = F.col(times).cast("long")
    chunks = (
        df.where(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
        .withColumn("_len", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    )
    # Hash on the whole chunk row: chunks of one hot row go to different tasks.
    chunks = chunks.repartition(*chunks.columns)
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len")))).drop(
        "_chunk", "_len", "_copy", times
    )


def discarded_by_keep_first(
    df: DataFrame, keys: Sequence[str], line: Sequence[str], first_lines: DataFrame | None = None
) -> DataFrame:
    """Every row that :func:`keep_first` on ``keys`` in ``line`` order does not keep.

    ``line`` is a (bigint, int) pair identifying a source line, such as
    (load_id, line_no); rows equal in ``line`` must be identical copies. A
    row of a key's first line is kept once; its other copies are discarded
    too, so this output and the kept rows together hold exactly the input rows.

    Every aggregate here is a hash aggregate with a map-side phase: the
    first line per key is the minimum of the packed pair, and copies of a
    first line are counted by grouping on all columns. ``first_lines``, the
    rows already kept (for example a written keep-first table), saves finding
    them again, and their copies are then counted by ``line`` alone, so that
    only these two columns are shuffled for it.
    """
    high, low = line
    kept = first_lines
    if first_lines is None:
        first_lines = (
            df.groupBy(*keys)
            .agg(F.min(packing.pack_pair(high, low)).alias("_first"))
            .select(packing.unpack_high("_first").alias(high), packing.unpack_low("_first").alias(low))
        )
    else:
        first_lines = first_lines.select(high, low)
    not_first = df.join(first_lines, on=[high, low], how="left_anti")
    counted = df.columns if kept is None else [high, low]
    first_copies = (
        df.select(*counted)
        .join(first_lines, on=[high, low], how="left_semi")
        .groupBy(*counted)
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .where("_extra > 0")
    )
    if kept is not None:
        first_copies = kept.select(*df.columns).join(first_copies, on=[high, low])
    extra = repeat_rows(first_copies, "_extra").select(*df.columns)
    return not_first.select(*df.columns).unionByName(extra)
