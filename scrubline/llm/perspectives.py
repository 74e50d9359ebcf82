"""Chat examples from multi-party dialogues, one per participant.

Each participant in turn takes the assistant's part: their turns become
``assistant`` and are the ones to learn from, everybody else becomes a named
``user``. System turns stay what they are and belong to no participant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table

TURNS_PER_PART, ROWS_PER_PART = 64, 512
SYSTEM = "system"
START, END = "<|start|>", "<|end|>"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Rendered dialogues of ``turns`` (conv_id, turn, role, text), where role names the speaker.

    Returns conv_id, speaker (who plays the assistant), part, split, text,
    n_turns and spans: the places of what the assistant says in text, as
    0-based ``begin`` and exclusive ``stop`` in characters, the end marker
    included, since it has to be learned too.

    A part holds 64 turn numbers, so that a dialogue of any length is rendered
    in bounded rows; parts follow one another in the order of part and split.
    split is 0 unless repeated turn numbers put more than 512 rows into a part,
    which then go to splits of about 512, in the order of their turns. Rows with
    equal turn numbers are ordered by speaker and text within a split, and
    repeated rows stay. A null text is
    rendered as empty, a null speaker as the participant ``unknown``; turns
    without a number come first, in part -1. A dialogue with system turns only has no participant
    and gives no row.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("_from"),
        F.coalesce("text", F.lit("")).alias("_said"),
        F.monotonically_increasing_id().alias("_row"),
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-1)).cast("long").alias("part"),
    )
    participants = rows.where(F.col("_from") != SYSTEM).select("conv_id", F.col("_from").alias("speaker")).distinct()
    # At most 64 rows per part, so the windows stay small however crowded the part is.
    part = Window.partitionBy("conv_id", "part")
    crowded = (
        rows.groupBy("conv_id", "part", "turn")
        .agg(F.count("*").alias("_rows"))
        .withColumns({"_before": F.sum("_rows").over(part.orderBy("turn")) - F.col("_rows"), "_all": F.sum("_rows").over(part)})
        .where(F.col("_all") > ROWS_PER_PART)
        .select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), "_rows", "_before")
    )
    place = F.col("_before") + F.pmod(F.xxhash64("_from", "_said", "_row"), "_rows")
    dealt = rows.join(
        crowded, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn")), "left"
    ).withColumn("split", F.coalesce(F.floor(place / ROWS_PER_PART), F.lit(0)))
    seen = dealt.join(
        participants.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))
    )

    own = F.col("_from") == F.col("speaker")
    head = (
        F.when(own, F.lit(START + "assistant\n"))
        .when(F.col("_from") == SYSTEM, F.lit(START + "system\n"))
        .otherwise(F.concat(F.lit(START + "user name="), F.col("_from"), F.lit("\n")))
    )
    turn = F.struct(
        "turn", "_from", "_said", own.alias("own"), head.alias("head"), F.concat("_said", F.lit(END)).alias("body")
    )
    parts = seen.groupBy("conv_id", "speaker", "part", "split").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    size = lambda t: F.length(t["head"]) + F.length(t["body"]) + 1
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,stop:int>>").alias("spans"))
    span = lambda at, t: F.struct(
        (at + F.length(t["head"])).alias("begin"), (at + F.length(t["head"]) + F.length(t["body"])).alias("stop")
    )
    step = lambda done, t: F.struct(
        (done["at"] + size(t)).alias("at"),
        F.when(t["own"], F.concat(done["spans"], F.array(span(done["at"], t)))).otherwise(done["spans"]).alias("spans"),
    )
    return parts.select(
        "conv_id",
        "speaker",
        "part",
        "split",
        F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.size("_turns").alias("n_turns"),
        F.aggregate("_turns", begin, step, lambda done: done["spans"]).alias("spans"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
